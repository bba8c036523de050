"""Detect licence texts and notices using winnowed fingerprints (Schleimer, Wilkerson and Aiken, 2003) and alignment.

Every word n-gram of a text is looked up in an inverted index of template fingerprints. Hits on the same template at
similar offsets form a seed. A banded local alignment around that offset then determines which template words are
present, and where. An inserted or deleted clause shifts the remaining text outside the band, so alignments that are
consecutive in both the text and the template are chained. Only the template index is broadcast, and no shuffle is
needed.
"""

import math
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from voltrail.llm.arrays import find_hash_positions
from voltrail.llm.license_templates import Template, get_standard_templates
from voltrail.llm.text import (
    PUNCTUATION,
    WHITESPACE,
    Texts,
    Tokens,
    all_bytes_except,
    build_byte_class_table,
    map_texts,
)

# Matching ignores case, punctuation and whitespace, so comment markers and line breaks have no effect.
LETTERS_AND_DIGITS = build_byte_class_table(all_bytes_except(WHITESPACE + PUNCTUATION))
MATCH_SCORE, MISMATCH_SCORE, GAP_COST = 2, -1, 1
# A seed with at least this many hits at one offset is aligned even if it could only be one segment of a match.
MIN_PASSAGE_HITS = 5
# Scattered hits are aligned only if there is one per this many required words. A true match has about 9x as many.
WORDS_PER_HIT = 64
MATCH_TYPE = "struct<license: string, form: string, start: long, end: long, matched_words: long, coverage: double>"
MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "form": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "matched_words": pa.int64(),
        "coverage": pa.float64(),
    }
)


@dataclass(frozen=True)
class LicenseScan:
    """Match thresholds and search settings for the licence scan.

    A match must cover at least `min_coverage` of its template's words. Templates shorter than `exact_below_words`
    require full coverage, since a single word can change the licence. Any `gram_words + window - 1` consecutive template
    words are guaranteed to hit a fingerprint. An alignment may deviate up to `band` words from its hits' offsets and
    extend up to `reach` words beyond the hits. A match may chain segments that each match at least `exact_below_words`
    words, with up to `max_insertion` other words between consecutive segments.
    """

    min_coverage: float = 0.6
    exact_below_words: int = 20
    gram_words: int = 3
    window: int = 4
    band: int = 32
    reach: int = 256
    max_insertion: int = 1000


class Seed(NamedTuple):
    """A cluster of nearby hits. `words` is the surrounding template slice, and `offsets` counts the hits per offset."""

    words: slice
    offsets: Counter


class Alignment(NamedTuple):
    """A local alignment spanning the text words in [`first`, `end`), of which `matched` match the template.

    For a chained alignment, `insertions` holds the (start, end) word ranges of the text between its segments.
    """

    score: int
    matched: int
    first: int
    end: int
    template_first: int
    template_end: int
    insertions: tuple[tuple[int, int], ...] = ()

    def followed_by(self, other: "Alignment", gap_cost: int) -> "Alignment":
        """Chain this alignment with a later one, counting overlapping words once."""
        overlap = max(
            0, self.end - other.first, self.template_end - other.template_first
        )
        return self._replace(
            score=self.score + other.score - MATCH_SCORE * overlap - gap_cost,
            matched=self.matched + other.matched - overlap,
            end=other.end,
            template_end=other.template_end,
            insertions=(*self.insertions, (self.end, other.first)),
        )

    def words(self) -> np.ndarray:
        """Return the text word positions covered by the aligned segments, excluding insertions."""
        inserted = [
            position for start, end in self.insertions for position in range(start, end)
        ]
        return np.setdiff1d(
            np.arange(self.first, self.end), inserted, assume_unique=True
        )


class Candidate(NamedTuple):
    """An alignment that meets the coverage threshold for a template."""

    alignment: Alignment
    coverage: float
    template: int

    def precedence(self) -> tuple[float, ...]:
        return (
            -self.alignment.score,
            -self.coverage,
            self.template,
            self.alignment.first,
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    config: LicenseScan = LicenseScan(),
) -> DataFrame:
    """Add a `licenses` column with the matches in each `text`, as `MATCH_TYPE` structs ordered by position.

    `start` and `end` are zero-based code point offsets, with `end` exclusive. `coverage` is the fraction of template
    words matched. Overlapping matches are resolved by highest alignment score, then highest coverage, then template
    order. A match between two segments of another does not count as overlapping. A null or empty text has no
    matches. `templates` defaults to `get_standard_templates()`.
    """
    index = docs.sparkSession.sparkContext.broadcast(
        build_index(
            get_standard_templates() if templates is None else templates, config
        )
    )
    matches = map_texts(
        "text",
        lambda texts: find_matches(texts, index.value, config),
        f"array<{MATCH_TYPE}>",
    )
    return docs.withColumn("licenses", matches)


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, rightmost on ties. A short input forms one window."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def build_index(templates: Sequence[Template], config: LicenseScan) -> SimpleNamespace:
    """Build an inverted index with template `names` and `words`, sorted `fingerprints` and (template, position) `postings`."""
    tokens = _words(Texts.of([template.text.encode() for template in templates]))
    if (tokens.counts < config.gram_words).any():
        raise ValueError(f"a template needs at least {config.gram_words} words")
    hashes = tokens.hashes()
    ngrams = tokens.ngrams(hashes, config.gram_words)

    template_words, postings = [], defaultdict(list)
    for template_idx, (start, end) in enumerate(
        zip(tokens.offsets, tokens.offsets[1:])
    ):
        template_words.append(hashes[start:end])
        for position in winnow(
            ngrams[start : end - config.gram_words + 1], config.window
        ).tolist():
            postings[ngrams.item(start + position)].append((template_idx, position))
    return SimpleNamespace(
        names=[template[:2] for template in templates],
        words=template_words,
        fingerprints=np.array(sorted(postings), np.uint64),
        postings=dict(postings),
    )


def find_matches(texts: Texts, index: SimpleNamespace, config: LicenseScan) -> pa.Array:
    """Return the list of licence matches for each text."""
    tokens = _words(texts)
    hashes = tokens.hashes()
    ngrams = tokens.ngrams(hashes, config.gram_words)
    hits = defaultdict(list)
    for hit in find_hash_positions(ngrams, index.fingerprints).tolist():
        text_idx = tokens.owners.item(hit)
        for template_idx, position in index.postings[ngrams.item(hit)]:
            hits[text_idx, template_idx].append(
                (hit - tokens.offsets.item(text_idx) - position, position)
            )

    candidates_by_text = defaultdict(list)
    for (text_idx, template_idx), template_hits in hits.items():
        template_words, text_words = (
            index.words[template_idx],
            hashes[tokens.offsets[text_idx] : tokens.offsets[text_idx + 1]],
        )
        min_matched = len(template_words) * (
            1 if len(template_words) < config.exact_below_words else config.min_coverage
        )
        margin = min(config.band, int(len(template_words) - min_matched))
        seeds = _group_hits_into_seeds(sorted(template_hits), margin, config.reach)
        alignments = (
            alignment
            for seed in seeds
            for alignment in _extend_seed(
                template_words, text_words, seed, margin, min_matched
            )
        )
        segments = [
            segment
            for segment in alignments
            if segment.matched >= min(min_matched, config.exact_below_words)
        ]
        for chain in _chain_alignments(segments, config):
            if chain.matched >= min_matched:
                candidates_by_text[text_idx].append(
                    Candidate(chain, chain.matched / len(template_words), template_idx)
                )

    matches = [[] for _ in range(len(texts))]
    continuation_offsets = np.flatnonzero(
        np.frombuffer(texts.data, np.uint8) >> 6 == 0b10
    )
    for text_idx, candidates in candidates_by_text.items():
        for alignment, coverage, template_idx in _remove_overlaps(
            candidates, tokens.counts[text_idx]
        ):
            first_token, last_token = tokens.offsets[text_idx] + (
                alignment.first,
                alignment.end - 1,
            )
            byte_offsets = [
                texts.offsets[text_idx],
                tokens.starts[first_token],
                tokens.ends[last_token],
            ]
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).tolist()
            matches[text_idx].append(
                (
                    *index.names[template_idx],
                    start - text_start,
                    end - text_start,
                    alignment.matched,
                    coverage,
                )
            )
    return pa.array(matches, pa.list_(MATCH_ARROW_TYPE))


def align(template: np.ndarray, text: np.ndarray) -> Alignment:
    """Find the best local alignment using banded Smith-Waterman.

    Template word `i` can align with text words `i` through `i + len(text) - len(template)`. Each row stores only the
    band, so the same column of the previous row is the diagonal neighbour. Horizontal gaps use a running maximum.
    """
    width = len(text) - len(template) + 1
    is_match = sliding_window_view(text, width) == template[:, None]
    match_scores = np.where(is_match, MATCH_SCORE, MISMATCH_SCORE)
    gap_costs = GAP_COST * np.arange(width)
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        base_scores = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] - GAP_COST), 0
        )
        row[:-1] = np.maximum.accumulate(base_scores + gap_costs) - gap_costs

    row, column = divmod(int(scores.argmax()), width + 1)
    best_score = scores.item(row, column)
    matched = 0
    end = row + column
    template_end = row
    while score := scores.item(row, column):
        if score == scores.item(row - 1, column) + match_scores.item(row - 1, column):
            matched = matched + is_match.item(row - 1, column)
            row = row - 1
        elif score == scores.item(row - 1, column + 1) - GAP_COST:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(best_score, matched, row + column, end, row, template_end)


def _words(texts: Texts) -> Tokens:
    return Tokens(texts.lower(), LETTERS_AND_DIGITS)


def _group_hits_into_seeds(
    hits: list[tuple[int, int]], margin: int, max_distance: int
) -> Iterator[Seed]:
    """Group sorted (offset, template position) hits into seeds.

    A seed's offsets are within `margin` of its smallest, and consecutive positions are at most `max_distance` apart.
    """
    start = 0
    while start < len(hits):
        end = bisect(hits, (hits[start][0] + margin, math.inf))
        offsets, positions = zip(*sorted(hits[start:end], key=lambda hit: hit[1]))
        split_indices = (
            i
            for i, (prev, curr) in enumerate(pairwise(positions), 1)
            if curr - prev > max_distance
        )
        for seed_start, seed_end in pairwise([0, *split_indices, len(positions)]):
            word_slice = slice(
                max(positions[seed_start] - max_distance, 0),
                positions[seed_end - 1] + max_distance,
            )
            yield Seed(word_slice, Counter(offsets[seed_start:seed_end]))
        start = end


def _extend_seed(
    template: np.ndarray, text: np.ndarray, seed: Seed, margin: int, min_matched: float
) -> Iterator[Alignment]:
    """Yield the alignment within `margin` of a seed's offsets. Most seeds are skipped for too few hits or shared words."""
    has_dense_hits = max(seed.offsets.values()) >= MIN_PASSAGE_HITS
    if not has_dense_hits and seed.offsets.total() < min_matched // WORDS_PER_HIT:
        return
    template_span = template[seed.words]
    span_start = seed.words.start
    low = span_start + min(seed.offsets) - margin
    high = span_start + max(seed.offsets) + margin
    text_span = text[max(low, 0) : high + len(template_span)]
    if (
        has_dense_hits
        or (Counter(template_span.tolist()) & Counter(text_span.tolist())).total()
        >= min_matched
    ):
        padded_text = np.zeros(len(template_span) + high - low, np.uint64)
        padded_text[max(-low, 0) :][: len(text_span)] = text_span
        score, matched, start, end, template_start, template_end, _ = align(
            template_span, padded_text
        )
        yield Alignment(
            score,
            matched,
            start + low,
            end + low,
            template_start + span_start,
            template_end + span_start,
        )


def _chain_alignments(
    segments: list[Alignment], config: LicenseScan
) -> Iterator[Alignment]:
    """Yield the best chain ending at each segment. Joining two segments costs as much as the widest gap in a band."""
    chains: list[Alignment] = []
    for segment in sorted(segments, key=lambda segment: segment.first):
        chains = [
            chain
            for chain in chains
            if segment.first - chain.end <= config.max_insertion
        ]
        predecessors = (
            chain
            for chain in chains
            if chain.end < segment.end and chain.template_end < segment.template_end
        )
        chains.append(
            max(
                [
                    segment,
                    *(
                        chain.followed_by(segment, GAP_COST * config.band)
                        for chain in predecessors
                    ),
                ]
            )
        )
        yield chains[-1]


def _remove_overlaps(candidates: list[Candidate], n_words: int) -> list[Candidate]:
    is_covered, selected = np.zeros(n_words, bool), []
    for candidate in sorted(candidates, key=Candidate.precedence):
        positions = candidate.alignment.words()
        if not is_covered[positions].any():
            is_covered[positions] = True
            selected.append(candidate)
    return sorted(selected, key=lambda candidate: candidate.alignment.first)

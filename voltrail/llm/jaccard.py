"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

A set cannot have a link if too many of its shingles are unique to it. A prefilter on about a third of the postings
prunes most sets this way, with no false negatives. Only the remaining sets are processed in full.

Each set's shingles are sorted by ascending frequency. If two sets overlap enough, their first common shingle, and
their first two, fall within a short prefix of both. Candidates are generated in one of two ways:

- A *small* set enumerates all two-element subsets of its prefix and is paired with the small sets that share one.
  The cost is quadratic in the prefix length but independent of shingle frequency.
- A *large* set scans the inverted lists of its prefix, which contain sets of all sizes up to its own.

The size boundary between the two is chosen to minimise the total estimated cost.

The inverted lists index blocks of similar sets, so each candidate is a pair of blocks. A single matrix product gives
all overlaps between them, so thousands of near-duplicates can be compared without materialising a row per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.llm.frames import (
    document_key,
    filter_by_keys,
    alias_columns,
    with_group_aggregate,
)
from voltrail.llm.links import compare_blocks, label_components
from voltrail.llm.shingles import summarise_shingle_set, find_shared_tokens
from voltrail.sources.workspace import materialize, shuffle_cleanup_enabled, stage

# Upper limit for the size boundary search. Above it, a block's subsets would not fit in one row.
MAX_SMALL_SET_SIZE = 256
# Minimum load a set contributes to a block. This caps the number of sets per block, and therefore the matrix sizes.
MIN_SET_LOAD = 512
BATCHES_PER_BLOCK = 16
MATRIX_COLUMNS = 1024


@dataclass(frozen=True)
class JaccardJoin:
    """Jaccard join settings. Documents are linked if their similarity is at least `threshold`.

    The last two fields only affect performance. `block_tokens` is the approximate number of tokens per block, and
    `size_boundary` overrides the cost-based boundary between small and large sets.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    block_tokens: int = 1 << 19
    size_boundary: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle needs at least one word"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that borderline similarities are compared in exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def screened_share(self) -> float:
        """The fraction of the hash space the prefilter samples, large enough to prune nearly every non-duplicate text."""
        return min(1.0, 1.4 * (1 - self.threshold) + 0.01)


def jaccard_groups(docs: DataFrame, config: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `n_links` and `text_hash` for each row of `doc_id` and `text`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. `component_id` is the smallest id in the
    connected component. `n_links` counts the other directly linked rows, including exact duplicates. A text that is
    null or has no words has no shingles and no links. Rows with a null id are also excluded from matching, and their
    `component_id` is null.
    """
    set_summary = summarise_shingle_set(
        "text", config.shingle_words, config.screened_share
    ).alias("set")
    doc_sets = stage(
        docs.select(*alias_columns(document_key()), set_summary).select(
            *document_key(), "set.*"
        )
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    sets = stage(
        doc_sets.filter(is_eligible)
        .groupBy(F.col("set_id").alias("node"))
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min_by("text_hash", "doc_id").alias("text_hash"),
            *(F.any_value(name).alias(name) for name in ("size", "in_share", "probes")),
        )
    )

    with shuffle_cleanup_enabled(docs.sparkSession):
        candidates = stage(
            _prefilter_sets(docs.filter(F.col("doc_id").isNotNull()), sets, config)
        )
        candidate_docs = filter_by_keys(
            docs, candidates.withColumnRenamed("first_id", "doc_id"), document_key()
        )
        members = stage(
            _filter_linkable_sets(
                find_shared_tokens(candidate_docs, candidates, config.shingle_words),
                candidates,
                config.ratio,
            )
        )
    boundary = (
        choose_size_boundary(members)
        if config.size_boundary is None
        else config.size_boundary
    )
    blocks = materialize(_build_blocks(members, boundary, config))
    link_summaries = compare_blocks(
        blocks,
        _find_candidate_pairs(blocks, config.ratio),
        lambda left, right: _are_similar(left, right, config.ratio),
    )

    groups = stage(
        label_components(sets, link_summaries)
        .filter(F.col("n_links") > 0)
        .select("node", "component_id", "n_links")
    )
    return doc_sets.join(
        groups, is_eligible & (F.col("set_id") == F.col("node")), "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_groups` component, leaving all columns unchanged.

    Rows with no words or a null id are always kept. If several rows share a component's smallest id, the tie is
    broken deterministically.
    """
    groups = jaccard_groups(docs, config).filter(F.col("n_links") > 0)
    key = F.struct(*document_key())
    key_counts = stage(
        groups.groupBy(*document_key(), "component_id").agg(F.count("*").alias("rows"))
    )
    with_min_key = with_group_aggregate(
        key_counts, ["component_id"], F.min(key).alias("first")
    )
    flagged_keys = with_min_key.withColumn("stays", key == F.col("first"))
    duplicate_keys = stage(
        flagged_keys.filter(~F.col("stays") | (F.col("rows") > 1)).select(
            *document_key(), "stays"
        )
    )

    unique_docs = filter_by_keys(docs, duplicate_keys, document_key(), keep=False)
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = filter_by_keys(docs, tied_keys, document_key()).select(
        *alias_columns(document_key()), F.struct("*").alias("row")
    )
    deduplicated = tied_docs.groupBy(*document_key()).agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def choose_size_boundary(members: DataFrame) -> int:
    """Return the maximum size of a small set, chosen to minimise total cost from `subset_cost` and `scan_cost`."""
    saving = F.sum(F.col("scan_cost") - F.col("subset_cost"))
    savings_by_size = sorted(
        members.filter(F.col("size") <= MAX_SMALL_SET_SIZE)
        .groupBy("size")
        .agg(saving)
        .collect()
    )
    sizes, savings = zip((0, 0), *savings_by_size)
    return sizes[np.argmax(np.cumsum(savings))]


def _ceil_size_fraction(fraction: Fraction) -> Column:
    """Compute `ceil(size * fraction)` in integer arithmetic."""
    return F.expr(
        f"(size * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    )


def _prefilter_sets(docs: DataFrame, sets: DataFrame, config: JaccardJoin) -> DataFrame:
    """Drop sets that have too many unique shingles to reach the threshold, counting only the sampled hash range."""
    tokens = find_shared_tokens(docs, sets, config.shingle_words, config.screened_share)
    shared_counts = tokens.groupBy(F.col("set_id").alias("node")).agg(
        F.sum("weight").alias("shared")
    )
    n_unique = F.col("in_share") - F.zeroifnull("shared")
    return sets.join(shared_counts, "node", "left").filter(
        F.col("size") - n_unique >= _ceil_size_fraction(config.ratio)
    )


def _filter_linkable_sets(
    tokens: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the sets with enough shared shingles to reach the threshold, with tokens sorted by ascending frequency.

    A token's `tail` is the number of shingles from that token to the end of the set. A token is in the prefix if its
    tail is at least the required overlap, since only then can it be the first common token.
    """
    suffix_window = Window.partitionBy("node").orderBy(F.desc("frequency"), "token")
    in_prefix = F.col("tail") >= _ceil_size_fraction(threshold)
    # Near-duplicates differ most in their rarest tokens, while the most frequent ones are shared boilerplate.
    # Mid-frequency tokens best identify the near-duplicate cluster (`family`) that a set belongs to.
    is_mid_frequency = (
        F.col("tail") - F.col("weight") < _ceil_size_fraction(threshold)
    ) & (F.col("tail") >= _ceil_size_fraction(threshold**2))
    prefix_length = F.count_if(in_prefix)
    return (
        tokens.withColumnRenamed("set_id", "node")
        .repartition("node")
        .groupBy("node", "token", "frequency")
        .agg(F.sum("weight").cast("int").alias("weight"))
        .withColumn("tail", F.sum("weight").over(suffix_window))
        .join(sets.select("node", "size", "copies"), "node")
        .groupBy("node", "size", "copies")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("tail", "token", "weight")), asc=False
            ).alias("tokens"),
            F.min(F.when(is_mid_frequency, F.col("token"))).alias("family"),
            F.min_by("token", F.when(in_prefix, F.col("tail"))).alias("branch"),
            (prefix_length * (prefix_length + 1)).alias("subset_cost"),
            F.sum(F.when(in_prefix, F.col("frequency"))).alias("scan_cost"),
        )
        .filter(F.col("branch").isNotNull())
    )


def _build_blocks(members: DataFrame, boundary: int, config: JaccardJoin) -> DataFrame:
    """Group similar sets into blocks, each with its lookup keys (`probes`) and inverted index keys (`entries`).

    An oversized `family` is split across blocks by `branch`, the last prefix token, so that sets assigned to the family
    by chance stay with their own near-duplicates. A large branch is salted into several batches.
    """
    load = (
        F.sum(F.greatest(F.size("tokens"), F.lit(MIN_SET_LOAD))) / config.block_tokens
    )
    block_counts = (
        members.groupBy("family")
        .agg(F.ceil(load).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    batch_counts = members.groupBy("family", "branch").agg(
        F.ceil(load * BATCHES_PER_BLOCK).alias("lots")
    )
    splits = stage(batch_counts.join(block_counts, "family"))
    block_id = F.xxhash64(
        "family", F.pmod(F.xxhash64("branch", F.pmod("node", "lots")), "parts")
    )

    # The larger set of a pair probes for the smaller one. The required overlap is a higher fraction of the smaller set.
    probe_overlap = _ceil_size_fraction(config.ratio)
    index_overlap = _ceil_size_fraction(2 * config.ratio / (1 + config.ratio))
    is_small = F.col("size") <= boundary
    probe_keys = F.when(is_small, _subset_hashes(probe_overlap)).otherwise(
        _prefix_tokens(probe_overlap)["token"]
    )
    index_keys = F.concat(
        _prefix_tokens(index_overlap)["token"],
        F.when(is_small, _subset_hashes(index_overlap)).otherwise(F.array()),
    )
    member = F.struct(
        "node",
        "size",
        "copies",
        *(F.col("tokens")[name].alias(name) for name in ("token", "weight")),
    )
    return (
        members.join(splits, ["family", "branch"], "left")
        .withColumn("block", block_id)
        .repartition("block")
        .groupBy("block")
        .agg(
            F.collect_list(member).alias("members"),
            F.count("*").alias("n_sets"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.array_distinct(F.flatten(F.collect_list(probe_keys))).alias("probes"),
            F.array_distinct(F.flatten(F.collect_list(index_keys))).alias("entries"),
        )
    )


def _prefix_tokens(min_overlap: Column) -> Column:
    """Return the tokens that can be the first common token in an overlap of at least `min_overlap` shingles."""
    return F.filter("tokens", lambda token: token["tail"] >= min_overlap)


def _subset_hashes(min_overlap: Column) -> Column:
    """Hash each pair of shingles that can be the first two in an overlap of at least `min_overlap` shingles.

    A token is paired with itself if it represents several shingles, or if an overlap of one shingle is enough.
    """

    def hash_pairs(first: Column) -> Column:
        later = F.filter(
            _prefix_tokens(min_overlap - 1),
            lambda second: (second["tail"] < first["tail"]) & (first["weight"] == 1),
        )
        second_tokens = F.when(
            (first["weight"] > 1) | (min_overlap == 1), F.array_append(later, first)
        ).otherwise(later)
        return F.transform(
            second_tokens, lambda second: F.xxhash64(first["token"], second["token"])
        )

    return F.flatten(F.transform(_prefix_tokens(min_overlap), hash_pairs))


def _find_candidate_pairs(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Join probe keys to index keys and return the distinct block pairs that pass the size filter."""
    probes, entries = (
        blocks.select(
            F.struct("block", "n_sets", "smallest", "largest").alias(side),
            F.explode(keys_column).alias("key"),
        )
        for side, keys_column in (("probe", "probes"), ("entry", "entries"))
    )
    block_columns = "probe.block", "entry.block"
    return (
        probes.join(entries, "key")
        .filter(F.col("entry.smallest") <= F.col("probe.largest"))
        .filter(
            F.col("entry.largest") * threshold.denominator
            >= F.col("probe.smallest") * threshold.numerator
        )
        .filter(
            (F.col("probe.block") != F.col("entry.block")) | (F.col("probe.n_sets") > 1)
        )
        .select(
            F.least(*block_columns).alias("left"),
            F.greatest(*block_columns).alias("right"),
        )
        .distinct()
    )


def _are_similar(
    left: pa.StructArray, right: pa.StructArray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the set pairs that meet the threshold, using matrix products over common tokens."""
    left_tokens, right_tokens = (
        side.field("token").flatten().unique() for side in (left, right)
    )
    common_tokens = left_tokens.filter(pc.is_in(left_tokens, right_tokens))
    overlaps = np.zeros((len(left), len(right)))
    for left_weights, right_weights in zip(
        _weight_matrices(left, common_tokens), _weight_matrices(right, common_tokens)
    ):
        overlaps += left_weights @ np.sign(right_weights).T

    size_sums = np.add.outer(
        left.field("size").to_numpy(), right.field("size").to_numpy()
    )
    return (
        overlaps * (threshold.numerator + threshold.denominator)
        >= size_sums * threshold.numerator
    )


def _weight_matrices(members: pa.StructArray, tokens: pa.Array) -> Iterator[np.ndarray]:
    """Yield the member-by-token weight matrix in chunks of up to `MATRIX_COLUMNS` columns."""
    rows = members.field("token").value_parent_indices().to_numpy()
    columns = (
        pc.index_in(members.field("token").flatten(), tokens).fill_null(-1).to_numpy()
    )
    weights = members.field("weight").flatten().to_numpy()
    for start in range(0, len(tokens), MATRIX_COLUMNS):
        matrix = np.zeros((len(members), min(MATRIX_COLUMNS, len(tokens) - start)))
        chunk_indices = np.flatnonzero(
            (columns >= start) & (columns < start + MATRIX_COLUMNS)
        )
        matrix[rows[chunk_indices], columns[chunk_indices] - start] = weights[
            chunk_indices
        ]
        yield matrix

"""Build shingle sets from texts and reduce them to the shingles shared with other sets.

Shingles and sets are identified by 64-bit hashes. A set's hash is its id, so exact duplicates map to the same set.

Most shingles occur in only one set and cannot contribute to an overlap. One shuffle of the packed postings finds the
rest. Shingles with identical posting lists (`holders`, the ids of the sets containing them) are then merged into one
*token*, weighted by shingle count: two near-duplicates that share 500 shingles found nowhere else have one token in
common. Summing the weights gives the exact overlap.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.llm.arrays import (
    binary_array,
    is_duplicated,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_hash_positions,
    concat_ranges,
    is_run_start,
)
from voltrail.llm.text import Texts, Tokens, map_texts, struct_array, iter_text_blocks

POSTINGS_PER_BUCKET = 1_000_000
# To avoid emitting many small rows, a task buffers postings until it has this many per bucket, or 32 MB in total.
POSTINGS_PER_ROW = 256
MAX_HELD_POSTINGS = 1 << 21
# Sample one in this many postings to detect hot shingles whose posting lists need splitting. Does not affect results.
PROBE_INTERVAL = 256
MIN_HOT_PROBES = 32
MAX_HOT_SHINGLES = 1 << 22
TOKEN_FIELDS = ["set_id", "token", "frequency", "weight"]


class ShingleSets:
    """The distinct shingles of each text. A text shorter than `shingle_words` has one shingle of all its words, if any."""

    def __init__(self, texts: Texts, shingle_words: int):
        words = Tokens(texts.lower())
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        shingles = words.ngrams(words.hashes(), shingle_words)[
            concat_ranges(words.offsets[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        text_indices = offsets_to_parent_indices(offsets)
        is_first = is_run_start(text_indices, shingles)

        self.shingles = shingles[is_first]
        self.owners = text_indices[is_first]
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self.ids = np.zeros(len(texts), np.uint64)
        np.add.at(self.ids, self.owners, self.shingles)

    def in_share(self, fraction: float) -> np.ndarray:
        """Return the indices of the shingles in the lowest `fraction` of the hash space."""
        return np.flatnonzero(self.shingles >> 32 < round(fraction * 2**32))


def summarise_shingle_set(
    text_col: Column | str, shingle_words: int, fraction: float
) -> Column:
    """Return a struct of `set_id`, `size`, the shingle count within `fraction` (`in_share`) and a sample (`probes`)."""

    def summarise_block(texts: Texts) -> pa.Array:
        sets = ShingleSets(texts, shingle_words)
        sample_indices = np.flatnonzero(
            mix64(sets.shingles + sets.ids[sets.owners]) % PROBE_INTERVAL == 0
        )
        offsets = np.searchsorted(
            sets.owners[sample_indices], np.arange(len(texts) + 1)
        )
        probes = list_array(offsets, sets.shingles[sample_indices].view(np.int64))
        counts_in_range = np.bincount(
            sets.owners[sets.in_share(fraction)], minlength=len(texts)
        )
        return struct_array(
            set_id=sets.ids.view(np.int64),
            size=sets.sizes,
            in_share=counts_in_range,
            probes=probes,
        )

    return map_texts(
        text_col,
        summarise_block,
        "set_id long, size long, in_share long, probes array<long>",
    )


def find_shared_tokens(
    docs_df: DataFrame, sets_df: DataFrame, shingle_words: int, fraction: float = 1.0
) -> DataFrame:
    """Return the tokens each set may share with another set, as `set_id`, `token`, `frequency` and `weight`.

    Only shingles in a `fraction` of the hash space are used, the same range for all sets. `sets_df` has the `size` and
    `probes` of each distinct set in `docs_df`. A token's weight may be split across rows and must be summed. Postings
    are bucketed by shingle. To avoid skew, those of hot shingles are bucketed by set id instead: each hot shingle is its
    own token, and its frequency, which is only used to order tokens, is estimated from the `probes` sample.
    """
    num_postings, num_probes = sets_df.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.sum(F.size("probes")))
    ).first()
    buckets = max(
        docs_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(fraction * num_postings / POSTINGS_PER_BUCKET),
    )
    hot_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(sets_df, num_probes)
    )

    def iter_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        seen_ids: set[int] = set()
        for batch in batches:
            for texts in iter_text_blocks(batch["text"]):
                sets = ShingleSets(texts, shingle_words)
                indices = sets.in_share(fraction)
                indices = indices[
                    _mark_first_occurrences(sets.ids, seen_ids)[sets.owners[indices]]
                ]
                yield np.stack([sets.shingles[indices], sets.ids[sets.owners[indices]]])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles, holders in _batch_postings(
            iter_postings(batches), min(buckets * POSTINGS_PER_ROW, MAX_HELD_POSTINGS)
        ):
            yield _pack_postings(shingles, holders, buckets, hot_broadcast.value[0])

    def aggregate_bucket(
        key: tuple[pa.Scalar, ...], packed_postings: pa.Table
    ) -> pa.Table:
        shingles, holders = (
            _unpack_postings(packed_postings[name]) for name in ("shingles", "holders")
        )
        is_hot = key[0].as_py() >= buckets
        tokens = (
            _build_hot_tokens(shingles, holders, *hot_broadcast.value)
            if is_hot
            else _build_shared_tokens(shingles, holders)
        )
        table = pa.table(
            [column.view(np.int64) for column in tokens], names=TOKEN_FIELDS[:-1]
        )
        token_counts = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return token_counts.rename_columns({"count_all": "weight"})

    packed_df = docs_df.select("text").mapInArrow(
        pack_partition, "bucket long, shingles binary, holders binary"
    )
    return packed_df.groupBy("bucket").applyInArrow(
        aggregate_bucket, ", ".join(f"{name} long" for name in TOKEN_FIELDS)
    )


def _find_hot_shingles(
    sets_df: DataFrame, probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hot shingles and estimated frequencies. The threshold scales with sample size to cap their number."""
    counts_df = (
        sets_df.select(F.explode("probes").alias("shingle")).groupBy("shingle").count()
    )
    hot_counts = counts_df.filter(
        F.col("count") >= max(MIN_HOT_PROBES, probes / MAX_HOT_SHINGLES)
    ).toArrow()
    shingles = hot_counts["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], hot_counts["count"].to_numpy()[order] * PROBE_INTERVAL


def _mark_first_occurrences(set_ids: np.ndarray, seen_ids: set[int]) -> np.ndarray:
    """Flag unseen set ids and add them to `seen_ids`, so that a task emits each set only once."""
    is_new = np.zeros(len(set_ids), bool)
    for index, set_id in enumerate(set_ids.tolist()):
        is_new[index] = set_id not in seen_ids
        seen_ids.add(set_id)
    return is_new


def _batch_postings(
    chunks: Iterator[np.ndarray], min_batch_size: int
) -> Iterator[np.ndarray]:
    """Combine chunks into batches of at least `min_batch_size` postings. The last batch may be smaller."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += chunk.shape[1]
        if count >= min_batch_size:
            batch, buffer, count = np.hstack(buffer), [], 0
            yield batch
    if count:
        yield np.hstack(buffer)


def _pack_postings(
    shingles: np.ndarray, holders: np.ndarray, buckets: int, hot_shingles: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per non-empty bucket. Hot shingles are spread by set id over a second bucket range."""
    bucket_ids = shingles % np.uint64(buckets)
    hot_indices = find_hash_positions(shingles, hot_shingles)
    bucket_ids[hot_indices] = holders[hot_indices] % np.uint64(buckets) + np.uint64(
        buckets
    )

    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(2 * buckets)), kind="stable"
    )
    bucket_starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    offsets = np.append(bucket_starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bucket_starts]].view(np.int64),
            "shingles": binary_array(offsets, shingles[order]),
            "holders": binary_array(offsets, holders[order]),
        }
    )


def _unpack_postings(packed: pa.ChunkedArray) -> np.ndarray:
    (concatenated,) = pc.binary_join(
        list_array([0, len(packed)], packed.combine_chunks()),
        pa.scalar(b"", packed.type),
    )
    return np.frombuffer(concatenated.as_buffer(), np.uint64)


def _deduplicate_postings(
    shingles: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((holders, shingles))
    order = order[is_run_start(shingles[order], holders[order])]
    return shingles[order], holders[order]


def _build_shared_tokens(
    shingles: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the set id, token and frequency for each posting of a shared shingle. The token hashes its posting list."""
    is_duplicate = is_duplicated(shingles)
    shingles, holders = _deduplicate_postings(
        shingles[is_duplicate], holders[is_duplicate]
    )
    list_indices = np.cumsum(is_run_start(shingles)) - 1
    frequencies = np.bincount(list_indices)
    tokens = np.zeros(len(frequencies), np.uint64)
    np.add.at(tokens, list_indices, mix64(holders))
    is_shared = frequencies[list_indices] > 1
    return (
        holders[is_shared],
        tokens[list_indices[is_shared]],
        frequencies[list_indices[is_shared]],
    )


def _build_hot_tokens(
    shingles: np.ndarray,
    holders: np.ndarray,
    hot_shingles: np.ndarray,
    frequencies: np.ndarray,
) -> tuple[np.ndarray, ...]:
    shingles, holders = _deduplicate_postings(shingles, holders)
    return holders, shingles, frequencies[np.searchsorted(hot_shingles, shingles)]

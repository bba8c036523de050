"""Removing lines that repeat across documents, by sorting their hashes.

Only 128-bit hashes of the lines are shuffled. They are range-partitioned and sorted by hash, document and position,
so a line that a third of all documents hold is spread over as many partitions as it needs. Each partition is streamed
once, a batch at a time, and the first document of each hash keeps its lines. The result is a run-length coded keep
bitmap per document, which can be stored beside the corpus and applied when the text is read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.llm.arrays import list_array, lengths_to_offsets, is_run_start
from voltrail.llm.frames import (
    join_results,
    document_key,
    alias_columns,
    temp_column_name,
)
from voltrail.llm.text import CONTINUATION_BYTES, Texts, map_texts, struct_array
from voltrail.sources.workspace import stage

HASH_COLUMNS = ["high", "low"]
LINE_TYPE = "struct<high: long, low: long, position: int>"


def dedup_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Drop repeated lines from `text` as `keep_bitmaps` decides, and add `n_lines` and `n_dropped`."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars))


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """For each distinct `doc_id` and `text`: `doc_id`, `text_hash`, `n_lines`, `n_dropped` and `keep_runs`.

    Lines end at line feeds; a null or empty text is one empty line. They are compared without the ASCII white space
    at their ends and with A-Z in lower case. A line of at least `min_chars` code points stays only in the document
    with the smallest id that has it, there as often as it occurs. Rows with the same id count as one document. A row
    without an id keeps its lines and takes none from others.

    `keep_runs` is the bitmap: the `start`, from 0, and the `length` of each run of lines that stay.
    """
    hashed = docs.select(
        *alias_columns(document_key()), _hash_lines("text", min_chars).alias("hashed")
    )
    documents = stage(hashed.select(*document_key(), "hashed.*"))
    lines = documents.filter(F.col("doc_id").isNotNull()).select(
        F.inline("lines"), *document_key()
    )

    marks = _find_duplicate_lines(lines).unionByName(
        documents.drop("lines"), allowMissingColumns=True
    )
    gathered = marks.groupBy(*document_key()).agg(
        F.max("n_lines").alias("n_lines"),
        F.sort_array(F.collect_set("position")).alias("dropped"),
    )
    return gathered.select(
        *document_key(),
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        _compute_keep_runs(F.col("dropped"), F.col("n_lines").cast("int")).alias(
            "keep_runs"
        ),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Keep the lines of each `text` that its bitmap names, and add `n_lines` and `n_dropped`.

    A text that loses nothing, or has no bitmap, is unchanged, so null stays null. One that loses all lines is empty.
    """
    packed = temp_column_name()
    lines = temp_column_name()
    bitmap = F.col(packed)
    kept = F.transform(
        bitmap["keep_runs"], lambda run: F.slice(lines, run["start"] + 1, run["length"])
    )
    loses_lines = bitmap["n_dropped"] > 0
    return (
        join_results(docs, bitmaps, document_key(), into=packed)
        # As a plain column, the split would be moved into the lambda and repeated for every run.
        .withColumn(
            lines, F.explode(F.array(F.when(loses_lines, F.split("text", "\n"))))
        )
        .withColumn(
            "text",
            F.when(loses_lines, F.array_join(F.flatten(kept), "\n")).otherwise(
                F.col("text")
            ),
        )
        .withColumns({name: bitmap[name] for name in ("n_lines", "n_dropped")})
        .drop(packed, lines)
    )


def _hash_lines(text: Column | str, min_chars: int) -> Column:
    """A struct of a text's `n_lines`, and the hash and position of those `lines` that are long enough."""

    def is_long_enough(key: bytes) -> bool:
        return (
            len(key) >= 4 * min_chars
            or len(key.translate(None, CONTINUATION_BYTES)) >= min_chars
        )

    def hash_lines(texts: Texts) -> pa.Array:
        keys = [[line.strip() for line in text.split(b"\n")] for text in texts.lower()]
        places = [
            [place for place, key in enumerate(lines) if is_long_enough(key)]
            for lines in keys
        ]
        digests = (
            xxhash.xxh3_128_digest(lines[place])
            for lines, chosen in zip(keys, places)
            for place in chosen
        )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        positions = pa.array(places, pa.list_(pa.int32())).flatten()
        found = struct_array(high=high, low=low, position=positions)
        return struct_array(
            n_lines=pa.array(map(len, keys)),
            lines=list_array(lengths_to_offsets([*map(len, places)]), found),
        )

    return map_texts(text, hash_lines, f"n_lines long, lines array<{LINE_TYPE}>")


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """The document and position of each line whose hash a document with a smaller id has."""
    order = [*HASH_COLUMNS, "doc_id", "position"]
    ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    streamed = stage(
        ordered.mapInArrow(
            _mark_partition_duplicates, lines.withColumn("is_later", F.lit(True)).schema
        )
    )

    on_border = streamed.filter(~F.col("is_later"))
    owners = on_border.groupBy(*HASH_COLUMNS).agg(F.min("doc_id").alias("owner"))
    overruled = on_border.join(owners, HASH_COLUMNS).filter(
        F.col("doc_id") > F.col("owner")
    )
    wanted = [*document_key(), "position"]
    return streamed.filter("is_later").select(*wanted).union(overruled.select(*wanted))


def _mark_partition_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pass on the sorted lines that come after the first document of their hash, marked as `is_later`.

    The first and the last hash of a batch may go on in another batch or partition. The lines of their first documents
    are passed on too, unmarked, to be settled among themselves.
    """
    for batch in batches:
        starts = is_run_start(*(batch[half].to_numpy() for half in HASH_COLUMNS))
        runs = np.cumsum(starts) - 1
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        is_later = ids != ids[starts][runs]
        on_border = (runs == 0) | (runs == runs[-1:])
        yield batch.append_column("is_later", pa.array(is_later)).filter(
            is_later | on_border
        )


def _compute_keep_runs(dropped: Column, n_lines: Column) -> Column:
    """The runs of positions below `n_lines` that lie between the sorted dropped ones."""
    runs = F.zip_with(
        F.array_prepend(dropped, -1),
        F.array_append(dropped, n_lines),
        lambda before, after: F.struct(
            (before + 1).alias("start"), (after - before - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)

"""Near-duplicate detection for embeddings using an exact metric range join.

On the unit sphere, a cosine threshold is equivalent to a Euclidean radius. Each label is partitioned into Voronoi cells
around pivots sampled from its own vectors. By the triangle inequality, a vector can have a neighbour in another cell
only if it lies within the radius of that cell's boundary, so only those vectors are replicated. Replication between
any two cells goes in one direction, so each candidate pair is compared exactly once and cells are joined independently.

Identical vectors are deduplicated before the join, and skewed labels and cells are split across tasks in proportion to
their size. Pivots are cogrouped with their vectors, so nothing is collected to the driver regardless of label count.
Pivot pruning is effective when intrinsic dimensionality is low. When vectors are uniformly distributed over many
dimensions, most lie near every boundary, and the cost of any exact join approaches quadratic in the label's size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.llm.arrays import list_array, lengths_to_offsets
from voltrail.llm.links import (
    SUMMARY_FIELDS,
    SUMMARY_TYPE,
    label_components,
    summarise_links,
)
from voltrail.sources.workspace import shuffle_cleanup_enabled, stage

# Added to the radius so that rounding errors can only cause extra replication, never a missed pair.
FLOAT_TOLERANCE = 1e-6
SPACE_KEYS = ["label", "dimensions"]
CELL_KEYS = [*SPACE_KEYS, "cell"]
# Approximate number of vector blocks per task. Blocks are processed one at a time.
BLOCKS_PER_BATCH = 8
# Approximate number of candidate vectors sampled per pivot slot, so that slots are rarely empty.
SAMPLES_PER_PIVOT = 8


@dataclass(frozen=True)
class RangeJoin:
    """Range join settings. Vectors are linked if their cosine similarity is at least `min_cosine`.

    The other fields only affect performance. Each label gets one pivot per `cell_vectors` distinct vectors, up to
    `max_pivots`. `block_vectors` is the approximate number of vectors on each side of a matrix product.
    """

    min_cosine: float = 0.93
    cell_vectors: int = 1024
    max_pivots: int = 1024
    block_vectors: int = 2048


def embedding_groups(
    embeddings: DataFrame, config: RangeJoin = RangeJoin()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vec_id`, `embedding` and `label`.

    Vectors with the same label and dimensionality are compared in double precision. `n_links` counts the other directly
    linked rows, including exact duplicates. `component_id` is the smallest id in the connected component, and rows with
    that id are marked `kept`. A row has no links if its id or label is null, or if its vector is null, empty, zero, or
    contains a null or non-finite element. Such rows are always kept.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    vectors = embeddings.select(
        "vec_id", "label", F.when(is_valid, F.col("embedding")).alias("vector")
    )

    with shuffle_cleanup_enabled(embeddings.sparkSession):
        partitioned = _partition_vectors(
            vectors.dropna().withColumn("dimensions", F.size("vector")), config
        )
        nodes = stage(
            partitioned.withColumns(
                {"node": F.monotonically_increasing_id(), "fingerprint": _fingerprint()}
            )
        )
    linked_nodes = label_components(nodes, _join_cells(nodes, config)).filter(
        F.col("n_links") > 0
    )

    groups = stage(
        linked_nodes.select("label", "fingerprint", "n_links", "component_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return (
        vectors.withColumn("fingerprint", _fingerprint())
        .join(groups, ["label", "fingerprint"], "left")
        .select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home cell and a boolean matrix of all its assigned cells, including the home cell.

    Points and pivots must be unit vectors. A neighbour in another cell lies beyond the hyperplane bisecting the two
    pivots, so the distance to that hyperplane is a lower bound on the distance to the neighbour. This is the Euclidean
    form of the triangle inequality bound, and is always at least as tight.
    """
    cosines = points @ pivots.T
    home_cells = cosines.argmax(axis=1)
    pivot_distances = np.sqrt((2 - 2 * pivots @ pivots.T).clip(min=0))
    near_boundary = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= radius * pivot_distances[home_cells] + FLOAT_TOLERANCE
    )

    # Replicate from the lower cell index to the higher if their difference is odd, and the other way if it is even.
    index_diffs = np.arange(len(pivots)) - home_cells[:, None]
    return home_cells, (index_diffs == 0) | near_boundary & (
        (index_diffs > 0) == (index_diffs % 2 == 1)
    )


def sample_pivots(
    vectors: DataFrame, label_sizes: DataFrame, config: RangeJoin
) -> DataFrame:
    """Sample each label's pivots by hash, with `place` as their sort key. `label_sizes` must contain `n_vectors`."""
    n_pivots = F.least(
        F.ceil(F.col("n_vectors") / config.cell_vectors), F.lit(config.max_pivots)
    )
    hash_bucket = F.pmod(F.xxhash64("vector"), "n_vectors")
    return (
        vectors.join(label_sizes, SPACE_KEYS)
        .filter(hash_bucket < SAMPLES_PER_PIVOT * n_pivots)
        .groupBy(*SPACE_KEYS, "n_vectors", F.pmod(hash_bucket, n_pivots).alias("place"))
        .agg(F.min_by("vector", F.xxhash64("vector")).alias("vector"))
    )


def _fingerprint() -> Column:
    """Return a 128-bit hash of the vector, used as a key to join results back without shuffling the vector."""
    hashes = (F.xxhash64(F.lit(seed), "vector") for seed in range(2))
    return F.when(F.col("vector").isNotNull(), F.array(*hashes))


def _batch_count(n_vectors: Column, config: RangeJoin) -> Column:
    return F.ceil(n_vectors / (BLOCKS_PER_BATCH * config.block_vectors))


def _index_range(count: Column) -> Column:
    """Return an array of the integers in [0, count), which is empty if `count` is 0."""
    return F.slice(F.sequence(F.lit(0), count), 1, count.cast("int"))


def _partition_vectors(vectors: DataFrame, config: RangeJoin) -> DataFrame:
    """Deduplicate vectors and return each with its `copies` count, `first_id`, `home` cell and all assigned `cells`."""
    sizes = stage(
        vectors.groupBy(*SPACE_KEYS).agg(
            F.count_distinct(F.xxhash64("vector")).alias("n_vectors")
        )
    )
    n_batches = _batch_count(F.col("n_vectors"), config)
    distinct = vectors.groupBy(*SPACE_KEYS, "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    batched = (
        distinct.join(sizes, SPACE_KEYS)
        .withColumn("lot", F.pmod(F.xxhash64("vector"), n_batches))
        .drop("n_vectors")
    )

    # Replicate a label's pivots to each of its batches. They are small before the explode, so repartition explicitly.
    n_partitions = vectors.sparkSession.sparkContext.defaultParallelism
    sampled_pivots = stage(sample_pivots(vectors, sizes, config)).repartition(
        n_partitions, *SPACE_KEYS, "place"
    )
    pivots = sampled_pivots.withColumn("lot", F.explode(_index_range(n_batches)))

    def add_cells(batch: pa.Table, batch_pivots: pa.Table) -> pa.Table:
        home_cells, cells = _assign_batch_cells(
            batch["vector"].combine_chunks(),
            batch_pivots.sort_by("place")["vector"],
            config,
        )
        return batch.append_column("home", home_cells).append_column("cells", cells)

    schema = batched.withColumns({"home": F.col("lot"), "cells": F.array("lot")}).schema
    return (
        batched.groupBy(*SPACE_KEYS, "lot")
        .cogroup(pivots.groupBy(*SPACE_KEYS, "lot"))
        .applyInArrow(add_cells, schema)
        .drop("lot")
    )


def _assign_batch_cells(
    vectors: pa.ListArray, pivots: pa.ChunkedArray, config: RangeJoin
) -> tuple[pa.ChunkedArray, ...]:
    """Return each vector's home cell and assigned cells. A label with no sampled pivots forms a single cell."""
    radius = math.sqrt(max(0.0, 2 - 2 * config.min_cosine))
    home_chunks, cell_chunks = [], []
    for block in _split_into_blocks(vectors, config):
        centres = _normalize(
            _to_matrix(pivots.combine_chunks() if len(pivots) else block[:1])
        )
        home_cells, cell_mask = assign_cells(
            _normalize(_to_matrix(block)), centres, radius
        )
        home_chunks.append(pa.array(home_cells))
        cell_chunks.append(
            list_array(
                lengths_to_offsets(cell_mask.sum(axis=1)), np.nonzero(cell_mask)[1]
            )
        )
    return pa.chunked_array(home_chunks, pa.int64()), pa.chunked_array(
        cell_chunks, pa.list_(pa.int64())
    )


def _join_cells(nodes: DataFrame, config: RangeJoin) -> DataFrame:
    """Return the link summaries for all cells. Pairs within a block are compared only in that block's first batch."""

    def compare_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        members = (
            group.select(["node", "copies", "vector", "is_host"])
            .to_struct_array()
            .combine_chunks()
        )
        is_build_side = members.field("is_host")
        build_side = members.filter(is_build_side)
        probe_side = members.filter(pc.invert(is_build_side))
        pairs = [
            [build_side, block] for block in _split_into_blocks(probe_side, config)
        ] + [[build_side]] * (key[-1].as_py() == 0)

        summaries = [np.empty((len(SUMMARY_FIELDS), 0), np.int64)]
        if len(build_side):
            summaries += [
                summarise_links(
                    _cosine_similarities(sides[0], sides[-1]) >= config.min_cosine,
                    sides,
                )
                for sides in pairs
            ]
        return pa.table(list(np.hstack(summaries)), names=SUMMARY_FIELDS)

    return (
        _replicate_to_block_batches(nodes, config)
        .groupBy(*CELL_KEYS, "block", "lot")
        .applyInArrow(compare_group, SUMMARY_TYPE)
    )


def _replicate_to_block_batches(nodes: DataFrame, config: RangeJoin) -> DataFrame:
    """Replicate each node to every (`block`, `lot`) group it is compared in, with `is_host` marking the build side.

    Nodes in their home cell are hashed into blocks. Each block is probed by the nodes replicated from other cells and
    by those in later blocks, split into batches indexed by `lot`. A typical cell has one block and one batch.
    """
    members = nodes.withColumn("cell", F.explode("cells"))
    is_home_cell = F.col("cell") == F.col("home")
    counts = members.groupBy(*CELL_KEYS).agg(
        F.count("*").alias("members"), F.count_if(is_home_cell).alias("residents")
    )
    cell_sizes = stage(counts.filter((F.col("members") > 1) & (F.col("residents") > 0)))
    n_blocks = F.ceil(F.col("residents") / config.block_vectors)
    n_batches = _batch_count(F.col("members"), config)
    node_block = F.pmod(F.xxhash64("node"), n_blocks)
    node_batch = F.pmod(F.xxhash64("cell", "node"), n_batches)

    def make_assignment(block: Column, batch: Column, is_build_side: bool) -> Column:
        return F.struct(
            block.alias("block"),
            batch.alias("lot"),
            F.lit(is_build_side).alias("is_host"),
        )

    n_build_groups = F.when(is_home_cell, n_batches).otherwise(0)
    n_probe_groups = F.when(is_home_cell, node_block).otherwise(n_blocks)
    assignments = F.concat(
        F.transform(
            _index_range(n_build_groups),
            lambda batch: make_assignment(node_block, batch, True),
        ),
        F.transform(
            _index_range(n_probe_groups),
            lambda block: make_assignment(block, node_batch, False),
        ),
    )
    return members.join(cell_sizes, CELL_KEYS).select(
        *CELL_KEYS, "node", "copies", "vector", F.inline(assignments)
    )


def _split_into_blocks(values: pa.Array, config: RangeJoin) -> list[pa.Array]:
    return [
        values[start : start + config.block_vectors]
        for start in range(0, len(values), config.block_vectors)
    ]


def _cosine_similarities(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
    x, y = (_rescale(_to_matrix(side.field("vector"))) for side in (left, right))
    return x @ y.T / np.sqrt(np.outer((x * x).sum(axis=1), (y * y).sum(axis=1)))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which loses no precision, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

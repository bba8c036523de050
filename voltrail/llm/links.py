"""Compare blocks of items and find connected components without materialising all linked pairs.

A node represents an item and all its exact duplicates. A block is a bounded list of nodes. Comparing two blocks
produces an adjacency matrix, but the task emits only one row per node: its link count and the root (`leader`) of its
local component. The row count for a cluster of near-duplicates therefore scales with its blocks, not its pairs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.distributed.components import connected_components
from voltrail.llm.frames import with_group_aggregate
from voltrail.sources.workspace import stage

SUMMARY_FIELDS = ["node", "leader", "n_links"]
SUMMARY_TYPE = ", ".join(f"{name} long" for name in SUMMARY_FIELDS)


def compare_blocks(
    blocks_df: DataFrame,
    pairs_df: DataFrame,
    link_fn: Callable[[pa.StructArray, pa.StructArray], np.ndarray],
) -> DataFrame:
    """Compare the `left` and `right` blocks of each pair, which may be the same block.

    `blocks_df` has `block` and `members`, an array of structs with at least `node` and `copies`. `link_fn` returns the
    boolean adjacency matrix for two member arrays. Returns `SUMMARY_FIELDS` for every linked node in each pair.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [np.empty((len(SUMMARY_FIELDS), 0), np.int64)]
            for left, right in zip(batch["left"], batch["right"]):
                blocks = [block.values for block in (left, right) if block.is_valid]
                summaries.append(
                    summarise_links(link_fn(blocks[0], blocks[-1]), blocks)
                )
            yield pa.record_batch(list(np.hstack(summaries)), names=SUMMARY_FIELDS)

    def select_members(side: str) -> DataFrame:
        # Force a sort-merge join: near-duplicates compress so well that their on-disk size could trigger a broadcast.
        return blocks_df.select(
            F.col("block").alias(side), F.col("members").alias(f"{side}_members")
        ).hint("merge")

    with_left_df = pairs_df.join(select_members("left"), "left")
    is_same_block = F.col("left") == F.col("right")
    paired_members_df = with_left_df.join(select_members("right"), "right").select(
        F.col("left_members").alias("left"),
        F.when(~is_same_block, F.col("right_members")).alias("right"),
    )
    return paired_members_df.mapInArrow(compare_partition, SUMMARY_TYPE)


def label_components(nodes_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Add `component_id` and `n_links` to `nodes_df`, which has each `node`, its `copies` and their `first_id`.

    `component_id` is the smallest id in the connected component. `n_links` counts the rows directly linked to a single
    copy, including its exact duplicates.
    """
    summaries_df = stage(summaries_df)
    edges_df = (
        summaries_df.filter(F.col("node") != F.col("leader"))
        .select("node", "leader")
        .toDF("a", "b")
    )
    link_counts_df = summaries_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = stage(
        connected_components(edges_df)
        .join(link_counts_df, "node")
        .join(nodes_df.select("node", "first_id"), "node")
    )
    labels_df = with_group_aggregate(
        components_df, ["component"], F.min("first_id").alias("component_id")
    )
    return nodes_df.join(
        labels_df.select("node", "component_id", "n_links"), "node", "left"
    ).withColumns(
        {
            "component_id": F.coalesce("component_id", "first_id"),
            "n_links": F.zeroifnull("n_links") + F.col("copies") - 1,
        }
    )


def summarise_links(adjacency: np.ndarray, blocks: list[pa.StructArray]) -> np.ndarray:
    """Summarise the adjacency matrix of one or two blocks, with one column of `SUMMARY_FIELDS` per linked node."""
    nodes, copies = (
        [block.field(name).to_numpy() for block in blocks]
        for name in ("node", "copies")
    )
    if len(blocks) == 1:
        adjacency = np.triu(adjacency, 1)
        adjacency = adjacency | adjacency.T
        link_counts = [adjacency @ copies[0]]
        np.fill_diagonal(adjacency, link_counts[0] > 0)
    else:
        link_counts = [adjacency @ copies[1], copies[0] @ adjacency]
    roots = _find_component_roots(adjacency, nodes[0])
    summary = np.hstack([np.stack(fields) for fields in zip(nodes, roots, link_counts)])
    return summary[:, summary[-1] > 0]


def _find_component_roots(
    adjacency: np.ndarray, row_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the smallest row node in the component of each linked row and column, using breadth-first search."""
    row_roots, column_roots = (np.zeros(length, np.int64) for length in adjacency.shape)
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    for root_index in np.argsort(row_nodes):
        rows = [root_index] if unvisited_rows[root_index] else []
        while len(rows):
            unvisited_rows[rows], row_roots[rows] = False, row_nodes[root_index]
            columns = np.flatnonzero(unvisited_columns & adjacency[rows].any(axis=0))
            unvisited_columns[columns], column_roots[columns] = (
                False,
                row_nodes[root_index],
            )
            rows = np.flatnonzero(unvisited_rows & adjacency[:, columns].any(axis=1))
    return row_roots, column_roots

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.sources.workspace import materialize, stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one `(node, component)` row for each node of the undirected edges `(a, b)`.

    Each iteration maps every node to the node with the smallest hash among itself and its neighbours, then
    relabels the edges. The graph shrinks by a constant factor each time, so even a long path takes a logarithmic
    number of iterations. The first iteration uses the smallest id instead, which contracts a star centred on its
    smallest node in one step. Each component is labelled with the id of one of its nodes.
    """
    remaining_edges_df = materialize(edges_df.select("a", "b").distinct())
    mapping_dfs = []
    while not mapping_dfs or not remaining_edges_df.isEmpty():
        mapping_df = materialize(
            _choose_representatives(remaining_edges_df, seed=len(mapping_dfs))
        )
        mapping_dfs.append(mapping_df)
        contracted_df = _relabel_nodes(
            _relabel_nodes(remaining_edges_df, "a", mapping_df), "b", mapping_df
        ).filter(F.col("a") != F.col("b"))
        canonical_edges_df = contracted_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        remaining_edges_df = stage(canonical_edges_df.distinct())

    labels_df = mapping_dfs.pop()
    while mapping_dfs:
        labels_df = _relabel_nodes(mapping_dfs.pop(), "component", labels_df)
    return labels_df


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    endpoints = F.array("a", "b")
    priority = F.xxhash64(F.lit(seed), "candidate") if seed else F.col("candidate")
    return (
        edges_df.select(F.explode(endpoints).alias("node"), endpoints.alias("ends"))
        .select("node", F.explode("ends").alias("candidate"))
        .groupBy("node")
        .agg(F.min_by("candidate", priority).alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their labels from `mapping_df`, leaving unmapped ids unchanged."""
    labels_df = mapping_df.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    return (
        df.join(labels_df, column, "left")
        .withColumn(column, F.coalesce("new_name", column))
        .select(df.columns)
    )

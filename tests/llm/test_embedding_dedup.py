import math

import numpy as np
import pytest

from tests.llm.corpora import (
    sort_rows,
    groups_by_brute_force,
    collect_spec_rows,
    with_conflicting_columns,
)
from voltrail.llm import queries
from voltrail.llm.embedding_dedup import (
    SPACE_KEYS,
    RangeJoin,
    assign_cells,
    sample_pivots,
    embedding_groups,
)

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
]


def brute_force_embedding_groups(rows, min_cosine):
    def are_linked(i, j):
        (_, left, left_label), (_, right, right_label) = rows[i], rows[j]
        if left_label is None or left_label != right_label or len(left) != len(right):
            return False
        return (
            np.dot(left, right) / math.hypot(*left) / math.hypot(*right) >= min_cosine
        )

    groups = groups_by_brute_force([row[0] for row in rows], are_linked)
    return sort_rows(
        (row[0], n_links, component_id, row[0] == component_id)
        for row, (component_id, n_links) in zip(rows, groups)
    )


@pytest.mark.parametrize(
    "join",
    [
        RangeJoin(),
        RangeJoin(cell_vectors=12),
        RangeJoin(0.99, 5, 7, 6),
        RangeJoin(min_cosine=-0.2, cell_vectors=40),
        RangeJoin(cell_vectors=30, block_vectors=2),
    ],
)
def test_groups_match_brute_force_for_any_partitioning(spark, join):
    rng = np.random.default_rng(join.cell_vectors)
    dense_cluster = rng.normal(size=16) + rng.normal(scale=0.25, size=(150, 16))
    vectors = [*rng.normal(size=(200, 3)), *rng.normal(size=(150, 5)), *dense_cluster]
    rows = [
        (i * 7919 % 1009, vector.tolist(), i % 2) for i, vector in enumerate(vectors)
    ]
    rows += [
        rows[0],
        (2000, *rows[1][1:]),
        (2001, rows[2][1], None),
        (None, *rows[3][1:]),
    ]
    assert sort_rows(
        embedding_groups(spark.createDataFrame(rows, SCHEMA), join)
    ) == brute_force_embedding_groups(rows, join.min_cosine)


def test_invalid_vectors_are_unlinked_and_similarity_is_scale_invariant(spark):
    rows = [(i, vector, 0) for i, vector in enumerate(2 * INVALID_EMBEDDINGS)]
    scaled_rows = [(20, [1e300, 1e300], 0), (21, [1e-310, 1e-310], 0)]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows + scaled_rows, SCHEMA),
        "vector",
        "node",
        "kept",
        "n_links",
        "cell",
    )
    expected = [(i, 0, i, True) for i, _, _ in rows] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert sort_rows(embedding_groups(embeddings_df)) == sort_rows(expected)


def test_vectors_far_from_cell_boundaries_are_not_replicated():
    points = np.random.default_rng(0).normal(size=(5000, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    _, cell_membership = assign_cells(points, points[:100], radius=0.02)
    assert 1 < cell_membership.sum(axis=1).mean() < 1.3


def test_pivots_are_sampled_per_label(spark):
    rng = np.random.default_rng(0)
    clusters = np.eye(3)[:, None] + rng.normal(scale=0.05, size=(3, 2000, 3))
    clusters /= np.linalg.norm(clusters, axis=2, keepdims=True)
    rows = [
        (label, 3, vector.tolist())
        for label, cluster in enumerate(clusters)
        for vector in cluster
    ]
    vectors_df = spark.createDataFrame(
        rows, "label int, dimensions int, vector array<double>"
    )
    counts_df = (
        vectors_df.groupBy(*SPACE_KEYS).count().withColumnRenamed("count", "n_vectors")
    )

    pivot_rows = sample_pivots(
        vectors_df, counts_df, RangeJoin(cell_vectors=50, max_pivots=30)
    ).collect()
    for label, cluster in enumerate(clusters):
        pivots = np.array([row.vector for row in pivot_rows if row.label == label])
        home_cells, _ = assign_cells(cluster, pivots, radius=0.001)
        assert len(pivots) == 30 and np.bincount(home_cells).max() < len(cluster) / 5


def test_signed_zeros_are_treated_as_equal(spark):
    rows = [(1, [1.0, -0.0], 0), (2, [1.0, 0.0], 0), (3, [1.0, -0.0], 1)]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert sort_rows(embedding_groups(spark.createDataFrame(rows, SCHEMA))) == expected


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_matches_sql_spec(spark, large_corpus):
    result_df = queries.near_duplicate_embeddings(spark, large_corpus)
    assert sort_rows(result_df) == collect_spec_rows(
        "near_duplicate_embeddings", large_corpus
    )

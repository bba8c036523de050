"""Test the skew-resistant distributed primitives against plain Python reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import douglas_peucker
from tests.builders import (
    IGNITION_ON,
    combine_vehicle_histories,
    at,
    create_df,
    snapshot,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from voltrail.distributed import MAX_GROUP_ROWS_SETTING, polylines, runs, slices
from voltrail.distributed.components import connected_components
from voltrail.distributed.medians import with_median_input
from voltrail.distributed.neighbours import with_neighbours
from voltrail.distributed.steps import find_steps
from voltrail.operators.signals import drives
from voltrail.sources.workspace import materialize, stage

# Up to twenty vehicles, each a list of (hours since the previous snapshot, state, mileage, number of copies).
FLEETS = st.lists(
    st.lists(
        st.tuples(
            st.sampled_from([1, 6, 12, 24, 100]),
            st.sampled_from([IGNITION_ON, IGNITION_ON, "parked", None]),
            st.none() | st.integers(0, 9),
            st.integers(1, 2),
        ),
        min_size=1,
        max_size=15,
    ),
    min_size=10,
    max_size=20,
)


def build_periodic_snapshots(interval_seconds, count):
    return [
        snapshot(at("00:00") + timedelta(seconds=interval_seconds * step))
        for step in range(count)
    ]


def plain_runs(history):
    rows_by_run, run_id, was_in_run = defaultdict(list), 0, False
    for row in history:
        in_run = None if row["state"] is None else row["state"] == IGNITION_ON
        if in_run:
            run_id += was_in_run is False
            rows_by_run[run_id].append(row)
        was_in_run = in_run
    return [
        (
            run_id,
            rows[0]["ingestion_timestamp"],
            rows[-1]["ingestion_timestamp"],
            rows[-1]["mileage"],
        )
        for run_id, rows in rows_by_run.items()
        if len(rows) > 1
    ]


def plain_neighbours(history):
    def first_non_null_mileage(rows):
        return next(
            (row["mileage"] for row in rows if row["mileage"] is not None), None
        )

    return [
        (
            row["ingestion_timestamp"],
            first_non_null_mileage(history[:i][::-1]),
            first_non_null_mileage(history[i + 1 :]),
        )
        for i, row in enumerate(history)
    ]


def plain_steps(history):
    return [
        (a["ingestion_timestamp"], b["ingestion_timestamp"])
        for a, b in pairwise(history)
        if a["state"] != b["state"]
    ]


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(fleet=FLEETS)
def test_runs_neighbours_and_steps_match_sequential_reference(spark, fleet):
    histories, input_rows = defaultdict(list), []
    for vehicle_index, readings in enumerate(fleet):
        time = at("00:00")
        for hours, state, mileage, copies in readings:
            time += timedelta(hours=hours)
            histories[str(vehicle_index)].append(
                snapshot(time, state, vehicle_id=str(vehicle_index), mileage=mileage)
            )
            input_rows += histories[str(vehicle_index)][-1:] * copies

    def compute_expected(reference_fn):
        return [
            (vehicle_id, *row)
            for vehicle_id, history in histories.items()
            for row in reference_fn(history)
        ]

    sliced_df = slices.assign_slices(create_df(spark, reversed(input_rows)))
    rule = runs.RunRule(
        "drive",
        drives(),
        {"km": runs.Measure(runs.last, "mileage")},
        F.col("start_time") < F.col("end_time"),
    )
    runs_df = runs.find_runs(sliced_df, rule)
    assert_rows_equal(
        collect_sorted_rows(
            runs_df, "vehicle_id", "run_id", "start_time", "end_time", "km"
        ),
        compute_expected(plain_runs),
    )

    neighbours_df = with_neighbours(
        sliced_df, {"previous": F.col("mileage")}, {"next": F.col("mileage")}
    )
    assert_rows_equal(
        collect_sorted_rows(
            neighbours_df, "vehicle_id", "ingestion_timestamp", "previous", "next"
        ),
        compute_expected(plain_neighbours),
    )

    changes_df = find_steps(
        sliced_df, ["state"], ~F.col("earlier.state").eqNullSafe(F.col("later.state"))
    )
    assert_rows_equal(
        collect_sorted_rows(
            changes_df.selectExpr("vehicle_id", "earlier.time AS a", "later.time AS b")
        ),
        compute_expected(plain_steps),
    )


def test_slices_respect_size_limit_and_preserve_all_rows(spark, set_conf, monkeypatch):
    set_conf(MAX_GROUP_ROWS_SETTING, 100)
    monkeypatch.setattr(slices, "COPIES_PER_CHUNK", 64)
    fleet = {
        "quiet": build_periodic_snapshots(3_600, 48),
        "busy": build_periodic_snapshots(60, 500),
        "burst": build_periodic_snapshots(0.1, 500),
        "retried": build_periodic_snapshots(3_600, 5) + [snapshot("00:00")] * 500,
    }
    status_df = create_df(spark, combine_vehicle_histories(fleet))
    sliced_df = materialize(slices.assign_slices(status_df))

    slice_sizes = Counter(collect_sorted_rows(sliced_df, "vehicle_id", slices.SLICE))
    assert max(slice_sizes.values()) <= 100
    assert Counter(vehicle_id for vehicle_id, _ in slice_sizes) == {
        "quiet": 2,
        "busy": 9,
        "burst": 50,
        "retried": 1,
    }
    assert collect_sorted_rows(
        slices.explode_copies(sliced_df), *status_df.columns
    ) == collect_sorted_rows(status_df)


def test_small_sample_is_sufficient_to_slice_skewed_parquet_table(
    spark, tmp_path, set_conf
):
    set_conf(MAX_GROUP_ROWS_SETTING, 10_000)
    skewed_df = spark.range(100_000).selectExpr(
        "stack(3, 'dense', id * 100000, 'copied', 0L, string(id % 500), id * 1000000) AS (vehicle_id, micros)"
    )
    skewed_df.selectExpr(
        "vehicle_id", "timestamp_micros(micros) AS ingestion_timestamp"
    ).write.parquet(f"{tmp_path}/t")

    slice_sizes = slices.assign_slices(spark.read.parquet(f"{tmp_path}/t")).groupBy(
        "vehicle_id", slices.SLICE
    )
    slice_sizes = collect_sorted_rows(
        slice_sizes.agg(
            F.count("*").alias("rows"), F.sum(slices.COPIES).alias("stored")
        ),
        "rows",
        "stored",
    )

    assert max(row_count for row_count, _ in slice_sizes) <= 10_000
    assert sum(stored_count for _, stored_count in slice_sizes) == 300_000


def test_many_skewed_vehicles_do_not_affect_slices_of_other_vehicles(spark, set_conf):
    set_conf(MAX_GROUP_ROWS_SETTING, 30)
    skewed_df = spark.range(1_500 * 40).selectExpr(
        "string(id div 40) AS vehicle_id", "id % 40 AS seconds"
    )
    fleet_df = skewed_df.union(spark.range(24).selectExpr("'quiet'", "id * 3600"))
    sliced_df = slices.assign_slices(
        fleet_df.selectExpr(
            "vehicle_id", "timestamp_seconds(seconds) AS ingestion_timestamp"
        )
    )
    slice_counts = dict(
        sliced_df.groupBy("vehicle_id").agg(F.count_distinct(slices.SLICE)).collect()
    )
    assert slice_counts.pop("quiet") == 1 and set(slice_counts.values()) == {40}


def test_duplicates_are_collapsed_regardless_of_compression_ratio(spark, tmp_path):
    duplicates_df = spark.range(10_000_000).selectExpr(
        "'V' AS vehicle_id", "timestamp_seconds(0) AS ingestion_timestamp"
    )
    duplicates_df.write.parquet(f"{tmp_path}/t")
    assert collect_sorted_rows(
        slices.assign_slices(spark.read.parquet(f"{tmp_path}/t")), slices.COPIES
    ) == [(10_000_000,)]


def test_medians_are_exact_with_reduced_cardinality(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.lognormvariate(0, 2) for _ in range(size)]
        for size in (1, 2, 3, 10, 1_251, 120_000)
    }
    groups[4] = [1.0, 1.0, 1e9, 1e9]
    rows = [
        {"group": group_id, "row": row_index, "value": value}
        for group_id, values in groups.items()
        for row_index, value in enumerate(values)
    ]
    df = materialize(
        create_df(spark, rows, "group long, row long, value double").repartition(7)
    )

    grouped = with_median_input(df, ["group"], "value").groupBy("group")

    assert_rows_equal(
        collect_sorted_rows(grouped.agg(F.median("median_input"))),
        [(group_id, statistics.median(values)) for group_id, values in groups.items()],
    )
    assert (
        max(
            distinct_count
            for _, distinct_count in collect_sorted_rows(
                grouped.agg(F.count_distinct("median_input"))
            )
        )
        <= 125
    )


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = list(range(-30_000, 0))
    star = list(range(100, 140))
    edges = [
        *pairwise(chain),
        *((leaf, 100) for leaf in star),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [chain, star, [200, 201], [300]]


@pytest.mark.parametrize(
    "max_group_rows", [1_000_000, 600], ids=["in tasks", "long paths on Spark"]
)
def test_simplified_paths_match_douglas_peucker(spark, set_conf, max_group_rows):
    set_conf(MAX_GROUP_ROWS_SETTING, max_group_rows)
    rng = random.Random(3)
    random_walk = [(0.0, 0.0)]
    for _ in range(150):
        random_walk.append(
            (
                random_walk[-1][0] + rng.uniform(-1, 1),
                random_walk[-1][1] + rng.uniform(-1, 1),
            )
        )
    paths = {
        "point": [(1.0, 1.0)],
        "standing": [(1.0, 1.0)] * 5,
        "at the tolerance": [(0.0, 0.0), (0.5, 1.0), (0.0, 2.0)],
        "overshoot": [(0.0, 0.0), (0.0, 5.0), (0.0, 1.0)],
        "round trip with ties": [(0.0, 0.0)] * 40
        + [(3.0, 4.0)] * 10
        + [(4.0, 3.0)] * 10
        + [(0.0, 0.0)] * 40,
        "straight": [(step / 10, step / 5) for step in range(100)],
        "walk": random_walk,
    }
    rows = [
        (name, index + 1, *point)
        for name, path in paths.items()
        for index, point in enumerate(path)
    ]
    points_df = spark.createDataFrame(
        rows, "name string, point_number long, latitude double, longitude double"
    )

    expected = [
        (name, index + 1, *path[index])
        for name, path in paths.items()
        for index in douglas_peucker(path, 0.5)
    ]
    assert_rows_equal(
        collect_sorted_rows(polylines.simplify(materialize(points_df), ["name"], 0.5)),
        expected,
    )


STOPS = [(0.0, 0.0), (0.0, 3.0), (4.0, 1.0)]


@pytest.mark.parametrize(
    "max_group_rows", [1_000_000, 3_000], ids=["in tasks", "long paths on Spark"]
)
def test_simplified_repetitive_paths_match_douglas_peucker(
    spark, set_conf, monkeypatch, max_group_rows
):
    set_conf(MAX_GROUP_ROWS_SETTING, max_group_rows)
    monkeypatch.setattr(polylines, "MIN_PEELED_POINTS", 100)
    rng = random.Random(4)
    paths = {
        "laps": STOPS * 200,
        "laps with waits": [
            stop for stop in STOPS * 70 for _ in range(rng.randint(1, 5))
        ],
        "narrowing zigzag": [
            (step / 50, (-1) ** step * (700.0 - step) / 100) for step in range(600)
        ],
        "spiral": [
            (step / 50 * math.cos(step / 3), step / 50 * math.sin(step / 3))
            for step in range(600)
        ],
        "circle": [
            (9 * math.cos(step / 96), 9 * math.sin(step / 96)) for step in range(600)
        ],
    }
    rows = [
        (name, index + 1, *point)
        for name, path in paths.items()
        for index, point in enumerate(path)
    ]
    points_df = spark.createDataFrame(
        rows, "name string, point_number long, latitude double, longitude double"
    )

    expected = [
        (name, index + 1, *path[index])
        for name, path in paths.items()
        for index in douglas_peucker(path, 0.5)
    ]
    assert_rows_equal(
        collect_sorted_rows(polylines.simplify(materialize(points_df), ["name"], 0.5)),
        expected,
    )


def test_long_shuttle_route_simplifies_in_few_iterations(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        polylines, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    stop_col = F.lit([list(stop) for stop in STOPS])[(F.col("id") % 3).cast("int")]
    points_df = spark.range(1, 200_001).select(
        F.lit("shuttle"), "id", stop_col[0], stop_col[1]
    )

    simplified_df = polylines.simplify(
        points_df.toDF("name", *polylines.POINT_COLUMNS), ["name"], 0.5
    )

    assert simplified_df.count() == 200_000
    # Each iteration stages three tables and resolves 33,333 points, until fewer than 100,000 remain.
    assert len(staged_dfs) == 1 + 3 * 4

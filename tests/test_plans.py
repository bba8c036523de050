"""Test physical plans for scalability: scan and shuffle counts, pruning, pushdown and skew handling."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import IGNITION_ON, PLACES, at, create_df, snapshot, write_tables
from tests.comparison import collect_sorted_rows
from voltrail import charging_sessions, read_snapshots, trips
from voltrail.distributed import MAX_GROUP_ROWS_SETTING, ROWS_PER_TASK_SETTING
from voltrail.distributed.slices import replicate_intervals_per_slice, assign_slices
from voltrail.operators import homes, logs, routes
from voltrail.operators.enrichment import apply_lookup
from voltrail.plans.catalog import discover_queries
from voltrail.sources.schemas import (
    COORDINATE_COLUMNS,
    ENRICHMENT_COLUMNS,
    HOME_CHARGER_SCHEMA,
)
from voltrail.sources.snapshots import append_snapshots
from voltrail.sources.tables import read_status
from voltrail.sources.workspace import stage

QUERIES = discover_queries()
EVENT_LEVEL_QUERIES = [
    "trip_timeline",
    "day_timeline",
    "segment_details",
    "trip_charges",
    "trip_charging_stops",
]


@pytest.fixture
def plan_of(capsys, set_conf):
    """Return a function that captures a DataFrame's physical plan, with auto-broadcast off to simulate large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.maxMetadataStringLength", 1_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    """Return the partitioning keys of each shuffle, in reverse execution order."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange (.*?), [A-Z_]+, \[plan_id", plan)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "trips",
        "charging_sessions",
        "trip_log",
        "rolling_daily_stats",
        "phantom_drain",
        *EVENT_LEVEL_QUERIES,
    ],
)
def test_snapshots_are_scanned_once_and_shuffled_once_by_slice(
    spark, small_fleet, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_fleet))
    assert get_shuffle_keys(plan) == [["vehicle_id"], ["slice_start", "vehicle_id"]]
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "name",
    ["carry_location_fixes", "audit_status_quality", "label_snapshots", "home_events"],
)
def test_slice_join_does_not_reshuffle_snapshots(spark, small_fleet, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_fleet))
    join_to_scan_plan = plan[plan.index("Join") : plan.index("FileScan")]
    assert get_shuffle_keys(join_to_scan_plan) == [["slice_start", "vehicle_id"]]
    assert "Union" not in plan


@pytest.mark.parametrize(
    "name", ["trips", "battery_capacity_estimates", "home_events", "repaired_trips"]
)
def test_higher_parallelism_adds_no_shuffles(spark, tmp_path, plan_of, set_conf, name):
    set_conf(MAX_GROUP_ROWS_SETTING, 200)
    set_conf(ROWS_PER_TASK_SETTING, 2)
    rows = [
        snapshot("08:00", vehicle_id=str(vehicle_index)) for vehicle_index in range(100)
    ]
    plan = plan_of(QUERIES[name](spark, write_tables(tmp_path, vehicle_status=rows)))
    plan_above_scan = plan[: plan.index("FileScan")]
    assert [keys[0] for keys in get_shuffle_keys(plan_above_scan)] == [
        "vehicle_id",
        "slice_start",
    ]
    assert re.search(
        r"hashpartitioning\(slice_start#\d+, vehicle_id#\d+, 50\)", plan_above_scan
    )


@pytest.mark.parametrize("name", [*EVENT_LEVEL_QUERIES, "origin_destination_flows"])
def test_plan_avoids_redundant_collect_list(spark, small_fleet, plan_of, name):
    assert "collect_list" not in plan_of(QUERIES[name](spark, small_fleet))


def test_home_events_do_not_shuffle_by_location(spark, small_fleet, plan_of):
    plan = plan_of(QUERIES["home_events"](spark, small_fleet))
    assert not any(
        "band" in keys or "latitude" in keys for keys in get_shuffle_keys(plan)
    )
    assert (
        get_shuffle_keys(plan[: plan.index("FileScan")]).count(
            ["slice_start", "vehicle_id"]
        )
        == 1
    )


@pytest.mark.parametrize("name", ["latest_status", "monthly_vehicle_statement"])
def test_intermediate_results_are_reused_without_rescanning_source(
    spark, small_fleet, plan_of, name
):
    assert "vehicle_status.parquet" not in plan_of(QUERIES[name](spark, small_fleet))


def test_daily_slices_are_derived_without_file_scan(spark, small_fleet, plan_of):
    schema = "vehicle_id string, opens timestamp, closes timestamp"
    intervals_df = spark.createDataFrame(
        [("V", at("23:00"), at("2024-03-02T01:00"))], schema
    )
    replicated_df = replicate_intervals_per_slice(
        assign_slices(read_status(spark, small_fleet)), intervals_df
    )
    assert "FileScan" not in plan_of(replicated_df)
    assert collect_sorted_rows(replicated_df, "slice_start") == [
        (at("00:00"),),
        (at("2024-03-02T00:00"),),
    ]


def test_single_trip_route_prunes_date_partitions(spark, tmp_path, plan_of):
    times = [
        "07:29",
        "07:30",
        "23:50",
        "2024-03-02T00:20",
        "2024-03-02T00:21",
        "2024-03-03T00:00",
    ]
    append_snapshots(
        create_df(
            spark, [snapshot(time, place="A") for time in times] + [snapshot("09:00")]
        ),
        str(tmp_path),
    )
    route_df = routes.get_trip_positions(
        read_snapshots(spark, str(tmp_path)), "V", at("08:00"), at("23:50")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*<= 2024-03-02.*EqualTo\(vehicle_id,V\)",
        plan_of(route_df),
    )
    assert collect_sorted_rows(route_df, "ingestion_timestamp") == [
        (at(time),) for time in times[1:4]
    ]


def test_unused_trip_columns_are_pruned(spark, small_fleet, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", plan_of(QUERIES["daily_distance"](spark, small_fleet))
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "ingestion_timestamp",
        "vehicle_id",
        "mileage",
        "state",
    ]


def test_vehicle_filter_is_pushed_down_to_scan(spark, small_fleet, plan_of):
    status_df = read_status(spark, small_fleet)
    assert "EqualTo(vehicle_id,V)" in plan_of(
        logs.trip_detail(trips(status_df), "V", 1)
    )
    assert "EqualTo(vehicle_id,V)" in plan_of(
        charging_sessions(status_df).where("vehicle_id = 'V'")
    )


def test_recent_trips_avoid_global_sort(spark, small_fleet, plan_of):
    plan = plan_of(QUERIES["recent_trips"](spark, small_fleet))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_reading_selected_dates_prunes_other_partitions(spark, tmp_path, plan_of):
    append_snapshots(
        create_df(spark, [snapshot("08:00"), snapshot("2024-03-02T08:00")]),
        str(tmp_path),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*2024-03-02",
        plan_of(read_snapshots(spark, str(tmp_path), ["2024-03-02"])),
    )


@pytest.fixture
def skew_in_kilobytes(set_conf):
    """Lower the adaptive query execution (AQE) thresholds so that small tables trigger skew join handling."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 1.5)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


def test_route_join_splits_skewed_day(spark, skew_in_kilobytes):
    rows = [
        snapshot(
            at("00:00") + timedelta(seconds=step),
            IGNITION_ON,
            "A",
            vehicle_id=vehicle_id,
            mileage=step,
        )
        for step in range(3_000)
        for vehicle_id in ("pool", str(step % 100), str(step % 100 + 100))
    ]
    status_df = stage(create_df(spark, rows).repartition(16))
    route_points_df = routes.build_route_points(status_df, trips(status_df)).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = route_points_df.toArrow().to_pandas().groupby("task").size()
    assert partition_sizes.sum() == 9_000 and partition_sizes.max() < 2_000


def test_route_points_of_skewed_vehicle_are_spread_across_partitions_without_aqe(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(MAX_GROUP_ROWS_SETTING, 100)
    trip_rows = [
        snapshot(at("00:00") + timedelta(seconds=step), IGNITION_ON, "A", mileage=step)
        for step in range(3_000)
    ]
    status_df = stage(create_df(spark, trip_rows))

    route_points_df = routes.build_route_points(status_df, trips(status_df))
    partition_sizes = (
        route_points_df.select(F.spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
        .groupby("task")
        .size()
    )

    assert partition_sizes.sum() == 3_000 and partition_sizes.max() < 1_000


def test_home_zone_crossings_of_skewed_vehicle_are_spread_across_partitions_without_aqe(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(MAX_GROUP_ROWS_SETTING, 100)
    crossing_rows = [
        snapshot(
            at("00:00") + timedelta(seconds=step),
            latitude=48.0,
            longitude=2.0 + step % 2 / 100,
        )
        for step in range(3_000)
    ]
    home_charger_df = create_df(
        spark,
        [{"vehicle_id": "V", **PLACES["A"], "radius_m": 50.0}],
        HOME_CHARGER_SCHEMA,
    )

    crossings_df = homes.cut_crossings(
        create_df(spark, crossing_rows), homes.build_home_zones(home_charger_df)
    )
    partition_sizes = (
        crossings_df.select(F.spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
        .groupby("task")
        .size()
    )

    assert partition_sizes.sum() == 3_000 and partition_sizes.max() < 1_000


def test_lookup_join_splits_hot_key_and_distributes_null_keys(spark, skew_in_kilobytes):
    latitudes = [[0.0, None, step / 1_000][step % 3] for step in range(9_000)]
    rows = [
        snapshot(
            at("00:00") + timedelta(seconds=step), latitude=latitude, longitude=0.0
        )
        for step, latitude in enumerate(latitudes)
    ]
    addresses_df = create_df(
        spark, [{"latitude": 0.0, "longitude": 0.0, "city": "Nowhere"}]
    )
    lookup_df = stage(addresses_df.select(*COORDINATE_COLUMNS, *ENRICHMENT_COLUMNS))

    enriched_df = apply_lookup(
        create_df(spark, rows).repartition(16), lookup_df
    ).withColumn("task", F.spark_partition_id())
    cities_by_partition = enriched_df.toArrow().to_pandas().groupby("task").city

    assert cities_by_partition.count().sum() == 3_000
    assert cities_by_partition.size().max() < 1_500


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("backfill_over_nights", 3),
        ("charging_sites", 0),
        ("fleet_daily_activity", 0),
        ("forecast_battery_life", 0),
        ("polls_to_trips", 0),
        ("robust_efficiency_fit", 1),
        ("simplify_routes", 0),
        ("usage_profiles", 0),
    ],
)
def test_multi_step_queries_handle_empty_tables(spark, tmp_path, name, rows):
    assert len(QUERIES[name](spark, write_tables(tmp_path)).collect()) == rows

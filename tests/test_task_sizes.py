"""Test that task counts scale with input size and redundant passes are avoided, without changing results."""

import re
import uuid
from contextlib import contextmanager
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import IGNITION_ON, at, charging, create_df, snapshot, write_tables
from tests.comparison import assert_tables_equal, collect_sorted_rows
from voltrail.distributed import MAX_GROUP_ROWS_SETTING, ROWS_PER_TASK_SETTING
from voltrail.distributed.slices import assign_slices
from voltrail.jobs import derived, ingest, publish
from voltrail.jobs.backfill import run_backfill
from voltrail.jobs.compaction import compact_snapshots
from voltrail.models import ageing
from voltrail.models.profiles import usage_features
from voltrail.operators.battery import estimate_capacities
from voltrail.operators.trips import trips, trips_and_sessions
from voltrail.plans.catalog import discover_queries
from voltrail.settings import DEFAULTS
from voltrail.sources import versioned
from voltrail.sources.schemas import COORDINATE_COLUMNS, ENRICHMENT_COLUMNS
from voltrail.sources.snapshots import (
    append_snapshots,
    insert_missing,
    read_snapshots,
    with_status_date,
)
from voltrail.streaming.sequences import keep_trips
from voltrail.streaming.sinks import await_all


def build_commute_snapshots(vehicle_index, day):
    """Build five driving snapshots followed by five charging snapshots."""
    timestamps = [
        at("08:00") + timedelta(days=day, minutes=10 * step) for step in range(10)
    ]
    vehicle_id = str(vehicle_index)
    start_km = 1_000 * vehicle_index + 200 * day + 1
    driving_rows = [
        snapshot(
            time,
            IGNITION_ON,
            vehicle_id=vehicle_id,
            mileage=start_km + step * (vehicle_index + 1),
            soc=80.0 - 10 * step,
        )
        for step, time in enumerate(timestamps[:5])
    ]
    charging_rows = [
        charging(
            time,
            vehicle_id=vehicle_id,
            mileage=start_km + 150,
            soc=40.0 + 10 * step,
            charging_power=45.0 - vehicle_index,
        )
        for step, time in enumerate(timestamps[5:])
    ]
    return driving_rows + charging_rows


FLEET = [
    row
    for vehicle_index in range(30)
    for day in range(4)
    for row in build_commute_snapshots(vehicle_index, day)
]
ROWS_PER_TASK = 30
NUM_TASKS = len(FLEET) // ROWS_PER_TASK

ORDERED_SCAN_QUERIES = [
    "audit_status_quality",
    "battery_capacity_estimates",
    "battery_degradation_model",
    "label_snapshots",
    "monthly_vehicle_statement",
    "forecast_battery_life",
    "activity_calendar",
    "fleet_daily_activity",
    "charging_sessions",
    "recent_sessions",
    "day_timeline",
    "trip_charges",
    "trip_timeline",
]


@pytest.fixture
def status(spark, set_conf):
    """Return the fleet snapshots, with a group size limit low enough that `assign_slices` samples every row."""
    set_conf(MAX_GROUP_ROWS_SETTING, 200)
    return create_df(spark, FLEET)


@pytest.fixture
def large_joins(set_conf):
    """Simulate large joins: lower the rows per task and disable auto-broadcast and partition coalescing."""
    set_conf(ROWS_PER_TASK_SETTING, ROWS_PER_TASK)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)


@contextmanager
def stage_widths(spark):
    """Yield a list that is populated on exit with the task count of each stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts += [
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    ]


def get_vehicle_shuffle_partition_counts(plan):
    """Return the distinct partition counts of the shuffles in `plan` whose first key is `vehicle_id`."""
    return {
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(vehicle_id#.*?(\d+)\), [A-Z_]+,", plan
        )
    }


def test_merge_history_limits_rows_per_task(spark, status, set_conf, tmp_path):
    set_conf(ROWS_PER_TASK_SETTING, 200)
    table_path = tmp_path / "snapshots"

    assert ingest.merge_history(status.union(status), str(table_path)) == len(FLEET)
    assert ingest.merge_history(status, str(table_path)) == 0

    row_counts = [
        pq.read_metadata(file).num_rows for file in table_path.glob("*/*.parquet")
    ]
    assert len(row_counts) == 4 * 3 and max(row_counts) <= 200
    assert_tables_equal(
        read_snapshots(spark, str(table_path)), with_status_date(status)
    )


@pytest.mark.parametrize("name", ORDERED_SCAN_QUERIES)
def test_task_count_scales_with_snapshot_count(spark, set_conf, tmp_path, name):
    set_conf(MAX_GROUP_ROWS_SETTING, 200)
    query = discover_queries()[name]
    data_dir = write_tables(tmp_path, vehicle_status=FLEET)
    expected = query(spark, data_dir).toArrow()

    set_conf(ROWS_PER_TASK_SETTING, ROWS_PER_TASK)
    with stage_widths(spark) as task_counts:
        actual = query(spark, data_dir).toArrow()

    assert NUM_TASKS in task_counts
    assert_tables_equal(actual, expected)


def test_usage_features_scale_task_count_for_drives(spark, status, set_conf):
    expected = usage_features(*trips_and_sessions(status)).toArrow()

    set_conf(ROWS_PER_TASK_SETTING, ROWS_PER_TASK)
    features = usage_features(*trips_and_sessions(status))
    with stage_widths(spark) as task_counts:
        actual = features.toArrow()

    assert NUM_TASKS // 4 in task_counts and actual.num_rows == 30
    assert_tables_equal(actual, expected)


def test_initial_publish_skips_change_detection(
    spark, status, set_conf, tmp_path, monkeypatch
):
    set_conf(ROWS_PER_TASK_SETTING, ROWS_PER_TASK)
    for module in (derived, versioned):
        monkeypatch.delattr(module, "differing_groups")
    warehouse = publish.Warehouse.under(str(tmp_path))
    append_snapshots(status, warehouse.snapshots)

    published, _ = publish.publish_tables(spark, warehouse)

    assert published.old.isEmpty()
    assert_tables_equal(published.new, trips(status))


def test_vehicle_filter_is_used_only_for_small_batches(
    spark, status, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "snapshots")
    update_calls = []

    def record_update(_tables, _status, days, vehicle_days):
        update_calls.append(
            (
                len(days),
                None if vehicle_days is None else collect_sorted_rows(vehicle_days),
            )
        )

    monkeypatch.setattr(derived.DerivedTables, "update", record_update)
    for batch_df in (status, create_df(spark, [snapshot("07:00")])):
        append_snapshots(batch_df, table_path)
        await_all(
            [keep_trips(spark, table_path, str(tmp_path / "trips"), interval=None)]
        )

    assert update_calls == [(4, None), (1, [("V", "2024-03-01")])]


def test_compaction_writes_sorted_files_with_one_shuffle_and_one_sort(
    spark, status, tmp_path, monkeypatch, capsys
):
    for _ in range(2):
        append_snapshots(create_df(spark, reversed(FLEET)), str(tmp_path))
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    compact_snapshots(spark, str(tmp_path), DEFAULTS, file_rows=400)

    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)
    file_tables = [pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet")]
    sort_keys = [("vehicle_id", "ascending"), ("ingestion_timestamp", "ascending")]
    assert len(file_tables) == 4 * (2 + 2) and all(
        table.equals(table.sort_by(sort_keys)) for table in file_tables
    )
    assert_tables_equal(read_snapshots(spark, str(tmp_path)), with_status_date(status))


def test_existing_key_lookup_task_count_scales_with_key_count(
    spark, status, large_joins, tmp_path
):
    append_snapshots(status, str(tmp_path))
    with stage_widths(spark) as task_counts:
        assert (
            insert_missing(
                create_df(spark, [*FLEET[:40], snapshot("07:00")]), str(tmp_path)
            )
            == 1
        )
    assert NUM_TASKS in task_counts
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_backfill_task_count_scales_with_snapshot_count(spark, large_joins, tmp_path):
    raw_path = str(tmp_path / "raw")
    enriched_path = str(tmp_path / "enriched")
    coordinate = {"latitude": 48.0, "longitude": 2.0}
    append_snapshots(create_df(spark, [row | coordinate for row in FLEET]), raw_path)
    lookup_df = create_df(spark, [{**coordinate, "city": "A"}]).select(
        *COORDINATE_COLUMNS, *ENRICHMENT_COLUMNS
    )

    with stage_widths(spark) as task_counts:
        run_backfill(spark, raw_path, lookup_df, enriched_path, DEFAULTS)

    assert NUM_TASKS in task_counts
    assert collect_sorted_rows(
        versioned.read_latest_version(spark, enriched_path), "city"
    ) == [("A",)] * len(FLEET)


def test_capacity_estimates_sort_snapshots_once_and_scale_shuffle_partitions(
    status, large_joins, capsys
):
    estimates = estimate_capacities(status)
    estimates.explain()

    plan = capsys.readouterr().out
    assert len(re.findall(r"Sort \[slice_start.*ingestion_timestamp", plan)) == 1
    assert get_vehicle_shuffle_partition_counts(plan) == {NUM_TASKS // 4}
    forty_minutes_kwh = sorted(
        (45 - vehicle_index) * 40 / 60 for vehicle_index in range(30) for _ in range(4)
    )
    assert sorted(estimates.toArrow()["delivered_kwh"].to_pylist()) == pytest.approx(
        forty_minutes_kwh
    )


def test_forecast_materializes_summaries_separately_and_scales_partitions(
    spark, status, large_joins, monkeypatch, capsys
):
    history, plans = assign_slices(status), []
    tables = estimate_capacities(history), *trips_and_sessions(history)
    write_parquet = DataFrameWriter.parquet
    materialize = ageing.materialize

    def capture_plan(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return df

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: write_parquet(capture_plan(writer._df).write, path),
    )
    monkeypatch.setattr(ageing, "materialize", lambda df: materialize(capture_plan(df)))
    forecast = ageing.forecast_battery_life(history, *tables)

    assert get_vehicle_shuffle_partition_counts("".join(plans)) == {NUM_TASKS // 4}
    assert not any("SortMergeJoin" in plan and "Window" in plan for plan in plans)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert forecast.toArrow()["km_per_day"].to_pylist() == pytest.approx([200] * 30)


def test_activity_calendar_scales_shuffle_partitions(
    spark, large_joins, set_conf, tmp_path, capsys
):
    set_conf(MAX_GROUP_ROWS_SETTING, 200)
    discover_queries()["activity_calendar"](
        spark, write_tables(tmp_path, vehicle_status=FLEET)
    ).explain()
    assert get_vehicle_shuffle_partition_counts(capsys.readouterr().out) == {
        NUM_TASKS // 4
    }


def test_fleet_daily_activity_scales_shuffle_partitions(
    spark, large_joins, set_conf, tmp_path, capsys
):
    set_conf(MAX_GROUP_ROWS_SETTING, 200)
    activity_df = discover_queries()["fleet_daily_activity"](
        spark, write_tables(tmp_path, vehicle_status=FLEET)
    )
    activity_df.explain()

    assert get_vehicle_shuffle_partition_counts(capsys.readouterr().out) == {
        NUM_TASKS // 4
    }
    assert (
        collect_sorted_rows(activity_df, "active_vehicles", "session_count")
        == [(30, 30)] * 4
    )

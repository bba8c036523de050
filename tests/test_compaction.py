"""Tests for snapshot table compaction."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from tests.builders import at, charging, create_df, snapshot
from tests.comparison import assert_tables_equal, collect_sorted_rows
from voltrail import Settings
from voltrail.jobs.compaction import compact_snapshots, replaced_files
from voltrail.jobs.publish import Warehouse, publish_tables
from voltrail.sources import files
from voltrail.sources.snapshots import (
    append_snapshots,
    insert_missing,
    read_snapshots,
    with_status_date,
)

SETTINGS_AT_CUTOFF = Settings(as_of=at("2024-03-02T02:00"))
SETTLED = snapshot("23:59:59.999999", " Ω ", city="")
FRESH = snapshot("2024-03-02T00:00")
MARCH_FIRST = date(2024, 3, 1)


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with one closed and one open date partition, each with a row duplicated across two files."""
    for _ in range(2):
        append_snapshots(create_df(spark, [SETTLED, FRESH]), str(tmp_path))
    return str(tmp_path)


def assert_snapshots_equal(spark, table_path, expected_rows):
    assert_tables_equal(
        read_snapshots(spark, table_path),
        with_status_date(create_df(spark, expected_rows)),
    )


def test_compacts_closed_partitions_once_and_again_after_late_rows(spark, table):
    assert compact_snapshots(
        spark, table, Settings(as_of=at("2024-03-02T01:59:59"))
    ).isEmpty()
    assert collect_sorted_rows(compact_snapshots(spark, table, SETTINGS_AT_CUTOFF)) == [
        (MARCH_FIRST, 2, 2, 1, 1)
    ]
    assert compact_snapshots(spark, table, SETTINGS_AT_CUTOFF).isEmpty()
    assert_snapshots_equal(spark, table, [SETTLED, FRESH, FRESH])
    assert len(replaced_files(spark, table)) == 2

    late_row = snapshot("08:00")
    assert insert_missing(create_df(spark, [SETTLED, late_row]), table) == 1
    assert_snapshots_equal(spark, table, [SETTLED, late_row, FRESH, FRESH])
    append_snapshots(create_df(spark, [SETTLED]), table)
    assert collect_sorted_rows(compact_snapshots(spark, table, SETTINGS_AT_CUTOFF)) == [
        (MARCH_FIRST, 3, 3, 1, 2)
    ]
    assert_snapshots_equal(spark, table, [SETTLED, late_row, FRESH, FRESH])


def test_replaced_files_are_never_opened(spark, table):
    compact_snapshots(spark, table, SETTINGS_AT_CUTOFF)
    for path in replaced_files(spark, table):
        with open(path, "w") as file:
            file.write("deliberately damaged for the test")
    assert_snapshots_equal(spark, table, [SETTLED, FRESH, FRESH])


def test_interrupted_run_does_not_lose_or_duplicate_rows(spark, table, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_version", raise_interrupted)
        compact_snapshots(spark, table, SETTINGS_AT_CUTOFF)
    assert_snapshots_equal(spark, table, [SETTLED, FRESH] * 2)

    compact_snapshots(spark, table, SETTINGS_AT_CUTOFF)
    assert_snapshots_equal(spark, table, [SETTLED, FRESH, FRESH])


def test_small_target_size_splits_partition_into_multiple_files(spark, table):
    rows = [
        snapshot(at("00:00") + timedelta(seconds=i), vehicle_id=str(i % 50))
        for i in range(20_000)
    ]
    append_snapshots(create_df(spark, rows), table)
    report = compact_snapshots(
        spark, table, SETTINGS_AT_CUTOFF, file_rows=6_000
    ).first()
    assert report.rows_after == 20_001 and report.files_after == 4


def test_publishes_late_row_when_compaction_offsets_row_count_change(
    spark, table, tmp_path_factory
):
    warehouse = replace(
        Warehouse.under(str(tmp_path_factory.mktemp("warehouse"))), snapshots=table
    )
    append_snapshots(create_df(spark, [charging("08:00")]), table)
    publish_tables(spark, warehouse)

    compact_snapshots(spark, table, SETTINGS_AT_CUTOFF)
    append_snapshots(create_df(spark, [charging("09:00")]), table)

    _, sessions = publish_tables(spark, warehouse)
    assert collect_sorted_rows(sessions.new, "duration_minutes") == [(60,)]

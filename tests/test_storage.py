"""Tests for the snapshot table, versioned tables and the shared staging directory."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import at, create_df, snapshot
from tests.comparison import assert_tables_equal, collect_sorted_rows
from voltrail.sources import files, snapshots, workspace
from voltrail.sources.schemas import ADDRESS_COLUMNS, BASE_STATUS_SCHEMA, STATUS_COLUMNS
from voltrail.sources.versioned import (
    KEEP_VERSIONS_CONF_KEY,
    VersionedTable,
    partition_by_day,
    partition_by_hash,
    read_latest_version,
)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "table")


def create_events_df(spark, *rows):
    return spark.createDataFrame(
        [(key, at(f"2024-03-0{day}T12:00")) for key, day in rows],
        "key string, time timestamp",
    )


def read_keys(spark, location):
    return [
        key
        for (key,) in collect_sorted_rows(read_latest_version(spark, location), "key")
    ]


def test_snapshots_round_trip_and_are_partitioned_by_utc_date(spark, location):
    snapshots_df = create_df(
        spark,
        [
            snapshot("23:59:59.999999", " Ω ", postcode="007", city=""),
            *[snapshot("2024-03-02T00:00")] * 2,
        ],
    )
    snapshots.create_table(spark, location)
    assert snapshots.read_snapshots(spark, location).isEmpty()

    assert snapshots.append_snapshots(snapshots_df, location) == 3
    assert_tables_equal(
        snapshots.read_snapshots(spark, location).select(STATUS_COLUMNS), snapshots_df
    )
    assert collect_sorted_rows(
        snapshots.read_snapshots(spark, location, ["2024-03-01"]), "status_date"
    ) == [(date(2024, 3, 1),)]
    with pytest.raises(FileExistsError):
        snapshots.create_table(spark, location)


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (
            lambda df: df.withColumn("postcode", F.lit(7)),
            "postcode is int but must be string",
        ),
        (lambda df: df.drop("soc"), "soc is absent"),
        (
            lambda df: df.withColumn("colour", F.lit("red")),
            "colour is string but must be absent",
        ),
    ],
)
def test_append_rejects_schema_mismatch(spark, location, change, message):
    with pytest.raises(snapshots.SchemaMismatchError, match=message):
        snapshots.append_snapshots(
            change(create_df(spark, [snapshot("08:00")])), location
        )


def test_add_missing_columns_preserves_existing_columns_and_is_idempotent(spark):
    partial_schema_df = create_df(
        spark, [snapshot("08:00")], BASE_STATUS_SCHEMA
    ).withColumn("city", F.lit("A"))
    assert_tables_equal(
        snapshots.add_missing_columns(snapshots.add_missing_columns(partial_schema_df)),
        create_df(spark, [snapshot("08:00", city="A")]),
    )


def test_table_accepts_address_columns_only_after_schema_evolution(spark, location):
    old_row = snapshot("08:00")
    new_row = snapshot("09:00", city="A")
    snapshots.create_table(spark, location, BASE_STATUS_SCHEMA)
    snapshots.append_snapshots(
        create_df(spark, [old_row], BASE_STATUS_SCHEMA), location
    )
    with pytest.raises(snapshots.SchemaMismatchError):
        snapshots.append_snapshots(create_df(spark, [new_row]), location)

    assert snapshots.evolve_table_schema(spark, location) == ADDRESS_COLUMNS
    assert snapshots.evolve_table_schema(spark, location) == []

    snapshots.append_snapshots(create_df(spark, [new_row]), location)
    assert_tables_equal(
        snapshots.read_snapshots(spark, location).select(STATUS_COLUMNS),
        create_df(spark, [old_row, new_row]),
    )


def test_partition_overwrite_does_not_affect_other_partitions_or_existing_readers(
    spark, location
):
    table = VersionedTable(spark, location, partition_by_day("time"))
    table.replace(
        create_events_df(spark, ("a", 1), ("b", 2), ("c", 3)), properties={"first": 1}
    )
    previous_version_df = table.read()

    table.replace(
        create_events_df(spark, ("B", 2)), ["2024-03-02", "2024-03-03"], {"second": 2}
    )

    assert read_keys(spark, location) == ["B", "a"]
    assert previous_version_df.count() == 3
    assert VersionedTable(spark, location).properties == {"first": 1, "second": 2}
    assert [folder[-10:] for folder in table.superseded_folders()] == [
        "2024-03-02",
        "2024-03-03",
    ]


def test_failed_write_leaves_table_unchanged(spark, location):
    table = VersionedTable(spark, location, partition_by_day("time"))
    table.replace(create_events_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            table.read().withColumn(
                "key", F.raise_error(F.lit("executor lost")).cast("string")
            )
        )
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(create_events_df(spark, ("b", 2)), ["2024-03-01"])
    assert read_keys(spark, location) == ["a"]


def test_rejects_concurrent_write_and_partitioning_change(spark, location):
    first_writer, second_writer = (
        VersionedTable(spark, location, partition_by_hash(4, "key")) for _ in range(2)
    )
    first_writer.replace(create_events_df(spark, ("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.replace(create_events_df(spark, ("b", 1)))
    with pytest.raises(ValueError, match="4 buckets"):
        VersionedTable(spark, location, partition_by_hash(8, "key"))
    assert read_keys(spark, location) == ["a"]


def test_revise_rewrites_only_changed_partitions(spark, location):
    table = VersionedTable(spark, location, partition_by_day("time"))
    table.replace(create_events_df(spark, ("a", 1), ("a", 2), ("b", 2)))
    stale_df = table.read_placed(table.partitions).filter("key = 'a'")
    assert table.revise(
        stale_df, create_events_df(spark, ("a", 1), ("a", 3)), ["key", "time"]
    ) == ["2024-03-02", "2024-03-03"]
    assert_tables_equal(
        table.read(), create_events_df(spark, ("a", 1), ("b", 2), ("a", 3))
    )
    assert [folder[-10:] for folder in table.superseded_folders()] == ["2024-03-02"]


def test_configured_retention_expires_only_versions_from_current_writer(
    spark, location, set_conf
):
    VersionedTable(spark, location, partition_by_day("time")).replace(
        create_events_df(spark, ("from an earlier run", 1))
    )
    set_conf(KEEP_VERSIONS_CONF_KEY, 2)
    table = VersionedTable(spark, location, partition_by_day("time"))
    table.replace(create_events_df(spark, ("a", 1), ("lasting", 2)))
    for key in "bcd":
        previous_version_df = table.read()
        table.replace(create_events_df(spark, (key, 1)), ["2024-03-01"])

    assert read_keys(spark, location) == ["d", "lasting"]
    assert previous_version_df.count() == 2
    assert collect_sorted_rows(
        spark.read.parquet(*table.superseded_folders()), "key"
    ) == [("c",), ("from an earlier run",)]


def test_latest_version_is_resolved_without_directory_listing(spark, location):
    for version in range(1, 20):
        assert files.get_latest_version(spark, location) == version - 1
        files.publish_version(spark, location, version, {})


def test_cleanup_deletes_only_files_staged_within_context(spark):
    retained_df = workspace.stage(create_events_df(spark, ("a", 1)))
    with workspace.stages_released(spark):
        staged_files = workspace.stage(retained_df).inputFiles()
    assert staged_files and not any(files.exists(spark, file) for file in staged_files)
    assert retained_df.count() == 1


def test_empty_table_preserves_schema(spark, location):
    with pytest.raises(FileNotFoundError):
        read_latest_version(spark, location)
    VersionedTable(spark, location, partition_by_day("time")).replace(
        create_events_df(spark)
    )
    assert_tables_equal(read_latest_version(spark, location), create_events_df(spark))


def test_stage_writes_to_configured_checkpoint_dir(spark):
    staged_df = workspace.stage(create_events_df(spark, ("a", 1)))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    unconfigured_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(unconfigured_spark)

"""The snapshot table: append-only Parquet, partitioned by the UTC date of the poll.

Compacted partitions are stored in a nested versioned table, which tracks the appended files that it replaces.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from voltrail.distributed import scaled_shuffle_partitions
from voltrail.functions.clock import utc_date
from voltrail.sources import files
from voltrail.sources.schemas import (
    SNAPSHOT_KEY,
    STATUS_COLUMNS,
    STATUS_DATE_COLUMN,
    STATUS_SCHEMA,
    TIMESTAMP_COLUMN,
)
from voltrail.sources.versioned import VersionedTable, partition_by_day
from voltrail.sources.workspace import stage

SCHEMAS_DIR = "_schemas"
COMPACTED_DIR = "_compacted"
REPLACED_FILES_KEY = "replaced_files"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table schema."""


def validate_schema(rows: DataFrame, schema: StructType) -> None:
    """Raise if column names or types differ from `schema`. Columns are never cast, since casting can lose data."""
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    actual_types = dict(rows.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')} but must be {expected_types.get(name, 'absent')}"
        for name in expected_types | actual_types
        if expected_types.get(name) != actual_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def add_missing_columns(rows: DataFrame) -> DataFrame:
    """Align snapshots with the current schema, adding any missing columns as nulls."""
    missing_fields = [
        field for field in STATUS_SCHEMA if field.name not in rows.columns
    ]
    return rows.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    ).select(STATUS_COLUMNS)


def with_status_date(rows: DataFrame) -> DataFrame:
    """Add the partition column."""
    return rows.withColumn(STATUS_DATE_COLUMN, utc_date(TIMESTAMP_COLUMN))


def collect_distinct_dates(
    rows: DataFrame, time_column: str = TIMESTAMP_COLUMN
) -> list[str]:
    """Collect the sorted, distinct ISO dates. The result size depends on the date range, not the fleet size."""
    return sorted(
        day
        for (day,) in rows.select(utc_date(time_column).cast("string"))
        .distinct()
        .collect()
    )


def create_table(
    spark: SparkSession, location: str, schema: StructType = STATUS_SCHEMA
) -> None:
    """Create an empty snapshot table with the given schema, ready for batch and streaming reads."""
    if files.list_names(spark, location):
        raise FileExistsError(f"{location} is not empty")
    _publish_schema(spark, location, schema)


def get_table_schema(spark: SparkSession, location: str) -> StructType:
    """Return the table's latest stored schema, or `STATUS_SCHEMA` if it has none."""
    version = files.get_latest_version(spark, f"{location}/{SCHEMAS_DIR}")
    if version == 0:
        return STATUS_SCHEMA
    return StructType.fromJson(
        files.read_version(spark, f"{location}/{SCHEMAS_DIR}", version)
    )


def evolve_table_schema(spark: SparkSession, location: str) -> list[str]:
    """Add missing columns to the table schema and return their names. No data files are rewritten."""
    table_schema = get_table_schema(spark, location)
    missing_fields = [
        field for field in STATUS_SCHEMA if field.name not in table_schema.fieldNames()
    ]
    if missing_fields:
        _publish_schema(spark, location, StructType([*table_schema, *missing_fields]))
    return [field.name for field in missing_fields]


def rebalanced(rows: DataFrame) -> DataFrame:
    """Rebalance by date, so that small partitions get one file and large ones are split across tasks.

    A vehicle's rows are similar, so sorting them together improves compression on disk and in later shuffles.
    """
    return rows.hint("rebalance", STATUS_DATE_COLUMN).sortWithinPartitions(
        STATUS_DATE_COLUMN, *SNAPSHOT_KEY
    )


def append_snapshots(
    rows: DataFrame,
    location: str,
    arrange: Callable[[DataFrame], DataFrame] = rebalanced,
) -> int:
    """Validate rows against the table schema, append them, and return the number written.

    `arrange` receives the rows with `status_date` added and distributes them across write tasks.
    """
    schema = get_table_schema(rows.sparkSession, location)
    validate_schema(rows, schema)
    files.check_appendable(rows.sparkSession, location, by_file_sink=False)
    write_metrics = Observation()
    (
        arrange(with_status_date(rows.select(schema.fieldNames())))
        .observe(write_metrics, F.count("*").alias("rows"))
        .write.mode("append")
        .partitionBy(STATUS_DATE_COLUMN)
        .parquet(location)
    )
    return write_metrics.get["rows"]


def insert_missing(rows: DataFrame, location: str) -> int:
    """Append rows whose (vehicle, poll time) key is not yet in the table, and return the number inserted.

    Keys must be unique in `rows`. Only keys from the matching date partitions are read from the table, and a
    small batch is checked without shuffling them. The insert is idempotent, so an interrupted run can safely
    be retried.
    """
    spark = rows.sparkSession
    if files.exists(spark, location):
        rows = stage(rows)
        existing_keys = read_snapshots(
            spark, location, collect_distinct_dates(rows)
        ).select(SNAPSHOT_KEY)
        with scaled_shuffle_partitions(spark, existing_keys.count()):
            matched_keys = stage(
                existing_keys.join(rows, SNAPSHOT_KEY, "left_semi")
            ).distinct()
        rows = rows.join(matched_keys, SNAPSHOT_KEY, "left_anti")
    return append_snapshots(rows, location)


def read_snapshots(
    spark: SparkSession, location: str, days: Collection[str] | None = None
) -> DataFrame:
    """Read the table, or only the given ISO dates, with the current schema and `status_date`.

    Address columns are null for files written before those columns were added.
    """
    rows = read_appended(spark, location)
    compacted_table = open_compacted_table(spark, location)
    if replaced_files := compacted_table.properties.get(REPLACED_FILES_KEY):
        rows = rows.filter(~is_in_files(replaced_files))
    if days is not None:
        rows = filter_by_dates(rows, days)
    return (
        rows.unionByName(with_status_date(compacted_table.read(days)))
        if compacted_table.exists
        else rows
    )


def read_appended(spark: SparkSession, location: str) -> DataFrame:
    """Read the files appended to the table, including any that compaction has replaced."""
    rows = spark.read.schema(STATUS_SCHEMA).parquet(location)
    return rows if STATUS_DATE_COLUMN in rows.columns else with_status_date(rows)


def is_in_files(paths: Collection[str]) -> Column:
    """Return a predicate matching rows from the given appended files. Spark evaluates it before opening any file."""
    return F.expr(
        f"substring_index(_metadata.file_path, '/', -2) IN ({', '.join(map(repr, ['', *paths]))})"
    )


def open_compacted_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open the compacted part of the table, in which each file is sorted by vehicle and time."""
    return VersionedTable(
        spark,
        f"{location}/{COMPACTED_DIR}",
        partition_by_day(TIMESTAMP_COLUMN)._replace(order=tuple(SNAPSHOT_KEY)),
    )


def filter_by_dates(rows: DataFrame, days: Collection[str]) -> DataFrame:
    """Filter rows to the given ISO dates. Partition pruning skips all other dates."""
    return rows.filter(F.col(STATUS_DATE_COLUMN).cast("string").isin(list(days)))


def follow_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Read the table as a stream of appended rows."""
    schema = StructType([*STATUS_SCHEMA, StructField(STATUS_DATE_COLUMN, DateType())])
    return (
        spark.readStream.options(**files.UNLIMITED_FILE_AGE_OPTIONS)
        .schema(schema)
        .parquet(location)
        .select(STATUS_COLUMNS)
    )


def _publish_schema(spark: SparkSession, location: str, schema: StructType) -> None:
    schemas_dir = f"{location}/{SCHEMAS_DIR}"
    files.publish_version(
        spark,
        schemas_dir,
        files.get_latest_version(spark, schemas_dir) + 1,
        schema.jsonValue(),
    )

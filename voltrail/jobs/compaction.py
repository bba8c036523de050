"""Compact older snapshot partitions into a few large files, removing duplicates left by retried inserts.

The new files and the list of files they replace are committed atomically, so an interrupted run changes nothing and
concurrent appends are safe. `read_snapshots` skips replaced files. They remain in storage, where streams and
running jobs may still need them, until a retention job expires the paths listed by `replaced_files`.
"""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.distributed.day_files import distinct_in_files
from voltrail.session import with_setting
from voltrail.settings import Settings
from voltrail.sources.schemas import SNAPSHOT_KEY, STATUS_COLUMNS, STATUS_DATE_COLUMN
from voltrail.sources.snapshots import (
    REPLACED_FILES_KEY,
    open_compacted_table,
    is_in_files,
    read_appended,
    read_snapshots,
    with_status_date,
)
from voltrail.sources.versioned import PARTITION_COLUMN

DEFAULT_FILE_ROWS = 5_000_000


def compact_snapshots(
    spark: SparkSession,
    location: str,
    settings: Settings,
    file_rows: int = DEFAULT_FILE_ROWS,
) -> DataFrame:
    """Compact each eligible day that has appended files, and return its file and row counts before and after.

    A day is eligible once all of it is older than the backfill delay, and is recompacted if late rows arrive. Each
    file holds at most `file_rows` rows, and each task is sized to write about one file.
    """
    compacted = open_compacted_table(spark, location)
    file_dates = _list_appended_files(spark, location)
    eligible = {
        file
        for file, day in file_dates.items()
        if day < settings.settled_before.date().isoformat()
    }
    replaced = file_dates.keys() & compacted.properties.get(REPLACED_FILES_KEY, [])
    days = {file_dates[file] for file in eligible - replaced}

    # Filter on an explicit file list to exclude files appended concurrently.
    new_rows = read_appended(spark, location).filter(is_in_files(eligible - replaced))
    df = (
        new_rows.unionByName(with_status_date(compacted.read(days)))
        if compacted.exists
        else new_rows
    )
    if days:
        deduplicate = partial(
            distinct_in_files,
            partition=PARTITION_COLUMN,
            file_rows=file_rows,
            together=SNAPSHOT_KEY,
        )
        properties = {REPLACED_FILES_KEY: sorted(eligible | replaced)}
        with with_setting(spark, "spark.sql.files.maxRecordsPerFile", file_rows):
            compacted.replace(
                df.select(STATUS_COLUMNS), days, properties, arrange=deduplicate
            )
    return _count_files_and_rows(df, "before").join(
        _count_files_and_rows(read_snapshots(spark, location, days), "after"),
        STATUS_DATE_COLUMN,
    )


def replaced_files(spark: SparkSession, location: str) -> list[str]:
    """List the files and directories superseded by compaction, for a retention job to expire.

    Once they are deleted, only `read_snapshots` sees the full table. Streams must have consumed them by then.
    """
    compacted = open_compacted_table(spark, location)
    replaced = _list_appended_files(spark, location).keys() & compacted.properties.get(
        REPLACED_FILES_KEY, []
    )
    return [
        *(f"{location}/{file}" for file in sorted(replaced)),
        *compacted.superseded_folders(),
    ]


def _list_appended_files(spark: SparkSession, location: str) -> dict[str, str]:
    """Map each appended file's path, relative to the table, to its ISO partition date."""
    matches = (
        re.search(f"{STATUS_DATE_COLUMN}=([^/]+)/[^/]+$", path)
        for path in read_appended(spark, location).inputFiles()
    )
    return {match[0]: match[1] for match in matches if match}


def _count_files_and_rows(df: DataFrame, suffix: str) -> DataFrame:
    return (
        df.withColumn("file", F.input_file_name())
        .groupBy(STATUS_DATE_COLUMN)
        .agg(
            F.count_distinct("file").alias(f"files_{suffix}"),
            F.count("*").alias(f"rows_{suffix}"),
        )
    )

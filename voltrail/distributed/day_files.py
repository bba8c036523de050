"""Snapshot deduplication that reuses the shuffle and sort needed to lay out each day's output files."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltrail.distributed.slices import SLICE, assign_slices
from voltrail.functions.clock import DAY, period_number
from voltrail.sources.schemas import TIMESTAMP_COLUMN, VEHICLE_ID_COLUMN


def distinct_in_files(
    status: DataFrame,
    partition: str,
    file_rows: int,
    together: Sequence[str] = (VEHICLE_ID_COLUMN, SLICE),
) -> DataFrame:
    """Deduplicate snapshots into single-day partitions of up to about `file_rows` rows, sorted by vehicle and time.

    `partition` is the table's date partition column. A day's rows with equal `together` values go to the same file.
    """
    day = F.coalesce(period_number(TIMESTAMP_COLUMN, DAY), F.lit(0))
    files_per_day = {
        day_number: math.ceil(row_count / file_rows)
        for day_number, row_count in status.groupBy(day).count().collect()
    } or {0: 1}
    days = sorted(files_per_day, reverse=True)
    file_offsets = list(
        accumulate((files_per_day[day_number] for day_number in days), initial=0)
    )

    day_index = F.array_position(F.lit(days), day).cast("int")
    start_offset, end_offset = (
        F.element_at(F.lit(file_offsets), index) for index in (day_index, day_index + 1)
    )
    dedup_window = Window.partitionBy(
        partition, "file", VEHICLE_ID_COLUMN, SLICE
    ).orderBy(TIMESTAMP_COLUMN)
    return (
        assign_slices(status)
        .withColumn(
            "file", start_offset + F.pmod(F.hash(*together), end_offset - start_offset)
        )
        .repartitionById(file_offsets[-1], "file")
        .withColumn(
            "is_repeat",
            F.lag(TIMESTAMP_COLUMN)
            .over(dedup_window)
            .eqNullSafe(F.col(TIMESTAMP_COLUMN)),
        )
        .filter(~F.col("is_repeat"))
        .select(status.columns)
    )

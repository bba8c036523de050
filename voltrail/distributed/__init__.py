"""Distributed primitives that stay exact and parallel when data is skewed towards one vehicle, place or group."""

import math
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from voltrail.session import with_setting

MAX_GROUP_ROWS_SETTING = "spark.voltrail.maxGroupRows"
ROWS_PER_TASK_SETTING = "spark.voltrail.rowsPerTask"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def max_group_rows(spark: SparkSession) -> int:
    """Return the approximate per-task row limit for a single group. Affects performance, never results."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, "1000000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of snapshots to sort per task, regardless of table size. Never affects results."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "500000"))


def spread(rows: DataFrame, row_count: float, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `row_count` to bound rows per task.

    Adaptive query execution (AQE) coalesces partitions but never splits those of a window. Inputs too small to give
    every core a full task are left to AQE.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(row_count / get_rows_per_task(spark))
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
    ):
        return rows
    return rows.repartition(num_partitions, *keys)


def scaled_shuffle_partitions(
    spark: SparkSession, row_count: float
) -> AbstractContextManager[None]:
    """Return a context manager that raises the shuffle partition count as needed for `row_count` rows.

    Unlike `spread`, this still lets Spark broadcast the small side of a join and split skewed partitions.
    """
    num_partitions = math.ceil(row_count / get_rows_per_task(spark))
    if num_partitions <= int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)):
        return nullcontext()
    return with_setting(spark, SHUFFLE_PARTITIONS_SETTING, num_partitions)

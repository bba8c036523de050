"""Split vehicle histories into time slices of bounded size to limit data skew.

A window partitioned only by vehicle puts all its rows in one task, and a frequently polled vehicle can account for a
third of the table. Ordered computations on snapshots therefore run per vehicle and slice, then link the slices using
one or two boundary rows from each. A slice is normally a UTC day. Skewed vehicles use hours, minutes or seconds. If a
one-second slice is still too large, which only happens with duplicate rows, the duplicates are collapsed into a count.

The number of partitions scales with the size of the history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voltrail.distributed import max_group_rows, spread
from voltrail.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    period_number,
    period_start,
)
from voltrail.sources.schemas import SNAPSHOT_KEY, TIMESTAMP_COLUMN, VEHICLE_ID_COLUMN
from voltrail.sources.workspace import stage

SLICE = "slice_start"
COPIES = "copies"

# Key in the `slice_start` column metadata that stores the estimated snapshot count.
SNAPSHOTS = "snapshots"

# The next smaller width to try when a slice exceeds the row limit.
UNSPLITTABLE_WIDTH = 0
NEXT_SLICE_WIDTH = {DAY: HOUR, HOUR: MINUTE, MINUTE: SECOND, SECOND: UNSPLITTABLE_WIDTH}

SAMPLES_PER_FULL_SLICE = 200
COPIES_PER_CHUNK = 10_000

# Fraction of the tasks used for slice summaries, which have far fewer rows but are wider and sorted several times.
SUMMARY_FRACTION = 0.25


def assign_slices(status: DataFrame) -> DataFrame:
    """Add `slice_start` and `copies`, the number of source rows that each row represents.

    Duplicates may or may not be collapsed, so callers must handle both cases. Triggers one lightweight job over
    the two key columns, which also estimates the history size. Input that is already sliced is returned
    unchanged, so several operators can share that job.
    """
    if SLICE in status.columns:
        return status
    df = status.withColumn(COPIES, F.lit(1).cast("long"))
    daily_sizes = _estimate_period_sizes(df).filter(
        F.col("width") == NEXT_SLICE_WIDTH[DAY]
    )
    snapshot_count, has_oversized_days = daily_sizes.agg(
        F.sum(SNAPSHOTS), F.max("is_full")
    ).first()
    metadata = {SNAPSHOTS: round(snapshot_count or 0)}
    if not has_oversized_days:
        return df.select(
            "*", period_start(TIMESTAMP_COLUMN, DAY).alias(SLICE, metadata=metadata)
        )

    widths = _compute_slice_widths(df)
    unsplittable_vehicles = widths.filter(F.col("width") == UNSPLITTABLE_WIDTH)
    if not unsplittable_vehicles.isEmpty():
        deduplicated = _collapse_duplicates(
            status.join(unsplittable_vehicles, VEHICLE_ID_COLUMN, "left_semi")
        )
        df = df.join(unsplittable_vehicles, VEHICLE_ID_COLUMN, "left_anti").unionByName(
            deduplicated
        )
        widths = _compute_slice_widths(df)
    width = F.greatest(F.coalesce("width", F.lit(DAY)), F.lit(SECOND))
    slice_start = period_start(TIMESTAMP_COLUMN, width).alias(SLICE, metadata=metadata)
    return df.join(widths, VEHICLE_ID_COLUMN, "left").select(
        *status.columns, COPIES, slice_start
    )


def estimate_snapshot_count(df: DataFrame) -> int:
    """Return the source history's estimated snapshot count from the `slice_start` metadata, or 0 if unknown."""
    return df.schema[SLICE].metadata.get(SNAPSHOTS, 0) if SLICE in df.columns else 0


def spread_slices(
    history: DataFrame, keys: Sequence[str] = (VEHICLE_ID_COLUMN,)
) -> DataFrame:
    """Partition a history by slice and `keys` so that `slice_window` needs no additional shuffle."""
    return spread(history, estimate_snapshot_count(history), SLICE, *keys)


def spread_vehicles(summaries: DataFrame, history: DataFrame) -> DataFrame:
    """Partition a history's summaries, such as drives, for per-vehicle windows."""
    return spread(
        summaries,
        estimate_snapshot_count(history) * SUMMARY_FRACTION,
        VEHICLE_ID_COLUMN,
    )


def replicate_per_slice(history: DataFrame, per_vehicle: DataFrame) -> DataFrame:
    """Replicate each vehicle's rows across its slices so joins can reuse the `slice_window` partitioning."""
    return (
        history.select(SLICE, VEHICLE_ID_COLUMN)
        .distinct()
        .join(per_vehicle, VEHICLE_ID_COLUMN)
    )


def replicate_intervals_per_slice(
    history: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Replicate each interval (`opens` to `closes`) for every slice of its vehicle that it may overlap.

    Slices that start at midnight are generated from the date range. Intraday slices are looked up in the history;
    when no vehicle is skewed, Catalyst prunes that branch and its scan.
    """
    days = F.sequence(period_number("opens", DAY), period_number("closes", DAY))
    daily_intervals = intervals.withColumn("day", F.explode(days))
    intraday_matches = (
        history.filter(~F.col(SLICE).eqNullSafe(period_start(TIMESTAMP_COLUMN, DAY)))
        .groupBy(VEHICLE_ID_COLUMN, SLICE)
        .agg(F.max(TIMESTAMP_COLUMN).alias("last_time"))
        .withColumn("day", period_number(SLICE, DAY))
        .join(daily_intervals, [VEHICLE_ID_COLUMN, "day"])
        .filter(
            (F.col(SLICE) <= F.col("closes")) & (F.col("last_time") >= F.col("opens"))
        )
    )
    midnight_matches = daily_intervals.withColumn(
        SLICE, F.timestamp_seconds(F.col("day") * DAY)
    )
    return midnight_matches.unionByName(intraday_matches.drop("last_time")).drop("day")


def slice_window(keys: Sequence[str] = (VEHICLE_ID_COLUMN,)) -> WindowSpec:
    """Return a per-slice window ordered by timestamp. All windows with this spec share one shuffle and one sort.

    The slice is the first key because Spark sorts on that key's leading bytes, and VINs have common prefixes.
    """
    return Window.partitionBy(SLICE, *keys).orderBy(TIMESTAMP_COLUMN)


def previous_known(name: str, order: WindowSpec) -> Column:
    """Return a column's nearest non-null value before the current row."""
    return F.last(name, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )


def next_known(name: str, order: WindowSpec) -> Column:
    """Return a column's nearest non-null value after the current row.

    Uses `lead` because an unbounded following frame takes quadratic time and a descending window needs a second sort.
    """
    return F.expr(f"lead(`{name}`) IGNORE NULLS").over(order)


def is_repeat(keys: Sequence[str] = (VEHICLE_ID_COLUMN,)) -> Column:
    """Check whether a row duplicates the previous row. Duplicates share a timestamp and therefore a slice."""
    return (
        F.lag(TIMESTAMP_COLUMN)
        .over(slice_window(keys))
        .eqNullSafe(F.col(TIMESTAMP_COLUMN))
    )


def drop_duplicate_snapshots(
    history: DataFrame, keys: Sequence[str] = (VEHICLE_ID_COLUMN,)
) -> DataFrame:
    """Deduplicate snapshots. Afterwards, `copies` no longer accounts for all source rows."""
    flagged = spread_slices(history, keys).withColumn("is_repeat", is_repeat(keys))
    return flagged.filter(~F.col("is_repeat")).drop("is_repeat")


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy_index`.

    Large counts are chunked and repartitioned first. The partition count is explicit because adaptive query execution
    would coalesce the small unexploded input. If no duplicates were collapsed, Catalyst prunes that branch.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = F.col(COPIES)
    chunk_start = F.col("first_copy")
    single_rows = df.filter(copies == 1).withColumn("copy_index", F.lit(0).cast("long"))
    exploded_rows = (
        df.filter(copies > 1)
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_CHUNK))),
        )
        .repartition(num_partitions, *SNAPSHOT_KEY, "first_copy")
        .withColumn(
            "copy_index",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + COPIES_PER_CHUNK, copies) - 1
                )
            ),
        )
        .drop("first_copy")
    )
    return single_rows.unionByName(exploded_rows).drop(COPIES)


def _collapse_duplicates(status: DataFrame) -> DataFrame:
    value_columns = [
        F.any_value(name).alias(name)
        for name in status.columns
        if name not in SNAPSHOT_KEY
    ]
    return status.groupBy(SNAPSHOT_KEY).agg(F.count("*").alias(COPIES), *value_columns)


def _estimate_period_sizes(status: DataFrame) -> DataFrame:
    """Estimate `snapshots` per vehicle and period, with an `is_full` flag if oversized and the next `width` to try.

    Like a range partitioner, this uses a small sample. The sample only determines slice boundaries;
    every row is still processed.
    """
    limit = max_group_rows(status.sparkSession)
    fraction = min(1.0, SAMPLES_PER_FULL_SLICE / limit)
    periods = [
        F.struct(
            period_number(TIMESTAMP_COLUMN, width).alias("period"),
            F.lit(next_width).alias("width"),
        )
        for width, next_width in NEXT_SLICE_WIDTH.items()
    ]
    return (
        status.select(SNAPSHOT_KEY)
        .sample(fraction, seed=0)
        .select(VEHICLE_ID_COLUMN, F.inline(F.array(*periods)))
        .groupBy(VEHICLE_ID_COLUMN, "width", "period")
        .agg(
            (F.count("*") / fraction).alias(SNAPSHOTS),
            (F.count("*") > limit * fraction).alias("is_full"),
        )
    )


def _compute_slice_widths(status: DataFrame) -> DataFrame:
    """Compute the slice `width`, in seconds, for each vehicle whose daily slices exceed the row limit."""
    return stage(
        _estimate_period_sizes(status)
        .filter("is_full")
        .groupBy(VEHICLE_ID_COLUMN)
        .agg(F.min("width").alias("width"))
    )

"""Lag and lead lookups over a time-sliced history that work across any number of slice boundaries."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from voltrail.distributed.slices import (
    COPIES,
    SLICE,
    slice_window,
    next_known,
    previous_known,
    spread_slices,
    spread_vehicles,
    drop_duplicate_snapshots,
)
from voltrail.functions.numbers import zero_if_null
from voltrail.sources.schemas import TIMESTAMP_COLUMN, VEHICLE_ID_COLUMN


def with_neighbours(
    history_df: DataFrame,
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
    keys: Sequence[str] = (VEHICLE_ID_COLUMN,),
    keep_repeats: bool = False,
) -> DataFrame:
    """Add the previous (`before`) or next (`after`) non-null value of each expression.

    A window handles lookups within each slice. Values from other slices come from a table of per-slice boundary
    values, which is aggregated before its shuffle and joined on the window's existing partitioning.
    Rows are deduplicated unless `keep_repeats` is set, in which case a row's neighbour can be its own duplicate.
    """
    before, after = before or {}, after or {}
    lookups = {name: (F.max_by, previous_known) for name in before} | {
        name: (F.min_by, next_known) for name in after
    }
    df = history_df.withColumns({**before, **after})
    within_slice_window = slice_window(keys)
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)

    boundary_df = (
        df.groupBy(SLICE, *keys)
        .agg(
            *(
                _boundary_value(agg_fn, df.schema[name]).alias(name)
                for name, (agg_fn, _) in lookups.items()
            )
        )
        .transform(spread_vehicles, history_df)
        .select(
            *keys,
            SLICE,
            *(
                window_fn(name, cross_slice_window).alias(f"{name}_beyond")
                for name, (_, window_fn) in lookups.items()
            ),
        )
    )
    df = spread_slices(df, keys) if keep_repeats else drop_duplicate_snapshots(df, keys)
    # A hash join holds one row per slice and preserves the snapshots' time order, so later windows avoid another sort.
    return (
        df.withColumns(
            {
                name: window_fn(name, within_slice_window)
                for name, (_, window_fn) in lookups.items()
            }
        )
        .join(boundary_df.hint("shuffle_hash"), [SLICE, *keys], "left")
        .select(
            *history_df.columns,
            *(F.coalesce(name, f"{name}_beyond").alias(name) for name in lookups),
        )
    )


def timestamped_value(value: Column) -> Column:
    """Wrap a reading in a `(time, value)` struct so that neighbouring rows can compute its age. Nulls stay null."""
    return F.when(
        value.isNotNull(),
        F.struct(F.col(TIMESTAMP_COLUMN).alias("time"), value.alias("value")),
    )


def with_rows_before(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `rows_before`, the number of preceding stored rows with the same keys, including duplicates."""
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_slices_window = (
        Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(*preceding_frame)
    )
    offsets_df = (
        history_df.groupBy(*keys, SLICE)
        .agg(F.sum(COPIES).alias(COPIES))
        .select(
            *keys,
            SLICE,
            zero_if_null(F.sum(COPIES).over(preceding_slices_window)).alias(
                "slice_offset"
            ),
        )
    )
    return (
        spread_slices(history_df, keys)
        .withColumn(
            "row_offset",
            zero_if_null(
                F.sum(COPIES).over(slice_window(keys).rowsBetween(*preceding_frame))
            ),
        )
        .join(offsets_df, [SLICE, *keys], "left")
        .select(
            *history_df.columns,
            (F.col("slice_offset") + F.col("row_offset")).alias("rows_before"),
        )
    )


def _boundary_value(
    agg_fn: Callable[[Column, Column], Column], field: StructField
) -> Column:
    """Return a slice's first or last non-null value. Structs are aggregated field by field to avoid a sort."""
    value = F.col(field.name)
    value_timestamp = F.when(value.isNotNull(), F.col(TIMESTAMP_COLUMN))
    if not isinstance(field.dataType, StructType):
        return agg_fn(value, value_timestamp)
    field_aggs = [
        agg_fn(value[name], value_timestamp).alias(name)
        for name in field.dataType.fieldNames()
    ]
    return F.when(F.count(value_timestamp) > 0, F.struct(*field_aggs))

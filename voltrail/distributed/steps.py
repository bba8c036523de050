"""Detect sparse events by comparing consecutive snapshots.

A step is a row with two structs, `earlier` and `later`, each holding a snapshot's `time` and selected columns.
The snapshots are shuffled once, after which only matching steps and slice boundary rows are retained.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.distributed.slices import SLICE, slice_window, spread_slices
from voltrail.sources.schemas import TIMESTAMP_COLUMN, VEHICLE_ID_COLUMN


def find_steps(
    history: DataFrame, columns: Sequence[str], predicate: Column
) -> DataFrame:
    """Return the steps in a sliced history that match `predicate`. Duplicate rows count once."""
    return link_steps_across_slices(
        extract_slice_steps(history, columns, predicate), predicate
    )


def extract_slice_steps(
    history: DataFrame, columns: Sequence[str], predicate: Column
) -> DataFrame:
    """Extract the matching steps and the first and last rows from each slice independently."""
    snapshots = history.select(
        VEHICLE_ID_COLUMN,
        SLICE,
        TIMESTAMP_COLUMN,
        F.struct(F.col(TIMESTAMP_COLUMN).alias("time"), *columns).alias("later"),
    )
    steps = spread_slices(snapshots).select(
        VEHICLE_ID_COLUMN,
        SLICE,
        F.lag("later").over(slice_window()).alias("earlier"),
        "later",
        F.lead(TIMESTAMP_COLUMN).over(slice_window()).isNull().alias("ends_slice"),
    )
    return steps.filter(_is_slice_boundary() | predicate)


def link_steps_across_slices(cut: DataFrame, predicate: Column) -> DataFrame:
    """Add the steps that cross slice boundaries, then filter all steps by `predicate`.

    Only boundary rows share a vehicle's window partition. Interior steps are complete and stay partitioned by slice.
    """
    boundary_window = Window.partitionBy(
        VEHICLE_ID_COLUMN, F.when(~_is_slice_boundary(), F.col(SLICE))
    ).orderBy(SLICE, "ends_slice")
    linked = cut.select(
        VEHICLE_ID_COLUMN,
        SLICE,
        F.coalesce("earlier", F.lag("later").over(boundary_window)).alias("earlier"),
        "later",
    )
    return linked.filter((F.col("earlier.time") < F.col("later.time")) & predicate)


def fold_steps(cut: DataFrame) -> DataFrame:
    """Compact per-slice steps to each vehicle's latest snapshot, the only state needed to link later slices."""
    return (
        cut.filter("ends_slice")
        .groupBy(VEHICLE_ID_COLUMN)
        .agg(F.max(SLICE).alias(SLICE), F.max_by("later", SLICE).alias("later"))
        .withColumns(
            {
                "earlier": F.lit(None).cast(cut.schema["later"].dataType),
                "ends_slice": F.lit(True),
            }
        )
    )


def _is_slice_boundary() -> Column:
    return F.isnull("earlier") | F.col("ends_slice")

"""Sessionize sliced histories into runs of consecutive snapshots, such as drives, charges and idle periods.

1. `cut_pieces` shuffles the snapshots once, by vehicle and slice, and aggregates each slice into partial runs.
   Runs contained in one slice are filtered at this stage, so a noisy signal does not inflate the output.
2. `assign_run_ids` orders each vehicle's remaining partial runs and assigns their run IDs.
3. `merge_partial_runs` merges the partial runs that share a run ID.

Several kinds of run can be detected in the same pass.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voltrail.distributed.slices import (
    SLICE,
    slice_window,
    next_known,
    previous_known,
    spread_slices,
    spread_vehicles,
)
from voltrail.functions import ColumnOrName, as_column
from voltrail.sources.schemas import TIMESTAMP_COLUMN, VEHICLE_ID_COLUMN

RUN_KEY_COLUMNS = [VEHICLE_ID_COLUMN, "kind", "run_id"]
LANDMARK_COLUMNS = ["landmark_before", "landmark_after"]


class Measure(NamedTuple):
    """A run-level metric. `aggregate` is applied to the row values, then again to the partial results."""

    aggregate: Callable[[Column], Column]
    value: ColumnOrName


def first(value: Column) -> Column:
    """Return the first value in a run, even if it is null."""
    return F.min_by(value, "start_time")


def last(value: Column) -> Column:
    """Return the last value in a run, even if it is null."""
    return F.max_by(value, "start_time")


def first_known(value: Column) -> Column:
    """Return the earliest non-null value in a run."""
    return F.min_by(value, F.when(value.isNotNull(), F.col("start_time")))


def last_known(value: Column) -> Column:
    """Return the latest non-null value in a run."""
    return F.max_by(value, F.when(value.isNotNull(), F.col("start_time")))


@dataclass(frozen=True)
class RunRule:
    """Detection, aggregation and filter settings for one kind of run.

    Attributes:
        kind: Label written to the `kind` column.
        inside: Predicate for run membership. A run starts when it changes from false to true, or is true in a
            vehicle's first row. Null means unknown: the row is excluded, and the next row cannot start a run.
        measures: Metrics to compute, keyed by column name. Rules used together must define shared names identically.
        keep: Output filter on `start_time`, `end_time` and the measures. Filtered-out runs still consume a run ID.
        landmark: Value to look up in all snapshots around each run. The nearest non-null value at or before the
            start becomes `landmark_before`, and the nearest at or after the end becomes `landmark_after`. Only one
            of the rules used together can define a landmark.
    """

    kind: str
    inside: Column
    measures: Mapping[str, Measure]
    keep: Column
    landmark: Column | None = None


def find_runs(history: DataFrame, *rules: RunRule) -> DataFrame:
    """Return one row per reported run: vehicle, `kind`, `run_id`, `start_time`, `end_time`, measures and landmarks."""
    return link_partial_runs(cut_pieces(history, rules), rules)


def link_partial_runs(pieces: DataFrame, rules: Sequence[RunRule]) -> DataFrame:
    """Merge partial runs across slices and return the runs that pass their rule's filter."""
    return filter_reported_runs(
        merge_partial_runs(assign_run_ids(pieces), rules), rules
    )


def is_run_start_in_slice(in_run: Column) -> Column:
    """Check whether a row starts a run. Always false for a slice's first row, whose predecessor is unknown."""
    return F.coalesce(in_run & ~F.lag(in_run).over(slice_window()), F.lit(False))


def local_run(is_run_start: Column) -> Column:
    """Count the run starts within the slice, up to and including the current row."""
    return F.count_if(is_run_start).over(
        slice_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def cut_pieces(history: DataFrame, rules: Sequence[RunRule]) -> DataFrame:
    """Aggregate each slice independently into one partial run per `kind` and `local_run`.

    A slice's first and last partial runs are always retained because they may continue in adjacent slices. They record
    the boundary state in `begins_inside` and `ends_outside`. The first may be empty, with a null `start_time`.
    """
    in_run = F.col("inside")
    is_slice_start = F.col("heads_slice")
    is_slice_end = F.col("ends_slice")
    aggregates = [
        F.min("start_time").alias("start_time"),
        F.max("start_time").alias("end_time"),
        F.max(is_slice_start & in_run.eqNullSafe(True)).alias("begins_inside"),
        F.max(is_slice_end & in_run.eqNullSafe(False)).alias("ends_outside"),
        F.max(is_slice_end).alias("ends_slice"),
        *(
            measure.aggregate(F.when(in_run, F.col(name))).alias(name)
            for name, measure in _get_measures(rules).items()
        ),
    ]
    if _get_landmark(rules) is not None:
        aggregates += [
            first(F.col("landmark_before")).alias("landmark_before"),
            last(F.col("landmark_after")).alias("landmark_after"),
            F.any_value(F.when(is_slice_start, F.col("landmark_after")), True).alias(
                "first_landmark_of_slice"
            ),
            F.any_value(F.when(is_slice_end, F.col("landmark_before")), True).alias(
                "last_landmark_of_slice"
            ),
        ]
    partial_runs = (
        _select_run_rows(history, rules)
        .withColumn("start_time", F.when(in_run, F.col(TIMESTAMP_COLUMN)))
        .groupBy(SLICE, VEHICLE_ID_COLUMN, "kind", "local_run")
        .agg(*aggregates)
    )
    return partial_runs.filter(
        (F.col("local_run") == 0) | is_slice_end | _passes_rule_filter(rules)
    ).drop("ends_slice")


def assign_run_ids(pieces: DataFrame) -> DataFrame:
    """Add `runs_opened` (run starts since the previous partial run), its cumulative sum `run_id`, and `next_slice`."""
    window = _partial_run_window()
    local_run_id = F.col("local_run")
    starts_at_boundary = F.col("begins_inside") & F.lag("ends_outside", 1, True).over(
        window
    )
    link_columns = {
        "runs_opened": F.when(
            local_run_id == 0, starts_at_boundary.cast("long")
        ).otherwise(local_run_id - F.lag(local_run_id, 1, 0).over(window)),
        "next_slice": F.lead(SLICE).over(window),
    }
    if "landmark_before" in pieces.columns:
        previous_landmark = previous_known("last_landmark_of_slice", window)
        link_columns["last_landmark"] = F.coalesce(
            "last_landmark_of_slice", previous_landmark
        )
        link_columns["landmark_before"] = F.coalesce(
            "landmark_before", previous_landmark
        )
        link_columns["landmark_after"] = F.coalesce(
            "landmark_after", next_known("first_landmark_of_slice", window)
        )
    # Partition by vehicle only, so downstream per-vehicle computations can reuse the partitioning.
    linked = spread_vehicles(pieces.repartition(VEHICLE_ID_COLUMN), pieces).withColumns(
        link_columns
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return linked.withColumn("run_id", F.sum("runs_opened").over(cumulative_window))


def merge_partial_runs(partial_runs: DataFrame, rules: Sequence[RunRule]) -> DataFrame:
    """Merge partial runs by run ID, retaining the end state of the last one for `to_partial_runs`.

    Data after a run's `next_slice` cannot change it. `next_slice` is null for a vehicle's last run.
    """
    end_state_columns = ["next_slice", SLICE, "ends_outside"]
    aggregates = _run_aggregates(rules)
    if _get_landmark(rules) is not None:
        end_state_columns.append("last_landmark")
        aggregates += [
            first(F.col("landmark_before")).alias("landmark_before"),
            last(F.col("landmark_after")).alias("landmark_after"),
        ]
    return partial_runs.groupBy(RUN_KEY_COLUMNS).agg(
        *aggregates, *(F.max_by(name, SLICE).alias(name) for name in end_state_columns)
    )


def filter_reported_runs(runs: DataFrame, rules: Sequence[RunRule]) -> DataFrame:
    """Return the runs that satisfy `is_reported`."""
    return runs.filter(is_reported(rules))


def is_reported(rules: Sequence[RunRule]) -> Column:
    """Check whether a run is non-empty and passes its rule's filter."""
    return F.isnotnull("start_time") & _passes_rule_filter(rules)


def fold_pieces(pieces: DataFrame, rules: Sequence[RunRule]) -> DataFrame:
    """Compact partial runs into one state row per vehicle and kind, for assigning run IDs in later slices.

    The row holds the last run, which may still be open, and its run ID.
    """
    return to_partial_runs(
        merge_partial_runs(assign_run_ids(pieces), rules).filter(
            F.isnull("next_slice")
        ),
        rules,
    )


def to_partial_runs(runs: DataFrame, rules: Sequence[RunRule]) -> DataFrame:
    """Convert merged runs to partial runs that can be linked to later slices.

    `runs` must include the last run of each vehicle and kind.
    """
    landmarks = []
    if _get_landmark(rules) is not None:
        landmarks = [
            *LANDMARK_COLUMNS,
            F.when(F.lit(False), F.col("last_landmark")).alias(
                "first_landmark_of_slice"
            ),
            F.when(F.isnull("next_slice"), F.col("last_landmark")).alias(
                "last_landmark_of_slice"
            ),
        ]
    base_columns = [
        SLICE,
        VEHICLE_ID_COLUMN,
        "kind",
        F.col("run_id").alias("local_run"),
        F.lit(False).alias("begins_inside"),
    ]
    return runs.select(
        *base_columns,
        "ends_outside",
        "start_time",
        "end_time",
        *_get_measures(rules),
        *landmarks,
    )


def _select_run_rows(history: DataFrame, rules: Sequence[RunRule]) -> DataFrame:
    """Select the in-run rows and slice boundary rows for each kind, and add their `local_run`.

    Most snapshots belong to no run. Their measures are nulled before the shuffle, and they are filtered out after
    the first window.
    """
    window = slice_window()
    landmark = _get_landmark(rules)
    in_any_run = reduce(operator.or_, (rule.inside for rule in rules))
    input_columns = {
        name: F.when(in_any_run, as_column(measure.value))
        for name, measure in _get_measures(rules).items()
    }
    window_columns = {
        "heads_slice": F.lag(TIMESTAMP_COLUMN).over(window).isNull(),
        "ends_slice": F.lead(TIMESTAMP_COLUMN).over(window).isNull(),
    }
    memberships = []
    for rule in rules:
        in_run = F.col(f"inside_{rule.kind}")
        is_run_start = F.col(f"opens_{rule.kind}")
        input_columns[f"inside_{rule.kind}"] = rule.inside
        window_columns[f"opens_{rule.kind}"] = is_run_start_in_slice(in_run)
        kind = F.lit(rule.kind).alias("kind")
        memberships.append(
            F.struct(
                kind, in_run.alias("inside"), local_run(is_run_start).alias("local_run")
            )
        )
    if landmark is not None:
        input_columns["landmark"] = landmark
        window_columns["landmark_before"] = F.coalesce(
            "landmark", previous_known("landmark", window)
        )
        window_columns["landmark_after"] = F.coalesce(
            "landmark", next_known("landmark", window)
        )

    is_boundary = F.col("heads_slice") | F.col("ends_slice")
    return (
        history.select(
            VEHICLE_ID_COLUMN,
            SLICE,
            TIMESTAMP_COLUMN,
            *(value.alias(name) for name, value in input_columns.items()),
        )
        .transform(spread_slices)
        .withColumns(window_columns)
        .filter(
            reduce(
                operator.or_,
                (F.col(f"inside_{rule.kind}") for rule in rules),
                is_boundary,
            )
        )
        .withColumn("memberships", F.array(*memberships))
        .select("*", F.inline("memberships"))
        .filter(F.col("inside") | is_boundary)
    )


def _run_aggregates(rules: Sequence[RunRule]) -> list[Column]:
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        *(
            measure.aggregate(F.col(name)).alias(name)
            for name, measure in _get_measures(rules).items()
        ),
    ]


def _partial_run_window() -> WindowSpec:
    return Window.partitionBy(VEHICLE_ID_COLUMN, "kind").orderBy(SLICE, "local_run")


def _get_measures(rules: Sequence[RunRule]) -> dict[str, Measure]:
    return {name: measure for rule in rules for name, measure in rule.measures.items()}


def _get_landmark(rules: Sequence[RunRule]) -> Column | None:
    return next((rule.landmark for rule in rules if rule.landmark is not None), None)


def _passes_rule_filter(rules: Sequence[RunRule]) -> Column:
    return reduce(
        operator.or_, ((F.col("kind") == rule.kind) & rule.keep for rule in rules)
    )

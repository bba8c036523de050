"""Incremental trip processing: identify finalised trips and retain the state needed to resume open ones.

A trip can stay open for a long time: its destination may come from any later location fix, and an en-route charge may
end after the trip does. A trip is finalised by a *trip boundary*: a later, completed drive that starts a new trip after
all earlier runs have ended. The only state required is the runs since the last boundary and the trip count before it.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltrail.distributed import runs
from voltrail.distributed.slices import next_known
from voltrail.functions.numbers import zero_if_null
from voltrail.operators.segments import (
    with_segment_details,
    is_trip_start,
    run_order_window,
    segment_rule,
    start_fix,
)
from voltrail.operators.sessions import session_rule
from voltrail.settings import Settings
from voltrail.sources.schemas import VEHICLE_ID_COLUMN

# Start time of the last slice that can change a row. Null while the row is still open.
SETTLED_AT = "settled_at"


def resumable_rules(settings: Settings) -> list[runs.RunRule]:
    """Return the drive and charge run rules, with an extra measure that carries the prior trip count forward."""
    drive_rule = segment_rule(settings)
    state_measures = {"trips_before": runs.Measure(F.max, F.lit(None).cast("long"))}
    return [
        replace(drive_rule, measures={**drive_rule.measures, **state_measures}),
        session_rule(settings),
    ]


def finalise_runs(pieces: DataFrame, settings: Settings) -> DataFrame:
    """Merge partial runs, apply `with_segment_details` and add `settled_at`. Unreported runs have a null `kind`."""
    rules = resumable_rules(settings)
    run_window = run_order_window(VEHICLE_ID_COLUMN)
    history_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_end_time = F.max(F.when(F.isnotnull("kind"), F.col("end_time")))
    is_trip_boundary = is_trip_start(settings) & (
        F.col("start_time") > F.col("busy_until")
    )

    merged_runs = runs.merge_partial_runs(runs.assign_run_ids(pieces), rules)
    flagged_runs = merged_runs.withColumns(
        {"rule": F.col("kind"), "kind": F.when(runs.is_reported(rules), F.col("kind"))}
    )
    return (
        with_segment_details(flagged_runs, settings)
        .withColumn(
            "busy_until",
            latest_end_time.over(run_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "trips_before", zero_if_null(F.max("trips_before").over(history_window))
        )
        .withColumn("trip_id", F.col("trip_id") + F.col("trips_before"))
        .withColumn("break_completed_at", F.when(is_trip_boundary, F.col("next_slice")))
        .withColumn(SETTLED_AT, next_known("break_completed_at", run_window))
    )


def fold_trips(pieces: DataFrame, settings: Settings) -> DataFrame:
    """Compact `pieces` to a few partial runs per vehicle that yield the same open and future trips and sessions."""
    is_open = F.isnull(SETTLED_AT)
    finalised_trip_count = F.max(F.when(~is_open, F.col("trip_id"))).over(
        Window.partitionBy(VEHICLE_ID_COLUMN)
    )
    retained_runs = (
        finalise_runs(pieces, settings)
        .withColumn("trips_before", F.greatest("trips_before", finalised_trip_count))
        .filter(is_open & F.isnotnull("kind") | F.isnull("next_slice"))
        # A finalised last run is kept only to continue the numbering. Null its start time so it is not reported again.
        .withColumns(
            {
                "start_time": F.when(is_open, F.col("start_time")),
                "landmark_before": start_fix(),
            }
        )
        .withColumn("kind", F.col("rule"))
    )
    return runs.to_partial_runs(retained_runs, resumable_rules(settings))

"""Label raw snapshots with their segment, trip and charging session IDs for drill-down from the summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.distributed import runs
from voltrail.distributed.slices import (
    SLICE,
    slice_window,
    is_repeat,
    assign_slices,
    spread_slices,
    spread_vehicles,
)
from voltrail.operators.segments import (
    SEGMENT,
    with_segment_details,
    is_segment,
    segment_rule,
)
from voltrail.operators.sessions import CHARGE
from voltrail.operators.signals import charges, drives
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.schemas import SNAPSHOT_KEY, TIMESTAMP_COLUMN, VEHICLE_ID_COLUMN
from voltrail.sources.workspace import materialize


def label_snapshots(status: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return deduplicated snapshots with segment, trip and session IDs, plus segment and session start flags.

    Rows in runs filtered out as noise keep their run ID, which is absent from the summaries, and have no trip ID.
    """
    history = assign_slices(status)
    slice_labels = (
        history.select(
            *SNAPSHOT_KEY, SLICE, drives().alias(SEGMENT), charges().alias(CHARGE)
        )
        .transform(spread_slices)
        .withColumns(
            {
                "heads_slice": F.lag(TIMESTAMP_COLUMN).over(slice_window()).isNull(),
                "is_repeat": is_repeat(),
                **{
                    f"{kind}_opens": runs.is_run_start_in_slice(F.col(kind))
                    for kind in (SEGMENT, CHARGE)
                },
            }
        )
        .filter(~F.col("is_repeat"))
        .withColumns(
            {
                f"{kind}_number": runs.local_run(F.col(f"{kind}_opens"))
                for kind in (SEGMENT, CHARGE)
            }
        )
    )
    return slice_labels.join(
        _compute_slice_offsets(history, settings), [SLICE, VEHICLE_ID_COLUMN], "left"
    ).select(
        *SNAPSHOT_KEY,
        _is_run_start(SEGMENT).alias("is_segment_start"),
        _run_id(SEGMENT).alias("segment_id"),
        F.try_element_at("trip_of_segment", _run_id(SEGMENT)).alias("trip_id"),
        _is_run_start(CHARGE).alias("is_session_start"),
        _run_id(CHARGE).alias("session_id"),
    )


def _compute_slice_offsets(history: DataFrame, settings: Settings) -> DataFrame:
    """Compute each slice's starting run ID offset per run kind, and its map of segment IDs to trip IDs."""
    drive_rule = segment_rule(settings, with_places=False)
    charge_count_rule = runs.RunRule(CHARGE, charges(), measures={}, keep=F.lit(False))
    partial_runs = materialize(
        runs.assign_run_ids(runs.cut_pieces(history, [drive_rule, charge_count_rule]))
    )
    merged_runs = runs.merge_partial_runs(
        spread_vehicles(partial_runs, history), [drive_rule]
    )
    segments = with_segment_details(
        runs.filter_reported_runs(merged_runs, [drive_rule]), settings
    )

    def get_slice_start_value(kind: str, value: Column) -> Column:
        return F.max(F.when((F.col("kind") == kind) & (F.col("local_run") == 0), value))

    trip_entry = F.when(
        is_segment() & F.isnotnull("trip_id"), F.struct("run_id", "trip_id")
    )
    return (
        partial_runs.join(
            segments.select(*runs.RUN_KEY_COLUMNS, "trip_id"),
            runs.RUN_KEY_COLUMNS,
            "left",
        )
        .groupBy(VEHICLE_ID_COLUMN, SLICE)
        .agg(
            *(
                get_slice_start_value(kind, F.col("run_id")).alias(f"{kind}_offset")
                for kind in (SEGMENT, CHARGE)
            ),
            *(
                get_slice_start_value(kind, F.col("runs_opened") > 0).alias(
                    f"{kind}_opens_at_head"
                )
                for kind in (SEGMENT, CHARGE)
            ),
            F.map_from_entries(F.collect_list(trip_entry)).alias("trip_of_segment"),
        )
    )


def _is_run_start(kind: str) -> Column:
    return F.col(f"{kind}_opens") | (
        F.col("heads_slice") & F.col(f"{kind}_opens_at_head")
    )


def _run_id(kind: str) -> Column:
    return F.when(F.col(kind), F.col(f"{kind}_offset") + F.col(f"{kind}_number"))

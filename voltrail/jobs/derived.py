"""Incrementally maintain tables that depend on per-vehicle snapshot order: trips, sessions, home events and outages.

A late-arriving snapshot can extend, split, renumber or remove earlier results, so these tables cannot be append-only.
To avoid recomputing them from the full history, two small state tables are stored alongside the results:

- `_digests` holds partial aggregates (digests): a few rows per vehicle and day.
- `_openings` holds checkpoints at three recent dates: a few rows per vehicle that summarize all its earlier digests.

An update recomputes the digests of the changed days. Each vehicle whose digests differ is reprocessed from its latest
checkpoint before the first difference, and only result partitions with changed rows are rewritten. The cost therefore
depends on how many vehicles changed and how late the data is, not on the length of the history.

The digests are committed last, so retrying an interrupted update detects the same differences and completes
the work. Changing the settings or chargers requires new tables.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from copy import copy
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.distributed import runs, steps
from voltrail.distributed.slices import SLICE, assign_slices
from voltrail.functions.clock import utc_date
from voltrail.operators import homes, outages
from voltrail.operators.open_trips import (
    SETTLED_AT,
    fold_trips,
    resumable_rules,
    finalise_runs,
)
from voltrail.operators.segments import TRIP_KEY
from voltrail.operators.sessions import (
    CHARGE,
    SESSION_KEY,
    session_columns,
    session_rule,
)
from voltrail.operators.trips import aggregate_trips
from voltrail.settings import Settings
from voltrail.sources.schemas import STATUS_SCHEMA, TIMESTAMP_COLUMN, VEHICLE_ID_COLUMN
from voltrail.sources.versioned import (
    PARTITION_COLUMN,
    VersionedTable,
    partition_by_day,
    partition_by_value,
    differing_groups,
)
from voltrail.sources.workspace import stage, stages_released

# Days are ISO date strings, which sort after the empty string and before the name of the undated partition.
DAY = "day"
FULL_HISTORY_START = ""

Transform = Callable[[DataFrame], DataFrame]


class OutputTable(NamedTuple):
    """A result table's location, key columns, and the transform that merges digests into rows with `settled_at`."""

    location: str
    keys: Sequence[str]
    link: Transform


@dataclass(frozen=True)
class Derivation:
    """A batch operator split into stages that can run incrementally.

    Attributes:
        cut: Aggregates sliced snapshots into digests, independently for each day.
        fold: Compacts a vehicle's digests into a few rows that produce the same provisional and future results.
        outputs: The result tables. The digests and checkpoints are stored under the first table's location.
    """

    cut: Transform
    fold: Transform
    outputs: Sequence[OutputTable]


def trips_derivation(
    trips_table: str, sessions_table: str | None, settings: Settings
) -> Derivation:
    """Build the derivation for trips, including ongoing ones, and optionally charging sessions from the same digests."""

    def build_trips(digests: DataFrame) -> DataFrame:
        return aggregate_trips(
            finalise_runs(digests, settings).filter(F.isnotnull("kind")),
            settings,
            keep=[SETTLED_AT],
        )

    def build_sessions(digests: DataFrame) -> DataFrame:
        charges = finalise_runs(digests, settings).filter(F.col("kind") == CHARGE)
        return charges.select(VEHICLE_ID_COLUMN, *session_columns(settings), SETTLED_AT)

    outputs = [OutputTable(trips_table, TRIP_KEY, build_trips)]
    if sessions_table:
        outputs.append(OutputTable(sessions_table, SESSION_KEY, build_sessions))
    build_digests = partial(runs.cut_pieces, rules=resumable_rules(settings))
    return Derivation(build_digests, partial(fold_trips, settings=settings), outputs)


def sessions_derivation(location: str, settings: Settings) -> Derivation:
    """Build the derivation for charging sessions only. Ongoing sessions reflect the data received so far."""
    rules = [session_rule(settings)]

    def build_sessions(digests: DataFrame) -> DataFrame:
        sessions = runs.link_partial_runs(digests, rules)
        return sessions.select(
            VEHICLE_ID_COLUMN,
            *session_columns(settings),
            F.col("next_slice").alias(SETTLED_AT),
        )

    build_digests, fold_digests = (
        partial(func, rules=rules) for func in (runs.cut_pieces, runs.fold_pieces)
    )
    return Derivation(
        build_digests,
        fold_digests,
        [OutputTable(location, SESSION_KEY, build_sessions)],
    )


def home_events_derivation(location: str, chargers: DataFrame) -> Derivation:
    """Build the derivation for home arrivals and departures. Assumes that `chargers` does not change."""

    def build_events(digests: DataFrame) -> DataFrame:
        return homes.merge_daily_crossings(digests).withColumn(
            SETTLED_AT, F.col("event_time")
        )

    build_digests = partial(homes.cut_crossings, zones=homes.build_home_zones(chargers))
    return Derivation(
        build_digests,
        steps.fold_steps,
        [OutputTable(location, [VEHICLE_ID_COLUMN, "event_time"], build_events)],
    )


def outages_derivation(location: str, settings: Settings) -> Derivation:
    """Build the derivation for closed outages and each vehicle's last-seen record, used to derive ongoing outages."""

    def build_closed_outages(digests: DataFrame) -> DataFrame:
        return outages.find_closed_outages(digests, settings).withColumn(
            SETTLED_AT, F.col("resumed_at")
        )

    def build_last_seen(digests: DataFrame) -> DataFrame:
        return outages.get_last_seen(digests).withColumn(
            SETTLED_AT, F.lit(None).cast("timestamp")
        )

    closed_outages = OutputTable(
        location, [VEHICLE_ID_COLUMN, "last_seen"], build_closed_outages
    )
    last_seen = OutputTable(
        f"{location}/_sightings", [VEHICLE_ID_COLUMN], build_last_seen
    )
    return Derivation(
        partial(outages.cut_silences, settings=settings),
        steps.fold_steps,
        [closed_outages, last_seen],
    )


class _ChangeSet(NamedTuple):
    """The inputs to an incremental update.

    Attributes:
        days: The days whose digests were recomputed.
        digests: All current digests for those days.
        resumed: The vehicles whose digests changed, each with the checkpoint date to resume from in `since`.
        starts: The distinct values of `since`.
        openings: The checkpoint table as it was before the update.
    """

    days: set[str]
    digests: DataFrame
    resumed: DataFrame
    starts: set[str]
    openings: VersionedTable


class DerivedTables:
    """A derivation's `results` tables, created empty if missing, and the state used to update them incrementally."""

    def __init__(self, spark: SparkSession, derivation: Derivation) -> None:
        self._spark, self._derivation = spark, derivation
        base_path = derivation.outputs[0].location
        self._digests = VersionedTable(
            spark, f"{base_path}/_digests", partition_by_value(DAY)
        )
        self._openings = VersionedTable(
            spark, f"{base_path}/_openings", partition_by_value(DAY)
        )
        self.results = [
            VersionedTable(spark, output.location, partition_by_day(SETTLED_AT))
            for output in derivation.outputs
        ]
        if not self._digests.exists:
            self._create_tables()

    @property
    def progress(self) -> Mapping[str, Any]:
        """The progress metadata committed by the last completed update."""
        return self._digests.properties

    def update(
        self,
        snapshots: DataFrame,
        days: Collection[str],
        vehicle_days: DataFrame | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> list[list[str]]:
        """Process the snapshots for the given days and return the rewritten partitions of each result table.

        `snapshots` must cover `days` in full. `vehicle_days` optionally lists which vehicles changed on which `day`.
        """
        with stages_released(self._spark):
            history, stored = assign_slices(snapshots), self._digests.read(days)
            stale, unaffected = stored, stored.limit(0)
            if vehicle_days is not None:
                history = history.withColumn(DAY, day_of(TIMESTAMP_COLUMN)).join(
                    vehicle_days, [VEHICLE_ID_COLUMN, DAY], "left_semi"
                )
                stale, unaffected = (
                    stored.join(vehicle_days, [VEHICLE_ID_COLUMN, DAY], how)
                    for how in ("semi", "anti")
                )
            recomputed = stage(
                self._derivation.cut(history).withColumn(DAY, day_of(SLICE))
            )
            updated_digests = recomputed.unionByName(unaffected)

            all_days_new = set(days).isdisjoint(self._digests.partitions)
            changed_groups = (
                recomputed
                if all_days_new
                else differing_groups(stale, recomputed, [VEHICLE_ID_COLUMN, DAY])
            )
            first_changes = changed_groups.groupBy(VEHICLE_ID_COLUMN).agg(
                F.min(DAY).alias(DAY)
            )
            usable_checkpoints = F.filter(
                F.lit([FULL_HISTORY_START, *self._openings.partitions]),
                lambda checkpoint: checkpoint <= F.col(DAY),
            )
            resume_points = stage(
                first_changes.select(
                    VEHICLE_ID_COLUMN, F.array_max(usable_checkpoints).alias("since")
                )
            )
            resume_dates = {
                since for (since,) in resume_points.select("since").distinct().collect()
            }
            changes = _ChangeSet(
                set(days),
                updated_digests,
                resume_points,
                resume_dates,
                copy(self._openings),
            )

            # The tables are independent, so their jobs run concurrently.
            with ThreadPoolExecutor() as pool:

                def submit(func: Callable, *args: Any) -> Future:
                    return pool.submit(
                        copy_context().run,
                        inheritable_thread_target(self._spark)(func),
                        *args,
                    )

                result_futures = [
                    submit(self._relink, changes, *pair)
                    for pair in zip(self._derivation.outputs, self.results)
                ]
                checkpoint_future = submit(self._renew_openings, changes)
                self._digests.replace(
                    updated_digests,
                    days,
                    progress,
                    publish_after=[*result_futures, checkpoint_future],
                )
        return [future.result() for future in result_futures]

    def _relink(
        self, changes: _ChangeSet, output: OutputTable, table: VersionedTable
    ) -> list[str]:
        """Recompute each changed vehicle's results from its checkpoint onward."""
        if not changes.starts:
            return []
        digests = (
            self._pieces(changes, changes.starts)
            .join(changes.resumed, VEHICLE_ID_COLUMN)
            .filter(_is_needed_for_resume())
        )
        if not table.partitions:
            table.replace(output.link(digests), unstored=[SETTLED_AT])
            return table.partitions
        recent = table.read_placed(
            [name for name in table.partitions if name >= min(changes.starts)]
        )
        stale = recent.join(changes.resumed, VEHICLE_ID_COLUMN).filter(
            F.col(PARTITION_COLUMN) >= F.col("since")
        )
        return table.revise(
            stale, stage(output.link(digests)), output.keys, unstored=[SETTLED_AT]
        )

    def _renew_openings(self, changes: _ChangeSet) -> None:
        """Rebuild changed vehicles' checkpoints after their resume date, and create new checkpoints for all vehicles."""
        existing_dates = set(changes.openings.partitions)
        target_dates = get_checkpoint_dates(
            changes.days.union(self._digests.partitions)
        )
        base_dates = {
            checkpoint: max(
                candidate
                for candidate in (FULL_HISTORY_START, *existing_dates)
                if candidate <= checkpoint
            )
            for checkpoint in target_dates
            if checkpoint not in existing_dates
            or any(resume_date < checkpoint for resume_date in changes.starts)
        }
        if not base_dates:
            return

        base_date_map = F.map_from_arrays(
            F.lit([*base_dates]), F.lit([*base_dates.values()])
        )
        checkpoint_inputs = (
            self._pieces(changes, changes.starts.union(base_dates.values()))
            .join(changes.resumed, VEHICLE_ID_COLUMN, "left")
            .select("*", F.explode(base_date_map).alias("opens", "base"))
            .withColumn("since", F.least("since", "base"))
            .filter(
                _is_needed_for_resume()
                & (F.col("is_opening") | (F.col(DAY) < F.col("opens")))
            )
        )
        # Use a composite key to fold each (vehicle, checkpoint date) separately. Refolding a checkpoint is a no-op.
        folded = self._derivation.fold(
            checkpoint_inputs.withColumn(
                VEHICLE_ID_COLUMN, F.struct(VEHICLE_ID_COLUMN, "opens")
            )
        )
        checkpoints = folded.withColumns(
            {
                DAY: F.col(VEHICLE_ID_COLUMN)["opens"],
                VEHICLE_ID_COLUMN: F.col(VEHICLE_ID_COLUMN)[VEHICLE_ID_COLUMN],
            }
        )
        self._openings.replace(
            checkpoints, base_dates.keys() | (existing_dates - target_dates)
        )

    def _pieces(self, changes: _ChangeSet, resume_dates: set[str]) -> DataFrame:
        """Return the checkpoints at `resume_dates` and all digests from the earliest date on, with `changes` applied."""
        unchanged = self._digests.read(
            {day for day in self._digests.partitions if day >= min(resume_dates)}
            - changes.days
        )
        # A union keeps the column metadata of its left side, and the new digests carry this update's size estimate.
        digests = changes.digests.unionByName(unchanged).withColumn(
            "is_opening", F.lit(False)
        )
        return digests.unionByName(
            changes.openings.read(resume_dates).withColumn("is_opening", F.lit(True))
        )

    def _create_tables(self) -> None:
        empty_history = assign_slices(
            self._spark.createDataFrame([], STATUS_SCHEMA).limit(0)
        )
        digests = self._derivation.cut(empty_history).withColumn(DAY, day_of(SLICE))
        empty_dfs = [
            *(
                output.link(digests).drop(SETTLED_AT)
                for output in self._derivation.outputs
            ),
            digests,
            digests,
        ]
        for table, df in zip([*self.results, self._openings, self._digests], empty_dfs):
            if not table.exists:
                table.create(df.schema)


def day_of(time: str) -> Column:
    """Return the UTC date of a timestamp column as an ISO string."""
    return utc_date(time).cast("string")


def get_checkpoint_dates(days: Collection[str]) -> set[str]:
    """Return the start dates of the second-to-last day, week and month with data, to cover varying data lateness."""
    dates = [date.fromisoformat(day) for day in days]
    period_starts = (
        dates,
        [day - timedelta(day.weekday()) for day in dates],
        [day.replace(day=1) for day in dates],
    )
    candidates = (
        start for starts in period_starts for start in sorted(set(starts))[-2:-1]
    )
    return {start.isoformat() for start in candidates if start > min(dates)}


def _is_needed_for_resume() -> Column:
    """Return whether a row is needed to resume from `since`: that date's checkpoint, or a digest on or after it."""
    return F.when(F.col("is_opening"), F.col(DAY) == F.col("since")).otherwise(
        F.col(DAY) >= F.col("since")
    )

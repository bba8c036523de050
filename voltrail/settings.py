"""Business parameters shared by the operators."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta


@dataclass(frozen=True)
class Settings:
    """Vehicle assumptions and thresholds used to derive trips and charging sessions from snapshots.

    Attributes:
        as_of: Reference time that jobs and reports treat as now. Jobs never read the wall clock, so runs
            are reproducible. A scheduler passes its own value.
        battery_kwh: Usable capacity of a full battery.
        fallback_kwh_per_100km: Consumption assumed when the state of charge gives no reliable measurement.
        min_soc_drop: Minimum drop in state of charge, in percentage points, for a reliable measurement.
        min_segment_km: Driving segments must exceed this distance or are discarded as noise.
        trip_gap_minutes: A stop longer than this, in whole minutes, ends a trip.
        min_charge_minutes: Charging sessions must exceed this many whole minutes or are discarded as noise.
        fast_charge_kw: Sessions with peak power above this are classified as fast charging.
        parked_gap_minutes: Timelines show stops longer than this.
        route_pad_minutes: Routes include positions up to this long before and after a trip.
        min_trip_km: Shorter trips are excluded from the efficiency analysis.
        min_rest_hours: Minimum parked duration for measuring idle battery drain.
        outage_hours: A longer gap between consecutive polls of a vehicle is an outage.
        settle_hours: The backfill only updates snapshots older than this.
        holdout_days: Number of most recent days held out for testing. Models train on all earlier data.
    """

    as_of: datetime = datetime(2024, 4, 16, tzinfo=UTC)
    battery_kwh: float = 77.0
    fallback_kwh_per_100km: float = 16.0
    min_soc_drop: float = 4.0
    min_segment_km: float = 0.1
    trip_gap_minutes: int = 120
    min_charge_minutes: int = 1
    fast_charge_kw: float = 22.0
    parked_gap_minutes: int = 5
    route_pad_minutes: int = 30
    min_trip_km: float = 5.0
    min_rest_hours: float = 6.0
    outage_hours: float = 3.0
    settle_hours: float = 2.0
    holdout_days: int = 7

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError(
                "as_of needs a time zone, so that it names the same instant on every machine"
            )
        if self.battery_kwh <= 0:
            raise ValueError("battery_kwh must be positive")

    @property
    def settled_before(self) -> datetime:
        """Backfill cutoff. Snapshots strictly before this timestamp may be updated."""
        return self.as_of.astimezone(UTC) - timedelta(hours=self.settle_hours)

    @property
    def holdout_start(self) -> datetime:
        """Inclusive start of the holdout period, which is excluded from training."""
        return self.as_of.astimezone(UTC) - timedelta(days=self.holdout_days)


DEFAULTS = Settings()

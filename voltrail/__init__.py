"""Trips, charging sessions and battery insights from electric-vehicle telemetry, on Apache Spark."""

from voltrail.operators.segments import driving_segments
from voltrail.operators.sessions import charging_sessions
from voltrail.operators.trips import trips
from voltrail.session import build_session
from voltrail.settings import Settings
from voltrail.sources.snapshots import read_snapshots

__all__ = [
    "Settings",
    "build_session",
    "charging_sessions",
    "driving_segments",
    "read_snapshots",
    "trips",
]

"""Duration and UTC calendar expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltrail.functions import ColumnOrName

# Durations in seconds.
SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400

MICROS_PER_SECOND = 1_000_000
EXACT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: int) -> Column:
    """Return the exact duration from `start` to `end`, in units of `unit` seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit * MICROS_PER_SECOND)


def whole_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed minutes, rounded down: 119 seconds is one minute regardless of minute boundaries."""
    return F.floor(elapsed(start, end, MINUTE))


def add_seconds(timestamp: ColumnOrName, seconds: Column | float) -> Column:
    """Add `seconds`, which may be negative, to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp)
        + (F.lit(seconds) * float(MICROS_PER_SECOND)).cast("long")
    )


def period_number(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Return the number of complete periods of the given length between the Unix epoch and `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Truncate a timestamp to the start of its UTC day, hour or other fixed-length period."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def second_of_day(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since UTC midnight."""
    return F.pmod(F.unix_seconds(timestamp), F.lit(DAY))


def date_text(timestamp: ColumnOrName, pattern: str = "yyyy-MM-dd") -> Column:
    """Format the UTC date using `pattern`."""
    return F.date_format(utc_date(timestamp), pattern)


def format_time_of_day(timestamp: ColumnOrName, with_seconds: bool = False) -> Column:
    """Format the UTC time of day as 'HH:mm' or 'HH:mm:ss', truncating rather than rounding."""
    units = (HOUR, MINUTE, SECOND) if with_seconds else (HOUR, MINUTE)
    fields = [
        F.lpad((F.floor(second_of_day(timestamp) / unit) % 60).cast("string"), 2, "0")
        for unit in units
    ]
    return F.when(F.isnotnull(timestamp), F.concat_ws(":", *fields))

"""Expressions for rounding, binning and energy calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltrail.functions import ColumnOrName, as_column


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0 of the same type."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range [`low`, `high`], preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_float_noise(value: ColumnOrName) -> Column:
    """Round to 6 decimal places so that floating-point error cannot push the value across a boundary."""
    return F.round(value, 6)


def round_one_decimal(value: ColumnOrName) -> Column:
    """Round to one decimal place for display, using half-even rounding: 3.85 becomes 3.8."""
    return F.bround(round_float_noise(value), 1)


def round_exact_binary(value: ColumnOrName, decimals: int) -> Column:
    """Round using the exact binary value, so only exact ties round to even: 2.675 becomes 2.67."""
    return F.replace(F.format_number(value, decimals), F.lit(",")).try_cast("double")


def band_start(value: ColumnOrName, width: int) -> Column:
    """Return the bin's lower bound: the largest multiple of `width` that does not exceed the value."""
    return F.floor(round_float_noise(value) / width) * width


def soc_to_kwh(soc_percent: ColumnOrName, battery_kwh: float) -> Column:
    """Convert state-of-charge percentage points to energy in kWh."""
    return as_column(soc_percent) / 100 * battery_kwh


def per_100km(amount: ColumnOrName, distance_km: ColumnOrName) -> Column:
    """Return energy or cost per 100 km, or null if the distance is zero."""
    return F.try_divide(amount, distance_km) * 100


def per_hour(amount: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Return an hourly rate, such as speed from distance or power from energy, or null if the duration is zero."""
    return F.try_divide(amount, as_column(minutes) / 60)


def is_plausible_soc(soc: ColumnOrName) -> Column:
    """Check whether the state of charge is in (0, 100]. Vehicles report 0 or 127 when the sensor has no reading."""
    return (as_column(soc) > 0) & (as_column(soc) <= 100)

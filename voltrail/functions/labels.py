"""String formatting expressions for display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltrail.functions import ColumnOrName, as_column

# Placeholders for missing place names, country codes and readings.
UNKNOWN_PLACE = "Unknown"
UNKNOWN_COUNTRY = "XX"
NOT_AVAILABLE = "N/A"


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.when(as_column(text) != "", as_column(text))


def place_label(city: ColumnOrName, country: ColumnOrName) -> Column:
    """Format 'city, country', using a placeholder for each null or empty part."""
    return F.concat_ws(
        ", ",
        F.coalesce(null_if_empty(city), F.lit(UNKNOWN_PLACE)),
        F.coalesce(null_if_empty(country), F.lit(UNKNOWN_COUNTRY)),
    )


def short_place_label(city: ColumnOrName, country: ColumnOrName) -> Column:
    """Format 'city, country' for narrow table cells, returning just 'Unknown' if the city is null."""
    label = F.concat(city, F.lit(", "), F.coalesce(country, F.lit(UNKNOWN_COUNTRY)))
    return F.coalesce(label, F.lit(UNKNOWN_PLACE))


def format_with_unit(formatted_number: Column, unit: str) -> Column:
    """Append a unit to a formatted number, or return 'N/A' if it is null."""
    return F.coalesce(F.concat(formatted_number, F.lit(unit)), F.lit(NOT_AVAILABLE))


def format_decimal(number: ColumnOrName) -> Column:
    """Format a double in its shortest form with at least one decimal place and no exponent: '80.0', '0.0005'."""
    shortest = as_column(number).cast("string")
    padded = shortest.try_cast("decimal(38, 22)").cast("string")
    return F.coalesce(F.regexp_replace(padded, r"(\.\d+?)0*$", "$1"), shortest)


def title_case(text: ColumnOrName) -> Column:
    """Convert to title case. Unlike `initcap`, any non-letter, such as a hyphen or digit, is a word boundary."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")

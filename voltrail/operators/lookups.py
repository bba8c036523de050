"""Parse elevation service and geocoder responses into a lookup table with one row per coordinate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.clock import utc_date
from voltrail.functions.geo import has_position, rounded_degrees
from voltrail.functions.labels import UNKNOWN_COUNTRY, UNKNOWN_PLACE, null_if_empty
from voltrail.functions.numbers import round_exact_binary
from voltrail.functions.parsing import json_document, json_objects, numbers_as_text
from voltrail.sources.schemas import (
    ADDRESS_COLUMNS,
    COORDINATE_COLUMNS,
    ENRICHMENT_COLUMNS,
)

# Geocoder response keys for each address column, in priority order.
ADDRESS_KEYS = {
    "city": ("city", "town", "village", "county"),
    "country": ("country_code",),
    "address_state": ("state", "province", "region"),
    "postcode": ("postcode",),
    "road": ("road", "pedestrian"),
}
ADDRESS_DEFAULTS = {
    name: UNKNOWN_COUNTRY if name == "country" else UNKNOWN_PLACE
    for name in ADDRESS_COLUMNS
}

# Request metadata retained on parsed responses.
CALL_COLUMNS = ["requested_at", "status_code"]

HTTP_OK = 200
FIRST_HTTP_ERROR = 400
ALTITUDE_DECIMALS = 2


def unpack_elevations(batches: DataFrame) -> DataFrame:
    """Return one row per requested location, with the altitude at the same index in the response, or null."""
    body = F.when(F.col("status_code") < FIRST_HTTP_ERROR, F.col("body"))
    results = json_document(body, "results array<string>")["results"]
    elevations = json_objects(results, body, "results", "elevation double")["elevation"]
    return (
        batches.withColumn("elevations", elevations)
        .select("*", F.posexplode("locations").alias("location_index", "location"))
        .select(
            "request_id",
            *CALL_COLUMNS,
            "location_index",
            *(
                rounded_degrees(f"location.{name}").alias(name)
                for name in COORDINATE_COLUMNS
            ),
            round_exact_binary(
                F.get("elevations", "location_index"), ALTITUDE_DECIMALS
            ).alias("altitude"),
        )
    )


def parse_addresses(responses: DataFrame) -> DataFrame:
    """Parse one cleaned address per geocoder response, using defaults for failed requests and missing fields."""
    fields = ", ".join(
        f"{key} string" for keys in ADDRESS_KEYS.values() for key in keys
    )
    body = F.when(F.col("status_code") == HTTP_OK, numbers_as_text("body"))
    address_exprs = {
        name: F.coalesce(*(null_if_empty(f"address.{key}") for key in keys))
        for name, keys in ADDRESS_KEYS.items()
    }
    address_exprs["country"] = F.upper(address_exprs["country"])
    return (
        responses.withColumn("body", body)
        .withColumn(
            "address", json_document("body", f"address struct<{fields}>")["address"]
        )
        .select(
            "response_id",
            *CALL_COLUMNS,
            *(rounded_degrees(name).alias(name) for name in COORDINATE_COLUMNS),
            *(
                join_address_lines(text).alias(name)
                for name, text in address_exprs.items()
            ),
        )
        .fillna(ADDRESS_DEFAULTS)
    )


def join_address_lines(text: Column) -> Column:
    """Join address lines with commas, returning null if the result is empty."""
    return null_if_empty(
        F.replace(F.translate(text, "\r", ""), F.lit("\n"), F.lit(", "))
    )


def resolved(name: str) -> Column:
    """Return a lookup altitude or address column with its default placeholder replaced by null."""
    value = F.col(name)
    return (
        F.when(value != ADDRESS_DEFAULTS[name], value)
        if name in ADDRESS_DEFAULTS
        else value
    )


def build_coordinate_lookup(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the lookup table of all requested coordinates, with the latest resolved value for each column."""
    return select_lookup_values(
        merge_latest_responses(normalise_responses(batches, responses))
    )


def normalise_responses(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Normalise batch or streaming responses from both services to the lookup table schema.

    Each value column has a `<column>_recency` sort key, which is null unless the response resolves that column.
    """
    altitudes = _with_recency_columns(
        unpack_elevations(batches), ["altitude"], "request_id", "location_index"
    )
    addresses = _with_recency_columns(
        parse_addresses(responses), ADDRESS_COLUMNS, "response_id"
    )
    return altitudes.unionByName(addresses, allowMissingColumns=True).filter(
        has_position()
    )


def merge_latest_responses(responses: DataFrame) -> DataFrame:
    """Merge normalised responses into one row per coordinate, keeping the latest resolved value for each column.

    The result can be merged with further responses in any order.
    """
    latest_values = [
        F.max_by(name, f"{name}_recency").alias(name) for name in ENRICHMENT_COLUMNS
    ]
    recency_columns = [
        F.max(f"{name}_recency").alias(f"{name}_recency") for name in ENRICHMENT_COLUMNS
    ]
    return (
        responses.groupBy(COORDINATE_COLUMNS)
        .agg(*latest_values, *recency_columns)
        .fillna(ADDRESS_DEFAULTS)
    )


def select_lookup_values(responses: DataFrame) -> DataFrame:
    """Select the coordinate and enrichment columns, dropping the recency metadata."""
    return responses.select(*COORDINATE_COLUMNS, *ENRICHMENT_COLUMNS)


def service_report(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Count requested coordinates and their outcomes per service and day.

    The outcomes are `timed_out`, `refused` (HTTP error status), `resolved` (fully or partially) and `empty`.
    """
    has_address = F.coalesce(*map(resolved, ADDRESS_COLUMNS)).isNotNull()
    services = [
        ("elevation", unpack_elevations(batches), F.isnotnull("altitude")),
        ("geocoder", parse_addresses(responses), has_address),
    ]
    request_date = utc_date("requested_at").alias("request_date")
    status_code = F.col("status_code")
    elevations, addresses = (
        parsed.select(
            F.lit(service).alias("service"),
            request_date,
            status_code,
            is_resolved.alias("is_resolved"),
        )
        for service, parsed, is_resolved in services
    )
    return (
        elevations.unionByName(addresses)
        .groupBy("service", "request_date")
        .agg(
            F.count("*").alias("asked"),
            F.count_if(status_code.isNull()).alias("timed_out"),
            F.count_if(status_code >= FIRST_HTTP_ERROR).alias("refused"),
            F.count_if("is_resolved").alias("resolved"),
            F.count_if((status_code < FIRST_HTTP_ERROR) & ~F.col("is_resolved")).alias(
                "empty"
            ),
        )
    )


def _with_recency_columns(
    responses: DataFrame, columns: list[str], *tie_breakers: str
) -> DataFrame:
    recency = F.struct("requested_at", *tie_breakers)
    recency_columns = [
        F.when(resolved(name).isNotNull(), recency).alias(f"{name}_recency")
        for name in columns
    ]
    return responses.select(*COORDINATE_COLUMNS, *columns, *recency_columns)

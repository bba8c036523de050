"""Explicit table schemas. Schemas are never inferred from data."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VEHICLE_ID_COLUMN = "vehicle_id"
TIMESTAMP_COLUMN = "ingestion_timestamp"
STATUS_DATE_COLUMN = "status_date"

SNAPSHOT_KEY = [VEHICLE_ID_COLUMN, TIMESTAMP_COLUMN]
COORDINATE_COLUMNS = ["latitude", "longitude"]

# `address_state` is the province. It is prefixed because `state` already holds the vehicle's driving state.
ADDRESS_COLUMNS = ["city", "country", "address_state", "postcode", "road"]
ENRICHMENT_COLUMNS = ["altitude", *ADDRESS_COLUMNS]

# The snapshot schema before and after the address columns were added.
BASE_STATUS_SCHEMA = StructType(
    [
        StructField(TIMESTAMP_COLUMN, TimestampType()),
        StructField(VEHICLE_ID_COLUMN, StringType()),
        StructField("mileage", LongType()),
        StructField("soc", DoubleType()),
        StructField("charging_power", DoubleType()),
        StructField("charging_type", StringType()),
        StructField("is_charging", StringType()),
        StructField("is_online", StringType()),
        StructField("external_temperature", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("altitude", DoubleType()),
        StructField("update_time", TimestampType()),
        StructField("state", StringType()),
    ]
)
STATUS_SCHEMA = StructType(
    [
        *BASE_STATUS_SCHEMA,
        *(StructField(name, StringType()) for name in ADDRESS_COLUMNS),
    ]
)
STATUS_COLUMNS = STATUS_SCHEMA.fieldNames()

# Columns populated directly from a poll.
POLLED_COLUMNS = [
    name for name in STATUS_COLUMNS if name not in (*ENRICHMENT_COLUMNS, "update_time")
]

DELIVERY_SCHEMA = (
    "delivery_id bigint, garage_id bigint, landed_at timestamp, payload string"
)
REJECT_SCHEMA = "delivery_id bigint, record_index int, reason string, vehicle_id string, payload string"
ELEVATION_BATCH_SCHEMA = (
    "request_id bigint, requested_at timestamp, attempt int, status_code int, "
    "locations array<struct<latitude double, longitude double>>, body string"
)
GEOCODER_RESPONSE_SCHEMA = "response_id bigint, requested_at timestamp, latitude double, longitude double, status_code int, body string"
HOME_CHARGER_SCHEMA = (
    "vehicle_id string, latitude double, longitude double, radius_m double"
)
ELECTRICITY_RATE_SCHEMA = "location_kind string, price_per_kwh double"

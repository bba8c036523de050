"""Parse landed poll payloads into snapshots and report rejected records.

A payload is `{polled_at, vehicles: [...]}`. Each vehicle is parsed independently, so a malformed record does not
affect the rest of the poll, and a malformed reading nulls only that column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.clock import MINUTE, elapsed, utc_date
from voltrail.functions.labels import null_if_empty
from voltrail.functions.parsing import iso_instant, json_document, json_objects
from voltrail.sources.schemas import (
    POLLED_COLUMNS,
    SNAPSHOT_KEY,
    TIMESTAMP_COLUMN,
    VEHICLE_ID_COLUMN,
)

POLL_FIELDS = "polled_at string, vehicles array<string>"
VEHICLE_FIELDS = """
    vin string,
    odometer double,
    electric_drive struct<level double>,
    charging struct<power double, type string, state string>,
    connection_state string,
    outside_temperature double,
    position struct<latitude double, longitude double>,
    state string
"""

ZERO_CELSIUS_IN_KELVIN = 273.15
POLL_INTERVAL_MINUTES = 5

# Sentinel `record_index` for a row that represents an entire delivery.
WHOLE_DELIVERY_INDEX = -1

# Outcomes that are not rejection reasons.
ACCEPTED = "accepted"
EMPTY = "empty"


def parse_poll_records(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries into one row per vehicle record, with snapshot columns and an `outcome`.

    A delivery with no vehicle records yields a single row. The outcome is 'accepted', 'empty', or the first
    matching rejection reason: 'unparsable', 'no_poll_time', 'no_vin' or 'no_state'. State is required because
    a null state would merge the adjacent drives. Only rejected records keep the `payload`.
    """
    is_unparsable = F.isnull("poll")
    outcome = (
        F.when(F.col("is_unparsable"), "unparsable")
        .when(F.isnull("record_index"), EMPTY)
        .when(F.isnull(TIMESTAMP_COLUMN), "no_poll_time")
        .when(F.isnull(VEHICLE_ID_COLUMN), "no_vin")
        .when(null_if_empty("state").isNull(), "no_state")
        .otherwise(ACCEPTED)
    )
    vehicles = json_objects("poll.vehicles", "payload", "vehicles", VEHICLE_FIELDS)
    return (
        deliveries.withColumn("poll", json_document("payload", POLL_FIELDS))
        .withColumns(
            {
                "is_unparsable": is_unparsable,
                TIMESTAMP_COLUMN: iso_instant("poll.polled_at"),
            }
        )
        .select("*", F.posexplode_outer(vehicles).alias("record_index", "vehicle"))
        .withColumns(_snapshot_columns(F.col("vehicle")))
        .withColumn("outcome", outcome)
        .select(
            "delivery_id",
            "garage_id",
            "landed_at",
            F.coalesce("record_index", F.lit(WHOLE_DELIVERY_INDEX)).alias(
                "record_index"
            ),
            "outcome",
            F.when(is_rejected(), F.col("payload")).alias("payload"),
            *POLLED_COLUMNS,
        )
    )


def is_accepted() -> Column:
    """Return whether a poll record was accepted as a snapshot."""
    return F.col("outcome") == ACCEPTED


def is_rejected() -> Column:
    """Return whether a poll record should be quarantined."""
    return ~F.col("outcome").isin(ACCEPTED, EMPTY)


def accepted_snapshots(records: DataFrame) -> DataFrame:
    """Return one snapshot per accepted record. Redelivered polls produce duplicates."""
    return records.filter(is_accepted()).select(POLLED_COLUMNS)


def deduplicate_poll_snapshots(records: DataFrame) -> DataFrame:
    """Deduplicate snapshots by vehicle and poll time, keeping the row with the lowest delivery ID and record index."""
    first_record = F.min_by(
        F.struct(*POLLED_COLUMNS), F.struct("delivery_id", "record_index")
    )
    return (
        records.filter(is_accepted())
        .groupBy(SNAPSHOT_KEY)
        .agg(first_record.alias("winner"))
        .select("winner.*")
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected records with their rejection reason and the raw payload for replay."""
    reason = F.col("outcome").alias("reason")
    return records.filter(is_rejected()).select(
        "delivery_id", "record_index", reason, VEHICLE_ID_COLUMN, "payload"
    )


def ingestion_report(records: DataFrame) -> DataFrame:
    """Count ingestion outcomes per garage and landing date. A row is late if its delay exceeds the poll interval."""
    is_late = elapsed(TIMESTAMP_COLUMN, "landed_at", MINUTE) > POLL_INTERVAL_MINUTES
    return records.groupBy("garage_id", utc_date("landed_at").alias("landed_date")).agg(
        F.count_if(F.col("record_index").isin(WHOLE_DELIVERY_INDEX, 0)).alias(
            "deliveries"
        ),
        F.count_if(F.col("outcome") == EMPTY).alias("empty_deliveries"),
        F.count_if(is_accepted()).alias("rows_loaded"),
        F.count_if(is_rejected()).alias("rows_rejected"),
        F.count_if(is_accepted() & is_late).alias("rows_late"),
    )


def _snapshot_columns(vehicle: Column) -> dict[str, Column]:
    return {
        VEHICLE_ID_COLUMN: null_if_empty(vehicle["vin"]),
        "mileage": vehicle["odometer"].try_cast("long"),
        "soc": vehicle["electric_drive"]["level"],
        "charging_power": vehicle["charging"]["power"],
        "charging_type": vehicle["charging"]["type"],
        "is_charging": vehicle["charging"]["state"],
        "is_online": vehicle["connection_state"],
        "external_temperature": vehicle["outside_temperature"] - ZERO_CELSIUS_IN_KELVIN,
        "latitude": vehicle["position"]["latitude"],
        "longitude": vehicle["position"]["longitude"],
        "state": vehicle["state"],
    }

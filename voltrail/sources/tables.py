"""Readers for a fleet's input tables, which share one data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.sources import schemas

TABLE_SCHEMAS = {
    "vehicle_status": schemas.STATUS_SCHEMA,
    "status_archive": schemas.BASE_STATUS_SCHEMA,
    "garage_polls": schemas.DELIVERY_SCHEMA,
    "elevation_batches": schemas.ELEVATION_BATCH_SCHEMA,
    "geocoder_responses": schemas.GEOCODER_RESPONSE_SCHEMA,
    "home_chargers": schemas.HOME_CHARGER_SCHEMA,
    "electricity_rates": schemas.ELECTRICITY_RATE_SCHEMA,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vehicle status snapshots, the input to nearly every query."""
    return read_table(spark, data_dir, "vehicle_status")

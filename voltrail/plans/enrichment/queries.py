"""Queries for altitude and address lookups, and the nightly backfill."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from voltrail.jobs import publish
from voltrail.jobs.backfill import read_reports, run_backfill
from voltrail.operators import enrichment, lookups, places, sketches
from voltrail.settings import DEFAULTS, Settings
from voltrail.sources.tables import read_status, read_table, get_table_path
from voltrail.sources.versioned import read_latest_version
from voltrail.sources.workspace import new_temp_path, stage


def unpack_elevations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the altitude of each location sent to the elevation service, or null if the request failed."""
    return lookups.unpack_elevations(
        read_table(spark, data_dir, "elevation_batches")
    ).drop(*lookups.CALL_COLUMNS)


def parse_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean the city, country, province, postcode and road in each geocoder response."""
    return lookups.parse_addresses(
        read_table(spark, data_dir, "geocoder_responses")
    ).drop(*lookups.CALL_COLUMNS)


def coordinate_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table of the latest usable responses per coordinate and read it back."""
    return stage(lookups.build_coordinate_lookup(*_read_response_logs(spark, data_dir)))


def lookup_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lookup service's daily reliability, to explain what the backfill leaves unresolved."""
    return lookups.service_report(*_read_response_logs(spark, data_dir))


def backfill_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the coordinates still missing an altitude or address, to be sent to the lookup services."""
    return enrichment.find_backfill_candidates(read_status(spark, data_dir), settings)


def nightly_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the nightly backfill once and return the enriched snapshots."""
    enriched_table = new_temp_path(spark, "enriched")
    lookup = coordinate_enrichment(spark, data_dir)
    run_backfill(
        spark,
        get_table_path(data_dir, "vehicle_status"),
        lookup,
        enriched_table,
        settings,
    )
    return read_latest_version(spark, enriched_table)


def backfill_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report what a backfill run would find, resolve, update and leave unresolved, without writing snapshots."""
    lookup = coordinate_enrichment(spark, data_dir)
    return enrichment.backfill_report(
        enrichment.preview_backfill(read_status(spark, data_dir), lookup, settings)
    )


def backfill_over_nights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the same table on three consecutive nights centred on `as_of` and return the reports."""
    enriched_table = new_temp_path(spark, "enriched")
    lookup = coordinate_enrichment(spark, data_dir)
    for day_offset in (-1, 0, 1):
        run_settings = replace(
            settings, as_of=settings.as_of + timedelta(days=day_offset)
        )
        run_backfill(
            spark,
            get_table_path(data_dir, "vehicle_status"),
            lookup,
            enriched_table,
            run_settings,
        )
    return read_reports(spark, enriched_table)


def propagate_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish trips and sessions, propagate one backfill run to them, and return the changed locations."""
    temp_warehouse = publish.Warehouse.under(new_temp_path(spark, "warehouse"))
    warehouse = replace(
        temp_warehouse, snapshots=get_table_path(data_dir, "vehicle_status")
    )
    publish.publish_tables(spark, warehouse, settings)
    return publish.propagate_backfill(
        spark, coordinate_enrichment(spark, data_dir), warehouse, settings
    )


def nearest_known_address(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute city and altitude for coordinates the geocoder never resolved, using the nearest resolved coordinate."""
    candidates = backfill_candidates(spark, data_dir, settings)
    return places.find_nearest_known_address(
        candidates, coordinate_enrichment(spark, data_dir)
    )


def approx_hot_coordinates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the most frequent coordinates among incomplete snapshots, to prioritize rate-limited lookups."""
    return enrichment.find_hot_coordinates(read_status(spark, data_dir), settings)


def approx_lookup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and cumulative counts of distinct coordinates visited by the fleet."""
    return sketches.lookup_demand(read_status(spark, data_dir))


def _read_response_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "elevation_batches"), read_table(
        spark, data_dir, "geocoder_responses"
    )

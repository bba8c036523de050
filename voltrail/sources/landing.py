"""Batch and streaming access to landed polls and lookup responses, and the quarantine for invalid polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.functions.clock import EXACT_TIME_FORMAT
from voltrail.sources import files
from voltrail.sources.schemas import (
    DELIVERY_SCHEMA,
    ELEVATION_BATCH_SCHEMA,
    GEOCODER_RESPONSE_SCHEMA,
    REJECT_SCHEMA,
)


def read_deliveries(
    spark: SparkSession,
    location: str,
    file_format: str = "json",
    streaming: bool = False,
) -> DataFrame:
    """Read polls from the landing zone, with each poll's raw text in `payload`.

    In 'json' and 'parquet' files, each line or row is a delivery. A malformed JSON line is kept as the payload so
    that it reaches the quarantine. In 'text' files, each line is a raw payload: `garage_id` is null, `landed_at` is
    the file modification time, and `delivery_id` is a hash of the file path and payload.
    """
    if file_format == "json":
        raw_df = _load(
            spark,
            location,
            f"{DELIVERY_SCHEMA}, _corrupt_record string",
            file_format,
            streaming,
        )
        return raw_df.withColumn(
            "payload", F.coalesce("payload", "_corrupt_record")
        ).drop("_corrupt_record")
    if file_format == "text":
        return _load(spark, location, "payload string", file_format, streaming).select(
            F.xxhash64("_metadata.file_path", "payload").alias("delivery_id"),
            F.lit(None).cast("long").alias("garage_id"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            "payload",
        )
    return _load(spark, location, DELIVERY_SCHEMA, file_format, streaming)


def land_deliveries(deliveries: DataFrame, location: str) -> None:
    """Append deliveries to a landing directory as JSON lines, for example to replay them from an archive."""
    deliveries.write.mode("append").json(location, timestampFormat=EXACT_TIME_FORMAT)


def read_elevation_batches(
    spark: SparkSession, location: str, streaming: bool = False
) -> DataFrame:
    """Read the log of calls to the elevation service."""
    return _load(spark, location, ELEVATION_BATCH_SCHEMA, "parquet", streaming)


def read_geocoder_responses(
    spark: SparkSession, location: str, streaming: bool = False
) -> DataFrame:
    """Read the log of calls to the reverse geocoder."""
    return _load(spark, location, GEOCODER_RESPONSE_SCHEMA, "parquet", streaming)


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Read the rejected records, or return an empty DataFrame if the quarantine does not exist."""
    if not files.exists(spark, location):
        return spark.createDataFrame([], REJECT_SCHEMA)
    return spark.read.schema(REJECT_SCHEMA).parquet(location)


def quarantine(rejects: DataFrame, location: str) -> None:
    """Append rejected records that are not already quarantined, so that reruns are idempotent.

    Only stored records in the same `delivery_id` range are checked for duplicates.
    """
    spark = rejects.sparkSession
    files.check_appendable(spark, location, by_file_sink=False)
    if files.exists(spark, location):
        delivery_id = F.col("delivery_id")
        in_range = (
            delivery_id.between(
                *rejects.agg(F.min(delivery_id), F.max(delivery_id)).first()
            )
            | delivery_id.isNull()
        )
        rejects = rejects.subtract(read_quarantine(spark, location).filter(in_range))
    rejects.write.mode("append").parquet(location)


def _load(
    spark: SparkSession, location: str, schema: str, file_format: str, streaming: bool
) -> DataFrame:
    reader = (
        spark.readStream.options(**files.UNLIMITED_FILE_AGE_OPTIONS)
        if streaming
        else spark.read
    )
    return reader.schema(schema).format(file_format).load(location)

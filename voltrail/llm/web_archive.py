"""A content-addressed web archive that stores deduplicated payloads separately from record headers.

An archive is a directory with two Parquet tables. `payloads` holds each distinct payload keyed by `address`, its
SHA-256 hash. `heads` holds one row per record, with its exact `head` and the address of its payload. Joining the tables
reconstructs the records byte for byte, and `warc.write_warc_files` exports them as WARC files.

Integrity is checked on both write and read. Writes deduplicate payloads by their bytes rather than their digests, and
fail on a hash collision. Reads recompute the hash of every payload.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.llm import warc
from voltrail.sources.workspace import shuffle_cleanup_enabled, stage

PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"


def archive_records(records: DataFrame, archive_dir: str) -> None:
    """Write records with `head` and `payload` columns to a new archive. Extra columns are stored in `heads`.

    Null payloads are treated as empty, and duplicate records are preserved. Input columns named `address`,
    `is_reference` or `content` are overwritten by the archive's own.
    """
    payload = F.coalesce("payload", F.lit(b""))
    heads = records.withColumns(
        {"address": _payload_hash(payload), "is_reference": F.lit(False)}
    ).drop("payload")
    _write(heads, records.select(payload), archive_dir)


def archive_pages(
    pages: DataFrame, archive_dir: str, crawled_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if null. Among duplicate payloads of at least `min_revisit_bytes`,
    the page with the highest id becomes the response record, and the others become revisit records that reference it
    and omit the payload. Null ids sort lowest. Rows that tie for the highest id all become responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page_metadata = pages.select(
        "page_id",
        warc.target_uri(F.col("url")).alias("uri"),
        _payload_hash(payload).alias("address"),
        warc.base32_sha1(payload).alias("digest"),
        F.octet_length(payload).alias("size"),
    )
    captures = stage(page_metadata)
    canonical_captures = stage(
        captures.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("address")
        .agg(
            F.max(F.struct("page_id", "uri")).alias("latest"),
            F.count("*").alias("captures"),
        )
        .filter(F.col("captures") > 1)
    )

    is_response = F.col("latest").isNull() | F.col("latest.page_id").eqNullSafe(
        F.col("page_id")
    )
    refers_to = F.when(~is_response, F.col("latest"))
    fields = {
        "WARC-Type": F.when(is_response, "response").otherwise("revisit"),
        "WARC-Record-ID": _capture_id(F.col("page_id"), F.col("uri"), crawled_at),
        "WARC-Date": warc.warc_date(crawled_at),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(~is_response, warc.REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            ~is_response,
            _capture_id(refers_to["page_id"], refers_to["uri"], crawled_at),
        ),
        "WARC-Refers-To-Target-URI": refers_to["uri"],
        "WARC-Refers-To-Date": F.when(~is_response, warc.warc_date(crawled_at)),
        PAGE_ID_FIELD: F.col("page_id"),
        REFERS_TO_PAGE_FIELD: refers_to["page_id"],
    }
    heads = captures.join(canonical_captures, "address", "left").select(
        warc.response_head(fields, F.col("size"), is_response).alias("head"),
        "address",
        (~is_response).alias("is_reference"),
    )
    _write(heads, pages.select(payload), archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's records as `head`, `payload`, `content` and any extra columns stored in `heads`.

    `content` always holds the full payload, even for revisit records from `archive_pages`, whose `payload` is empty.
    Reading a payload that is missing or whose hash does not match its address raises an error.
    """
    heads, payloads = (
        spark.read.parquet(f"{archive_dir}/{table}") for table in ("heads", "payloads")
    )
    integrity_error = F.raise_error(
        F.concat(F.lit(f"{archive_dir} has no sound payload at "), F.hex("address"))
    )
    verified_payload = F.when(
        _payload_hash(F.col("payload")) == F.col("address"), F.col("payload")
    ).otherwise(integrity_error)
    return (
        heads.join(payloads, "address", "left")
        .withColumn("content", verified_payload)
        .withColumn(
            "payload",
            F.when(F.col("is_reference"), F.lit(b"")).otherwise(F.col("content")),
        )
        .drop("address", "is_reference")
    )


def _write(heads: DataFrame, payloads: DataFrame, archive_dir: str) -> None:
    """Write `payloads` before `heads` to avoid dangling references. Payloads are deduplicated map-side first."""
    spark = heads.sparkSession
    unique_payloads = (
        payloads.toDF("payload")
        .distinct()
        .select(_payload_hash(F.col("payload")).alias("address"), "payload")
    )
    with shuffle_cleanup_enabled(spark):
        unique_payloads.write.parquet(f"{archive_dir}/payloads", compression="zstd")
    if (
        not spark.read.parquet(f"{archive_dir}/payloads")
        .groupBy("address")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise ValueError(f"different payloads in {archive_dir} have the same address")
    heads.write.parquet(f"{archive_dir}/heads", compression="zstd")


def _payload_hash(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _capture_id(page_id: Column, uri: Column, crawled_at: datetime) -> Column:
    return warc.record_id(
        page_id.alias("id"),
        uri.alias("uri"),
        F.col("digest"),
        warc.warc_date(crawled_at),
    )

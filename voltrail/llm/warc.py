"""Build, read and write WARC 1.1 (ISO 28500) records as DataFrame rows.

Each record has two binary columns. `head` holds the exact bytes before the payload: the WARC header and, for HTTP
records, the HTTP header. `payload` holds the rest of the content block.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.sources.files import list_names, resolve_hadoop_path

LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# A gzip member ends with its uncompressed size, whose last byte is zero for sizes below 16 MB.
GZIP_END = b"\0"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets of Spark's `conv` and of RFC 4648.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BATCH_BYTES = 8 << 20
RECORD_TYPE = "file string, position long, head binary, payload binary, damage string"
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "head": pa.binary(),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)


class DamagedRecordError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def base32_sha1(data: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    digits = F.transform(
        F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0),
        lambda hex_chunk: F.lpad(F.conv(hex_chunk, 16, 32), 8, "0"),
    )
    return F.translate(F.array_join(digits, ""), CONV_DIGITS, BASE32_DIGITS)


def record_id(*parts: Column) -> Column:
    """Derive a deterministic UUID from `parts`, so that a retried task writes the same record."""
    digest = F.md5(F.to_json(F.struct(*parts)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def target_uri(url: Column) -> Column:
    """Percent-encode line breaks, tabs and spaces in a URL for a header. Null or empty URLs become `about:blank`."""
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def warc_date(timestamp: datetime) -> Column:
    """Format a timestamp in UTC for a WARC header."""
    return F.lit(timestamp.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))


def response_head(
    fields: dict[str, Column], payload_size: Column, has_payload: Column
) -> Column:
    """Build the WARC and HTTP headers of an HTML response, omitting null fields and adding the block length."""
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": payload_size,
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    block_fields = {
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(has_payload, payload_size).otherwise(0),
    }
    return F.concat(
        _format_header("WARC/1.1", fields | block_fields), http_header
    ).cast("binary")


def header_field(head: Column, name: str) -> Column:
    """Extract the value of a WARC header field, or null if it is absent."""
    header = F.substring_index(head.cast("string"), 2 * LINE_END, 1)
    return F.get(
        F.regexp_extract_all(header, F.lit(rf"(?i)\r\n{name}:[ \t]*([^\r]*)"), 1), 0
    )


def write_warc_files(
    records: DataFrame,
    output_dir: str,
    compress: bool = False,
    file_records: int = 10_000,
) -> None:
    """Write `.warc` files (`.warc.gz` with `compress`) of up to `file_records` records each to a new directory.

    Each record is compressed as a separate gzip member, as the standard recommends, so that replay tools can seek to
    it. Spark's text writer passes the bytes through unchanged and commits each task's files once, even after retries.
    """
    spark = records.sparkSession
    record = F.concat("head", F.coalesce("payload", F.lit(b"")))
    line, line_end = (
        (F.arrow_udf(_gzip_records, "binary")(record), GZIP_END)
        if compress
        else (record, RECORD_END)
    )
    writer = records.select(line.cast("string")).write.option(
        "maxRecordsPerFile", file_records
    )
    writer.text(output_dir, compression="none", lineSep=line_end.decode())

    for name in (
        name for name in list_names(spark, output_dir) if name.endswith(".txt")
    ):
        file_system, source = resolve_hadoop_path(spark, f"{output_dir}/{name}")
        _, target = resolve_hadoop_path(
            spark,
            f"{output_dir}/{name.removesuffix('.txt')}{'.warc.gz' if compress else '.warc'}",
        )
        if not file_system.rename(source, target):
            raise OSError(f"{output_dir}/{name} could not be given its extension")


def read_warc_files(
    spark: SparkSession, input_path: str, salvage: bool = False
) -> DataFrame:
    """Read plain or gzipped WARC files into rows of `file`, zero-based `position`, `head` and `payload`.

    A task loads one raw file into memory (Spark's limit is 2 GB) and decompresses it incrementally. A corrupt or
    truncated file raises an error. With `salvage`, it instead yields the records before the corruption, followed by a
    row with null head and payload and the error message in `damage`. That column is null for valid records.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _iter_record_batches(path, content.as_buffer(), salvage)

    files = spark.read.format("binaryFile").load(input_path).select("path", "content")
    records = files.mapInArrow(parse_files, RECORD_TYPE)
    return records if salvage else records.drop("damage")


def _gzip_records(records: pa.Array) -> pa.Array:
    """Gzip each record and strip the trailing `GZIP_END`, first appending an empty member if the last byte differs."""
    members = (
        gzip.compress(record + RECORD_END, compresslevel=6, mtime=0)
        for record in records.to_pylist()
    )
    terminated = (
        member if member.endswith(GZIP_END) else member + gzip.compress(b"", mtime=0)
        for member in members
    )
    return pa.array(
        (member.removesuffix(GZIP_END) for member in terminated), pa.binary()
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(LINE_END, F.lit(first_line), *lines, F.lit(LINE_END))


def _iter_record_batches(
    path: str, content: pa.Buffer, salvage: bool
) -> Iterator[pa.RecordBatch]:
    raw_stream = io.BufferedReader(pa.BufferReader(content))
    stream = (
        gzip.open(raw_stream)
        if raw_stream.peek().startswith(GZIP_MAGIC)
        else raw_stream
    )
    rows, buffered_bytes, position = [], 0, 0
    try:
        for head, payload in _parse_records(stream):
            rows.append(
                {"file": path, "position": position, "head": head, "payload": payload}
            )
            buffered_bytes, position = (
                buffered_bytes + len(head) + len(payload),
                position + 1,
            )
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    except (DamagedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        if not salvage:
            raise ValueError(
                f"{path} has a damaged record at position {position}: {error}"
            ) from error
        rows.append({"file": path, "position": position, "damage": str(error)})
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that a corrupt length cannot allocate more memory than the data needs."""
    chunks = []
    while chunk := stream.read(min(length, BATCH_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while (
            not header.endswith(RECORD_END)
            and header.startswith(b"WARC/")
            and (line := stream.readline())
        ):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*0*(\d{1,20})", header)
        block = _read_up_to(stream, int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise DamagedRecordError(f"no whole record starts with {header[:80]!r}")

        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
        http_header_end = re.search(rb"\r?\n\r?\n|\Z", block).end() if is_http else 0
        yield header + block[:http_header_end], block[http_header_end:]

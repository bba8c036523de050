"""Tests for web archiving. All pages and records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, with_conflicting_columns
from voltrail.llm import queries, warc
from voltrail.llm.web_archive import archive_pages, archive_records, read_archive

PAGE_SCHEMA = "page_id long, url string, html string"
CRAWLED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


def build_warc_record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


HTTP_RESPONSE_HEADERS = (
    b"WARC-Type: response\r\nContent-Type: application/http;msgtype=response\r\n"
)
RECORDS = [
    build_warc_record(
        b"WARC-Type: warcinfo\r\nX-Odd:\tcaf\xe9 \r\n", b"software: none\r\n\r\n"
    ),
    build_warc_record(
        HTTP_RESPONSE_HEADERS,
        b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n"
        + bytes(range(256))
        + b"\r\n\r\nWARC/1.0\r\n",
    ),
    build_warc_record(
        HTTP_RESPONSE_HEADERS,
        b"HTTP/1.0 200 OK\nServer: b\n\n" + bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n",
    ),
    build_warc_record(HTTP_RESPONSE_HEADERS, b"HTTP/1.1 204 No Content"),
    build_warc_record(b"WARC-Type: metadata\r\n", b""),
    build_warc_record(b"WARC-Type: metadata\r\n", b""),
]


def build_expected_report(pages):
    latest_id_by_html = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is not None, page[0])
    ):
        latest_id_by_html[html or ""] = page_id
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = latest_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def test_latest_duplicate_page_becomes_response_record(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "<p>\r\n\r\nWARC/1.1\r\nPage-ID: 5\r\n</p>",
        "<p>é</p>" * 500_000,
    ]
    urls = [
        "http://example.invalid/",
        None,
        "",
        "http://example.invalid/\r\n\r\nWARC-Type: forged",
    ]
    pages = [(i * 37 % 101, urls[i % 4], html) for i, html in enumerate(htmls * 3)]
    pages += [
        (200, "a", "tied"),
        (200, "a", "tied"),
        (199, "b", "tied"),
        (None, "c", "tied"),
        (None, "d", "alone"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGE_SCHEMA),
        "address",
        "payload",
        "head",
        "size",
        "digest",
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert sort_rows(
        queries.archived_pages(spark, str(tmp_path)).drop("record_id")
    ) == sort_rows(build_expected_report(pages))


def test_exports_pages_as_valid_warc_files(spark, tmp_path):
    pages = [(1, "http://a.invalid/", "équal"), (2, "http://b.invalid/x y", "équal")]
    pages += [(3, "c", "tiny"), (4, "d", "tiny")]
    archive_pages(
        spark.createDataFrame(pages, PAGE_SCHEMA),
        f"{tmp_path}/archive",
        CRAWLED_AT,
        min_revisit_bytes=6,
    )
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 2
    warc.write_warc_files(
        read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/files", compress=True
    )

    header_names = (
        "Page-ID",
        "WARC-Type",
        "WARC-Record-ID",
        "WARC-Refers-To",
        "WARC-Refers-To-Target-URI",
        "WARC-Date",
    )
    header_columns = [
        warc.header_field(F.col("head"), name).alias(name) for name in header_names
    ]
    records_df = warc.read_warc_files(spark, f"{tmp_path}/files").select(
        *header_columns, "payload"
    )
    revisit, response, *small_records = sorted(records_df.collect())
    assert (revisit["WARC-Type"], revisit.payload, response.payload) == (
        "revisit",
        b"",
        "équal".encode(),
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://b.invalid/x%20y"
    assert response["WARC-Date"] == "2024-05-06T07:08:09Z"
    assert [(row["WARC-Type"], row.payload) for row in small_records] == [
        ("response", b"tiny")
    ] * 2


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_external_records_round_trip_byte_for_byte(spark, tmp_path, pack):
    (tmp_path / "crawl.warc").write_bytes(b"".join(map(pack, RECORDS)))
    archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/crawl.warc"), f"{tmp_path}/archive"
    )
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3

    sorted_df = (
        read_archive(spark, f"{tmp_path}/archive")
        .repartition("file")
        .sortWithinPartitions("position")
    )
    warc.write_warc_files(sorted_df, f"{tmp_path}/files")
    assert b"".join(
        file.read_bytes() for file in (tmp_path / "files").glob("part-*")
    ) == b"".join(RECORDS)


@pytest.mark.parametrize("content", [RECORDS[1][:-9], RECORDS[0][:30], b"no archive\n"])
def test_raises_on_corrupt_file(spark, tmp_path, content):
    (tmp_path / "crawl.warc").write_bytes(content)
    with pytest.raises(PySparkException, match="damaged record"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    records = [build_warc_record(b"WARC-Type: resource\r\n", bytes(17 << 20)), *RECORDS]
    rows = [(record[:10], record[10:-4]) for record in records]
    records_df = spark.createDataFrame(rows, "head binary, payload binary").coalesce(1)
    warc.write_warc_files(
        records_df, f"{tmp_path}/files", compress=True, file_records=4
    )

    files = sorted((tmp_path / "files").glob("part-*.warc.gz"))
    members = []
    for remaining in (file.read_bytes() for file in files):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(files) == 2 and [*filter(None, members)] == records
    assert warc.read_warc_files(spark, f"{tmp_path}/files").count() == len(records)


def test_salvage_recovers_leading_records_and_reports_corruption(spark, tmp_path):
    members = [*map(gzip.compress, RECORDS)]
    files = {
        "sound": (b"".join(members), len(RECORDS)),
        "cut": (b"".join(RECORDS[:3])[:-9], 2),
        "cut_gzip": (members[0] + members[1][:40], 1),
        "garbled_gzip": (members[0] + members[1][:10] + b"\xff" * 40, 1),
        "trailing_junk": (members[0] + b"junk", 1),
        "endless": (b"WARC/1.1\r\nContent-Length: 999999999999999999\r\n\r\nshort", 0),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)

    rows = (
        warc.read_warc_files(spark, str(tmp_path), salvage=True)
        .orderBy("position")
        .collect()
    )
    for name, (_, n_valid) in files.items():
        actual = [
            row.damage is None and row.head + row.payload
            for row in rows
            if row.file.endswith(f"/{name}")
        ]
        assert actual == [record[:-4] for record in RECORDS[:n_valid]] + [False] * (
            name != "sound"
        )


@pytest.mark.parametrize(
    "damage", [lambda df: df.limit(0), lambda df: df.withColumn("payload", F.lit(b"x"))]
)
def test_raises_on_missing_or_modified_payload(spark, tmp_path, damage):
    archive_pages(
        spark.createDataFrame([(1, "a", "page")], PAGE_SCHEMA),
        f"{tmp_path}/sound",
        CRAWLED_AT,
    )
    spark.read.parquet(f"{tmp_path}/sound/heads").write.parquet(
        f"{tmp_path}/damaged/heads"
    )
    damage(spark.read.parquet(f"{tmp_path}/sound/payloads")).write.parquet(
        f"{tmp_path}/damaged/payloads"
    )
    with pytest.raises(PySparkException, match="no sound payload"):
        read_archive(spark, f"{tmp_path}/damaged").collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([], PAGE_SCHEMA), f"{tmp_path}/archive", CRAWLED_AT
    )
    assert read_archive(spark, f"{tmp_path}/archive").collect() == []


def test_archived_pages_query_reports_every_page(spark, small_corpus):
    pages = queries.read_corpus_table(spark, small_corpus, "pages").collect()
    assert sort_rows(
        queries.archived_pages(spark, small_corpus).drop("record_id")
    ) == sort_rows(build_expected_report(pages))

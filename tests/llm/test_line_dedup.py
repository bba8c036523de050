import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    sort_rows,
    documents,
    prose,
    collect_spec_rows,
    with_conflicting_columns,
)
from voltrail.llm import queries
from voltrail.llm.line_dedup import dedup_lines, build_keep_bitmaps


def brute_force_line_dedup(rows):
    def normalize_line(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    first_doc_by_line = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize_line(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize_line(line)) < 10
            or first_doc_by_line[normalize_line(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("partitions, batch_rows", [(8, 10_000), (37, 7)])
def test_dedup_matches_brute_force_when_duplicates_span_partitions(
    spark, set_conf, partitions, batch_rows
):
    set_conf("spark.sql.shuffle.partitions", partitions)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(partitions)
    line_pool = [prose(rng, 4) for _ in range(300)] + [
        "Accept all cookies",
        " accept ALL cookies\r",
    ] * 80
    line_pool += [
        "",
        "nine char",
        "ten  chars",
        "ééééééééé",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
        " ten  chars",
    ] * 8
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 8))) for _ in range(200)
    ] + 2 * EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-300, 300), len(texts)), texts))
    rows += [rows[0], (rows[1][0], texts[2]), (None, texts[3]), (None, None)]
    assert sort_rows(dedup_lines(documents(spark, rows))) == sort_rows(
        brute_force_line_dedup(rows)
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    shared_line = "a line that both have"
    rows = [
        (1, f"{shared_line}\n{shared_line}"),
        (2, f"a\nb\n{shared_line}\n{shared_line}\nc"),
        (3, shared_line),
    ]
    runs_by_doc = {
        row.doc_id: sort_rows(row.keep_runs)
        for row in build_keep_bitmaps(documents(spark, rows)).collect()
    }
    assert runs_by_doc == {1: [(0, 2)], 2: [(0, 2), (4, 1)], 3: []}


def test_removes_alternating_duplicate_lines_from_long_text(spark):
    lines = [f"this is line {line_number}" for line_number in range(100_000)]
    rows = [(1, "\n".join(lines[::2])), (2, "\n".join(lines))]
    assert sort_rows(dedup_lines(documents(spark, rows))) == sort_rows(
        brute_force_line_dedup(rows)
    )


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    rows = [(1, "a long enough line"), (2, "a long enough line\nb")]
    docs = with_conflicting_columns(documents(spark, rows), "text_hash", "n_lines")
    assert sort_rows(dedup_lines(docs)) == [
        (1, "a long enough line", "mine", 1, 0),
        (2, "b", "mine", 2, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_query_matches_sql_spec(spark, large_corpus):
    assert sort_rows(
        queries.deduplicated_lines(spark, large_corpus)
    ) == collect_spec_rows("deduplicated_lines", large_corpus)

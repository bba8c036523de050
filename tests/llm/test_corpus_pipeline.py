import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    apply_random_edits,
    junk,
    prose,
    with_conflicting_columns,
)
from voltrail.llm import queries

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def table(spark, rows):
    return spark.createDataFrame(
        [(doc_id, text, "en", "src0", len(text)) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {i: prose(rng, 200).replace("\n", " ") for i in range(200)}
    footer = "\nSubscribe to our newsletter."
    rows = [(i, text + footer) for i, text in clean_texts.items()]
    rows += [(300 + i, junk(rng, 200)) for i in range(40)] + [(400, "Too short.")]
    rows += [
        (500 + i, f"{apply_random_edits(rng, clean_texts[i], 1)} more")
        for i in range(10)
    ] + [(600, clean_texts[20])]
    docs = table(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(i, 1) for i in range(0, 200, 2)], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    outputs = {}
    for stage_name, stage_fn in corpus_pipeline.STAGES:
        stage_fn(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{stage_name}")
        docs = spark.read.parquet(f"{tmp_path}/{stage_name}")
        outputs[stage_name] = {row.doc_id: row for row in docs.collect()}

    assert (
        outputs["quality_rules"].keys()
        == outputs["line_dedup"].keys()
        == {*clean_texts, *range(500, 510), 600}
    )
    assert [outputs["line_dedup"][i].text for i in (0, 1, 600)] == [
        clean_texts[0] + footer,
        clean_texts[1],
        "",
    ]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"].values())
    assert outputs["jaccard_join"].keys() == {*clean_texts, 600}
    assert outputs["source_mixing"].keys() < clean_texts.keys() and len(
        outputs["source_mixing"]
    ) in (160, 161)
    assert outputs["sentencepiece"].keys() == outputs["source_mixing"].keys()
    decoded = docs.select(
        "doc_id", queries.load_default_tokenizer(spark).decode("ids")
    ).collect()
    assert all(
        text == outputs["source_mixing"][doc_id].text for doc_id, text in decoded
    )
    assert sort_rows(corpus_pipeline.run(spark, str(tmp_path))) == sort_rows(docs)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_corpus, name):
    long_text = prose(random.Random(2), 100_000)
    rows = [(i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(-1, long_text, "en", "src0", len(long_text))] * 2 + [
        (None, long_text[:999], "en", None, 999),
        (None,) * 5,
    ]
    extra_columns = (
        "row",
        "kept",
        "n_words",
        "n_lines",
        "n_dropped",
        "component_id",
        "epoch",
        "domain",
        "ids",
        "n_tokens",
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), *extra_columns
    )
    result_df = STAGES[name](spark, docs, small_corpus)

    actual_rows = result_df.collect()
    expected_counts = {
        "quality_rules": 3,
        "line_dedup": len(rows),
        "jaccard_join": len(rows) - 1,
        "sentencepiece": len(rows),
    }
    assert (
        len(actual_rows) == expected_counts[name]
        if name in expected_counts
        else actual_rows
    )
    if name != "sentencepiece":
        assert result_df.dtypes == docs.dtypes
        assert all(
            row[column] == "mine" for row in actual_rows for column in extra_columns
        )
    assert STAGES[name](spark, docs.limit(0), small_corpus).collect() == []

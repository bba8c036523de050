import random
import zlib

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from voltrail.llm import queries
from voltrail.llm.quality_classifier import classify, fit_classifier


def made_up(spark, rng, n_good, n_bad=0):
    texts = [
        generate(rng, rng.randint(60, 300))
        for generate, count in ((prose, n_good), (junk, n_bad))
        for _ in range(count)
    ]
    return documents(spark, enumerate(texts))


@pytest.mark.parametrize("good", [450, 1200])
def test_learns_prior_and_classes_without_negative_labels(spark, good):
    rng = random.Random(good)
    model = fit_classifier(
        made_up(spark, rng, good, 1500 - good), made_up(spark, rng, 500)
    )
    assert model.prior == pytest.approx(good / 1500, abs=0.04)
    predictions = classify(made_up(spark, rng, 100, 100), model).collect()
    assert sum(row.predicted == (row.doc_id < 100) for row in predictions) >= 196


def test_score_depends_only_on_full_text(spark):
    rng = random.Random(1)
    model = fit_classifier(made_up(spark, rng, 300, 200), made_up(spark, rng, 200))
    junk_suffixed_text = prose(rng, 1000) + "$$$ ".join(prose(rng, 200_000).split())
    rows = [
        (doc_id, text)
        for text in [*EDGE_CASE_TEXTS, junk_suffixed_text]
        for doc_id in (1, 1, 2, None)
    ]
    scored = classify(
        with_conflicting_columns(documents(spark, rows), "score", "predicted", "cell"),
        model,
    ).collect()
    assert (
        len(scored) == len(rows) == 4 * len({(row.text, row.score) for row in scored})
    )
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5)
        and row.cell == "mine"
        for row in scored
    )
    assert scored[-1].predicted == 0


def test_score_defaults_to_half_without_training_data(spark):
    docs_df = documents(spark, [(1, "some text")])
    empty_df = documents(spark, [])
    for model in (
        fit_classifier(docs_df, empty_df),
        fit_classifier(empty_df, docs_df),
        fit_classifier(empty_df, empty_df),
    ):
        assert sort_rows(classify(docs_df, model)) == [(1, "some text", 0.5, 1)]
        assert classify(empty_df, model).collect() == []


@pytest.mark.parametrize("corpus", ["small_corpus", "large_corpus"])
def test_classifies_held_out_documents_of_both_classes(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    scores_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.1


def test_held_out_labels_do_not_leak_into_scores(spark, small_corpus, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = queries.read_corpus_table(spark, small_corpus, "labels").collect()
    flipped_labels = [
        (row.doc_id, row.quality ^ is_held_out(row.doc_id)) for row in labels
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read_corpus_table(spark, small_corpus).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = sort_rows(queries.quality_scores(spark, small_corpus))
    assert scores == sort_rows(queries.quality_scores(spark, str(tmp_path)))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, _, _ in scores)

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    words_of,
)
from voltrail.llm import queries
from voltrail.llm.quality_rules import QualityRules, evaluate_quality

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_counts(text):
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        base_failed,
    )


def ngrams(text):
    punctuation = re.escape(string.punctuation)
    tokens = re.findall(rf"[{punctuation}]+|[^{punctuation}\x20\x09-\x0D]+", text)
    return tokens + list(zip(tokens, [*tokens[1:], None]))


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    half_repeated = " ".join([*map(str, range(15)), *map(str, range(45))])
    texts = [
        *EDGE_CASE_TEXTS,
        half_repeated,
        half_repeated[:-3],
        "a a a a",
        "a b\n \n \na b\na b ",
        prose(rng, 400_000),
    ]
    texts += [
        generate(rng, rng.randint(45, 55))
        for generate in (prose, junk)
        for _ in range(30)
    ]
    texts += ["".join(rng.choices("ab \n", k=200)) for _ in range(40)]
    rows = [*enumerate(texts), (None, texts[-1]), (0, texts[-2]), (0, texts[-2])]
    result_df = evaluate_quality(documents(spark, rows), documents(spark, []))
    assert sort_rows(result_df.select("doc_id", *COUNT_COLUMNS)) == sort_rows(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )
    assert result_df.filter(
        (F.col("kept") == F.col("base_failed")) | (F.col("log_ratio") != 0)
    ).isEmpty()


def test_log_ratio_matches_exact_multinomial_models(spark):
    trusted = ["the cat sat, and the dog ran.", "the dog sat."]
    raw = [*trusted, "buy $$$ now!! buy $$$ now!!", "the cat ran.", "the cat ran."]
    trusted_counts, raw_counts = (
        Counter(gram for text in texts for gram in ngrams(text))
        for texts in (trusted, raw)
    )
    scale = trusted_counts.total() / raw_counts.total()

    input_dfs = (documents(spark, enumerate(texts)) for texts in (raw, trusted))
    for row in evaluate_quality(
        *input_dfs, QualityRules(min_words=1, min_log_ratio=-0.3, smoothing=0.5)
    ).collect():
        ratios = [
            math.log((trusted_counts[gram] + 0.5) / (raw_counts[gram] * scale + 0.5))
            for gram in ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(sum(ratios) / len(ratios))
        assert row.kept == ("buy" not in row.text)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, prose(random.Random(1), 80))]),
        "kept",
        "n_words",
        "bucket",
        "n",
    )
    row = evaluate_quality(docs_df, docs_df).first()
    assert (row.kept, row.n_words, row.bucket, row.n) == (True, 80, "mine", "mine")


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            documents(spark, []), documents(spark, [(1, "some text")])
        ).collect()
        == []
    )


@pytest.mark.parametrize("corpus", ["small_corpus", "large_corpus"])
def test_classifies_held_out_documents_correctly(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    result_df = evaluate_quality(
        docs_df,
        queries.select_trusted_documents(spark, docs_df.filter(~is_held_out), data_dir),
    )
    held_out_df = result_df.filter(is_held_out & ~F.col("base_failed")).join(
        labels_df, "doc_id"
    )
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02


def test_quality_verdicts_query_returns_counts_for_every_document(spark, small_corpus):
    docs = queries.read_corpus_table(spark, small_corpus).collect()
    actual_df = queries.quality_verdicts(spark, small_corpus).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert sort_rows(actual_df) == sort_rows(
        (doc.doc_id, *compute_expected_counts(doc.text)) for doc in docs
    )

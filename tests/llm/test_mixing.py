import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import sort_rows, with_conflicting_columns
from voltrail.llm import queries
from voltrail.llm.mixing import (
    MixtureConfig,
    allocate_token_budgets,
    mix_sources,
    plan_mixture,
    select_mixture,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
LEAVES = [
    ("web", "en", "scarce", 10),
    ("web", "en", "modest", 300),
    ("web", "de", "ample", 1000),
    ("books", "en", "vast", 5000),
]


@pytest.mark.parametrize(
    "mixture, expected",
    [
        (MixtureConfig(total_tokens=80), [10, 10, 20, 40]),
        # The scarce source's shortfall goes to its sibling, so language and domain shares are preserved.
        (MixtureConfig(total_tokens=800), [10, 190, 200, 400]),
        # English web text is exhausted, so its shortfall is reallocated to German web text before books.
        (MixtureConfig(total_tokens=2000), [10, 300, 690, 1000]),
        (MixtureConfig(total_tokens=4000), [10, 300, 1000, 2690]),
        (MixtureConfig(total_tokens=10**12), [10, 300, 1000, 5000]),
        (MixtureConfig(total_tokens=2000, max_epochs=3), [30, 470, 500, 1000]),
        (
            MixtureConfig({("web",): 3, ("web", "en", "modest"): 0}, total_tokens=800),
            [10, 0, 590, 200],
        ),
        (MixtureConfig({("books",): 0}, corpus_share=0.1), [10, 300, 321, 0]),
        (MixtureConfig(total_tokens=3), [0, 0, 1, 2]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, mixture, expected):
    leaves_df = spark.createDataFrame(
        LEAVES, "domain string, lang string, source string, tokens long"
    )
    budgets = dict(
        allocate_token_budgets(leaves_df, mixture).select("source", "budget").collect()
    )
    assert [budgets[leaf[2]] for leaf in LEAVES] == expected


@pytest.mark.parametrize("count", [900, 20_000])
def test_selects_shortest_prefix_meeting_each_leaf_budget(spark, count):
    rng = random.Random(1)
    langs = ["en", "en", "de", None]
    sources = ["hot"] * 6 + ["a", "b", "rare", None]
    rows = [
        (i, "w " * rng.randint(0, 40), rng.choice(langs), rng.choice(sources))
        for i in range(count)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    mixture = MixtureConfig({("web",): 4}, {"rare": "books"}, max_epochs=3, seed=5)
    plan_df = plan_mixture(docs_df, mixture)

    remaining_budgets = {
        (leaf.lang, leaf.source): leaf.budget for leaf in plan_df.collect()
    }
    assert sum(remaining_budgets.values()) == sum(
        len(text) // 2 for _, text, _, _ in rows
    )
    epochs_df = docs_df.withColumn("epoch", F.explode(F.lit([0, 1, 2]))).filter(
        "text != ''"
    )
    expected = []
    for doc in epochs_df.orderBy(
        "epoch", F.xxhash64(F.lit(5), "epoch", "doc_id")
    ).collect():
        if remaining_budgets[doc.lang, doc.source] > 0:
            remaining_budgets[doc.lang, doc.source] -= len(doc.text) // 2
            expected.append(doc)
    assert sort_rows(select_mixture(docs_df, plan_df, mixture)) == sort_rows(expected)
    assert {doc.epoch for doc in expected} == {0, 1, 2}


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = spark.createDataFrame(
        [(i, None, "en", "a") for i in range(100)], DOCUMENT_SCHEMA
    )
    config = MixtureConfig(corpus_share=0.5)
    baseline, repartitioned, reseeded = (
        sort_rows(mix_sources(df, mixture, F.lit(3)))
        for df, mixture in (
            (docs_df, config),
            (docs_df.repartition(5), config),
            (docs_df, replace(config, seed=1)),
        )
    )
    assert baseline == repartitioned != reseeded
    assert len(baseline) == len(reseeded) == 50


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, "a b", None, None)] * 2 + [(1, "w " * 500_000, "en", "long")]
    rows += [(2, None, "de", "x"), (3, "", "de", "x")]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "domain", "cut", "length", "epoch"
    )
    mixed_df = mix_sources(docs_df, MixtureConfig(total_tokens=2))
    assert sort_rows(mixed_df) == sort_rows(
        (*row, "mine", "mine", "mine", 0) for row in rows[:3]
    )


def test_empty_input_returns_empty_mixture(spark):
    assert (
        mix_sources(
            spark.createDataFrame([], DOCUMENT_SCHEMA), MixtureConfig()
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": {("web",): -1}}, {"weights": {"web": 1}}, {"max_epochs": 0}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)


def test_source_mixture_query_matches_target_weights(spark, large_corpus):
    rows = queries.source_mixture(spark, large_corpus).collect()
    token_counts = Counter()
    for row in rows:
        token_counts.update(
            {row.domain: row.n_tokens, row.lang: row.n_tokens, "all": row.n_tokens}
        )
    shares = {
        name: token_counts[name] / token_counts["all"]
        for name in ("web", "reference", "books", "en")
    }
    assert shares == pytest.approx(
        {"web": 0.6, "reference": 0.3, "books": 0.1, "en": 0.5}, abs=0.01
    )
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)

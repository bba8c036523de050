import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    sort_rows,
    documents,
    apply_random_edits,
    groups_by_brute_force,
    prose,
    collect_spec_rows,
    with_conflicting_columns,
    words_of,
)
from voltrail.llm import queries, shingles
from voltrail.llm.jaccard import (
    JaccardJoin,
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_groups,
)


def brute_force_jaccard_groups(rows, join):
    n = join.shingle_words
    tokenized_texts = [words_of(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in tokenized_texts
    ]

    def are_linked(i, j):
        return bool(shingle_sets[i]) and len(
            shingle_sets[i] & shingle_sets[j]
        ) >= join.ratio * len(shingle_sets[i] | shingle_sets[j])

    groups = groups_by_brute_force([doc_id for doc_id, _ in rows], are_linked)
    return sort_rows(
        (doc_id, len(shingle_set), *group)
        for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups)
    )


def generate_edge_case_rows(seed):
    """Generate near-duplicate clusters of varying text length, a transitive chain, shared boilerplate and edge cases."""
    rng = random.Random(seed)
    boilerplate = prose(rng, 40)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One  TWO", "one two", "É", "é"]
    for length in (6, 9, 14, 30, 60, 60, 150, 400):
        original = prose(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 25))
            for _ in range(14)
        ]
    chain_words = prose(rng, 260).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 8)]
    texts += [f"{boilerplate} {prose(rng, rng.randint(1, 14))}" for _ in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(4, 12))) for _ in range(60)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        rows[70],
        rows[70],
        (None, texts[70]),
        (None, texts[70]),
        (rows[90][0], texts[110]),
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(size_boundary=0, block_tokens=256),
        JaccardJoin(size_boundary=1000, block_tokens=256),
        JaccardJoin(size_boundary=56, block_tokens=700),
        JaccardJoin(shingle_words=2, threshold=0.3, size_boundary=8, block_tokens=256),
        JaccardJoin(threshold=1),
    ],
)
def test_groups_match_brute_force_for_any_size_boundary(spark, join):
    rows = generate_edge_case_rows(join.size_boundary or 1)
    assert sort_rows(
        jaccard_groups(documents(spark, rows), join).drop("text_hash")
    ) == brute_force_jaccard_groups(rows, join)


def test_splitting_hot_shingle_posting_lists_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(shingles, "PROBE_INTERVAL", 2)
    monkeypatch.setattr(shingles, "MIN_HOT_PROBES", 5)
    monkeypatch.setattr(shingles, "POSTINGS_PER_BUCKET", 100)
    rows = generate_edge_case_rows(7)
    assert sort_rows(
        jaccard_groups(documents(spark, rows)).drop("text_hash")
    ) == brute_force_jaccard_groups(rows, JaccardJoin())


@pytest.mark.parametrize("held", [1, 3_000, 1_000_000])
def test_buffering_preserves_all_postings(spark, set_conf, monkeypatch, held):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    monkeypatch.setattr(shingles, "POSTINGS_PER_BUCKET", 100)
    monkeypatch.setattr(shingles, "MAX_HELD_POSTINGS", held)
    texts = [
        " ".join(map(str, range(start, start + 200))) for start in range(0, 4_000, 100)
    ]
    docs = documents(spark, enumerate([None, "", *texts])).coalesce(1)
    shingle_sets_df = docs.select(
        shingles.summarise_shingle_set("text", 1, 1.0).alias("set")
    ).select("set.*")

    shared_counts_df = (
        shingles.find_shared_tokens(docs, shingle_sets_df, 1)
        .groupBy("set_id")
        .sum("weight")
        .drop("set_id")
    )
    assert sort_rows(shared_counts_df) == [(100,)] * 2 + [(200,)] * 38


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def build_text(n_shingles, prefix="w"):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = [
        (1, build_text(200_000)),
        (2, build_text(150_000)),
        (3, build_text(200, "v")),
        (4, build_text(149, "v")),
    ]
    result_df = jaccard_groups(documents(spark, rows)).drop("text_hash")
    assert sort_rows(result_df) == [
        (1, 200_000, 1, 1),
        (2, 150_000, 1, 1),
        (3, 200, 3, 0),
        (4, 149, 4, 0),
    ]


def test_size_boundary_minimizes_total_cost(spark):
    def compute_boundary(*costs):
        return choose_size_boundary(
            spark.createDataFrame(costs, "size long, subset_cost long, scan_cost long")
        )

    assert (
        compute_boundary((5, 2, 100), (10, 30, 20), (20, 60, 90), (100, 900, 50)) == 20
    )
    assert compute_boundary((5, 9, 2), (10, 30, 20)) == compute_boundary() == 0


def test_keeps_one_row_per_group_and_preserves_input_columns(spark):
    text = prose(random.Random(1), 200)
    other_text = prose(random.Random(2), 200)
    rows = [
        (5, text),
        (3, text + " end"),
        (3, text + " end"),
        (9, text),
        (8, other_text),
        (1, None),
        (2, ""),
        (None, text),
    ]
    extra_columns = "component_id", "n_links", "text_hash", "row", "stays", "size"
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), *extra_columns)
    )
    assert deduped_df.columns == ["doc_id", "text", *extra_columns]
    assert sort_rows(deduped_df) == sort_rows(
        (*row, *["mine"] * len(extra_columns)) for row in [rows[1], *rows[4:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_sql_spec(spark, small_corpus):
    result_df = queries.near_duplicate_documents(spark, small_corpus)
    assert sort_rows(result_df) == collect_spec_rows(
        "near_duplicate_documents", small_corpus
    )

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from voltrail.llm import license_templates, queries
from voltrail.llm.license_scan import (
    GAP_COST,
    MATCH_SCORE,
    MISMATCH_SCORE,
    align,
    scan_licenses,
    winnow,
)
from voltrail.llm.license_templates import (
    APACHE_HEADER,
    MIT,
    Template,
    read_templates,
    get_standard_templates,
)

WORDS = st.lists(st.integers(1, 4), min_size=1, max_size=14)


def collect_license_matches(spark, *texts, templates=None):
    return [
        row.licenses
        for row in scan_licenses(
            documents(spark, enumerate(texts)), templates
        ).collect()
    ]


@settings(deadline=None)
@given(WORDS, WORDS)
def test_wide_band_alignment_matches_full_smith_waterman(template, text):
    def compute_best_score(text):
        scores = np.zeros((len(template) + 1, len(text) + 1), int)
        for i, j in np.ndindex(len(template), len(text)):
            diagonal = scores[i, j] + (
                MATCH_SCORE if template[i] == text[j] else MISMATCH_SCORE
            )
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - GAP_COST, scores[i + 1, j] - GAP_COST
            )
        return scores.max()

    padded = np.pad(text, len(template))
    alignment = align(np.array(template), padded)
    assert (
        alignment.score
        == compute_best_score(text)
        == compute_best_score(padded[alignment.first : alignment.end])
    )


@given(st.lists(st.integers(0, 20), min_size=1, max_size=40), st.integers(1, 6))
def test_winnow_selects_rightmost_minimum_hash_per_window(hashes, window_size):
    windows = [
        range(start, min(start + window_size, len(hashes)))
        for start in range(max(1, len(hashes) - window_size + 1))
    ]
    expected = {min(reversed(indexes), key=hashes.__getitem__) for indexes in windows}
    assert set(winnow(np.array(hashes), window_size)) == expected


def test_each_template_is_uniquely_identified(spark):
    rng = random.Random(1)
    templates = get_standard_templates()
    texts = [
        f"{prose(rng, 30)}\n{template.text}\n{prose(rng, 30)}" for template in templates
    ]
    for template, text, (match,) in zip(
        templates, texts, collect_license_matches(spark, *texts), strict=True
    ):
        assert (match.license, match.form, match.coverage) == (
            template.license,
            template.form,
            1,
        )
        assert text[match.start : match.end] == template.text.rstrip("./")


def test_formatting_is_ignored_and_edits_reduce_coverage(spark):
    commented_header = "🙂 é\n * " + APACHE_HEADER.upper().replace(" ", "\n * ")
    texts = (
        commented_header,
        apply_random_edits(random.Random(2), MIT, 25),
        MIT[: len(MIT) * 3 // 4],
        MIT[: len(MIT) // 3],
    )
    (header_match,), (edited_match,), (truncated_match,), fragment_matches = (
        collect_license_matches(spark, *texts)
    )
    assert (
        header_match.license,
        header_match.start,
        header_match.end,
        header_match.coverage,
    ) == ("Apache-2.0", 7, len(commented_header) - 1, 1)
    assert edited_match.license == "MIT" and 0.85 < edited_match.coverage < 1
    assert truncated_match.coverage == pytest.approx(0.75, abs=0.05)
    assert fragment_matches == []


def test_detects_license_with_inserted_clause_and_nested_notice(spark):
    rng, words = random.Random(4), MIT.split()
    prefix = " ".join(words[:80])
    suffix = " ".join(words[80:])
    clause = f"{prose(rng, 60)} or under the GNU General Public License, version 2 {prose(rng, 60)}"
    texts = (
        f"{prefix} {clause} {suffix}",
        f"{suffix} {clause} {prefix}",
        f"{prefix} {prose(rng, 1100)} {suffix}",
    )
    (full_match, notice), (only_notice,), large_gap_matches = collect_license_matches(
        spark, *texts
    )
    assert (
        full_match.license,
        full_match.start,
        full_match.end,
        full_match.coverage,
    ) == ("MIT", 0, len(texts[0]) - 1, 1)
    assert (
        notice.license == only_notice.license == "GPL-2.0" and large_gap_matches == []
    )


def test_long_templates_from_directory_match_despite_insertions_and_deletions(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    template_texts = {"Made-Up-1.0": prose(rng, 5000), "Made-Up-2.0": prose(rng, 5000)}
    for license_id, template_text in template_texts.items():
        (tmp_path / f"{license_id}.txt").write_text(template_text)
    words = template_texts["Made-Up-2.0"].split()
    edited_text = " ".join(
        [*words[:1500], prose(rng, 300), *words[1500:2500], *words[3500:]]
    )

    ((match,),) = collect_license_matches(
        spark, edited_text, templates=read_templates(spark, str(tmp_path))
    )
    assert match.license == "Made-Up-2.0" and match.coverage == pytest.approx(
        0.8, abs=0.005
    )
    monkeypatch.setattr(license_templates, "MAX_TEMPLATE_BYTES", 1000)
    with pytest.raises(ValueError, match="more than 1000 bytes"):
        read_templates(spark, str(tmp_path))


def test_notices_require_exact_word_match(spark):
    texts = (
        "under the Apache License, Version 1.1",
        "Some rights reserved",
        "All rights",
        "reserved",
        *EDGE_CASE_TEXTS,
    )
    assert collect_license_matches(spark, *texts) == [[]] * len(texts)


def test_long_text_is_scanned_without_truncation(spark):
    text = (
        f"{MIT} {MIT} {prose(random.Random(3), 300_000)} "
        + "All rights reserved. " * 2000
    )
    (matches,) = collect_license_matches(spark, text)
    assert [match.license for match in matches] == ["MIT"] * 2 + [
        "LicenseRef-All-Rights-Reserved"
    ] * 2000
    assert matches[-1].end == len(text) - 2


def test_custom_templates_and_tie_breaking(spark):
    templates = [
        Template(license_id, "notice", "for our eyes only")
        for license_id in ("first", "second")
    ]
    ((match,),) = collect_license_matches(
        spark, "For our eyes only! All rights reserved.", templates=templates
    )
    assert match.license == "first"
    assert collect_license_matches(spark, MIT, templates=[]) == [[]]
    with pytest.raises(ValueError, match="at least 3 words"):
        collect_license_matches(
            spark, "", templates=[Template("short", "notice", "two words")]
        )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, MIT)] * 2), "licenses", "start"
    )
    assert [
        (len(row.licenses), row.start) for row in scan_licenses(docs).collect()
    ] == [(1, "mine")] * 2
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_detects_sample_notices_without_false_positives(spark, large_corpus):
    license_by_notice = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    actual = dict(
        queries.license_findings(spark, large_corpus)
        .select("doc_id", "license_ids")
        .collect()
    )
    docs = queries.read_corpus_table(spark, large_corpus).collect()
    assert actual == {
        doc.doc_id: ",".join(
            license_id
            for notice, license_id in license_by_notice.items()
            if notice in doc.text
        )
        for doc in docs
    }

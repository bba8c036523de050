"""Helpers for building small test corpora. All prose and low-quality text is generated from random syllables."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.llm.sql import get_corpus_sql

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vé", "dor", "ni", "ßu", "pe", "ho"]
COMMON_WORDS = ["the", "of", "and", "to", "in", "a", "is", "that"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\n\x0b\x0c",
    "one",
    "É é É",
    "🙂 \x00 🙃",
    "a b\x85c",
    "x" * 3000,
]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of common and rare words, with occasional line breaks."""
    words, starts_sentence = [], True
    for _ in range(n_words):
        is_common = rng.random() < 0.35
        word = (
            rng.choice(COMMON_WORDS)
            if is_common
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(words).strip()


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: a navigation menu, spam or all-caps text."""
    words = prose(rng, n_words).split()
    return rng.choice(
        [" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper()]
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to `n_edits` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = rng.choices(
            SYLLABLES, k=rng.randint(0, 1)
        )
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add placeholder columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: F.lit("mine") for name in column_names})


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by their `repr`."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def groups_by_brute_force(
    ids: Sequence[int | None], are_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return `(smallest id in the connected component, degree)` for each row. Rows with a null id are never linked."""
    labels, degrees = list(range(len(ids))), [0] * len(ids)
    for i, j in combinations(
        [i for i, row_id in enumerate(ids) if row_id is not None], 2
    ):
        if are_linked(i, j):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            if labels[i] != labels[j]:
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    return [
        (min(ids[j] for j in range(len(ids)) if labels[j] == labels[i]), degrees[i])
        for i in range(len(ids))
    ]


def collect_spec_rows(query_name: str, data_dir: str) -> list[tuple]:
    """Run a query's SQL specification in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sort_rows(connection.sql(get_corpus_sql(query_name)).fetchall())

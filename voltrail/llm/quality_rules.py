"""Quality filtering by a hashed n-gram likelihood ratio (Xie et al., 2023), and rules for length and repetition.

Unigrams and bigrams of word and punctuation tokens are hashed into a fixed number of buckets. One multinomial over the
buckets is fitted on trusted text and one on the raw corpus, both without sampling. Counts are pre-aggregated per
partition, so no text is shuffled and only one value per bucket is collected and broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.llm.frames import with_struct_fields
from voltrail.llm.text import (
    WORDS_AND_PUNCTUATION,
    Texts,
    Tokens,
    map_texts,
    struct_array,
    iter_text_blocks,
)
from voltrail.llm.text_statistics import STATISTICS_TYPE, compute_text_statistics


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and model hyperparameters.

    `min_log_ratio` is in nats per n-gram. At 0 a text is equally likely under both models; the default rejects texts
    whose n-grams are on average a third less likely in trusted text. `smoothing` is the pseudocount added to each
    bucket, which shrinks its log ratio towards 0.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.4
    buckets: int = 1 << 18
    smoothing: float = 5.0


def evaluate_quality(
    docs_df: DataFrame, trusted_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit the model on the `text` column of both inputs and add the `apply_rules` columns to `docs_df`."""
    return apply_rules(docs_df, fit_log_ratios(docs_df, trusted_df, rules), rules)


def fit_log_ratios(
    raw_df: DataFrame, trusted_df: DataFrame, rules: QualityRules = QualityRules()
) -> np.ndarray:
    """Return the log-likelihood ratio of trusted text to raw text for each bucket.

    Rows are not deduplicated. Without trusted text all log ratios are 0, so only the fixed rules reject documents.
    """
    raw_counts = count_ngrams(raw_df, rules.buckets)
    trusted_counts = count_ngrams(trusted_df, rules.buckets)
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log(
        (trusted_counts + rules.smoothing) / (expected_counts + rules.smoothing)
    )


def count_ngrams(docs_df: DataFrame, num_buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for texts in iter_text_blocks(batch["text"]):
                bucket_ids = _ngram_buckets(
                    Tokens(texts, WORDS_AND_PUNCTUATION), num_buckets
                )
                counts += np.bincount(bucket_ids.ravel(), minlength=num_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def apply_rules(
    docs_df: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `compute_text_statistics` counts and the `log_ratio`, `base_failed` and `kept` columns.

    `log_ratio` is the mean over all n-grams in the text, without truncation. `base_failed` flags texts that are too
    short or too repetitive. Other texts are `kept` if their log ratio meets the threshold. Results depend only on the
    text, so duplicates get the same result. Null or empty texts have counts and a log ratio of 0, and fail as too short.
    """
    broadcast_ratios = docs_df.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: Texts) -> pa.Array:
        tokens = Tokens(texts, WORDS_AND_PUNCTUATION)
        token_log_ratios = broadcast_ratios.value[
            _ngram_buckets(tokens, len(broadcast_ratios.value))
        ].mean(axis=0)
        log_ratio = tokens.total(token_log_ratios) / tokens.counts.clip(min=1)
        return struct_array(
            **compute_text_statistics(texts, Tokens(texts)), log_ratio=log_ratio
        )

    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        with_struct_fields(
            docs_df,
            map_texts("text", compute_metrics, f"{STATISTICS_TYPE}, log_ratio double"),
        )
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= rules.min_log_ratio)
        )
    )


def _ngram_buckets(tokens: Tokens, num_buckets: int) -> np.ndarray:
    """Return unigram and bigram bucket ids as two rows. A text's last token is padded to form a bigram."""
    hashes = tokens.hashes()
    return (
        ((np.stack([hashes, tokens.ngrams(hashes, 2)]) >> 32) * np.uint64(num_buckets))
        >> 32
    ).view(np.int64)

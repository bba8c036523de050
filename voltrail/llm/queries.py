"""Predefined corpus queries. Each applies one operator, with its production settings, to a whole table.

They expect a directory with `documents`, `labels`, `embeddings` and `pages`, each as `<table>.parquet`. Texts and token
ids are reported as digests, which keeps the results small and comparable across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.llm import warc
from voltrail.llm.embedding_dedup import embedding_groups
from voltrail.llm.frames import filter_by_keys, with_struct_fields
from voltrail.llm.jaccard import jaccard_groups
from voltrail.llm.license_scan import scan_licenses
from voltrail.llm.line_dedup import dedup_lines
from voltrail.llm.mixing import MixtureConfig, source_domain, mix_sources
from voltrail.llm.quality_classifier import classify, fit_classifier
from voltrail.llm.quality_rules import evaluate_quality
from voltrail.llm.secret_scan import PATTERNS, scan_secrets
from voltrail.llm.text import word_count
from voltrail.llm.tokenizer import PieceTokenizer
from voltrail.llm.web_archive import (
    PAGE_ID_FIELD,
    REFERS_TO_PAGE_FIELD,
    archive_pages,
    read_archive,
)
from voltrail.settings import Settings
from voltrail.sources.tables import get_table_path
from voltrail.sources.workspace import new_temp_path, stage

TOKENIZER_FILE = "piece_bpe_32k.model"

# An executor and its Python worker each hold several off-heap copies of a batch. Spark's default is 64 MB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

# Default mixture: 80% of the corpus, 50% English in each domain, and up to two epochs of the curated sources.
DOMAIN_WEIGHTS = {"web": 6, "reference": 3, "books": 1}
DOMAIN_SOURCES = {
    "reference": ["src12", "src13", "src14", "src15", "src16"],
    "books": ["src17", "src18", "src19"],
}
TRAINING_MIXTURE = MixtureConfig(
    weights={(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()}
    | {(domain, "en"): 3 for domain in DOMAIN_WEIGHTS},
    domains={
        source: domain
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    },
    corpus_share=0.8,
    max_epochs=2,
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, setting an Arrow batch size suited to text unless the session already has one configured."""
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, BATCH_BYTES)
    )
    return spark.read.parquet(get_table_path(data_dir, table_name))


def select_trusted_documents(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Return the documents marked as high quality in the `labels` table."""
    positive_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    return filter_by_keys(docs_df, positive_labels_df, {"doc_id": F.col("doc_id")})


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> PieceTokenizer:
    """Load the 32k SentencePiece model from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return PieceTokenizer(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def with_token_digests(docs_df: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Add each text's token `ids`, `n_tokens`, and SHA-256 digests of the ids and the decoded text."""
    digests = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        with_struct_fields(docs_df, tokenizer.round_trip("text"))
        .withColumns(digests)
        .drop("decoded")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch. Word counts serve as token counts."""
    docs_df = read_corpus_table(spark, data_dir)
    token_counts_df = stage(
        docs_df.select("doc_id", "lang", "source", word_count("text").alias("n_tokens"))
    )
    mixture_df = mix_sources(token_counts_df, TRAINING_MIXTURE, F.col("n_tokens"))
    return mixture_df.select(
        "doc_id",
        source_domain(TRAINING_MIXTURE).alias("domain"),
        "lang",
        "source",
        "epoch",
        "n_tokens",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and Jaccard similarity >= 0.75."""
    return jaccard_groups(read_corpus_table(spark, data_dir)).drop("text_hash")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filter."""
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = evaluate_quality(
        docs_df, select_trusted_documents(spark, docs_df, data_dir)
    )
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "log_ratio"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, their maximum coverage and their spans as `license:start:end`."""
    scanned_df = scan_licenses(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return scanned_df.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_matches"),
        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias(
            "license_ids"
        ),
        F.array_max("licenses.coverage").alias("coverage"),
        _format_spans(F.col("licenses"), "license").alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credential findings per document: counts and a digest of base matches, and all spans as `kind:start:end`."""

    def count_matches(output_col: str, field: str, value: object) -> Column:
        return (
            F.size(F.filter("parts", lambda part: part[field] == value))
            .cast("long")
            .alias(output_col)
        )

    scanned_df = scan_secrets(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return scanned_df.withColumnRenamed("spans", "parts").select(
        "doc_id",
        *(
            count_matches(f"n_{pattern.kind}", "kind", pattern.kind)
            for pattern in PATTERNS
            if pattern.is_base
        ),
        F.sha2(
            _format_spans(F.filter("parts", lambda part: part["is_base"]), "kind"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("parts"), "kind").alias("spans"),
        count_matches("n_linked", "is_linked", True),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group within its label, using cosine similarity >= 0.93."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, and return per-document line counts and a digest of the remaining text."""
    deduplicated_df = dedup_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as WARC records, read them back, and return each record's metadata and payload digest."""
    archive_dir = new_temp_path(spark, "archive")
    archive_pages(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, Settings().as_of
    )
    header = F.col("head")
    return read_archive(spark, archive_dir).select(
        warc.header_field(header, PAGE_ID_FIELD).cast("long").alias("page_id"),
        F.octet_length("content").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("content")).alias("payload_digest"),
        warc.header_field(header, "WARC-Type").alias("record_type"),
        warc.header_field(header, REFERS_TO_PAGE_FIELD).cast("long").alias("refers_to"),
        warc.header_field(header, "WARC-Record-ID").alias("record_id"),
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, and digests of its token ids and decoded text."""
    tokenized_df = with_token_digests(
        read_corpus_table(spark, data_dir), load_default_tokenizer(spark)
    )
    return tokenized_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. Labels for a third of the documents are `held_out` to evaluate accuracy."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs_df = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", is_held_out.alias("held_out")
    )
    model = fit_classifier(
        docs_df,
        select_trusted_documents(spark, docs_df.filter(~F.col("held_out")), data_dir),
    )
    return classify(docs_df, model).select("doc_id", "held_out", "score", "predicted")


def _format_spans(spans: Column, label_field: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
        ",",
    )

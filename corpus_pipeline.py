"""Preprocess raw documents into token ids for training: filter, deduplicate, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and `sf_dir` is the directory
containing the corpus tables. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail import build_session
from voltrail.llm import queries
from voltrail.llm.jaccard import drop_near_duplicates
from voltrail.llm.line_dedup import dedup_lines
from voltrail.llm.mixing import mix_sources
from voltrail.llm.quality_rules import evaluate_quality
from voltrail.sources.workspace import new_temp_path, stages_released


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short (including null or empty), too repetitive or unlike the trusted set."""
    evaluated_df = evaluate_quality(
        _pack_rows(docs, "text"), queries.select_trusted_documents(spark, docs, sf_dir)
    )
    return evaluated_df.filter("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in an earlier document and update `n_chars`. Rows left with empty text are retained."""
    deduped_df = dedup_lines(_pack_rows(docs, "doc_id", "text"))
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(
        F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document per group. Texts with no words are always retained."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents according to `TRAINING_MIXTURE`. A document appears once per epoch it is selected for."""
    return mix_sources(
        _pack_rows(docs, "doc_id", "text", "lang", "source"), queries.TRAINING_MIXTURE
    ).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into `ids`, with digests of the ids and decoded text. Null or empty text yields no ids."""
    tokenized_df = queries.with_token_digests(
        docs, queries.load_default_tokenizer(spark)
    )
    return tokenized_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "lang", "source", "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to the shared directory as Parquet and reading it back.

    Stage outputs are retained for inspection. Other intermediate data is cleaned up as soon as its stage finishes.
    """
    docs = queries.read_corpus_table(spark, sf_dir)
    staging_dir = new_temp_path(spark, "corpus")
    for stage_name, stage_fn in STAGES:
        with stages_released(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{stage_name}")
        docs = spark.read.parquet(f"{staging_dir}/{stage_name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output",
        required=True,
        help="new folder to write the token ids to as Parquet",
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


def _pack_rows(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns plus the full row as a `row` struct, so operator outputs cannot overwrite its fields."""
    return docs.select(*required_columns, F.struct("*").alias("row"))


if __name__ == "__main__":
    main()

"""Command-line interface for the corpus queries."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from voltrail.llm import queries
from voltrail.session import build_session

QUERIES = [
    queries.source_mixture,
    queries.near_duplicate_documents,
    queries.quality_verdicts,
    queries.license_findings,
    queries.secret_findings,
    queries.near_duplicate_embeddings,
    queries.deduplicated_lines,
    queries.archived_pages,
    queries.tokenized_documents,
    queries.quality_scores,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and write its result as Parquet or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="voltrail.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", help="new folder to write the result to as Parquet"
        )
    args = parser.parse_args(argv)

    result = args.query(SparkSession.getActiveSession() or build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()

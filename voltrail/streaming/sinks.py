"""Streaming sink helpers. Each query stores its checkpoint in its output table's directory to keep them together."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voltrail.sources.workspace import stages_released

# Processing-time trigger interval. With an interval of None, a query processes all available data and then stops.
DEFAULT_TRIGGER_INTERVAL = "5 minutes"


def start_append_stream(
    df: DataFrame,
    table_path: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink's metadata log provides exactly-once semantics."""
    return (
        _create_stream_writer(df, table_path, interval)
        .format("parquet")
        .partitionBy(*partition_by)
        .start(table_path)
    )


def start_foreach_batch(
    df: DataFrame,
    table_path: str,
    interval: str | None,
    batch_handler: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Start a streaming query that calls `batch_handler` on each micro-batch.

    The handler must be idempotent because the last batch may be replayed after a restart.
    Data staged during a batch is cleaned up when that batch ends.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with stages_released(batch_df.sparkSession):
            batch_handler(batch_df)

    return (
        _create_stream_writer(df, table_path, interval)
        .foreachBatch(process_batch)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery], poll_seconds: int = 5) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(poll_seconds) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _create_stream_writer(
    df: DataFrame, table_path: str, interval: str | None
) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", f"{table_path}/_checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )

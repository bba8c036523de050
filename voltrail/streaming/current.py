"""Streaming jobs that maintain the latest record per key.

Selecting the latest record by event time is associative, so the stored table is the only state needed. Late,
duplicate and replayed rows can all be merged into it safely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltrail.operators import lookups
from voltrail.operators.status import latest_status
from voltrail.sources.schemas import VEHICLE_ID_COLUMN
from voltrail.sources.versioned import (
    VersionedTable,
    partition_by_hash,
    partition_by_value,
    read_latest_version,
)
from voltrail.sources.workspace import stage
from voltrail.streaming.sinks import DEFAULT_TRIGGER_INTERVAL, start_foreach_batch

DEFAULT_BUCKETS = 16

# The table property holding each lookup layer's row count, and the required size ratio between adjacent layers.
LAYER_ROWS_KEY = "layer_rows"
LAYER_SIZE_RATIO = 4


def stream_latest_status(
    snapshots: DataFrame,
    location: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    num_buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start a stream that upserts each vehicle's latest snapshot. Vehicles that stop reporting are retained.

    Each micro-batch is deduplicated first and rewrites only the buckets that contain its vehicles.
    """
    table = VersionedTable(
        snapshots.sparkSession,
        location,
        partition_by_hash(num_buckets, VEHICLE_ID_COLUMN),
    )
    if not table.exists:
        table.create(latest_status(snapshots).schema)

    def process_batch(batch: DataFrame) -> None:
        table.upsert(stage(latest_status(batch)), latest_status)

    return start_foreach_batch(snapshots, location, interval, process_batch)


def stream_lookup_table(
    elevation_batches: DataFrame,
    geocoder_responses: DataFrame,
    location: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a stream that merges elevation and geocoder responses into one lookup row per coordinate.

    The table only grows, and a batch's coordinates span the whole key range, so it is stored like an LSM tree: each
    layer is much smaller than the one below. A batch becomes the top layer and is compacted with any that are not much
    larger, so each row is rewritten a logarithmic number of times. `read_lookup_table` merges the layers on read.
    """
    responses = lookups.normalise_responses(elevation_batches, geocoder_responses)
    table = VersionedTable(
        responses.sparkSession, location, partition_by_value("layer")
    )
    if not table.exists:
        table.create(lookups.merge_latest_responses(responses).schema)

    def process_batch(batch: DataFrame) -> None:
        latest_responses = stage(lookups.merge_latest_responses(batch))
        layer_sizes = list(table.properties.get(LAYER_ROWS_KEY, []))
        row_count = latest_responses.count()
        layers_to_merge = [str(len(layer_sizes))]
        while layer_sizes and layer_sizes[-1] <= LAYER_SIZE_RATIO * row_count:
            row_count += layer_sizes.pop()
            layers_to_merge.append(str(len(layer_sizes)))
        merged_rows = lookups.merge_latest_responses(
            table.read(layers_to_merge).unionByName(latest_responses)
        ).withColumn("layer", F.lit(len(layer_sizes)))
        table.replace(
            merged_rows,
            layers_to_merge,
            {LAYER_ROWS_KEY: [*layer_sizes, row_count]},
            unstored=["layer"],
        )

    return start_foreach_batch(responses, location, interval, process_batch)


def read_lookup_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the table maintained by `stream_lookup_table`, merging its layers."""
    return lookups.select_lookup_values(
        lookups.merge_latest_responses(read_latest_version(spark, location))
    )

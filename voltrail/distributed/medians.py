"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.numbers import clamp

SKETCH_ACCURACY = 10_000
NUM_SALT_BUCKETS = 256


def with_median_input(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add `median_input`, a low-cardinality column with exactly the same per-group median as `value_column`.

    Spark's `median` collects all distinct values of a group in one task. Here a quantile sketch first finds a
    narrow range guaranteed to contain the median, and values outside it are clamped to its bounds. This preserves
    the median and leaves at most a thousandth of the values distinct. The join is salted so that a large
    group stays distributed across many tasks.

    `df` is read twice. It should be materialized and have no duplicate rows or null keys.
    """
    margin = 4 / SKETCH_ACCURACY
    bounds_df = (
        df.groupBy(*keys)
        .agg(
            F.percentile_approx(
                value_column, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY
            ).alias("bracket")
        )
        .withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
        )
    )
    bounds = F.col("bracket")
    return (
        df.withColumn("salt", F.pmod(F.hash(*df.columns), F.lit(NUM_SALT_BUCKETS)))
        .join(bounds_df, [*keys, "salt"], "left")
        .select(
            *df.columns, clamp(value_column, bounds[0], bounds[1]).alias("median_input")
        )
    )

"""DataFrame helpers for joining results back to their source rows, regardless of the other columns in the schema."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.sources.workspace import stage

# A hash table with this many two-column numeric keys uses less than 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def document_key() -> dict[str, Column]:
    """Return a composite key that identifies a document even if its id is null or shared by different texts."""
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    struct_name = temp_column_name()
    return _unpack_struct(df.withColumn(struct_name, struct), struct_name)


def join_results(
    df: DataFrame,
    results: DataFrame,
    keys: Mapping[str, Column],
    into: str | None = None,
) -> DataFrame:
    """Left join the non-key columns of `results` onto `df`, as a single struct column named `into` if given.

    `keys` maps key columns of `results` to expressions on `df`. The join is null-safe, and `results` must have at most
    one row per key.
    """
    right_keys, left_keys = (
        {name: temp_column_name() for name in keys} for _ in range(2)
    )
    struct_name = into or temp_column_name()
    values = F.struct(*(name for name in results.columns if name not in keys)).alias(
        struct_name
    )
    right = results.select(
        *(F.col(name).alias(alias) for name, alias in right_keys.items()), values
    )
    # Compute the join keys first to avoid shuffling text that is only needed for its hash.
    left = df.withColumns({left_keys[name]: key for name, key in keys.items()})
    join_conditions = [
        F.col(left_keys[name]).eqNullSafe(F.col(right_keys[name])) for name in keys
    ]
    joined = left.join(right, join_conditions, "left").drop(
        *right_keys.values(), *left_keys.values()
    )
    return joined if into else _unpack_struct(joined, struct_name)


def with_group_aggregate(df: DataFrame, keys: list[str], agg_expr: Column) -> DataFrame:
    """Add a per-group aggregate to each row. Unlike a window, this lets adaptive query execution split skewed groups."""
    return df.join(stage(df.groupBy(*keys).agg(agg_expr)), keys)


def filter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column], keep: bool = True
) -> DataFrame:
    """Return the rows whose keys are in `lookup_df` (semi join), or the other rows if `keep=False` (anti join).

    `keys` is as in `join_results`, but null keys never match. `lookup_df` is counted eagerly and broadcast if it has at
    most `MAX_BROADCAST_KEYS` rows, which avoids shuffling text. Otherwise both sides are shuffled.
    """
    right_keys = {name: temp_column_name() for name in keys}
    right = lookup_df.select(
        *(F.col(name).alias(alias) for name, alias in right_keys.items())
    )
    if right.count() <= MAX_BROADCAST_KEYS:
        right = F.broadcast(right)
    join_conditions = [keys[name] == F.col(alias) for name, alias in right_keys.items()]
    return df.join(right, join_conditions, "left_semi" if keep else "left_anti")


def _unpack_struct(df: DataFrame, struct_name: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.col(struct_name)[name]
            for name in df.schema[struct_name].dataType.names
        }
    ).drop(struct_name)

"""Versioned Parquet tables with copy-on-write updates.

Plain Parquet cannot be updated, and overwriting it in place loses rows if the job fails midway. Instead, changed
partitions are written to a new directory, and a numbered manifest then maps each partition to its directory:

    <table>/data/<random name>/part=<partition>/*.parquet
    <table>/_versions/000000007.json

Until the manifest is committed, readers see the complete previous version. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltrail.functions.clock import EXACT_TIME_FORMAT, utc_date, utc_month
from voltrail.sources import files

PARTITION_COLUMN = "part"
UNDATED_PARTITION = "undated"

# If set to N (minimum 2), a writer deletes directories it wrote once the latest N versions no longer reference them.
KEEP_VERSIONS_CONF_KEY = "spark.voltrail.keepVersions"


class PartitionSpec(NamedTuple):
    """A table layout: a description (stored to detect layout changes), a partition expression and a sort order."""

    description: str
    partition: Column
    order: tuple[str, ...] = ()


def partition_by_day(time: str) -> PartitionSpec:
    """Partition by UTC day, named by its ISO date, with a separate partition for null timestamps."""
    return PartitionSpec(
        f"day of {time}",
        F.coalesce(utc_date(time).cast("string"), F.lit(UNDATED_PARTITION)),
    )


def partition_by_value(expression: str) -> PartitionSpec:
    """Partition by the value of an SQL expression."""
    return PartitionSpec(f"value of {expression}", F.expr(expression).cast("string"))


def partition_by_month(time: str) -> PartitionSpec:
    """Partition by UTC month, named by its first day, with a separate partition for null timestamps."""
    return PartitionSpec(
        f"month of {time}",
        F.coalesce(utc_month(time).cast("string"), F.lit(UNDATED_PARTITION)),
    )


def partition_by_hash(buckets: int, *keys: str) -> PartitionSpec:
    """Partition by key hash, distributing keys evenly over a fixed number of buckets."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    return PartitionSpec(
        f"{buckets} buckets of {', '.join(keys)}", bucket.cast("string")
    )


class VersionedTable:
    """A table pinned to the latest version at the time it was opened, advancing only with its own commits.

    `layout` is required only for writes.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: PartitionSpec | None = None
    ) -> None:
        self._spark = spark
        self._location = location
        self._layout = layout
        self._versions = f"{location}/_versions"
        self.version = files.get_latest_version(spark, self._versions)
        self._state: dict[str, Any] = {"folders": {}, "properties": {}}
        # Maps each directory written by this instance to the last version that references it.
        self._last_read_by: dict[str, int] = {}
        if self.exists:
            self._state = files.read_version(spark, self._versions, self.version)
            if layout and layout.description != self._state["layout"]:
                raise ValueError(
                    f"{location} is laid out by {self._state['layout']}, not by {layout.description}"
                )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version > 0

    @property
    def partitions(self) -> list[str]:
        """The sorted names of the non-empty partitions."""
        return sorted(self._state["folders"])

    @property
    def properties(self) -> Mapping[str, Any]:
        """The table properties that writers committed with their data."""
        return self._state["properties"]

    def folder_of(self, partition: str) -> str | None:
        """Return a partition's directory relative to the table root. It changes whenever the partition is written."""
        return self._state["folders"].get(partition)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self._location}")
        schema = StructType.fromJson(self._state["schema"])
        paths = [
            f"{self._location}/{folder}"
            for name, folder in self._state["folders"].items()
            if partitions is None or name in partitions
        ]
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*paths)

    def read_placed(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, with each row's partition name in `part`."""
        if self._state["folders"].keys().isdisjoint(partitions):
            return self.read([]).withColumn(PARTITION_COLUMN, F.lit(UNDATED_PARTITION))
        return self.read(partitions).withColumn(
            PARTITION_COLUMN,
            F.regexp_extract(
                "_metadata.file_path", f".*/{PARTITION_COLUMN}=([^/]*)", 1
            ),
        )

    def create(self, schema: StructType) -> None:
        """Commit an empty first version, so that the table is readable before any data is written."""
        if self.exists:
            raise FileExistsError(f"there is a table at {self._location} already")
        self._publish(schema, folders={}, properties={})

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted names of the partitions that the rows belong to."""
        return sorted(
            name for (name,) in rows.select(self._layout.partition).distinct().collect()
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        properties: Mapping[str, Any] | None = None,
        unstored: Collection[str] = (),
        publish_after: Collection[Future] = (),
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Atomically overwrite the given partitions, or the whole table, with `rows`.

        `properties` are saved in the same commit. `unstored` columns are used for partitioning and then dropped. Data is
        written immediately, but the commit waits for the futures in `publish_after` to succeed. If given, `arrange`
        receives the rows with `part` added and overrides how they are distributed and sorted across write tasks.
        """
        partitioned_rows = rows.withColumn(
            PARTITION_COLUMN, self._layout.partition
        ).drop(*unstored)
        folders = self._write(
            (arrange or self._rebalanced)(partitioned_rows), partitions
        )
        for future in publish_after:
            future.result()
        self._publish(
            partitioned_rows.drop(PARTITION_COLUMN).schema, folders, properties or {}
        )

    def upsert(
        self, updates: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert rows into their partitions. `deduplicate` reduces existing and new rows to one per key."""
        if not self.partitions:
            self.replace(deduplicate(updates))
        elif affected_partitions := self.partitions_of(updates):
            self.replace(
                deduplicate(self.read(affected_partitions).unionByName(updates)),
                affected_partitions,
            )

    def replace_groups(self, group_keys: DataFrame, rows: DataFrame) -> None:
        """Replace all stored rows matching `group_keys` with `rows`. Groups without replacement rows are deleted."""
        if not self.partitions:
            self.replace(rows)
        elif affected_partitions := self.partitions_of(group_keys):
            retained_rows = self.read(affected_partitions).join(
                group_keys, group_keys.columns, "left_anti"
            )
            self.replace(rows.unionByName(retained_rows), affected_partitions)

    def revise(
        self,
        stale_rows: DataFrame,
        rows: DataFrame,
        keys: Sequence[str],
        unstored: Collection[str] = (),
    ) -> list[str]:
        """Replace `stale_rows`, which must come from `read_placed`, with `rows`.

        Only changed partitions are rewritten, and their names are returned. `keys` must uniquely identify a row. `rows`
        is read twice and should be staged.
        """
        partitioned_rows = rows.withColumn(
            PARTITION_COLUMN, self._layout.partition
        ).drop(*unstored)
        if changed_partitions := sorted(
            name
            for (name,) in differing_groups(
                stale_rows, partitioned_rows, [PARTITION_COLUMN]
            ).collect()
        ):
            retained_rows = self.read_placed(changed_partitions).join(
                stale_rows.filter(F.col(PARTITION_COLUMN).isin(changed_partitions)),
                list(keys),
                "left_anti",
            )
            merged_rows = partitioned_rows.filter(
                F.col(PARTITION_COLUMN).isin(changed_partitions)
            ).unionByName(retained_rows)
            folders = self._write(self._rebalanced(merged_rows), changed_partitions)
            self._publish(
                partitioned_rows.drop(PARTITION_COLUMN).schema, folders, properties={}
            )
        return changed_partitions

    def superseded_folders(self) -> list[str]:
        """List the directories that this version does not reference, for a retention job to expire.

        Expire only those already listed before the longest-running job started, as it may be reading an older
        version or about to commit a newer one. The library never deletes data written by an earlier run.
        """
        all_folders = {
            folder
            for name in files.list_names(self._spark, f"{self._location}/data")
            for folder in self._partition_folders(f"data/{name}").values()
        }
        return sorted(
            f"{self._location}/{folder}"
            for folder in all_folders - set(self._state["folders"].values())
        )

    def _rebalanced(self, partitioned_rows: DataFrame) -> DataFrame:
        return partitioned_rows.hint(
            "rebalance", PARTITION_COLUMN
        ).sortWithinPartitions(PARTITION_COLUMN, *self._layout.order)

    def _write(
        self, sorted_rows: DataFrame, partitions: Collection[str] | None
    ) -> dict[str, str]:
        """Write the rows and return the next version's partition-to-directory map, with `partitions` replaced."""
        folder = f"data/{uuid.uuid4().hex}"
        sorted_rows.write.partitionBy(PARTITION_COLUMN).parquet(
            f"{self._location}/{folder}"
        )

        folders = self._partition_folders(folder)
        self._last_read_by |= dict.fromkeys(folders.values(), self.version)
        if partitions is not None:
            if unexpected_partitions := folders.keys() - set(partitions):
                raise ValueError(
                    f"some rows belong in partitions that are not being replaced: {sorted(unexpected_partitions)}"
                )
            folders |= {
                name: existing_folder
                for name, existing_folder in self._state["folders"].items()
                if name not in partitions
            }
        return folders

    def _publish(
        self,
        schema: StructType,
        folders: Mapping[str, str],
        properties: Mapping[str, Any],
    ) -> None:
        manifest = {
            "layout": self._layout.description,
            "schema": schema.jsonValue(),
            "folders": folders,
            "properties": {**self.properties, **properties},
        }
        files.publish_version(self._spark, self._versions, self.version + 1, manifest)
        self.version += 1
        self._state = manifest
        self._expire_own_folders()

    def _expire_own_folders(self) -> None:
        self._last_read_by |= dict.fromkeys(
            self._last_read_by.keys() & self._state["folders"].values(), self.version
        )
        versions_to_keep = max(
            2, float(self._spark.conf.get(KEEP_VERSIONS_CONF_KEY, "inf"))
        )
        for folder, version in list(self._last_read_by.items()):
            if version <= self.version - versions_to_keep:
                file_system, path = files.resolve_hadoop_path(
                    self._spark, f"{self._location}/{folder}"
                )
                file_system.delete(path, True)
                del self._last_read_by[folder]

    def _partition_folders(self, folder: str) -> dict[str, str]:
        prefix = f"{PARTITION_COLUMN}="
        names = files.list_names(self._spark, f"{self._location}/{folder}")
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }


def read_latest_version(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest version of a table."""
    return VersionedTable(spark, location).read()


def differing_groups(
    old_rows: DataFrame, new_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of groups whose rows differ between two DataFrames. Only sums of row hashes are shuffled."""
    # Serialize to JSON first, so that rows with nulls in different columns hash differently.
    row_hash = F.xxhash64(
        F.to_json(F.struct(*new_rows.columns), {"timestampFormat": EXACT_TIME_FORMAT})
    ).cast("decimal(20)")
    signed_hashes = old_rows.select(*keys, (-row_hash).alias("hash")).union(
        new_rows.select(*keys, row_hash)
    )
    return (
        signed_hashes.groupBy(*keys)
        .agg(F.sum("hash").alias("balance"))
        .filter(F.col("balance") != 0)
        .drop("balance")
    )

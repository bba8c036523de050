"""File utilities for managing tables on any Hadoop-compatible file system."""

import bisect
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Metadata log of the streaming file sink. Once it exists, Spark ignores any table files not listed in it.
SINK_METADATA_DIR = "_spark_metadata"

# By default a file stream silently skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def check_appendable(spark: SparkSession, location: str, by_file_sink: bool) -> None:
    """Raise if appending would mix the streaming file sink with other writers, whose rows Spark silently ignores."""
    has_sink_log = exists(spark, f"{location}/{SINK_METADATA_DIR}")
    if has_sink_log and not by_file_sink:
        raise ValueError(
            f"{location} is written by a stream, and rows appended beside it would not be read"
        )
    if (
        by_file_sink
        and not has_sink_log
        and any(name[0] not in "_." for name in list_names(spark, location))
    ):
        raise ValueError(
            f"{location} holds rows that an appending stream would hide; merge into it instead"
        )


def get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the latest version in a directory, or 0 if there is none. Versions must be consecutive from 1."""

    def is_missing(version: int) -> bool:
        return not exists(spark, _get_version_path(folder, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect.bisect(
        range(1, upper_bound), False, lo=upper_bound // 2, key=is_missing
    )


def read_version(spark: SparkSession, folder: str, version: int) -> Any:
    """Read and parse the JSON file for the given version."""
    file_system, path = resolve_hadoop_path(spark, _get_version_path(folder, version))
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_version(
    spark: SparkSession, folder: str, version: int, content: Any
) -> None:
    """Atomically publish a JSON version file by renaming a temporary file. Never overwrites an existing version."""
    file_system, temp_path = resolve_hadoop_path(
        spark, f"{folder}-draft-{uuid.uuid4().hex}"
    )
    _, final_path = resolve_hadoop_path(spark, _get_version_path(folder, version))
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    file_system.mkdirs(final_path.getParent())
    if file_system.exists(final_path) or not file_system.rename(temp_path, final_path):
        raise FileExistsError(
            f"version {version} in {folder} was written by another job"
        )


def _get_version_path(folder: str, version: int) -> str:
    return f"{folder}/{version:09d}.json"


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

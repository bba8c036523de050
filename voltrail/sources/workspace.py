"""Checkpointing and staging of intermediate results on shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from voltrail.session import with_setting
from voltrail.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staging_dirs: ContextVar[list[str]] = ContextVar("staged_folders")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may do without the setting, because there every task sees the same disk.
    """
    spark_context = spark.sparkContext
    if spark_context.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        if not configured_dir and spark_context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
            )
        spark_context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="voltrail-")
        )
    return spark_context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path on shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for results that are read repeatedly."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table instead of a checkpoint.

    A staged table supports column pruning and gives the planner accurate size statistics. As the smaller
    side of a join, it is broadcast only below Spark's threshold. Above it, both sides are plain shuffles,
    which adaptive query execution requires in order to split a skewed key.

    Iterative self-joins must stage their state. A checkpoint inherits the planner's size estimate, whose
    digit count then multiplies with every iteration until planning takes hours.
    """
    spark = rows.sparkSession
    location = new_temp_path(spark, "stage")
    _staging_dirs.get([]).append(location)
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def stages_released(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `stage` wrote within the block. They must not be read afterwards."""
    folders: list[str] = []
    token = _staging_dirs.set(folders)
    try:
        yield
    finally:
        _staging_dirs.reset(token)
        for folder in folders:
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files after each write in the block instead of waiting for garbage collection."""
    return with_setting(spark, SHUFFLE_CLEANUP_CONF_KEY, "true")

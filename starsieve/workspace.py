"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is kept on an executor alone, so losing one costs at most the tasks it was running.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from starsieve.sources.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCRATCH_SETTING = "spark.starsieve.currentScratch"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder and a cluster gets an error,
    because its executors could not see a folder on this machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and urlparse(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _local_folder(sc.master))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{spark.conf.get(_SCRATCH_SETTING, None) or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint to allow reuse and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to Parquet, by default in the shared directory, and read it back.

    Unlike a checkpoint, this allows column pruning in later steps. Upstream shuffle files are
    cleaned up as soon as the write completes.
    """
    spark = df.sparkSession
    path = path or scratch_folder(spark, "table")
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    temp_dir = scratch_folder(spark, "steps")
    path, filesystem = resolve_hadoop_path(spark, temp_dir)
    filesystem.mkdirs(path)
    try:
        yield temp_dir
    finally:
        filesystem.delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a :func:`store` wrapper that writes its tables to a :func:`temporary_folder`."""
    with temporary_folder(spark) as temp_dir:
        yield lambda df, partition_by=(): store(
            df, f"{temp_dir}/{uuid.uuid4().hex}", partition_by
        )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect all scratch tables this session creates within the context to a :func:`temporary_folder`."""
    with temporary_folder(spark) as temp_dir, setting(
        spark, _SCRATCH_SETTING, temp_dir
    ):
        yield


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set the session config ``key`` to ``value``, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def _local_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="starsieve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir

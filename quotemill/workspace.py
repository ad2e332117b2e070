"""Cluster utilities for shared scratch storage, partitioning and concurrent Spark actions."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.sources.folders import Folder

MAX_CONCURRENT_ACTIONS = 8

# For skewed workloads, schedule several tasks per slot to balance out long-running tasks.
TASKS_PER_SLOT = 4

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ADAPTIVE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/quotemill/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage so that it is computed once and survives executor loss."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, prefix))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """Context manager that stores intermediate tables in a new directory and deletes it on exit.

    Call ``materialize`` inside the ``with`` block on any derived result that is needed afterwards.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)
        self._numbers = itertools.count()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as an intermediate table that is valid until the context exits."""
        return _write_and_read_back(df, f"{self._folder}/{next(self._numbers)}")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        Folder(self._spark, self._folder).remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each action.

    Spark otherwise keeps shuffle files until garbage collection triggers their cleanup, so a job
    with several materialized steps uses disk space for all of its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Convert a small list of tuples to a DataFrame whose size is known to the optimizer."""
    rows = list(rows)
    if not rows:
        return spark.sql(
            f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
        )
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the tasks per stage: the shuffle partition count, but at least one per core."""
    get_conf = spark.conf.get
    num_partitions = get_conf(_ADAPTIVE_PARTITIONS, None) or get_conf(
        _SHUFFLE_PARTITIONS, None
    )
    if num_partitions is None:
        # Spark's default is sized for a cluster; in local mode it only creates more small files.
        num_partitions = 1 if _is_local(spark) else get_conf(_SHUFFLE_PARTITIONS)
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def repartition_by_keys(
    df: DataFrame, *keys: str, is_uneven: bool = False
) -> DataFrame:
    """Repartition ``df`` by ``keys`` across all task slots.

    Set ``is_uneven`` to use more partitions for a skewed workload. The partition count is explicit
    because adaptive query execution sizes partitions by bytes and would coalesce narrow,
    compute-heavy rows into a few long tasks. Windows and aggregations on these keys need no
    further shuffle.
    """
    num_partitions = get_parallelism(df.sparkSession) * (
        TASKS_PER_SLOT if is_uneven else 1
    )
    return df.repartition(num_partitions, *keys)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by ``key`` only if it has fewer partitions than there are cores."""
    needs_repartition = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_by_keys(df, key) if needs_repartition else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Each thread gets its own copy of the job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

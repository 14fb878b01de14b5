"""Spark session setup and shared storage for intermediate results."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from itinera.sources.filesystem import escape_glob, qualify_path, resolve_hadoop_path

T = TypeVar("T")

# These settings improve performance and mitigate data skew; they do not affect results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Raw text compresses so well that even a small Parquet file benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Reuse generated code across iterations and streaming micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPED_FOLDERS: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "scoped_folders"
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("itinera")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Without that setting it lies in the temporary folder of the session's default file system,
    provided that the executors share this file system.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = qualify_path(spark, tempfile.gettempdir())
        if root.startswith("file:") and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
    return qualify_path(spark, f"{root}/itinera-{sc.applicationId}")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    path = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    _SCOPED_FOLDERS.get([]).append((spark, path))
    return path


def _remove_work_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


@contextmanager
def tidying_up() -> Iterator[None]:
    """On success, delete the work folders this thread created in the block. Results must be persisted elsewhere."""
    token = _SCOPED_FOLDERS.set(created_folders := [])
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
    for spark, path in created_folders:
        _remove_work_folder(spark, path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless it is explicitly configured."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back, so it survives executor loss.

    Unlike a checkpoint, Parquet is compressed, supports column pruning and gives Spark accurate size
    statistics. A checkpoint inherits a size estimate, which grows without bound over repeated joins.
    """
    spark = df.sparkSession
    path = work_folder(spark, "step")
    with _shuffle_cleanup(spark):
        (df.hint("rebalance", partition_by) if partition_by else df).write.parquet(
            path, partitionBy=partition_by
        )
    materialized = spark.read.schema(df.schema).parquet(escape_glob(path))
    _MATERIALIZED_FOLDERS[materialized] = path
    return materialized


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`, which must not be read afterwards.

    Other DataFrames are ignored, so only folders created by this process can be deleted.
    """
    for df in dfs:
        if path := _MATERIALIZED_FOLDERS.pop(df, None):
            _remove_work_folder(df.sparkSession, path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_cols)), observation.get


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

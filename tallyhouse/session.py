"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sinks.folders import ScratchFolder

T = TypeVar("T")

SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One upsert generates more classes than the default codegen cache holds. A larger cache and a
    # class loader shared by all sessions let the next batch reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
SQL_DEFAULTS = {
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON with duplicate keys is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JVM won't JIT-compile larger methods, so whole-stage codegen would slow down wide stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
LOCAL_SQL_DEFAULTS = {
    # In local mode, listing partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}
CLUSTER_SQL_DEFAULTS = {
    # Streaming state has one row per key, which can far exceed executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_CONCURRENT_JOBS = 8

_step_cleanup: ContextVar[ExitStack | None] = ContextVar("step_cleanup", default=None)


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for this package's jobs; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=SESSION_CONF | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the SQL defaults without overriding values already set on the session."""
    mode_defaults = LOCAL_SQL_DEFAULTS if _is_local(spark) else CLUSTER_SQL_DEFAULTS
    for key, value in (SQL_DEFAULTS | mode_defaults).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _create_scratch(spark: SparkSession, label: str) -> ScratchFolder:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not _is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return ScratchFolder(
        spark, checkpoint_dir or tempfile.gettempdir(), f"tallyhouse-{label}"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that all executors can access; it is deleted when the application exits.

    The folder is created under `spark.checkpoint.dir`, which is optional only in local mode.
    """
    return _create_scratch(spark, label).path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a scratch folder that is deleted when the block exits."""
    folder = _create_scratch(spark, label)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def freeing_steps() -> Iterator[None]:
    """On exit, delete the intermediate results that `materialize` wrote within the block."""
    with ExitStack() as cleanup:
        cleanup.callback(_step_cleanup.reset, _step_cleanup.set(cleanup))
        yield


def create_step_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is deleted when the enclosing `freeing_steps`, if any, exits."""
    folder = _create_scratch(spark, "step")
    if cleanup := _step_cleanup.get():
        cleanup.callback(folder.remove)
    return folder.path


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` to Parquet under `folder` (a new step folder by default) and read them back.

    This truncates the lineage, survives executor loss and gives the optimizer the actual data size.
    """
    spark = rows.sparkSession
    path = f"{folder or create_step_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, wait for all of them and raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each wrapper gets its own copy of the local properties, which track the running query.
        wrapped_tasks = (inheritable_thread_target(spark)(task) for task in tasks)
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
    return [future.result() for future in futures]

"""Session settings, shared scratch space and concurrent Spark actions."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Directories created by ``materialize`` in the innermost ``scratch_scope``.
_scoped_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "scoped_folders"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("rxsettle").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the cluster shares"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/rxsettle-{purpose}-{uuid.uuid4().hex}"


@cache
def _local_scratch_root() -> str:
    """Return a fallback temp directory for local mode, where all tasks run on this machine."""
    return tempfile.mkdtemp(prefix="rxsettle-")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in this scope on exit. It must not be read afterwards."""
    scratch_dirs: list[tuple[SparkSession, str]] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for spark, directory in scratch_dirs:
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(directory)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, so they survive executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    _scoped_folders.get([]).append((spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_counts(
    rows: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and count the matches for each condition in a single pass."""
    return materialize_with_metrics(
        rows, **{k: f"count_if({cond})" for k, cond in conditions.items()}
    )


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute ``aggregates`` in a single pass."""
    observation = Observation()
    metrics = [F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def release_unused_resources(spark: SparkSession) -> None:
    """Free the plans, broadcasts and shuffle files of queries that are no longer referenced.

    Spark cleans up only after garbage collection, which it triggers every 30 minutes by default.
    A full GC also releases the heap used for query planning, which otherwise grows with each job.
    """
    gc.collect()
    spark._jvm.System.gc()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    # Propagate the job group to worker threads. This returns a decorator only in pinned thread mode.
    decorator = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        targets = (
            decorator(action) if callable(decorator) else action for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]

"""SparkSession setup for the CLI and individual steps, and concurrent job execution."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Use a shuffled hash join to avoid the sort when the smaller side fits in each task's memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a call site for every column expression more than doubles planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads repeat the same steps for every slice and batch. These two settings let a step's
    # generated code be compiled once and reused from the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# In local mode, tables are small and file listing is cheap.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
}

_session_cache: dict[tuple[str, frozenset], SparkSession] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(map=SETTINGS)
    if master is not None:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a cached session with `spark`'s config plus `settings`, leaving `spark` unchanged."""
    merged_conf = spark.conf.getAll | dict(settings)
    cache_key = spark.sparkContext.applicationId, frozenset(merged_conf.items())
    if cache_key not in _session_cache:
        new_session = spark.newSession()
        for name, value in merged_conf.items() - new_session.conf.getAll.items():
            # Spark rejects changes to static, application-wide configs.
            with suppress(AnalysisException):
                new_session.conf.set(name, value)
        _session_cache.setdefault(cache_key, new_session)
    return _session_cache[cache_key]


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return `df` bound to `spark`. File listing and splitting still use its original session."""
    if df.sparkSession is spark:
        return df
    view_name = f"tillhouse_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs.

    This keeps the cluster from idling during small writes. Waits for all steps to finish, then
    returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

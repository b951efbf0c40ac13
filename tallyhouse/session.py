"""Required Spark session settings and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    # Days, months, date keys and timestamps without an offset all use UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so watermark filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # If a payload has duplicate keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let a task copy retained rows for a few ID ranges without first sorting by range.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Split skewed join partitions at runtime, even if that adds a downstream shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These settings only affect performance and must be set at session startup.
_STARTUP_SETTINGS = {
    # A pipeline cycle generates several hundred classes; the default cache of 100 would recompile them every time.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SETTINGS` to a session and return it."""
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent tasks concurrently so their Spark jobs share the cluster.

    Every task runs to completion even if another fails; the first failure in task order is then raised.
    """
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], task: Callable[[Item], Result]
) -> list[Result]:
    """Apply ``task`` to each item using :func:`run_concurrently` and return the results in input order."""
    return run_concurrently(spark, *(partial(task, item) for item in items))

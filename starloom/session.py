"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

# Let adaptive query execution split skewed join partitions, even if that adds a shuffle to the next stage.
# Rows with the same key compress well, so the default thresholds (256 MB and 5x the median) detect skew too late.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles several hundred generated classes; cache them for reuse by the next load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above 2,000 partitions, Spark otherwise reports average shuffle block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    **SKEW_SETTINGS,
}

MAX_CONCURRENT_JOBS = 16


def build_session(
    app_name: str = "starloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. The master comes from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def configure(spark: SparkSession) -> None:
    """Apply any skew-handling settings that are not already set on the session."""
    for key, value in SKEW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item in a thread pool so that the resulting Spark jobs run concurrently.

    Waits for all calls to finish before returning the results or raising the first exception.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], R]) -> list[R]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)


@contextmanager
def meanwhile(
    spark: SparkSession, func: Callable[[T], None]
) -> Iterator[Callable[[T], None]]:
    """Yield a non-blocking function that queues items for ``func`` on a background thread.

    Items are processed in submission order, and exiting the context waits for all of them.
    """
    futures = []
    with ThreadPoolExecutor(1) as pool:
        yield lambda item: futures.append(
            pool.submit(inheritable_thread_target(spark)(func), item)
        )
    for future in futures:
        future.result()

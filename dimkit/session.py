"""Spark session configuration for the CLI, and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2000 partitions, Spark tracks only the average size of smaller shuffle blocks, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Let AQE optimize skewed joins in user SQL even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting all sales when every dimension partition fits this limit at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Per-delivery jobs run the same plans repeatedly; the default codegen cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "dimkit") -> SparkSession.Builder:
    """Return a builder with the recommended config, leaving master and resource settings to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values and restore the originals on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run jobs concurrently to make use of idle cores. The jobs must not share any tables.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

"""Spark session configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Overflow in a monetary column must fail the job instead of producing null.
    "spark.sql.ansi.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Long jobs and streams generate far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds session-scoped artifacts, and per-session class loaders slow down compiling generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``. If ``master`` is omitted, ``spark-submit`` determines it."""
    conf = (
        SparkConf()
        .setAppName("tallyhouse")
        .setAll(list({**SETTINGS, **(overrides or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

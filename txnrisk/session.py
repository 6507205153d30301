"""Spark session setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes 31-feature plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured for these jobs. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("txnrisk").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count (if numeric) and the default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    return (
        max(int(shuffle_partitions), cores) if shuffle_partitions.isdigit() else cores
    )


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent steps in a thread pool and return their results in order.

    Iterative fits leave executors idle between iterations; overlapping them improves utilisation.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
        return list(pool.map(lambda target: target(), thread_targets))

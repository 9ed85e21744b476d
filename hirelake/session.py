"""Spark session setup, including the settings required for correct results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Daily partitions, load dates and alarm periods are all defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object with duplicate keys is still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# For ``IN`` lists up to this length, Parquet checks each value against page min/max statistics, not just their range.
KEYS_PER_LIST = 64

# Performance-only defaults. Values already set on the session take precedence.
TUNING = {
    # A single employer or file can cause heavy skew: split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text parsing and partitioned writes are expensive per byte, so even a small daily run should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # Unlike Spark's default, this type has statistics, which let filters on landing time skip whole files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_LIST),
}

# Performance-only static settings, which cannot be changed after the session starts.
STARTUP_TUNING = {
    # A stream reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply this library's settings to a running session. Called automatically when a table or folder is opened."""
    tuning_defaults = {
        name: value
        for name, value in TUNING.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (REQUIRED_SETTINGS | tuning_defaults).items():
        spark.conf.set(name, value)
    return spark


def get_session(app_name: str = "hirelake") -> SparkSession:
    """Get or create a configured session. Master, memory and shuffle sizes come from ``spark-submit``."""
    return configure(
        SparkSession.builder.appName(app_name).config(map=STARTUP_TUNING).getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override multiple session settings, restoring them on exit."""
    with ExitStack() as stack:
        for name, value in values.items():
            stack.enter_context(setting(spark, name, value))
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

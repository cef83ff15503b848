"""Spark session setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let identical stages reuse generated code, and size the codegen cache for a full refresh.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites costs a dozen calls into the JVM for every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Spark sizes partitions by compressed bytes, and an invoice line is over ten times larger in memory than on disk.
PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended configuration, which affects performance but not results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return apply_partition_size_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_partition_size_defaults(spark: SparkSession) -> SparkSession:
    """Apply `PARTITION_SIZE_CONF` to any unset keys, so larger inputs produce more partitions, not larger ones."""
    for key, size in PARTITION_SIZE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    return spark


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Key], Result],
    keys: Iterable[Key],
    max_workers: int = 8,
) -> dict[Key, Result]:
    """Run `job(key)` concurrently for every key, so one job's straggler tasks do not leave the cluster idle.

    All calls finish before the first failure is raised, so a retry never races with an earlier writer.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job), key) for key in keys
        }
    return {key: future.result() for key, future in futures.items()}

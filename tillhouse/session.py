"""Spark session setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One store may have a third of all sales; splitting that partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load needs more than the default 100 codegen entries, and each micro-batch reuses them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The fact table is partitioned by date, and Spark defaults to one listing task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings and any ``overrides`` applied.

    Results do not depend on these settings, so any other session works as well.
    """
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()


def run_concurrently[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently to make use of idle executors.

    Waits for all of them, then returns their results in order or raises the first error.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(wrap_target(job)) for job in jobs]
    return [future.result() for future in futures]

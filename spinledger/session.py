"""SparkSession setup and helpers for running multiple Spark jobs in one session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes plans four times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on these settings; any session works."""
    builder = SparkSession.builder.appName("spinledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings to list files with two tasks per core, not one per path (up to 10,000)."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


def run_concurrently(spark: SparkSession, actions: list[Callable[[], object]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group, so stopping a stream also cancels them.
    """
    with_job_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(with_job_context(action)) for action in actions]
        return [future.result() for future in futures]

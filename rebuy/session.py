"""Helpers for configuring Spark sessions and running concurrent jobs within a session."""

import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "rebuy") -> SparkSession:
    """Get or create a session for the CLI; the master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or ``defaultParallelism`` if unset; Spark's default of 200 rarely fits."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already configures it.

    Without cleanup, shuffle files remain until JVM garbage collection and accumulate across steps.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def pickle_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Result]],
    max_jobs: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    pool = ThreadPoolExecutor(max_jobs)
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)

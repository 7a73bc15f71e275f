"""Recommended session settings and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on city or batch rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming summaries keep one state row per city and month, so the state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # One ingest generates more classes than the default cache holds, and micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. The library doesn't require them."""
    options = {**DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("obsflow").config(map=options).getOrCreate()


@contextmanager
def in_background(spark: SparkSession, action: Callable[[], Any]) -> Iterator[Future]:
    """Run an action in a background thread, yield its future and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    All actions finish before the first error is raised, so none is left running after a failure.
    """
    with ExitStack() as stack:
        futures = [
            stack.enter_context(in_background(spark, action)) for action in actions
        ]
    return [future.result() for future in futures]

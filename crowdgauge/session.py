"""SparkSession setup for the CLI, with helpers for concurrency, file listing and serialization."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Capturing the Python call site of every column expression doubles the time to build a plan.
SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def get_session(app_name: str = "crowdgauge") -> SparkSession:
    """Get or create the SparkSession. Master and resource settings are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name).config(map=SESSION_CONFIG).getOrCreate()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently in the caller's job group and wait for all of them."""
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
        for future in [
            pool.submit(copy_context().run, step) for step in thread_targets
        ]:
            future.result()


@contextmanager
def listing_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily list files with one task per core, not per file, unless already configured."""
    is_unset = spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None
    if is_unset:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's task functions by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

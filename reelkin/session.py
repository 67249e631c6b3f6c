"""Spark session helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from reelkin.settings import TASK_ROWS

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("reelkin").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, Any]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def task_count_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return the task count for a stage that buffers its rows in memory, scaled to ``num_rows``."""
    return max(task_count(spark), ceil(num_rows / TASK_ROWS.of(spark)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Helpers for measuring a job's resource usage in a local Spark session."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_bytes[T](
    spark: SparkSession, job: Callable[[], T]
) -> tuple[T, int]:
    """Return a job's result and shuffle bytes written. Polls the files during the run because Spark deletes them early."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return file_sizes

    baseline_sizes, observed_sizes = get_shuffle_file_sizes(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while wait([future], timeout=0.3).not_done:
            observed_sizes |= get_shuffle_file_sizes()
    return future.result(), sum(
        size
        for path, size in (observed_sizes | get_shuffle_file_sizes()).items()
        if path not in baseline_sizes
    )

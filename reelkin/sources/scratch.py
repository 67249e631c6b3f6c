"""Intermediate results, persisted to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_OBSERVATION = "measures"
_NARROW_OPERATORS = ("Project", "Filter", "Generate")


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where all tasks share the same disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="reelkin-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def _attach_metrics(frame: DataFrame, measures: Sequence[Column]) -> DataFrame:
    return frame.observe(
        _OBSERVATION, *[measure.alias(f"m{n}") for n, measure in enumerate(measures)]
    )


def _read_observed_metrics(frame: DataFrame) -> list:
    """Read metrics from the executed plan. ``Observation`` waits for an event that a busy listener bus may drop."""
    metrics = frame._jdf.queryExecution().observedMetrics().apply(_OBSERVATION)
    return [metrics.get(index) for index in range(metrics.length())]


def materialize_with(frame: DataFrame, *measures: Column) -> tuple:
    """Return the materialized DataFrame, followed by the numeric aggregates observed while writing it."""
    frame = _attach_metrics(frame, measures)
    return materialize(frame), *_read_observed_metrics(frame)


def collect_metrics(frame: DataFrame, *measures: Column) -> list:
    """Compute numeric aggregates in a single scan, avoiding the shuffle that ``agg`` would add."""
    # This filter drops every row, but the optimizer cannot prove that, so the scan is not pruned.
    empty_df = _attach_metrics(frame, measures).filter(F.spark_partition_id() < 0)
    empty_df.collect()
    return _read_observed_metrics(empty_df)


def is_stored(frame: DataFrame) -> bool:
    """Return whether the plan is a file or checkpoint scan with only row-wise transformations.

    Materializing such a DataFrame would not make it cheaper to read.
    """
    plan = frame._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in _NARROW_OPERATORS:
        plan = plan.child()
    return plan.children().isEmpty()


def materialize_if_needed(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame for repeated scans, unless it already reads directly from storage."""
    return frame if is_stored(frame) else materialize(frame)


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Use instead of :func:`materialize` for iterative self-joins.

    A checkpoint inherits the size estimate of its plan, which every self-join squares.
    Writing a table resets the estimate to the actual size.
    """
    spark = frame.sparkSession
    path = new_folder(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)

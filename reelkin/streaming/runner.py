"""Write streams to output tables with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.skew import prefilter_by_keys
from reelkin.session import configured
from reelkin.sources.scratch import materialize
from reelkin.sources.store import Output, Table

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# State grows with the input, so store it on disk with RocksDB. User settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; an aggregation combines them map-side first.
    The current timestamp identifies the micro-batch and is stable across replays.
    """
    timestamped = stream.withColumn("_batch", F.current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")


def run_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    output: Output,
    name: str,
    interval: str | None,
) -> None:
    """Call ``apply_batch`` with each micro-batch's new or updated rows and a label that makes its writes idempotent.

    A batch replayed after a restart has the same rows and label, so tables that have
    already committed it skip the write.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        materialized = materialize(batch)
        # AQE is disabled for the stateful operators. They have finished by now, so restore the session's setting.
        with configured(
            batch.sparkSession, {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}
        ):
            apply_batch(materialized, f"{name}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    defaults = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    with configured(spark, defaults):
        query = writer.option(
            "checkpointLocation", f"{output.folder}/checkpoints/{name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def compute_running_totals(
    table: Table, increments: DataFrame, key: Sequence[str], label: str
) -> DataFrame:
    """Return the totals after this batch for the keys in ``increments``, which must have one row per key."""
    snapshot = table.read_before(label)
    if snapshot is None:
        return increments
    increments = materialize(increments)
    measures = [column for column in increments.columns if column not in key]
    previous_totals = prefilter_by_keys(snapshot, increments, key).select(
        *key, F.struct(*measures).alias("earlier")
    )
    totals = [
        (F.col(name) + F.coalesce(F.col("earlier")[name], F.lit(0))).alias(name)
        for name in measures
    ]
    return increments.join(previous_totals, list(key), "left").select(*key, *totals)

"""A block nested loop join for searches that compare most of one table with most of another.

Replicating each row to every task that needs it would exhaust disk space with shuffle data. Instead, each table
is shuffled at most once, into materialized *shards* of bounded size. A task keeps one query shard in memory and
streams a size-bounded *run* of the other table's shards, one at a time. Each additional run emits its own matches
for every query, so shards are compressed to reduce the number of runs.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from math import ceil
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.functions.vectors import score_sort_order
from reelkin.search.arrays import MATCH_SCHEMA
from reelkin.settings import BLOCK_CELLS, SWEEP_BYTES
from reelkin.sources.scratch import materialize_with

# Smaller shards save negligible memory, and the number of shard pairs grows quadratically with the shard count.
_MIN_SHARD_CELLS = 4_000
_MIN_COMPRESSED_BYTES = 256 * 1024
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Search = Callable[[Any, Iterator[Any]], Iterator[pa.RecordBatch]]


class Shards(NamedTuple):
    """Materialized shards, one ``(parcel, contents)`` row per partition, and the number of runs to read them in."""

    rows: DataFrame
    runs: int


def shard_count(spark: SparkSession, cells: int, multiple: int = 1) -> int:
    """Return the number of shards needed for ``cells`` matrix cells, rounded up to a multiple of ``multiple``."""
    return multiple * max(
        ceil(cells / max(BLOCK_CELLS.of(spark), _MIN_SHARD_CELLS) / multiple), 1
    )


def _serialize(contents: Any) -> bytes:
    pickled = pickle.dumps(contents, pickle.HIGHEST_PROTOCOL)
    if len(pickled) < _MIN_COMPRESSED_BYTES:
        return pickled
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        stream.write(pickled)
    return sink.getvalue().to_pybytes()


def _deserialize(contents: pa.BinaryScalar) -> Any:
    buffer = contents.as_buffer()
    is_uncompressed = buffer[:1].to_pybytes() == pickle.PROTO
    return pickle.load(
        pa.input_stream(buffer, compression=None if is_uncompressed else "zstd")
    )


def build_shards(
    rows: DataFrame,
    count: int,
    prepare: Callable[[pa.RecordBatch], Any] = lambda rows: rows,
    in_place: bool = False,
) -> Shards:
    """Apply ``prepare`` to the rows of each shard and materialize the serialized results.

    The int column ``parcel`` holds the shard id, which is below ``count``. ``prepare`` may return built-in, NumPy
    and Arrow values, but no classes from this package, which may not be installed on the executors.

    Materialized rows that are evenly distributed over at least ``count`` partitions can be sharded ``in_place``,
    without a shuffle. Each shard then consists of as many whole partitions as fit.
    """

    def serialize_shard(shard: pa.Table) -> pa.Table:
        contents = prepare(pa.concat_batches(shard.drop_columns("parcel").to_batches()))
        return pa.table(
            {"parcel": shard["parcel"][:1], "contents": [_serialize(contents)]}
        )

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            yield from serialize_shard(
                pa.Table.from_batches(non_empty_batches)
            ).to_batches()

    schema = "parcel int, contents binary"
    if in_place:
        num_partitions = rows.rdd.getNumPartitions()
        coalesced = rows.coalesce(
            max(ceil(num_partitions / max(num_partitions // count, 1)), 1)
        )
        serialized = coalesced.withColumn("parcel", F.spark_partition_id()).mapInArrow(
            serialize_partition, schema
        )
    else:
        serialized = (
            rows.repartitionById(count, "parcel")
            .groupBy("parcel")
            .applyInArrow(serialize_shard, schema)
        )
    serialized, total_bytes = materialize_with(
        serialized, F.sum(F.octet_length("contents"))
    )
    return Shards(
        serialized, ceil((total_bytes or 1) / SWEEP_BYTES.of(rows.sparkSession))
    )


def sweep(held: Shards, passing: Shards, search: Search, schema: str) -> DataFrame:
    """Apply ``search`` to each combination of an in-memory ``held`` shard and a streamed run of ``passing`` shards.

    Unless the session already sets the Arrow batch byte limit, this lowers it so large shards arrive one at a time.
    """
    conf = held.rows.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, str(4 * 1024 * 1024))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_pairs = (pair for batch in batches for pair in zip(*batch.columns))
        for _, run in groupby(shard_pairs, lambda pair: pair[1].as_py()):
            first, _, query_shard = next(run)
            yield from search(
                _deserialize(query_shard),
                map(_deserialize, chain([first], (pair[0] for pair in run))),
            )

    # Spark buffers the right-side partition in memory and streams the left-side partition.
    runs = passing.rows.select(F.col("contents").alias("passing")).coalesce(
        passing.runs
    )
    return (
        runs.hint("shuffle_replicate_nl")
        .crossJoin(held.rows)
        .mapInArrow(search_partition, schema)
    )


def sweep_top_matches(
    held: Shards, passing: Shards, search: Search, decimals: int | None = None
) -> DataFrame:
    """Find matches with :func:`sweep` and keep each query's top ``depth`` groups across all runs."""
    matches = sweep(held, passing, search, MATCH_SCHEMA)
    if passing.runs == 1:
        return matches
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(score_sort_order(decimals), "group_id")
    )
    return (
        matches.withColumn("place", rank)
        .filter(F.col("place") <= F.col("depth"))
        .drop("place")
    )

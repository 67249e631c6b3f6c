"""Skew-aware joins and partitioning for data in which a few keys account for most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from reelkin.session import task_count, task_count_for_rows
from reelkin.settings import BROADCAST_BYTES, HOT_KEY_ROWS, TASK_ROWS
from reelkin.sources.scratch import (
    is_stored,
    materialize_with,
    collect_metrics,
    materialize_if_needed,
)

# Caps the broadcast list of hot keys. Any key beyond the cap has less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Batches with at most this many keys use an IN filter, so Parquet predicate pushdown can skip files and pages.
_MAX_FILTER_KEYS = 1_000


def _estimate_byte_size(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in a Spark row, in bytes."""
    if isinstance(data_type, StringType):
        size = F.octet_length(value).cast("bigint")
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        size = F.aggregate(
            value,
            F.lit(8).cast("bigint"),
            lambda acc, x: acc + _estimate_byte_size(x, element_type),
        )
    elif isinstance(data_type, StructType):
        size = sum(
            _estimate_byte_size(value[field.name], field.dataType)
            for field in data_type
        )
    else:
        return F.lit(8)
    return F.coalesce(size, F.lit(0)) + 8


def _estimate_total_bytes(df: DataFrame) -> Column:
    return F.coalesce(
        F.sum(_estimate_byte_size(F.struct(*df.columns), df.schema)), F.lit(0)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is within the broadcast threshold. This scans ``df``, so materialize it first."""
    return collect_metrics(df, _estimate_total_bytes(df))[0] <= BROADCAST_BYTES.of(
        df.sparkSession
    )


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task and their estimated ``_rows``, or None if there are none.

    Hot keys are detected from a sample and collected to the driver so that every use sees the same set.
    """
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / threshold, 1.0)
    counts = (
        df.select(*key)
        .sample(fraction, seed=0)
        .groupBy(*key)
        .agg((F.count("*") / fraction).alias("_rows"))
    )
    hot_keys = counts.filter(F.col("_rows") > threshold)
    top_keys = hot_keys.orderBy(F.desc("_rows"), *key).limit(_MAX_HOT_KEYS).toArrow()
    return (
        df.sparkSession.createDataFrame(top_keys, hot_keys.schema)
        if top_keys.num_rows
        else None
    )


def split_hot_keys(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows (None if there are no hot keys). Keys must be non-null."""
    hot_keys = find_hot_keys(df, key)
    if hot_keys is None:
        return df, None
    hot_keys = F.broadcast(hot_keys)
    return df.join(hot_keys, list(key), "left_anti"), df.join(
        hot_keys, list(key), "left_semi"
    )


def split_and_repartition(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Apply :func:`split_hot_keys` to a stored DataFrame and repartition the regular rows by key to bound task size.

    If the data fits in one task, Spark may coalesce the partitions, so small batches produce few files.
    """
    spark, row_count = df.sparkSession, df.count()
    regular_rows, hot_rows = split_hot_keys(df, key)
    if row_count <= TASK_ROWS.of(spark):
        return regular_rows.repartition(*key), hot_rows
    return (
        regular_rows.repartition(task_count_for_rows(spark, row_count), *key),
        hot_rows,
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join with salting, which distributes the fact rows of each hot key across multiple tasks.

    Only the lookup rows of hot keys are replicated. The salt is a hash of the fact row, so partitioning
    is deterministic across task retries. ``how`` can be any join type driven by the fact side.
    """
    key, facts = list(key), materialize_if_needed(facts)
    num_partitions = max(task_count(facts.sparkSession), facts.rdd.getNumPartitions())

    # Set the partition count explicitly, or Spark would coalesce by input size before a join that fans out.
    def sort_merge_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return left.repartition(num_partitions, *on).join(
            right.repartition(num_partitions, *on).hint("merge"), on, how
        )

    hot_keys = find_hot_keys(facts, key)
    if hot_keys is None:
        return sort_merge_join(facts, lookup, key)
    num_salts = F.least(
        F.ceil(F.col("_rows") * 4 / HOT_KEY_ROWS.of(facts.sparkSession)),
        F.lit(4 * num_partitions),
    )
    # Wrap the key in a struct for null-safe matching, so null keys are salted too.
    hot_keys = F.broadcast(
        hot_keys.select(F.struct(*key).alias("_key"), num_salts.alias("_salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", F.struct(*key)).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.fillna({"_salts": 1}).select(
            *df.columns, salt.alias("_salt")
        )

    hashable_columns = [
        name for name, data_type in facts.dtypes if "map<" not in data_type
    ]
    salted_facts = add_salt(
        facts, F.pmod(F.xxhash64(*hashable_columns), F.col("_salts"))
    )
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return sort_merge_join(salted_facts, replicated_lookup, [*key, "_salt"]).drop(
        "_salt"
    )


class LookupTable:
    """A lookup table with few rows per key, for joining to facts whose keys may be skewed.

    Its size is estimated once: within the broadcast threshold it is broadcast, otherwise the join is salted.
    Rows that are not yet stored are materialized and measured in the same pass. Estimation is skipped when
    ``part_of`` marks the rows as a subset of a lookup table that is small enough to broadcast.
    """

    def __init__(self, rows: DataFrame, *key: str, part_of: LookupTable | None = None):
        self.key = list(key)
        if part_of is not None and part_of.is_small:
            self.rows, self.is_small = rows, True
        elif is_stored(rows):
            self.rows = rows
            self.is_small = fits_broadcast(rows)
        else:
            self.rows, size_bytes = materialize_with(rows, _estimate_total_bytes(rows))
            self.is_small = size_bytes <= BROADCAST_BYTES.of(rows.sparkSession)

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``facts`` on the left. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.key, how)
        return salted_join(facts, self.rows, self.key, how)


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter a large table by a batch's join keys to avoid shuffling rows that cannot match.

    If the batch is small and the table is sorted by the key, predicate pushdown reads only the relevant parts.
    """
    keys = batch.select(*key)
    collected_keys = keys.limit(_MAX_FILTER_KEYS + 1).toArrow()
    if collected_keys.num_rows > _MAX_FILTER_KEYS:
        return (
            table.join(F.broadcast(keys), list(key), "left_semi")
            if fits_broadcast(keys)
            else table
        )
    for name in key:
        table = table.filter(
            F.col(name).isin(collected_keys[name].unique().drop_null().to_pylist())
        )
    return table


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small stored or materialized input across all cores. Large inputs are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    # Spark divides a few files into one split per core, but splits in which no row group starts are empty.
    is_small = num_splits < num_cores or (
        num_splits == num_cores and 0 < len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if is_small else df

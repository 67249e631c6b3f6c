"""Order-dependent operations that never sort a whole table, or a hot key's rows, in a single task.

For deterministic results, ``order_by`` must have no ties within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.functions.literals import array_literal
from reelkin.operators.skew import split_hot_keys
from reelkin.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row's index within its partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def row_index_in_partition() -> Column:
    """Return a row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition, sort and materialize. Partition bounds are sampled and would differ if recomputed."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_place": row_index_in_partition()}
        )
    )


def _partition_offset(sorted_df: DataFrame, weight: Column) -> Column:
    """Return the sum of ``weight`` over preceding partitions. Collects one total per partition to the driver."""
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return array_literal(offsets, "bigint")[F.col("_range")]


def number_rows(
    df: DataFrame, order_by: Order, output_col: str = "position", start: int = 0
) -> DataFrame:
    """Assign consecutive global row numbers, beginning at ``start``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    row_number = _partition_offset(sorted_df, F.lit(1)) + F.col("_place") + start
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_place")


def running_total(
    df: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of an integer column, including the current row."""
    sorted_df = _range_partition_and_sort(df, order_by)
    window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = _partition_offset(sorted_df, F.col(value_col)) + F.sum(value_col).over(
        window
    )
    return sorted_df.withColumn(output_col, total).drop("_range", "_place")


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, and add the ``group_size``.

    Hot keys are sorted across partitions; all other keys use a window. The input is scanned more than
    once, so it should be materialized.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = regular_df.withColumns(
        {
            output_col: F.row_number().over(window).cast("bigint"),
            "group_size": F.count("*").over(full_window),
        }
    )
    if hot_df is None:
        return numbered
    hot_df = number_rows(hot_df, [*keys, *order_by], output_col)
    stats = hot_df.groupBy(*keys).agg(
        F.min(output_col).alias("_first"), F.count("*").alias("group_size")
    )
    hot_df = hot_df.join(F.broadcast(stats), list(keys)).withColumn(
        output_col, F.col(output_col) - F.col("_first") + 1
    )
    return numbered.unionByName(hot_df.drop("_first"))


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add ``value_col`` from the group's previous row, handling hot keys as in :func:`number_rows_per_group`."""
    regular_df, hot_df = split_hot_keys(df, keys)
    lagged = regular_df.withColumn(
        output_col, F.lag(value_col).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    if hot_df is None:
        return lagged
    hot_df = number_rows(hot_df, [*keys, *order_by], "_number")
    shifted = hot_df.select(
        *keys,
        (F.col("_number") + 1).alias("_number"),
        F.col(value_col).alias(output_col),
    )
    return lagged.unionByName(
        hot_df.join(shifted, [*keys, "_number"], "left").drop("_number")
    )


def get_window_group_limit(spark: SparkSession) -> int:
    """Return the largest ``k`` for which :func:`top_per_group` limits each group before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark limits each group to ``k`` rows before the shuffle, but only up to ``windowGroupLimitThreshold``.
    For a larger ``k``, all rows are numbered and then filtered.
    """
    if k <= get_window_group_limit(df.sparkSession):
        ranked = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        ranked = number_rows_per_group(
            materialize(df), keys, order_by, output_col
        ).drop("group_size")
    return ranked.filter(F.col(output_col) <= k)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by``. Uses map-side aggregation."""
    return _one_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``. Uses map-side aggregation."""
    return _one_per_key(df, keys, order_by, F.max)


def top_rows(
    df: DataFrame, order_by: Order, k: int, output_col: str = "rank"
) -> DataFrame:
    """Return the global top ``k`` rows, ranked from 1. Each partition emits only its local top ``k``."""
    top_k = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_k.withColumn(output_col, (row_index_in_partition() + 1).cast("int"))


def sample_rows(
    df: DataFrame, key: str, size: int, seed: int | str, output_col: str = "slot"
) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, using a seeded hash of a unique key."""
    return top_rows(df, [F.xxhash64(F.lit(str(seed)), key), key], size, output_col)


def split_evenly(
    df: DataFrame, order_by: Order, num_buckets: int, output_col: str = "piece_no"
) -> DataFrame:
    """Assign rows to contiguous buckets whose sizes differ by at most one, larger buckets first."""
    numbered = number_rows(df, order_by, "_number")
    base_size, remainder = divmod(numbered.count(), num_buckets)
    row_number = F.col("_number")
    large_bucket_id = F.call_function("div", row_number, F.lit(base_size + 1))
    small_bucket_id = F.call_function(
        "div", row_number - remainder, F.lit(max(base_size, 1))
    )
    bucket_id = F.when(
        row_number < remainder * (base_size + 1), large_bucket_id
    ).otherwise(small_bucket_id)
    return numbered.withColumn(output_col, bucket_id.cast("int")).drop("_number")

"""Column profiling for any table: missing values, distinct values and frequencies."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.text import split_genres
from reelkin.operators.ordering import number_rows
from reelkin.sources.scratch import materialize

# 2^14 registers give the HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14


def aggregate_per_column(
    table: DataFrame, build_aggregates: Callable[[Column, str], Mapping[str, Column]]
) -> DataFrame:
    """Aggregate all columns in a single pass, returning one row per column, keyed by ``column_name``.

    ``build_aggregates`` takes a column and its type name, and returns aggregate expressions by output name.
    """
    column_stats = []
    for name, data_type in table.dtypes:
        column = F.col("`" + name.replace("`", "``") + "`")
        fields = [
            expr.alias(field)
            for field, expr in build_aggregates(column, data_type).items()
        ]
        column_stats.append(F.struct(F.lit(name).alias("column_name"), *fields))
    return table.agg(F.array(*column_stats).alias("report")).select(F.inline("report"))


def profile(table: DataFrame) -> DataFrame:
    """Return each column's type and exact counts of present, missing and distinct values.

    Null and NaN are treated as missing, and all missing values together count as one distinct value.
    """

    def build_aggregates(column: Column, data_type: str) -> dict[str, Column]:
        if data_type in ("double", "float"):
            column = F.when(column == 0, 0.0).when(~F.isnan(column), column)
        missing_count = F.count("*") - F.count(column)
        return {
            "data_type": F.lit(data_type),
            "present_count": F.count(column),
            "missing_count": missing_count,
            "distinct_count": F.count_distinct(column)
            + F.least(missing_count, F.lit(1)),
        }

    return aggregate_per_column(table, build_aggregates)


def estimate_distinct(table: DataFrame) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog. Only the sketches are shuffled."""

    def build_aggregates(column: Column, _: str) -> dict[str, Column]:
        # Hash the values first, because the sketch ignores nulls and empty strings.
        sketch = F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS)
        return {"row_count": F.count("*"), "estimate": F.hll_sketch_estimate(sketch)}

    return aggregate_per_column(table, build_aggregates)


def head(table: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows in file order."""
    return table.orderBy("row_no").limit(num_rows)


def distinct_in_order(table: DataFrame, column: str) -> DataFrame:
    """Return the distinct values, including null, with their ``position`` in order of first occurrence."""
    first_occurrences = table.groupBy(column).agg(F.min("row_no").alias("first_row_no"))
    return number_rows(first_occurrences, ["first_row_no"]).select(
        "position", column, "first_row_no"
    )


def sorted_distinct(table: DataFrame, column: str) -> DataFrame:
    """Return the distinct values with their ``position`` in ascending order."""
    return number_rows(table.select(column).distinct(), [column])


def value_counts(
    table: DataFrame, column: str, count_column: str = "movie_count"
) -> DataFrame:
    """Count the rows for each non-null value."""
    return (
        table.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias(count_column))
    )


def ranked_value_counts(
    table: DataFrame, column: str, count_column: str = "movie_count"
) -> DataFrame:
    """Return :func:`value_counts` with a ``rank`` by descending frequency, breaking ties by value."""
    return number_rows(
        value_counts(table, column, count_column),
        [F.desc(count_column), column],
        "rank",
        start=1,
    )


def word_cloud_weights(
    table: DataFrame, column: str, max_words: int, count_column: str = "movie_count"
) -> DataFrame:
    """Return the most frequent values, with each count divided by the maximum count as ``weight``."""
    top_values = materialize(
        value_counts(table, column, count_column)
        .orderBy(F.desc(count_column), column)
        .limit(max_words)
    )
    return top_values.withColumn(
        "weight", F.col(count_column) / top_values.select(F.max(count_column)).scalar()
    )


def genre_shares(catalog: DataFrame) -> DataFrame:
    """Return the count and share of movies for each individual genre."""
    combinations = materialize(
        catalog.groupBy("genres").agg(F.count("*").alias("movies"))
    )
    exploded = combinations.select(
        F.explode(split_genres("genres")).alias("genre"), "movies"
    )
    counts = exploded.groupBy("genre").agg(F.sum("movies").alias("movie_count"))
    return counts.withColumn(
        "share", F.col("movie_count") / combinations.select(F.sum("movies")).scalar()
    )


def frequent_values(table: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return every value with a relative frequency of at least ``min_support``, and none below half of that.

    A frequent-items sketch avoids shuffling all distinct values. With m slots, its count error is
    at most 3.5/m of the ``total``; m is chosen to keep that below a fifth of ``min_support``.
    """
    top_items = F.call_function(
        "approx_top_k",
        F.col(column),
        F.lit(int(2 / min_support)),
        F.lit(int(3.5 * 5 / min_support) + 1),
    )
    return (
        table.agg(top_items.alias("top"), F.count(column).alias("total"))
        .select(F.inline("top").alias(column, "estimate"), "total")
        .filter(F.col("estimate") >= F.col("total") * (0.75 * min_support))
    )

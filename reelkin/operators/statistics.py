"""Summary statistics for numeric columns. Null, NaN and infinite values are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelkin.functions.literals import array_literal
from reelkin.operators.ordering import running_total
from reelkin.operators.profiling import aggregate_per_column
from reelkin.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEASURES = ("mean", "std", "minimum", *QUARTILES, "maximum")

# The quantile sketch has a relative rank error of at most 1 / _ACCURACY.
_ACCURACY = 5_000

# Brackets extend ten times the sketch error on each side of a quartile. Columns with few values are fully sorted.
_MARGIN = 10 / _ACCURACY
_MIN_ROWS_TO_BRACKET = 2 * _ACCURACY


def _finite_or_null(values: Column) -> Column:
    values = values.cast("double")
    return F.when(F.abs(values) < float("inf"), values)


def estimate_quartiles(table: DataFrame) -> DataFrame:
    """Compute approximate quartiles in a single pass, returning one row per column and ``quartile``."""

    def build_aggregates(values: Column, _: str) -> dict[str, Column]:
        estimates = F.percentile_approx(
            _finite_or_null(values), list(QUARTILES.values()), _ACCURACY
        )
        return {"value_count": F.count(_finite_or_null(values)), "estimates": estimates}

    quartiles = aggregate_per_column(table, build_aggregates).withColumn(
        "quartile", F.explode(F.lit([1, 2, 3]))
    )
    estimate = F.get("estimates", F.col("quartile") - 1).alias("estimate")
    return quartiles.select("column_name", "quartile", "value_count", estimate)


def describe(table: DataFrame) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact interpolated quartiles.

    Spark's built-in exact percentile collects a column's distinct values in one task. To avoid that, a first
    pass brackets each quartile with a sketch, and a second sorts only the values inside the brackets.
    """
    bounds = [p + sign * _MARGIN for p in QUARTILES.values() for sign in (-1, 1)]

    def build_aggregates(values: Column, _: str) -> dict[str, Column]:
        values = _finite_or_null(values)
        return {
            "value_count": F.count(values),
            "mean": F.avg(values),
            "std": F.stddev_samp(values),
            "minimum": F.min(values),
            "maximum": F.max(values),
            "brackets": F.percentile_approx(values, bounds, _ACCURACY),
        }

    summary = materialize(aggregate_per_column(table, build_aggregates))
    quartiles = _exact_quartiles(
        table, {row.column_name: row for row in summary.collect()}
    )
    return summary.join(quartiles, "column_name", "left").select(
        "column_name", "value_count", *MEASURES
    )


def describe_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Report each string or numeric column's position, supplied name, type and counts, plus statistics if numeric."""
    if not names:
        base_schema = "column_no int, column_name string, data_type string, value_count bigint, null_count bigint"
        return table.sparkSession.createDataFrame(
            [], ", ".join([base_schema, *(f"{name} double" for name in MEASURES)])
        )

    def build_aggregates(values: Column, data_type: str) -> dict[str, Column]:
        value_count = F.count(values)
        return {
            "data_type": F.lit(data_type),
            "value_count": value_count,
            "null_count": F.count("*") - value_count,
        }

    renamed = table.toDF(*map(str, range(len(names))))
    report = aggregate_per_column(renamed, build_aggregates)
    if numeric_columns := [
        name for name, data_type in renamed.dtypes if data_type != "string"
    ]:
        report = report.join(
            describe(renamed.select(*numeric_columns)).drop("value_count"),
            "column_name",
            "left",
        )
    else:
        report = report.withColumns(dict.fromkeys(MEASURES, F.lit(None).cast("double")))
    index = F.col("column_name").cast("int")
    display_name = array_literal(names, "string")[index]
    return report.select(
        (index + 1).alias("column_no"),
        display_name.alias("column_name"),
        *report.columns[1:],
    )


def _clamp_to_brackets(value: Column, summary: Row) -> Column:
    """Clamp values outside the brackets to a bracket boundary. This does not change the quartiles."""
    if summary.value_count < _MIN_ROWS_TO_BRACKET:
        return value
    lows = summary.brackets[::2]
    highs = summary.brackets[1::2]
    clamped = [
        F.when(value <= high, F.greatest(value, F.lit(low)))
        for low, high in zip(lows, highs)
    ]
    return F.coalesce(*clamped, F.when(value.isNotNull(), highs[-1]))


def _exact_quartiles(table: DataFrame, summaries: dict[str, Row]) -> DataFrame:
    names = table.columns
    renamed = table.toDF(*[f"c{index}" for index in range(len(names))])
    values = [
        _clamp_to_brackets(_finite_or_null(F.col(column)), summaries[name])
        for column, name in zip(renamed.columns, names)
    ]
    histogram = (
        renamed.select(F.posexplode(F.array(*values)).alias("index", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("index", "value")
        .agg(F.count("*").alias("rows"))
    )
    counts = [summaries[name].value_count for name in names]

    def get_for_column(items: list) -> Column:
        return F.lit(items)[F.col("index")]

    end_position = F.col("total") - get_for_column(
        [sum(counts[:index]) for index in range(len(names))]
    )

    def get_value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (end_position - F.col("rows") <= position) & (position < end_position),
                F.col("value"),
            )
        )

    def interpolate_quantile(p: float) -> Column:
        position = (get_for_column(counts) - 1) * p
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        running_total(materialize(histogram), ["index", "value"], "rows", "total")
        .groupBy("index")
        .agg(*[interpolate_quantile(p).alias(name) for name, p in QUARTILES.items()])
        .select(get_for_column(names).alias("column_name"), *QUARTILES)
    )

"""Test helpers for comparing results regardless of row order and running SQL statements in DuckDB."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelkin.sources.tables import SCHEMAS
from tests.samples import create_arrow_table


def create_df(spark: SparkSession, data: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(data, schema))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> str:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(
        (non_floats, [round(value, 6) for value in row if isinstance(value, float)])
    )


def rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps converted to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = [
            c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
            for c in result.columns
        ]
        result = zip(*[column.to_pylist() for column in columns])
    return sorted(map(tuple, result), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both results have the same rows, ignoring order and floating-point rounding errors."""
    actual, expected = rows(actual), rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} instead of {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that a result has the same column names, types and rows as the output of a SQL statement."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(statement, data_dir)
    schemas = [
        [(field.name, field.type.id) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{actual.schema} instead of {expected.schema}"
    assert_same_rows(actual, expected)

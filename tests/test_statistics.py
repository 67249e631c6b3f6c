from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reelkin.operators import statistics
from tests.comparing import assert_same_rows, create_df


def test_describe_interpolates_quartiles(spark):
    df = create_df(
        spark,
        [(1, None, 5), (2, None, None), (3, float("nan"), None), (10, None, None)],
        "a bigint, b double, c bigint",
    )
    expected = [
        ("a", 4, 4.0, (50 / 3) ** 0.5, 1.0, 1.75, 2.5, 4.75, 10.0),
        ("b", 0, *[None] * 7),
        ("c", 1, 5.0, None, *[5.0] * 5),
    ]
    assert_same_rows(statistics.describe(df), expected)


@pytest.mark.parametrize("rows", [10_000, 60_002])
def test_describe_is_exact_for_large_inputs(spark, rows):
    rng = np.random.default_rng(0)
    columns = {
        "spread.out": rng.lognormal(size=rows),
        "hot value": np.where(rng.random(rows) < 1 / 3, 0.5, rng.normal(size=rows)),
        "two_halves": np.arange(rows) // (rows // 2) * 1000.0,
        "ascending": np.arange(rows, dtype=float),
    }
    expected = [
        (
            name,
            rows,
            *map(
                float,
                [
                    values.mean(),
                    values.std(ddof=1),
                    *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
                ],
            ),
        )
        for name, values in columns.items()
    ]
    assert_same_rows(
        statistics.describe(spark.createDataFrame(pa.table(columns)).repartition(40)),
        expected,
    )

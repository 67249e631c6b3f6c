"""Shared utilities for the rating models: batched ridge regression and RMSE evaluation.

Spark aggregates the sums of products for each regression. A task solves one small system per row, so
the cost of solving for a user or movie is independent of its number of ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ratings import HALF_STARS
from reelkin.operators.skew import LookupTable
from reelkin.sources.scratch import materialize

_SYSTEMS_PER_STEP = 500


def cell_index(
    row: Column | int, column: Column | int, num_features: int
) -> Column | int:
    """Return a cell's flat index in the normal equations. Column ``num_features`` is the right-hand side."""
    return row * (num_features + 1) + column


def solve_equations(equations: np.ndarray, penalties: Sequence[float]) -> np.ndarray:
    """Solve one ridge system per row. Each row holds the upper-triangular sums, laid out by :func:`cell_index`."""
    num_features = len(penalties)
    upper, rhs = np.split(
        equations.reshape(-1, num_features, num_features + 1), [num_features], axis=2
    )
    lhs = upper + np.triu(upper, 1).transpose(0, 2, 1) + np.diag(penalties)
    return np.linalg.solve(lhs, rhs)[:, :, 0]


def solve_ridge(
    cell_indices: Column, sums: Column, penalties: Sequence[float]
) -> Column:
    """Return the ridge coefficients, given the upper-triangular sums and the :func:`cell_index` of each."""
    num_features = len(penalties)

    def solve_chunk(cell_lists: pa.ListArray, sum_lists: pa.ListArray) -> np.ndarray:
        equations = np.zeros((len(cell_lists), num_features * (num_features + 1)))
        row_indices = np.repeat(
            np.arange(len(cell_lists)), cell_lists.value_lengths().to_numpy()
        )
        equations[row_indices, cell_lists.flatten().to_numpy()] = (
            sum_lists.flatten().to_numpy()
        )
        return solve_equations(equations, penalties).ravel()

    def solve(cell_lists: pa.Array, sum_lists: pa.Array) -> pa.Array:
        chunks = [
            slice(start, start + _SYSTEMS_PER_STEP)
            for start in range(0, len(cell_lists), _SYSTEMS_PER_STEP)
        ]
        solutions = np.concatenate(
            [solve_chunk(cell_lists[chunk], sum_lists[chunk]) for chunk in chunks]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(cell_lists) + 1) * num_features, solutions
        )

    return F.arrow_udf(solve, "array<double>")(cell_indices, sums)


def mean_rating(ratings: DataFrame) -> float:
    """Return the mean rating, or the midpoint of the scale if there are no ratings."""
    return ratings.agg(F.avg("rating")).collect()[0][0] or float(np.mean(HALF_STARS))


def clip_to_rating_scale(prediction: Column) -> Column:
    """Clip a prediction to the range of valid ratings."""
    return F.least(F.greatest(prediction, F.lit(HALF_STARS[0])), F.lit(HALF_STARS[-1]))


def compute_rmse(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the RMSE of ``predicted`` and of a baseline that predicts each user's mean training rating."""
    user_means = materialize(
        training.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("rating"), 2)))

    return (
        LookupTable(user_means, "user_id")
        .join(predictions)
        .agg(
            F.count("*").alias("ratings"),
            rmse("predicted").alias("model_rmse"),
            rmse("user_mean").alias("baseline_rmse"),
        )
    )

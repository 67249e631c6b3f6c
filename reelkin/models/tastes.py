"""Per-user genre preference model: ridge regression of ratings on L2-normalized movie term vectors.

Each user's regression has one coefficient per term in the movies they rated, regardless of vocabulary size.
Spark aggregates the sparse normal equations, and an Arrow UDF solves them for a batch of users at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.vectors import dot_product
from reelkin.models.regression import mean_rating, clip_to_rating_scale
from reelkin.operators.skew import LookupTable
from reelkin.search.arrays import owners, lookup_indexes

_BASELINE_PENALTY = 2.0
# The intercept uses the empty string as its term so that it sorts before all real terms.
_BASELINE = ""
_MAX_STEPS = 1_000
_TOLERANCE = 1e-26


def fit(groups: DataFrame, train_df: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit ``(user_id, baseline, tastes)`` on ratings that include their movie's ``group_id``.

    ``tastes`` is a sparse vector with one coefficient, in rating units, per term in the user's rated movies.
    """
    global_mean = mean_rating(train_df)
    product = F.col("product")
    sums = (
        LookupTable(_feature_products(groups), "group_id")
        .join(train_df)
        .groupBy("user_id", "row", "column")
        .agg(
            F.sum(product).alias("sum"),
            F.sum(product * (F.col("rating") - global_mean)).alias("target"),
        )
    )
    entries = F.sort_array(F.collect_list(F.struct("row", "column", "sum", "target")))
    equations = (
        sums.repartition("user_id").groupBy("user_id").agg(entries.alias("entries"))
    )

    def solve(systems: pa.Array) -> pa.Array:
        return _solve_conjugate_gradient(systems, penalty)

    coefficients = F.arrow_udf(solve, "array<struct<term: string, weight: double>>")(
        "entries"
    )
    return equations.withColumn("fitted", coefficients).select(
        "user_id",
        (F.col("fitted")[0].weight + global_mean).alias("baseline"),
        F.slice("fitted", 2, F.size("fitted")).alias("tastes"),
    )


def _feature_products(groups: DataFrame) -> DataFrame:
    """Return the upper triangle of each group's feature outer product, including the intercept."""
    unit_vector = F.transform(
        "vector",
        lambda entry: entry.withField("weight", entry.weight / F.sqrt("norm2")),
    )
    features = F.array_prepend(
        unit_vector,
        F.struct(F.lit(_BASELINE).alias("term"), F.lit(1.0).alias("weight")),
    )
    return (
        groups.select("group_id", features.alias("values"))
        .select("group_id", "values", F.inline("values").alias("row", "left"))
        .select("group_id", "row", "left", F.inline("values").alias("column", "right"))
        .filter(F.col("row") <= F.col("column"))
        .select(
            "group_id",
            "row",
            "column",
            (F.col("left") * F.col("right")).alias("product"),
        )
    )


def _solve_conjugate_gradient(systems: pa.ListArray, penalty: float) -> pa.ListArray:
    """Run Jacobi-preconditioned conjugate gradient on one sorted list of matrix entries per user.

    The intercept row has an entry for every coefficient, and its targets form the right-hand side.
    """
    entries = systems.flatten()
    entry_users = owners(systems)
    vocab = entries.field("column").unique()
    rows, columns = (
        entry_users * len(vocab) + lookup_indexes(vocab, entries.field(axis))
        for axis in ("row", "column")
    )
    intercept_entries = np.flatnonzero(rows % len(vocab) == 0)
    rows, columns = (
        lookup_indexes(pa.array(columns[intercept_entries]), pa.array(keys))
        for keys in (rows, columns)
    )
    sums = entries.field("sum").to_numpy()
    user_idx = entry_users[intercept_entries]
    is_intercept = np.diff(user_idx, prepend=-1) > 0
    off_diagonal = rows != columns
    diagonal = sums[~off_diagonal] + np.where(is_intercept, _BASELINE_PENALTY, penalty)
    rows, columns, sums = rows[off_diagonal], columns[off_diagonal], sums[off_diagonal]

    weights = np.zeros(len(user_idx))
    residual = entries.field("target").to_numpy()[intercept_entries]
    direction = residual / diagonal
    error = initial_error = np.bincount(user_idx, residual * direction)
    for _ in range(_MAX_STEPS):
        active = error > _TOLERANCE * initial_error
        if not active.any():
            break
        matvec = diagonal * direction
        matvec += np.bincount(rows, sums * direction[columns], len(user_idx))
        matvec += np.bincount(columns, sums * direction[rows], len(user_idx))
        alpha = np.divide(
            error,
            np.bincount(user_idx, direction * matvec),
            np.zeros_like(error),
            where=active,
        )[user_idx]
        weights = weights + alpha * direction
        residual = residual - alpha * matvec
        error, prev_error = np.bincount(user_idx, residual**2 / diagonal), error
        beta = np.divide(error, prev_error, np.zeros_like(error), where=active)[
            user_idx
        ]
        direction = residual / diagonal + beta * direction
    coefs = pa.StructArray.from_arrays(
        [entries.field("column").take(intercept_entries), weights], ["term", "weight"]
    )
    return pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_intercept), len(user_idx)), coefs
    )


def predict(model: DataFrame, groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add a ``predicted`` rating to rows with a ``group_id`` and a ``user_id`` in the materialized model."""
    with_vectors = LookupTable(
        groups.select("group_id", "vector", "norm2"), "group_id"
    ).join(pairs)
    genre_effect = F.coalesce(
        F.try_divide(dot_product("vector", "tastes"), F.sqrt("norm2")), F.lit(0.0)
    )
    predicted = clip_to_rating_scale(F.col("baseline") + genre_effect).alias(
        "predicted"
    )
    return (
        LookupTable(model, "user_id")
        .join(with_vectors)
        .select(*pairs.columns, predicted)
    )

"""Test matrix factorisation against its normal equations and check its shuffle volume across iterations."""

from __future__ import annotations

import numpy as np
import pytest

from reelkin.models import collaborative
from reelkin.operators.ratings import catalog_ratings
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows, create_df
from tests.measuring import measure_shuffle_bytes


def create_ratings_df(spark, num_users: int, num_movies: int):
    pairs_df = spark.range(num_users * num_movies).filter("pmod(hash(id, 1), 4) > 0")
    id_exprs = [
        f"id div {num_movies} - 3 AS user_id",
        f"id % {num_movies} * 5000000000 AS movie_id",
    ]
    return materialize(
        pairs_df.selectExpr(*id_exprs, "(pmod(hash(id), 10) + 1) / 2 AS rating")
    )


def test_additional_iterations_do_not_reshuffle_ratings(salted):
    training_df = create_ratings_df(salted, 300, 300)
    one_iteration_bytes, four_iteration_bytes = (
        measure_shuffle_bytes(
            salted,
            lambda iterations=iterations: collaborative.fit(
                training_df, iterations=iterations
            ),
        )[1]
        for iterations in (1, 4)
    )
    assert four_iteration_bytes < 1.5 * one_iteration_bytes


@pytest.mark.parametrize(("rank", "iterations"), [(0, 1), (3, 7)])
def test_user_factors_solve_normal_equations_for_final_movie_factors(
    spark, rank, iterations
):
    training_df = create_ratings_df(spark, 12, 40)
    model = collaborative.fit(training_df, rank, iterations, penalty=0.5)
    ratings = training_df.collect()
    users = model.users.collect()
    movies_by_id = {movie.movie_id: movie for movie in model.movies.collect()}
    assert (len(users), len(movies_by_id)) == (12, 40)
    for user in users:
        user_ratings = [
            (movies_by_id[row.movie_id], row.rating)
            for row in ratings
            if row.user_id == user.user_id
        ]
        features = np.array([[1, *movie.factors] for movie, _ in user_ratings])
        targets = np.array(
            [rating - model.mean - movie.bias for movie, rating in user_ratings]
        )
        expected = np.linalg.solve(
            features.T @ features + np.diag([3.0] + [0.5] * rank), features.T @ targets
        )
        np.testing.assert_allclose([user.bias, *user.factors], expected, atol=1e-8)


def test_keeps_latest_valid_ratings_of_catalog_movies_without_broadcast(salted):
    hot_user_ratings = [(1, movie_id, 3.0, 1) for movie_id in range(40)]
    edge_case_ratings = [
        (2, 5, 2.0, 1),
        (2, 5, 1.0, 2),
        (2, 5, 9.0, 3),
        (2, None, 2.0, 1),
        (2, 99, 2.0, 1),
        (None, 6, 2.0, 1),
    ]
    result_df = catalog_ratings(
        create_df(salted, hot_user_ratings + edge_case_ratings, SCHEMAS["ratings"]),
        salted.range(30).toDF("movie_id"),
    )
    assert_same_rows(
        result_df,
        [
            *[(movie_id, 1, 3.0, 1) for movie_id in range(30)],
            (5, 2, 1.0, 2),
            (6, None, 2.0, 1),
        ],
    )

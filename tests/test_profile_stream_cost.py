"""The profile stream shuffles the full ratings data once, whether the catalog is small or large."""

from __future__ import annotations

import random

import pytest

from reelkin import Table
from reelkin.operators.ratings import current_ratings, join_current_ratings_to_movies
from reelkin.operators.skew import LookupTable
from reelkin.session import configured
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import SCHEMAS
from reelkin.streaming import profiles, profiles_sql
from tests import samples
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
)
from tests.measuring import measure_shuffle_bytes

SMALL_CATALOG_CONF = {"spark.reelkin.broadcastBytes": 1_000_000}
# A few genre groups fit under this broadcast threshold, but hundreds of movies do not.
LARGE_CATALOG_CONF = {"spark.reelkin.broadcastBytes": 4_000}
PARAMETRIZE_CATALOG_CONF = pytest.mark.parametrize(
    "catalog", [SMALL_CATALOG_CONF, LARGE_CATALOG_CONF], ids=["small", "large"]
)
GENRES = ["War|Drama|Crime", "Drama|Comedy|Musical", "Horror|Western|Crime"]
MOVIES = [(n, f"Film {n}", GENRES[n % 3], n) for n in range(600)]


@pytest.mark.parametrize(
    ("catalog", "most"),
    [(SMALL_CATALOG_CONF, 22), (LARGE_CATALOG_CONF, 30)],
    ids=["small", "large"],
)
def test_shuffle_bytes_per_rating_stay_below_limit(spark, tmp_path, catalog, most):
    rng = random.Random(1)
    rating_rows = [
        (rng.randrange(2_000), rng.randrange(600), rng.randint(1, 10) / 2, n)
        for n in range(60_000)
    ]
    data_dir = samples.write_tables(
        tmp_path, {"movies": MOVIES, "ratings": rating_rows}, files=3
    )
    with configured(spark, catalog):
        result_df, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: profiles.stream_user_profiles(spark, data_dir)
        )
    assert_matches_sql(result_df, profiles_sql.STREAM_USER_PROFILES, data_dir)
    assert shuffle_bytes < most * len(rating_rows)


def test_large_catalog_join_adds_no_shuffle_or_sort_of_ratings(spark):
    ratings_df = materialize(create_df(spark, [(1, 1, 4.0, 1)], SCHEMAS["ratings"]))
    with configured(spark, LARGE_CATALOG_CONF):
        plan = get_physical_plan(
            join_current_ratings_to_movies(
                ratings_df, LookupTable(spark.range(600).toDF("movie_id"), "movie_id")
            )
        )
    assert plan.count("Exchange") == plan.count("Sort [") == 2


@PARAMETRIZE_CATALOG_CONF
def test_stream_matches_batch_for_hot_keys_and_edge_case_ratings(
    spark, tmp_path, catalog
):
    hot_key_rows = (
        [(7, n, 3.0, n) for n in range(100)]
        + [(n, 5, 2.5, 1) for n in range(100)]
        + [(8, 6, 1.0, 2)] * 100
    )
    edge_case_rows = [
        (1, 1, 4.0, None),
        (1, 2, None, 1),
        (1, 3, 3.3, 1),
        (None, 1, 2.0, 1),
        (1, None, 2.0, 1),
        (1, 999, 2.0, 1),
    ]
    data_dir = samples.write_tables(
        tmp_path / "data", {"movies": MOVIES, "ratings": hot_key_rows + edge_case_rows}
    )
    with configured(
        spark, {**catalog, "spark.reelkin.hotKeyRows": 24, "spark.reelkin.taskRows": 50}
    ):
        result_df = profiles.stream_user_profiles(
            spark, data_dir, str(tmp_path / "out")
        )
    expected_df = current_ratings(
        create_df(spark, hot_key_rows + edge_case_rows, SCHEMAS["ratings"])
    ).filter("movie_id < 600")
    assert_same_rows(
        Table(spark, str(tmp_path / "out" / "profiled_ratings")).read(), expected_df
    )
    ratings_by_user_term = {}
    for user, movie, rating, _ in expected_df.collect():
        for term in GENRES[movie % 3].lower().split("|"):
            ratings_by_user_term.setdefault((user, term), []).append(rating)
    expected_weights = [
        (*key, sum(filter(None, ratings)) or None)
        for key, ratings in ratings_by_user_term.items()
    ]
    assert_same_rows(result_df, expected_weights)

"""Personalized recommendation tasks hold one copy of each row, and the task count scales with the row count."""

from __future__ import annotations

from collections import Counter

import pytest

from reelkin import Recommender
from reelkin.operators import personal, ratings
from reelkin.session import configured
from reelkin.sources.tables import SCHEMAS
from tests import brute_force
from tests.comparing import assert_same_rows, create_df, get_physical_plan

GENRES = ["War", "Drama", "War|Drama"] * 30
# Users rate a few, many or all movies; in the salted session the last two users count as heavy raters.
RATED_MOVIES_BY_USER = {
    user: range(user % 5, user % 5 + user) for user in range(1, 21)
} | {21: range(60), 22: range(90)}
SMALL_TASK_CONF = {
    "spark.reelkin.taskRows": 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def create_recommender_and_rated_movies(session, rating_rows: list[tuple]):
    movies = [(n, f"Film {n}", text, n) for n, text in enumerate(GENRES)]
    recommender = Recommender(create_df(session, movies, SCHEMAS["movies"]))
    return recommender, personal.rated_movies(
        recommender, create_df(session, rating_rows, SCHEMAS["ratings"])
    )


def test_rating_deduplication_uses_one_sort_and_bounded_partitions(spark, monkeypatch):
    original_materialize = ratings.materialize_as_table
    materialized_dfs = []
    monkeypatch.setattr(
        ratings,
        "materialize_as_table",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    with configured(spark, SMALL_TASK_CONF):
        create_recommender_and_rated_movies(
            spark, [(user, movie, 4.0, 1) for user in range(100) for movie in range(4)]
        )
        plan = get_physical_plan(materialized_dfs[0])
        assert "HashAggregate" not in plan and plan.count("Sort [") == 1
        assert materialized_dfs[0].rdd.getNumPartitions() == 400 // 20


@pytest.mark.parametrize("session", ["spark", "salted"])
def test_small_tasks_match_brute_force_and_only_heavy_raters_need_sort_merge_join(
    request, session
):
    has_heavy_raters = session == "salted"
    session = request.getfixturevalue(session)
    vectors = [brute_force.counts(text) for text in GENRES]
    expected = []
    for user, rated_ids in RATED_MOVIES_BY_USER.items():
        ranking = brute_force.rank_by_similarity(
            sum((vectors[n] for n in rated_ids), Counter()), vectors
        )
        unrated = [entry for entry in ranking if entry[0] not in rated_ids]
        expected += [(user, rank, *entry) for rank, entry in enumerate(unrated[:2], 1)]
    with configured(session, SMALL_TASK_CONF):
        rating_rows = [
            (user, movie, 4.0, 1)
            for user, rated_ids in RATED_MOVIES_BY_USER.items()
            for movie in rated_ids
        ]
        recommendations_df = personal.recommend_by_profile(
            *create_recommender_and_rated_movies(session, rating_rows), 2
        )
        assert_same_rows(recommendations_df, expected)
        if not has_heavy_raters:
            assert "SortMergeJoin" not in get_physical_plan(recommendations_df)
            assert (
                recommendations_df.rdd.getNumPartitions()
                >= sum(map(len, RATED_MOVIES_BY_USER.values())) // 20
            )


def test_current_ratings_handle_duplicates_null_timestamps_and_invalid_values(spark):
    rating_rows = [
        *[(1, 0, 2.0, 5), (1, 0, 2.0, 5), (1, 0, 5.0, 4)],
        *[(1, 1, 1.0, -7), (1, 1, 3.5, -7), (1, 1, 5.0, None)],
        *[(1, 2, 4.0, None), (1, 2, 3.0, None)],
        *[(2, 0, 1.5, 1), (2, 0, None, 2), (2, 0, float("nan"), 3), (2, 0, 3.3, 4)],
        *[(None, 0, 3.0, 1), (None, 0, 0.5, 2), (3, None, 4.0, 1), (3, 999, 4.0, 1)],
    ]
    expected = [
        (1, 0, 2.0, 5),
        (1, 1, 3.5, -7),
        (1, 2, None, None),
        (2, 0, 1.5, 1),
        (None, 0, 0.5, 2),
    ]
    assert_same_rows(
        create_recommender_and_rated_movies(spark, rating_rows)[1].select(
            "user_id", "movie_id", "rating", "rated_at"
        ),
        expected,
    )
    assert create_recommender_and_rated_movies(spark, [])[1].isEmpty()

"""Personalized recommendations search only as deep as needed to skip the movies a user has already rated."""

from __future__ import annotations

from collections import Counter

import pytest

from reelkin import Recommender
from reelkin.operators import personal
from reelkin.search import blocks
from reelkin.sources.tables import SCHEMAS
from tests import brute_force
from tests.comparing import assert_same_rows, create_df

GENRES = ["War", "Drama", "War|Drama"] * 60 + ["War|War|Drama"] * 2
RATED_MOVIES_BY_USER = {
    1: range(90, 180, 3),
    2: [0, 3, 6, 9, 150],
    3: range(0, 120, 3),
    4: [2, 99, 180, 181],
}


@pytest.mark.parametrize("session", ["spark", "salted"])
def test_ratings_of_low_ranked_group_members_do_not_increase_search_depth(
    request, session, monkeypatch
):
    session = request.getfixturevalue(session)
    movies = [(n, f"Film {n}", text, n) for n, text in enumerate(GENRES)]
    recommender = Recommender(create_df(session, movies, SCHEMAS["movies"]))
    ratings_df = create_df(
        session,
        [
            (user, n, 4.0, 1)
            for user, rated_ids in RATED_MOVIES_BY_USER.items()
            for n in rated_ids
        ],
        SCHEMAS["ratings"],
    )
    original_candidates = recommender.candidates
    depths = {}

    def record_search_depths(max_depth, queries):
        depths.update(queries.select("query_id", "depth").collect())
        return original_candidates(max_depth, queries=queries)

    monkeypatch.setattr(recommender, "candidates", record_search_depths)
    vectors = [brute_force.counts(text) for text in GENRES]
    expected = []
    for user, rated_ids in RATED_MOVIES_BY_USER.items():
        ranking = brute_force.rank_by_similarity(
            sum((vectors[n] for n in rated_ids), Counter()), vectors
        )
        unrated = [entry for entry in ranking if entry[0] not in rated_ids]
        expected += [(user, rank, *entry) for rank, entry in enumerate(unrated[:2], 1)]
    recommendations_df = personal.recommend_by_profile(
        recommender, personal.rated_movies(recommender, ratings_df), 2
    )
    assert_same_rows(recommendations_df, expected)
    assert depths == {1: 2, 2: 2 + 4, 3: 2 + 40, 4: 2 + 3}


def test_distinguishes_scores_that_tie_in_single_precision(spark):
    weights = [(n, float(30_000 + n * 7 % 600)) for n in range(600)]
    vector_expr = "array(named_struct('term', 'aa', 'weight', weight), named_struct('term', 'bb', 'weight', 9D)) AS vector"
    groups_df = create_df(spark, weights, "group_id bigint, weight double")
    groups_df = groups_df.selectExpr(
        "group_id", "1L AS size", vector_expr, "weight * weight + 81 AS norm2"
    )
    query_df = spark.sql(
        "VALUES (0L, 3L, array(named_struct('term', 'aa', 'weight', 1D)), 1D)"
    )
    matches_df = blocks.find_top_matches(
        query_df.toDF("query_id", "depth", "vector", "norm2"),
        groups_df,
        blocks.estimate_shape(groups_df),
    )
    assert_same_rows(matches_df.select("dot"), [(30_597.0,), (30_598.0,), (30_599.0,)])

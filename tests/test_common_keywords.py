"""Tests that high-frequency keywords do not affect correctness or make shuffles grow faster than the catalog."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelkin import Recommender
from reelkin.search import neighbours
from reelkin.session import configured
from reelkin.sources.tables import SCHEMAS
from tests import brute_force
from tests.comparing import assert_same_rows, create_df
from tests.test_keyword_search_cost import SMALL_TASK_CONF, run_and_compare_task_sizes

COMMON_KEYWORDS = [f"common{n}" for n in range(20)]


def create_recommender(
    spark, keyword_lists: list[list[str]], weighting: str = "counts"
) -> Recommender:
    movies = [
        (n, f"Film {n}", "|".join(keywords), n)
        for n, keywords in enumerate(keyword_lists)
    ]
    return Recommender(create_df(spark, movies, SCHEMAS["movies"]), weighting)


def generate_common_keyword_lists(num_movies: int) -> list[list[str]]:
    """Generate lists with zero to all common keywords, including repeated terms and duplicate or disjoint lists."""
    rng = random.Random(3)
    sizes = rng.choices(
        [0, 1, 2, 3, 4, 7, 11, 20], [2, 5, 5, 3, 2, 1, 1, 1], k=num_movies
    )
    rare_keywords = [f"rare{n}" for n in range(400)]
    lists = [
        rng.sample(COMMON_KEYWORDS, size) + rng.sample(rare_keywords, n % 4)
        for n, size in enumerate(sizes)
    ]
    return [
        keywords + keywords[:1] * rng.choice([0, 0, 1, 2]) for keywords in lists
    ] + lists[:20]


def test_approximate_search_does_not_replicate_queries_with_common_keywords(spark):
    rng = random.Random(2)
    keyword_lists = [
        [*(f"k{word}" for word in rng.sample(range(60), 4)), f"own{n}"]
        for n in range(1_200)
    ]
    recommender = create_recommender(spark, keyword_lists)
    assert run_and_compare_task_sizes(
        spark, recommender.approximate_neighbours
    ).num_rows == 19 * len(keyword_lists)


def test_recommendations_are_exact_for_any_number_of_common_keywords(spark):
    keyword_lists = generate_common_keyword_lists(300)
    vectors = [brute_force.counts("|".join(keywords)) for keywords in keyword_lists]
    rankings = [brute_force.rank_by_similarity(vector, vectors) for vector in vectors]
    expected = [
        (query, rank, *ranking[rank])
        for query, ranking in enumerate(rankings)
        for rank in (1, 2, 3)
    ]
    with configured(spark, SMALL_TASK_CONF):
        assert_same_rows(
            create_recommender(spark, keyword_lists).recommend_all(3), expected
        )


def test_tfidf_recommendations_match_full_matrix_search(spark):
    recommender = create_recommender(spark, generate_common_keyword_lists(300), "tfidf")
    expected = recommender.recommend_all(3).toArrow()
    with configured(spark, SMALL_TASK_CONF):
        assert_same_rows(recommender.recommend_all(3), expected)


@pytest.mark.parametrize(("decimals", "best"), [(None, [198, 199]), (3, [0, 1])])
def test_rounded_score_ties_are_broken_by_lowest_group_id(spark, decimals, best):
    vector_schema = "vector array<struct<term: string, weight: double>>, norm2 double"
    weights = [1 - n * 1e-7 for n in range(200)]
    groups = [
        (n, 1, [("shared", 1.0), (f"own{n}", weight)], 1 + weight**2)
        for n, weight in enumerate(weights)
    ]
    groups = spark.createDataFrame(
        groups, f"group_id bigint, size bigint, {vector_schema}"
    )
    queries = spark.createDataFrame(
        [(7, 2, [("shared", 1.0)], 1.0)],
        f"query_id bigint, depth bigint, {vector_schema}",
    )
    with configured(spark, SMALL_TASK_CONF):
        matches = neighbours.exact_matches(groups, 2, queries, decimals)
        assert matches.agg(F.sort_array(F.collect_list("group_id"))).first()[0] == best

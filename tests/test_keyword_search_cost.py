"""Tests that keyword searches stay exact while per-task memory and shuffle size stay bounded."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkin import Recommender
from reelkin.operators import similarity
from reelkin.search import postings
from reelkin.session import configured
from reelkin.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows, create_df
from tests.measuring import measure_shuffle_bytes

MOVIES, KEYWORDS, PER_MOVIE = 1_200, 320, 10
SMALL_TASK_CONF = {"spark.reelkin.blockCells": 12_000}
# Slightly too small for the full matrix, so the search still uses postings.
LARGE_TASK_CONF = {"spark.reelkin.blockCells": 300_000}


@pytest.fixture(scope="module")
def keyword_sets() -> list[list[int]]:
    """Generate consecutive pairs of lists differing by one keyword. Most keywords are just rare enough for postings."""
    rng = random.Random(1)
    samples = [rng.sample(range(KEYWORDS), PER_MOVIE + 1) for _ in range(MOVIES // 2)]
    return [keywords for sample in samples for keywords in (sample[1:], sample[:-1])]


@pytest.fixture(scope="module")
def shared_keywords(keyword_sets) -> np.ndarray:
    matrix = np.zeros((MOVIES, KEYWORDS))
    np.put_along_axis(matrix, np.array(keyword_sets), 1, axis=1)
    return matrix @ matrix.T


@pytest.fixture(scope="module")
def recommender(spark, keyword_sets) -> Recommender:
    movies = [
        (n, f"Film {n}", "|".join(f"k{word}" for word in keywords), n)
        for n, keywords in enumerate(keyword_sets)
    ]
    return Recommender(create_df(spark, movies, SCHEMAS["movies"]))


def run_and_compare_task_sizes(spark, job):
    """Return the job's result, asserting that small tasks match large ones with under 1.5x the shuffle bytes."""
    with configured(spark, LARGE_TASK_CONF):
        expected, baseline_bytes = measure_shuffle_bytes(spark, lambda: job().toArrow())
    with configured(spark, SMALL_TASK_CONF):
        actual, shuffle_bytes = measure_shuffle_bytes(spark, lambda: job().toArrow())
    assert shuffle_bytes < 1.5 * baseline_bytes
    assert_same_rows(actual, expected)
    return actual


def test_find_movie_families_uses_bounded_block_sizes(spark, recommender, monkeypatch):
    original_sweep, sizes = postings.parcels.sweep, []

    def sweep_spy(resident, streamed, *args):
        sizes.extend(
            size
            for [size] in resident.rows.union(streamed.rows)
            .select(F.octet_length("contents"))
            .collect()
        )
        return original_sweep(resident, streamed, *args)

    monkeypatch.setattr(postings.parcels, "sweep", sweep_spy)
    with configured(spark, SMALL_TASK_CONF):
        assert_same_rows(
            similarity.find_movie_families(recommender, 0.8),
            [(n, n - n % 2, 2) for n in range(MOVIES)],
        )
    assert max(sizes) < 8 * SMALL_TASK_CONF["spark.reelkin.blockCells"] < sum(sizes) / 4


def test_pair_search_does_not_replicate_postings(spark, recommender, shared_keywords):
    pairs = run_and_compare_task_sizes(
        spark,
        lambda: similarity.find_similar_movie_pairs(recommender, 0.8).drop(
            "title_a", "title_b"
        ),
    )
    expected = np.argwhere(np.triu(shared_keywords, 1) >= 8).tolist()
    assert_same_rows(
        pairs, [(a, b, float(shared_keywords[a, b]) / PER_MOVIE) for a, b in expected]
    )


def test_approximate_search_does_not_replicate_postings(
    spark, recommender, shared_keywords
):
    actual = run_and_compare_task_sizes(
        spark, lambda: recommender.approximate_neighbours(3)
    ).to_pandas()
    min_overlap = np.sort(shared_keywords, axis=1)[:, -4]
    assert (
        shared_keywords[actual.query_id, actual.movie_id]
        >= min_overlap[actual.query_id]
    ).sum() >= 0.9 * 3 * MOVIES


def test_exact_search_does_not_replicate_postings(spark, recommender, shared_keywords):
    top_matches = np.argsort(-shared_keywords, axis=1, kind="stable")[:, 1:4].tolist()
    expected = [
        (query, rank, movie, float(shared_keywords[query, movie]) / PER_MOVIE)
        for query, movies in enumerate(top_matches)
        for rank, movie in enumerate(movies, 1)
    ]
    assert_same_rows(
        run_and_compare_task_sizes(spark, lambda: recommender.recommend_all(3)),
        expected,
    )
    with configured(spark, SMALL_TASK_CONF | {"spark.reelkin.sweepBytes": 200_000}):
        assert_same_rows(recommender.recommend_all(3), expected)


def test_exact_search_shuffles_matches_once_with_task_read_limit_of_80_bytes_per_movie(
    spark,
):
    rng, num_movies = random.Random(4), 10_000
    keywords = [
        "|".join(f"k{word}" for word in rng.sample(range(5_000), PER_MOVIE))
        for _ in range(num_movies)
    ]
    large_recommender = Recommender(
        create_df(
            spark,
            [(n, f"Film {n}", text, n) for n, text in enumerate(keywords)],
            SCHEMAS["movies"],
        )
    )
    assert large_recommender.movies.count() == num_movies
    expected, baseline_bytes = measure_shuffle_bytes(
        spark, lambda: large_recommender.recommend_all().toArrow()
    )
    with configured(
        spark,
        {
            "spark.reelkin.blockCells": 200_000,
            "spark.reelkin.sweepBytes": 80 * num_movies,
        },
    ):
        actual, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: large_recommender.recommend_all().toArrow()
        )
    assert shuffle_bytes < 1.1 * baseline_bytes
    assert_same_rows(actual, expected)

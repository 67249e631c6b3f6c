"""Tests that pair search packs vectors without a shuffle and does not shuffle unmatched movies."""

from __future__ import annotations

import pytest

from reelkin import Recommender
from reelkin.operators import similarity
from reelkin.search import parcels
from reelkin.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows, create_df, get_physical_plan
from tests.test_common_keywords import create_recommender


def test_vectors_are_packed_into_bounded_blocks_without_shuffle(tiled, monkeypatch):
    original_materialize = parcels.materialize_with
    plans = []
    counts = []

    def materialize_spy(df, *metrics):
        plans.append(get_physical_plan(df))
        materialized_df, size = original_materialize(df, *metrics)
        counts.append((materialized_df.count(), materialized_df.rdd.getNumPartitions()))
        return materialized_df, size

    monkeypatch.setattr(parcels, "materialize_with", materialize_spy)
    keyword_lists = [
        [*(f"{prefix}{n // 2}" for prefix in "abcd"), f"own{n}"] for n in range(600)
    ]
    pairs = similarity.find_similar_movie_pairs(
        create_recommender(tiled, keyword_lists), 0.8
    )
    assert_same_rows(
        pairs.drop("title_a", "title_b"), [(n, n + 1, 0.8) for n in range(0, 600, 2)]
    )
    assert not any("Exchange" in plan for plan in plans)
    assert counts == [(6, 6), (6, 6)]


def test_only_matched_movies_are_expanded(spark, monkeypatch):
    original_expand_pairs = similarity.expand_pairs
    row_counts = []

    def expand_pairs_spy(pairs, items):
        row_counts.append((pairs.count(), items.count()))
        return original_expand_pairs(pairs, items)

    monkeypatch.setattr(similarity, "expand_pairs", expand_pairs_spy)
    keyword_lists = [
        ["twin"],
        ["twin"],
        ["aa", "bb"],
        ["aa", "bb", "cc"],
        *([f"own{n}"] for n in range(50)),
    ]
    pairs = similarity.find_similar_movie_pairs(
        create_recommender(spark, keyword_lists), 0.8
    )
    assert_same_rows(pairs.select("movie_id_a", "movie_id_b"), [(0, 1), (2, 3)])
    assert row_counts == [(2, 4)]


@pytest.mark.parametrize("threshold", [1.0, 1.5])
def test_pairs_match_on_terms_despite_duplicate_ids_null_titles_and_empty_genres(
    tiled, threshold
):
    edge_cases = [
        (1, "A", "war", 0),
        (1, None, "War", 1),
        (None, "C", "war|war", 2),
        (4, "D", None, 3),
        (5, "E", "", 4),
    ]
    unmatched = [(n, f"Film {n}", f"own{n}", n) for n in range(10, 200)]
    pairs = similarity.find_similar_movie_pairs(
        Recommender(create_df(tiled, edge_cases + unmatched, SCHEMAS["movies"])),
        threshold,
    )
    expected = [
        (1, 1, "A", None, 1.0),
        (1, None, "A", "C", 1.0),
        (1, None, None, "C", 1.0),
    ]
    assert_same_rows(pairs, expected if threshold <= 1 else [])

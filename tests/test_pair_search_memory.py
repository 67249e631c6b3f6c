"""Tests that pair search tasks do not buffer all results or build a dense matrix of common keywords."""

from __future__ import annotations

import tracemalloc
import weakref
from itertools import combinations

import pyarrow as pa

from reelkin.operators import similarity
from reelkin.search import blocks, postings
from reelkin.session import configured
from tests.comparing import assert_same_rows
from tests.test_common_keywords import create_recommender


def test_tile_search_streams_result_batches(spark, monkeypatch):
    original_filter = blocks._keep_reaching
    batch_refs = []

    def filter_spy(*args) -> pa.RecordBatch:
        assert sum(ref() is not None for ref in batch_refs) <= 2
        pairs = original_filter(*args)
        # Arrow wraps this array zero-copy, so the array has the same lifetime as the batch.
        dot_products = pairs["dot"].to_numpy().copy()
        batch_refs.append(weakref.ref(dot_products))
        return pairs.set_column(2, "dot", pa.array(dot_products))

    monkeypatch.setattr(blocks, "_keep_reaching", filter_spy)
    monkeypatch.setattr(blocks, "_SCORES_PER_STEP", 1)
    subsets = [set(words) for words in combinations(range(12), 9)]
    keyword_lists = [
        [*(f"k{word}" for word in words), f"own{n}"] for n, words in enumerate(subsets)
    ]
    expected = [
        (a, b, 0.8)
        for a, b in combinations(range(len(subsets)), 2)
        if len(subsets[a] & subsets[b]) == 8
    ]
    with configured(spark, {"spark.reelkin.blockCells": 2_000}):
        pairs = similarity.find_similar_movie_pairs(
            create_recommender(spark, keyword_lists), 0.8
        )
        assert_same_rows(pairs.drop("title_a", "title_b"), expected)


def test_rare_keyword_join_avoids_dense_matrix_of_common_keywords(spark, monkeypatch):
    original_sweep = postings.parcels.sweep
    count = 6_000

    def traced_sweep(resident, streamed, search, schema):
        def search_with_memory_check(*args):
            tracemalloc.start()
            yield from search(*args)
            _, peak_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            assert peak_bytes < 12_000_000

        return original_sweep(resident, streamed, search_with_memory_check, schema)

    monkeypatch.setattr(postings.parcels, "sweep", traced_sweep)
    monkeypatch.setattr("reelkin.search.pairs.balanced_cutoff", lambda _: 2)
    keyword_lists = [
        [f"saga{n // 3}", *(f"{prefix}{n // 2}" for prefix in "abcdefgh"), f"own{n}"]
        for n in range(count)
    ]
    pairs = similarity.find_similar_movie_pairs(
        create_recommender(spark, keyword_lists), 0.8
    )
    assert_same_rows(
        pairs.select("movie_id_a", "movie_id_b"),
        [(n, n + 1) for n in range(0, count, 2)],
    )

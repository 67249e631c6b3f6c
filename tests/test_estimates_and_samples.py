"""Tests that approximate and sampling jobs match exact results within their error bounds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelkin.plans import features, profiling, similarity
from reelkin.plans.inputs_sql import cleaned_catalog_sql
from tests import brute_force, samples
from tests.comparing import assert_same_rows, rows, run_sql


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_count_vectors(query: str, data_dir: str) -> dict[object, Counter]:
    return {
        key: brute_force.counts(text) for key, text in rows(run_sql(query, data_dir))
    }


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert len(estimates) == 6
    for table, column, row_count, estimate in estimates:
        [(total, distinct)] = rows(
            run_sql(
                f"SELECT count(*), count(DISTINCT [{column}]) FROM {table}", data_dir
            )
        )
        assert row_count == total
        assert abs(estimate - distinct) <= max(0.05 * distinct, 2)


def test_quartiles_are_within_rank_error_bound(spark, data_dir):
    estimates = profiling.approx_quartiles(spark, data_dir).collect()
    assert len(estimates) == 12
    for table, column, quartile, value_count, estimate in estimates:
        values = np.sort(
            run_sql(
                f"SELECT {column}::DOUBLE AS x FROM {table} WHERE isfinite(x)", data_dir
            )["x"]
        )
        assert value_count == len(values)
        rank_errors = np.abs(
            np.flatnonzero(values == estimate) + 1 - len(values) * quartile / 4
        )
        assert (
            rank_errors.min() <= 0.001 * len(values) + 1
            if len(values)
            else estimate is None
        )


@pytest.mark.parametrize("share", [0.001, 0.1])
def test_frequent_keywords_are_found_with_bounded_count_error(spark, data_dir, share):
    counts = sum(
        load_count_vectors(
            "SELECT movie_id, genres FROM festival_movies", data_dir
        ).values(),
        Counter(),
    )
    cutoff = share * counts.total()
    estimates = profiling.approx_frequent_keywords(spark, data_dir, share).collect()
    assert {term for term, count in counts.items() if count >= cutoff} <= {
        row.term for row in estimates
    }
    for term, estimate, total in estimates:
        assert (
            total == counts.total()
            and counts[term] >= cutoff / 2
            and abs(estimate - counts[term]) <= cutoff / 5
        )


def validate_and_compute_recall(
    neighbours, vectors: dict[int, Counter], stride: int = 1
) -> float:
    """Validate the neighbour rankings and scores for one in every ``stride`` queries and return their recall."""
    index = {key: position for position, key in enumerate(vectors)}
    entries = defaultdict(dict)
    for key, vector in vectors.items():
        norm = np.linalg.norm(list(vector.values()))
        for term, count in vector.items():
            entries[term][index[key]] = count / norm
    postings = {
        term: (np.array(list(weights)), np.array(list(weights.values())))
        for term, weights in entries.items()
    }
    neighbours_pdf = neighbours.toArrow().to_pandas().sort_values("rank")
    assert set(neighbours_pdf.query_id) <= vectors.keys()

    hits = total = 0
    for query in list(vectors)[::stride]:
        exact_scores = np.zeros(len(index))
        actual = neighbours_pdf[neighbours_pdf.query_id == query]
        for term in vectors[query]:
            exact_scores[postings[term][0]] += (
                postings[term][1] * entries[term][index[query]]
            )
        exact_scores[index[query]] = 0
        top_scores = np.sort(exact_scores[exact_scores > 0])[-19:]
        match_ids = actual.iloc[:, 1]
        assert (
            list(actual["rank"]) == list(range(1, len(actual) + 1))
            and len(actual) <= 19
            and match_ids.is_unique
        )
        assert actual.score.is_monotonic_decreasing and (actual.score > 0).all()
        np.testing.assert_allclose(
            actual.score, exact_scores[match_ids.map(index)], rtol=1e-9
        )
        hits = hits + (actual.score >= top_scores.min(initial=1) - 1e-12).sum()
        total = total + len(top_scores)
    return hits / total if total else 1.0


def assert_is_grid(
    cells, row_labels: list, column_labels: list, height: int, width: int
) -> None:
    """Assert that slots map one-to-one to labels and each (row, column) pair occurs exactly once."""
    assert sorted(cell[:2] for cell in cells) == [
        (row + 1, column + 1) for row in range(height) for column in range(width)
    ]
    assert (
        len(set(row_labels))
        == len(set(zip((cell.row_slot for cell in cells), row_labels)))
        == height
    )
    assert (
        len(set(column_labels))
        == len(set(zip((cell.column_slot for cell in cells), column_labels)))
        == width
    )


def test_sampled_term_counts_match_brute_force(spark, data_dir):
    vectors = load_count_vectors(
        f"SELECT title, genres FROM ({cleaned_catalog_sql('movies')})", data_dir
    )
    cells = features.sample_term_matrix(spark, data_dir).collect()
    shape = min(10, len(vectors)), min(22, len(set().union(*vectors.values())))
    assert_is_grid(
        cells, [cell.title for cell in cells], [cell.term for cell in cells], *shape
    )
    assert all(cell.term_count == vectors[cell.title][cell.term] for cell in cells)


def test_sampled_scores_match_brute_force(spark, data_dir):
    vectors = load_count_vectors(
        f"SELECT title, genres FROM ({cleaned_catalog_sql('movies')})", data_dir
    )
    cells = similarity.sample_similarity(spark, data_dir).collect()
    size = min(10, len(vectors))
    assert_is_grid(
        cells,
        [cell.title for cell in cells],
        [cell.column_movie_id for cell in cells],
        size,
        size,
    )
    for cell in cells:
        assert cell.score**2 == pytest.approx(
            brute_force.squared_cosine_similarity(
                vectors[cell.title], brute_force.counts(cell.genres)
            )
        )


@pytest.mark.parametrize(
    "job", [features.sample_term_matrix, similarity.sample_similarity]
)
def test_sample_depends_on_seed_not_input_order(spark, odd_data, tmp_path, job):
    reversed_data = samples.write_tables(
        tmp_path, {"movies": samples.generate_edge_case_tables()["movies"][::-1]}
    )
    sample = rows(job(spark, odd_data, rows=4, columns=3, seed=7))
    assert_same_rows(job(spark, reversed_data, rows=4, columns=3, seed=7), sample)
    assert rows(job(spark, odd_data, rows=4, columns=3, seed=8)) != sample

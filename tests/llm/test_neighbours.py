from __future__ import annotations

import numpy as np
import pytest
from reelkin.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from reelkin.settings import BLOCK_CELLS
from tests.llm import brute_force


def validate_and_compute_recall(
    neighbours: list, vectors: dict[int, list[float]]
) -> float:
    """Assert that neighbour lists are complete, sorted and correctly scored, then return recall against exact search."""
    exact_neighbours = brute_force.find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert sorted(row[:2] for row in neighbours) == sorted(
        row[:2] for row in exact_neighbours
    )
    assert sorted(neighbours) == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for query_id, _, vec_id, score in neighbours:
        pair = np.float32([vectors[query_id], vectors[vec_id]]).astype(float)
        assert query_id != vec_id and abs(score - pair[0] @ pair[1]) < 1e-9
    return len(
        {(row[0], row[2]) for row in neighbours}
        & {(row[0], row[2]) for row in exact_neighbours}
    ) / len(exact_neighbours)


def test_hadamard_transform_is_orthogonal_with_equal_magnitude_entries():
    matrix = hadamard_transform(np.eye(16))
    np.testing.assert_allclose(matrix @ matrix.T, np.eye(16), atol=1e-12)
    np.testing.assert_allclose(np.abs(matrix), 0.25)


def test_multiprobe_starts_at_primary_bucket_and_covers_all_buckets():
    lsh = CrossPolytopeLSH(10, tables=2, bits=7)
    vectors = np.random.default_rng(1).normal(size=(30, 10))
    probed_buckets = lsh.buckets(vectors, probes=500)
    assert (probed_buckets[:, :, :1] == lsh.buckets(4 * vectors)).all()
    assert (np.sort(probed_buckets.reshape(30, -1)) == np.arange(256)).all()

"""NumPy helpers for the Arrow batches that the scoring tasks receive and emit."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAIR_SCHEMA = (
    "query_id bigint, group_id bigint, dot double, query_norm2 double, norm2 double"
)
MATCH_SCHEMA = f"{PAIR_SCHEMA}, depth bigint, take bigint"
PAIR_COUNT_SCHEMA = "dot double, query_norm2 double, norm2 double, pairs bigint"

# Relax floating-point bounds by this factor so that rounding errors never drop a valid pair.
TOLERANCE_FACTOR = 1 - 1e-9


def owners(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def lookup_indexes(value_set: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def to_matrix(vectors: pa.ListArray, terms: pa.Array) -> np.ndarray:
    """Build a dense matrix with one row per vector and one column per term, ignoring terms not in ``terms``."""
    entries = vectors.flatten()
    columns = lookup_indexes(terms, entries.field("term"))
    in_vocab = columns >= 0
    matrix = np.zeros((len(vectors), len(terms)))
    matrix[owners(vectors)[in_vocab], columns[in_vocab]] = entries.field(
        "weight"
    ).to_numpy()[in_vocab]
    return matrix


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def ranking_keys(
    dots: np.ndarray, query_norms: np.ndarray, norms: np.ndarray, decimals: int | None
) -> np.ndarray:
    """Compute the sort keys used by :func:`reelkin.functions.vectors.score_sort_order`."""
    keys = dots * dots
    keys /= np.where(norms > 0, norms, 1.0)
    if decimals is None:
        return keys
    return np.sqrt(keys / np.where(query_norms > 0, query_norms, 1.0)).round(decimals)


def _run_starts(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run that contains each element."""
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )


class Candidates(NamedTuple):
    """The candidate groups scored by one task, sorted by ``group_id``.

    A pair consists of a *row* index into a query batch, a *column* index into these arrays, and a dot product.
    """

    ids: np.ndarray
    sizes: np.ndarray
    norms: np.ndarray

    def pairs(
        self,
        queries: pa.RecordBatch,
        rows: np.ndarray,
        columns: np.ndarray,
        dots: np.ndarray,
    ) -> pa.RecordBatch:
        """Return the pairs as a ``PAIR_SCHEMA`` batch."""
        return pa.record_batch(
            {
                "query_id": queries["query_id"].to_numpy()[rows],
                "group_id": self.ids[columns],
                "dot": dots,
                "query_norm2": queries["norm2"].to_numpy()[rows],
                "norm2": self.norms[columns],
            }
        )

    def tally(
        self,
        queries: pa.RecordBatch,
        rows: np.ndarray,
        columns: np.ndarray,
        dots: np.ndarray,
    ) -> pa.RecordBatch:
        """Count the underlying item pairs by dot product and squared norms, as a ``PAIR_COUNT_SCHEMA`` batch."""
        key_columns = ["dot", "query_norm2", "norm2"]
        pairs = pa.table(self.pairs(queries, rows, columns, dots))
        pair_counts = pairs.append_column(
            "pairs", [queries["size"].to_numpy()[rows] * self.sizes[columns]]
        )
        totals = (
            pair_counts.group_by(key_columns, use_threads=False)
            .aggregate([("pairs", "sum")])
            .select([*key_columns, "pairs_sum"])
        )
        return pa.record_batch(
            [column.combine_chunks() for column in totals.columns],
            [*key_columns, "pairs"],
        )

    def matches(
        self,
        queries: pa.RecordBatch,
        rows: np.ndarray,
        columns: np.ndarray,
        dots: np.ndarray,
        keys: np.ndarray,
    ) -> pa.RecordBatch:
        """Return the pairs that may contain one of their query's top ``depth`` items, as a ``MATCH_SCHEMA`` batch.

        Input pairs must already be in tie-break order. A group is outranked by all members of higher-scoring
        groups and by the first member of each earlier group with the same score.
        """
        order = np.lexsort((-keys, rows))
        rows = rows[order]
        columns = columns[order]
        dots = dots[order]
        keys = keys[order]
        is_new_query = np.diff(rows, prepend=-1) != 0
        query_start = _run_starts(is_new_query)
        tie_start = _run_starts(is_new_query | (np.diff(keys, prepend=-1.0) != 0))
        sizes = self.sizes[columns]
        depths = queries["depth"].to_numpy()[rows]
        member_offsets = np.cumsum(sizes) - sizes
        rank_offsets = (
            member_offsets[tie_start]
            - member_offsets[query_start]
            + np.arange(len(rows))
            - tie_start
        )
        take = np.minimum(sizes, depths - rank_offsets)
        pairs = self.pairs(queries, rows, columns, dots)
        return (
            pairs.append_column("depth", depths)
            .append_column("take", take)
            .filter(take > 0)
        )


class TopKMatches:
    """Track the running top ``depth`` groups for each query in a batch. Each pair must be added at most once.

    ``floors`` holds the minimum ranking key a group needs to enter each query's results.
    """

    def __init__(self, queries: pa.RecordBatch, decimals: int | None = None):
        self._queries, self._decimals = queries, decimals
        self._norms = queries["norm2"].to_numpy()
        self._depths = queries["depth"].to_numpy()
        self._found, self._added = [], 0
        self.floors = np.zeros(queries.num_rows)

    def offer(
        self,
        candidates: Candidates,
        rows: np.ndarray,
        columns: np.ndarray,
        dots: np.ndarray,
    ) -> None:
        keys = ranking_keys(
            dots, self._norms[rows], candidates.norms[columns], self._decimals
        )
        selected = np.flatnonzero(keys >= self.floors[rows])
        self._found.append(
            [
                rows[selected],
                dots[selected],
                keys[selected],
                *(values[columns[selected]] for values in candidates),
            ]
        )
        self._added += len(selected)
        if self._added > self._depths.sum():
            self._cut()

    def matches(self) -> Iterator[pa.RecordBatch]:
        """Yield the top matches as a ``MATCH_SCHEMA`` batch, or nothing if :meth:`offer` was never called."""
        if self._found:
            self._cut()
            rows, dots, keys, *group_arrays = self._found[0]
            yield Candidates(*group_arrays).matches(
                self._queries, rows, np.arange(len(rows)), dots, keys
            )

    def _cut(self) -> None:
        buffered = [np.concatenate(chunks) for chunks in zip(*self._found)]
        rows, _, keys, ids, *_ = buffered
        # Prefilter with one fast sort on a composite (row, score) key. Close scores may tie but are never reordered.
        composite_keys = rows - keys / (2 * keys.max(initial=1.0))
        counts = np.bincount(rows, minlength=len(self._depths))
        cutoff_indexes = (
            np.cumsum(counts) - counts + np.minimum(counts, self._depths) - 1
        )
        prefiltered = np.flatnonzero(
            composite_keys <= np.sort(composite_keys)[cutoff_indexes[rows]]
        )

        order = prefiltered[
            np.lexsort((ids[prefiltered], -keys[prefiltered], rows[prefiltered]))
        ]
        ranks = (
            np.arange(len(order))
            - _run_starts(np.diff(rows[order], prepend=-1) != 0)
            + 1
        )
        top_k = order[ranks <= self._depths[rows[order]]]
        kth = order[ranks == self._depths[rows[order]]]
        self.floors[rows[kth]] = keys[kth]
        self._found, self._added = [[values[top_k] for values in buffered]], 0

"""Score split vectors (see :mod:`.splitting`) against the groups that share a rare term with them.

Groups and queries are partitioned into shards of bounded size (see :mod:`.parcels`). Each shard of groups becomes
a small inverted index, with one *posting* per group and rare term. A task probes the indexes one at a time with
its queries and accumulates the dot products. This avoids shuffling candidate pairs or replicated postings,
and the task emits only the selected pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.search import parcels
from reelkin.search.arrays import (
    PAIR_SCHEMA,
    TOLERANCE_FACTOR,
    PAIR_COUNT_SCHEMA,
    TopKMatches,
    Candidates,
    owners,
    concat_ranges,
)
from reelkin.sources.scratch import collect_metrics

_PRODUCTS_PER_STEP = 100_000
_QUERIES_PER_STEP = 1_000
# Approximate memory cost, in matrix cells, of one match and of one term during sorting.
_CELLS_PER_MATCH = 3
_CELLS_PER_TERM = 6


def best_matches(
    queries: DataFrame, groups: DataFrame, decimals: int | None = None
) -> DataFrame:
    """Like :func:`.blocks.find_top_matches`, limited to the split groups that share a rare term with the query."""
    query_shards = _build_query_shards(queries, F.col("depth"))
    return parcels.sweep_top_matches(
        query_shards,
        _build_index_shards(groups),
        partial(_search_top_matches, decimals),
        decimals,
    )


def partitions_for_pairs(groups: DataFrame) -> int:
    """Estimate, from unsplit groups, the partition count that gives :func:`matches_reaching` one shard per partition."""
    return _estimate_shard_count(
        groups,
        F.size("vector"),
        F.lit(1),
        groups.sparkSession.sparkContext.defaultParallelism,
    )


def matches_reaching(groups: DataFrame, threshold: float) -> DataFrame:
    """Like :func:`.blocks.find_threshold_matches`, limited to pairs of split groups that share a rare term.

    The groups are sharded without a shuffle, so they must have the partition count from :func:`partitions_for_pairs`.
    """
    queries = groups.withColumnRenamed("group_id", "query_id")
    return _score(
        queries, groups, partial(_keep_reaching, threshold), PAIR_SCHEMA, in_place=True
    )


def tally(queries: DataFrame, groups: DataFrame) -> DataFrame:
    """Like :func:`.blocks.tally`, limited to pairs of split queries and groups that share a rare term."""
    return _score(queries, groups, Candidates.tally, PAIR_COUNT_SCHEMA)


def _estimate_shard_count(
    rows: DataFrame, terms_per_row: Column, matches_per_row: Column, multiple: int
) -> int:
    [total_cells] = collect_metrics(
        rows,
        F.sum(terms_per_row * _CELLS_PER_TERM + matches_per_row * _CELLS_PER_MATCH),
    )
    return parcels.shard_count(rows.sparkSession, total_cells or 0, multiple)


def _assign_shards(
    rows: DataFrame, key: str, matches_per_row: Column, multiple: int = 1
) -> tuple[DataFrame, int]:
    """Hash ``key`` into a shard id (``parcel``) for materialized rows, and return them with the estimated shard count."""
    num_shards = _estimate_shard_count(
        rows, F.size("rare") + F.size("common"), matches_per_row, multiple
    )
    return (
        rows.withColumn(
            "parcel", F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int")
        ),
        num_shards,
    )


def _build_query_shards(
    queries: DataFrame, matches_per_row: Column, in_place: bool = False
) -> parcels.Shards:
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    return parcels.build_shards(
        *_assign_shards(queries, "query_id", matches_per_row, parallelism),
        in_place=in_place,
    )


def _build_index_shards(groups: DataFrame, in_place: bool = False) -> parcels.Shards:
    indexable = groups.filter(F.size("rare") > 0)
    return parcels.build_shards(
        *_assign_shards(indexable, "group_id", F.lit(1)),
        lambda batch: tuple(_InvertedIndex.of(batch)),
        in_place,
    )


def _score(
    queries: DataFrame,
    groups: DataFrame,
    emit: Callable,
    schema: str,
    in_place: bool = False,
) -> DataFrame:
    def search(
        query_batch: pa.RecordBatch, indexes: Iterable[tuple]
    ) -> Iterator[pa.RecordBatch]:
        query_terms = _QueryTerms(query_batch)
        for index in starmap(_InvertedIndex, indexes):
            yield from filter(
                len,
                (
                    emit(index.candidates, query_batch, *pairs)
                    for pairs in query_terms.pairs(index)
                ),
            )

    return parcels.sweep(
        _build_query_shards(queries, F.lit(1), in_place),
        _build_index_shards(groups, in_place),
        search,
        schema,
    )


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, include_initial=True)


def _flatten_vectors(
    vectors: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten sparse vectors into CSR-style arrays of offsets, terms and weights."""
    terms, weights = (
        vectors.flatten().field(name).to_numpy() for name in ("term", "weight")
    )
    return _offsets(vectors.value_lengths().to_numpy()), terms, weights


def _masks(vectors: pa.ListArray) -> np.ndarray:
    """Build a bitmask of each vector's terms. Vectors with disjoint masks share no terms."""
    masks = np.zeros(len(vectors), np.int64)
    np.bitwise_or.at(
        masks, owners(vectors), 1 << vectors.flatten().field("term").to_numpy() % 63
    )
    return masks


def _lookup_sorted_indexes(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is absent."""
    positions = np.searchsorted(sorted_keys, values, "right") - 1
    if len(sorted_keys):
        positions[sorted_keys[positions] != values] = -1
    return positions


def _sum_by_cell(
    cells: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and their sums. Packing positions into the low bits avoids a slow argsort."""
    bits = len(cells).bit_length()
    packed = np.sort(cells << bits | np.arange(len(cells)))
    cells = packed >> bits
    is_new_cell = np.diff(cells, prepend=-1) != 0
    return (
        cells[is_new_cell],
        np.bincount(np.cumsum(is_new_cell), values[packed & ((1 << bits) - 1)])[1:],
    )


class _InvertedIndex(NamedTuple):
    """A shard of groups with their common terms and their rare-term posting lists, stored contiguously by term."""

    ids: np.ndarray
    sizes: np.ndarray
    norms: np.ndarray
    masks: np.ndarray
    common_offsets: np.ndarray
    common_terms: np.ndarray
    common_codes: np.ndarray
    common_weights: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, groups: pa.RecordBatch) -> _InvertedIndex:
        groups = groups.sort_by("group_id")
        common_offsets, common_terms, common_weights = _flatten_vectors(
            groups["common"]
        )
        common_terms, common_codes = np.unique(common_terms, return_inverse=True)
        _, terms, weights = _flatten_vectors(groups["rare"])
        term_order = np.argsort(terms)
        terms, lengths = np.unique(terms, return_counts=True)
        return cls(
            ids=groups["group_id"].to_numpy(),
            sizes=groups["size"].to_numpy(),
            norms=groups["norm2"].to_numpy(),
            masks=_masks(groups["common"]),
            common_offsets=common_offsets,
            common_terms=common_terms,
            common_codes=common_codes.astype(np.int32),
            common_weights=common_weights,
            terms=terms,
            lengths=lengths.astype(np.int32),
            columns=owners(groups["rare"]).astype(np.int32)[term_order],
            weights=weights[term_order],
        )

    @property
    def candidates(self) -> Candidates:
        return Candidates(self.ids, self.sizes, self.norms)


class _QueryTerms:
    """The terms of a query batch, sorted once and reused to probe multiple indexes."""

    def __init__(self, queries: pa.RecordBatch):
        self._count = queries.num_rows
        self._offsets, terms, self._weights = _flatten_vectors(queries["rare"])
        self._terms, self._codes = np.unique(terms, return_inverse=True)
        self._masks = _masks(queries["common"])
        self._common_offsets, terms, self._common_weights = _flatten_vectors(
            queries["common"]
        )
        self._common_terms, codes = np.unique(terms, return_inverse=True)
        # Already sorted, because each vector's common terms are sorted.
        self._common_cells = self._common_cell(owners(queries["common"]), codes)

    def _common_cell(self, rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return flat cell indexes. Each row has one padding cell, so code -1 (unknown term) never hits a real term."""
        return rows * (len(self._common_terms) + 1) + codes

    def pairs(
        self, index: _InvertedIndex
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the rows, columns and full dot products of the pairs that share a rare term.

        Each yielded chunk is non-empty and falls within a single slice of ``_QUERIES_PER_STEP`` queries.
        """
        offsets, starts, lengths, weights = self._hits(index)
        product_offsets = _offsets(lengths)[offsets]
        chunk_ids = (
            product_offsets[:-1] // _PRODUCTS_PER_STEP
            + np.arange(self._count) // _QUERIES_PER_STEP
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, self._count]
        ):
            chunk = slice(offsets[start], offsets[end])
            positions = concat_ranges(starts[chunk], lengths[chunk])
            if not len(positions):
                continue
            cells = np.repeat(
                np.arange(end - start) * len(index.ids),
                np.diff(product_offsets[start : end + 1]),
            )
            cells += index.columns[positions]
            cells, dots = _sum_by_cell(
                cells,
                np.repeat(weights[chunk], lengths[chunk]) * index.weights[positions],
            )
            rows, columns = np.divmod(cells, len(index.ids))
            rows += start
            overlapping = np.flatnonzero(self._masks[rows] & index.masks[columns])
            dots[overlapping] += self._common_dots(
                index, start, end, rows[overlapping], columns[overlapping]
            )
            yield rows, columns, dots

    def _hits(
        self, index: _InvertedIndex
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return per-query offsets, posting list starts and lengths, and query weights for rare terms in ``index``."""
        term_positions = _lookup_sorted_indexes(index.terms, self._terms)
        hits = np.flatnonzero((term_positions >= 0)[self._codes])
        hit_positions = term_positions[self._codes[hits]]
        starts = _offsets(index.lengths)[hit_positions]
        return (
            np.searchsorted(hits, self._offsets),
            starts,
            index.lengths[hit_positions],
            self._weights[hits],
        )

    def _common_dots(
        self,
        index: _InvertedIndex,
        start: int,
        end: int,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        starts = index.common_offsets[columns]
        lengths = index.common_offsets[columns + 1] - starts
        positions = concat_ranges(starts, lengths)
        pair_ids = np.repeat(np.arange(len(rows)), lengths)
        codes = _lookup_sorted_indexes(self._common_terms, index.common_terms)[
            index.common_codes[positions]
        ]
        chunk = slice(self._common_offsets[start], self._common_offsets[end])
        cell_positions = _lookup_sorted_indexes(
            self._common_cells[chunk], self._common_cell(rows[pair_ids], codes)
        )
        weights = np.append(self._common_weights[chunk], 0.0)[cell_positions]
        return np.bincount(
            pair_ids, weights * index.common_weights[positions], len(rows)
        )


def _search_top_matches(
    decimals: int | None, queries: pa.RecordBatch, indexes: Iterable[tuple]
) -> Iterator[pa.RecordBatch]:
    starts = range(0, queries.num_rows, _QUERIES_PER_STEP)
    query_terms = _QueryTerms(queries)
    top_k_by_slice = [
        TopKMatches(queries.slice(start, _QUERIES_PER_STEP), decimals)
        for start in starts
    ]
    for index in starmap(_InvertedIndex, indexes):
        for rows, columns, dots in query_terms.pairs(index):
            slice_id = rows[0] // _QUERIES_PER_STEP
            top_k_by_slice[slice_id].offer(
                index.candidates, rows - starts[slice_id], columns, dots
            )
    for top_k in top_k_by_slice:
        yield from top_k.matches()


def _keep_reaching(
    threshold: float,
    candidates: Candidates,
    queries: pa.RecordBatch,
    rows: np.ndarray,
    columns: np.ndarray,
    dots: np.ndarray,
) -> pa.RecordBatch:
    bounds = (
        queries["norm2"].to_numpy()[rows]
        * candidates.norms[columns]
        * (threshold**2 * TOLERANCE_FACTOR)
    )
    is_match = (dots * dots > bounds) & (
        queries["query_id"].to_numpy()[rows] <= candidates.ids[columns]
    )
    return candidates.pairs(queries, rows[is_match], columns[is_match], dots[is_match])

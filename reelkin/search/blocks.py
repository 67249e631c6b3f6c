"""Score queries against distinct vectors over a small vocabulary using blocked matrix multiplication.

With a few dozen terms, nearly every pair of vectors shares one, so a join on terms would shuffle one
row per pair. Instead, each task multiplies a batch of queries by a block of candidates and emits only
the selected matches. At such low dimensionality, blocked multiplication also tends to outperform
pruning indexes (Abuzaid et al., ICDE 2019).

``groups`` has one row per distinct candidate vector: ``group_id``, ``size``, ``vector``, ``norm2``.
``queries`` has ``query_id``, ``vector`` and ``norm2``. Both must be materialised. ``vector`` may be a
subvector, in which case ``norm2`` is the squared norm of the full vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.vectors import score_sort_order, score
from reelkin.operators.skew import repartition_if_small
from reelkin.search.arrays import (
    MATCH_SCHEMA,
    PAIR_SCHEMA,
    TOLERANCE_FACTOR,
    PAIR_COUNT_SCHEMA,
    Candidates,
    ranking_keys,
    to_matrix,
)
from reelkin.search.tiles import Tiling
from reelkin.settings import BLOCK_CELLS
from reelkin.sources.scratch import materialize, collect_metrics

GROUP_COLUMNS = ("group_id", "size", "vector", "norm2")

_SCORES_PER_STEP = 250_000
_MIN_QUERIES_PER_STEP = 48
_MAX_BLOCK_VECTORS = 32_768
_MAX_TILE_VECTORS = 4_096

# A query's top-k score cutoff is bounded from below using this many of the largest groups, and as many column buckets.
_MAX_PIVOTS = 256

# In a vocabulary this small, almost every term is common, so splitting has no benefit.
_SMALL_VOCABULARY = 128

# Subtracted from score cutoffs to allow for both floating-point error and score rounding.
_TOLERANCE = 1e-8


class MatrixShape(NamedTuple):
    """The dimensions of the full group matrix and the maximum number of cells per task."""

    vectors: int
    terms: int
    block_cells: int

    @property
    def vectors_per_block(self) -> int:
        return min(max(self.block_cells // max(self.terms, 1), 1), _MAX_BLOCK_VECTORS)

    @property
    def fits_one_block(self) -> bool:
        return self.vectors <= self.vectors_per_block

    @property
    def worth_splitting(self) -> bool:
        """Whether rare terms should be split out and handled by a join; see :mod:`.splitting`."""
        return self.terms > _SMALL_VOCABULARY and not self.fits_one_block


def estimate_shape(groups: DataFrame) -> MatrixShape:
    """Count the groups and estimate the number of distinct terms."""
    entries = groups.select(F.posexplode_outer("vector.term").alias("place", "term"))
    counts = collect_metrics(
        entries,
        F.count_if(F.coalesce("place", F.lit(0)) == 0),
        F.approx_count_distinct("term"),
    )
    return MatrixShape(*counts, BLOCK_CELLS.of(groups.sparkSession))


def find_top_matches(
    queries: DataFrame,
    groups: DataFrame,
    shape: MatrixShape,
    decimals: int | None = None,
) -> DataFrame:
    """Find the groups that may contain one of each query's top ``depth`` items.

    ``take`` is the number of a group's leading members that may qualify. Groups that score 0 are also
    eligible, and ties go to the lower ``group_id``. If ``decimals`` is set, scores are rounded before comparison.

    If the groups exceed one block, each query is first scored against its most promising tile. Those matches
    set a minimum score (``needed``) that prunes most of the remaining tiles.
    """
    keep = partial(_select_top_matches, decimals)
    unbounded_queries = queries.withColumn("needed", F.lit(0.0))
    if shape.fits_one_block:
        return _score_broadcast(unbounded_queries, groups, keep, MATCH_SCHEMA)
    tiling = _build_tiling(groups, shape)
    initial_probes = materialize(tiling.most_promising(queries))
    initial_matches = materialize(
        _score_tiled(
            tiling,
            unbounded_queries.join(initial_probes, "query_id"),
            keep,
            MATCH_SCHEMA,
        )
    )

    min_score = F.min(score()) - _TOLERANCE
    cutoffs = initial_matches.groupBy("query_id").agg(
        F.when(F.sum("take") >= F.max("depth"), min_score).alias("needed")
    )
    queries = queries.join(cutoffs, "query_id", "left")
    queries = materialize(
        queries.withColumn("needed", F.greatest("needed", F.lit(0.0)))
    )
    probes = tiling.within_reach(queries).union(
        tiling.openings(queries.filter(F.col("needed") == 0))
    )
    probes = probes.subtract(initial_probes)
    return _merged(
        initial_matches.union(
            _score_tiled(tiling, queries.join(probes, "query_id"), keep, MATCH_SCHEMA)
        ),
        decimals,
    )


def _merged(matches: DataFrame, decimals: int | None) -> DataFrame:
    """Merge each query's matches across tiles, capping ``take`` at ``depth`` minus the higher-scoring item count."""
    deduplicated = (
        matches.repartition("query_id")
        .groupBy("query_id", "group_id", "query_norm2", "norm2", "depth")
        .agg(F.max("dot").alias("dot"), F.min("take").alias("take"))
    )
    score_window = Window.partitionBy("query_id").orderBy(score_sort_order(decimals))
    preceding_count = F.sum("take").over(
        score_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("take")
    is_tie_start = F.rank().over(score_window) == F.row_number().over(score_window)
    with_offsets = deduplicated.withColumn(
        "better", F.when(is_tie_start, preceding_count)
    )
    take = F.least("take", F.col("depth") - F.max("better").over(score_window))
    return (
        with_offsets.withColumn("take", take).filter(F.col("take") > 0).drop("better")
    )


def find_threshold_matches(
    groups: DataFrame, shape: MatrixShape, threshold: float
) -> DataFrame:
    """Find group pairs, lower id first, with a positive cosine similarity near or above ``threshold``.

    The comparison allows false positives, so the caller must apply the exact threshold.
    """
    keep = partial(_keep_reaching, threshold)
    queries = groups.selectExpr("group_id AS query_id", "vector", "norm2")
    if shape.fits_one_block:
        return _score_broadcast(queries, groups, keep, PAIR_SCHEMA)
    tiling = _build_tiling(groups, shape)
    probes = tiling.within_reach(
        queries.withColumn("needed", F.lit(max(threshold - _TOLERANCE, 0.0)))
    )
    return _score_tiled(
        tiling, queries.join(probes, "query_id"), keep, PAIR_SCHEMA
    ).distinct()


def tally(groups: DataFrame, shape: MatrixShape) -> DataFrame:
    """Count all ordered item pairs with a positive dot product, pre-aggregated in tasks as ``PAIR_COUNT_SCHEMA``."""
    queries = groups.selectExpr("group_id AS query_id", "size", "vector", "norm2")
    if shape.fits_one_block:
        return _score_broadcast(queries, groups, _count_pairs, PAIR_COUNT_SCHEMA)
    tiling = _build_tiling(groups, shape)
    probes = tiling.openings(queries.withColumn("depth", F.lit(shape.vectors)))
    return _score_tiled(
        tiling, queries.join(probes, "query_id"), _count_pairs, PAIR_COUNT_SCHEMA
    )


def _score_broadcast(
    queries: DataFrame, groups: DataFrame, keep: Callable, schema: str
) -> DataFrame:
    """Broadcast the groups and score the queries against them. The groups must fit in one block."""
    broadcast_groups = queries.sparkSession.sparkContext.broadcast(
        groups.select(*GROUP_COLUMNS).toArrow()
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _Block(broadcast_groups.value).score(batches, keep)

    return repartition_if_small(queries).mapInArrow(score_batches, schema)


def _build_tiling(groups: DataFrame, shape: MatrixShape) -> Tiling:
    return Tiling(
        groups.select(*GROUP_COLUMNS), min(shape.vectors_per_block, _MAX_TILE_VECTORS)
    )


def _score_tiled(
    tiling: Tiling, routed_queries: DataFrame, keep: Callable, schema: str
) -> DataFrame:
    def score_tile(queries: pa.Table, tile: pa.Table) -> Iterator[pa.RecordBatch]:
        return _Block(tile).score(queries.to_batches(), keep)

    return tiling.visit(routed_queries, score_tile, schema)


class _Block:
    """A block of candidate groups stored as a dense terms-by-groups matrix."""

    def __init__(self, groups: pa.Table):
        groups = groups.sort_by("group_id")
        vectors = groups["vector"].combine_chunks()
        self.candidates = Candidates(
            *[groups[column].to_numpy() for column in ("group_id", "size", "norm2")]
        )
        self.terms = vectors.flatten().field("term").unique()
        self.matrix = np.ascontiguousarray(to_matrix(vectors, self.terms).T)

    def score(
        self, batches: Iterable[pa.RecordBatch], keep: Callable
    ) -> Iterator[pa.RecordBatch]:
        if not len(self.candidates.ids):
            return
        chunk_size = max(
            _SCORES_PER_STEP // max(self.matrix.shape), _MIN_QUERIES_PER_STEP
        )
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                queries = batch.slice(start, chunk_size)
                yield keep(self, queries, to_matrix(queries["vector"], self.terms))

    @cached_property
    def _directions(self) -> np.ndarray:
        return _l2_normalize(self.matrix, self.candidates.norms)

    @cached_property
    def _largest(self) -> np.ndarray:
        return np.argsort(-self.candidates.sizes)[:_MAX_PIVOTS]

    def contenders(
        self, queries: pa.RecordBatch, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indexes of all pairs that may contain one of their query's top ``depth`` items.

        Other pairs are pruned using float32 cosine similarities. A score is a safe cutoff if it is reached by a
        group with at least ``depth`` members, or by the top groups of ``depth`` disjoint column buckets.
        """
        approx_scores = (
            _l2_normalize(vectors, queries["norm2"].to_numpy()[:, None])
            @ self._directions
        )
        depths, (n_queries, n_groups), n_buckets = (
            queries["depth"].to_numpy(),
            approx_scores.shape,
            len(self._largest),
        )
        size_bounds = (
            approx_scores[:, self._largest]
            * (self.candidates.sizes[self._largest] >= depths[:, None])
        ).max(axis=1)
        bucket_maxima = np.sort(
            approx_scores[:, : n_groups - n_groups % n_buckets]
            .reshape(n_queries, -1, n_buckets)
            .max(axis=1)
        )
        bucket_bounds = bucket_maxima[
            np.arange(n_queries), -np.minimum(depths, n_buckets)
        ] * (depths <= n_buckets)
        cutoffs = np.maximum.reduce(
            [size_bounds, bucket_bounds, queries["needed"].to_numpy()]
        )
        # Weights are non-negative, so each rounding adds at most eps / 2 to the relative error of a score or cutoff.
        cutoffs = (
            cutoffs * (1 - (len(self.terms) + 8) * float(np.finfo(np.float32).eps))
            - _TOLERANCE
        )
        return np.divmod(
            np.flatnonzero(approx_scores >= cutoffs.astype(np.float32)[:, None]),
            n_groups,
        )


def _l2_normalize(matrix: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return (matrix / np.sqrt(np.where(norms > 0, norms, 1.0))).astype(np.float32)


def _select_top_matches(
    decimals: int | None, block: _Block, queries: pa.RecordBatch, vectors: np.ndarray
) -> pa.RecordBatch:
    rows, columns = block.contenders(queries, vectors)
    column_mask = np.bincount(columns, minlength=len(block.candidates.ids)) > 0
    dots = (vectors @ block.matrix.compress(column_mask, axis=1))[
        rows, (np.cumsum(column_mask) - 1)[columns]
    ]
    norms = queries["norm2"].to_numpy()[rows]
    cutoffs = queries["needed"].to_numpy()[rows]
    keys = ranking_keys(dots, norms, block.candidates.norms[columns], decimals)
    selected = keys >= (cutoffs * cutoffs * norms if decimals is None else cutoffs)
    return block.candidates.matches(
        queries, rows[selected], columns[selected], dots[selected], keys[selected]
    )


def _keep_reaching(
    threshold: float, block: _Block, queries: pa.RecordBatch, vectors: np.ndarray
) -> pa.RecordBatch:
    candidates = block.candidates
    dots = vectors @ block.matrix
    bounds = np.outer(
        queries["norm2"].to_numpy() * threshold**2 * TOLERANCE_FACTOR, candidates.norms
    )
    rows, columns = np.nonzero(
        (dots * dots > bounds)
        & (queries["query_id"].to_numpy()[:, None] <= candidates.ids)
    )
    return candidates.pairs(queries, rows, columns, dots[rows, columns])


def _count_pairs(
    block: _Block, queries: pa.RecordBatch, vectors: np.ndarray
) -> pa.RecordBatch:
    dots = vectors @ block.matrix
    rows, columns = np.nonzero(dots)
    return block.candidates.tally(queries, rows, columns, dots[rows, columns])

"""Approximate nearest neighbour search by inner product, using multi-probe cross-polytope LSH.

Every vector is indexed in one bucket per table, and a query probes the buckets nearest to it. Spark cogroups
the two sides by cell, a range of buckets; oversized cells are split into blocks. Candidates are reranked by
their exact inner product. The number of buckets scales with the number of vectors, and the number of probes
is the lowest that reaches the target recall on a sample of the queries.
"""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelkin.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    sliced_udf,
)
from reelkin.llm.cross_polytope import CrossPolytopeLSH
from reelkin.llm.examples import sample_by_hash
from reelkin.operators.ordering import first_per_key, top_per_group
from reelkin.operators.skew import LookupTable
from reelkin.settings import BLOCK_CELLS
from reelkin.sources.scratch import materialize, materialize_as_table, materialize_with

_ROWS_PER_BUCKET = 32
_BUCKET_BITS_PER_CELL = 8
_MAX_PROBES = 256
# Scores are negated so that sorting these structs in ascending order gives the rank order.
_NEAREST_SCHEMA = "query_id bigint, nearest array<struct<negated:double,vec_id:bigint>>"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one ``(vec_id, embedding)`` per non-null id, dropping vectors that are null, zero or not entirely finite."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return first_per_key(
        valid_df.select(F.col("vec_id").cast("bigint"), "embedding"),
        ["vec_id"],
        ["embedding"],
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension))
    has_value = np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _assign_cells(
    vectors: DataFrame, lsh: CrossPolytopeLSH, num_probes: int
) -> DataFrame:
    """Return one row per vector and ``cell`` it hashes to, with its ``buckets`` in that cell."""
    shift = min(lsh.bits, _BUCKET_BITS_PER_CELL)

    def hash_to_cells(embeddings: pa.Array) -> pa.Array:
        buckets = lsh.buckets(_to_matrix(embeddings, lsh.dimension), num_probes)
        per_vector = buckets[0].size
        buckets = np.sort(buckets, axis=2).ravel()
        cell_offsets = np.append(
            find_run_starts(np.arange(len(buckets)) // per_vector, buckets >> shift),
            len(buckets),
        )
        return list_array(
            list_array(buckets, cell_offsets),
            np.flatnonzero(cell_offsets % per_vector == 0),
        )

    hash_udf = sliced_udf(
        hash_to_cells,
        "array<array<bigint>>",
        lsh.dimension * (16 * _MAX_PROBES // num_probes),
    )
    hashed = materialize_as_table(vectors.withColumn("visits", hash_udf("embedding")))
    exploded = hashed.select(
        "vec_id", "embedding", F.explode("visits").alias("buckets")
    )
    return exploded.withColumn("cell", F.shiftright(F.col("buckets")[0], shift))


class _BucketedVectors:
    """The query or index vectors of one block, with their row indices sorted by bucket."""

    def __init__(self, block: pa.Table, dimension: int):
        self.ids = block["vec_id"].to_numpy()
        self.vectors = _to_matrix(block["embedding"], dimension)
        buckets = block["buckets"].combine_chunks()
        order = np.argsort(buckets.flatten().to_numpy())
        self.buckets = buckets.flatten().to_numpy()[order]
        self.rows = buckets.value_parent_indices().to_numpy()[order]


def _select_candidates(
    queries: _BucketedVectors, index: _BucketedVectors, k: int, block_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that share a bucket and are in a query's top ``k``, within rounding tolerance."""
    tolerance = (
        1e-9
        * np.abs(queries.vectors).sum(axis=1)
        * np.abs(index.vectors).max(initial=0)
    )
    top_scores = np.full((len(queries.ids), k), -np.inf)
    candidates = [np.zeros((3, 0))]
    for start, end in pairwise(
        [*find_run_starts(queries.buckets), len(queries.buckets)]
    ):
        members = index.rows[
            slice(
                *np.searchsorted(index.buckets, queries.buckets[start] + np.arange(2))
            )
        ]
        for batch in np.array_split(
            queries.rows[start:end], (end - start) * len(members) // block_cells + 1
        ):
            scores = queries.vectors[batch] @ index.vectors[members].T
            not_self = queries.ids[batch, None] != index.ids[members]
            top_scores[batch] = np.partition(
                np.hstack([top_scores[batch], np.where(not_self, scores, -np.inf)]), -k
            )[:, -k:]
            query_idx, member_idx = np.nonzero(
                not_self
                & (scores >= (top_scores[batch, 0] - tolerance[batch])[:, None])
            )
            candidates.append(
                np.stack(
                    [
                        batch[query_idx],
                        members[member_idx],
                        scores[query_idx, member_idx],
                    ]
                )
            )
    *pairs, scores = np.hstack(candidates)
    query_idx, member_idx = np.array(pairs, np.int64)
    in_top_k = scores >= (top_scores[:, 0] - tolerance)[query_idx]
    return query_idx[in_top_k], member_idx[in_top_k]


def _rerank(
    queries: _BucketedVectors, index: _BucketedVectors, k: int, block_cells: int
) -> pa.Table:
    """Return each query's top ``k`` in a block. Products are summed in a fixed order, so equal vectors tie exactly."""
    query_idx, member_idx = _select_candidates(queries, index, k, block_cells)
    neg_scores = np.zeros(len(query_idx))
    for query_coords, index_coords in zip(
        queries.vectors.T.copy(), index.vectors.T.copy()
    ):
        neg_scores -= query_coords[query_idx] * index_coords[member_idx]
    counts = np.bincount(query_idx, minlength=len(queries.ids))
    top_k = np.lexsort((index.ids[member_idx], neg_scores, query_idx))[
        concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, k))
    ]
    nearest = pa.StructArray.from_arrays(
        [neg_scores[top_k], index.ids[member_idx[top_k]]], ["negated", "vec_id"]
    )
    return pa.table(
        {
            "query_id": queries.ids,
            "nearest": list_array(nearest, lengths_to_offsets(np.minimum(counts, k))),
        }
    )


def _rows_per_block(df: DataFrame, dimension: int) -> int:
    return max(BLOCK_CELLS.of(df.sparkSession) // 4 // dimension, 1)


def _search_buckets(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    lsh: CrossPolytopeLSH,
    num_probes: int,
) -> DataFrame:
    """Return ``(query_id, nearest)`` by searching the vectors in the probed buckets."""
    sides = {
        "query": _assign_cells(queries, lsh, num_probes),
        "index": _assign_cells(vectors, lsh, 1),
    }
    assignments = DataFrame.union(
        *(df.select("cell", F.lit(side).alias("side")) for side, df in sides.items())
    )
    block_size = _rows_per_block(vectors, lsh.dimension)
    block_counts = [
        F.ceil(F.count_if(F.col("side") == side) / block_size).alias(f"{side}_parts")
        for side in sides
    ]
    layout = LookupTable(assignments.groupBy("cell").agg(*block_counts), "cell")
    return _search_cells(
        {side: layout.join(df) for side, df in sides.items()}, k, lsh.dimension
    )


def _search_brute_force(
    vectors: DataFrame, queries: DataFrame, k: int, dimension: int
) -> DataFrame:
    """Return exact ``(query_id, nearest)`` results by putting all rows in a single bucket."""
    sides = {"query": queries, "index": vectors}
    block_size = _rows_per_block(vectors, dimension)
    block_counts = {
        side: math.ceil(df.count() / block_size) for side, df in sides.items()
    }
    layout = {
        f"{side}_parts": F.lit(count).cast("bigint")
        for side, count in block_counts.items()
    }
    layout |= {"cell": F.lit(0), "buckets": F.array(F.lit(0))}
    return _search_cells(
        {side: df.withColumns(layout) for side, df in sides.items()}, k, dimension
    )


def _search_cells(sides: dict[str, DataFrame], k: int, dimension: int) -> DataFrame:
    """Cogroup the ``query`` and ``index`` rows of each cell in blocks, and merge each query's partial top ``k``."""
    block_cells = BLOCK_CELLS.of(sides["index"].sparkSession)

    def group_by_block(side: str, other_side: str) -> GroupedData:
        """Hash each row to one block of its own side, and replicate it across all blocks of the other side."""
        df = sides[side].filter("query_parts * index_parts > 0")
        df = df.withColumn(
            side, F.pmod(F.xxhash64("vec_id"), F.col(f"{side}_parts")) + 1
        )
        df = df.withColumn(
            other_side, F.explode(F.sequence(F.lit(1), f"{other_side}_parts"))
        )
        return df.select(
            "cell", "query", "index", "vec_id", "embedding", "buckets"
        ).groupBy("cell", "query", "index")

    def rerank(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return _rerank(
            _BucketedVectors(query_block, dimension),
            _BucketedVectors(index_block, dimension),
            k,
            block_cells // 4 + 1,
        )

    partial = (
        group_by_block("query", "index")
        .cogroup(group_by_block("index", "query"))
        .applyInArrow(rerank, _NEAREST_SCHEMA)
    )
    merged = partial.groupBy("query_id").agg(
        F.sort_array(F.flatten(F.collect_list("nearest"))).alias("nearest")
    )
    deduplicated = F.filter(
        "nearest",
        lambda entry, i: ~entry.vec_id.eqNullSafe(F.get("nearest", i - 1).vec_id),
    )
    return merged.select("query_id", F.slice(deduplicated, 1, k).alias("nearest"))


def _tune_lsh(
    lsh: CrossPolytopeLSH,
    vectors: DataFrame,
    sample: DataFrame,
    k: int,
    target_recall: float,
) -> tuple[CrossPolytopeLSH, int]:
    """Return the LSH configuration and the fewest probes that reach ``target_recall`` on a bounded query sample.

    If too many probes would be needed, the number of hash bits is reduced to make the buckets coarser.
    """
    exact = _search_brute_force(vectors, sample, k, lsh.dimension)
    ground_truth = exact.select("query_id", F.explode("nearest.vec_id").alias("vec_id"))
    neighbours, queries = vectors.join(
        F.broadcast(ground_truth), "vec_id"
    ).toArrow(), sample.toArrow().sort_by("vec_id")
    if not neighbours.num_rows:
        return lsh, 1
    query_idx = np.searchsorted(
        queries["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()
    )
    neighbours, queries = (
        _to_matrix(table["embedding"], lsh.dimension) for table in (neighbours, queries)
    )
    while True:
        is_found = lsh.buckets(queries, _MAX_PROBES)[query_idx] == lsh.buckets(
            neighbours
        )
        recall_curve = np.logical_or.accumulate(is_found.any(axis=1), axis=1).mean(
            axis=0
        )
        if recall_curve[-1] >= target_recall:
            return lsh, int(np.searchsorted(recall_curve, target_recall)) + 1
        lsh = replace(lsh, bits=lsh.bits - 1)


def _explode_ranked_neighbours(neighbour_lists: DataFrame) -> DataFrame:
    entries = neighbour_lists.select(
        "query_id", F.posexplode("nearest").alias("place", "entry")
    )
    score = F.lit(0.0) - F.col("entry.negated")
    return entries.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "entry.vec_id",
        score.alias("score"),
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    num_tables: int = 6,
    sample_size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` by inner product.

    Both inputs have columns ``(vec_id, embedding)``. Ties go to the smaller id, and a query never matches its
    own id. Recall is roughly ``target_recall``, as measured against brute force on at most ``sample_size``
    queries; with ``target_recall=1`` every query uses blocked brute-force search. A query gets fewer than ``k``
    results only if there are no more candidates.

    Rows with a null id are dropped, as are vectors that are null, zero or contain null or non-finite values. For
    duplicate ids, the vector that sorts first is kept. Shorter vectors are zero-padded. Other columns are ignored.
    """
    # Among identical vectors, only the first k other than the query itself can appear in any result.
    vectors = top_per_group(
        filter_valid_vectors(vectors), ["embedding"], ["vec_id"], k + 1
    ).drop("rank")
    max_length = F.coalesce(F.max(F.size("embedding")), F.lit(1))
    vectors, num_vectors, dimension = materialize_with(
        vectors, F.count("*"), max_length
    )
    queries, dimension = materialize_with(
        filter_valid_vectors(queries), F.greatest(max_length, F.lit(dimension))
    )
    bits = (num_vectors // _ROWS_PER_BUCKET).bit_length() - 1
    if bits < 1 or target_recall >= 1:
        return _explode_ranked_neighbours(
            _search_brute_force(vectors, queries, k, dimension)
        )

    sample = materialize(sample_by_hash(queries, "vec_id", sample_size))
    lsh, num_probes = _tune_lsh(
        CrossPolytopeLSH(dimension, num_tables, bits, seed),
        vectors,
        sample,
        k,
        target_recall,
    )
    neighbour_lists = _search_buckets(vectors, queries, k, lsh, num_probes)
    complete = materialize(neighbour_lists.filter(F.size("nearest") == k))
    fallback_queries = materialize(
        queries.join(
            complete.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti"
        )
    )
    return _explode_ranked_neighbours(
        complete
        if fallback_queries.isEmpty()
        else complete.union(
            _search_brute_force(vectors, fallback_queries, k, dimension)
        )
    )

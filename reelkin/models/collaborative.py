"""Matrix factorisation with biases, trained on ratings alone by alternating least squares (ALS).

MLlib's ALS has no bias terms and needs 32-bit ids. As in MLlib, users and movies are hash-partitioned into *blocks*,
and the ratings between two blocks are packed once into a *tile*. A half step then shuffles no ratings: a block
only sends each id's factors, once, to the blocks on the other side with which that id has ratings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.models.regression import (
    cell_index,
    mean_rating,
    clip_to_rating_scale,
    solve_equations,
)
from reelkin.operators.skew import LookupTable
from reelkin.search.arrays import matrix_to_list_array
from reelkin.sources.scratch import materialize

_BIAS_PENALTY = 3.0
_RATINGS_PER_BLOCK = 6_000_000
_MEMBERS_PER_BLOCK = 500_000
_SYSTEMS_PER_STEP = 5_000
_HALF_STEPS_PER_CHECKPOINT = 10

# ``counts`` holds the number of ratings for each of a tile's ``ids``. ``others`` indexes the transposed tile's ids.
_TILE_SCHEMA = (
    "side string, block int, other_block int, "
    "ids array<bigint>, counts array<int>, others array<int>, ratings array<double>"
)
# Biases and factors are quantised to ``multiples`` of a ``unit`` plus 256ths, keeping twelve digits in five bytes.
_MESSAGE_SCHEMA = "block int, other_block int, unit double, multiples array<int>, fractions array<tinyint>"
_MAX_QUANTIZED_VALUE = 2**31 - 1
_FACTORS_SCHEMA = "id bigint, bias double, factors array<double>"


class Factorisation(NamedTuple):
    """The mean rating, and a ``bias`` and ``factors`` for each user and movie."""

    mean: float
    users: DataFrame
    movies: DataFrame


def fit(
    training: DataFrame,
    rank: int = 6,
    iterations: int = 5,
    penalty: float = 10.0,
    seed: int = 0,
) -> Factorisation:
    """Fit the model on materialised ``(user_id, movie_id, rating)`` rows. Rank 0 fits the biases only."""
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    mean = mean_rating(training)
    centred = training.select(
        "user_id", "movie_id", (F.col("rating") - mean).alias("rating")
    ).dropna()
    num_blocks = _choose_block_count(centred)
    penalties = [_BIAS_PENALTY] + [penalty] * rank
    tiles = _build_tiles(centred, num_blocks)

    def solve_side(
        side: str, messages: DataFrame, build_output: Callable, schema: str
    ) -> DataFrame:
        def solve_cogroup(block_tiles: pa.Table, block_messages: pa.Table) -> pa.Table:
            return build_output(
                block_tiles, *_solve_block(block_tiles, block_messages, penalties)
            )

        # Both inputs derive from the tiles, so re-alias their columns to avoid ambiguity in the cogroup.
        grouped_tiles, grouped_messages = (
            df.toDF(*df.columns).repartitionById(num_blocks, "block").groupBy("block")
            for df in (tiles.filter(F.col("side") == side), messages)
        )
        return grouped_tiles.cogroup(grouped_messages).applyInArrow(
            solve_cogroup, schema
        )

    # The half steps form one query plan, within which Spark shuffles the tiles of each side only once.
    messages = _init_user_messages(tiles, rank, seed)
    for step, side in enumerate(["movie_id", "user_id"] * (iterations - 1), 1):
        messages = solve_side(side, messages, _build_messages, _MESSAGE_SCHEMA)
        if step % _HALF_STEPS_PER_CHECKPOINT == 0:
            messages = materialize(messages)
    final_messages = {
        "user_id": solve_side("movie_id", messages, _build_messages, _MESSAGE_SCHEMA),
        "movie_id": messages,
    }
    users, movies = (
        solve_side(
            side, final_messages[side], _build_factors_table, _FACTORS_SCHEMA
        ).withColumn("side", F.lit(side))
        for side in final_messages
    )
    factors = materialize(users.union(movies))
    return Factorisation(
        mean,
        *[
            factors.filter(F.col("side") == side).select(
                F.col("id").alias(side), "bias", "factors"
            )
            for side in final_messages
        ],
    )


def _choose_block_count(ratings: DataFrame) -> int:
    """Choose enough blocks to use all cores and to bound the number of ratings and ids per task."""
    max_cardinality = F.greatest(
        F.approx_count_distinct("user_id"), F.approx_count_distinct("movie_id")
    )
    [min_blocks] = ratings.agg(
        F.greatest(
            F.count("*") / _RATINGS_PER_BLOCK, max_cardinality / _MEMBERS_PER_BLOCK
        )
    ).first()
    return max(ceil(min_blocks), ratings.sparkSession.sparkContext.defaultParallelism)


def _build_tiles(ratings: DataFrame, num_blocks: int) -> DataFrame:
    """Pack the ratings of each (user block, movie block) pair into two tiles, one indexed by each ``side``."""

    def pack_tile(group: pa.Table, side: str, other_side: str) -> dict:
        order = np.lexsort((group[other_side].to_numpy(), group[side].to_numpy()))
        ids, counts = np.unique(group[side].to_numpy(), return_counts=True)
        return {
            "side": [side],
            "block": group[f"{side}_block"][:1],
            "other_block": group[f"{other_side}_block"][:1],
            "ids": [ids.astype(np.int64)],
            "counts": [counts.astype(np.int32)],
            "others": [
                np.unique(group[other_side].to_numpy(), return_inverse=True)[1][
                    order
                ].astype(np.int32)
            ],
            "ratings": [group["rating"].to_numpy()[order]],
        }

    def pack_both_sides(group: pa.Table) -> pa.Table:
        sides = [("user_id", "movie_id"), ("movie_id", "user_id")]
        return pa.concat_tables([pa.table(pack_tile(group, *pair)) for pair in sides])

    block_cols = {
        f"{side}_block": F.pmod(F.xxhash64(side), F.lit(num_blocks)).cast("int")
        for side in ("user_id", "movie_id")
    }
    return materialize(
        ratings.withColumns(block_cols)
        .groupBy(*block_cols)
        .applyInArrow(pack_both_sides, _TILE_SCHEMA)
    )


def _init_user_messages(tiles: DataFrame, rank: int, seed: int) -> DataFrame:
    """Build the initial user messages: zero bias, and factors between -0.5 and 0.5 hashed from the id and seed."""

    def initial_values(extract_bits: Callable[[Column], Column]) -> Column:
        def user_vector(user_id: Column) -> Column:
            hashes = [
                F.xxhash64(user_id, F.lit(seed), F.lit(index)) for index in range(rank)
            ]
            return F.array(*map(extract_bits, [F.lit(0).cast("bigint"), *hashes]))

        return F.flatten(F.transform("ids", user_vector))

    return tiles.filter(F.col("side") == "user_id").select(
        F.col("other_block").alias("block"),
        F.col("block").alias("other_block"),
        F.lit(2.0**-32).alias("unit"),
        initial_values(lambda bits: F.shiftright(bits, 32).cast("int")).alias(
            "multiples"
        ),
        initial_values(
            lambda bits: F.shiftright(F.shiftleft(bits, 32), 56).cast("tinyint")
        ).alias("fractions"),
    )


def _column_to_arrays(table: pa.Table, name: str) -> list[np.ndarray]:
    return [entry.values.to_numpy() for entry in table[name]]


def _solve_block(
    tiles: pa.Table, messages: pa.Table, penalties: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids and the fitted bias and factors of each, holding the other side fixed."""
    num_features = len(penalties)
    upper_cells = [
        (row, column)
        for row in range(num_features)
        for column in range(row, num_features + 1)
    ]
    ids = np.unique(
        np.concatenate(_column_to_arrays(tiles, "ids")), return_counts=True
    )[0]
    sums = np.zeros((len(ids), len(upper_cells)))
    for tile_idx, message_idx in zip(
        *[np.argsort(table["other_block"].to_numpy()) for table in (tiles, messages)],
        strict=True,
    ):
        tile_ids, counts, other_indices, ratings = (
            tiles[name][tile_idx].values.to_numpy()
            for name in ("ids", "counts", "others", "ratings")
        )
        multiples, fractions = (
            messages[name][message_idx].values.to_numpy()
            for name in ("multiples", "fractions")
        )
        dequantized = (multiples + fractions.view(np.uint8) / 256) * messages["unit"][
            message_idx
        ].as_py()
        bias, *factors = dequantized.reshape(-1, num_features).T.take(
            other_indices, axis=1
        )
        values, id_indices = [
            np.ones(len(other_indices)),
            *factors,
            ratings - bias,
        ], np.repeat(np.arange(len(tile_ids)), counts)
        products = np.array(
            [
                np.bincount(id_indices, values[row] * values[column])
                for row, column in upper_cells
            ]
        )
        sums[np.searchsorted(ids, tile_ids)] += products.T

    def solve_chunk(chunk: np.ndarray) -> np.ndarray:
        equations = np.zeros((len(chunk), num_features * (num_features + 1)))
        equations[
            :, [cell_index(row, column, num_features) for row, column in upper_cells]
        ] = chunk
        return solve_equations(equations, penalties)

    return ids, np.concatenate(
        [
            solve_chunk(chunk)
            for chunk in np.array_split(sums, ceil(len(ids) / _SYSTEMS_PER_STEP))
        ]
    )


def _build_messages(tiles: pa.Table, ids: np.ndarray, fitted: np.ndarray) -> pa.Table:
    """Build ``_MESSAGE_SCHEMA`` rows with the quantised biases and factors each block on the other side needs."""
    scale = max(np.abs(fitted).max(), 1.0) / _MAX_QUANTIZED_VALUE
    quantized = np.rint(fitted / scale * 256).astype(np.int64)
    multiples = (quantized >> 8).astype(np.int32)
    fractions = quantized.astype(np.int8)
    indices_per_tile = [
        np.searchsorted(ids, tile_ids) for tile_ids in _column_to_arrays(tiles, "ids")
    ]
    return pa.table(
        {
            "block": tiles["other_block"],
            "other_block": tiles["block"],
            "unit": np.full(tiles.num_rows, scale),
            "multiples": [multiples[indices].ravel() for indices in indices_per_tile],
            "fractions": [fractions[indices].ravel() for indices in indices_per_tile],
        }
    )


def _build_factors_table(_: pa.Table, ids: np.ndarray, fitted: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "id": ids,
            "bias": fitted[:, 0],
            "factors": matrix_to_list_array(fitted[:, 1:]),
        }
    )


def predict(model: Factorisation, pairs: DataFrame) -> DataFrame:
    """Add ``predicted`` to rows with a ``user_id`` and a ``movie_id``. Unseen ids get zero bias and factors."""
    users = LookupTable(
        model.users.select("user_id", F.struct("bias", "factors").alias("viewer")),
        "user_id",
    )
    movies = LookupTable(
        model.movies.select("movie_id", F.struct("bias", "factors").alias("movie")),
        "movie_id",
    )
    products = F.zip_with(
        "viewer.factors", "movie.factors", lambda left, right: left * right
    )
    dot_product = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    terms = [F.col("viewer.bias"), F.col("movie.bias"), dot_product]
    predicted = sum((F.coalesce(term, F.lit(0.0)) for term in terms), F.lit(model.mean))
    return movies.join(users.join(pairs, "left"), "left").select(
        *pairs.columns, clip_to_rating_scale(predicted).alias("predicted")
    )

"""Prune a search over a large set of vectors by routing each query only to the tiles that may contain matches.

Order each vector's terms by ascending frequency. If t is the rarest term that two vectors share, their squared
cosine is at most the product of their *remaining* fractions: the fraction of each squared norm from t onward
(Anastasiu and Karypis, ICDE 2014). The groups containing each term are sorted by that fraction and split into
*tiles*, and a query probes only those tiles of its terms whose upper bound meets its minimum score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.operators.ordering import number_rows
from reelkin.operators.skew import LookupTable
from reelkin.search.splitting import group_frequencies
from reelkin.session import task_count
from reelkin.sources.scratch import materialize

_QUERIES_PER_TASK = 10_000
# Quantization levels for the remaining fraction. The directory maps each term and level to the tiles at or above it.
_LEVELS = 256

Score = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]


class Tiling:
    """Groups split into tiles of ``size``. The leading tiles list every group once in id order, for zero scores."""

    def __init__(self, groups: DataFrame, size: int):
        self.size = size
        self._frequencies = group_frequencies(groups)
        zero_score_entries = groups.select(
            "group_id", F.lit(None).alias("term"), F.lit(0.0).alias("remaining")
        )
        entries = materialize(
            zero_score_entries.unionByName(self._remaining(groups, "group_id"))
        )
        numbered = number_rows(entries, ["term", F.desc("remaining"), "group_id"])
        tile_offset = F.col("term").isNotNull().cast("int")
        numbered = numbered.withColumn(
            "tile", F.call_function("div", "position", F.lit(size)) + tile_offset
        )
        tiles = numbered.groupBy("term", "tile").agg(F.max("remaining").alias("most"))
        tile_levels = tiles.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.floor(F.col("most") * _LEVELS)))
        )
        range_aggs = [
            F.min("tile").alias("first"),
            F.max("tile").alias("last"),
            F.max("most").alias("most"),
        ]
        self._directory = LookupTable(
            tile_levels.groupBy("term", "level").agg(*range_aggs), "term", "level"
        )
        self._contents = materialize(
            numbered.select("tile", "group_id").distinct().join(groups, "group_id")
        )

    def _remaining(
        self, vectors: DataFrame, id_column: str, *extra_columns: str
    ) -> DataFrame:
        entries = self._frequencies.join(
            vectors.select(id_column, *extra_columns, "norm2", F.inline("vector"))
        )
        suffix_window = Window.partitionBy(id_column).orderBy(
            F.desc("frequency"), "term"
        )
        remaining = F.sum(F.pow("weight", 2)).over(suffix_window) / F.col("norm2")
        return entries.select(
            id_column, *extra_columns, "term", remaining.alias("remaining")
        )

    def most_promising(self, queries: DataFrame) -> DataFrame:
        """Return ``(query_id, tile)`` for the tile with the highest upper bound, among the first tile of each term."""
        first_tiles = self._directory.join(
            self._remaining(queries, "query_id").withColumn(
                "level", F.lit(0).cast("bigint")
            )
        )
        priority = F.struct(F.col("remaining") * F.col("most"), -F.col("first"))
        return first_tiles.groupBy("query_id").agg(
            F.max_by("first", priority).alias("tile")
        )

    def within_reach(self, queries: DataFrame) -> DataFrame:
        """Return ``(query_id, tile)`` pairs that cover every group with a positive score of at least ``needed``.

        These are the leading tiles of the qualifying terms; pruned tiles are never enumerated.
        """
        level = F.floor(F.pow("needed", 2) / F.col("remaining") * _LEVELS)
        tile_ranges = self._directory.join(
            self._remaining(queries, "query_id", "needed").withColumn("level", level)
        )
        return tile_ranges.select(
            "query_id", F.explode(F.sequence("first", "last")).alias("tile")
        ).distinct()

    def openings(self, queries: DataFrame) -> DataFrame:
        """Return ``(query_id, tile)`` for the tiles that contain the first ``depth`` groups in id order."""
        last_tile = F.call_function("div", F.col("depth") - 1, F.lit(self.size))
        return queries.select(
            "query_id", F.explode(F.sequence(F.lit(0), last_tile)).alias("tile")
        )

    def visit(self, routed_queries: DataFrame, score: Score, schema: str) -> DataFrame:
        """Apply ``score`` to the queries and groups of each ``tile``. Hot tiles are salted across multiple tasks.

        Both sides are unioned and grouped together, because a cogroup would have to buffer all output of ``score``.
        """

        def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            return score(
                table.filter(table["visiting"]),
                table.filter(pc.invert(table["visiting"])),
            )

        routed_queries = materialize(routed_queries)
        salt_counts = routed_queries.groupBy("tile").agg(
            F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("copies")
        )
        salt_counts = LookupTable(salt_counts, "tile")
        num_tasks = max(
            task_count(routed_queries.sparkSession),
            routed_queries.count() // _QUERIES_PER_TASK,
        )
        queries = salt_counts.join(routed_queries).withColumn(
            "copy", F.pmod(F.xxhash64("query_id"), F.col("copies"))
        )
        groups = salt_counts.join(self._contents).withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        sides = queries.withColumn("visiting", F.lit(True)), groups.withColumn(
            "visiting", F.lit(False)
        )
        combined = (
            sides[0]
            .unionByName(sides[1], allowMissingColumns=True)
            .repartition(num_tasks, "tile", "copy")
        )
        return combined.groupBy("tile", "copy").applyInArrow(score_tile, schema)

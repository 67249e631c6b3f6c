"""Serve precomputed recommendations by title, without reading the raw catalog or computing scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.recommender import LIST_LENGTH, Recommender
from reelkin.operators.skew import LookupTable, prefilter_by_keys
from reelkin.sources.scratch import materialize
from reelkin.sources.store import Table


class RecommendationStore:
    """Stores a cleaned catalog and its recommendation lists in one table, so that they are replaced together.

    Movies with identical terms share a list, so each row holds either a ``title`` with its movie and ``list_id``,
    or the ``entries`` of a ``list_id``. Both row types are sorted by their lookup key.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    def fill(self, recommender: Recommender, k: int = LIST_LENGTH) -> DataFrame:
        """Overwrite the store and return its title rows."""
        titles = recommender.movies.select("title", "movie_id", "genres", "group_id")
        lists = recommender.packed_lists(k, ["movie_id", "title", "genres"])
        combined = titles.unionByName(
            lists, allowMissingColumns=True
        ).withColumnRenamed("group_id", "list_id")
        return (
            self._table.replace(combined, sorted_by=["title", "list_id"])
            .dropna(subset="title")
            .drop("entries")
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Replace ``title`` in materialised requests with ``query_id``, ``query_genres``, ``titles`` and ``genres``.

        All four are null for a null or unknown title. An incompletely written store raises an error.
        """
        stored = self._table.read()
        titles = prefilter_by_keys(stored.dropna(subset="title"), requests, ["title"])
        titles = materialize(
            titles.selectExpr(
                "title", "list_id", "movie_id AS query_id", "genres AS query_genres"
            )
        )
        lists = prefilter_by_keys(stored.filter(F.isnull("title")), titles, ["list_id"])
        lists = lists.selectExpr(
            "list_id", "entries.title AS titles", "entries.genres AS genres"
        )
        results = LookupTable(lists, "list_id").join(
            LookupTable(titles, "title").join(requests, "left"), "left"
        )
        is_complete = F.isnull("list_id") | F.isnotnull("titles")
        missing_list_error = F.raise_error(
            f"The store at {self._table.path} lacks lists."
        )
        validated = results.withColumn(
            "titles", F.when(is_complete, F.col("titles")).otherwise(missing_list_error)
        )
        return validated.drop("title", "list_id")

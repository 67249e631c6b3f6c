"""Process title requests: rows of ``request_id``, ``user_id``, ``title`` and ``requested_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.cleaning import is_usable
from reelkin.operators.skew import LookupTable, repartition_if_small
from reelkin.sources.scratch import materialize


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and the given columns, drop redelivered duplicates, and repartition small results."""
    deduplicated = requests.select("request_id", *columns).distinct()
    return repartition_if_small(materialize(deduplicated))


class TitleServer:
    """Serves precomputed results by title.

    ``titles`` maps each title to one ``group_id``, and ``group_results`` holds each group's rows, keyed by
    ``query_id``. Keeping the tables separate stores each list once per group instead of once per title.
    """

    def __init__(self, titles: DataFrame, group_results: DataFrame):
        self._titles = LookupTable(
            titles.select("title", "group_id").toDF("_title", "_group"), "_title"
        )
        self._answers = LookupTable(
            group_results.withColumnRenamed("query_id", "_group"), "_group"
        )

    def answer(self, requests: DataFrame, how: str = "inner") -> DataFrame:
        """Replace each request's ``title`` with its results. With ``how="left"``, unmatched requests get nulls."""
        resolved = self._titles.join(
            requests.withColumnRenamed("title", "_title"), how
        ).drop("_title")
        return self._answers.join(resolved, how).drop("_group")

    def unanswered(self, requests: DataFrame) -> DataFrame:
        """Return the requests whose title is null or unknown."""
        unmatched = self._titles.join(
            requests.withColumnRenamed("title", "_title"), "left_anti"
        )
        return unmatched.withColumnRenamed("_title", "title").select(*requests.columns)


def filter_by_requested_titles(movies: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the catalog rows whose title appears in ``requests``."""
    requested_titles = materialize(requests.select("title").dropna().distinct())
    return (
        LookupTable(requested_titles, "title")
        .join(movies, "left_semi")
        .select(*movies.columns)
    )


def resolve_request_titles(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Match each request to the row of raw ``movies`` that cleaning retains; ``status`` explains any missing match."""
    first_usable = F.min(F.when(is_usable(), F.struct("row_no", "movie_id", "genres")))
    titles = (
        movies.groupBy("title")
        .agg(first_usable.alias("kept"))
        .withColumn("known", F.lit(True))
    )
    status = (
        F.when(F.col("title").isNull(), "no_title")
        .when(F.col("kept").isNotNull(), "found")
        .when(F.col("known"), "cleaned_away")
        .otherwise("unknown")
    )
    resolved = LookupTable(titles, "title").join(
        deduplicate_requests(requests, "title"), "left"
    )
    return resolved.select(
        "request_id", status.alias("status"), "kept.movie_id", "kept.genres"
    )

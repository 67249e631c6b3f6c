"""Deduplicate an event log of ``user_id``, ``movie_id``, ``rating`` and ``rated_at`` into current ratings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ordering import last_per_key, number_rows_per_group
from reelkin.operators.skew import (
    LookupTable,
    prefilter_by_keys,
    split_and_repartition,
    split_hot_keys,
)
from reelkin.session import task_count_for_rows
from reelkin.sources.scratch import (
    materialize,
    materialize_as_table,
    materialize_if_needed,
)

RATING_KEY = ["user_id", "movie_id"]
HALF_STARS = [half_stars / 2 for half_stars in range(1, 11)]
LIKE_THRESHOLD = 4.0


def current_ratings(
    ratings: DataFrame, *movie_columns: str, partitioned_by: str | None = None
) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking timestamp ties by highest rating.

    Timestamp and rating are packed into one number, because ordering by a struct would force a sort-based
    aggregate. Sorting is preferable, however, for ratings already ``partitioned_by`` user or movie: with no shuffle
    between the partial and final hash aggregates, a task would hold every rating in two hash maps instead of one sort.
    The partition column is the first sort key, so a sort-merge join on it needs no additional sort.
    """
    valid, key = ratings.filter(F.col("rating").isin(HALF_STARS)), [
        *RATING_KEY,
        *movie_columns,
    ]
    if partitioned_by:
        key = [partitioned_by, *(column for column in key if column != partitioned_by)]
        latest = last_per_key(
            valid.select(*key, "rating", "rated_at"), key, ["rated_at", "rating"]
        )
        return latest.withColumn(
            "rating", F.when(F.col("rated_at").isNotNull(), F.col("rating"))
        )
    order_key = F.col("rated_at").cast("decimal(19,0)") * 16 + (
        F.col("rating") * 2
    ).cast("int")
    return valid.groupBy(*key).agg(
        F.max_by("rating", order_key).alias("rating"),
        F.max("rated_at").alias("rated_at"),
    )


def catalog_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the materialised current ratings of the given movies, joined with the other movie columns.

    Ratings are partitioned by user, except for hot users with too many for one task, so per-user aggregations
    shuffle little data.
    """
    movie_columns = [column for column in movies.columns if column != "movie_id"]
    ratings = materialize_if_needed(
        ratings.select(*RATING_KEY, "rating", "rated_at")
    ).filter(F.col("rating").isin(HALF_STARS))
    join_catalog = _make_catalog_joiner(ratings, LookupTable(movies, "movie_id"))
    regular, hot = split_hot_keys(ratings, ["user_id"])
    by_user = join_catalog(regular).repartition(
        task_count_for_rows(ratings.sparkSession, ratings.count()), "user_id"
    )
    current = current_ratings(by_user, *movie_columns, partitioned_by="user_id")
    if hot is not None:
        current = current.union(current_ratings(join_catalog(hot), *movie_columns))
    return materialize_as_table(
        current.select("movie_id", "user_id", "rating", "rated_at", *movie_columns)
    )


def _make_catalog_joiner(
    ratings: DataFrame, movies: LookupTable
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a subset of ``ratings`` to the catalog.

    If the catalog is large and only acts as a filter, the function anti-joins on the few unknown movie ids instead.
    """
    if movies.is_small or movies.rows.columns != ["movie_id"]:
        return movies.join
    rated_ids = materialize(ratings.select("movie_id").distinct())
    unknown_ids = LookupTable(
        rated_ids.join(movies.rows, "movie_id", "left_anti"), "movie_id"
    )
    return lambda df: unknown_ids.join(df.dropna(subset="movie_id"), "left_anti")


def join_current_ratings_to_movies(
    ratings: DataFrame, movies: LookupTable
) -> DataFrame:
    """Deduplicate stored ratings to the current ones and join them to ``movies``, shuffling the ratings once.

    If the movies are broadcast, the shuffle is by user, so per-user aggregations shuffle little data. Otherwise
    it is by movie and the join reuses it. In that case only the hot movies, whose number is bounded, are broadcast.
    """
    partition_key = "user_id" if movies.is_small else "movie_id"
    regular, hot = split_and_repartition(ratings, [partition_key])
    current = current_ratings(regular, partitioned_by=partition_key)
    joined = (
        movies.join(current)
        if movies.is_small
        else current.join(movies.rows.hint("merge"), "movie_id")
    )
    if hot is None:
        return joined
    if not movies.is_small:
        hot_ids = F.broadcast(hot.select("movie_id").distinct())
        movies = LookupTable(
            movies.rows.join(hot_ids, "movie_id", "left_semi"), "movie_id"
        )
    return joined.unionByName(movies.join(current_ratings(hot)))


def find_rating_updates(incoming: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return incoming current ratings that are new or supersede stored ones, with the ``replaced`` rating or 0."""
    if stored is None:
        return incoming.withColumn("replaced", F.lit(0.0))
    incoming = materialize(incoming)
    existing = prefilter_by_keys(stored, incoming, RATING_KEY).select(
        *RATING_KEY, F.struct("rated_at", "rating").alias("old")
    )
    return (
        incoming.join(existing, RATING_KEY, "left")
        .filter(F.col("old").isNull() | (F.struct("rated_at", "rating") > F.col("old")))
        .withColumn("replaced", F.coalesce("old.rating", F.lit(0.0)))
        .drop("old")
    )


def hold_out_latest(
    current: DataFrame, holdout_divisor: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split materialised current ratings into a training set and each user's latest ``1 / holdout_divisor``."""
    ranked = number_rows_per_group(
        current, ["user_id"], [F.desc("rated_at"), F.desc("movie_id")], "recency"
    )
    flagged = ranked.withColumn(
        "held_out", F.col("recency") * holdout_divisor <= F.col("group_size")
    )
    flagged = materialize(flagged.drop("recency", "group_size", "rated_at"))
    return flagged.filter(~F.col("held_out")).drop("held_out"), flagged.filter(
        "held_out"
    ).drop("held_out")

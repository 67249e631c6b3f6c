"""Incremental updates to stored catalogs and recommendations from a change data capture (CDC) feed.

The catalog's *state* holds each movie's latest version, ``(changed_at, change_id)``, and a tombstone for
each deleted movie, so that redelivered and late-arriving changes never overwrite newer ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ordering import last_per_key, number_rows
from reelkin.operators.recommender import Recommender
from reelkin.operators.skew import LookupTable, prefilter_by_keys
from reelkin.sources.scratch import materialize

CHANGE_KINDS = ("upsert", "delete")


def _has_known_kind() -> Column:
    return F.coalesce(F.col("change_kind").isin(*CHANGE_KINDS), F.lit(False))


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes with a null or unknown ``change_kind``."""
    return changes.filter(~_has_known_kind()).distinct()


def initial_state(movies: DataFrame) -> DataFrame:
    """Build the state table for a catalog with no changes applied."""
    return movies.select(
        "movie_id",
        "title",
        "genres",
        "row_no",
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("deleted"),
    )


def compute_state_updates(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the new state of each changed movie, with its previous title and genres in ``old``."""
    latest = materialize(
        last_per_key(
            changes.filter(_has_known_kind()), ["movie_id"], ["changed_at", "change_id"]
        )
    )
    version = F.struct("changed_at", "change_id")
    current_state = prefilter_by_keys(state, latest, ["movie_id"]).select(
        "movie_id",
        "row_no",
        version.alias("old_stamp"),
        F.struct("title", "genres").alias("old"),
    )
    is_delete = F.col("change_kind") == "delete"
    return (
        latest.join(current_state, "movie_id", "left")
        .filter(F.col("old_stamp.change_id").isNull() | (version > F.col("old_stamp")))
        .select(
            "movie_id",
            F.when(~is_delete, F.col("title")).alias("title"),
            F.when(~is_delete, F.col("genres")).alias("genres"),
            "row_no",
            "changed_at",
            "change_id",
            is_delete.alias("deleted"),
            "old",
        )
    )


def catalog_listing(state: DataFrame) -> DataFrame:
    """Return non-deleted movies with their ``origin`` and ``position`` (file order, then inserts by id)."""
    origin = (
        F.when(F.col("change_id").isNull(), "unchanged")
        .when(F.col("row_no").isNotNull(), "updated")
        .otherwise("inserted")
    )
    active = state.filter(~F.col("deleted")).select(
        "movie_id", "title", "genres", origin.alias("origin"), "row_no"
    )
    return number_rows(active, [F.asc_nulls_last("row_no"), "movie_id"]).drop("row_no")


def state_to_catalog(state: DataFrame) -> DataFrame:
    """Return non-deleted movies as a catalog in :func:`catalog_listing` order. Only inserts are sorted."""
    active = state.filter(~F.col("deleted")).select(
        "movie_id", "title", "genres", "row_no"
    )
    max_row_no = state.agg(F.max("row_no")).collect()[0][0] or 0
    inserted = number_rows(
        active.filter(F.col("row_no").isNull()),
        ["movie_id"],
        "row_no",
        start=max_row_no + 1,
    )
    return active.filter(F.col("row_no").isNotNull()).unionByName(inserted)


def snapshot_recommendations(recommender: Recommender, k: int) -> DataFrame:
    """Return a compact snapshot of all lists: ``(signature, movie_id)`` rows and ``(signature, entries)`` rows."""
    lists = (
        recommender.packed_lists(k)
        .join(recommender.groups, "group_id")
        .select("signature", "entries")
    )
    return recommender.catalog.select("signature", "movie_id").unionByName(
        lists, allowMissingColumns=True
    )


def diff_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two materialized :func:`snapshot_recommendations` results into ``(query_id, rank, old, new)`` rows.

    Lists are compared once per distinct (old, new) signature pair, and only the differences are joined
    back to the movies with that pair. Added entries have a null ``old``, and removed entries a null ``new``.
    """
    sides = {"old": old, "new": new}
    movies = [
        sides[side]
        .dropna(subset="movie_id")
        .selectExpr("movie_id", f"signature AS {side}")
        for side in sides
    ]
    by_movie = materialize(
        DataFrame.join(*movies, "movie_id", "full").select(
            "movie_id", F.struct(*sides).alias("pair")
        )
    )
    pairs = by_movie.select("pair").distinct()
    for side, df in sides.items():
        lists = LookupTable(
            df.filter(F.isnull("movie_id")).select(
                "signature", F.col("entries").alias(side)
            ),
            "signature",
        )
        pairs = lists.join(pairs.withColumn("signature", F.col("pair")[side]), "left")
        pairs = pairs.withColumn(side, F.coalesce(side, F.array()))
    entries = pairs.select(
        "pair", F.posexplode(F.arrays_zip(*sides)).alias("index", "entry")
    )
    diffs = LookupTable(
        entries.filter(~F.col("entry.old").eqNullSafe(F.col("entry.new"))), "pair"
    ).join(by_movie)
    return diffs.select(
        F.col("movie_id").alias("query_id"),
        (F.col("index") + 1).alias("rank"),
        "entry.*",
    )

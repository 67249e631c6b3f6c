"""Incrementally update user profiles from the ratings stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators import personal
from reelkin.operators.ratings import (
    RATING_KEY,
    join_current_ratings_to_movies,
    find_rating_updates,
)
from reelkin.operators.skew import LookupTable
from reelkin.plans.inputs import load_recommender
from reelkin.sources.scratch import materialize
from reelkin.sources.store import Output
from reelkin.sources.tables import stream_table
from reelkin.streaming.runner import compute_running_totals, run_stream


def stream_user_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each user's weight per genre term. An updated rating adds only its delta from the previous rating."""
    output = Output(spark, output_dir)
    key = ["user_id", "term"]
    ratings = output.table("profiled_ratings")
    profiles = output.table(
        "live_profiles", "user_id bigint, term string, weight double"
    )
    recommender = load_recommender(spark, data_dir)
    groups = LookupTable(recommender.movies.select("movie_id", "group_id"), "movie_id")
    terms = personal.group_terms(recommender)
    # If the catalog is too large to broadcast, the join leaves the ratings partitioned by movie.
    build_profiles = (
        personal.profiles if groups.is_small else personal.scattered_profiles
    )

    def update_profiles(batch: DataFrame, label: str) -> None:
        updates = materialize(
            find_rating_updates(
                join_current_ratings_to_movies(batch, groups),
                ratings.read_before(label),
            )
        )
        deltas = updates.withColumn("rating", F.col("rating") - F.col("replaced"))
        increments = build_profiles(terms, deltas).drop("movie_count")
        profiles.merge(
            compute_running_totals(profiles, increments, key, label), key, label
        )
        ratings.merge(
            updates.select(*RATING_KEY, "rating", "rated_at"), RATING_KEY, label
        )

    run_stream(
        stream_table(spark, data_dir, "ratings", files_per_batch),
        update_profiles,
        output,
        "profiles",
        interval,
    )
    return profiles.read()

"""Streaming jobs over catalog rows and the catalog change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators import changes
from reelkin.operators.cleaning import clean
from reelkin.operators.profiling import value_counts
from reelkin.sources.scratch import materialize
from reelkin.sources.store import REMOVED, Output, Table
from reelkin.sources.tables import read_table, stream_table
from reelkin.streaming.runner import compute_running_totals, run_stream

_CLEANED_SCHEMA = (
    "title string, movie_id bigint, genres string, row_no bigint, row_count bigint"
)


def apply_changes(state: Table, change_feed: DataFrame, label: str) -> DataFrame:
    """Merge a batch of changes into the catalog state table and return the applied updates."""
    updates = materialize(
        changes.compute_state_updates(state.read_before(label), change_feed)
    )
    state.merge(updates.drop("old"), ["movie_id"], label)
    return updates


def stream_clean_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the catalog by title, keeping the valid row with the lowest ``row_no`` even if it arrives late."""
    output = Output(spark, output_dir)
    catalog = output.table("streamed_catalog", _CLEANED_SCHEMA)
    deduplicated = (
        clean(
            stream_table(spark, data_dir, "movies", files_per_batch),
            drop_repeated_titles=False,
        )
        .groupBy("title")
        .agg(
            F.min(F.struct("row_no", "movie_id", "genres")).alias("first"),
            F.count("*").alias("row_count"),
        )
        .select("title", "first.movie_id", "first.genres", "first.row_no", "row_count")
    )
    run_stream(
        deduplicated,
        lambda batch, label: catalog.merge(batch, ["title"], label),
        output,
        "catalog",
        interval,
    )
    return catalog.read()


def stream_genre_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain movie counts per genre string. An update decrements the old string's count and increments the new."""
    output = Output(spark, output_dir)
    movies = read_table(spark, data_dir, "movies")
    state = output.table("counted_catalog")
    counts = output.table("live_genre_counts")
    state.read_or_create(lambda: changes.initial_state(movies), ["movie_id"])
    counts.read_or_create(lambda: value_counts(movies, "genres"), ["genres"])

    def update_counts(batch: DataFrame, label: str) -> None:
        updates = apply_changes(state, batch, label)
        deltas = updates.select("genres", F.lit(1).alias("step")).union(
            updates.select("old.genres", F.lit(-1))
        )
        increments = (
            deltas.dropna().groupBy("genres").agg(F.sum("step").alias("movie_count"))
        )
        totals = compute_running_totals(counts, increments, ["genres"], label)
        counts.merge(
            totals.withColumn(REMOVED, F.col("movie_count") == 0), ["genres"], label
        )

    run_stream(
        stream_table(spark, data_dir, "movie_changes", files_per_batch),
        update_counts,
        output,
        "genres",
        interval,
    )
    return counts.read()

"""Catalog cleaning. A catalog has ``movie_id``, ``title``, ``genres`` and ``row_no`` (source file order)."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ordering import first_per_key, number_rows
from reelkin.operators.skew import LookupTable
from reelkin.sources.scratch import materialize

# The genre string of a movie whose genres were never entered.
PLACEHOLDER = "-"


def _is_complete() -> Column:
    return F.col("title").isNotNull() & F.col("genres").isNotNull()


def _has_no_placeholder() -> Column:
    return ~F.col("genres").eqNullSafe(PLACEHOLDER)


def is_usable() -> Column:
    """Return whether a row passes the null and placeholder filters of :func:`clean`."""
    return _is_complete() & _has_no_placeholder()


def clean(
    movies: DataFrame,
    drop_nulls: bool = True,
    drop_placeholders: bool = True,
    drop_repeated_titles: bool = True,
) -> DataFrame:
    """Drop rows with a null title or null or placeholder genres, then deduplicate by title.

    Filtering runs before deduplication, so the first valid row of each title is kept.
    """
    if drop_nulls:
        movies = movies.filter(_is_complete())
    if drop_placeholders:
        movies = movies.filter(_has_no_placeholder())
    if drop_repeated_titles:
        movies = first_per_key(movies, ["title"], ["row_no"])
    return movies


def funnel(movies: DataFrame) -> DataFrame:
    """Count the rows, distinct titles and distinct genre strings remaining after each cleaning stage."""
    stages = ["raw", "no_nulls", "no_placeholder", "unique_titles"]
    last_passed_step = (
        F.when(~_is_complete(), 0).when(~_has_no_placeholder(), 1).otherwise(2)
    )
    stage_rows = movies.select(
        F.explode(F.sequence(F.lit(0), last_passed_step)).alias("step"),
        "title",
        "genres",
    )
    stage_rows = stage_rows.unionByName(
        clean(movies).select(F.lit(3).alias("step"), "title", "genres")
    )
    # A struct is never null, so null counts as one distinct value.
    counts = stage_rows.groupBy("step").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct("title")).alias("distinct_titles"),
        F.count_distinct(F.struct("genres")).alias("distinct_genres"),
    )

    def get_metric(step: int, metric: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("step") == step, F.col(metric))), F.lit(0))

    report = [
        F.struct(
            F.lit(stage).alias("stage"),
            get_metric(step, "row_count").alias("row_count"),
            (
                get_metric(max(step - 1, 0), "row_count")
                - get_metric(step, "row_count")
            ).alias("dropped"),
            get_metric(step, "distinct_titles").alias("distinct_titles"),
            get_metric(step, "distinct_genres").alias("distinct_genres"),
        )
        for step, stage in enumerate(stages)
    ]
    return counts.agg(F.array(*report).alias("report")).select(F.inline("report"))


def find_dropped_duplicates(movies: DataFrame) -> DataFrame:
    """Return the rows dropped by title deduplication, each with the id of the retained movie."""
    valid_movies = clean(movies, drop_repeated_titles=False)
    by_title = valid_movies.groupBy("title").agg(
        F.min(F.struct("row_no", "movie_id", "genres")).alias("kept"),
        F.count("*").alias("copies"),
    )
    duplicate_titles = materialize(by_title.filter(F.col("copies") > 1).drop("copies"))
    return (
        LookupTable(duplicate_titles, "title")
        .join(valid_movies)
        .filter(F.col("row_no") != F.col("kept.row_no"))
        .select(
            "movie_id",
            "title",
            F.col("kept.movie_id").alias("kept_movie_id"),
            (F.col("genres") == F.col("kept.genres")).alias("same_genres"),
        )
    )


def index_titles(movies: DataFrame) -> DataFrame:
    """Return each title's row count and the position and movie id of its first occurrence."""
    numbered = number_rows(movies.select("movie_id", "title", "row_no"), ["row_no"])
    return (
        numbered.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.min("position").alias("position"),
            F.min_by("movie_id", "position").alias("movie_id"),
            F.count("*").alias("row_count"),
        )
    )


def union_with_source(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, adding a ``source`` column with each table's name."""
    tagged = [
        df.select(F.lit(name).alias("source"), "*") for name, df in tables.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def concatenate(catalogs: Mapping[str, DataFrame]) -> DataFrame:
    """Concatenate catalogs in the given order and assign each row a global ``position``."""
    tagged = {
        name: catalog.withColumn("_input", F.lit(i))
        for i, (name, catalog) in enumerate(catalogs.items())
    }
    return number_rows(union_with_source(tagged), ["_input", "row_no"]).drop("_input")


def row_counts(**stages: DataFrame) -> DataFrame:
    """Return ``(stage, row_count)`` for each named DataFrame."""
    counts = {
        stage: df.agg(F.count("*").alias("row_count")) for stage, df in stages.items()
    }
    return union_with_source(counts).withColumnRenamed("source", "stage")

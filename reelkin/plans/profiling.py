"""Jobs for data profiling and exploratory analysis before modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.text import terms
from reelkin.operators import profiling, statistics
from reelkin.operators.cleaning import clean, union_with_source
from reelkin.operators.skew import repartition_if_small
from reelkin.plans.inputs import CATALOGS, report_per_source
from reelkin.sources.store import Output
from reelkin.sources.tables import read_table


def _read_columns(
    spark: SparkSession, data_dir: str, **columns_by_table: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name).select(*columns)
        for name, columns in columns_by_table.items()
    }


def column_report(movies: DataFrame) -> DataFrame:
    """Return the data type and the row, null and distinct counts of ``movie_id``, ``title`` and ``genres``."""
    return profiling.profile(movies.select("movie_id", "title", "genres")).select(
        "column_name",
        "data_type",
        (F.col("present_count") + F.col("missing_count")).alias("row_count"),
        F.col("present_count").alias("non_null_count"),
        F.col("missing_count").alias("null_count"),
        "distinct_count",
    )


def catalog_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a profile of the raw catalog, with its first rows, id statistics and genre frequencies."""
    movies = read_table(spark, data_dir, "movies")
    return Output(spark, output_dir).write(
        "column_profile",
        column_report(movies),
        first_rows=profiling.head(movies),
        id_statistics=statistics.describe(movies.select("movie_id")),
        genre_counts=profiling.value_counts(movies, "genres"),
    )


def head_rows(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of the raw catalog in file order."""
    return profiling.head(read_table(spark, data_dir, "movies"), num_rows).select(
        "row_no", "movie_id", "title", "genres"
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, missing count and distinct count of each column in the ratings and viewer tables."""
    return report_per_source(
        spark,
        profiling.profile,
        _read_columns(spark, data_dir, ratings=["*"], viewer_survey=["*"]),
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of the numeric columns."""
    tables = _read_columns(
        spark,
        data_dir,
        movies=["movie_id"],
        ratings=["*"],
        viewer_survey=["age", "income"],
    )
    return report_per_source(spark, statistics.describe, tables)


def distinct_genres_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw catalog's distinct genre strings in order of first appearance."""
    return profiling.distinct_in_order(read_table(spark, data_dir, "movies"), "genres")


def sorted_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct movie ids across both catalogs, indexed in ascending order."""
    return profiling.sorted_distinct(
        union_with_source(
            {name: read_table(spark, data_dir, name) for name in CATALOGS}
        ),
        "movie_id",
    )


def genre_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per full genre string, ranked by descending frequency."""
    return profiling.ranked_value_counts(
        read_table(spark, data_dir, "movies"), "genres"
    )


def genre_cloud_weights(
    spark: SparkSession, data_dir: str, max_words: int = 200
) -> DataFrame:
    """Return the most frequent genre strings with their relative weights for a word cloud."""
    return profiling.word_cloud_weights(
        read_table(spark, data_dir, "movies"), "genres", max_words
    )


def single_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per individual genre in the cleaned catalog."""
    return profiling.genre_shares(
        clean(read_table(spark, data_dir, "movies").drop("movie_id"))
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of ids, titles and genre strings in a single scan of each table."""
    tables = _read_columns(
        spark,
        data_dir,
        movies=["movie_id", "title", "genres"],
        ratings=["user_id", "movie_id"],
        title_requests=["title"],
    )
    return report_per_source(spark, profiling.estimate_distinct, tables)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of ratings, rating timestamps, ages and incomes in a single scan of each table."""
    tables = _read_columns(
        spark, data_dir, ratings=["rating", "rated_at"], viewer_survey=["age", "income"]
    )
    return report_per_source(spark, statistics.estimate_quartiles, tables)


def approx_frequent_keywords(
    spark: SparkSession, data_dir: str, min_support: float = 0.001
) -> DataFrame:
    """Return the keywords that make up at least ``min_support`` of all occurrences, with estimated counts."""
    movies = repartition_if_small(read_table(spark, data_dir, "festival_movies"))
    return profiling.frequent_values(
        movies.select(F.explode(terms("genres")).alias("term")), "term", min_support
    )

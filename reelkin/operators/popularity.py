"""Rating statistics for catalog movies. Ratings are aggregated per movie before joining to avoid join skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.text import extract_release_year, terms
from reelkin.operators.ordering import number_rows, top_per_group
from reelkin.operators.ratings import current_ratings
from reelkin.sources.scratch import materialize

# Prior weight for the Bayesian average: each movie is treated as having this many extra ratings at the global mean.
PRIOR_VOTES = 10


def _aggregate_ratings(ratings: DataFrame) -> DataFrame:
    return (
        current_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.count("*").alias("votes"), F.sum("rating").alias("stars"))
    )


def rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the count and mean of each movie's current ratings, including unrated and non-catalog movies."""
    catalog_movies = movies.select("movie_id", F.lit(True).alias("in_catalog"), "title")
    return catalog_movies.join(_aggregate_ratings(ratings), "movie_id", "full").select(
        "movie_id",
        F.col("in_catalog").isNotNull().alias("in_catalog"),
        "title",
        F.coalesce("votes", F.lit(0)).alias("rating_count"),
        (F.col("stars") / F.col("votes")).alias("mean_rating"),
    )


def ratings_by_term_and_year(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the movie count, current rating count and mean rating per term and release year."""
    with_year = catalog.select(
        "movie_id", "genres", extract_release_year("title").alias("release_year")
    ).dropna()
    return (
        with_year.join(_aggregate_ratings(ratings), "movie_id", "left")
        .withColumn("term", F.explode(F.array_distinct(terms("genres"))))
        .groupBy("term", "release_year")
        .agg(
            F.count("*").alias("movie_count"),
            F.coalesce(F.sum("votes"), F.lit(0)).alias("rating_count"),
            (F.sum("stars") / F.sum("votes")).alias("mean_rating"),
        )
    )


def with_damped_rating(
    catalog: DataFrame, ratings: DataFrame, prior_votes: int = PRIOR_VOTES
) -> DataFrame:
    """Add ``rating_count`` and ``damped_rating``, a Bayesian average that shrinks small samples to the global mean."""
    totals = materialize(_aggregate_ratings(ratings))
    global_mean = totals.select(F.sum("stars") / F.sum("votes")).scalar()
    with_totals = catalog.join(totals, "movie_id", "left").fillna(0, ["votes", "stars"])
    damped_mean = global_mean + F.try_divide(
        F.col("stars") - F.col("votes") * global_mean, F.col("votes") + prior_votes
    )
    return with_totals.select(
        *catalog.columns,
        F.col("votes").alias("rating_count"),
        damped_mean.alias("damped_rating"),
    )


def reorder_by_damped_rating(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Reassign ``row_no`` by descending damped rating, so that higher-rated movies win score ties."""
    ordered = number_rows(
        with_damped_rating(catalog, ratings), [F.desc("damped_rating"), "row_no"]
    )
    return ordered.withColumn("row_no", F.col("position")).select(*catalog.columns)


def best_rated_per_term(catalog: DataFrame, ratings: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` movies per term by damped rating."""
    by_term = with_damped_rating(catalog, ratings).withColumn(
        "term", F.explode(F.array_distinct(terms("genres")))
    )
    top_k = top_per_group(by_term, ["term"], [F.desc("damped_rating"), "row_no"], k)
    return top_k.select(
        "term",
        F.col("rank").cast("int"),
        "movie_id",
        "title",
        "rating_count",
        "damped_rating",
    )

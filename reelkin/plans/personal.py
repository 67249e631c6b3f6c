"""Rating-based jobs: user profiles, personalized recommendations and rating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import personal, popularity
from reelkin.operators.cleaning import clean
from reelkin.operators.evaluation import with_precision
from reelkin.operators.recommender import LIST_LENGTH, Recommender
from reelkin.plans.inputs import load_recommender
from reelkin.sources.store import Output
from reelkin.sources.tables import read_table


def _load_recommender_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[Recommender, DataFrame]:
    recommender = load_recommender(spark, data_dir)
    return recommender, personal.rated_movies(
        recommender, read_table(spark, data_dir, "ratings")
    )


def user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's genre term weights, summed from their current ratings."""
    recommender, ratings = _load_recommender_and_ratings(spark, data_dir)
    return Output(spark, output_dir).write(
        "profiles", personal.profiles(personal.group_terms(recommender), ratings)
    )


def recommend_for_user(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Write the top ``k`` unrated movies for each user, ranked by similarity to their profile."""
    recommendations = personal.recommend_by_profile(
        *_load_recommender_and_ratings(spark, data_dir), k
    )
    return Output(spark, output_dir).write("personal_recommendations", recommendations)


def recommend_from_last_liked(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return, for each user, the unrated movies most similar to the last one they rated four stars or higher."""
    return personal.recommend_by_last_liked(
        *_load_recommender_and_ratings(spark, data_dir), k
    )


def holdout_precision(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Evaluate personalized recommendations against the movies each user liked in their latest 20% of ratings."""
    return personal.holdout_hits(*_load_recommender_and_ratings(spark, data_dir), k)


def judge_lists_by_ratings(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute each movie's recommendation precision from the ratings of users who rated it four stars or higher."""
    return with_precision(
        personal.count_fan_feedback(*_load_recommender_and_ratings(spark, data_dir), k)
    )


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating of every movie in the raw catalog or the ratings table."""
    return popularity.rating_summary(
        read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings")
    )


def genre_rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie counts and ratings by genre term and release year."""
    catalog = clean(read_table(spark, data_dir, "movies"))
    return popularity.ratings_by_term_and_year(
        catalog, read_table(spark, data_dir, "ratings")
    )


def top_rated_by_genre(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top-rated movies per genre term, as a cold-start fallback for users without a profile."""
    catalog = clean(read_table(spark, data_dir, "movies"))
    return popularity.best_rated_per_term(
        catalog, read_table(spark, data_dir, "ratings"), k
    )


def recommend_all_best_rated(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each movie's nearest neighbours, breaking the frequent score ties by rating instead of file order."""
    catalog = clean(read_table(spark, data_dir, "movies"))
    recommender = Recommender(
        popularity.reorder_by_damped_rating(
            catalog, read_table(spark, data_dir, "ratings")
        )
    )
    return recommender.recommend_all(k, exclude="self")

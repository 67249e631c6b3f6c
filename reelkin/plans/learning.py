"""Jobs that train a model, write it with its holdout metrics, and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.text import terms
from reelkin.models import clusters, collaborative, purchase, tastes, title_genres
from reelkin.models.regression import compute_rmse
from reelkin.operators.cleaning import clean
from reelkin.operators.ratings import catalog_ratings, hold_out_latest
from reelkin.operators.skew import LookupTable, repartition_if_small
from reelkin.plans.inputs import load_recommender
from reelkin.sources.scratch import materialize
from reelkin.sources.store import Output
from reelkin.sources.tables import read_table

# When there is no timestamp to split on, labelled rows whose id is a multiple of this form the test set.
TEST_EVERY = 5


def genre_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shelves: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Group movies into ``shelves`` clusters by genre similarity, and write each cluster's centroid and size."""
    recommender = load_recommender(spark, data_dir)
    assignments = clusters.assign_clusters(recommender.groups, shelves, seed)
    centroids = Output(spark, output_dir).write(
        "cluster_means", clusters.compute_centroids(assignments)
    )
    clustered = LookupTable(
        clusters.centroid_distances(assignments, centroids), "signature"
    ).join(recommender.catalog)
    return clustered.select("movie_id", "cluster_no", "distance")


def learn_user_tastes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each user's genre preferences, holding out and predicting their latest 20% of ratings."""
    output = Output(spark, output_dir)
    recommender = load_recommender(spark, data_dir)
    ratings = catalog_ratings(
        read_table(spark, data_dir, "ratings"),
        recommender.movies.select("movie_id", "group_id"),
    )
    train_df, test_df = hold_out_latest(ratings)
    model = output.write("tastes", tastes.fit(recommender.groups, train_df))
    predictions = tastes.predict(model, recommender.groups, test_df)
    predictions = output.write(
        "taste_predictions",
        predictions.select("user_id", "movie_id", "rating", "predicted"),
    )
    output.write("taste_error", compute_rmse(predictions, train_df))
    return predictions


def learn_collaborative_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = 6,
    iterations: int = 5,
) -> DataFrame:
    """Predict each user's latest 20% of ratings with collaborative filtering, as a baseline for the genre model."""
    output = Output(spark, output_dir)
    catalog = clean(read_table(spark, data_dir, "movies"))
    ratings = catalog_ratings(
        read_table(spark, data_dir, "ratings"), catalog.select("movie_id")
    )
    train_df, test_df = hold_out_latest(ratings)
    model = collaborative.fit(train_df, rank, iterations)
    predictions = output.write(
        "collaborative_predictions",
        collaborative.predict(model, test_df).select(
            "user_id", "movie_id", "rating", "predicted"
        ),
        user_factors=model.users.withColumn("mean_rating", F.lit(model.mean)),
        movie_factors=model.movies,
    )
    output.write("collaborative_error", compute_rmse(predictions, train_df))
    return predictions


def predict_missing_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a genre term from the title, for movies without genres and for a held-out test set."""
    output = Output(spark, output_dir)
    movies = repartition_if_small(
        read_table(spark, data_dir, "movies").drop("row_no")
    ).dropna(subset="title")
    is_labelled = title_genres.is_labelled()
    movies = movies.withColumn(
        "held_out", is_labelled & (F.col("movie_id") % TEST_EVERY == 0)
    )
    is_train = is_labelled & ~F.col("held_out")
    model = output.write("title_rules", title_genres.fit(movies.filter(is_train)))
    predictions = materialize(title_genres.predict(model, movies.filter(~is_train)))
    is_correct = F.array_contains(terms("genres"), F.col("predicted_term")).cast("int")
    return output.write(
        "genre_predictions",
        predictions.select("movie_id", "held_out", "predicted_term"),
        genre_accuracy=predictions.filter("held_out").agg(
            F.count("*").alias("movies"), F.avg(is_correct).alias("accuracy")
        ),
    )


def predict_purchase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on labelled viewers and predict every viewer's purchase probability."""
    output = Output(spark, output_dir)
    dataset_split = (
        F.when(purchase.purchase_label().isNull(), "unlabelled")
        .when(F.col("respondent_id") % TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    viewers = repartition_if_small(
        read_table(spark, data_dir, "viewer_survey")
    ).withColumn("role", dataset_split)
    model = output.write(
        "purchase_weights", purchase.fit(viewers.filter(F.col("role") == "train"))
    )
    predictions = purchase.predict(model, viewers)
    return output.write(
        "purchase_probabilities",
        predictions.select("respondent_id", "role", "probability"),
        purchase_quality=purchase.evaluate_predictions(
            predictions.filter(F.col("role") == "test")
        ),
    )

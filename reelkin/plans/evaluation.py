"""Jobs that evaluate recommendation quality, diversity and usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators import evaluation
from reelkin.operators.recommender import LIST_LENGTH
from reelkin.plans.inputs import load_recommender
from reelkin.sources.store import Output
from reelkin.sources.tables import read_table


def recommendation_histogram(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Count each movie's recommendations by genre string, for plotting as a bar chart."""
    return evaluation.genre_histograms(load_recommender(spark, data_dir), k)


def explain_recommendations(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Explain each recommendation by listing the genre terms it shares with the query movie."""
    return evaluation.shared_terms(load_recommender(spark, data_dir), k)


def precision_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and its percentage label from manually counted true and false positives."""
    metrics = evaluation.with_precision(
        read_table(spark, data_dir, "relevance_tallies"), label=True
    )
    return metrics.select("tally_id", "title", "precision", "label")


def precision_at_k(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Write per-movie and mean precision@k, both for overlapping genres and for identical genres (strict)."""
    metrics = evaluation.precision_per_movie(load_recommender(spark, data_dir), k)
    means = metrics.agg(
        F.avg("precision").alias("precision"),
        F.avg("strict_precision").alias("strict_precision"),
    )
    return Output(spark, output_dir).write("precision", metrics, mean_precision=means)


def precision_by_cutoff(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute catalog-wide precision at each cutoff under three relevance criteria."""
    return evaluation.precision_per_cutoff(load_recommender(spark, data_dir), k)


def self_recommendation_audit(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Find the movies for which dropping the top result removes another movie instead of the self-match."""
    return evaluation.find_displaced_queries(load_recommender(spark, data_dir), k)


def compare_weightings(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Measure the overlap between each movie's recommendations under raw count and TF-IDF weighting."""
    return evaluation.compare_tfidf_to_counts(load_recommender(spark, data_dir), k)


def recommendation_exposure(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Count how often each movie is recommended and served, to identify movies with no exposure."""
    return evaluation.exposure_per_movie(
        load_recommender(spark, data_dir),
        read_table(spark, data_dir, "title_requests"),
        k,
    )


def request_follow_through(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Report, by rank, how often a user's next requested movie was recommended for their previous one."""
    return evaluation.next_pick_hits_by_rank(
        load_recommender(spark, data_dir),
        read_table(spark, data_dir, "title_requests"),
        k,
    )

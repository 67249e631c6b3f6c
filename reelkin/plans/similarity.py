"""Jobs that write, sample and summarise movie similarity scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.functions.vectors import score_sort_order
from reelkin.operators import similarity
from reelkin.operators.cleaning import clean
from reelkin.operators.ordering import number_rows
from reelkin.plans.inputs import EXAMPLE_TITLE, load_catalog, load_recommender
from reelkin.sources.store import Output
from reelkin.sources.tables import read_table


def genre_similarity_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the score of every pair of genre signatures that share a term, plus each movie's signature.

    Joining the two tables gives the score of any pair of movies; a missing pair scores 0.
    """
    recommender = load_recommender(spark, data_dir)
    return Output(spark, output_dir).write(
        "similarity_matrix",
        similarity.signature_matrix(recommender),
        movie_signatures=recommender.catalog,
    )


def similarity_row(
    spark: SparkSession, data_dir: str, title: str = EXAMPLE_TITLE
) -> DataFrame:
    """Score every movie in the catalog against one title and rank by descending score."""
    recommender = load_recommender(spark, data_dir)
    scored = recommender.scores(recommender.find(title)).drop(
        "genres", "signature", "query_norm2"
    )
    return number_rows(scored, [score_sort_order(), "row_no"], start=1).select(
        "movie_id", "title", "score", "position"
    )


def sample_similarity(
    spark: SparkSession, data_dir: str, rows: int = 10, columns: int = 10, seed: int = 0
) -> DataFrame:
    """Sample a random submatrix of similarity scores for spot checks, labelled by title and genre string."""
    return similarity.sample_scores(load_catalog(spark, data_dir), rows, columns, seed)


def similarity_histogram(
    spark: SparkSession, data_dir: str, bands: int = 10
) -> DataFrame:
    """Compute a histogram of the scores of all movie pairs, to help choose thresholds."""
    return similarity.score_histogram(load_recommender(spark, data_dir), bands)


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and scores for pairs of genre terms."""
    return similarity.compute_cooccurrence(
        clean(read_table(spark, data_dir, "movies").drop("movie_id"))
    )


def similar_title_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return all festival movie pairs with keyword similarity of at least ``threshold``, with both titles."""
    return similarity.find_similar_movie_pairs(
        load_recommender(spark, data_dir, "festival_movies"), threshold
    )


def similarity_families(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Group festival movies into families (e.g. series), the connected components of the similarity graph."""
    return similarity.find_movie_families(
        load_recommender(spark, data_dir, "festival_movies"), threshold
    )


def browsing_share(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each movie's PageRank: the share of users who end up there by repeatedly following recommendations."""
    return similarity.compute_pagerank(
        load_recommender(spark, data_dir), steps, damping
    )

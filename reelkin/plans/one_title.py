"""Recommendation jobs for a single title or document. Each computes at most one row of the similarity matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.text import terms
from reelkin.functions.vectors import score_sort_order, score
from reelkin.operators import evaluation, features, profiling
from reelkin.operators.cleaning import clean, row_counts
from reelkin.operators.ordering import top_rows
from reelkin.operators.recommender import LIST_LENGTH, Recommender, drop_first_position
from reelkin.operators.skew import repartition_if_small
from reelkin.plans.inputs import EXAMPLE_TITLE, load_recommender
from reelkin.plans.profiling import column_report
from reelkin.search.text_vectors import score_texts
from reelkin.sources.scratch import materialize
from reelkin.sources.store import Output
from reelkin.sources.tables import read_table


def recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    title: str | None = None,
    k: int = LIST_LENGTH,
    exclude: str = "first",
    weighting: str = "counts",
) -> DataFrame:
    """Return the movies in the cleaned catalog most similar to ``title`` (default: the catalog's first title).

    Writes the recommendations along with their genre counts, their precision and the catalog size.
    To query more titles without reloading the catalog, reuse a ``Recommender``.
    """
    recommender = load_recommender(spark, data_dir, weighting=weighting)
    recommendations = materialize(recommender.recommend(title, k, exclude))
    return Output(spark, output_dir).write(
        "recommendations",
        recommendations,
        list_genres=profiling.value_counts(recommendations, "genres", "entries"),
        list_precision=evaluation.with_precision(
            recommendations.agg(*evaluation.tp_fp_aggregates()), label=True
        ),
        catalog_size=recommender.catalog.agg(
            F.count("title").alias("distinct_titles"),
            F.count_distinct("genres").alias("distinct_genres"),
        ),
    )


def batch_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    title: str = EXAMPLE_TITLE,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Run the full analysis for one title and return the genre counts and precision of its recommendations.

    Also writes the raw catalog profile, the row counts before and after cleaning (which keeps nulls),
    the vocabulary, the matrix shape and the recommendations.
    """
    movies = read_table(spark, data_dir, "movies")
    recommender = Recommender(clean(movies, drop_nulls=False))
    recommendations = materialize(recommender.recommend(title, k))
    return Output(spark, output_dir).write(
        "list_report",
        evaluation.list_report(recommendations),
        recommendations=recommendations,
        column_profile=column_report(movies),
        row_counts=row_counts(raw=movies, prepared=recommender.catalog),
        vocabulary=features.vocabulary(recommender.catalog),
        matrix_shape=features.matrix_shape(recommender.catalog),
    )


def recommend_titles_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    title: str = EXAMPLE_TITLE,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Write the titles in the raw catalog most similar to ``title``, along with a summary of that catalog."""
    movies = read_table(spark, data_dir, "movies")
    return Output(spark, output_dir).write(
        "ranked_titles",
        Recommender(movies).recommend(title, k).select("rank", "title"),
        row_counts=row_counts(raw=movies),
        first_rows=profiling.head(movies),
        genre_counts=profiling.value_counts(movies, "genres"),
        vocabulary=features.vocabulary(movies),
        matrix_shape=features.matrix_shape(movies),
    )


def recommend_text(
    spark: SparkSession, data_dir: str, doc_id: int | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the documents most similar to ``doc_id`` (default: the lowest id) by term counts."""
    documents = read_table(spark, data_dir, "documents")
    if doc_id is None:
        doc_id = documents.agg(F.min("doc_id")).first()[0]
    query_row = (
        documents.filter(F.col("doc_id") == doc_id).select(terms("text")).first()
    )
    if query_row is None:
        documents = documents.limit(0)
    scored = score_texts(
        repartition_if_small(documents), query_row[0] if query_row else []
    ).withColumn("score", score())
    return drop_first_position(
        top_rows(scored, [score_sort_order(), "doc_id"], k + 1, "position")
    ).select("rank", "doc_id", "score")

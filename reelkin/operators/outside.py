"""Recommendations from inputs outside the catalog: caller-supplied scores or new (cold-start) movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.text import terms
from reelkin.functions.vectors import count_vector, squared_norm
from reelkin.operators.ordering import top_per_group
from reelkin.operators.recommender import LIST_LENGTH, Recommender, drop_first_position
from reelkin.operators.skew import LookupTable
from reelkin.sources.scratch import materialize


def rank_external_scores(
    scores: DataFrame, catalog: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Build recommendations from ``(query_id, movie_id, score)`` rows for movies in a materialized catalog.

    Duplicate pairs keep their highest score, and the top entry of each list is dropped.
    """
    max_scores = (
        scores.dropna(subset="score")
        .groupBy("query_id", "movie_id")
        .agg(F.max("score").alias("score"))
    )
    matched = LookupTable(
        catalog.select(F.col("movie_id").alias("query_id")), "query_id"
    ).join(max_scores, "left_semi")
    candidates = LookupTable(catalog.select("movie_id", "row_no"), "movie_id").join(
        matched
    )
    ranked = drop_first_position(
        top_per_group(
            candidates, ["query_id"], [F.desc("score"), "row_no"], k + 1, "position"
        )
    )
    enriched = LookupTable(
        catalog.select("movie_id", "title", "genres"), "movie_id"
    ).join(ranked)
    return enriched.select("query_id", "rank", "movie_id", "title", "genres", "score")


def recommend_for_new_movies(
    recommender: Recommender, new_movies: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` catalog movies most similar to each new movie, ignoring out-of-vocabulary terms."""
    known_terms = materialize(
        recommender.groups.select(F.explode("vector.term").alias("term")).distinct()
    )
    term_counts = new_movies.select(
        F.col("movie_id").alias("query_id"), F.inline(count_vector(terms("genres")))
    )
    vectors = materialize(
        LookupTable(known_terms, "term")
        .join(term_counts, "left_semi")
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("vector"))
    )
    distinct_vectors = materialize(
        vectors.groupBy("vector").agg(F.min("query_id").alias("group_id"))
    )
    queries = distinct_vectors.select(
        F.col("group_id").alias("query_id"),
        "vector",
        squared_norm("vector").alias("norm2"),
        F.lit(k).cast("bigint").alias("depth"),
    )
    ranked = recommender.orderings(k, queries=queries)
    ranked = ranked.select(
        "query_id", F.col("position").cast("int").alias("rank"), "movie_id", "score"
    )
    query_groups = LookupTable(distinct_vectors, "vector").join(vectors).drop("vector")
    return recommender.for_each(query_groups, ranked).drop("group_id")

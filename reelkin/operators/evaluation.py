"""Recommendation metrics. Those that depend only on a list are computed once per group of identical vectors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.metrics import precision, format_precision
from reelkin.functions.text import signature_terms
from reelkin.functions.vectors import cosine_meets_threshold
from reelkin.operators.ordering import with_lag
from reelkin.operators.recommender import LIST_LENGTH, Recommender
from reelkin.operators.requests import deduplicate_requests
from reelkin.operators.skew import LookupTable
from reelkin.session import run_concurrently
from reelkin.sources.scratch import materialize

HIGH_SIMILARITY_THRESHOLD = 0.8


def relevance_rules() -> dict[str, Column]:
    """Return three relevance predicates for a group's recommendations, from loosest to strictest."""
    dot = F.col("dot")
    return {
        "shared_term": dot > 0,
        "close": cosine_meets_threshold(
            dot, F.col("query_norm2"), F.col("norm2"), HIGH_SIMILARITY_THRESHOLD
        ),
        "same_terms": (dot > 0) & (F.col("group_id") == F.col("query_id")),
    }


def tp_fp_aggregates() -> list[Column]:
    """Return aggregates counting true positives (``tp``, score > 0) and false positives (``fp``, score <= 0)."""
    return [
        F.count_if(F.col("score") > 0).alias("tp"),
        F.count_if(F.col("score") <= 0).alias("fp"),
    ]


def with_precision(counts: DataFrame, label: bool = False) -> DataFrame:
    """Add ``precision``, and optionally a formatted ``label``, to rows with ``tp`` and ``fp``."""
    tp, fp = F.col("tp"), F.col("fp")
    metrics = counts.withColumn("precision", precision(tp, fp))
    return metrics.withColumn("label", format_precision(tp, fp)) if label else metrics


def list_report(recommendations: DataFrame) -> DataFrame:
    """Count one list's ``entries`` per genre string, with the list's overall precision on every row."""
    by_genres = recommendations.groupBy("genres").agg(
        F.count("*").alias("entries"), *tp_fp_aggregates()
    )
    counts = F.collect_list(F.struct("genres", "entries")).alias("counts")
    report = by_genres.agg(counts, F.sum("tp").alias("tp"), F.sum("fp").alias("fp"))
    return with_precision(
        report.select(F.inline("counts"), "tp", "fp").dropna(subset="genres"),
        label=True,
    )


def genre_histograms(recommender: Recommender, k: int = LIST_LENGTH) -> DataFrame:
    """Count each movie's recommendations by genre string."""
    counts = (
        recommender.group_lists(k, ["genres"])
        .groupBy("query_id", "genres")
        .agg(F.count("*").alias("entries"))
    )
    return recommender.for_each_movie(counts)


def shared_terms(recommender: Recommender, k: int = LIST_LENGTH) -> DataFrame:
    """Return each recommendation with the terms it shares with the query movie, in code point order."""
    query_terms = recommender.groups.select(
        F.col("group_id").alias("query_id"), F.col("vector.term").alias("own")
    )
    entries = recommender.group_lists(k, ["movie_id", "signature"]).join(
        query_terms, "query_id"
    )
    shared = F.array_intersect("own", signature_terms("signature")).alias(
        "shared_terms"
    )
    return recommender.for_each_movie(
        entries.select("query_id", "rank", "movie_id", shared)
    )


def precision_per_movie(recommender: Recommender, k: int = LIST_LENGTH) -> DataFrame:
    """Compute precision (any shared term) and strict precision (identical terms) for each query movie."""
    strict = F.count_if(relevance_rules()["same_terms"]) / F.count("*")
    counts = (
        recommender.group_lists(k, [])
        .groupBy("query_id")
        .agg(*tp_fp_aggregates(), strict.alias("strict_precision"))
    )
    metrics = recommender.for_each_movie(with_precision(counts))
    return metrics.select("query_id", "tp", "fp", "precision", "strict_precision")


def _ranks(df: DataFrame, k: int) -> DataFrame:
    return df.sparkSession.range(1, k + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("rank")
    )


def precision_per_cutoff(recommender: Recommender, k: int = LIST_LENGTH) -> DataFrame:
    """Compute micro-averaged precision over all lists, for each relevance rule and each cutoff up to ``k``."""
    rules = relevance_rules()
    flags = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), predicate.alias("met"))
            for rule, predicate in rules.items()
        ]
    )
    group_sizes = recommender.groups.select(F.col("group_id").alias("query_id"), "size")
    judgments = (
        recommender.group_lists(k, [])
        .join(group_sizes, "query_id")
        .select("rank", "size", F.inline(flags))
    )
    zero_counts = _ranks(judgments, k).select(
        "rank", F.lit(0), F.explode(F.lit(list(rules))), F.lit(True)
    )
    counts = (
        judgments.union(zero_counts)
        .groupBy("rule", "rank", "met")
        .agg(F.sum("size").alias("entries"))
        .withColumn("cutoff", F.explode(F.sequence("rank", F.lit(k))))
        .groupBy("rule", "cutoff")
        .agg(
            F.sum(F.when(F.col("met"), F.col("entries")).otherwise(0)).alias("tp"),
            F.sum(F.when(~F.col("met"), F.col("entries")).otherwise(0)).alias("fp"),
        )
    )
    return with_precision(counts)


def find_displaced_queries(recommender: Recommender, k: int = LIST_LENGTH) -> DataFrame:
    """Return query movies that are not their own top match, with the top match and their own rank."""
    rankings = materialize(
        recommender.orderings(k + 1).select(
            "query_id", "position", "group_id", "movie_id"
        )
    )
    top_matches = rankings.filter(F.col("position") == 1).select(
        "query_id", F.col("movie_id").alias("dropped_movie_id")
    )
    self_ranks = rankings.filter(F.col("group_id") == F.col("query_id")).select(
        F.col("movie_id").alias("query_id"),
        (F.col("position") - 1).cast("int").alias("self_rank"),
    )
    displaced = recommender.for_each_movie(top_matches).filter(
        F.col("query_id") != F.col("dropped_movie_id")
    )
    return displaced.join(self_ranks, "query_id", "left")


def compare_tfidf_to_counts(
    recommender: Recommender, k: int = LIST_LENGTH
) -> DataFrame:
    """Count the shared and same-rank entries between each movie's term count and TF-IDF recommendations."""

    def get_positions(variant: Recommender, output_col: str) -> DataFrame:
        return variant.orderings(k + 1, []).select(
            "query_id", "row_no", F.col("position").alias(output_col)
        )

    count_positions, tfidf_positions = run_concurrently(
        recommender.catalog.sparkSession,
        partial(get_positions, recommender, "plain"),
        partial(get_positions, recommender.weighted_by_rarity(), "weighted"),
    )
    in_both = (F.col("plain") > 1) & (F.col("weighted") > 1)
    overlap = (
        count_positions.join(tfidf_positions, ["query_id", "row_no"], "left")
        .groupBy("query_id")
        .agg(
            F.count_if(in_both).alias("shared_entries"),
            F.count_if(in_both & (F.col("plain") == F.col("weighted"))).alias(
                "same_rank_entries"
            ),
        )
    )
    return recommender.for_each_movie(overlap)


def exposure_per_movie(
    recommender: Recommender, requests: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each movie's best rank and the number of lists and requests in which it was recommended."""
    request_counts = requests.groupBy("title").agg(
        F.count_distinct("request_id").alias("requests")
    )
    group_counts = (
        recommender.movies.join(request_counts, "title", "left")
        .groupBy(F.col("group_id").alias("query_id"))
        .agg(F.count("*").alias("lists"), F.sum("requests").alias("requests"))
    )
    exposure = (
        recommender.group_lists(k)
        .join(group_counts, "query_id")
        .groupBy("movie_id")
        .agg(
            F.sum("lists").alias("list_count"),
            F.min("rank").alias("best_rank"),
            F.sum("requests").alias("served_count"),
        )
    )
    all_movies = recommender.catalog.select("movie_id").join(
        exposure, "movie_id", "left"
    )
    return all_movies.fillna(0, ["list_count", "served_count"])


def next_pick_hits_by_rank(
    recommender: Recommender, requests: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Count how often a user's next requested movie was recommended at each rank for their previous one."""
    movies = LookupTable(
        recommender.movies.select("title", "group_id", "movie_id"), "title"
    )
    events = deduplicate_requests(
        requests.dropna(subset=["user_id", "title"]), "user_id", "title", "requested_at"
    )
    events = materialize(movies.join(events).drop("title"))
    transitions = with_lag(
        events, ["user_id"], ["requested_at", "request_id"], "group_id", "query_id"
    )
    transitions = (
        transitions.dropna(subset="query_id")
        .groupBy("query_id", "movie_id")
        .agg(F.count("*").alias("moves"))
    )
    by_rank = materialize(
        transitions.join(recommender.group_lists(k), ["query_id", "movie_id"], "left")
        .groupBy("rank")
        .agg(F.sum("moves").alias("followed"))
    )
    hits = _ranks(by_rank, k).join(by_rank, "rank", "left").fillna(0, ["followed"])
    return hits.withColumn(
        "share", F.col("followed") / by_rank.select(F.sum("followed")).scalar()
    )

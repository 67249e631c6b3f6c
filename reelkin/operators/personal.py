"""Personalised recommendations based on the genres of the movies that each user has rated.

``rated`` is always a materialised table of current ratings that includes each movie's ``group_id`` and ``row_no``,
as returned by :func:`rated_movies`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ordering import get_window_group_limit, top_per_group
from reelkin.operators.ratings import (
    LIKE_THRESHOLD,
    RATING_KEY,
    catalog_ratings,
    hold_out_latest,
)
from reelkin.operators.recommender import LIST_LENGTH, Recommender
from reelkin.operators.skew import LookupTable, split_and_repartition
from reelkin.search import neighbours
from reelkin.session import task_count_for_rows
from reelkin.sources.scratch import materialize, materialize_with

# Sentinel term added to every movie to count a user's ratings. Real terms are never empty, so it cannot collide.
_ANY_MOVIE = ""
# A group's leading movies are its first _LEADING_LISTS * k movies by row_no.
_LEADING_LISTS = 3


def rated_movies(recommender: Recommender, ratings: DataFrame) -> DataFrame:
    """Return the current ratings of catalog movies, with each movie's ``group_id`` and ``row_no``."""
    return catalog_ratings(
        ratings, recommender.movies.select("movie_id", "group_id", "row_no")
    )


def group_terms(recommender: Recommender) -> LookupTable:
    """Build a lookup table of ``term`` and ``weight``, keyed by ``group_id``."""
    return recommender.group_lookup("group_id", F.inline("vector"))


def profiles(terms: LookupTable, rated: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate by user and term: the sum of rating times term weight, the movie count, and any extra ``measures``."""
    return (
        terms.join(rated)
        .groupBy("user_id", "term")
        .agg(
            F.sum(F.col("rating") * F.col("weight")).alias("weight"),
            F.count("*").alias("movie_count"),
            *measures,
        )
    )


def scattered_profiles(terms: LookupTable, rated: DataFrame) -> DataFrame:
    """Compute :func:`profiles` for stored ratings that are not partitioned by user.

    Partial aggregation barely reduces such input, so it is cheaper to shuffle one row per rating before the join
    than one row per rating and term after it.
    """
    if not terms.is_small:
        return profiles(terms, rated)
    regular, hot = split_and_repartition(
        rated.select("user_id", "group_id", "rating"), ["user_id"]
    )
    return (
        profiles(terms, regular)
        if hot is None
        else profiles(terms, regular).union(profiles(terms, hot))
    )


def _materialize_with_max_depth(queries: DataFrame, k: int, *measures: Column) -> tuple:
    return materialize_with(queries, F.greatest(F.max("depth"), F.lit(k)), *measures)


def recommend_by_profile(
    recommender: Recommender, rated: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` unrated movies by cosine similarity to their profile.

    For a user with r ratings, these are within the top ``k + r`` movies. For most users, only their few ratings
    of each group's *leading* movies count towards r: as long as ``k`` of those are unrated, no later member of
    the group can be recommended or displace another candidate.

    Each user's candidates are filtered and ranked in one task, except for *heavy* raters, whose candidates are
    distributed across tasks.
    """
    leading_limit = _LEADING_LISTS * k
    leading = top_per_group(
        recommender.movies.select("group_id", "row_no"),
        ["group_id"],
        ["row_no"],
        leading_limit,
    )
    cutoffs = LookupTable(
        leading.groupBy("group_id").agg(F.max("row_no").alias("last_leading")),
        "group_id",
    )
    is_leading = F.col("row_no") <= F.col("last_leading")

    weight = F.col("weight")
    is_term = F.col("term") != _ANY_MOVIE
    with_sentinel = F.array_append(
        "vector", F.struct(F.lit(_ANY_MOVIE).alias("term"), F.lit(0.0).alias("weight"))
    )
    terms = LookupTable(
        cutoffs.join(recommender.groups).select(
            "group_id", "last_leading", F.inline(with_sentinel)
        ),
        "group_id",
    )
    by_user = profiles(terms, rated, F.count_if(is_leading).alias("led")).groupBy(
        F.col("user_id").alias("query_id")
    )
    queries = by_user.agg(
        (
            F.when(F.max("led") + k <= leading_limit, F.max("led")).otherwise(
                F.max("movie_count")
            )
            + k
        ).alias("depth"),
        F.collect_list(F.when(is_term, F.struct("term", "weight"))).alias("vector"),
        F.sum(weight * weight).alias("norm2"),
    )
    spark, depth = rated.sparkSession, F.col("depth")
    heavy_threshold = max(leading_limit, get_window_group_limit(spark))
    is_heavy = depth > heavy_threshold
    depth_sums = [
        F.sum(F.when(condition, depth)) for condition in (~is_heavy, is_heavy)
    ]
    queries, max_depth, regular_rows, heavy_rows = _materialize_with_max_depth(
        queries, k, *depth_sums
    )
    candidates = recommender.candidates(max_depth, queries=queries)

    seen = rated.withColumnRenamed("user_id", "query_id")
    deep_queries = LookupTable(
        queries.filter(depth > leading_limit).select("query_id", "depth"), "query_id"
    )
    regular_seen = deep_queries.join(
        cutoffs.join(seen).select("query_id", "movie_id", is_leading.alias("leads")),
        "left",
    )
    regular_seen = regular_seen.filter(
        F.when(depth.isNull(), F.col("leads")).otherwise(~is_heavy)
    )
    unrated = _exclude_seen_candidates(
        candidates.filter(~is_heavy),
        regular_seen,
        task_count_for_rows(spark, regular_rows or 0),
    )
    if max_depth > heavy_threshold:
        heavy_queries = LookupTable(
            deep_queries.rows.filter(is_heavy).select("query_id"),
            "query_id",
            part_of=deep_queries,
        )
        heavy_seen = heavy_queries.join(
            seen.select("query_id", "movie_id"), "left_semi"
        )
        heavy_seen = heavy_seen.repartition(
            task_count_for_rows(spark, heavy_rows), "query_id", "movie_id"
        )
        heavy_unrated = candidates.filter(is_heavy).join(
            heavy_seen, ["query_id", "movie_id"], "left_anti"
        )
        return _rank_per_user(unrated, k, recommender.decimals).union(
            _rank_per_user(heavy_unrated, k, recommender.decimals)
        )
    return _rank_per_user(unrated, k, recommender.decimals)


def _exclude_seen_candidates(
    candidates: DataFrame, seen: DataFrame, num_partitions: int
) -> DataFrame:
    """Filter out candidates that the user has already seen. The result is partitioned by user for ranking.

    A sort-merge join would add a sort on top of the one needed for ranking. The hash join's build side holds fewer
    ids per user than their ``depth``, so it stays small as long as ``num_partitions`` scales with the total depth.
    """
    seen_ids = (
        seen.repartition(num_partitions, "query_id")
        .groupBy("query_id")
        .agg(F.collect_list("movie_id").alias("seen"))
    )
    joined = candidates.repartition(num_partitions, "query_id").join(
        seen_ids.hint("shuffle_hash"), "query_id", "left"
    )
    return joined.filter(
        F.col("seen").isNull() | ~F.array_contains("seen", F.col("movie_id"))
    ).drop("seen")


def _rank_per_user(unrated: DataFrame, k: int, decimals: int | None) -> DataFrame:
    return neighbours.rank(unrated, k, decimals).select(
        F.col("query_id").alias("user_id"),
        F.col("position").cast("int").alias("rank"),
        "movie_id",
        "score",
    )


def recommend_by_last_liked(
    recommender: Recommender, rated: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` unrated movies by similarity to their most recently liked movie.

    Users whose last liked movies are in the same group share one ranking, computed to the maximum depth they need.
    """
    like_struct = F.struct(
        "rated_at", F.bitwise_not("row_no").alias("earliness"), "movie_id", "group_id"
    )
    users = materialize(
        rated.groupBy("user_id")
        .agg(
            (F.count("*") + k).alias("depth"),
            F.max(F.when(F.col("rating") >= LIKE_THRESHOLD, like_struct)).alias("like"),
        )
        .filter(F.col("like").isNotNull())
        .select(
            "user_id",
            "depth",
            F.col("like.movie_id").alias("liked_movie_id"),
            F.col("like.group_id").alias("query_id"),
        )
    )
    vectors = recommender.groups.select(
        F.col("group_id").alias("query_id"), "vector", "norm2"
    )
    queries = (
        users.groupBy("query_id")
        .agg(F.max("depth").alias("depth"))
        .join(vectors, "query_id")
    )
    queries, max_depth = _materialize_with_max_depth(queries, k)
    rankings = recommender.orderings(max_depth, queries=queries).filter(
        F.col("position") <= F.col("depth")
    )
    rankings = rankings.select(
        "query_id", F.col("position").cast("bigint"), "movie_id", "score"
    )
    user_positions = neighbours.explode_sequence(users, "depth", max_depth, "position")
    candidates = LookupTable(rankings, "query_id", "position").join(user_positions)
    top_k = top_per_group(
        candidates.join(rated, RATING_KEY, "left_anti"), ["user_id"], ["position"], k
    )
    return top_k.select(
        "user_id", F.col("rank").cast("int"), "liked_movie_id", "movie_id", "score"
    )


def holdout_hits(
    recommender: Recommender, rated: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend from each user's earlier ratings, and compute hits, precision and recall on their held-out likes."""
    training, held_out = hold_out_latest(
        rated.select(*RATING_KEY, "rating", "rated_at", "group_id", "row_no")
    )
    liked = held_out.filter(F.col("rating") >= LIKE_THRESHOLD).select(
        *RATING_KEY, F.lit(True).alias("liked")
    )
    eval_user_history = LookupTable(liked.select("user_id").distinct(), "user_id").join(
        training, "left_semi"
    )
    recommendations = recommend_by_profile(
        recommender, materialize(eval_user_history), k
    )
    hits = F.count_if(F.col("liked") & F.col("rank").isNotNull())
    return (
        recommendations.join(liked, RATING_KEY, "full")
        .groupBy("user_id")
        .agg(
            F.count("liked").alias("liked"),
            hits.alias("hits"),
            F.try_divide(hits, F.count("rank")).alias("precision"),
            F.try_divide(hits, F.count("liked")).alias("recall"),
        )
    )


def count_fan_feedback(
    recommender: Recommender, rated: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each movie's ``fan_count`` and its fans' likes (``tp``) and dislikes (``fp``) of its recommendations.

    A fan is a user who liked the movie. Feedback is looked up once per fan and group. If a movie appears in its
    own recommendations, each fan's like of that movie is subtracted from ``tp``.
    """
    is_liked = F.col("rating") >= LIKE_THRESHOLD
    entries = LookupTable(
        recommender.group_lists(k).select(
            F.col("query_id").alias("group_id"), "movie_id"
        ),
        "group_id",
    )
    recommended_ids = LookupTable(
        entries.rows.select("movie_id").distinct(), "movie_id"
    )
    labels = materialize(
        recommended_ids.join(
            rated.select(*RATING_KEY, is_liked.alias("liked")), "left_semi"
        )
    )
    fans = rated.filter(is_liked).select(*RATING_KEY, "group_id")

    fans_with_labels = (
        fans.select("user_id", "group_id")
        .distinct()
        .join(labels.select("user_id").distinct(), "user_id")
    )
    feedback = (
        entries.join(fans_with_labels)
        .join(labels, RATING_KEY)
        .groupBy("user_id", "group_id")
    )
    feedback = feedback.agg(
        F.count_if("liked").alias("tp"), F.count_if(~F.col("liked")).alias("fp")
    )
    by_movie = fans.join(feedback, ["user_id", "group_id"], "left").groupBy("movie_id")
    totals = by_movie.agg(
        F.count("*").alias("fan_count"),
        F.sum("tp").alias("tp"),
        F.sum("fp").alias("fp"),
    )

    self_match_lookup = LookupTable(
        entries.rows.withColumn("own", F.lit(1)), "group_id", "movie_id"
    )
    movies = self_match_lookup.join(
        recommender.movies.select("group_id", "movie_id"), "left"
    )
    movie_totals = movies.join(totals, "movie_id", "left").fillna(0)
    return movie_totals.selectExpr(
        "movie_id AS query_id", "fan_count", "tp - own * fan_count AS tp", "fp"
    )

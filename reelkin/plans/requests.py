"""Jobs that process a table of title requests from users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.profiling import value_counts
from reelkin.operators.recommender import LIST_LENGTH, Recommender
from reelkin.operators.requests import (
    TitleServer,
    deduplicate_requests,
    filter_by_requested_titles,
    resolve_request_titles,
)
from reelkin.operators.spelling import find_closest_titles
from reelkin.plans.inputs import load_catalog, load_recommender
from reelkin.sources.store import Output
from reelkin.sources.tables import read_table


def recommend_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Write each request's recommendations from the cleaned catalog, plus a table of unanswered requests."""
    recommender = load_recommender(spark, data_dir)
    columns = ["movie_id", "title", "genres"]
    server = TitleServer(
        recommender.movies,
        recommender.group_lists(k, columns).select(
            "query_id", "rank", *columns, "score"
        ),
    )
    requests = deduplicate_requests(
        read_table(spark, data_dir, "title_requests"), "title"
    )
    return Output(spark, output_dir).write(
        "answers", server.answer(requests), unanswered=server.unanswered(requests)
    )


def recommend_requests_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Write an array of recommended titles for each request, using the raw catalog.

    A duplicate title resolves to its first row. The catalog's genre counts are also written.
    """
    movies = read_table(spark, data_dir, "movies")
    recommender = Recommender(movies)
    titled_movies = recommender.movies.filter(F.col("title") != "")
    title_groups = titled_movies.groupBy("title").agg(
        F.min_by("group_id", "row_no").alias("group_id")
    )
    ranked_titles = F.sort_array(F.collect_list(F.struct("position", "title")))["title"]
    top_titles = (
        recommender.orderings(k + 1, ["title"])
        .groupBy("query_id")
        .agg(F.slice(ranked_titles, 2, k).alias("titles"))
    )
    responses = TitleServer(title_groups, top_titles).answer(
        deduplicate_requests(read_table(spark, data_dir, "title_requests"), "title")
    )
    return Output(spark, output_dir).write(
        "answers", responses, genre_counts=value_counts(movies, "genres")
    )


def filter_requested_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw catalog rows whose title appears in a request."""
    return filter_by_requested_titles(
        read_table(spark, data_dir, "movies"),
        read_table(spark, data_dir, "title_requests"),
    )


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a movie and its genres, or report why it has no match."""
    return resolve_request_titles(
        read_table(spark, data_dir, "title_requests"),
        read_table(spark, data_dir, "movies"),
    )


def suggest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest fuzzy match, if any, for each requested title missing from the catalog."""
    catalog = load_catalog(spark, data_dir)
    requests = read_table(spark, data_dir, "title_requests")
    request_counts = requests.groupBy("title").agg(
        F.count_distinct("request_id").alias("request_count")
    )
    return find_closest_titles(
        request_counts.join(catalog, "title", "left_anti").withColumnRenamed(
            "title", "asked_title"
        ),
        catalog,
    )

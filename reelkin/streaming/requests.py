"""Streaming jobs that serve and monitor title requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.times import to_utc_date, truncate_to_utc_hour
from reelkin.operators.evaluation import with_precision
from reelkin.operators.recommender import LIST_LENGTH, Recommender
from reelkin.operators.requests import TitleServer
from reelkin.plans.inputs import load_recommender
from reelkin.sources.store import Output
from reelkin.sources.tables import stream_table
from reelkin.streaming.runner import (
    compute_running_totals,
    deduplicate_stream,
    run_stream,
)

RESPONSE_SCHEMA = "request_id bigint, rank int, movie_id bigint, title string"
_DEMAND_SCHEMA = (
    "request_day date, title string, request_count bigint, user_count bigint"
)
_HOURLY_SCHEMA = "hour_start timestamp, request_count bigint, answered_count bigint, tp bigint, fp bigint, precision double"


def get_group_recommendations(recommender: Recommender, k: int) -> DataFrame:
    """Return each group's top ``k`` recommendations with the columns needed for a response."""
    return recommender.group_lists(k, ["movie_id", "title"]).select(
        "query_id", "rank", "movie_id", "title"
    )


def recommend_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append recommendations for each incoming request to the response table, once per ``request_id``."""
    output = Output(spark, output_dir)
    responses = output.table("streamed_answers", RESPONSE_SCHEMA)
    recommender = load_recommender(spark, data_dir)
    server = TitleServer(recommender.movies, get_group_recommendations(recommender, k))

    def write_responses(batch: DataFrame, label: str) -> None:
        responses.append(server.answer(batch), label)

    requests = stream_table(spark, data_dir, "title_requests", files_per_batch).select(
        "request_id", "title"
    )
    run_stream(
        deduplicate_stream(requests.dropna()),
        write_responses,
        output,
        "answers",
        interval,
    )
    return responses.read()


def stream_daily_title_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain request and distinct user counts per UTC day and title.

    Request IDs and user IDs are deduplicated separately and then counted, so that the users
    of a popular title are spread across state partitions instead of held in a single set.
    """
    output = Output(spark, output_dir)
    key = ["request_day", "title"]
    demand = output.table("daily_demand", _DEMAND_SCHEMA)
    requests = stream_table(spark, data_dir, "title_requests", files_per_batch).dropna(
        subset="title"
    )
    dated_requests = requests.withColumn("request_day", to_utc_date("requested_at"))
    unpivoted_ids = dated_requests.unpivot(
        key, ["request_id", "user_id"], "kind", "id"
    ).dropna(subset="id")

    def update_demand(batch: DataFrame, label: str) -> None:
        increments = batch.groupBy(*key).agg(
            F.count_if(F.col("kind") == "request_id").alias("request_count"),
            F.count_if(F.col("kind") == "user_id").alias("user_count"),
        )
        demand.merge(compute_running_totals(demand, increments, key, label), key, label)

    run_stream(
        deduplicate_stream(unpivoted_ids), update_demand, output, "demand", interval
    )
    return demand.read()


def stream_served_precision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the number of answered requests and the precision of served recommendations per UTC hour."""
    output = Output(spark, output_dir)
    hourly = output.table("hourly_precision", _HOURLY_SCHEMA)
    recommender = load_recommender(spark, data_dir)
    is_served = F.col("position") > 1
    is_relevant = F.col("score") > 0
    relevance_counts = (
        recommender.orderings(k + 1, [])
        .groupBy("query_id")
        .agg(
            F.count_if(is_served & is_relevant).alias("tp"),
            F.count_if(is_served & ~is_relevant).alias("fp"),
        )
    )
    server = TitleServer(recommender.movies, relevance_counts)

    def update_precision(batch: DataFrame, label: str) -> None:
        increments = (
            server.answer(batch, "left")
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("request_count"),
                F.count("tp").alias("answered_count"),
                F.coalesce(F.sum("tp"), F.lit(0)).alias("tp"),
                F.coalesce(F.sum("fp"), F.lit(0)).alias("fp"),
            )
        )
        hourly.merge(
            with_precision(
                compute_running_totals(hourly, increments, ["hour_start"], label)
            ),
            ["hour_start"],
            label,
        )

    requests = stream_table(spark, data_dir, "title_requests", files_per_batch)
    requests = requests.select(
        "request_id", "title", truncate_to_utc_hour("requested_at").alias("hour_start")
    )
    run_stream(
        deduplicate_stream(requests), update_precision, output, "precision", interval
    )
    return hourly.read()

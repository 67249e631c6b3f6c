"""Jobs that precompute recommendations into a store and serve title requests from that store alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.recommender import LIST_LENGTH
from reelkin.operators.requests import deduplicate_requests
from reelkin.operators.serving import RecommendationStore
from reelkin.plans.inputs import load_recommender
from reelkin.sources.scratch import materialize
from reelkin.sources.store import Output
from reelkin.sources.tables import read_table


def store_lists(
    spark: SparkSession, data_dir: str, store_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Clean and score the catalog and populate the serving store, superseding any previous recommendations."""
    return RecommendationStore(spark, store_dir).fill(
        load_recommender(spark, data_dir), k
    )


def serve_title(spark: SparkSession, store_dir: str, title: str) -> DataFrame:
    """Look up one title's genres and recommendations in the store, reading only the pages that may contain it."""
    return RecommendationStore(spark, store_dir).answer(
        materialize(spark.range(0, 1, 1, 1).select(F.lit(title).alias("title")))
    )


def serve_requests(
    spark: SparkSession, store_dir: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one response per request, looked up in the store. ``data_dir`` only needs the requests table."""
    requests = deduplicate_requests(
        read_table(spark, data_dir, "title_requests"), "title"
    )
    return Output(spark, output_dir).write(
        "served_answers", RecommendationStore(spark, store_dir).answer(requests)
    )


def serve_stored_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Build the recommendation store in the output directory, then serve all requests from it."""
    output_path = Output(spark, output_dir).folder
    store_lists(spark, data_dir, f"{output_path}/list_store", k)
    return serve_requests(spark, f"{output_path}/list_store", data_dir, output_path)

"""Input tables, each stored in the data directory as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CATALOG_SCHEMA = "movie_id bigint, title string, genres string, row_no bigint"
_LINES_SCHEMA = "file_id bigint, line_no bigint, raw_line string"

SCHEMAS = {
    "movies": _CATALOG_SCHEMA,
    "festival_movies": f"{_CATALOG_SCHEMA}, runtime_minutes bigint",
    "movie_changes": (
        "change_id bigint, movie_id bigint, change_kind string, title string, genres string, "
        "changed_at timestamp"
    ),
    "movie_csv_lines": _LINES_SCHEMA,
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "rating_csv_lines": _LINES_SCHEMA,
    "title_requests": "request_id bigint, user_id bigint, title string, requested_at timestamp",
    "supplied_scores": "query_id bigint, movie_id bigint, score double",
    "relevance_tallies": "tally_id bigint, title string, tp bigint, fp bigint",
    "viewer_survey": (
        "respondent_id bigint, age bigint, income bigint, education_level string, "
        "marital_status string, purchased string"
    ),
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a new input table, failing if it already exists."""
    df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a directory; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")

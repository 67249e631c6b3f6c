"""Jobs that clean, index, partition and concatenate catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators import cleaning
from reelkin.operators.ordering import number_rows, split_evenly
from reelkin.plans.inputs import CATALOGS
from reelkin.sources.store import Output
from reelkin.sources.tables import read_table


def clean_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_nulls: bool = True,
    drop_placeholders: bool = True,
    drop_duplicate_titles: bool = True,
) -> DataFrame:
    """Drop rows with nulls, placeholders or duplicate titles, and write the catalog reindexed from 0."""
    cleaned_df = cleaning.clean(
        read_table(spark, data_dir, "movies"),
        drop_nulls,
        drop_placeholders,
        drop_duplicate_titles,
    )
    indexed_df = number_rows(cleaned_df, ["row_no"]).select(
        "movie_id", "position", "title", "genres"
    )
    return Output(spark, output_dir).write("clean_catalog", indexed_df)


def clean_catalog_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles and genres without placeholders or duplicate titles, keeping nulls."""
    cleaned_df = cleaning.clean(
        read_table(spark, data_dir, "movies").drop("movie_id"), drop_nulls=False
    )
    return number_rows(cleaned_df, ["row_no"]).select(
        "position", "title", F.col("genres").alias("genre")
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many catalog rows each cleaning rule drops and how many remain."""
    return cleaning.funnel(read_table(spark, data_dir, "movies").drop("movie_id"))


def repeated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each movie dropped by title deduplication to the movie that was retained."""
    return cleaning.find_dropped_duplicates(read_table(spark, data_dir, "movies"))


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title in the raw catalog to the matrix row index of its first occurrence."""
    return cleaning.index_titles(read_table(spark, data_dir, "movies"))


def concat_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the festival catalog to the main catalog, matching columns by name."""
    combined_df = cleaning.concatenate(
        {name: read_table(spark, data_dir, name) for name in CATALOGS}
    )
    return combined_df.select(
        "position", "source", "movie_id", "title", "genres", "runtime_minutes"
    )


def split_catalog_ranges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_partitions: int = 4,
) -> DataFrame:
    """Write the catalog as evenly sized, contiguous partitions, one directory each, and summarize them."""
    movies = read_table(spark, data_dir, "movies").select("row_no", "title", "genres")
    split_df = split_evenly(movies, ["row_no"], num_partitions).sortWithinPartitions(
        "piece_no", "row_no"
    )
    output_path = (
        Output(spark, output_dir)
        .table("pieces")
        .publish(split_df.write.partitionBy("piece_no").parquet)
    )
    return (
        spark.read.schema(split_df.schema)
        .parquet(output_path)
        .groupBy("piece_no")
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
    )

"""CSV ingestion and export jobs.

A ``delivery`` is the path to a CSV file or directory, or a DataFrame of lines as returned by
:func:`.csv_files.read_lines`. Lines that fail to load are written to ``rejected_lines`` with a rejection reason.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators import features, profiling, statistics
from reelkin.operators.cleaning import clean, row_counts, union_with_source
from reelkin.operators.ordering import number_rows
from reelkin.operators.ratings import RATING_KEY, current_ratings, find_rating_updates
from reelkin.operators.recommender import LIST_LENGTH, Recommender
from reelkin.operators.skew import repartition_if_small
from reelkin.plans.inputs import load_recommender, report_per_source
from reelkin.session import run_concurrently
from reelkin.sources import csv_files
from reelkin.sources.scratch import materialize_with
from reelkin.sources.store import Output
from reelkin.sources.tables import create_table, read_table
from reelkin.sources.untyped import load_untyped

_LINE_TABLES = ("movie_csv_lines", "rating_csv_lines")


def _load_lines(spark: SparkSession, delivery: str | DataFrame) -> DataFrame:
    return (
        csv_files.read_lines(spark, delivery) if isinstance(delivery, str) else delivery
    )


def _add_row_numbers(df: DataFrame) -> DataFrame:
    return number_rows(df, ["file_id", "line_no"], "row_no").drop("file_id", "line_no")


def _add_order_key(df: DataFrame) -> DataFrame:
    """Add a ``row_no`` in file order, allowing gaps to avoid a sort. Use :func:`_add_row_numbers` on overflow."""
    bounds = [
        F.coalesce(agg_fn(name), F.lit(0))
        for name in ("file_id", "line_no")
        for agg_fn in (F.min, F.max)
    ]
    df, first_file, last_file, first_line, last_line = materialize_with(df, *bounds)
    stride = last_line - first_line + 1
    if (last_file - first_file + 1) * stride >= 2**63:
        return _add_row_numbers(df)
    row_no = (F.col("file_id") - first_file) * stride + (F.col("line_no") - first_line)
    return df.withColumn("row_no", row_no).drop("file_id", "line_no")


def ingest_catalog_csv(
    spark: SparkSession, delivery: str | DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Ingest catalog CSV files into a typed table, recording each row's source file and line number."""
    accepted, rejected = csv_files.parse_lines(
        _load_lines(spark, delivery), csv_files.CATALOG_FIELDS
    )
    return Output(spark, output_dir).write(
        "delivered_catalog", accepted, rejected_lines=rejected
    )


def ingest_ratings_csv(
    spark: SparkSession, delivery: str | DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid ratings from CSV files into a typed table, recording each row's source file and line number."""
    accepted, rejected = csv_files.parse_lines(
        _load_lines(spark, delivery), csv_files.RATING_FIELDS
    )
    return Output(spark, output_dir).write(
        "delivered_ratings", accepted, rejected_lines=rejected
    )


def csv_to_recommendations(
    spark: SparkSession,
    delivery: str | DataFrame,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Build recommendations for every title from catalog CSV files, and write them with the intermediate tables."""
    accepted, rejected = csv_files.parse_lines(
        _load_lines(spark, delivery), csv_files.CATALOG_FIELDS
    )
    movies = _add_order_key(accepted)
    recommender = Recommender(clean(movies))
    return Output(spark, output_dir).write(
        "recommendations",
        recommender.titled_lists(k),
        rejected_lines=rejected,
        clean_catalog=recommender.catalog.drop("signature"),
        row_counts=row_counts(accepted=movies, cleaned=recommender.catalog),
        vocabulary=features.vocabulary(recommender.catalog),
    )


def merge_rating_files(
    spark: SparkSession,
    data_dir: str,
    delivery: str | DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert incoming ratings into ``current_ratings``, initializing it from the ratings log on the first run."""
    output = Output(spark, output_dir)
    table = output.table("current_ratings")
    accepted, rejected = csv_files.parse_lines(
        _load_lines(spark, delivery), csv_files.RATING_FIELDS
    )
    existing_ratings, _ = run_concurrently(
        spark,
        lambda: table.read_or_create(
            lambda: current_ratings(read_table(spark, data_dir, "ratings"))
        ),
        lambda: output.write("rejected_lines", rejected),
    )
    table.merge(
        find_rating_updates(current_ratings(accepted), existing_ratings).drop(
            "replaced"
        ),
        RATING_KEY,
    )
    return table.read()


def import_csv(
    spark: SparkSession, data_dir: str, movies: str, ratings: str | None = None
) -> DataFrame:
    """Create the input tables for the other jobs from catalog and ratings CSV files.

    The tables must not already exist. Returns the number of rejected lines by source and reason.
    """
    accepted, rejected = csv_files.parse_lines(
        _load_lines(spark, movies), csv_files.CATALOG_FIELDS
    )
    create_table(_add_row_numbers(accepted), data_dir, "movies")
    rejected_by_source = {"movies": rejected}
    if ratings is not None:
        accepted, rejected_by_source["ratings"] = csv_files.parse_lines(
            _load_lines(spark, ratings), csv_files.RATING_FIELDS
        )
        create_table(accepted, data_dir, "ratings")
    return (
        union_with_source(rejected_by_source)
        .groupBy("source", "reason")
        .agg(F.count("*").alias("lines"))
    )


def profile_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Profile each column of arbitrary CSV files: type, missing and distinct counts, and statistics if numeric."""
    df = csv_files.read_csv(spark, path, multiline=multiline).drop("row_no")
    numeric_df = df.drop(
        *[name for name, data_type in df.dtypes if data_type == "string"]
    )
    column_profiles = profiling.profile(df)
    if not numeric_df.columns:
        return column_profiles
    return column_profiles.join(
        statistics.describe(numeric_df).drop("value_count"), "column_name", "left"
    )


def load_csv(
    spark: SparkSession,
    delivery: str | DataFrame,
    output_dir: str | None = None,
    numeric_share: float = 0.95,
) -> DataFrame:
    """Load CSV files into one table with an inferred schema, and profile the columns as written.

    A column is numeric if at least ``numeric_share`` of its values are numbers, so a few non-numeric values
    do not make it a string column. Those values are written to ``misfit_values``; a threshold of 1 allows none.
    """
    loaded = load_untyped(_load_lines(spark, delivery), numeric_share)
    output = Output(spark, output_dir)
    quarantine_tables = {
        "rejected_lines": loaded.rejected_lines,
        "misfit_values": loaded.misfit_values,
    }
    typed_rows = output.write("typed_rows", loaded.rows, **quarantine_tables)
    mismatch_counts = output.table("misfit_values").read().groupBy("column_no").count()
    report = statistics.describe_columns(
        typed_rows.drop("file_id", "line_no"), loaded.names
    )
    base_columns = [
        *report.drop(*statistics.MEASURES).columns,
        F.coalesce("count", F.lit(0)).alias("misfit_count"),
    ]
    return report.join(mismatch_counts, "column_no", "left").select(
        *base_columns, *statistics.MEASURES
    )


def load_and_profile_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    numeric_share: float = 0.95,
) -> DataFrame:
    """Load and profile both CSV sources in ``data_dir`` with inferred schemas, each in a subdirectory named after it."""
    output_root = Output(spark, output_dir).folder

    def load_source(name: str) -> DataFrame:
        return load_csv(
            spark,
            repartition_if_small(read_table(spark, data_dir, name)),
            f"{output_root}/{name}",
            numeric_share,
        )

    return union_with_source(
        dict(
            zip(
                _LINE_TABLES,
                run_concurrently(
                    spark, *[partial(load_source, name) for name in _LINE_TABLES]
                ),
            )
        )
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source CSV file to reveal schema mismatches between files."""
    tables = {
        name: repartition_if_small(read_table(spark, data_dir, name))
        for name in _LINE_TABLES
    }
    return report_per_source(spark, csv_files.infer_types, tables)


def infer_file_types(spark: SparkSession, delivery: str) -> DataFrame:
    """Infer the column types of each CSV file in a directory. Files are numbered in path order."""
    return csv_files.infer_types(_load_lines(spark, delivery))


def export_recommendations_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Export every title's recommendations to CSV, preserving text exactly, and return the exported rows."""
    recommendations = load_recommender(spark, data_dir).titled_lists(k)
    return csv_files.export_csv(
        recommendations, Output(spark, output_dir).table("recommendations_csv")
    )

"""Catalog loaders and input helpers shared by most jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.cleaning import clean, union_with_source
from reelkin.operators.recommender import Recommender
from reelkin.session import run_concurrently
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import read_table

CATALOGS = ("movies", "festival_movies")

# Default query title for single-movie jobs.
EXAMPLE_TITLE = "Quovrel Gambit (2011)"


def _cleaned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return clean(
        read_table(spark, data_dir, table).select(
            "movie_id", "title", "genres", "row_no"
        )
    )


def load_catalog(
    spark: SparkSession, data_dir: str, table: str = "movies"
) -> DataFrame:
    """Load and clean a catalog, materializing it for jobs that scan it several times."""
    return materialize(_cleaned(spark, data_dir, table))


def load_recommender(
    spark: SparkSession, data_dir: str, table: str = "movies", weighting: str = "counts"
) -> Recommender:
    """Build a recommender from a cleaned catalog."""
    return Recommender(_cleaned(spark, data_dir, table), weighting)


def report_per_source(
    spark: SparkSession,
    report_fn: Callable[[DataFrame], DataFrame],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Run ``report_fn`` on each table concurrently and union the results with a ``source`` column."""
    reports = run_concurrently(
        spark, *[partial(report_fn, df) for df in tables.values()]
    )
    return union_with_source(dict(zip(tables, reports)))

"""Jobs that turn genres and keywords into terms, vocabularies and count matrices."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelkin.functions.text import terms
from reelkin.operators import features
from reelkin.operators.cleaning import clean
from reelkin.plans.inputs import CATALOGS, load_catalog, report_per_source
from reelkin.sources.scratch import materialize
from reelkin.sources.store import Output
from reelkin.sources.tables import read_table


def _report_per_catalog(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame], DataFrame],
    *id_columns: str,
) -> DataFrame:
    catalogs = {
        name: clean(
            read_table(spark, data_dir, name).select(
                *id_columns, "title", "genres", "row_no"
            )
        )
        for name in CATALOGS
    }
    return report_per_source(spark, report_fn, catalogs)


def tokenize_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each raw genre string into the terms used by the recommender."""
    return read_table(spark, data_dir, "movies").select(
        "movie_id", terms("genres").alias("terms")
    )


def vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each catalog's terms with their alphabetical feature index and document frequency."""
    return Output(spark, output_dir).write(
        "vocabulary", _report_per_catalog(spark, data_dir, features.vocabulary)
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog's sparse movie-by-term count matrix, with one row per nonzero cell."""
    return _report_per_catalog(
        spark,
        data_dir,
        lambda catalog: features.indexed_term_counts(materialize(catalog)),
        "movie_id",
    )


def matrix_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of each catalog's term and similarity matrices, for capacity planning."""
    return _report_per_catalog(spark, data_dir, features.matrix_shape)


def dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's genre counts as an array in vocabulary order, for tools that require dense features."""
    return features.dense_counts(load_catalog(spark, data_dir)).select(
        "movie_id", "title", "counts"
    )


def term_matrix_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the count matrix with one column per term, and return summary statistics for those columns."""
    wide_matrix = features.wide_counts(load_catalog(spark, data_dir))
    return features.describe_wide(
        Output(spark, output_dir).write("term_matrix", wide_matrix)
    )


def sample_term_matrix(
    spark: SparkSession, data_dir: str, rows: int = 10, columns: int = 22, seed: int = 0
) -> DataFrame:
    """Sample a random title-by-term submatrix of the count matrix for spot checks."""
    return features.sample_counts(load_catalog(spark, data_dir), rows, columns, seed)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weights of each movie's keywords in the festival catalog."""
    return features.rarity_weights(load_catalog(spark, data_dir, "festival_movies"))

"""The vocabulary of a catalog and its movie-by-term matrix in long, dense and wide form."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.literals import array_literal
from reelkin.functions.text import terms
from reelkin.functions.vectors import count_vector, dense_count_vector
from reelkin.operators.ordering import number_rows, sample_rows
from reelkin.operators.skew import LookupTable
from reelkin.settings import MAX_COLUMNS


def term_counts(catalog: DataFrame) -> DataFrame:
    """Return ``(movie_id, term, term_count)`` for each term of each movie, without a shuffle."""
    entries = catalog.select("movie_id", F.inline(count_vector(terms("genres"))))
    return entries.select(
        "movie_id", "term", F.col("weight").cast("bigint").alias("term_count")
    )


def term_frequencies(catalog: DataFrame) -> DataFrame:
    """Return each term's document frequency as ``(term, movie_count)``."""
    movie_terms = catalog.select(
        F.explode(F.array_distinct(terms("genres"))).alias("term")
    )
    return movie_terms.groupBy("term").agg(F.count("*").alias("movie_count"))


def vocabulary(catalog: DataFrame) -> DataFrame:
    """Return ``(term, term_id, movie_count)`` with the terms numbered from 0 in code point order."""
    return number_rows(term_frequencies(catalog), ["term"], "term_id").select(
        "term", "term_id", "movie_count"
    )


def indexed_term_counts(catalog: DataFrame) -> DataFrame:
    """Return the sparse count matrix with each term's vocabulary index."""
    indexed = LookupTable(vocabulary(catalog).drop("movie_count"), "term").join(
        term_counts(catalog)
    )
    return indexed.select("movie_id", "term", "term_id", "term_count")


def smoothed_idf(movie_count: Column, catalog_size: int) -> Column:
    """Compute a term's smoothed inverse document frequency, which is always at least 1."""
    return F.log((1 + catalog_size) / (1 + movie_count)) + 1


def rarity_weights(catalog: DataFrame) -> DataFrame:
    """Return the term counts with each term's ``movie_count`` and TF-IDF ``weight``."""
    term_stats = LookupTable(term_frequencies(catalog), "term").join(
        term_counts(catalog)
    )
    tfidf = F.col("term_count") * smoothed_idf(F.col("movie_count"), catalog.count())
    return term_stats.select(
        "movie_id", "term", "term_count", "movie_count", tfidf.alias("weight")
    )


def matrix_shape(catalog: DataFrame) -> DataFrame:
    """Return one row with the sizes of the term and similarity matrices, without building either."""
    cells = catalog.select(
        F.posexplode_outer(F.array_distinct(terms("genres"))).alias("place", "term")
    )
    return cells.agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("movie_count"),
        F.count_distinct("term").alias("vocabulary_size"),
        F.count("term").alias("nonzero_cells"),
    ).withColumn("similarity_cells", F.col("movie_count") * F.col("movie_count"))


def _collect_pivot_terms(catalog: DataFrame) -> list[str]:
    """Collect the sorted vocabulary, raising ``ValueError`` if it has too many terms to pivot into columns."""
    max_columns = MAX_COLUMNS.of(catalog.sparkSession)
    term_rows = (
        term_frequencies(catalog)
        .select("term")
        .orderBy("term")
        .limit(max_columns + 1)
        .collect()
    )
    if len(term_rows) > max_columns:
        raise ValueError(
            f"The vocabulary has over {max_columns} terms: use term_counts or raise {MAX_COLUMNS.key}."
        )
    return [row.term for row in term_rows]


def _with_counts(
    catalog: DataFrame, vectorize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a ``counts`` array, computed once per distinct ``_genres`` struct."""
    vectors = vectorize(
        catalog.select(F.struct("genres").alias("_genres")).distinct()
    ).select("_genres", "counts")
    return (
        LookupTable(vectors, "_genres")
        .join(catalog.withColumn("_genres", F.struct("genres")))
        .drop("_genres")
    )


def dense_counts(catalog: DataFrame) -> DataFrame:
    """Add ``counts``, a dense array with one element per vocabulary term. Supports any vocabulary size."""
    term_ids = vocabulary(catalog).drop("movie_count")
    nonzero = F.col("filled")
    vocab_size = term_ids.count()

    def zeros_between(prev_id: Column, next_id: Column) -> Column:
        return F.array_repeat(
            F.lit(0).cast("bigint"),
            (next_id - F.coalesce(prev_id, F.lit(-1)) - 1).cast("int"),
        )

    def left_pad(cell: Column, index: Column) -> Column:
        return F.array_append(
            zeros_between(F.get(nonzero, index - 1).term_id, cell.term_id),
            cell.weight.cast("bigint"),
        )

    def vectorize(genres_df: DataFrame) -> DataFrame:
        entries = genres_df.select(
            "_genres", F.inline_outer(count_vector(terms("_genres.genres")))
        )
        cells = F.sort_array(
            F.collect_list(
                F.when(F.col("term").isNotNull(), F.struct("term_id", "weight"))
            )
        )
        sparse = (
            LookupTable(term_ids, "term")
            .join(entries, "left")
            .groupBy("_genres")
            .agg(cells.alias("filled"))
        )
        trailing_zeros = zeros_between(F.array_max(nonzero.term_id), F.lit(vocab_size))
        return sparse.withColumn(
            "counts",
            F.concat(F.flatten(F.transform(nonzero, left_pad)), trailing_zeros),
        )

    return _with_counts(catalog, vectorize)


def wide_counts(catalog: DataFrame) -> DataFrame:
    """Return ``title`` and one count column per term, named ``t<index>_<term>``.

    The prefix avoids name collisions with the title column and between terms that differ only in case.
    """
    pivot_terms = _collect_pivot_terms(catalog)
    count_cols = [
        F.col("counts")[index].alias(f"t{index}_{term}")
        for index, term in enumerate(pivot_terms)
    ]
    vector = dense_count_vector(terms("_genres.genres"), pivot_terms)
    return _with_counts(
        catalog, lambda genres_df: genres_df.withColumn("counts", vector)
    ).select("title", *count_cols)


def describe_wide(wide_df: DataFrame) -> DataFrame:
    """Compute the total, maximum and zero count for each term column of :func:`wide_counts`."""
    term_cols = wide_df.columns[1:]
    term_names = array_literal(
        (column.partition("_")[2] for column in term_cols), "string"
    )
    counts = F.array(*[F.col(f"`{column}`") for column in term_cols]).cast(
        "array<bigint>"
    )
    return (
        wide_df.select(F.posexplode(counts).alias("column_no", "value"))
        .groupBy("column_no")
        .agg(
            F.sum("value").alias("total"),
            F.max("value").alias("maximum"),
            F.count_if(F.col("value") == 0).alias("zero_rows"),
        )
        .select(F.get(term_names, F.col("column_no")).alias("term"), "*")
    )


def sample_counts(
    catalog: DataFrame, num_rows: int, num_columns: int, seed: int
) -> DataFrame:
    """Sample a random submatrix of the count matrix, returning one row per cell, including zeros."""
    sampled_terms = sample_rows(
        term_frequencies(catalog), "term", num_columns, seed
    ).collect()
    sampled_terms = [
        row.term for row in sorted(sampled_terms, key=lambda row: row.slot)
    ]
    sampled_movies = sample_rows(catalog, "movie_id", num_rows, seed, "row_slot")
    cells = sampled_movies.select(
        "row_slot",
        "title",
        F.posexplode(dense_count_vector(terms("genres"), sampled_terms)).alias(
            "index", "term_count"
        ),
    )
    return cells.select(
        "row_slot",
        (F.col("index") + 1).alias("column_slot"),
        "title",
        F.get(array_literal(sampled_terms, "string"), F.col("index")).alias("term"),
        "term_count",
    )

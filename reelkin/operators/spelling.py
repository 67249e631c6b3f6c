"""Fuzzy matching of misspelled titles against the catalog.

Matching ignores case, spacing and punctuation, treats the release year as optional, and allows one
substitution, deletion or insertion. A single edit affects only one block of a title, so both sides generate
*patterns* that each omit one block. An equi-join on the patterns yields the candidate pairs to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.text import extract_release_year, normalize_title
from reelkin.operators.ordering import first_per_key
from reelkin.operators.skew import LookupTable, repartition_if_small
from reelkin.sources.scratch import materialize

# Short titles use one block per character. Longer titles use larger blocks to keep the cost linear.
_BLOCKS = 32


def _add_title_key(titles: DataFrame, title_column: str) -> DataFrame:
    keyed = titles.withColumns(
        {
            "key": normalize_title(title_column),
            "year": extract_release_year(title_column),
        }
    )
    return materialize(keyed).filter(F.col("key") != "")


def _build_block_patterns(
    titles: DataFrame, max_blocks: int, *extra_columns: str
) -> DataFrame:
    """Emit one ``pattern`` per block of a key of the given ``length``, hashing the text before and after it."""
    length = F.col("length").cast("bigint")
    num_blocks = F.least(length, F.lit(max_blocks))
    start, end = (
        F.call_function("div", (F.col("block") + offset) * length, num_blocks)
        for offset in (0, 1)
    )
    prefix_and_suffix = F.left("key", start.cast("int")), F.right(
        "key", (length - end).cast("int")
    )
    blocks = titles.withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    return blocks.withColumn(
        "pattern", F.xxhash64(length, *prefix_and_suffix, *extra_columns)
    ).drop("block")


def _build_candidate_patterns(titles: DataFrame, other_titles: DataFrame) -> DataFrame:
    """Build patterns for the titles that share their first or second half with any of ``other_titles``."""
    half_patterns = LookupTable(
        _build_block_patterns(other_titles, 2, "year").select("pattern").distinct(),
        "pattern",
    )
    candidates = (
        half_patterns.join(_build_block_patterns(titles, 2, "year"), "left_semi")
        .drop("pattern")
        .distinct()
    )
    return _build_block_patterns(
        repartition_if_small(materialize(candidates)), _BLOCKS, "year"
    )


def find_closest_titles(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the best match's ``movie_id``, ``title`` and ``edits`` for each distinct ``asked_title`` that has one.

    Matches are ranked by edit distance, with ties broken by row order in the materialized catalog.
    """
    candidate_lengths = F.sequence(
        F.greatest(F.length("key") - 1, F.lit(1)), F.length("key") + 1
    )
    query_keys = _add_title_key(queries, "asked_title").withColumn(
        "length", F.explode(candidate_lengths)
    )
    catalog_keys = _add_title_key(catalog.select("row_no", "title"), "title")
    catalog_keys = catalog_keys.withColumn(
        "year", F.explode(F.array("year", F.lit(None)))
    ).groupBy("key", "year")
    catalog_keys = materialize(
        catalog_keys.agg(
            F.min("row_no").alias("row_no"), F.length("key").alias("length")
        )
    )

    catalog_patterns = _build_candidate_patterns(catalog_keys, query_keys).select(
        "pattern", "row_no", F.struct("key", "year").alias("known")
    )
    candidates = (
        LookupTable(catalog_patterns, "pattern")
        .join(_build_candidate_patterns(query_keys, catalog_keys))
        .filter("year <=> known.year")
    )
    distances = candidates.select(
        *queries.columns, "row_no", F.levenshtein("key", "known.key", 1).alias("edits")
    )
    best_matches = first_per_key(
        distances.filter(F.col("edits") >= 0), ["asked_title"], ["edits", "row_no"]
    )
    matched_movies = LookupTable(
        catalog.select("row_no", "movie_id", "title"), "row_no"
    ).join(best_matches)
    return matched_movies.select(*queries.columns, "movie_id", "title", "edits")

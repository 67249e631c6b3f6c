"""Row keys and deduplication helpers that tolerate null or duplicate document ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.skew import LookupTable
from reelkin.sources.scratch import materialize


def row_key() -> Column:
    """Return a composite key of ``doc_id`` and a ``text`` hash. It is never null, and only duplicate rows share it."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def _wrap_in_struct(documents: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside its ``row_key`` to avoid column name collisions."""
    return documents.select(row_key(), F.struct("*").alias("row"))


def exclude_rows(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``excluded``."""
    keys = excluded.select("row_key").distinct()
    return (
        LookupTable(keys, "row_key")
        .join(_wrap_in_struct(documents), "left_anti")
        .select("row.*")
    )


def deduplicate_by_group(
    documents: DataFrame, groups: DataFrame, group_col: str
) -> DataFrame:
    """Keep the document with the smallest id in each group. ``groups`` maps every row's ``row_key`` to its group.

    Text is shuffled only for duplicate rows, which cannot be distinguished by key.
    """
    keys = materialize(
        groups.groupBy("row_key").agg(
            F.min(group_col).alias("group"), F.count("*").alias("rows")
        )
    )
    flagged_keys = keys.withColumn("lacks_id", F.col("row_key.doc_id").isNull())
    keys_to_drop = find_duplicate_rows(
        flagged_keys, "group", ["lacks_id", "row_key"]
    ).select("row_key")
    retained = exclude_rows(documents, keys_to_drop)
    duplicate_keys = keys.filter(F.col("rows") > 1).select("row_key")
    if duplicate_keys.isEmpty():
        return retained
    duplicate_lookup = LookupTable(duplicate_keys, "row_key")
    deduplicated = duplicate_lookup.join(
        _wrap_in_struct(retained), "left_semi"
    ).dropDuplicates(["row_key"])
    return (
        duplicate_lookup.join(_wrap_in_struct(retained), "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def find_duplicate_rows(
    df: DataFrame, digest_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return rows that share a digest with an earlier row, as sorted by ``order_by``.

    The added ``first`` column holds the group's lowest sort key as a struct. Partial aggregation reduces each
    group to one row per task before the shuffle. ``df`` is scanned twice.
    """
    sort_key = F.struct(*order_by)
    groups = df.groupBy(digest_col).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    duplicate_groups = groups.filter(F.col("copies") > 1).drop("copies")
    return (
        LookupTable(duplicate_groups, digest_col)
        .join(df)
        .filter(sort_key != F.col("first"))
    )

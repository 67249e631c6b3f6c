"""Sampling of labelled examples for classifier training."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids shared by more than this many rows don't identify a document and are excluded from training.
_MAX_ROWS_PER_ID = 16


class LabelledExamples(NamedTuple):
    """A ``(doc_id, text, label)`` DataFrame and its row count. Labels are 0 or 1."""

    rows: DataFrame
    count: int


def is_held_out() -> Column:
    """Check whether ``doc_id`` falls in the 20% evaluation holdout. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest key hashes. A prefilter limits the sort to about that many."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(key), 1) / 2.0**63
    return (
        df.filter(hash_fraction * df.count() < 1.1 * max_rows + 100)
        .orderBy(hash_fraction, key)
        .limit(max_rows)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> LabelledExamples:
    """Sample up to ``max_examples`` labelled rows by ``doc_id`` hash, with their full text.

    The limit lets the ids be broadcast, so the label join does not shuffle any text. Labels with a null
    id or a value other than 0 or 1 are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = sample_by_hash(
        valid_labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)),
        "doc_id",
        max_examples,
    )
    valid_labels = F.broadcast(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    row_counts = (
        documents.select("doc_id")
        .join(valid_labels, "doc_id")
        .groupBy("doc_id", "label")
        .count()
    )
    ids = (
        row_counts.filter(F.col("count") <= _MAX_ROWS_PER_ID)
        .toArrow()
        .sort_by("doc_id")
    )
    ids = ids.filter(ids["count"].to_numpy().cumsum() <= max_examples)
    sampled_labels = F.broadcast(
        documents.sparkSession.createDataFrame(
            ids.drop_columns("count"), valid_labels.schema
        )
    )
    return LabelledExamples(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id"),
        int(ids["count"].to_numpy().sum()),
    )

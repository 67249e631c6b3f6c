"""Feature hashing, which lets MLlib models handle any number of distinct terms."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = 1 << 18


def slot(term: Column) -> Column:
    """Return a term's hash bucket as a string. Terms may collide, but none is dropped."""
    return F.pmod(F.xxhash64(term), F.lit(SLOTS)).cast("string")


def build_slot_vectorizer(output_col: str) -> CountVectorizer:
    """Build a vectorizer for the ``slots`` array column, with one dimension per hash bucket in use."""
    return CountVectorizer(inputCol="slots", outputCol=output_col, vocabSize=SLOTS)

"""Split vectors over a large vocabulary into rare and common terms.

The cost of a join on terms is quadratic in each term's frequency, so it is used for rare terms only.
Common terms are few and their combinations repeat: vectors with the same common part and the same
norm form an equivalence class, which a single vector can represent.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.skew import LookupTable
from reelkin.sources.scratch import materialize


def group_frequencies(groups: DataFrame) -> LookupTable:
    """Count the groups containing each ``term`` as ``frequency``, and assign it a unique non-negative id, ``number``."""
    terms = groups.select(F.explode("vector.term").alias("term"))
    frequencies = terms.groupBy("term").agg(F.count("*").alias("frequency"))
    return LookupTable(
        frequencies.withColumn("number", F.monotonically_increasing_id()), "term"
    )


def balanced_cutoff(num_vectors: int) -> int:
    """Return the frequency above which a term is considered common.

    With n vectors, a rare term then yields at most 2n products, and the number of common terms
    grows only with the square root of n.
    """
    return isqrt(2 * num_vectors)


class TermSplitter:
    """Splits vectors by the frequency of their terms among the groups."""

    def __init__(self, groups: DataFrame, cutoff: int):
        self.frequencies = group_frequencies(groups)
        self.cutoff = cutoff

    def split(self, vectors: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Replace ``vector`` with its ``rare`` and ``common`` parts, dropping terms that appear in no group.

        Terms are replaced with their ids, and ``common`` is sorted by id. The other columns must form a unique key.
        If ``num_partitions`` is given, the result is hash-partitioned into that many partitions.
        """
        key_columns = [column for column in vectors.columns if column != "vector"]
        entries = self.frequencies.join(
            vectors.select(*key_columns, F.inline_outer("vector")), "left"
        )
        entries = entries.select(
            *key_columns,
            "number",
            "weight",
            (F.col("frequency") <= self.cutoff).alias("is_rare"),
        )
        if num_partitions:
            entries = entries.repartition(num_partitions, *key_columns)
        entry = F.struct(F.col("number").alias("term"), "weight")
        is_rare = F.col("is_rare")
        return materialize(
            entries.groupBy(*key_columns).agg(
                F.collect_list(F.when(is_rare, entry)).alias("rare"),
                F.sort_array(F.collect_list(F.when(~is_rare, entry))).alias("common"),
            )
        )


def assign_equivalence_classes(
    vectors: DataFrame, id_column: str, *extra_keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return the equivalence classes of split vectors, and the vectors with their ``class_id``.

    Each class has its minimum vector id as ``id_column``, its vector count as ``size`` and the shared
    common part as ``vector``.
    """
    key_columns = ["common", "norm2", *extra_keys]
    classes = vectors.groupBy(*key_columns).agg(
        F.min(id_column).alias("class_id"), F.count("*").alias("size")
    )
    classes = materialize(classes)
    # A join on arrays of doubles runs in interpreted mode and is much slower than a join on a string key.
    join_key = F.to_json(F.struct(*key_columns)).alias("_class")
    classified = (
        LookupTable(classes.select(join_key, "class_id"), "_class")
        .join(vectors.select("*", join_key))
        .drop("_class")
    )
    return classes.withColumnsRenamed(
        {"class_id": id_column, "common": "vector"}
    ), materialize(classified)

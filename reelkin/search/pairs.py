"""Find all pairs of distinct count vectors whose cosine similarity meets a threshold.

See :mod:`.blocks` for the schema of ``groups``, and :mod:`.splitting` for large vocabularies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.vectors import cosine_meets_threshold, squared_norm
from reelkin.operators.skew import LookupTable
from reelkin.search import blocks, postings
from reelkin.search.arrays import TOLERANCE_FACTOR
from reelkin.search.splitting import (
    TermSplitter,
    balanced_cutoff,
    assign_equivalence_classes,
)
from reelkin.session import run_concurrently, task_count
from reelkin.sources.scratch import materialize


def find_similar_groups(groups: DataFrame, threshold: float) -> DataFrame:
    """Find group pairs with a positive cosine similarity of at least ``threshold``, including self-pairs.

    Columns: ``query_id`` (the lower id), ``group_id``, ``dot``, ``query_norm2``, ``norm2``.
    """
    shape = blocks.estimate_shape(groups)
    if not shape.worth_splitting:
        return _filter_by_threshold(
            blocks.find_threshold_matches(groups, shape, threshold), threshold
        )
    rare_term_pairs, (class_pairs, members) = _search_split_groups(
        groups, shape, threshold
    )
    members = members.select("class_id", "group_id", "norm2").toDF(
        "group_id", "row_no", "norm2"
    )
    common_term_pairs = expand_pairs(class_pairs, members).select(
        "a.row_no", "b.row_no", "dot", "a.norm2", "b.norm2"
    )
    # Deduplicate pairs found by both searches. The rare-term result has the full dot product.
    pairs = rare_term_pairs.union(common_term_pairs).groupBy(
        "query_id", "group_id", "query_norm2", "norm2"
    )
    return pairs.agg(F.max("dot").alias("dot"))


def find_spanning_edges(groups: DataFrame, threshold: float) -> DataFrame:
    """Find edges ``(query_id, group_id)`` that give the same connected components as all similar pairs.

    If two equivalence classes are similar, so are all their groups, so one edge per group replaces those pairs.
    """
    shape = blocks.estimate_shape(groups)
    edge_columns = ["query_id", "group_id"]
    if not shape.worth_splitting:
        return _filter_by_threshold(
            blocks.find_threshold_matches(groups, shape, threshold), threshold
        ).select(*edge_columns)
    rare_term_pairs, (class_pairs, members) = _search_split_groups(
        groups, shape, threshold
    )
    matched_classes = class_pairs.select(
        F.explode(F.array(*edge_columns)).alias("class_id")
    ).distinct()
    intra_class_edges = LookupTable(matched_classes, "class_id").join(
        members.select("class_id", "group_id"), "left_semi"
    )
    return (
        rare_term_pairs.select(*edge_columns)
        .union(class_pairs.select(*edge_columns))
        .union(intra_class_edges)
    )


def count_pairs_by_score(groups: DataFrame) -> DataFrame:
    """Count ordered item ``pairs`` with a positive dot product by ``dot``, ``query_norm2`` and ``norm2``.

    Pairs are aggregated within each task. With a large vocabulary, all pairs are first counted on common terms
    alone; those sharing a rare term are then subtracted and recounted under their full dot product. The result
    can therefore contain duplicate keys and negative counts.
    """
    shape = blocks.estimate_shape(groups)
    if not shape.worth_splitting:
        return blocks.tally(groups, shape)
    split_groups = TermSplitter(groups, balanced_cutoff(shape.vectors)).split(
        groups.select(*blocks.GROUP_COLUMNS)
    )
    classes = split_groups.groupBy(F.col("common").alias("vector"), "norm2")
    classes = materialize(
        classes.agg(F.min("group_id").alias("group_id"), F.sum("size").alias("size"))
    )
    queries = split_groups.withColumnRenamed("group_id", "query_id")
    common_only_queries = queries.withColumn(
        "rare", F.transform("rare", lambda entry: entry.withField("weight", F.lit(0.0)))
    )
    retractions = (
        postings.tally(common_only_queries, split_groups)
        .withColumn("pairs", -F.col("pairs"))
        .filter(F.col("dot") > 0)
    )
    return (
        blocks.tally(classes, blocks.estimate_shape(classes))
        .union(retractions)
        .union(postings.tally(queries, split_groups))
    )


def expand_pairs(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Expand group pairs into item pairs, including self-pairs.

    The structs ``a`` and ``b`` hold the columns of the items with the lower and higher ``row_no``, respectively.
    """
    item = F.struct(*[column for column in items.columns if column != "group_id"])
    items = materialize(items.select("group_id", item.alias("item")))
    left_expanded = LookupTable(items.toDF("query_id", "one"), "query_id").join(pairs)
    left_expanded = left_expanded.repartition(
        task_count(pairs.sparkSession), "one.row_no", "group_id"
    )
    item_pairs = LookupTable(items.toDF("group_id", "other"), "group_id").join(
        left_expanded
    )
    is_ordered = F.col("one.row_no") <= F.col("other.row_no")
    return (
        item_pairs.filter(is_ordered | (F.col("query_id") != F.col("group_id")))
        .withColumn("a", F.when(is_ordered, F.col("one")).otherwise(F.col("other")))
        .withColumn("b", F.when(is_ordered, F.col("other")).otherwise(F.col("one")))
        .drop("query_id", "group_id", "one", "other")
    )


def _filter_by_threshold(pairs: DataFrame, threshold: float) -> DataFrame:
    return pairs.filter(
        cosine_meets_threshold(
            F.col("dot"), F.col("query_norm2"), F.col("norm2"), threshold
        )
    )


def _search_split_groups(
    groups: DataFrame, shape: blocks.MatrixShape, threshold: float
) -> list:
    """Return the similar pairs that share a rare term, and the result of :func:`_find_similar_classes`."""
    splitter = TermSplitter(groups, balanced_cutoff(shape.vectors))
    split_groups = splitter.split(
        groups.select(*blocks.GROUP_COLUMNS), postings.partitions_for_pairs(groups)
    )
    return run_concurrently(
        groups.sparkSession,
        lambda: _filter_by_threshold(
            postings.matches_reaching(split_groups, threshold), threshold
        ),
        lambda: _find_similar_classes(split_groups, threshold),
    )


def _find_similar_classes(
    split_groups: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the class pairs that are similar on common terms alone, and the member groups with ``class_id``."""
    common_norm2 = squared_norm("common")
    eligible_groups = split_groups.filter(
        (common_norm2 > 0)
        & (common_norm2 >= F.col("norm2") * threshold**2 * TOLERANCE_FACTOR)
    )
    classes, members = assign_equivalence_classes(eligible_groups, "group_id")
    pairs = blocks.find_threshold_matches(
        classes, blocks.estimate_shape(classes), threshold
    )
    return materialize(_filter_by_threshold(pairs, threshold)), members

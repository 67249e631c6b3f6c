"""Top-k cosine similarity search that avoids materialising the all-pairs matrix.

Items with identical vectors form a group, whose ``group_id`` is their minimum ``row_no``. The search
scores only groups and returns *matches*, each with a query, a group and the number of leading members
to ``take``. Only those members are then fetched and ranked. See :mod:`.blocks` for the schemas of
``groups`` and ``queries``.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.vectors import score_sort_order, score, squared_norm
from reelkin.operators.ordering import get_window_group_limit, top_per_group
from reelkin.operators.skew import LookupTable
from reelkin.search import blocks, postings, shortlists
from reelkin.search.splitting import TermSplitter, balanced_cutoff
from reelkin.session import task_count
from reelkin.settings import HOT_KEY_ROWS
from reelkin.sources.scratch import materialize, materialize_with


def explode_sequence(
    df: DataFrame, limit_column: str, max_limit: int, output_column: str
) -> DataFrame:
    """Explode each row with ``output_column`` from 1 to ``limit_column``, chunking long sequences to avoid skew."""
    chunk_size = HOT_KEY_ROWS.of(df.sparkSession)
    if max_limit <= chunk_size:
        return df.withColumn(
            output_column, F.explode(F.sequence(F.lit(1), limit_column))
        )
    chunk_starts = df.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), limit_column, F.lit(chunk_size)))
    )
    chunk_range = F.sequence(
        "_start", F.least(F.col("_start") + chunk_size - 1, F.col(limit_column))
    )
    return (
        chunk_starts.repartition(task_count(df.sparkSession))
        .withColumn(output_column, F.explode(chunk_range))
        .drop("_start")
    )


def _number_members(items: DataFrame, deepest: int) -> DataFrame:
    members = top_per_group(items, ["group_id"], ["row_no"], deepest, "member_no")
    return members.withColumn("member_no", F.col("member_no").cast("bigint"))


def build_member_lookup(items: DataFrame, deepest: int) -> LookupTable:
    """Build a lookup of each group's first ``deepest`` items by ``row_no``. Later items cannot appear in results."""
    return LookupTable(_number_members(items, deepest), "group_id", "member_no")


def expand_to_members(
    matches: DataFrame, members: LookupTable, deepest: int
) -> DataFrame:
    """Expand each match to the first ``take`` members of its group."""
    return members.join(explode_sequence(matches, "take", deepest, "member_no")).drop(
        "take", "member_no"
    )


def member_tiers(
    matches: DataFrame, items: DataFrame
) -> list[tuple[DataFrame, LookupTable, int]]:
    """Split matches into tiers by query depth and return the :func:`expand_to_members` arguments for each.

    Queries whose depth exceeds the window group limit, if any, get their own tier. Each tier holds only the
    group members that its own matches need, so a query with a very large depth does not affect the other tier.
    """
    is_deep = F.col("depth") > get_window_group_limit(matches.sparkSession)
    conditions = [~is_deep, is_deep]
    matches, shallow_max_take, deep_max_take = materialize_with(
        matches, *[F.max(F.when(condition, F.col("take"))) for condition in conditions]
    )

    def build_tier(
        tier_matches: DataFrame, max_take: int
    ) -> tuple[DataFrame, LookupTable, int]:
        matched_items = LookupTable(
            tier_matches.groupBy("group_id").agg(F.max("take").alias("wanted")),
            "group_id",
        ).join(items)
        members = (
            _number_members(matched_items, max_take)
            .filter(F.col("member_no") <= F.col("wanted"))
            .drop("wanted")
        )
        return tier_matches, LookupTable(members, "group_id", "member_no"), max_take

    return [
        build_tier(matches.filter(condition), max_take)
        for condition, max_take in zip(
            conditions, [shallow_max_take or 1, deep_max_take]
        )
        if max_take
    ]


def expand_to_members_variable_depth(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Apply :func:`expand_to_members` per tier, for queries whose depths vary widely."""
    return reduce(
        DataFrame.unionByName,
        [expand_to_members(*tier) for tier in member_tiers(matches, items)],
    )


def rank(candidates: DataFrame, depth: int, decimals: int | None = None) -> DataFrame:
    """Return each query's top ``depth`` items with their ``position`` and ``score``."""
    ranked = top_per_group(
        candidates,
        ["query_id"],
        [score_sort_order(decimals), "row_no"],
        depth,
        "position",
    )
    return ranked.withColumn("score", score())


def exclude_self_matches(
    rankings: DataFrame, items: DataFrame, k: int, id_column: str
) -> DataFrame:
    """Return each item's top ``k`` neighbours from its group's top ``k + 1`` results, excluding the item itself."""
    entry = F.struct("position", "row_no", id_column, "score")
    group_rankings = (
        rankings.groupBy("query_id")
        .agg(F.sort_array(F.collect_list(entry)))
        .toDF("group_id", "entries")
    )
    neighbours = F.slice(
        F.filter("entries", lambda candidate: candidate.row_no != F.col("row_no")), 1, k
    )
    return (
        LookupTable(group_rankings, "group_id")
        .join(items.select("group_id", "row_no", F.col(id_column).alias("query_id")))
        .select("query_id", F.posexplode(neighbours).alias("index", "entry"))
        .select(
            "query_id",
            (F.col("index") + 1).alias("rank"),
            f"entry.{id_column}",
            "entry.score",
        )
    )


def exact_matches(
    groups: DataFrame,
    deepest: int,
    queries: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Find matches guaranteed to cover each query's top ``depth`` items, including zero scores.

    No query's ``depth`` may exceed ``deepest``. If ``queries`` is omitted, every group is queried at that depth.

    With a large vocabulary, groups that share a rare term with the query are found by a join, and the rest
    are scored on common terms alone. The latter can reach the top results only if they are on one of the
    query's :mod:`.shortlists`.
    """
    groups = groups.select(*blocks.GROUP_COLUMNS)
    shape = blocks.estimate_shape(groups)
    if not shape.worth_splitting:
        queries = _as_queries(groups, deepest) if queries is None else queries
        return blocks.find_top_matches(queries, groups, shape, decimals)

    splitter = TermSplitter(groups, balanced_cutoff(shape.vectors))
    split_groups = splitter.split(groups)
    split_queries = (
        _as_queries(split_groups, deepest)
        if queries is None
        else splitter.split(queries)
    )
    return _find_split_matches(split_queries, split_groups, deepest, decimals)


def _find_split_matches(
    queries: DataFrame, groups: DataFrame, deepest: int, decimals: int | None
) -> DataFrame:
    """Run the exact search on queries and groups already split into common and rare terms."""
    indexed_groups = shortlists.add_shortlist_postings(
        groups, queries, deepest, decimals
    )
    return postings.best_matches(
        shortlists.add_shortlist_probes(queries), indexed_groups, decimals
    )


def find_approximate_matches(groups: DataFrame, depth: int, recall: float) -> DataFrame:
    """Find positive-score matches guaranteed to cover a ``recall`` fraction of each group's nearest neighbours.

    Queries whose weight is mostly in rare terms try the cheap rare-term join first. The score of any group it
    misses is bounded by the fraction of the query's norm in common terms, so any match reaching that bound is
    a true top result. Queries without enough such items fall back to the exact search.
    """
    groups = groups.select(*blocks.GROUP_COLUMNS)
    shape = blocks.estimate_shape(groups)
    if not shape.worth_splitting:
        return blocks.find_top_matches(
            _as_queries(groups, depth), groups, shape
        ).filter(F.col("dot") > 0)

    split_groups = TermSplitter(groups, balanced_cutoff(shape.vectors)).split(groups)
    rare_term_queries = _as_queries(split_groups, depth).withColumn(
        "common_norm2", squared_norm("common")
    )
    rare_term_queries = rare_term_queries.filter(
        F.col("common_norm2") * 4 <= F.col("norm2")
    )
    rare_term_matches = postings.best_matches(rare_term_queries, split_groups).join(
        rare_term_queries.select("query_id", "common_norm2"), "query_id"
    )
    is_guaranteed = F.col("dot") * F.col("dot") >= F.col("common_norm2") * F.col(
        "norm2"
    )
    guaranteed_count = F.sum(F.when(is_guaranteed, F.col("take"))).over(
        Window.partitionBy("query_id")
    )
    meets_recall = (guaranteed_count > ceil(recall * (depth - 1))) | (
        F.col("common_norm2") == 0
    )
    accepted_matches = materialize(
        rare_term_matches.withColumn("enough", meets_recall)
        .filter("enough")
        .drop("enough", "common_norm2")
    )

    fallback_queries = _as_queries(split_groups, depth).join(
        accepted_matches.select("query_id").distinct(), "query_id", "left_anti"
    )
    return accepted_matches.unionByName(
        _find_split_matches(materialize(fallback_queries), split_groups, depth, None)
    ).filter(F.col("dot") > 0)


def _as_queries(groups: DataFrame, depth: int) -> DataFrame:
    queries = groups.withColumnRenamed("group_id", "query_id").drop("size")
    return queries.withColumn("depth", F.lit(depth).cast("bigint"))

"""Find the top groups by common terms through :mod:`.postings`, without generating every pair that shares one.

Consider the groups that contain a given set of common terms with identical weights, sorted by norm and id. If a
query shares exactly those terms with one of them, every earlier group outranks it. Each term set therefore needs
only a *shortlist* of its top groups, and a query probes the shortlist of every subset of its common terms.
The shortlist of the empty set supplies the zero-score matches.

A vector with too many subsets is *wide*. Its common terms are joined in full, like rare terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ordering import top_per_group
from reelkin.operators.skew import LookupTable
from reelkin.sources.scratch import materialize, collect_metrics

# Limits on subset enumeration: the average number of subsets per vector in a table, and common terms per vector.
_SUBSETS_PER_VECTOR = 16
_MAX_TERMS = 10


def add_shortlist_postings(
    groups: DataFrame, queries: DataFrame, max_depth: int, decimals: int | None
) -> DataFrame:
    """Extend the ``rare`` terms of split groups with the postings that :func:`add_shortlist_probes` relies on."""
    is_wide = _is_wide(groups)
    entries = groups.select(
        "group_id", "norm2", F.explode(_subsets(is_wide)).alias("subset")
    )
    keys = _top_groups_per_subset(
        entries,
        max_depth,
        None if decimals is None else _rounding_margin(queries, decimals),
    )
    keys = keys.groupBy("group_id").agg(
        F.collect_list(_zero_weight_term(F.col("name"))).alias("names")
    )
    extra_terms = F.concat(
        F.when(is_wide, F.col("common")).otherwise(_negate_common_term_ids()),
        F.coalesce("names", F.array()),
    )
    return materialize(
        _extend_rare_terms(
            groups.join(keys, "group_id", "left"), extra_terms, is_wide
        ).drop("names")
    )


def add_shortlist_probes(queries: DataFrame) -> DataFrame:
    """Extend the ``rare`` terms of split queries to probe the common-term postings of :func:`add_shortlist_postings`."""
    is_wide = _is_wide(queries)
    keys = F.transform(
        _subsets(is_wide), lambda subset: _zero_weight_term(_subset_key(subset))
    )
    return _extend_rare_terms(
        queries,
        F.concat(
            "common",
            F.when(is_wide, _negate_common_term_ids()).otherwise(F.array()),
            keys,
        ),
        is_wide,
    )


def _is_wide(vectors: DataFrame) -> Column:
    num_terms = F.size("common")
    subset_counts = [
        F.sum(F.when(num_terms <= limit, F.pow(2, num_terms)))
        for limit in range(1, _MAX_TERMS + 1)
    ]
    num_vectors, *totals = collect_metrics(vectors, F.count("*"), *subset_counts)
    return num_terms > sum(
        (num_subsets or 0) <= num_vectors * _SUBSETS_PER_VECTOR
        for num_subsets in totals
    )


def _subsets(is_wide: Column) -> Column:
    """Return all subsets of ``common``, or only the empty subset for a wide vector."""
    num_subsets = F.when(is_wide, 1).otherwise(F.pow(2, F.size("common")).cast("int"))

    def select_subset(bitmask: Column) -> Column:
        return F.filter(
            F.slice("common", 1, _MAX_TERMS),
            lambda _, position: F.getbit(bitmask, position) == 1,
        )

    return F.transform(F.sequence(F.lit(0), num_subsets - 1), select_subset)


def _top_groups_per_subset(
    entries: DataFrame, max_depth: int, margin: float | None
) -> DataFrame:
    """Return the key (``name``) and ``group_id`` of the top groups per ``subset``, plus near ties within ``margin``."""
    weight = F.aggregate("subset", F.lit(0.0), lambda acc, entry: acc + entry.weight)
    strength = F.when(F.size("subset") > 0, weight / F.sqrt("norm2")).otherwise(0.0)
    # Sorting by an array is much slower than sorting by its string representation.
    entries = entries.select(
        _subset_key(F.col("subset")),
        F.col("subset").cast("string"),
        strength,
        "group_id",
    )
    entries = entries.toDF("name", "subset", "strength", "group_id")
    key_columns = ["name", "subset"]
    top_groups = top_per_group(
        entries, key_columns, [F.desc("strength"), "group_id"], max_depth
    )
    if margin is None:
        return top_groups
    cutoffs = LookupTable(
        top_groups.groupBy(*key_columns).agg(
            (F.min("strength") - margin).alias("floor")
        ),
        *key_columns,
    )
    within_margin = cutoffs.join(entries).filter(F.col("strength") >= F.col("floor"))
    return top_per_group(
        within_margin, [*key_columns, "strength"], ["group_id"], max_depth
    )


def _rounding_margin(queries: DataFrame, decimals: int) -> float:
    """Return the ``strength`` difference above which two groups in a shortlist cannot tie after score rounding."""
    [min_normalized_weight] = collect_metrics(
        queries, F.min(F.try_divide(F.array_min("common.weight"), F.sqrt("norm2")))
    )
    return 2 * 10.0**-decimals / (min_normalized_weight or 1.0)


def _extend_rare_terms(
    vectors: DataFrame, extra_terms: Column, is_wide: Column
) -> DataFrame:
    """Append ``extra_terms`` to ``rare``. Clear ``common`` for wide vectors, whose postings already count it."""
    common = F.when(is_wide, F.array()).otherwise(F.col("common"))
    return vectors.withColumns(
        {"rare": F.concat("rare", extra_terms), "common": common}
    )


def _negate_common_term_ids() -> Column:
    """Map ``common`` to negative term ids, which wide queries use to match non-wide groups."""
    return F.transform("common", lambda entry: entry.withField("term", -1 - entry.term))


def _subset_key(subset: Column) -> Column:
    """Hash a subset's terms. Keys have zero weight, so a collision with another key or a term only adds candidates."""
    return F.xxhash64(subset["term"])


def _zero_weight_term(term_id: Column) -> Column:
    return F.struct(term_id.alias("term"), F.lit(0.0).alias("weight"))

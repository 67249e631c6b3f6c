"""Sparse term vectors and cosine similarity.

A vector is an array of ``(term, weight)`` entries with positive weights. Scores are derived from
the dot product and the squared norms instead of from normalized vectors: for count vectors these
are integers, so scores that tie mathematically also tie as doubles.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.literals import array_literal

_EXACT_DECIMAL_TYPE = "decimal(18,0)"


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable, so that ``body`` does not recompute it per element."""
    return F.transform(F.array(value), body)[0]


def _run_length_encode(ordered: Column) -> Column:
    """Run-length encode a sorted array of terms into ``(term, weight)`` entries."""
    ends = F.array_compact(
        F.transform(
            ordered,
            lambda term, i: F.when(~term.eqNullSafe(F.get(ordered, i + 1)), i + 1),
        )
    )

    def build_entries(run_ends: Column) -> Column:
        def build_entry(end: Column, i: Column) -> Column:
            length = end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))
            return F.struct(
                ordered[end - 1].alias("term"), length.cast("double").alias("weight")
            )

        return F.transform(run_ends, build_entry)

    return _bind_once(ends, build_entries)


def count_vector(term_list: Column | str) -> Column:
    """Build a sparse term count vector in code point order, computed per row without a shuffle."""
    return _bind_once(F.sort_array(term_list), _run_length_encode)


def dense_count_vector(term_list: Column, vocabulary: Sequence[str]) -> Column:
    """Build a dense array with the count of each term in ``vocabulary``."""

    def lookup_counts(counts: Column) -> Column:
        vocabulary_array = array_literal(vocabulary, "string")
        return F.transform(
            vocabulary_array,
            lambda term: F.coalesce(counts[term].cast("bigint"), F.lit(0)),
        )

    return _bind_once(F.map_from_entries(count_vector(term_list)), lookup_counts)


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm of a vector."""
    return F.aggregate(
        vector, F.lit(0.0), lambda acc, entry: acc + entry.weight * entry.weight
    )


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    products = F.map_zip_with(
        F.map_from_entries(left),
        F.map_from_entries(right),
        lambda _, a, b: F.coalesce(a * b, F.lit(0.0)),
    )
    return F.aggregate(
        F.map_values(products), F.lit(0.0), lambda acc, product: acc + product
    )


def dot_with_terms(term_list: Column | str, fixed_terms: Iterable[str]) -> Column:
    """Return the dot product of the term counts of a column and a constant term list.

    The constant terms are compiled into hash sets, one per distinct count, because a lookup in a
    Spark map literal is a linear scan.
    """
    terms_by_count = defaultdict(list)
    for term, count in Counter(fixed_terms).items():
        terms_by_count[count].append(term)

    def add_term_count(acc: Column, term: Column) -> Column:
        counts = [
            F.when(term.isin(group), float(count))
            for count, group in terms_by_count.items()
        ]
        return acc + F.coalesce(*counts, F.lit(0.0))

    return F.aggregate(term_list, F.lit(0.0), add_term_count)


def cosine_sort_key(dot: Column, norm2: Column) -> Column:
    """Return a sort key that ranks one query's candidates by cosine similarity, with only one rounding step."""
    return F.when(dot > 0, dot * dot / norm2).otherwise(0.0)


def cosine(dot: Column, query_norm2: Column, norm2: Column) -> Column:
    """Compute cosine similarity from a dot product and both squared norms; 0 if either vector is empty."""
    similarity = F.least(F.sqrt(dot * dot / norm2 / query_norm2), F.lit(1.0))
    return F.when(dot > 0, similarity).otherwise(0.0)


def score() -> Column:
    """Compute cosine similarity from the ``dot``, ``query_norm2`` and ``norm2`` columns."""
    return cosine(F.col("dot"), F.col("query_norm2"), F.col("norm2"))


def score_sort_order(decimals: int | None = None) -> Column:
    """Return a descending sort order for one query's candidates, by exact score or score rounded to ``decimals``."""
    return (
        cosine_sort_key(F.col("dot"), F.col("norm2"))
        if decimals is None
        else F.round(score(), decimals)
    ).desc()


def _squared_cosine_fraction(
    dot: Column, query_norm2: Column, norm2: Column
) -> tuple[Column, Column]:
    """Return the squared cosine similarity of two count vectors as ``(numerator, denominator)``."""
    return dot.cast(_EXACT_DECIMAL_TYPE) * dot.cast(
        _EXACT_DECIMAL_TYPE
    ), query_norm2.cast(_EXACT_DECIMAL_TYPE) * norm2.cast(_EXACT_DECIMAL_TYPE)


def cosine_meets_threshold(
    dot: Column, query_norm2: Column, norm2: Column, threshold: float
) -> Column:
    """Check whether the cosine of two count vectors is positive and at least ``threshold``, in exact arithmetic."""
    if threshold <= 0:
        return dot > 0
    squared_threshold = Fraction(str(threshold)) ** 2
    numerator, denominator = _squared_cosine_fraction(dot, query_norm2, norm2)
    return (dot > 0) & (
        numerator * squared_threshold.denominator
        >= denominator * squared_threshold.numerator
    )


def cosine_band(
    dot: Column, query_norm2: Column, norm2: Column, num_bands: int
) -> Column:
    """Return ``floor(num_bands * cosine)`` for the exact cosine similarity of two count vectors."""
    numerator, denominator = _squared_cosine_fraction(dot, query_norm2, norm2)
    squared = F.call_function("div", numerator * (num_bands * num_bands), denominator)
    return F.when(dot > 0, F.floor(F.sqrt(squared))).otherwise(0).cast("int")

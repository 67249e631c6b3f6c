"""Column expressions for text and arrays that use only built-in functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters are ASCII digits, lowercase ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def extract_words(text: Column | str) -> Column:
    """Split text into words, lowercasing only A-Z. Null yields an empty array."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), body)[0]


def array_indices(values: Column) -> Column:
    """Return the 0-based indices of an array."""
    return F.transform(values, lambda _, index: index)


def total(values: Column) -> Column:
    """Sum a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. ``combine`` must be associative, with 0 as its identity.

    The stride doubles on each pass (Hillis-Steele). Appending to an array element by element would be quadratic.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return bind_once(values, scan)


def array_sha256(values: Column) -> Column:
    """Return the SHA-256 hex digest of an array's comma-joined elements."""
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)

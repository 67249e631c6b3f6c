"""Strict parsing of single-line RFC 4180 CSV records.

Spark's CSV reader silently repairs stray and unclosed quotes. These expressions detect malformed
lines instead, so they can be quarantined. All unbounded quantifiers are possessive to avoid
backtracking and stack overflows on long fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null", "None")

# Column types, ordered from narrowest to widest.
FIELD_TYPES = ("bigint", "double", "string")

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_csv_record(line: Column) -> Column:
    """Parse a line into unquoted fields. Return null unless it is exactly one well-formed record."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    return F.when(is_plain, F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(fields, _unquote)
    )


def null_if_missing(field: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~field.isin(*markers), field)


def infer_type_index(value: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest type that fits the value, or null for null input."""
    return (
        F.when(value.rlike(_INTEGER_PATTERN), 0)
        .when(value.rlike(_DECIMAL_PATTERN), 1)
        .when(value.isNotNull(), 2)
    )

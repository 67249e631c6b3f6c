"""Tokenization and normalization of genre strings, keyword lists, titles and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a sequence of two or more Unicode letters, numbers or underscores.
# Java's \w would match ASCII only.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

_RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\) *\z"


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase terms, preserving order and duplicates. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0
    )


def signature(term_list: Column | str) -> Column:
    """Sort terms and join them with spaces. Signatures are equal if and only if the term counts are equal."""
    return F.array_join(F.sort_array(term_list), " ")


def signature_terms(signature_text: Column | str) -> Column:
    """Split a signature back into its sorted terms."""
    return F.array_remove(F.split(signature_text, " "), "")


def split_genres(genres: Column | str) -> Column:
    """Split a pipe-delimited list into distinct lowercase genres. Names such as ``Sci-Fi`` are not split."""
    normalized = F.transform(
        F.split(genres, r"\|"), lambda genre: F.lower(F.trim(genre))
    )
    return F.array_distinct(F.array_remove(normalized, ""))


def normalize_title(title: Column | str) -> Column:
    """Lowercase a title and strip its release year and all non-alphanumeric characters."""
    return F.regexp_replace(
        F.lower(title), rf"{_RELEASE_YEAR_PATTERN}|[^\p{{L}}\p{{N}}]", ""
    )


def extract_release_year(title: Column | str) -> Column:
    """Extract the parenthesized year at the end of a title, or null if there is none."""
    return F.regexp_extract(title, _RELEASE_YEAR_PATTERN, 1).try_cast("int")

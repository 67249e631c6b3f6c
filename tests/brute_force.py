"""Pure Python reference implementations of term counting, scoring and ranking, using exact arithmetic."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction


def counts(text: str | None) -> Counter:
    return Counter(re.findall(r"\w{2,}", (text or "").lower()))


def squared_cosine_similarity(left: Counter, right: Counter) -> Fraction:
    dot = sum(count * right[term] for term, count in left.items())
    squared_norms = [
        sum(count * count for count in vector.values()) for vector in (left, right)
    ]
    return (
        Fraction(dot * dot, squared_norms[0] * squared_norms[1]) if dot else Fraction(0)
    )


def rank_by_similarity(
    query: Counter, vectors: list[Counter]
) -> list[tuple[int, float]]:
    """Return all (index, score) pairs by descending cosine similarity, breaking ties by input order."""
    squared = [squared_cosine_similarity(query, vector) for vector in vectors]
    return [
        (index, float(squared[index]) ** 0.5)
        for index in sorted(range(len(vectors)), key=lambda i: -squared[i])
    ]

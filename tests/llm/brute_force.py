"""Brute-force reference implementations of the corpus operators, used to verify their results."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np

_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)
_LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def sha256(value: bytes | Iterable) -> str:
    """Return the SHA-256 hex digest of raw bytes or of comma-joined values."""
    return hashlib.sha256(
        value if isinstance(value, bytes) else ",".join(map(str, value)).encode()
    ).hexdigest()


def words(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def get_ngrams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    """Return all n-grams. A non-empty input with fewer than ``n`` tokens yields one tuple of all its tokens."""
    return (
        [tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, 1))]
        if tokens
        else []
    )


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (kind, match, min_length)
        for kind, pattern, min_length in _SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span(1))
        for kind, match, min_length in matches
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def phrase_places(text: str | None) -> list[tuple[int, str]]:
    tokens = words(text)
    return sorted(
        (position, label)
        for phrase, label in _LICENSE_PHRASES.items()
        for position, ngram in enumerate(get_ngrams(tokens, len(phrase.split())))
        if " ".join(ngram) == phrase
    )


def find_contamination(
    text: str | None, benchmark_items: list[tuple], ngram_size: int
) -> tuple[list[int], list[int]]:
    """Return the contaminated word positions and the IDs of the matching benchmark items."""
    tokens = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        for ngram in get_ngrams(words(item_text), ngram_size):
            for start in range(len(tokens)):
                if tuple(tokens[start : start + len(ngram)]) == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
    return sorted(matched_positions), sorted(matched_ids - {None})


def remove_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Deduplicate substrings in input order, returning each text's removed spans and remaining bytes."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                remaining_bytes,
            )
        )
    return results


def find_connected_components(
    texts: list[str | None], shingle_size: int, threshold_percent: int
) -> list[tuple[int, int]]:
    """Return each text's distinct shingle count and the lowest index in its Jaccard similarity component."""
    shingle_sets = [
        set(get_ngrams(words(text, r"[^\x20\x09-\x0D]+"), shingle_size))
        for text in texts
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            component_ids[a] != component_ids[b]
            and shingle_sets[a]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return list(zip(map(len, shingle_sets), component_ids))


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_ids: Iterable[int], k: int
) -> list[tuple[int, int, int, float]]:
    """Return the exact top ``k`` by inner product as ``(query_id, rank, vec_id, score)``, rounding inputs to float32."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    neighbours = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_indices = [
            index
            for index in np.lexsort((ids, -scores))[: k + 1]
            if ids[index] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, int(ids[index]), float(scores[index]))
            for rank, index in enumerate(top_indices, 1)
        ]
    return neighbours

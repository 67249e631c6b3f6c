"""Suffix array construction for one shard of bytes by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003)."""

from __future__ import annotations

import numpy as np

from reelkin.llm.arrays import sliding_uint64, lengths_to_offsets


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by at least their first ``depth`` bytes."""
    text = np.frombuffer(data, np.uint8)
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    # A suffix is S-type (smaller than the next suffix) if its leading run of equal bytes is followed by a larger byte.
    is_s_type_run = np.append(text[run_ends] < text[run_ends + 1], False)
    is_s_type = np.repeat(
        is_s_type_run, np.diff(run_ends, prepend=-1, append=len(text) - 1)
    )
    return _induced_sort(
        text, is_s_type, _radix_sort(data, np.flatnonzero(is_s_type), depth)
    )


def _radix_sort(data: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by as many leading bytes as fit in a 64-bit key, then break ties using the following bytes."""
    blocks = sliding_uint64(data, ">", depth)
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        width = (64 - int(group_ids[-1]).bit_length()) // 8
        unsorted = suffixes[tied]
        keys = group_ids << 8 * width | blocks[unsorted + offset] >> 64 - 8 * width
        order = np.argsort(keys)
        suffixes[tied], keys = unsorted[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        group_ids = np.cumsum(is_boundary[still_tied], dtype=np.uint64)
        offset = offset + width
    return suffixes


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, s_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the full suffix order from the sorted S-type suffixes.

    First-byte buckets are scanned in ascending order. Each suffix with an L-type predecessor enqueues it in the
    predecessor's bucket. Within a bucket, L-type suffixes come before S-type suffixes.
    """
    has_l_type_predecessor = np.append(False, ~is_s_type[:-1])
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    queues[text[-1]].append(np.array([len(text) - 1]))
    sorted_parts = []

    def scan(suffixes: np.ndarray) -> None:
        sorted_parts.append(suffixes)
        induced = suffixes[has_l_type_predecessor[suffixes]] - 1
        first_bytes = text[induced]
        induced = induced[np.argsort(first_bytes, kind="stable")]
        counts = np.bincount(first_bytes)
        starts = lengths_to_offsets(counts).tolist()
        for byte in np.flatnonzero(counts).tolist():
            queues[byte].append(induced[starts[byte] : starts[byte + 1]])

    bucket_offsets = np.searchsorted(text[s_suffixes], np.arange(257))
    for bucket in np.flatnonzero(np.bincount(text)):
        while queues[bucket]:
            queued, queues[bucket] = queues[bucket], []
            scan(np.concatenate(queued))
        scan(s_suffixes[bucket_offsets[bucket] : bucket_offsets[bucket + 1]])
    return np.concatenate(sorted_parts)


def compute_lcp_array(data: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with the previous one, capped at ``depth`` bytes."""
    blocks = sliding_uint64(data, "<", depth)
    lcp = np.zeros(len(suffix_array), np.int64)
    active = np.arange(1, len(suffix_array))
    left, right = suffix_array[:-1], suffix_array[1:]
    max_lengths = len(data) - np.maximum(left, right)
    for offset in range(0, depth, 8):
        diff_bits = blocks[offset:][left] ^ blocks[offset:][right]
        lcp[active] = offset + (
            np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
        ).astype(np.int64)
        matching = np.flatnonzero(diff_bits == 0)
        active = active[matching]
        left = left[matching]
        right = right[matching]
    lcp[1:] = np.minimum(lcp[1:], max_lengths)
    return np.minimum(lcp, depth)

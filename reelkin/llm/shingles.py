"""Word shingle sets, with the prefix and bitmap filters used to prune most candidate pairs."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelkin.llm.arrays import (
    binary_array,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from reelkin.llm.words import NON_WHITESPACE, TokenizedBatch

# Number of hash buckets used to count shingle frequencies.
NUM_COUNTERS = 1 << 22
_SHINGLES_PER_BITMAP_WORD = 32
# A token's rank is its frequency tier followed by this many hash bits.
_RANK_BITS = 58
# Chosen so that a typical text has slightly more early tokens than prefix tokens.
_EARLY_PERCENT_OF_PREFIX = 125


def counter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes % NUM_COUNTERS).view(np.int64)


def _sort_within_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    return values


def _build_bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a bitmap per set by flipping one bit per token. The width is a power of two, at least two bits per token."""
    widths = 1 << np.ceil(
        np.log2(np.diff(offsets) // _SHINGLES_PER_BITMAP_WORD + 1)
    ).astype(np.int64)
    starts = lengths_to_offsets(widths)
    set_indices = offsets_to_segment_ids(offsets)
    bit_indices = 64 * starts[set_indices] + (
        hashes.view(np.int64) & 64 * widths[set_indices] - 1
    )
    return list_array(
        np.packbits(np.bincount(bit_indices, minlength=64 * starts[-1]) & 1).view(
            np.int64
        ),
        starts,
    )


@dataclass(frozen=True)
class Shingling:
    """Represents texts as sets of ``size``-word shingles, with an inclusive Jaccard threshold of ``percent``."""

    size: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.size < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity lies between 1 and 100 percent."
            )

    @property
    def early_ranks(self) -> int:
        """Rank cutoff in the first ordering. Tokens ranked below it count as early."""
        return (_EARLY_PERCENT_OF_PREFIX * (100 - self.percent) << _RANK_BITS) // 100**2

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 64-bit hashes of each text's distinct shingles, and per-text offsets into it."""
        words = TokenizedBatch(texts, NON_WHITESPACE)
        shingle_starts, hashes = words.grams(self.size)
        short_texts = np.flatnonzero((words.counts > 0) & (words.counts < self.size))
        lengths = words.counts[short_texts]
        positional_hashes = mix64(
            words.hashes[concat_ranges(words.offsets[short_texts], lengths)]
            + concat_ranges(1, lengths).view(np.uint64)
        )
        insert_at = np.searchsorted(shingle_starts, words.offsets[short_texts])
        hashes = np.insert(
            hashes,
            insert_at,
            np.add.reduceat(positional_hashes, lengths_to_offsets(lengths)[:-1]),
        )
        text_indices = np.insert(words.owners[shingle_starts], insert_at, short_texts)
        text_range = np.arange(len(texts) + 1)
        distinct = find_run_starts(
            _sort_within_segments(hashes, np.searchsorted(text_indices, text_range)),
            text_indices,
        )
        return hashes[distinct], np.searchsorted(text_indices[distinct], text_range)

    def _prefixes(
        self,
        ranks: np.ndarray,
        offsets: np.ndarray,
        min_length: np.ndarray | int,
        dtype: type,
    ) -> pa.Array:
        """Return each set's lowest-ranked tokens, at least enough to guarantee that similar sets share one."""
        sizes = np.diff(offsets)
        lengths = np.clip(sizes * (100 - self.percent) // 100 + 1, min_length, sizes)
        prefix_ranks = _sort_within_segments(ranks, offsets)[
            concat_ranges(offsets[:-1], lengths)
        ]
        return list_array(prefix_ranks.astype(dtype), lengths_to_offsets(lengths))

    def profiles(
        self, texts: pa.Array, tiers: np.ndarray, num_orderings: int
    ) -> pa.Array:
        """Return the ``size``, 128-bit ``digest`` and ``bitmap`` of each text's set, plus one prefix per ordering.

        Every ordering puts rarer tiers first and uses a different permutation within each tier. In the first
        ordering, the prefix also includes all ``early`` tokens, so a join on it counts them exactly.
        The other orderings are only used for pairwise comparison, where 32 bits per token are enough.
        """
        hashes, offsets = self.hashed_sets(texts)
        sums = [
            np.diff(np.cumsum(np.append(np.uint64(0), terms))[offsets])
            for terms in (hashes, mix64(~hashes))
        ]
        digests = binary_array(
            np.stack(sums, axis=1).tobytes(), 16 * np.arange(len(offsets))
        )
        fields = {
            "size": np.diff(offsets),
            "digest": digests,
            "bitmap": _build_bitmaps(hashes, offsets),
        }

        tier_bits = tiers[counter_indices(hashes)].astype(np.uint64) << _RANK_BITS
        first_ranks, *other_ranks = (
            tier_bits | mix64(hashes + np.uint64(ordering)) >> 64 - _RANK_BITS
            for ordering in range(num_orderings)
        )
        fields["early"] = np.diff(
            lengths_to_offsets(first_ranks < self.early_ranks)[offsets]
        )
        fields["prefix_0"] = self._prefixes(
            first_ranks, offsets, fields["early"], np.int64
        )
        for ordering, ranks in enumerate(other_ranks, 1):
            fields[f"prefix_{ordering}"] = self._prefixes(ranks, offsets, 0, np.int32)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.size, len(words)))))
        )

    def are_similar(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity, computed on words rather than hashes, meets the threshold."""
        left_set = self._exact_set(left)
        right_set = self._exact_set(right)
        overlap = len(left_set & right_set)
        return 100 * overlap >= self.percent * (
            len(left_set) + len(right_set) - overlap
        )

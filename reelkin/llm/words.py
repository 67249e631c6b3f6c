"""Vectorised word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from reelkin.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    flatten_to_bytes,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))


def _build_byte_classes(*groups: bytes) -> bytes:
    """Build a lookup table from each byte to its 1-based group index, or 0 for separators."""
    return bytes(
        next((class_id for class_id, group in enumerate(groups, 1) if byte in group), 0)
        for byte in range(256)
    )


# A word is a maximal run of bytes of the same class. All non-ASCII bytes count as letters.
ALPHANUMERIC = _build_byte_classes(_LETTERS + string.digits.encode())
NON_WHITESPACE = _build_byte_classes(
    bytes(range(256)).translate(None, string.whitespace.encode())
)
WITH_PUNCTUATION = _build_byte_classes(
    _LETTERS, string.digits.encode(), string.punctuation.encode(), b"\n"
)


class TokenizedBatch:
    """The words of a batch of texts, in order and with A-Z lower-cased. Null texts have no words.

    ``hashes`` holds a 64-bit hash per word. ``offsets`` delimits the words of each text, ``counts`` holds
    the word count per text, and ``owners`` holds the text index of each word.
    """

    def __init__(self, texts: pa.Array, kinds: bytes):
        data, text_offsets = flatten_to_bytes(texts)
        self._data = data.lower()
        byte_classes = np.frombuffer(
            b"\0" + self._data.translate(kinds) + b"\0", np.uint8
        )
        is_boundary = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        self._starts = np.flatnonzero(is_boundary & (byte_classes[1:] != 0))
        self._lengths = (
            np.flatnonzero(is_boundary & (byte_classes[:-1] != 0)) - self._starts
        )
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = offsets_to_segment_ids(self.offsets)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        """Hash each word by mixing and summing its eight-byte blocks. Most words fit in one block."""
        blocks = sliding_uint64(self._data)
        starts = self._starts
        lengths = self._lengths
        hashes = (
            mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        num_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, num_extra_blocks)
        block = (
            blocks[starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(block) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(num_extra_blocks)[:-1],
        )
        return mix64(hashes)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word's index and the hash of every n-gram that lies within a single text."""
        count = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:count]
        for offset in range(1, n):
            hashes = hashes * GOLDEN_RATIO_64 + self.hashes[offset : offset + count]
        starts = np.flatnonzero(self.owners[:count] == self.owners[n - 1 :])
        return starts, mix64(hashes[starts])

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary array."""
        lengths = self._lengths[indices]
        data = np.frombuffer(self._data, np.uint8)[
            concat_ranges(self._starts[indices], lengths)
        ]
        return binary_array(data, lengths_to_offsets(lengths))

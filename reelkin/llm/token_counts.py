"""BPE token counting with finite-state transducers, without applying merges or materialising tokens.

One transducer pre-tokenizes a text into pieces (see :mod:`reelkin.llm.pieces`). A second one consumes the
bytes of a piece. Its state is the suffix whose tokenization later bytes can still change, and each transition
emits the number of tokens it finalises. The state space is too large to enumerate, so transitions are
compiled lazily. Long pieces are processed in independent chunks, whose state maps are composed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import lengths_to_offsets, broadcast_value, sliced_udf
from reelkin.llm.pieces import PreTokenizer, compile_splitter
from reelkin.llm.vocabulary import Vocabulary

# Pieces are deduplicated within a slice, so larger slices save work.
_SLICE_BYTES = 1 << 21
_CHUNK_BYTES = 64
# A worker clears its transition cache above this size. This never affects results.
_MAX_TRANSITIONS = 700_000
# States are multiples of 256. The low byte holds the input byte in a transition's key, the token count in its value.
_START, _LOW = 0, 255

# Maps a chunk's start state to (end state, number of tokens emitted).
StateMap = dict[int, tuple[int, int]]


class _MergeRules:
    """Determines which tokens can be adjacent, using only the merge ranks."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = {bytes([byte]): (-1, b"", b"") for byte in range(256)}
        if len({left + right for left, right in vocabulary.merges}) < len(
            vocabulary.merges
        ):
            raise ValueError("Every token must be the result of one merge only.")
        for rank, (left, right) in enumerate(vocabulary.merges):
            if (
                left in self.tokens
                and right in self.tokens
                and self.stay_apart(left, right)
            ):
                self.tokens[left + right] = (rank, left, right)
        self.beginnings = {
            token[:end] for token in self.tokens for end in range(len(token))
        }

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return True if no merge crosses the boundary of two tokens, checked by undoing their merges in reverse."""
        tokens, rank_limit = self.tokens, math.inf
        while True:
            cross_merge = tokens.get(left + right)
            if cross_merge and cross_merge[0] < rank_limit and cross_merge[1] == left:
                return False
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                tokens[left],
                tokens[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_prefix:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True


def _count_tokens_up_to(last_token_lengths: bytes, end: int) -> int:
    count = 0
    while end:
        count = count + 1
        end = end - last_token_lengths[end - 1]
    return count


class CountingTransducer:
    """Deterministic transducer that maps the bytes of a piece to its token count."""

    def __init__(self, vocabulary: Vocabulary, pre_tokenizer: PreTokenizer):
        self._merges = _MergeRules(vocabulary)
        self._splitter = pre_tokenizer
        self._specials = vocabulary.specials
        self._forget()

    def _forget(self) -> None:
        self._transitions: dict[int, int] = {}
        self._states = {b"": _START}
        # Per state: the pending tail, the last token's length for each of its prefixes, and its token count.
        self._tails, self._last_lengths, self._final_counts = [b""], [b""], [0]

    def _compile(self, state: int, byte: int) -> int:
        """Compute and cache one transition.

        A token sequence is the BPE encoding if and only if no merge crosses an adjacent pair, which uniquely
        determines the new last token. For any further input, a token will start at a position where the rest
        of the tail is a token prefix. Everything before the last boundary shared by those positions is final.
        """
        merges = self._merges
        tail = self._tails[state >> 8] + bytes([byte])
        lengths = self._last_lengths[state >> 8]
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        for start, token in enumerate(suffixes):
            if token in merges.tokens:
                if not start or merges.stay_apart(
                    tail[start - lengths[start - 1] : start], token
                ):
                    break
        lengths += bytes([len(token)])

        boundaries = {
            start
            for start, suffix in enumerate(suffixes)
            if suffix in merges.beginnings
        }
        while len(boundaries) > 1:
            boundaries.remove(last := max(boundaries))
            boundaries.add(last - lengths[last - 1])
        boundary = boundaries.pop()
        transition = self._state_of(
            suffixes[boundary], lengths[boundary:]
        ) + _count_tokens_up_to(lengths, boundary)
        self._transitions[state + byte] = transition
        return transition

    def _state_of(self, tail: bytes, last_token_lengths: bytes) -> int:
        if tail not in self._states:
            self._states[tail] = len(self._tails) << 8
            self._tails.append(tail)
            self._last_lengths.append(last_token_lengths)
            self._final_counts.append(
                _count_tokens_up_to(last_token_lengths, len(tail))
            )
        return self._states[tail]

    def _read(self, state: int, chunk: bytes) -> tuple[int, int]:
        get_cached, count = self._transitions.get, 0
        for byte in chunk:
            transition = get_cached(state + byte) or self._compile(state, byte)
            emitted = transition & _LOW
            state = transition - emitted
            count = count + emitted
        return state, count

    def _state_maps(self, chunks: list[bytes]) -> list[StateMap]:
        """Build each chunk's state map over all end states of its predecessors. Identical chunks share a map."""
        successors = defaultdict(set)
        maps = defaultdict(dict)
        for chunk, successor in pairwise(chunks):
            successors[chunk].add(successor)
        worklist = [(chunks[0], _START)]
        while worklist:
            chunk, state = worklist.pop()
            if state not in maps[chunk]:
                maps[chunk][state] = self._read(state, chunk)
                worklist += [
                    (successor, maps[chunk][state][0])
                    for successor in successors[chunk]
                ]
        return [maps[chunk] for chunk in chunks]

    def _read_in_chunks(self, piece: bytes) -> tuple[int, int]:
        """Tree-reduce the chunks' state maps. A total needs only this up-sweep phase of a prefix scan."""
        maps = self._state_maps(
            [
                piece[start : start + _CHUNK_BYTES]
                for start in range(0, len(piece), _CHUNK_BYTES)
            ]
        )
        while len(maps) > 1:
            maps = [*map(_compose, maps[::2], maps[1::2]), *maps[len(maps) // 2 * 2 :]]
        return maps[0][_START]

    def _count_piece(self, piece: bytes) -> int:
        if piece in self._specials:
            return 1
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._forget()
        state, count = (
            self._read(_START, piece)
            if len(piece) <= _CHUNK_BYTES
            else self._read_in_chunks(piece)
        )
        return count + self._final_counts[state >> 8]

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text in a batch. Texts must be valid UTF-8."""
        pieces, pieces_per_text = self._splitter.split(texts)
        pieces = pieces.dictionary_encode()
        counts = np.fromiter(
            map(self._count_piece, pieces.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return pa.array(
            np.diff(
                lengths_to_offsets(counts[pieces.indices.to_numpy()])[
                    lengths_to_offsets(pieces_per_text)
                ]
            )
        )


def _compose(first: StateMap, second: StateMap) -> StateMap:
    return {
        state: (second[mid_state][0], count + second[mid_state][1])
        for state, (mid_state, count) in first.items()
    }


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, output_col: str = "n_tokens"
) -> DataFrame:
    """Add the token count of each row's full ``text``, in a single pass without a shuffle.

    Null and empty texts have zero tokens. A special token counts as one, and invalid UTF-8 bytes are
    treated as U+FFFD. Other columns are preserved; an existing ``output_col`` is overwritten.
    """
    get_transducer = broadcast_value(
        documents.sparkSession,
        CountingTransducer(vocabulary, compile_splitter(vocabulary.specials)),
    )
    count_udf = sliced_udf(
        lambda texts: get_transducer().count(texts), "bigint", _SLICE_BYTES
    )
    return documents.withColumn(output_col, count_udf(F.make_valid_utf8("text")))

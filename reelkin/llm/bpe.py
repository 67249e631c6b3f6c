"""Byte-level BPE encoding and decoding, each in a single pass without a shuffle."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    list_array,
    lengths_to_offsets,
    limit_arrow_batch_size,
    broadcast_value,
    sliced_udf,
)
from reelkin.llm.pieces import PreTokenizer, compile_splitter
from reelkin.llm.vocabulary import Vocabulary

# Pieces are deduplicated within a slice before merging, so larger slices save work.
_SLICE_BYTES = 1 << 20
# Limits for the per-worker cache of merged pieces. They do not affect results.
_MAX_CACHED_PIECES = 250_000
_MAX_CACHED_PIECE_BYTES = 32
_TOMBSTONE = -1


class _Encoder:
    def __init__(self, vocabulary: Vocabulary, splitter: PreTokenizer):
        ids = vocabulary.ids
        self._splitter = splitter
        self._specials = vocabulary.specials
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        # Merge ranks are 1-based and indexed as [left][right]. The last entry handles _TOMBSTONE lookups.
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(ids.values()) + 2)]
        self._merged = [_TOMBSTONE]
        for rank, (left, right) in enumerate(vocabulary.merges, 1):
            self._ranks[ids[left]][ids[right]] = rank
            self._merged.append(ids[left + right])
        self._can_join = np.zeros(1 << 16, bool)
        self._can_join[
            [
                a << 8 | b
                for token in (*ids, *self._specials)
                for a, b in pairwise(token)
            ]
        ] = True
        self._remembered: dict[bytes, bytes] = {}

    def _merge(self, piece: bytes) -> list[int]:
        """Apply merges in rank order, leftmost first, to a doubly linked list of the piece's symbols.

        The heap uses lazy deletion: entries whose symbols have changed are skipped when popped.
        """
        # One trailing sentinel terminates both ends of the list, since index -1 wraps around to it.
        symbols = [*map(self._byte_ids.__getitem__, piece), _TOMBSTONE]
        size = len(piece)
        ranks = self._ranks
        prev_pos = [*range(-1, size)]
        next_pos = [*range(1, size + 1)]
        # Each heap entry is packed into one integer that sorts by rank, then by position.
        heap = [
            rank * size + i
            for i in range(size - 1)
            if (rank := ranks[symbols[i]].get(symbols[i + 1]))
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, pos = entry // size, entry % size
            removed_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[removed_pos]) != rank:
                continue
            symbols[pos] = merged = self._merged[rank]
            symbols[removed_pos] = _TOMBSTONE
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if rank := ranks[symbols[left]].get(merged):
                heappush(heap, rank * size + left)
            if rank := ranks[merged].get(symbols[right]):
                heappush(heap, rank * size + pos)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    def _packed_ids(self, piece: bytes) -> bytes:
        packed = array(
            "i",
            [self._specials[piece]] if piece in self._specials else self._merge(piece),
        ).tobytes()
        if len(self._remembered) >= _MAX_CACHED_PIECES:
            # Evict the newest entry, since frequent pieces tend to be cached early.
            self._remembered.popitem()
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self._remembered[piece] = packed
        return packed

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize, then split at byte pairs that occur in no token, since shorter pieces repeat more often."""
        pieces, counts = self._splitter.split(texts)
        data, offsets = flatten_to_bytes(pieces)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._can_join.take(
            np.ndarray(max(len(data) - 1, 0), ">u2", data, strides=(1,))
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries), np.diff(
            np.searchsorted(boundaries, offsets[lengths_to_offsets(counts)])
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces, counts = self._split(texts)
        pieces = pieces.dictionary_encode()
        get_cached = self._remembered.get
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            [get_cached(piece) or self._packed_ids(piece) for piece in distinct],
            pa.large_binary(),
        )
        ids, offsets = flatten_to_bytes(packed.take(pieces.indices))
        return list_array(
            np.frombuffer(ids, np.int32), offsets[lengths_to_offsets(counts)] // 4
        )


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary.ids | vocabulary.specials).items()
        }
        self._unknown = max(id_to_token) + 1
        self._tokens = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(self._unknown + 1)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into the concatenated bytes of its tokens."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        data, offsets = flatten_to_bytes(
            self._tokens.take(
                np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
            )
        )
        return binary_array(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )


def _broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], _Encoder]:
    limit_arrow_batch_size(spark)
    return broadcast_value(
        spark, _Encoder(vocabulary, compile_splitter(vocabulary.specials))
    )


def _decode_utf8(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))


def encode(
    documents: DataFrame, vocabulary: Vocabulary, output_col: str = "ids"
) -> DataFrame:
    """Add a column of token ids for each row's full ``text``, without BOS or EOS tokens.

    Null and empty texts yield an empty list. Special token strings map to their special token ids, and invalid
    UTF-8 is read as U+FFFD. Other columns pass through; an existing ``output_col`` is overwritten.
    """
    get_encoder = _broadcast_encoder(documents.sparkSession, vocabulary)
    encode_udf = sliced_udf(
        lambda texts: get_encoder().encode(texts), "array<int>", _SLICE_BYTES
    )
    return documents.withColumn(output_col, encode_udf(F.make_valid_utf8("text")))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Add a column with the text decoded from ``ids``, including special tokens.

    A null list yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD. Other columns pass through; an existing ``output_col`` is overwritten.
    """
    get_decoder = broadcast_value(df.sparkSession, _Decoder(vocabulary))
    return df.withColumn(
        output_col,
        _decode_utf8(
            sliced_udf(lambda batch: get_decoder().decode(batch), "binary")(ids)
        ),
    )


def round_trip(
    documents: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "ids",
    decoded: str = "decoded",
) -> DataFrame:
    """Add the :func:`encode` and :func:`decode` columns in one UDF. Chaining them would make Spark encode twice."""
    get_encoder = _broadcast_encoder(documents.sparkSession, vocabulary)
    get_decoder = broadcast_value(documents.sparkSession, _Decoder(vocabulary))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoded = get_encoder().encode(texts)
        return pa.StructArray.from_arrays(
            [encoded, get_decoder().decode(encoded)], ["ids", "data"]
        )

    result = sliced_udf(encode_and_decode, "ids array<int>, data binary", _SLICE_BYTES)(
        F.make_valid_utf8("text")
    )
    return documents.withColumns(
        {ids: result["ids"], decoded: _decode_utf8(result["data"])}
    )

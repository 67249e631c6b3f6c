"""Detect benchmark contamination in a corpus using a prefix-filtered set containment join.

Each window of a benchmark item is a set of positional shingles, and a document must contain all of them to match.
The prefix filter therefore needs only one shingle as the join key, and uses the least frequent one in the corpus.
Full texts are never shuffled: the scan keeps only segments in which every shingle passes the benchmark's Bloom filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    broadcast_value,
    sliced_udf,
)
from reelkin.llm.columns import extract_words
from reelkin.llm.rows import row_key
from reelkin.llm.words import ALPHANUMERIC, TokenizedBatch
from reelkin.operators.ordering import first_per_key
from reelkin.operators.skew import LookupTable
from reelkin.sources.scratch import materialize_as_table

_SHINGLE_WORDS = 3
# The Bloom filter is fixed at 2^27 bits (16 MiB). A larger benchmark only raises the false positive rate.
_SIEVE_BITS = 27
# Split long segments after this many window start positions to bound the row size.
_STARTS_PER_SEGMENT = 64
_SCAN_SCHEMA = "n_words bigint, stretches array<struct<shingle_words:bigint,start:bigint,words:array<string>>>"


def _bloom_bit_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SIEVE_BITS)).view(np.int64)


def _item_bloom_bits(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return the Bloom filter bit indices for each item's shingles. A shorter item counts as a single shingle."""
    tokens = TokenizedBatch(texts, ALPHANUMERIC)
    item_indices = []
    bit_indices = []
    for size in range(1, shingle_size + 1):
        starts, hashes = tokens.grams(size)
        matches_size = (
            np.minimum(tokens.counts, shingle_size)[tokens.owners[starts]] == size
        )
        item_indices.append(tokens.owners[starts[matches_size]])
        bit_indices.append(_bloom_bit_indices(hashes[matches_size]))
    return _group_by_segment(
        pa.array(np.concatenate(bit_indices)), np.concatenate(item_indices), len(texts)
    )


def _group_by_segment(
    values: pa.Array, segment_ids: np.ndarray, count: int
) -> pa.Array:
    return list_array(
        values.take(np.argsort(segment_ids, kind="stable")),
        lengths_to_offsets(np.bincount(segment_ids, minlength=count)),
    )


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """Single-hash Bloom filter over the benchmark's shingles, along with its distinct window lengths."""

    bits: np.ndarray
    lengths: list[int]

    @classmethod
    def of(cls, items: DataFrame, window: int) -> _ShingleBloomFilter:
        bloom_bits_udf = sliced_udf(
            lambda texts: _item_bloom_bits(texts, min(window, _SHINGLE_WORDS)),
            "array<bigint>",
        )
        bit_indices = items.select(
            F.explode(bloom_bits_udf(F.array_join("words", " "))).alias("bit")
        )
        mask = F.call_function("shiftleft", F.lit(1), (F.col("bit") % 8).cast("int"))
        byte_masks = (
            bit_indices.groupBy(F.shiftright("bit", 3).alias("byte"))
            .agg(F.bit_or(mask).alias("mask"))
            .toArrow()
        )
        bitmap = np.zeros(1 << _SIEVE_BITS - 3, np.uint8)
        bitmap[byte_masks["byte"].to_numpy()] = byte_masks["mask"].to_numpy()
        window_lengths = (
            items.select(F.least(F.size("words"), F.lit(window))).distinct().collect()
        )
        return cls(bitmap, [length for (length,) in window_lengths])

    def _stretches(self, tokens: TokenizedBatch) -> Iterator[np.ndarray]:
        """Yield stacked shingle sizes, starts and lengths for runs of filter hits long enough to contain a window."""
        for size in {min(length, _SHINGLE_WORDS) for length in self.lengths}:
            window_lengths = [
                length for length in self.lengths if min(length, _SHINGLE_WORDS) == size
            ]
            starts, hashes = tokens.grams(size)
            bit_indices = _bloom_bit_indices(hashes)
            hit_positions = starts[
                self.bits[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1
            ]
            run_starts = find_run_starts(
                hit_positions - np.arange(len(hit_positions)),
                tokens.owners[hit_positions],
            )
            lengths = np.diff(run_starts, append=len(hit_positions)) + size - 1
            segment_counts = np.maximum(
                (lengths - min(window_lengths)) // _STARTS_PER_SEGMENT + 1, 0
            )
            offsets = concat_ranges(0, segment_counts) * _STARTS_PER_SEGMENT
            lengths = np.minimum(
                np.repeat(lengths, segment_counts) - offsets,
                _STARTS_PER_SEGMENT + max(window_lengths) - 1,
            )
            yield np.stack(
                [
                    np.full_like(lengths, size),
                    np.repeat(hit_positions[run_starts], segment_counts) + offsets,
                    lengths,
                ]
            )

    def scan(self, texts: pa.Array) -> pa.Array:
        tokens = TokenizedBatch(texts, ALPHANUMERIC)
        sizes, starts, lengths = np.hstack(
            [np.zeros((3, 0), np.int64), *self._stretches(tokens)]
        )
        doc_indices = tokens.owners[starts]
        segment_words = list_array(
            tokens.spelled(concat_ranges(starts, lengths)).cast(pa.string()),
            lengths_to_offsets(lengths),
        )
        fields = [sizes, starts - tokens.offsets[doc_indices], segment_words]
        segments = pa.StructArray.from_arrays(
            fields, ["shingle_words", "start", "words"]
        )
        segments_by_doc = _group_by_segment(segments, doc_indices, len(texts))
        return pa.StructArray.from_arrays(
            [tokens.counts, segments_by_doc], ["n_words", "stretches"]
        )


def _explode_shingles(
    sequences: DataFrame, size: Column, position_col: str
) -> DataFrame:
    """Explode ``words`` into one row per hashed ``shingle``, with its zero-based position in ``position_col``."""
    exploded = sequences.withColumn(
        position_col, F.explode(F.sequence(F.lit(0), F.size("words") - size))
    )
    return exploded.withColumn(
        "shingle", F.xxhash64(F.slice("words", F.col(position_col) + 1, size))
    )


def _prefixes(items: DataFrame, corpus_shingles: DataFrame, window: int) -> DataFrame:
    """Return each item window with its least frequent shingle, dropping windows with a shingle not in the corpus."""
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = items.withColumn(
        "words",
        F.explode(F.transform(starts, lambda start: F.slice("words", start, length))),
    )
    shingles = _explode_shingles(
        windows, F.least(F.size("words"), F.lit(_SHINGLE_WORDS)), "offset"
    )
    with_counts = (
        LookupTable(corpus_shingles.groupBy("shingle").count(), "shingle")
        .join(shingles, "left")
        .fillna({"count": 0})
    )
    rarest = first_per_key(
        with_counts, ["item_id", "words"], ["count", "shingle", "offset"]
    )
    return rarest.filter(F.col("count") > 0).select(
        "shingle", "offset", "item_id", F.col("words").alias("window")
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``(doc_id, row_key, n_words, hit_words, item_ids)`` for each document, scanning its full ``text``.

    ``benchmark`` has columns ``(item_id, text)``. A window is ``window`` consecutive words of an item, or the
    whole item if it is shorter. Matching ignores case and punctuation. ``hit_words`` contains the zero-based
    positions of words covered by any matching window, and ``item_ids`` contains the IDs of the matched items.
    Both arrays are deduplicated and sorted in ascending order.

    Null and empty texts in either input have no words. Items with a null ID contribute to ``hit_words`` but
    are omitted from ``item_ids``, and duplicate item IDs are listed once. Documents with a null or duplicate
    ID each get their own output row. Other columns are ignored.
    """
    items = benchmark.select("item_id", extract_words("text").alias("words")).filter(
        F.size("words") > 0
    )
    get_bloom_filter = broadcast_value(
        documents.sparkSession, _ShingleBloomFilter.of(items, window)
    )
    scan = sliced_udf(lambda texts: get_bloom_filter().scan(texts), _SCAN_SCHEMA)(
        F.make_valid_utf8("text")
    )
    scanned = documents.select(row_key(), scan.alias("scan"))
    scanned = materialize_as_table(
        scanned.select(
            F.monotonically_increasing_id().alias("row"), "row_key", "scan.*"
        )
    )

    corpus_shingles = _explode_shingles(
        scanned.select("row", F.inline("stretches")),
        F.col("shingle_words").cast("int"),
        "at",
    )
    lookback = F.least(F.col("at"), F.lit(window))
    context = F.slice("words", F.col("at") - lookback + 1, lookback + window)
    position = F.col("start") + F.col("at")
    corpus_shingles = corpus_shingles.select(
        "row",
        "shingle",
        position.alias("place"),
        lookback.alias("before"),
        context.alias("near"),
    )

    candidates = LookupTable(_prefixes(items, corpus_shingles, window), "shingle").join(
        corpus_shingles
    )
    start_in_context = F.col("before") - F.col("offset")
    length = F.size("window")
    in_bounds = (start_in_context >= 0) & (start_in_context + length <= F.size("near"))
    matches = candidates.filter(
        F.when(
            in_bounds, F.slice("near", start_in_context + 1, length) == F.col("window")
        )
    )

    match_start = F.col("place") - F.col("offset")
    hits = matches.groupBy("row").agg(
        F.collect_set(
            F.struct(
                match_start.alias("first"), (match_start + length - 1).alias("last")
            )
        ).alias("spans"),
        F.collect_set("item_id").alias("item_ids"),
    )
    hit_positions = F.array_distinct(
        F.flatten(
            F.transform("spans", lambda span: F.sequence(span["first"], span["last"]))
        )
    )
    return scanned.join(hits, "row", "left").select(
        "row_key.doc_id",
        "row_key",
        "n_words",
        F.sort_array(F.coalesce(hit_positions, F.array())).alias("hit_words"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
    )

"""Exact substring deduplication using suffix arrays over content-defined shards.

A window is a substring of the minimum match length. Its anchor (minimizer) is the smallest hash among its
shorter substrings. Identical windows have the same anchor, so sharding by anchor co-locates all occurrences
of a window. Consecutive windows usually share an anchor and are shuffled together as one chunk.

1. Shuffle only the anchors first. A chunk whose anchor is unique in the corpus contains no duplicates.
2. Partition the remaining chunks into shards of bounded size. Each shard's suffix array and LCP array group
   identical windows, and the earliest window in each group is the first occurrence.
3. Treat all other windows in those chunks as duplicates and remove their bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm import arrays
from reelkin.llm.rows import find_duplicate_rows
from reelkin.llm.suffix_array import compute_lcp_array, build_suffix_array
from reelkin.operators.ordering import first_per_key
from reelkin.operators.skew import LookupTable, split_hot_keys
from reelkin.sources.scratch import materialize, materialize_as_table

# Identifies and orders texts in the corpus: the id, plus a hash to break ties between texts that share an id.
_TEXT_KEY = ["id", "variant"]
_RUN_SCHEMA = "id bigint, variant int, start bigint, end bigint"
# Longer texts are passed to Python in overlapping parts of this many windows.
_WINDOWS_PER_PART = 1 << 17
_SLICE_BYTES = 1 << 17
_PIECES_PER_SHARD = 3_000


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left ^ left >> 29) * arrays.GOLDEN_RATIO_64 + right
    ) * arrays.GOLDEN_RATIO_64


@dataclass(frozen=True)
class _Chunker:
    """Splits ``(id, variant, start, data)`` rows into chunks. Each row must contain at least one window."""

    length: int
    anchor_length: int

    def _cut(self, rows: pa.RecordBatch, with_data: bool) -> pa.RecordBatch:
        """Split rows wherever the anchor changes or recurs, so no chunk contains the same window twice."""
        data, offsets = arrays.flatten_to_bytes(rows["data"])
        width = min(self.anchor_length, 8)
        hashes = (
            arrays.sliding_uint64(data)[: len(data) - width + 1] << 64 - 8 * width
        ) * arrays.GOLDEN_RATIO_64
        hashes = _widen_windows(hashes, width, self.anchor_length, _hash_pair)
        anchors = _widen_windows(
            hashes, 1, self.length - self.anchor_length + 1, np.minimum
        )

        window_stops = offsets[1:] - self.length + 1
        is_boundary = np.append(
            hashes[self.length - self.anchor_length :] == anchors, True
        )
        is_boundary[1:-1] |= anchors[1:] != anchors[:-1]
        is_boundary[offsets[:-1]] = is_boundary[window_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < window_stops[row_indices]
        row_indices, starts, ends = (
            row_indices[in_bounds],
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds],
        )

        shift = (rows["start"].to_numpy() - offsets[:-1])[row_indices]
        chunks = {name: rows[name].take(row_indices) for name in _TEXT_KEY}
        chunks |= {
            "start": starts + shift,
            "end": ends + shift,
            "anchor": anchors[starts].view(np.int64),
        }
        if with_data:
            sizes = ends - starts + self.length - 1
            chunk_bytes = np.frombuffer(data, np.uint8)[
                arrays.concat_ranges(starts, sizes)
            ]
            chunks["data"] = arrays.binary_array(
                chunk_bytes, arrays.lengths_to_offsets(sizes)
            )
        return pa.record_batch(chunks)

    def _cut_slices(
        self, rows: pa.RecordBatch, with_data: bool
    ) -> Iterator[pa.RecordBatch]:
        return (
            self._cut(rows[row_slice], with_data)
            for row_slice in arrays.slice_bounds(rows["data"], _SLICE_BYTES)
        )

    def pieces(self, rows: DataFrame) -> DataFrame:
        """Return one row per chunk with its window range ``[start, end)``, ``anchor`` and ``data``."""

        def chunk_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._cut_slices(batch, with_data=True)

        return rows.select(*_TEXT_KEY, "start", "data").mapInArrow(
            chunk_batches, f"{_RUN_SCHEMA}, anchor bigint, data binary"
        )

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return duplicate candidates: the window runs of chunks whose anchor occurs more than once."""

        def chunk_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chunks = pa.concat_batches(self._cut_slices(batch, with_data=False))
                anchors = pd.Index(chunks["anchor"].to_numpy())
                # Each batch sends an anchor to its group once. The rest are known duplicates, so salt them to avoid skew.
                salted_keys = arrays.mix64(
                    chunks["id"].to_numpy().view(np.uint64)
                ).view(np.int64) ^ np.arange(len(anchors))
                group_keys = np.where(anchors.duplicated(), salted_keys, anchors)
                chunks = chunks.drop_columns("anchor").append_column(
                    "group", group_keys
                )
                yield chunks.append_column("repeats", anchors.duplicated(keep=False))

        chunks = rows.mapInArrow(
            chunk_batches, f"{_RUN_SCHEMA}, group bigint, repeats boolean"
        )
        is_candidate = F.col("repeats") | (
            F.count("*").over(Window.partitionBy("group")) > 1
        )
        return (
            chunks.withColumn("repeats", is_candidate)
            .where("repeats")
            .select(*_TEXT_KEY, "start", "end")
        )


def _parts(texts: DataFrame, runs: Column, window_length: int) -> DataFrame:
    """Return ``(id, variant, start, data)`` rows for the bytes covered by the given window runs of each text."""

    def split_run(run: Column) -> Column:
        def build_part(start: Column) -> Column:
            size = (
                F.least(run.end - start, F.lit(_WINDOWS_PER_PART)) + window_length - 1
            )
            return F.struct(
                start.alias("start"), F.substring("data", start + 1, size).alias("data")
            )

        return F.transform(
            F.sequence(run.start, run.end - 1, F.lit(_WINDOWS_PER_PART)), build_part
        )

    return texts.select(*_TEXT_KEY, F.inline(F.flatten(F.transform(runs, split_run))))


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge and sort each text's ``runs``. Equal starts and ends cancel out, so a reversed run is subtracted."""
    boundaries = runs.groupBy(*_TEXT_KEY).agg(
        F.collect_set("start").alias("starts"), F.collect_set("end").alias("ends")
    )
    starts = F.sort_array(F.array_except("starts", "ends"))
    ends = F.sort_array(F.array_except("ends", "starts"))
    return boundaries.select(
        *_TEXT_KEY, F.zip_with(starts, ends, _span).alias("runs")
    ).where(F.size("runs") > 0)


def _span(start: Column, end: Column) -> Column:
    return F.struct(
        start.cast("bigint").alias("start"), end.cast("bigint").alias("end")
    )


def _deduplicate_chunks(rows: DataFrame, chunker: _Chunker) -> DataFrame:
    """Keep the first occurrence of each chunk. Chunks whose anchor is a hot key are re-split with longer anchors."""
    chunks = materialize_as_table(
        first_per_key(chunker.pieces(rows), ["anchor", "data"], [*_TEXT_KEY, "start"])
    )
    if chunker.anchor_length == chunker.length:
        return chunks
    regular, hot = split_hot_keys(chunks, ["anchor"])
    finer_chunker = _Chunker(
        chunker.length, min(2 * chunker.anchor_length, chunker.length)
    )
    return (
        regular
        if hot is None
        else regular.unionByName(_deduplicate_chunks(hot, finer_chunker))
    )


def _first_occurrences(chunks: DataFrame, window_length: int) -> DataFrame:
    """Return the runs of windows that do not duplicate an earlier window."""

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in (*_TEXT_KEY, "start")])
        data, offsets = arrays.flatten_to_bytes(shard["data"].combine_chunks())
        suffix_array = build_suffix_array(data, window_length)
        group_ids = np.cumsum(
            compute_lcp_array(data, suffix_array, window_length) < window_length
        )

        is_window, is_first = np.zeros((2, len(data)), bool)
        is_window[
            arrays.concat_ranges(offsets[:-1], np.diff(offsets) - window_length + 1)
        ] = True
        window_ranks = np.flatnonzero(is_window[suffix_array])
        is_first[
            np.minimum.reduceat(
                suffix_array[window_ranks],
                arrays.find_run_starts(group_ids[window_ranks]),
            )
        ] = True

        starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        chunk_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = (shard["start"].to_numpy() - offsets[:-1])[chunk_indices]
        key_columns = {name: shard[name].take(chunk_indices) for name in _TEXT_KEY}
        return pa.table(key_columns | {"start": starts + shift, "end": ends + shift})

    num_shards = max(math.ceil(chunks.count() / _PIECES_PER_SHARD), 1)
    sharded = chunks.select(
        F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).alias("shard"),
        *_TEXT_KEY,
        "start",
        "data",
    )
    return sharded.groupBy("shard").applyInArrow(search_shard, _RUN_SCHEMA)


def _covered_byte_spans(runs: Column, window_length: int) -> Column:
    """Return the maximal byte spans covered by the given sorted window runs."""
    starts, ends = runs.start, runs.end
    merged_starts = F.filter(
        starts,
        lambda start, i: (i == 0) | (start - F.get(runs, i - 1).end >= window_length),
    )
    merged_ends = F.filter(
        ends,
        lambda end, i: (i == F.size(runs) - 1)
        | (F.get(runs, i + 1).start - end >= window_length),
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: _span(start, end + window_length - 1),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the given sorted spans from ``data``. Casting to and from string preserves the bytes."""
    starts = F.array_prepend(spans.end, F.lit(0))
    ends = F.array_append(spans.start, F.length(data))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")


def remove_duplicate_substrings(
    documents: DataFrame, min_length: int = 100
) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_bytes, removed, kept)`` for every row.

    The full ``text`` is treated as UTF-8 bytes. A byte is removed if it is part of a ``min_length``-byte substring
    that also starts earlier, either in a document with a smaller id or in the same document. ``removed`` lists the
    maximal ``(start, end)`` spans of those bytes. ``kept`` holds the remaining bytes and may be cut mid-character.

    Null text is treated as empty. Null ids sort last, and different texts that share an id are ordered by hash.
    Duplicate rows count as one document and all get the same result. Other columns are ignored.
    """
    if min_length < 2:
        raise ValueError("Repeats must be at least two bytes long.")
    data = F.coalesce("text", F.lit("")).cast("binary")
    sort_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    texts = documents.select(
        "doc_id", sort_id.alias("id"), F.hash(data).alias("variant"), data.alias("data")
    )
    eligible = texts.where(F.length("data") >= min_length).drop("doc_id")
    full_run = _span(F.lit(0), F.length("data") - min_length + 1)

    # Among identical texts, only the first can contain first occurrences, so skip chunking the rest.
    digests = materialize(
        eligible.select(
            *_TEXT_KEY,
            full_run.alias("run"),
            F.unhex(F.sha2("data", 256)).alias("digest"),
        )
    )
    exact_duplicates = materialize(
        find_duplicate_rows(digests, "digest", _TEXT_KEY).select(*_TEXT_KEY, "run.*")
    )
    unique_texts = LookupTable(exact_duplicates, *_TEXT_KEY).join(eligible, "left_anti")

    chunker = _Chunker(min_length, max(min_length * 32 // 100, 1))
    candidates = materialize(
        _merge_runs(
            chunker.suspects(_parts(unique_texts, F.array(full_run), min_length))
        )
    )
    chunks = _deduplicate_chunks(
        _parts(
            LookupTable(candidates, *_TEXT_KEY).join(eligible),
            F.col("runs"),
            min_length,
        ),
        chunker,
    )
    excluded_runs = _first_occurrences(chunks, min_length).select(
        *_TEXT_KEY, "end", "start"
    )
    duplicate_runs = materialize(
        _merge_runs(
            exact_duplicates.union(
                candidates.select(*_TEXT_KEY, F.inline("runs"))
            ).union(excluded_runs)
        )
    )

    annotated = LookupTable(duplicate_runs, *_TEXT_KEY).join(texts, "left")
    annotated = annotated.withColumn(
        "removed", F.coalesce(_covered_byte_spans(F.col("runs"), min_length), F.array())
    )
    remaining = _remove_spans(F.col("data"), F.col("removed"))
    return annotated.select(
        "doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        "removed",
        remaining.alias("kept"),
    )

"""NumPy helpers for processing Arrow batches on executors in slices of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Slices of this size keep a task's working set in the CPU cache.
SLICE_BYTES = 1 << 19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run in which all keys are constant. The key arrays must have equal length."""
    is_run_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def sliding_uint64(data: bytes, byte_order: str = "<", padding: int = 0) -> np.ndarray:
    """Read a uint64 at every byte offset of the zero-padded data, including ``padding`` offsets past its end."""
    return np.ndarray(
        len(data) + padding, f"{byte_order}u8", data + bytes(padding + 8), strides=(1,)
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def slice_bounds(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts or lists into one or more slices, each under ``slice_size`` bytes or elements plus one value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = find_run_starts(
        lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // slice_size
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *starts[1:].tolist(), len(values)])
    )


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over texts or lists that applies ``func`` to one slice at a time."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[bounds]) for bounds in slice_bounds(values, slice_size)]
        )

    return F.arrow_udf(apply, return_type)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes to reduce memory use in both the JVM and Python workers.

    Plans are evaluated lazily, so the setting applies to the whole session. A user-configured value is preserved.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * SLICE_BYTES)


def broadcast_value(spark: SparkSession, value: object) -> Callable:
    """Broadcast a value of bounded size and return a getter that tasks call for the worker-local copy.

    The copy outlives the task, so anything it caches is reused by later tasks on the same worker.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_local_copy() -> object:
        cache = broadcast.value
        if "pickled" in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]

    return get_local_copy

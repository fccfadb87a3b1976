"""Flat-array views of Arrow columns, and vectorized helpers shared by the operators.

A string column is represented as one array of bytes or code points, with ``offsets`` such that
row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 generator constants (all odd).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a non-null string or binary column."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a non-null string column."""
    concatenated = str(flatten_bytes(texts)[0].data, "utf-8")
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_code_point_table(predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Evaluate an Arrow string predicate for every code point, treating surrogates as ``?``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = ord("?")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    characters = to_binary_array(data, np.append(starts, len(data))).cast(
        pa.large_string()
    )
    return predicate(characters).to_numpy(zero_copy_only=False)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values within a row."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_FACTORS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_FACTORS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of the values in each non-empty span.

    Spans are read in 8-byte blocks, so a short word takes one step rather than one per value.
    """
    data = np.concatenate(
        [np.ascontiguousarray(values).view(np.uint8), np.zeros(8, np.uint8)]
    )
    sliding_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    byte_lengths = (ends - starts) * values.itemsize
    block_counts = (byte_lengths + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    positions = np.arange(0, 8 * offsets[-1], 8) - np.repeat(
        8 * offsets[:-1], block_counts
    )
    blocks = sliding_windows[
        positions + np.repeat(starts * values.itemsize, block_counts)
    ]
    # The last block may extend past the end of its span, so shift out the extra bytes.
    blocks[offsets[1:] - 1] <<= (8 * (-byte_lengths & 7)).view(np.uint64)
    blocks += (positions + 1).view(np.uint64) * GOLDEN_GAMMA
    return mix64(
        np.add.reduceat(mix64(blocks), offsets[:-1]) + byte_lengths.view(np.uint64)
    )


def deduplicate_within_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, with the updated offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    is_first = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:-1])
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return sorted_values[unique_indices], np.searchsorted(unique_indices, offsets)

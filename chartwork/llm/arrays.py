"""NumPy views of Arrow arrays, and array utilities shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

INTERVALS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def flatten_with_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes of a string array or elements of a list array, and the row offsets."""
    if pa.types.is_list(array.type):
        sizes = array.value_lengths().fill_null(0).to_numpy()
        return array.flatten().to_numpy(), sizes_to_offsets(sizes)
    binary = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive slice sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand ranges, given by their starts and sizes, into one flat array of indices."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that split rows into runs of equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def pair_counts(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs in ascending order, with their counts. Values must be in [0, 2**31)."""
    pairs, counts = np.unique(major.astype(np.int64) << 32 | minor, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def merge_intervals(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent half-open intervals into sorted (start, stop) rows."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return np.column_stack([starts[is_gap[:-1]], stops[is_gap[1:]]])


def to_interval_array(intervals: dict[int, np.ndarray], num_rows: int) -> pa.ListArray:
    """Build ``num_rows`` rows of :data:`INTERVALS_TYPE` from the non-empty rows, keyed by ascending row index."""
    sizes = np.zeros(num_rows, np.int64)
    sizes[list(intervals)] = [
        len(row_intervals) for row_intervals in intervals.values()
    ]
    starts, stops = np.concatenate([np.empty((0, 2), np.int64), *intervals.values()]).T
    return to_list_array(
        pa.StructArray.from_arrays([starts, stops], ["start", "stop"]),
        sizes_to_offsets(sizes),
    )


def remove_intervals(data: bytes, intervals: np.ndarray) -> bytes:
    """Remove the given byte intervals, which must be disjoint and sorted."""
    boundaries = [0, *intervals.ravel().tolist(), len(data)]
    return b"".join(
        data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)

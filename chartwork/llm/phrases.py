"""Prefix-free parsing, following Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019).

A sliding window of :data:`TRIGGER_BYTES` bytes is a *trigger* when its hash is at or below a threshold.
A phrase spans from one trigger through the next, so adjacent phrases overlap by one trigger. No phrase
has an interior trigger, so the phrase suffixes are prefix-free. Corpus suffixes can therefore be ordered
by their phrase suffixes, with ties broken by the sequences of phrases that follow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chartwork.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    flatten_with_offsets,
    expand_ranges,
)

TRIGGER_BYTES = 8


@dataclass(frozen=True)
class Parse:
    """Texts concatenated in ``data`` and split into phrases, with ``offsets`` grouping the phrases by text.

    A phrase is ``data[start:stop]``. Its boundary is the start of the next phrase or the end of the text.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    boundaries: np.ndarray
    stops: np.ndarray
    hash_sums: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, spacing: int) -> Parse:
        """Parse texts of at least :data:`TRIGGER_BYTES` bytes, with a trigger about every ``spacing`` bytes."""
        data, text_offsets = flatten_with_offsets(texts)
        windows = np.ndarray(len(data) - TRIGGER_BYTES + 1, "<u8", data, strides=(1,))
        hashes = windows * np.uint64(0x9E3779B97F4A7C15)
        triggers = np.flatnonzero(hashes <= np.uint64((2**64 - 1) // spacing))
        text_ends = text_offsets[np.searchsorted(text_offsets, triggers)]
        triggers = triggers[
            (triggers + TRIGGER_BYTES <= text_ends) & ~_is_periodic(windows[triggers])
        ]

        starts = np.sort(np.concatenate([text_offsets[:-1], triggers]))
        offsets = np.searchsorted(starts, text_offsets)
        boundaries = np.append(starts[1:], len(data))
        stops = np.minimum(
            boundaries + TRIGGER_BYTES, text_offsets[1:][parent_indices(offsets)]
        )
        hash_sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes ^ (hashes >> 29), out=hash_sums[1:])
        return cls(data, text_offsets, offsets, starts, boundaries, stops, hash_sums)

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a hash of each byte range. Ranges must be at least :data:`TRIGGER_BYTES` long."""
        return (
            self.hash_sums[stops - TRIGGER_BYTES + 1] - self.hash_sums[starts]
        ).view(np.int64)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the phrases at ``indices`` as a binary array."""
        sizes = self.stops[indices] - self.starts[indices]
        buffers = (
            sizes_to_offsets(sizes).astype(np.int32),
            self.data[expand_ranges(self.starts[indices], sizes)],
        )
        return pa.Array.from_buffers(
            pa.binary(), len(indices), [None, *map(pa.py_buffer, buffers)]
        )


def _is_periodic(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose period is at most half their length.

    Using these as triggers would split repetitive text, such as a line of dashes, into many tiny phrases.
    """
    shifts = [8 * period for period in range(1, TRIGGER_BYTES // 2 + 1)]
    return np.any(
        [windows >> bits == (windows << bits) >> bits for bits in shifts], axis=0
    )

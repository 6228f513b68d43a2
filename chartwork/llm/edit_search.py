"""Search word sequences by edit distance, using locality-sensitive hashing (LSH) of random walks.

The CGK embedding of Chakraborty, Goldenberg and Koucký (2016) walks along a sequence: it emits the current
symbol, then advances or stays based on a random bit determined by the step and the symbol. Two walks
misaligned by an edit draw different bits until they realign, so a small edit distance becomes a small
Hamming distance. A few sampled steps of a walk therefore form an LSH key, as in Zhang and
Zhang, "EmbedJoin" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from chartwork.llm.arrays import pair_counts, splitmix64, expand_ranges

_SAMPLED_STEPS = 4
_TRIALS = 1000
_WALKS_PER_TRIAL = 8
_CELLS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class WalkIndex:
    """LSH index over sequences of the same ``length``, with sorted ``keys``, one per sequence and walk."""

    length: int
    walks: int
    keys: np.ndarray
    sequences: np.ndarray

    @classmethod
    def of(cls, sequences: np.ndarray, max_edits: int, recall: float) -> WalkIndex:
        """Index rows of symbols so that a window at distance ``max_edits`` is found with probability ``recall``."""
        length = sequences.shape[1]
        num_walks = estimate_num_walks(length, max_edits, recall)
        keys = walk_keys(sequences, np.arange(num_walks)).ravel()
        order = np.argsort(keys)
        return cls(
            length, num_walks, keys[order], (order // num_walks).astype(np.int32)
        )

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window starts, sequence indices) for windows that share a key with a sequence."""
        batch_size = max(1, _CELLS_PER_BATCH // self.walks)
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            keys = walk_keys(
                symbols[batch_starts[:, None] + np.arange(self.length)],
                np.arange(self.walks),
            ).ravel()
            lower_bounds = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(lower_bounds, mode="clip") == keys)
            sizes = (
                np.searchsorted(self.keys, keys[hits], side="right")
                - lower_bounds[hits]
            )
            window_starts = np.repeat(batch_starts[hits // self.walks], sizes)
            yield pair_counts(
                window_starts, self.sequences[expand_ranges(lower_bounds[hits], sizes)]
            )[:2]


def walk_keys(sequences: np.ndarray, walk_ids: np.ndarray) -> np.ndarray:
    """Compute a matrix of LSH keys with one row per sequence and one column per walk."""
    num_sequences, length = sequences.shape
    num_steps = 2 * length
    # A walk that passes the end of its sequence emits padding for the remaining steps.
    padded = np.zeros((num_sequences, num_steps), np.uint64)
    padded[:, :length] = splitmix64(sequences)
    seeds = splitmix64(walk_ids)
    step_hashes = splitmix64(seeds + np.arange(num_steps, dtype=np.uint64)[:, None]) | 1
    # Coefficient of each step's symbol in the key; 0 for steps that the walk doesn't sample.
    coefficients = np.zeros_like(step_hashes)
    for sample in range(1, _SAMPLED_STEPS + 1):
        sample_hash = splitmix64(seeds - np.uint64(sample))
        coefficients[sample_hash % num_steps, np.arange(len(walk_ids))] = (
            splitmix64(sample_hash) | 1
        )

    positions = np.repeat(
        np.arange(num_sequences)[:, None] * num_steps, len(walk_ids), axis=1
    )
    keys = np.repeat(seeds[None, :], num_sequences, axis=0)
    for step_hash, coefficient in zip(step_hashes, coefficients):
        emitted = padded.take(positions)
        keys += emitted * coefficient
        positions += (emitted * step_hash).view(np.int64) < 0
    return keys


def estimate_num_walks(length: int, num_edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` after ``num_edits`` random edits.

    The theoretical bound on the embedding's distortion is too loose for sizing an index, so walks are
    added until the target fraction of simulated pairs has collided.
    """
    if not num_edits:
        return 1
    rng = np.random.default_rng(length)
    originals, new_symbols = rng.integers(
        1 << 62, size=(2, _TRIALS, length + num_edits)
    )
    edited = originals
    columns = np.arange(length + num_edits)
    for edit in range(num_edits):
        position = rng.integers(length, size=(_TRIALS, 1))
        # From the edit position on, source indices shift by +1 (deletion), -1 (insertion) or 0 (substitution).
        shift = rng.integers(-1, 2, size=(_TRIALS, 1))
        source_indices = np.clip(
            columns + shift * (columns >= position), 0, columns[-1]
        )
        edited = np.take_along_axis(edited, source_indices, axis=1)
        edited = np.where(
            (columns == position) & (shift < 1), new_symbols[:, [edit]], edited
        )

    missed = np.stack([originals, edited])[:, :, :length]
    num_walks = 0
    while missed.shape[1] > (1 - recall) * _TRIALS:
        keys = walk_keys(
            missed.reshape(-1, length), num_walks + np.arange(_WALKS_PER_TRIAL)
        )
        missed = missed[:, np.not_equal(*np.split(keys, 2)).all(axis=1)]
        num_walks += _WALKS_PER_TRIAL
    return num_walks


def substring_edit_distance(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the exact edit distance from ``pattern`` to the closest substring of ``text``, and its end offset.

    Uses Myers's bit-parallel algorithm (1999), which stores a column of the distance matrix as bit vectors.
    """
    match_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    distance = len(pattern)
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vert_pos = full_mask
    vert_neg = 0
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best

"""Word tokenization on ASCII whitespace, and hashing of word sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chartwork.llm.arrays import to_list_array, sizes_to_offsets, expand_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# The radix of the Rabin-Karp polynomial. It is odd, so it has an inverse modulo 2**64.
_RADIX = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words, treating null as empty."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        offsets = sizes_to_offsets(tokens.value_lengths().to_numpy())
        words = cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)
        return words.respelled(words.vocabulary)

    def respelled(self, vocabulary: pa.Array) -> Words:
        """Replace the vocabulary entry by entry, dropping words that become empty."""
        empty_indices = np.flatnonzero(
            (pc.binary_length(vocabulary).to_numpy() == 0)[self.codes]
        )
        offsets = self.offsets - np.searchsorted(empty_indices, self.offsets)
        return Words(vocabulary, np.delete(self.codes, empty_indices), offsets)

    def folded(self) -> Words:
        """Case-fold the words and strip everything except letters, combining marks and digits."""
        vocab_list = to_list_array(
            self.vocabulary.cast(pa.string()), np.array([0, len(self.vocabulary)])
        )
        casefolded = pc.binary_join(vocab_list, " ")[0].as_py().casefold()
        normalized = pc.replace_substring_regex(
            pa.array([casefolded]), r"[^\pL\pM\pN ]+", ""
        )
        return self.respelled(pc.split_pattern(normalized, " ").flatten())

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, with shape ``(2, n_words)``."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocab_bytes)), "<u8"
        )
        return np.take(digests.reshape(-1, 2).T, self.codes, axis=1)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word n-gram within a text, and per-text offsets."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return expand_ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of the values in each window.

    A window's hash is the difference of two prefix sums, rescaled to be independent of its position.
    This vectorizes the rolling hash over all windows, at a cost that doesn't depend on their width.
    """

    def compute_powers(radix: int) -> np.ndarray:
        return np.cumprod(np.full(len(values), radix, np.uint64))

    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * compute_powers(_RADIX), out=prefix_sums[1:])
    return (prefix_sums[starts + widths] - prefix_sums[starts]) * compute_powers(
        pow(_RADIX, -1, 2**64)
    )[starts]


def word_starts(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))

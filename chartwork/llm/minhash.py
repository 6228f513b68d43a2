"""Word shingling, MinHash sketches, and the match thresholds used to prune candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from chartwork.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
    splitmix64,
    expand_ranges,
)
from chartwork.llm.tasks import make_text_udf
from chartwork.llm.words import Words, rabin_karp


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for the MinHash LSH search.

    Two documents are linked if their sets of ``shingle_words``-word shingles, compared exactly, have a
    Jaccard similarity of at least ``threshold``. A shorter text forms a single shingle. A candidate pair
    is pruned when its probability of being a link falls below ``tolerance``. With the defaults, the false
    negative rate is about 1 in 10**8 at the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_values: int = 5
    tolerance: float = 1e-9

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to keep the probability of missing a link below ``tolerance``."""
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-(self.threshold**self.band_values))
        )

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum matches among ``n_compared`` MinHash values for a pair to pass pruning.

        Only one byte of each value is compared, so unequal values collide with probability 1/256. Under
        a uniform prior, the posterior probability that the match rate is at least ``rate`` after m matches
        equals the binomial CDF at m for ``n_compared`` + 1 trials at that rate.
        """
        rate = self.threshold + (1 - self.threshold) / 256
        trials = n_compared + 1
        probabilities = (
            math.exp(
                math.log(math.comb(trials, m))
                + m * math.log(rate)
                + (trials - m) * math.log1p(-rate)
            )
            for m in range(n_compared)
        )
        return sum(
            posterior < self.tolerance for posterior in accumulate(probabilities)
        )


def compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, a shingle set ``digest`` and its MinHash signature.

    ``digest`` is null if there are no shingles. ``buckets`` holds one hash per LSH band, and ``minima``
    holds one byte of each MinHash value.
    """
    sketch_udf = make_text_udf(
        partial(_minhash, similarity=similarity),
        "struct<digest: binary, n_shingles: bigint, buckets: array<bigint>, minima: binary>",
    )
    return texts.withColumn("sketch", sketch_udf("text")).select("doc_id", "sketch.*")


def compute_shingles(
    texts: DataFrame, doc_ids: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``doc_id`` in ``doc_ids`` with an array of its distinct hashed ``shingles``."""

    def hash_shingles(chunk: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(chunk, similarity.shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    selected_texts = texts.join(
        doc_ids.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return selected_texts.select(
        "doc_id",
        make_text_udf(hash_shingles, "array<bigint>")("text").alias("shingles"),
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and the per-text offsets."""
    words = Words.of(texts)
    sizes = np.diff(words.offsets)
    counts = np.maximum(sizes - width + 1, sizes > 0)
    starts = expand_ranges(words.offsets[:-1], counts)
    widths = np.repeat(np.minimum(sizes, width), counts)
    shingles = rabin_karp(words.hashes()[0], starts, widths)
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_offsets = run_offsets(shingles, parent_indices(offsets))
    return shingles[distinct_offsets[:-1]], np.searchsorted(distinct_offsets, offsets)


def _minhash(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    shingles, offsets = _shingle_sets(texts, similarity.shingle_words)
    non_empty = np.flatnonzero(np.diff(offsets))
    # Multiplying by an odd number permutes the odd numbers modulo 2**32.
    odd_hashes = (splitmix64(shingles) >> 32).astype(np.uint32) | 1
    multipliers = (
        splitmix64(np.arange(similarity.bands * similarity.band_values)).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.zeros((len(texts), len(multipliers)), np.uint64)
    for i, multiplier in enumerate(multipliers):
        signatures[non_empty, i] = np.minimum.reduceat(
            odd_hashes * multiplier, offsets[non_empty]
        )
    signatures = splitmix64(signatures << 32 | multipliers)
    buckets = signatures.reshape(-1, similarity.band_values).sum(axis=1).view(np.int64)
    shingle_sets = (shingles[start:stop] for start, stop in pairwise(offsets.tolist()))
    fields = {
        "digest": pa.array(
            [xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets],
            pa.binary(),
        ),
        "n_shingles": np.diff(offsets),
        "buckets": to_list_array(buckets, np.arange(len(texts) + 1) * similarity.bands),
        "minima": to_binary_array(signatures.astype(np.uint8)),
    }
    return pa.record_batch(fields).to_struct_array()

"""Remove passages that appear in an earlier document, using Rabin-Karp hashes of word windows.

Every window gets two independent 64-bit hashes. One selects its bucket and the other is compared within
the bucket. Bucket size is bounded, so the probability of a false match for a window, about one in
10**13, does not grow with the corpus.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chartwork.llm.arrays import (
    INTERVALS_TYPE,
    to_interval_array,
    merge_intervals,
    flatten_with_offsets,
    remove_intervals,
)
from chartwork.llm.fingerprints import TextFingerprints, repeated_fingerprints
from chartwork.llm.frames import pack_row, deduplicate_by_doc_id, unpack_row
from chartwork.llm.tasks import make_text_udf
from chartwork.llm.words import Words, rabin_karp, word_starts

_BYTES_PER_WORD = 6


def remove_repeated_windows(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller ID.

    Words are compared exactly, and windows are matched against the original input. Returns the
    documents with their deduplicated ``text`` and these columns, which replace any of the same name:

    - ``n_words``: the word count before removal.
    - ``n_removed``: the number of words removed. Only the whitespace after a removed word is dropped.
    - ``removed``: the maximal removed intervals, as zero-based word offsets with exclusive ``stop``.

    Null texts, texts shorter than a window and rows with a null ID pass through unchanged and do not
    affect other rows. Rows are deduplicated by ID, keeping the lexicographically greatest text.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    documents = deduplicate_by_doc_id(documents)
    repeated = repeated_fingerprints(
        documents,
        partial(_hash_windows, width=window),
        _BYTES_PER_WORD,
        spare_first=True,
    )
    remove_windows_udf = make_text_udf(
        partial(_remove_windows, width=window),
        f"struct<text: string, n_words: bigint, n_removed: bigint, removed: {INTERVALS_TYPE}>",
    )
    joined = pack_row(documents, "doc_id").join(repeated, "doc_id", "left")
    return unpack_row(joined, remove_windows_udf("row.text", "fingerprints"))


def _hash_windows(texts: pa.Array, width: int) -> TextFingerprints:
    words = Words.of(texts)
    starts, offsets = words.windows(width)
    fingerprints, bucket_hashes = (
        rabin_karp(hashes, starts, width) for hashes in words.hashes()
    )
    return TextFingerprints(fingerprints, bucket_hashes, offsets)


def _remove_windows(texts: pa.Array, repeated: pa.Array, width: int) -> pa.StructArray:
    """Find the windows matching each text's ``repeated`` fingerprints, then merge and remove them."""
    words = Words.of(texts)
    starts, window_offsets = words.windows(width)
    fingerprints = rabin_karp(words.hashes()[0], starts, width).view(np.int64)
    repeated_hashes, repeated_offsets = flatten_with_offsets(repeated)
    has_repeats = np.diff(repeated_offsets) > 0

    removed = {}
    cleaned_texts = []
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(has_repeats).tolist():
        row_hashes = fingerprints[window_offsets[row] : window_offsets[row + 1]]
        targets = np.sort(
            repeated_hashes[repeated_offsets[row] : repeated_offsets[row + 1]]
        )
        match_starts = np.flatnonzero(
            targets.take(np.searchsorted(targets, row_hashes), mode="clip")
            == row_hashes
        )
        removed[row] = merge_intervals(match_starts, match_starts + width)
        n_removed[row] = np.diff(removed[row]).sum()
        text = texts[row].as_buffer().to_pybytes()
        cleaned_texts.append(remove_intervals(text, word_starts(text)[removed[row]]))

    fields = {
        "text": pc.replace_with_mask(
            texts, has_repeats, pa.array(cleaned_texts, texts.type)
        ),
        "n_words": np.diff(words.offsets),
        "n_removed": n_removed,
        "removed": to_interval_array(removed, len(texts)),
    }
    return pa.record_batch(fields).to_struct_array()

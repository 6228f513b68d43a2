"""Filter a prefix-free parse to the regions that could contain a long repeat.

A repeated substring is split at the same triggers wherever it occurs, so every phrase inside it is also
repeated. Phrases are counted by fingerprint. Collisions can cause false positives, never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from chartwork.llm import arrays
from chartwork.llm.fingerprints import TextFingerprints, repeated_fingerprints
from chartwork.llm.phrases import Parse
from chartwork.llm.tasks import map_texts

_OCCURRENCE_SCHEMA = (
    "doc_id bigint, start bigint, phrase binary, advance bigint, n_starts bigint, reach int, "
    "anchor bigint, far_leads array<bigint>"
)


def anchor_bytes(length: int) -> int:
    """Return the number of bytes after a phrase that are hashed to find potentially matching contexts."""
    return length // 4


def repetitive_phrases(documents: DataFrame, length: int, spacing: int) -> DataFrame:
    """Return each ``phrase`` that could overlap a ``length``-byte repeat, with its ``doc_id`` and ``start``.

    - ``advance``: the distance in bytes to the start of the next phrase.
    - ``n_starts``: the number of leading byte positions in the phrase at which a repeat could start.
    - ``reach``: the maximum number of following phrases that such a repeat extends into.
    - ``anchor``: a hash of :func:`anchor_bytes` bytes from the start of the next phrase.
    - ``far_leads``: for long phrases, the distances to the next phrase from candidate repeat starts
      whose repeats would end before the anchor does.
    """

    def fingerprint_phrases(texts: pa.Array) -> TextFingerprints:
        parse = Parse.of(texts, spacing)
        unanchored = _unanchored_starts(parse, length)
        starts = np.concatenate([parse.starts, unanchored])
        stops = np.concatenate([parse.stops, unanchored + length])
        order = np.argsort(starts, kind="stable")
        fingerprints = parse.fingerprints(starts, stops)[order]
        offsets = np.searchsorted(starts[order], parse.text_offsets)
        return TextFingerprints(fingerprints, arrays.splitmix64(fingerprints), offsets)

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    texts = texts.filter(col("doc_id").isNotNull() & (octet_length("text") >= length))
    repeated = repeated_fingerprints(
        texts, fingerprint_phrases, spacing, spare_first=False
    )
    select_phrases = partial(_select_phrases, length=length, spacing=spacing)
    return map_texts(
        texts.join(repeated, "doc_id", "left"), select_phrases, _OCCURRENCE_SCHEMA
    )


def _unanchored_starts(parse: Parse, length: int) -> np.ndarray:
    """Return the start offsets of ``length``-byte substrings that end before their phrase's anchor does."""
    text_ends = parse.text_offsets[1:][arrays.parent_indices(parse.offsets)]
    stops = np.minimum(parse.boundaries + anchor_bytes(length), text_ends + 1) - length
    return arrays.expand_ranges(parse.starts, np.maximum(stops - parse.starts, 0))


def _unanchored_leads(parse: Parse, repeated: np.ndarray, length: int) -> pa.Array:
    """Return each phrase's leads for the :func:`_unanchored_starts` that have ``repeated`` fingerprints.

    A lead is the distance in bytes to the next phrase. Long phrases are mostly periodic, so only the
    first and last of a group of identical overlapping substrings are kept; they cover the others.
    """
    starts = _unanchored_starts(parse, length)
    starts = starts[np.isin(parse.fingerprints(starts, starts + length), repeated)]
    phrase_idx = np.searchsorted(parse.starts, starts, side="right") - 1
    segment_starts = starts - (starts - parse.starts[phrase_idx]) % length
    data = parse.data.tobytes()
    keep_mask = np.zeros(len(starts), bool)
    for low, high in pairwise(arrays.run_offsets(segment_starts).tolist()):
        substrings = [
            (data[pos : pos + length], i)
            for i, pos in enumerate(starts[low:high].tolist(), low)
        ]
        keep_mask[
            [*dict(substrings).values(), *dict(reversed(substrings)).values()]
        ] = True
    leads = (parse.boundaries[phrase_idx] - starts)[keep_mask]
    return arrays.to_list_array(
        leads, np.searchsorted(phrase_idx[keep_mask], np.arange(len(parse.starts) + 1))
    )


def _select_phrases(
    chunk: pa.RecordBatch, length: int, spacing: int
) -> Iterator[pa.RecordBatch]:
    parse = Parse.of(chunk["text"], spacing)
    text_idx = arrays.parent_indices(parse.offsets)
    text_start = parse.text_offsets[text_idx]
    text_end = parse.text_offsets[text_idx + 1]
    repeated, _ = arrays.flatten_with_offsets(chunk["fingerprints"])
    is_unique = ~np.isin(parse.fingerprints(parse.starts, parse.stops), repeated)
    # A text's first and last phrases lack a trigger, so their bytes may recur inside a longer phrase.
    is_unique &= (parse.starts > text_start) & (parse.boundaries < text_end)
    end_limits = np.append(
        np.where(is_unique, parse.stops - 1, len(parse.data))[1:], len(parse.data)
    )
    max_end = np.minimum(np.minimum.accumulate(end_limits[::-1])[::-1], text_end)
    max_start = np.minimum(parse.boundaries - 1, max_end - length)
    n_starts = np.maximum(max_start - parse.starts + 1, 0)

    phrase_idx = np.arange(len(text_idx))
    last_phrase_idx = np.where(
        n_starts > 0, np.searchsorted(parse.stops, max_start + length), -1
    )
    selected = np.flatnonzero(np.maximum.accumulate(last_phrase_idx) >= phrase_idx)
    anchor_end = np.minimum(parse.boundaries + anchor_bytes(length), text_end)[selected]
    yield pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(text_idx[selected]),
            "start": (parse.starts - text_start)[selected],
            "phrase": parse.spelled(selected),
            "advance": (parse.boundaries - parse.starts)[selected],
            "n_starts": n_starts[selected],
            "reach": np.maximum(last_phrase_idx - phrase_idx, 0)[selected].astype(
                np.int32
            ),
            "anchor": parse.fingerprints(anchor_end - anchor_bytes(length), anchor_end),
            "far_leads": _unanchored_leads(parse, repeated, length).take(selected),
        }
    )

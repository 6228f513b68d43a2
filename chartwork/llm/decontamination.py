"""Detect benchmark contamination in documents using word-level fuzzy matching.

Every item-sized window of every document is a candidate. A lossless bigram count filter first prunes
windows that cannot match. The rest are embedded with random walks and looked up in an index of the
items (:mod:`chartwork.llm.edit_search`), and each collision is verified by exact edit distance.
The index is shipped to the executors, so no document text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from chartwork.llm.arrays import merge_intervals, run_offsets, expand_ranges
from chartwork.llm.edit_search import WalkIndex, substring_edit_distance
from chartwork.llm.frames import pack_row, unpack_row
from chartwork.llm.tasks import map_texts
from chartwork.llm.words import Words
from chartwork.operators.groups import first_per_group, drop_null_rows
from chartwork.sources.scratch import materialize
from chartwork.sources.tables import union_all

# Random walks diverge over many edits, so longer items are indexed as evenly sized segments. If an item
# matches, so does at least one segment. The limit is also the width of the per-bigram length bitmask.
_MAX_SEGMENT_WORDS = 64
_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "item_id", "edits", "end_word")]
)


@dataclass(frozen=True)
class SearchConfig:
    """Match threshold, target recall and shard size for the contamination search.

    A document contains an item if inserting, deleting or replacing at most ``edit_rate`` of the item's
    words yields a span of the document. Comparison ignores case and punctuation. Exact matches are
    always found; matches at the edit limit are found with a probability of about ``recall`` or higher.
    The benchmark is indexed ``shard_bytes`` at a time, with one pass over the corpus per shard. An
    index takes up to about thirty times the size of its text.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    shard_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (0 <= self.edit_rate < 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "edit_rate must lie in [0, 0.5) and recall between 0 and 1"
            )

    def edits(self, num_words: int) -> int:
        """Return the maximum edit distance allowed for an item or segment of ``num_words`` words."""
        return math.floor(num_words * self.edit_rate + 1e-9)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with the minimum ``edits`` and the ``end_word``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. ``end_word`` is the end offset of the first
    best match, counting only words that contain a letter or digit. Texts and items that are null or have
    no such word never match, nor do documents with a null id. Rows that share an id are all searched and
    treated as one document or item; a null ``item_id`` is treated as a regular id.
    """
    items = (
        drop_null_rows(benchmark, "text")
        .select(col("item_id").cast("bigint"), "text")
        .distinct()
    )
    total_bytes = items.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    num_shards = max(1, math.ceil(total_bytes / config.shard_bytes))
    texts = drop_null_rows(documents, "doc_id", "text").select(
        col("doc_id").cast("bigint"), "text"
    )
    schema = ", ".join(f"{name} bigint" for name in _MATCH_SCHEMA.names)

    def search_shard(shard_id: int) -> DataFrame:
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), num_shards) == shard_id
        ).toArrow()
        return materialize(
            map_texts(
                texts,
                partial(_find_matches, index=_BenchmarkIndex.of(shard, config)),
                schema,
            )
        )

    matches = union_all(map(search_shard, range(num_shards)))
    return first_per_group(matches, ["doc_id", "item_id"], ["edits", "end_word"])


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched item count ``n_items`` and the minimum ``edits`` to each row.

    Existing columns with these names are replaced. See :func:`find_contamination` for nulls and duplicate ids.
    """
    matches = find_contamination(documents, benchmark, config)
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.min("edits").alias("edits")
    )
    flags = expr(
        "struct(edits IS NOT NULL AS contaminated, zeroifnull(n_items) AS n_items, edits)"
    )
    return unpack_row(
        pack_row(documents, "doc_id").join(match_stats, "doc_id", "left"), flags
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the documents matched by :func:`find_contamination`, leaving all other rows unchanged."""
    contaminated_ids = materialize(
        find_contamination(documents, benchmark, config).select("doc_id").distinct()
    )
    return (
        pack_row(documents, "doc_id")
        .join(contaminated_ids, "doc_id", "left_anti")
        .select("row.*")
    )


@dataclass(frozen=True)
class _SegmentIndex:
    """Segments of one length: their source ``items``, word offsets (``places``) and LSH index (``walks``).

    Any match is at most ``span`` words long and retains at least ``least_pairs`` of the segment's bigrams.
    """

    items: np.ndarray
    places: np.ndarray
    walks: WalkIndex
    span: int
    least_pairs: int

    def possible_starts(
        self, bigram_positions: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Return candidate start offsets, given the text positions of bigrams that occur in these segments."""
        if self.least_pairs <= 0:
            return np.arange(num_words)
        last_positions = bigram_positions[self.least_pairs - 1 :]
        earliest = np.maximum(last_positions + 2 - self.span, 0)
        latest = bigram_positions[: len(last_positions)]
        starts, stops = merge_intervals(
            earliest[earliest <= latest], latest[earliest <= latest] + 1
        ).T
        return expand_ranges(starts, stops - starts)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Benchmark items encoded as flat ``symbols`` with ``offsets``, plus one segment index per length.

    ``pair_lengths`` is a hash table of bigram bitmasks. Bit n - 1 is set if an n-word segment has the bigram.
    """

    search: SearchConfig
    item_ids: list[int | None]
    vocabulary: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray
    pair_lengths: np.ndarray
    pieces: dict[int, _SegmentIndex]

    @classmethod
    def of(cls, items: pa.Table, config: SearchConfig) -> _BenchmarkIndex:
        words = Words.of(items["text"].combine_chunks()).folded()
        vocabulary = words.vocabulary.unique().sort()
        symbols = _encode_words(words, vocabulary)
        sizes = np.diff(words.offsets)
        counts = -(-sizes // _MAX_SEGMENT_WORDS)
        item_idx = np.repeat(np.arange(len(sizes)), counts)
        segment_idx = expand_ranges(np.zeros_like(counts), counts)
        starts, ends = (
            sizes[item_idx] * boundary // counts[item_idx]
            for boundary in (segment_idx, segment_idx + 1)
        )

        length_masks = np.zeros(2 << len(symbols).bit_length(), np.uint64)
        segments = {}
        for length in np.unique(ends - starts).tolist():
            has_length = ends - starts == length
            max_edits = config.edits(length)
            sequences = symbols[
                (words.offsets[item_idx] + starts)[has_length, None] + np.arange(length)
            ]
            is_informative, slots = _word_pairs(sequences, len(length_masks))
            length_masks[slots] |= np.uint64(1 << length - 1)
            # Each edit destroys at most two bigrams.
            min_bigrams = int(is_informative.sum(axis=1).min()) - 2 * max_edits
            walks = WalkIndex.of(sequences, max_edits, config.recall)
            segments[length] = _SegmentIndex(
                item_idx[has_length],
                starts[has_length],
                walks,
                length + max_edits,
                min_bigrams,
            )
        item_ids = items["item_id"].to_pylist()
        return cls(
            config, item_ids, vocabulary, symbols, words.offsets, length_masks, segments
        )

    def candidates(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return sorted, distinct (text index, item index, estimated item start) rows for the LSH collisions."""
        is_informative, slots = _word_pairs(symbols, len(self.pair_lengths))
        length_masks = self.pair_lengths[slots]
        positions = np.flatnonzero(is_informative)[length_masks > 0]
        length_masks = length_masks[length_masks > 0]
        padded = np.append(symbols, np.zeros(_MAX_SEGMENT_WORDS, symbols.dtype))
        hits = [np.empty((0, 3), np.int64)]
        for length, segments in self.pieces.items():
            candidate_starts = segments.possible_starts(
                positions[length_masks & np.uint64(1 << length - 1) > 0], len(symbols)
            )
            for starts, segment_idx in segments.walks.collisions(
                padded, candidate_starts
            ):
                text_idx = np.searchsorted(offsets, starts, side="right") - 1
                hits.append(
                    np.column_stack(
                        [
                            text_idx,
                            segments.items[segment_idx],
                            starts - segments.places[segment_idx],
                        ]
                    )
                )
        return np.unique(np.concatenate(hits), axis=0)


def _find_matches(
    chunk: pa.RecordBatch, index: _BenchmarkIndex
) -> Iterator[pa.RecordBatch]:
    words = Words.of(chunk["text"]).folded()
    symbols = _encode_words(words, index.vocabulary)
    text_indices, item_indices, starts = index.candidates(symbols, words.offsets).T
    matches = []
    for run_start, run_stop in pairwise(
        run_offsets(text_indices, item_indices).tolist()
    ):
        text_idx = text_indices[run_start]
        item_idx = item_indices[run_start]
        pattern = index.symbols[
            index.offsets[item_idx] : index.offsets[item_idx + 1]
        ].tolist()
        doc_symbols = symbols[words.offsets[text_idx] : words.offsets[text_idx + 1]]
        anchors = starts[run_start:run_stop] - words.offsets[text_idx]
        for start, stop in (
            merge_intervals(anchors - len(pattern), anchors + 2 * len(pattern))
            .clip(0)
            .tolist()
        ):
            edits, end = substring_edit_distance(
                pattern, doc_symbols[start:stop].tolist()
            )
            if edits <= index.search.edits(len(pattern)):
                matches.append(
                    (
                        chunk["doc_id"][text_idx].as_py(),
                        index.item_ids[item_idx],
                        edits,
                        start + end,
                    )
                )
    yield pa.RecordBatch.from_struct_array(pa.array(matches, pa.struct(_MATCH_SCHEMA)))


def _encode_words(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Encode each word as its one-based vocabulary index, or 0 if it is out of vocabulary."""
    return (pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy() + 1)[
        words.codes
    ]


def _word_pairs(symbols: np.ndarray, num_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of where bigrams of two distinct in-vocabulary words start, and their hash table slots."""
    first = symbols[..., :-1]
    second = symbols[..., 1:]
    is_informative = (first > 0) & (second > 0) & (first != second)
    bigrams = first[is_informative].astype(np.uint64) << 32 | second[
        is_informative
    ].astype(np.uint64)
    return (
        is_informative,
        (bigrams * np.uint64(0x9E3779B97F4A7C15) >> 32).view(np.int64) * num_slots
        >> 32,
    )

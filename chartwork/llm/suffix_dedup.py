"""Remove all long repeated byte substrings, using a suffix array built by prefix-free parsing.

A substring is repeated if it is a common prefix of two adjacent suffixes in sorted order. The full
byte-level suffix array is never materialized. Its order is derived from two much smaller suffix arrays
(see :mod:`chartwork.llm.phrases`), each built by a range sort that distributes equal keys across tasks:

1. Texts are split into phrases. No repeat spans a unique phrase, so only the repetitive regions
   between unique phrases are processed further (:mod:`chartwork.llm.repetitive_phrases`).
2. Their sorted distinct phrases form the *dictionary*; the regions encoded as phrase ranks form the *parse*.
3. A *context* is a phrase plus the parse suffix that follows it. If a context is duplicated, all
   suffixes that start in its phrase tie with their duplicates and are repeats. Unique contexts are
   ranked, together with the contexts that they could match, in the suffix array of the parse.
4. A repeat extends to the left until two phrases differ. The phrase suffixes that start at these
   positions are ranked in the suffix array of the dictionary.
5. Sorting by both ranks gives the corpus suffix order. The longest common prefix (LCP) of adjacent
   suffixes consists of their phrase suffix, the matching phrases after it, and the common prefix of
   the first mismatched phrases.

Hashes are only used to prune candidates. Every removal is based on byte equality, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    equal_null,
    explode,
    expr,
    inline,
    lag,
    least,
    lit,
    size,
    struct,
    substring,
    when,
    zip_with,
)

from chartwork.llm import arrays
from chartwork.llm.frames import pack_row, deduplicate_by_doc_id, unpack_row
from chartwork.llm.phrases import TRIGGER_BYTES
from chartwork.llm.repetitive_phrases import anchor_bytes, repetitive_phrases
from chartwork.llm.tasks import make_text_udf
from chartwork.operators.joins import lookup_join
from chartwork.operators.keys import assign_keys
from chartwork.session import get_shuffle_partitions
from chartwork.sources.scratch import materialize, materialize_steps

_RANKS_PER_BLOCK = 64
_SIDES = ("this", "previous")


def remove_repeated_bytes(
    documents: DataFrame, length: int = 400, spacing: int = 48
) -> DataFrame:
    """Remove every ``length``-byte substring that occurs at more than one position in the corpus.

    Texts are read as UTF-8. Substrings may overlap and may repeat within a document, but never cross
    document boundaries. All occurrences are removed. ``spacing``, the mean phrase length, only affects
    performance. Returns the documents with these columns, which replace any of the same name:

    - ``kept``: the remaining bytes, as binary because a removal can split a multi-byte character.
    - ``removed``: the maximal removed intervals, as zero-based byte offsets with exclusive ``stop``.

    Null text is treated as empty. Rows with a null ID keep all their bytes and do not affect other
    rows. Rows are deduplicated by ID, keeping the lexicographically greatest text.
    """
    if anchor_bytes(length) < TRIGGER_BYTES:
        raise ValueError(f"Repeats must be at least {4 * TRIGGER_BYTES} bytes long")
    documents = deduplicate_by_doc_id(documents)
    repeats = materialize_steps(
        documents.sparkSession,
        lambda: _find_repeat_intervals(documents, length, spacing),
    )
    strip_intervals_udf = make_text_udf(
        _strip_intervals, f"struct<kept: binary, removed: {arrays.INTERVALS_TYPE}>"
    )
    joined = pack_row(documents, "doc_id").join(repeats, "doc_id", "left")
    return unpack_row(joined, strip_intervals_udf("row.text", "starts", "stops"))


def _find_repeat_intervals(
    documents: DataFrame, length: int, spacing: int
) -> DataFrame:
    """Return the ``starts`` and ``stops`` of the intervals covering the repeats in each ``doc_id``."""
    occurrences = materialize(repetitive_phrases(documents, length, spacing))
    dictionary = assign_keys(
        occurrences.select("phrase").distinct(), "phrase_rank", ["phrase"]
    )
    contexts = materialize(_build_contexts(occurrences, dictionary, length))
    parse_suffixes = _parse_suffix_array(contexts, dictionary, length)
    ranked_suffixes = _rank_suffixes(_candidate_suffixes(parse_suffixes, length))

    unique_contexts = contexts.filter("copies = 1").select("doc_id", "start")
    duplicates = occurrences.filter("n_starts > 0").join(
        unique_contexts, ["doc_id", "start"], "left_anti"
    )
    intervals = duplicates.select(
        "doc_id", "start", expr(f"start + n_starts - 1 + {length}").alias("stop")
    )
    intervals = intervals.unionByName(
        _common_prefix_intervals(ranked_suffixes, dictionary, length)
    )
    agg_exprs = collect_list("start").alias("starts"), collect_list("stop").alias(
        "stops"
    )
    return intervals.repartition("doc_id").groupBy("doc_id").agg(*agg_exprs)


def _build_contexts(
    occurrences: DataFrame, dictionary: DataFrame, length: int
) -> DataFrame:
    """Return each distinct (``phrase_rank``, ``tail``) with its count, ``copies``, and one occurrence.

    The tail is the parse suffix after the phrase, truncated to the furthest a repeat could reach. Each
    symbol is a phrase's rank times ``length`` plus the bytes it adds, so symbols sort in phrase order.
    """
    added_bytes = least(F.length("phrase") - TRIGGER_BYTES, lit(length - 1))
    symbol = col("phrase_rank") * length + added_bytes
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    next_symbols = coalesce(F.lead("from_here").over(doc_window), array())
    suffixes = (
        lookup_join(occurrences, dictionary, "phrase", "inner")
        .withColumn(
            "from_here", collect_list(symbol).over(doc_window.rangeBetween(0, length))
        )
        .withColumn("tail", F.slice(next_symbols, 1, col("reach")))
        .filter("n_starts > 0")
    )
    # The occurrence with the most start positions can represent all the others.
    representative = F.max(
        struct("n_starts", "doc_id", "start", "advance", "anchor", "far_leads")
    )
    grouped = suffixes.groupBy("phrase_rank", "tail").agg(
        count("*").alias("copies"), representative.alias("one")
    )
    return grouped.select("phrase_rank", "tail", "copies", "one.*")


def _parse_suffix_array(
    contexts: DataFrame, dictionary: DataFrame, length: int
) -> DataFrame:
    """Return the unique contexts and their candidate matches, with ``parse_rank`` and ``phrase`` added.

    Two contexts can match only if their anchors are equal, or if both phrases are so long that a
    repeat can end before the anchor does.
    """
    is_required = (col("copies") == 1) | (size("far_leads") > 0)
    anchors = contexts.filter("copies = 1").select("anchor").distinct()
    candidates = lookup_join(
        contexts.filter(~is_required), anchors, "anchor", "left_semi"
    )
    with_phrases = lookup_join(
        contexts.filter(is_required).unionByName(candidates),
        dictionary,
        "phrase_rank",
        "inner",
    )
    return assign_keys(with_phrases, "parse_rank", ["tail", "phrase_rank"])


def _candidate_suffixes(contexts: DataFrame, length: int) -> DataFrame:
    """Return the suffixes at which a maximal repeat can start or continue from the previous phrase.

    Each row has a ``start``, a ``lead`` (bytes to the next phrase) and an ``ending`` (the phrase suffix).
    Sorting the phrases that share an anchor by their reversed bytes and comparing adjacent ones yields
    every lead at which any two diverge. The unanchored ``far_leads`` are appended to these.
    """
    spark = contexts.sparkSession
    max_lead = length - anchor_bytes(length)
    reversed_phrase = make_text_udf(_reverse_bytes, "binary")(
        substring("phrase", -length, length)
    )
    phrases = contexts.select(
        "anchor", reversed_phrase.alias("backwards"), "parse_rank"
    )
    pairs = _pair_with_previous(
        assign_keys(phrases, "rank", ["anchor", "backwards", "parse_rank"])
    )
    lead = least(
        _common_prefix_length("this.backwards", "previous.backwards") - TRIGGER_BYTES,
        lit(max_lead),
    )
    leads = pairs.filter("this.anchor = previous.anchor").select(
        "this.anchor", lead.alias("lead")
    )
    leads = leads.groupBy("anchor").agg(collect_set("lead").alias("leads"))

    offset = col("advance") - col("lead")
    return (
        lookup_join(contexts, leads, "anchor")
        .withColumn("leads", concat(coalesce("leads", array()), "far_leads"))
        .filter("size(leads) > 0")
        # Phrases are much smaller than their exploded suffixes, so Spark would pick too few partitions.
        .repartition(get_shuffle_partitions(spark), "parse_rank")
        .withColumn("lead", explode("leads"))
        .filter((offset >= 0) & (offset < col("n_starts")))
        .select(
            substring("phrase", (offset + 1).cast("int"), length).alias("ending"),
            "parse_rank",
            "tail",
            "doc_id",
            (col("start") + offset).alias("start"),
            "lead",
        )
    )


def _rank_suffixes(suffixes: DataFrame) -> DataFrame:
    """Assign each suffix a ``rank``, ordered by the dictionary suffix array, then the parse suffix array."""
    suffixes = materialize(suffixes)
    phrase_suffixes = assign_keys(
        suffixes.select("ending").distinct(), "ending_rank", ["ending"]
    )
    ranked = materialize(
        lookup_join(suffixes, phrase_suffixes, "ending", "inner").drop("ending")
    )
    return assign_keys(ranked, "rank", ["ending_rank", "parse_rank", "lead"])


def _common_prefix_intervals(
    ranked_suffixes: DataFrame, dictionary: DataFrame, length: int
) -> DataFrame:
    """Return the intervals where suffixes of adjacent rank share a prefix of at least ``length`` bytes."""
    symbol_matches = array_append(
        zip_with("this.tail", "previous.tail", equal_null), False
    )
    pairs = _pair_with_previous(ranked_suffixes).filter(
        "this.ending_rank = previous.ending_rank"
    )
    pairs = pairs.withColumn(
        "unequal", array_position(symbol_matches, False).cast("int")
    )
    equal_symbols = F.slice("this.tail", 1, col("unequal") - 1)
    equal_bytes = aggregate(
        equal_symbols, col("this.lead"), lambda acc, symbol: acc + symbol % length
    )
    fits_in_phrase = col("this.lead") + TRIGGER_BYTES > length
    mismatch_ranks = {
        side: expr(f"try_element_at({side}.tail, unequal) DIV {length}")
        for side in _SIDES
    }
    pairs = materialize(
        pairs.select(
            array(
                *(struct(f"{side}.doc_id", f"{side}.start") for side in _SIDES)
            ).alias("places"),
            when(fits_in_phrase, length)
            .otherwise(equal_bytes + TRIGGER_BYTES)
            .alias("shared"),
            *(
                when(~fits_in_phrase, phrase_rank).alias(side)
                for side, phrase_rank in mismatch_ranks.items()
            ),
        )
    )

    can_extend = col("this").isNotNull() & col("previous").isNotNull()
    phrase_prefixes = dictionary.select(
        "phrase_rank", substring("phrase", TRIGGER_BYTES + 1, length)
    )
    extended = pairs.filter(can_extend)
    for side in _SIDES:
        extended = lookup_join(
            extended, phrase_prefixes.toDF(side, f"{side}_bytes"), side, "inner"
        )
    lcp_length = col("shared") + _common_prefix_length("this_bytes", "previous_bytes")
    matches = (
        pairs.filter(~can_extend)
        .select("places", "shared")
        .union(extended.select("places", lcp_length))
    )
    intervals = matches.select(
        inline(when(col("shared") >= length, col("places"))), "shared"
    )
    return intervals.select(
        "doc_id", "start", (col("start") + col("shared")).alias("stop")
    )


def _pair_with_previous(ranked: DataFrame) -> DataFrame:
    """Pair each densely ranked row with its predecessor, as the structs ``this`` and ``previous``."""
    block, next_row_block = (
        expr(f"(rank + {offset}) DIV {_RANKS_PER_BLOCK}") for offset in (0, 1)
    )
    rows = pack_row(ranked, "rank").withColumn(
        "block", explode(array_distinct(array(block, next_row_block)))
    )
    rows = rows.withColumn(
        "previous", lag("row").over(Window.partitionBy("block").orderBy("rank"))
    )
    return rows.filter(col("block") == block).select(
        col("row").alias("this"), "previous"
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the longest common prefix of two binary columns."""

    def compute_lcp(*columns: pa.Array) -> pa.Array:
        flattened = [arrays.flatten_with_offsets(column) for column in columns]
        sizes = np.minimum(*(np.diff(offsets) for _, offsets in flattened))
        differs = np.not_equal(
            *(
                data[arrays.expand_ranges(offsets[:-1], sizes)]
                for data, offsets in flattened
            )
        )
        starts = arrays.sizes_to_offsets(sizes)[:-1]
        mismatches = np.append(np.flatnonzero(differs), len(differs))
        return pa.array(
            np.minimum(mismatches[np.searchsorted(mismatches, starts)] - starts, sizes)
        )

    return make_text_udf(compute_lcp, "bigint")(left_col, right_col)


def _reverse_bytes(values: pa.Array) -> pa.Array:
    return pa.array([value[::-1] for value in values.to_pylist()], pa.binary())


def _strip_intervals(
    texts: pa.Array, starts: pa.Array, stops: pa.Array
) -> pa.StructArray:
    text_bytes = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    (starts, offsets), (stops, _) = arrays.flatten_with_offsets(
        starts
    ), arrays.flatten_with_offsets(stops)
    removed = {}
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        row_slice = slice(offsets[row], offsets[row + 1])
        removed[row] = arrays.merge_intervals(starts[row_slice], stops[row_slice])
        text_bytes[row] = arrays.remove_intervals(text_bytes[row], removed[row])
    fields = {
        "kept": pa.array(text_bytes, pa.binary()),
        "removed": arrays.to_interval_array(removed, len(texts)),
    }
    return pa.record_batch(fields).to_struct_array()

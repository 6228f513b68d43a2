"""Tests for repeated byte string removal against a brute-force reference implementation."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from chartwork.llm import plans
from chartwork.llm.phrases import Parse
from chartwork.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import documents, generate_random_text, read_table_rows
from tests.support import rows_of


def deduplicate_brute_force(rows, length):
    """Yield each document's ID, remaining bytes and removed spans."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in sorted(rows)]
    substrings = (
        text[start : start + length]
        for _, text in encoded_rows
        for start in range(len(text) - length + 1)
    )
    counts = Counter(map(hash, substrings))
    for doc_id, text in encoded_rows:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                removal_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, kept_bytes, [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ]


def generate_overlapping_texts(seed, length):
    """Generate texts from random, periodic and copied segments sized around the ``length`` threshold."""
    rng = random.Random(seed)
    texts = [generate_random_text(seed, length)]
    for _ in range(250):
        segments = []
        for _ in range(rng.randint(1, 4)):
            size = rng.choice(
                [length - 1, length, length + 1, rng.randrange(3 * length)]
            )
            source = rng.choice(texts)
            start = rng.choice(
                [0, max(len(source) - size, 0), rng.randint(0, len(source))]
            )
            random_segment = "".join(
                rng.choices(rng.choice(["ab", "abcdé\0", "abcdefgh"]), k=size)
            )
            periodic_segment = (random_segment[: rng.randint(1, 12)] * size)[:size]
            segments.append(
                rng.choice(
                    [source[start : start + size]] * 2
                    + [random_segment] * 3
                    + [periodic_segment]
                )
            )
        texts.append(rng.choice(texts) if rng.random() < 0.1 else "".join(segments))
    return list(enumerate(texts))


def test_corpus_matches_brute_force(spark, typical):
    rows = read_table_rows(typical, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in deduplicate_brute_force(rows, 400)
        for n_removed in [sum(stop - start for start, stop in spans)]
    ]
    assert rows_of(plans.repeated_byte_removal(spark, typical)) == expected


@pytest.mark.parametrize(
    ("length", "spacing"), [(32, 2), (40, 12), (64, 200), (400, 48)]
)
def test_matches_brute_force_for_any_spacing(spark, length, spacing):
    rows = generate_overlapping_texts(spacing, length)
    result_df = remove_repeated_bytes(documents(spark, rows), length, spacing)
    assert rows_of(result_df, "doc_id kept removed") == list(
        deduplicate_brute_force(rows, length)
    )


def test_phrase_and_parse_suffix_order_matches_text_suffix_order():
    text = "".join(text for _, text in generate_overlapping_texts(1, 32)[:25]).encode()
    parse = Parse.of(pa.array([text]), spacing=6)
    phrases = parse.spelled(np.arange(len(parse.starts))).to_pylist()

    def sort_key(start):
        phrase_index = np.searchsorted(parse.starts, start, side="right") - 1
        return text[start : parse.stops[phrase_index]], phrases[phrase_index + 1 :]

    assert len(phrases) > 100
    assert sorted(range(len(text)), key=sort_key) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_handles_edge_case_rows(spark):
    passage = generate_random_text(1, 100, "abcdef")
    long_text = generate_random_text(2, 400_000, "ghijklmnop")
    rows = [(None, passage), (1, None), (2, ""), (3, passage), (3, passage), (3, None)]
    rows += [(4, "-" * 400), (5, "=" * 401), (6, f"{long_text}#{long_text[:400]}")]
    conflicting_columns = {name: lit(7) for name in ("starts", "row", "kept")}
    result_df = remove_repeated_bytes(
        documents(spark, rows).withColumns(conflicting_columns)
    )
    assert rows_of(
        result_df.selectExpr("doc_id", "length(kept)", "removed", "starts")
    ) == [
        (1, 0, [], 7),
        (2, 0, [], 7),
        (3, len(passage), [], 7),
        (4, 400, [], 7),
        (5, 0, [(0, 401)], 7),
        (
            6,
            len(long_text) - 399,
            [(0, 400), (len(long_text) + 1, len(long_text) + 401)],
            7,
        ),
        (None, len(passage), [], 7),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()

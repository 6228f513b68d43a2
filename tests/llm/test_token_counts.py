"""Tests for token statistics against direct tokenization of each text."""

import math
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartwork.llm import plans
from chartwork.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_count,
    truncation_report,
)
from tests.llm.support import documents, generate_random_text, read_table_rows
from tests.support import rows_of

TEXTS = [
    None,
    "",
    " ",
    "it's  42\n\n",
    "a <|endoftext|> b",
    "日本語 🙂",
    "same",
    "same",
    generate_random_text(1, 30_000),
]


def vocabulary(filename=plans.VOCABULARY):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def count_reference_tokens(texts):
    """Count tokens using the standard plan's vocabulary but a different tokenizer library."""
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def count_tokens_with_plan(spark, texts, vocab_file):
    counts_df = documents(spark, enumerate(texts)).select(
        "doc_id", token_count("text", vocabulary(vocab_file))
    )
    return [count for _, count in rows_of(counts_df)]


def expected_histogram(lengths):
    return [
        (
            limit,
            lengths.count(limit),
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            sum(min(length, limit) for length in lengths),
            sum(length <= limit for length in lengths) / len(lengths),
        )
        for limit in sorted(set(lengths))
    ]


def test_corpus_histogram_matches_reference_tokenizer(spark, typical):
    lengths = count_reference_tokens(
        text for (text,) in read_table_rows(typical, "documents", "text")
    )
    assert rows_of(plans.token_length_histogram(spark, typical)) == expected_histogram(
        lengths
    )


def test_histogram_truncation_and_quantiles_handle_edge_case_rows(spark):
    input_df = documents(spark, [(None, text) for text in TEXTS]).withColumn(
        "n_tokens", lit("clash")
    )
    histogram_df = length_histogram(input_df, vocabulary())
    lengths = count_reference_tokens(TEXTS)
    assert rows_of(histogram_df) == expected_histogram(lengths)

    limits = [0, 1, 7, 2048, 10**12]
    assert rows_of(truncation_report(histogram_df, limits)) == [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
            sum(max(n - limit, 0) for n in lengths),
        )
        for limit in limits
    ]
    probabilities = [0.1, 0.5, 0.9, 1.0]
    expected = [
        (p, sorted(lengths)[math.ceil(p * len(lengths)) - 1]) for p in probabilities
    ]
    assert rows_of(length_quantiles(histogram_df, probabilities)) == expected


def test_supports_known_vocabulary_formats_and_rejects_others(spark):
    assert count_tokens_with_plan(
        spark, TEXTS, "byte_bpe_50k.json"
    ) == count_reference_tokens(TEXTS)
    tokenizer = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    assert count_tokens_with_plan(spark, TEXTS, "piece_bpe_32k.model") == [
        len(tokenizer.encode(text or "")) for text in TEXTS
    ]
    with pytest.raises(ValueError, match="not one of"):
        token_count("text", "words.txt")


def test_handles_very_long_whitespace_runs(spark):
    texts = ["a" + " " * 1_100_000 + "b", "a" + "\n" * 200_001 + "b c", "\n" * 200_001]
    assert count_tokens_with_plan(
        spark, texts, plans.VOCABULARY
    ) == count_reference_tokens(texts)


def test_handles_empty_input(spark):
    assert length_histogram(documents(spark, []), vocabulary()).isEmpty()

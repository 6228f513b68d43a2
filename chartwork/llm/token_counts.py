"""Exact token statistics computed from a histogram of document lengths.

The corpus is tokenized once. The distinct lengths sum to at most the corpus size, so a corpus of N tokens
has fewer than sqrt(2 N) + 1 of them. All other statistics are derived from that small histogram.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when, zeroifnull

from chartwork.llm.frames import with_prefix_sums
from chartwork.llm.tasks import make_text_udf
from chartwork.sources.scratch import materialize

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Detect whitespace runs long enough to overflow the regex engine's stack during pre-tokenization.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{{_LONG_WHITESPACE_CHARS},}})(?={_WHITESPACE_PATTERN}|\Z)"
)

TokenCounter = Callable[[str], int]


def token_count(text: Column | str, vocabulary: str) -> Column:
    """Count the tokens in the full text, returning 0 for null. Special tokens are encoded as plain text.

    ``vocabulary`` is a ``.tiktoken`` rank file, a tokenizers ``.json`` or a SentencePiece ``.model``.
    It is read on the driver and serialized with the UDF, so executors don't need a local copy.
    """
    path = Path(vocabulary)
    if path.suffix not in _LOADERS:
        raise ValueError(f"{path.name} is not one of {', '.join(_LOADERS)}")
    loader, content = _LOADERS[path.suffix], path.read_bytes()
    counter = None

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        nonlocal counter
        counter = counter or loader(content)
        return pa.array(
            [counter(text) if text else 0 for text in texts.to_pylist()], pa.int64()
        )

    return make_text_udf(count_batch_tokens, "bigint")(text)


def length_histogram(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with ``n_docs`` and these cumulative statistics:

    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least this
      length. The row for the shortest length holds the corpus totals.
    - ``truncated_tokens``: the tokens remaining if every document is truncated to this length.
    - ``quantile``: the fraction of documents of at most this length.

    All rows are counted, including duplicates. Only ``text`` is read, and null text has length 0. An
    empty input returns no rows.
    """
    lengths_df = documents.select(token_count("text", vocabulary).alias("n_tokens"))
    counts_df = materialize(
        lengths_df.groupBy("n_tokens").agg(count("*").alias("n_docs"))
    )
    length = col("n_tokens")
    n_docs = col("n_docs")
    total_docs, total_tokens = counts_df.agg(
        zeroifnull(F.sum(n_docs)), zeroifnull(F.sum(n_docs * length))
    ).first()
    cumulative_df = with_prefix_sums(
        counts_df,
        [],
        [length.desc()],
        longer_docs=n_docs,
        longer_tokens=n_docs * length,
    )
    longer_docs = col("longer_docs")
    longer_tokens = col("longer_tokens")
    return cumulative_df.select(
        length,
        n_docs,
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + n_docs * length).alias("tokens_at_least"),
        (total_tokens - longer_tokens + longer_docs * length).alias("truncated_tokens"),
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
    )


def truncation_report(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``."""
    limit = col("context_limit")

    def total_above_limit(suffix_sum_col: str) -> Column:
        return zeroifnull(F.max(when(col("n_tokens") > limit, col(suffix_sum_col))))

    tokens_lost = (
        total_above_limit("tokens_at_least")
        - total_above_limit("docs_at_least") * limit
    )
    exploded_df = histogram_df.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    return exploded_df.groupBy(limit).agg(
        total_above_limit("docs_at_least").alias("docs_cut"),
        (F.max("tokens_at_least") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` whose ``quantile`` reaches it."""
    exploded_df = histogram_df.withColumn(
        "share", explode(lit(list(probabilities)).cast("array<double>"))
    )
    return (
        exploded_df.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _load_tiktoken(content: bytes) -> TokenCounter:
    from tiktoken import Encoding

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }

    def make_encoder(pattern: str) -> Callable[[str], list[int]]:
        return Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    encode = make_encoder(_PRETOKENIZE_PATTERN)

    def count_tokens(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_WHITESPACE_CHARS
            else [text]
        )
        whitespace_tokens = sum(
            len(make_encoder(r"\s+")(whitespace)) for whitespace in parts[1::2]
        )
        return whitespace_tokens + sum(len(encode(part)) for part in parts[::2])

    return count_tokens


def _load_hf_tokenizer(content: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_hf_tokenizer,
    ".model": _load_sentencepiece,
}

"""Reports that run the corpus operators on a data directory with their standard parameters.

The reports contain digests instead of full texts. Call the operators directly to get the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from chartwork.llm import language_id
from chartwork.llm.decontamination import flag_contaminated
from chartwork.llm.jaccard_join import similarity_classes
from chartwork.llm.mixing import MixPlan, assign_round_robin_weights, mix_sources
from chartwork.llm.quality_rules import clean_documents
from chartwork.llm.substring_dedup import remove_repeated_windows
from chartwork.llm.suffix_dedup import remove_repeated_bytes
from chartwork.llm.token_counts import length_histogram
from chartwork.llm.url_filters import ALLOW, BLOCK, has_spam_word, classify_urls
from chartwork.llm.words import WHITESPACE_PATTERN
from chartwork.sources.tables import create_literal_df

VOCABULARY = "byte_bpe_50k.tiktoken"

# Standard URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, selecting the given columns (all by default)."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*(columns or ["*"]))


def standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with at most two epochs and round-robin source weights 3, 1, 2."""
    return mix_sources(
        documents,
        assign_round_robin_weights(documents, [3, 1, 2]),
        budget=1.5,
        max_epochs=2,
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, vocab_path: str | None = None
) -> DataFrame:
    """Count documents by token length. ``vocab_path`` defaults to ``VOCABULARY`` in ``$TOKENIZER_DIR``."""
    vocab_path = vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return length_histogram(read(spark, data_dir, "documents", "text"), vocab_path)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the languages of every document, excluding the ``held_out`` third from model training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    documents = read(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", held_out
    )
    predictions = language_id.identify(
        documents, language_id.train(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word windows that appear in an earlier document."""
    deduplicated = remove_repeated_windows(
        read(spark, data_dir, "documents", "doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), WHITESPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. If no rule matches, URL templates are labeled from spam words in URLs."""
    pages = read(spark, data_dir, "pages", "page_id", "url")
    rules = create_literal_df(spark, ["host", "path", "verdict"], URL_RULES)
    return classify_urls(pages, rules, has_spam_word("url")).drop("url")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once."""
    deduplicated = remove_repeated_bytes(
        read(spark, data_dir, "documents", "doc_id", "text")
    )
    n_removed = expr(
        "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start)"
    )
    return deduplicated.select(
        "doc_id",
        (n_removed + length("kept")).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return similarity_classes(read(spark, data_dir, "documents", "doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document usage under :func:`standard_mix`."""
    return standard_mix(
        read(spark, data_dir, "documents", "doc_id", "text", "source")
    ).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an item from the benchmark table in ``data_dir``."""
    documents = read(spark, data_dir, "documents", "doc_id", "text")
    return flag_contaminated(documents, read(spark, data_dir, "benchmark")).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and ``kept`` flag."""
    return clean_documents(read(spark, data_dir, "documents", "doc_id", "text")).drop(
        "text", "clean_text"
    )

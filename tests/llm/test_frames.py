"""Tests for the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from chartwork.llm.arrays import merge_intervals
from chartwork.llm.frames import deduplicate_by_doc_id, with_prefix_sums
from chartwork.llm.tasks import map_groups, make_text_udf
from chartwork.llm.words import Words, rabin_karp
from chartwork.session import session_settings
from tests.llm.support import documents, words_of
from tests.support import rows_of


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab \t\n\x0b\x0c\r\x1c\x00\xa0é", max_size=12), min_size=1
    )
)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts, pa.string()))
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from("ab"), min_size=4, max_size=60))
def test_rolling_hashes_match_iff_windows_are_equal(tokens):
    words = Words.of(pa.array([" ".join(tokens)]))
    hashes = rabin_karp(words.hashes()[0], words.windows(4)[0], 4).tolist()
    windows = [tuple(tokens[start : start + 4]) for start in range(len(hashes))]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_merges_adjacent_and_nested_intervals():
    merged = merge_intervals(np.array([9, 0, 3, 1, 20]), np.array([12, 3, 5, 2, 21]))
    assert merged.tolist() == [[0, 5], [9, 12], [20, 21]]


@pytest.mark.parametrize("by", [[], ["key"]])
def test_prefix_sums_accumulate_across_range_partitions(spark, by):
    df = spark.range(500).selectExpr(
        "id", "nullif(greatest(id % 9, 5), 6) AS key", "id % 7 AS amount"
    )
    preceding_window = (
        Window.partitionBy(*by).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = rows_of(with_prefix_sums(df, by, ["id"], before=col("amount")))
    assert actual == rows_of(
        df.withColumn("before", zeroifnull(F.sum("amount").over(preceding_window)))
    )


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    def count_rows(group):
        yield pa.record_batch({"key": group["key"][:1], "size": [len(group)]})

    df = spark.range(100).selectExpr("id % 4 AS key").repartition("key")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert rows_of(map_groups(df, ["key"], count_rows, "key long, size long")) == [
            (k, 25) for k in range(4)
        ]


def test_udf_chunking_does_not_split_texts(spark):
    rows = [(n, None if n % 5 == 0 else "x" * n) for n in range(40)]
    identity_udf = make_text_udf(lambda texts: texts, "string", chunk_bytes=16)
    assert (
        rows_of(documents(spark, rows).withColumn("text", identity_udf("text"))) == rows
    )


def test_deduplicate_by_doc_id_keeps_max_text(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d"), (None, "d")]
    assert rows_of(deduplicate_by_doc_id(documents(spark, rows))) == [
        (1, "b"),
        (2, "c"),
        (None, "d"),
        (None, "d"),
    ]

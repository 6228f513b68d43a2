"""Tests for repeated word window removal against SQL and brute-force reference implementations."""

import random
from importlib import resources

import duckdb
from pyspark.sql.functions import lit

from chartwork.llm import fingerprints, plans
from chartwork.llm.substring_dedup import remove_repeated_windows
from tests.llm.support import collect_by_id, documents, generate_random_text, words_of
from tests.support import sort_rows, rows_of


def get_expected_kept_words(rows, width):
    seen, kept_words = set(), {}
    for doc_id, text in sorted(rows):
        words = words_of(text)
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            start + i
            for start, window in enumerate(windows)
            if window in seen
            for i in range(width)
        }
        kept_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        seen.update(windows)
    return kept_words


def test_corpus_matches_reference_sql(spark, typical):
    connection = duckdb.connect()
    connection.read_parquet(f"{typical}/documents.parquet").create_view("documents")
    expected = connection.sql(
        (resources.files("chartwork.llm") / "repeated_window_removal.sql").read_text()
    )
    result_df = plans.repeated_window_removal(spark, typical)
    assert result_df.columns == expected.columns
    assert rows_of(result_df) == sort_rows(expected.fetchall())


def test_removes_frequent_repeats_across_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_FINGERPRINTS_PER_BUCKET", 40)
    rng = random.Random(1)
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-999, 999), 150)]
    rows = [
        (doc_id, " ".join(rng.choices("abcA", k=rng.randrange(50))))
        for doc_id in doc_ids
    ]
    result = collect_by_id(remove_repeated_windows(documents(spark, rows), window=6))
    assert {
        doc_id: words_of(row.text) for doc_id, row in result.items()
    } == get_expected_kept_words(rows, 6)
    for row in result.values():
        assert row.n_removed == sum(stop - start for start, stop in row.removed)
        assert all(
            span.stop < next_span.start
            for span, next_span in zip(row.removed, row.removed[1:])
        )


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, "a b c a b c"), (2, " x\n\ny a\tb  c z\n a b c")]
    result_df = remove_repeated_windows(documents(spark, rows), window=3)
    assert rows_of(result_df) == [
        (1, "a b c a b c", 6, 0, []),
        (2, " x\n\ny z\n ", 9, 6, [(2, 5), (6, 9)]),
    ]


def test_handles_edge_case_rows(spark):
    passage = generate_random_text(1, 13)
    long_text = generate_random_text(2, 400_000)
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        *[(3, passage)] * 2,
        (4, f"{long_text} {passage}"),
        (4, ""),
    ]
    conflicting_columns = {
        name: lit(7) for name in ("fingerprints", "row", "added", "n_words")
    }
    result_df = remove_repeated_windows(
        documents(spark, rows).withColumns(conflicting_columns)
    )
    assert rows_of(
        result_df.selectExpr(
            "doc_id", "length(text)", "n_words", "n_removed", "fingerprints"
        )
    ) == [
        (1, None, 0, 0, 7),
        (2, 0, 0, 0, 7),
        (3, len(passage), 13, 0, 7),
        (4, len(long_text) + 1, 400_013, 13, 7),
        (None, len(passage), 13, 0, 7),
    ]
    assert remove_repeated_windows(documents(spark, [])).isEmpty()

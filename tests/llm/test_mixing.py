"""Tests for source mixing: token targets against iterative reallocation, and source proportions in the stream."""

from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import lit

from chartwork.llm import plans
from chartwork.llm.mixing import mix_sources
from chartwork.session import session_settings
from tests.llm.support import generate_random_text, read_table_rows, words_of
from tests.support import create_df, rows_of

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def expected_default_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source], remaining_budget = (
                2 * source_sizes[source],
                remaining_budget - 2 * source_sizes[source],
            )
            del weights[source]


def assert_standard_token_usage(usage_df, rows):
    source_sizes = Counter()
    sampled_by_source = Counter()
    for _, source, text in rows:
        source_sizes[source] += len(words_of(text))
    targets = expected_default_targets(source_sizes)
    actual = rows_of(usage_df)
    assert [row[:2] for row in actual] == sorted(
        (doc_id, len(words_of(text))) for doc_id, _, text in rows
    )
    for _, doc_size, source_size, target, n_sampled, source in actual:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= n_sampled <= 2 * doc_size
        sampled_by_source[source] += n_sampled
    assert dict(sampled_by_source) == pytest.approx(targets, abs=0.501)


def test_corpus_token_usage_matches_targets(spark, typical):
    rows = read_table_rows(typical, "documents", "doc_id", "source", "text")
    assert_standard_token_usage(plans.source_mix(spark, typical), rows)


def test_reallocates_budget_as_small_sources_are_exhausted(spark):
    source_sizes = {
        "B": 1,
        "a": 100_000,
        "b": 9000,
        "é": 30_000,
        "\uff5e": 0,
        "🙂": 70_000,
        None: 50,
    }
    rows = [
        (doc_id, source, generate_random_text(doc_id, size))
        for doc_id, (source, size) in enumerate(source_sizes.items())
    ]
    rows += [(20, "a", None), (21, None, " ")]
    assert_standard_token_usage(
        plans.standard_mix(create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows)).usage(), rows
    )


def test_every_stream_prefix_has_target_proportions(spark):
    rows = [
        (
            n,
            "hot" if n % 4 else "cold",
            generate_random_text(n, 1 + n % 9).replace(" ", "\n ", 1),
        )
        for n in range(800)
    ]
    input_df = create_df(
        spark, SOURCE_DOCUMENT_SCHEMA, [*rows, (900, "unweighted", "never used")]
    )
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("hot", 1.0), ("cold", 1.0), ("cold", 1.0), ("absent", 5.0)],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        stream_rows = (
            mix_sources(input_df, weights_df, max_epochs=3)
            .stream()
            .orderBy("position")
            .collect()
        )

    end_offsets = list(accumulate(row.taken for row in stream_rows))
    assert [row.position for row in stream_rows] == [0, *end_offsets[:-1]]
    assert end_offsets[-1] == sum(
        len(words_of(text)) for (text,) in rows_of(input_df, "text")
    )
    assert all(rows[row.doc_id][2].startswith(row.text) for row in stream_rows)
    assert all(len(words_of(row.text)) == row.taken for row in stream_rows)
    hot_running_totals = accumulate(
        row.taken * (row.source == "hot") for row in stream_rows
    )
    assert all(
        abs(hot_total - end / 3) <= 9
        for hot_total, end in zip(hot_running_totals, end_offsets)
    )
    cold_epochs = [row.epoch for row in stream_rows if row.source == "cold"]
    assert cold_epochs == sorted(cold_epochs) and cold_epochs[-1] == 2

    repartitioned_stream_df = mix_sources(
        input_df.repartition(5), weights_df, max_epochs=3
    ).stream()
    assert repartitioned_stream_df.orderBy("position").collect() == stream_rows


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, None, "z"),
        (None, "a", "not counted"),
    ]
    conflicting_columns = {name: lit(7) for name in ("size", "row", "taken")}
    input_df = create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows).withColumns(
        conflicting_columns
    )
    mix = mix_sources(
        input_df,
        create_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), (None, None)]),
        budget=9,
        max_epochs=2,
    )
    expected_usage = [
        (1, 2, 2, 4.0, 4, "a"),
        (2, 1, 1, 0.0, 0, None),
        (None, 2, 2, 4.0, 0, "a"),
    ]
    assert rows_of(mix.usage()) == expected_usage
    assert rows_of(mix.stream(), "position taken size row") == [
        (0, 2, 7, 7),
        (2, 2, 7, 7),
    ]


def test_handles_empty_input(spark):
    mix = plans.standard_mix(create_df(spark, SOURCE_DOCUMENT_SCHEMA, []))
    assert mix.usage().isEmpty() and mix.stream().isEmpty()

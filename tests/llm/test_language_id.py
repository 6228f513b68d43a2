"""Tests for language identification on held-out documents and mixtures of synthetic languages."""

import zlib

import pytest
from pyspark.sql.functions import lit

from chartwork.llm import plans
from chartwork.llm.language_id import identify, train
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_random_text,
    read_table_rows,
)
from tests.support import create_df, rows_of

# The alphabets overlap, so that single words are often ambiguous.
ALPHABETS = {"one": "abcdefgh", "two": "efghijkl", "three": "ijklmnöß"}


def create_labelled_df(spark, rows):
    return create_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_random_text(0, 3000, alphabet))
        for lang, alphabet in ALPHABETS.items()
    ]
    return train(
        create_labelled_df(
            spark, [*rows, (None, "xyz"), ("one", None), ("digits", "12 34")]
        )
    )


def test_held_out_accuracy(spark, typical):
    predictions = collect_by_id(plans.language_predictions(spark, typical))
    labels = dict(read_table_rows(typical, "documents", "doc_id", "lang"))
    assert predictions.keys() == labels.keys()
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    is_correct = [
        row.lang_pred == labels[doc_id]
        for doc_id, row in predictions.items()
        if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [
        {"one": 300},
        {"two": 700, "three": 300},
        {"three": 500, "one": 300, "two": 200},
    ]
    texts = [
        " ".join(
            generate_random_text(1, count, ALPHABETS[lang])
            for lang, count in mix.items()
        )
        for mix in mixtures
    ]
    predictions = collect_by_id(identify(documents(spark, enumerate(texts)), model))
    for doc_id, mix in enumerate(mixtures):
        assert [lang for lang, _ in predictions[doc_id].languages] == list(mix)
        expected_proportions = {
            lang: count / sum(mix.values()) for lang, count in mix.items()
        }
        assert dict(predictions[doc_id].languages) == pytest.approx(
            expected_proportions, abs=0.03
        )


def test_single_foreign_word_does_not_add_a_language(spark, model):
    input_df = documents(
        spark, [(1, generate_random_text(2, 300, ALPHABETS["one"]) + " mnößmn")]
    )
    assert identify(input_df, model).first().languages == [("one", 1.0)]
    assert len(identify(input_df, model, penalty=0.1).first().languages) == 2


def test_long_text_is_not_truncated(spark, model):
    text = (
        generate_random_text(3, 20_000, ALPHABETS["one"]) * 8
        + " "
        + generate_random_text(4, 20_000, ALPHABETS["three"]) * 12
    )
    prediction = identify(documents(spark, [(1, text)]), model).drop("text").first()
    assert (prediction.lang_pred, prediction.score) == (
        "three",
        pytest.approx(0.6, abs=0.01),
    )


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("one", "three", "two")
    input_df = documents(
        spark, [(1, None), (2, ""), (3, "12 !? ²"), *[(4, "ABBA!!")] * 2, (None, "mnö")]
    )
    result_df = identify(
        input_df.withColumns({"score": lit("clash"), "row": lit(7)}), model
    )
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "one"),
        (4, "one"),
        (None, "three"),
    ]
    assert rows_of(result_df, "doc_id lang_pred row") == [(*row, 7) for row in expected]
    assert (
        rows_of(result_df.filter("lang_pred = 'und'"), "score languages")
        == [(0.0, [])] * 3
    )
    assert identify(documents(spark, []), model).isEmpty()


def test_handles_tied_scores_and_empty_model(spark):
    input_df = documents(spark, [(1, "some words")])
    tied_model = train(
        create_labelled_df(spark, [("b", "some words"), ("a", "some words")])
    )
    assert rows_of(identify(input_df, tied_model), "lang_pred score") == [("a", 0.5)]
    assert rows_of(
        identify(input_df, train(create_labelled_df(spark, []))), "lang_pred score"
    ) == [("und", 0.0)]

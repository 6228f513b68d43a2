"""Tests for quality counts against brute force and verdicts against labels. Low-quality samples are synthetic."""

from collections import Counter

from pyspark.sql.functions import lit

from chartwork.llm import plans
from chartwork.llm.quality_rules import clean_documents
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_random_text,
    read_table_rows,
    words_of,
)
from tests.support import sort_rows, get_physical_plan, rows_of

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
)


def compute_base_counts(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_corpus_counts_match_brute_force_and_verdicts_match_labels(spark, typical):
    result_df = plans.quality_verdicts(spark, typical)
    rows = read_table_rows(typical, "documents", "doc_id", "text")
    assert rows_of(result_df, BASE_COLUMNS) == sort_rows(
        compute_base_counts(*row) for row in rows
    )

    verdicts = collect_by_id(result_df)
    kept_by_label = {0: [], 1: []}
    for doc_id, label in read_table_rows(typical, "labels", "doc_id", "quality"):
        if not verdicts[doc_id].base_failed:
            kept_by_label[label].append(verdicts[doc_id].kept)
    assert sum(kept_by_label[1]) > 0.98 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) < 0.1 * len(kept_by_label[0])
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_filters_lines_then_rejects_documents_with_too_much_removed(spark):
    valid_line = generate_random_text(1, 80) + "."
    quoted_line = f'He said "{generate_random_text(2, 8)}!"'
    invalid_lines = [
        "Home | News | About.",
        "Back to top",
        "We use cookies.",
        "BUY!! NOW!!",
        "no end",
        "$$$ win ###.",
    ]
    rows = [
        (1, "\n".join([*invalid_lines, valid_line, "", quoted_line, quoted_line])),
        (2, f"{valid_line}\n{generate_random_text(3, 80)}"),
    ]
    result = collect_by_id(clean_documents(documents(spark, rows)))
    assert (result[1].clean_text, result[1].kept, result[1].n_dup_lines) == (
        f"{valid_line}\n{quoted_line}",
        True,
        1,
    )
    assert (
        result[1].navigation_lines,
        result[1].boilerplate_lines,
        result[1].punctuation_lines,
    ) == (2, 1, 3)
    assert (result[2].clean_text, result[2].base_failed, result[2].kept) == (
        valid_line,
        False,
        False,
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_random_text(1, 100_000)
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a a a",
        "x\r\nx\nx\n\n",
        "🙂\xa0é <b>",
        "a b c d a b c",
    ]
    rows = [
        *enumerate(texts),
        (19, "a\n" * 100_000),
        (20, f"{long_text}. {long_text[:60]}"),
        *[(None, "same")] * 2,
    ]
    input_df = documents(spark, rows).withColumns(
        {name: lit(7) for name in ("words", "row", "kept")}
    )
    result_df = clean_documents(input_df)
    assert rows_of(result_df, BASE_COLUMNS) == sort_rows(
        compute_base_counts(*row) for row in rows
    )
    assert rows_of(result_df.filter("kept"), "doc_id words row") == [(20, 7, 7)]
    assert clean_documents(documents(spark, [])).isEmpty()

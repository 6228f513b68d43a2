"""Tests for contamination detection against brute-force edit distance. Benchmark items are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from chartwork.llm import plans
from chartwork.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from chartwork.llm.edit_search import substring_edit_distance
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_random_text,
    read_table_rows,
    words_of,
)
from tests.support import create_df, rows_of


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id bigint, text string", list(rows))


def normalized_words(text):
    return [
        normalized
        for word in words_of(text)
        if (normalized := "".join(filter(str.isalnum, word.casefold())))
    ]


def brute_force_best_match(pattern, text):
    """Return the minimum substring edit distance and the match's end offset, using the full DP table."""
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_token in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_token in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_token != text_token),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_distance_matches_brute_force(pattern, text):
    assert substring_edit_distance(pattern, text) == brute_force_best_match(
        pattern, text
    )


def test_corpus_contamination_matches_brute_force(spark, typical):
    def get_trigrams(words):
        return set(zip(words, words[1:], words[2:]))

    tokenized_items = [
        normalized_words(text)
        for (text,) in read_table_rows(typical, "benchmark", "text")
    ]
    items = [(words, get_trigrams(words)) for words in tokenized_items]
    result = collect_by_id(plans.benchmark_contamination(spark, typical))
    for doc_id, text in read_table_rows(typical, "documents", "doc_id", "text"):
        words = normalized_words(text)
        doc_trigrams = get_trigrams(words)
        # Prefilter on shared trigrams: with at most one word in five edited, some trigram stays intact.
        distances = [
            (brute_force_best_match(item, words)[0], len(item))
            for item, trigrams in items
            if trigrams & doc_trigrams
        ]
        match_distances = [edits for edits, length in distances if 5 * edits <= length]
        assert tuple(result[doc_id]) == (
            doc_id,
            bool(match_distances),
            len(match_distances),
            min(match_distances, default=None),
        )
    assert any(row.contaminated for row in result.values())


def test_recall_at_max_edit_distance_across_shards(spark):
    lengths = random.Random(1).choices([3, 5, 10, 15, 30, 45, 64, 65, 200], k=600)
    items = [generate_random_text(n, length) for n, length in enumerate(lengths)]
    texts = [
        f"{generate_random_text(f'a{n}', n % 30)} {apply_random_edits(item, n, length // 5 + (n % 6 == 0))} {generate_random_text(f'b{n}', n % 20)}"
        for n, (item, length) in enumerate(zip(items, lengths))
    ]
    best_matches = [
        (n, n, *brute_force_best_match(words_of(items[n]), words_of(texts[n])))
        for n in range(len(items))
    ]
    expected = {row for row in best_matches if 5 * row[2] <= lengths[row[0]]}
    docs_df = documents(spark, enumerate(texts))
    config = SearchConfig(shard_bytes=100_000)
    actual = set(
        rows_of(
            find_contamination(
                docs_df, create_benchmark_df(spark, enumerate(items)), config
            )
        )
    )
    assert len(expected) < len(items)
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_handles_edge_case_rows(spark):
    item = generate_random_text(1, 20) + " straße"
    words = words_of(item)
    benchmark_df = create_benchmark_df(
        spark,
        [(1, item), (1, item), (None, "la la la la la"), (2, None), (3, ""), (4, "?!")],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(words[:10])),
        (4, " ".join(words[10:])),
        (None, item),
    ]
    rows += [(5, "!! | ".join(words).upper())] * 2 + [
        (6, f"{generate_random_text(2, 400_000)} {item}"),
        (7, "La, " * 9),
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: lit(7) for name in ("edits", "item_id", "row")}
    )
    flagged_df = flag_contaminated(docs_df, benchmark_df)
    expected = [(doc_id, 1, 0, 7) for doc_id in (5, 5, 6, 7)]
    assert (
        rows_of(flagged_df.filter("contaminated"), "doc_id n_items edits item_id")
        == expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert rows_of(clean_df, "doc_id edits") == [(n, 7) for n in (1, 2, 3, 4, None)]


def test_empty_inputs_produce_no_matches(spark):
    assert find_contamination(
        documents(spark, []), create_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()
    assert find_contamination(
        documents(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    ).isEmpty()

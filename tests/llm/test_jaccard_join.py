"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from chartwork.llm import plans, tiles
from chartwork.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from chartwork.llm.minhash import SimilarityConfig
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_random_text,
    read_table_rows,
    words_of,
)
from tests.support import rows_of


def find_similar_pairs(rows):
    shingles = {}
    for doc_id, text in sorted(rows):
        if words := words_of(text):
            shingles[doc_id] = {
                hash(tuple(words[start : start + 5]))
                for start in range(max(len(words) - 4, 1))
            }
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        if 5 * min(len(left_set), len(right_set)) >= 4 * max(
            len(left_set), len(right_set)
        ):
            intersection_size = len(left_set & right_set)
            if 5 * intersection_size >= 4 * (
                union_size := len(left_set) + len(right_set) - intersection_size
            ):
                yield left_id, right_id, intersection_size / union_size


def brute_force_clusters(rows):
    """Return each document's ID, cluster ID and degree in the similarity graph."""
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    degree = {doc_id: 0 for doc_id, _ in rows}
    for left_id, right_id, _ in find_similar_pairs(rows):
        degree[left_id] += 1
        degree[right_id] += 1
        if right_id not in clusters[left_id]:
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(clusters[doc_id]), degree[doc_id]) for doc_id in sorted(clusters)
    ]


def generate_near_duplicates():
    """Generate many near duplicates around the threshold, exact duplicates and a chain of sliding windows."""
    original = generate_random_text(1, 90)
    chain_words = words_of(generate_random_text(2, 400))
    texts = [apply_random_edits(original, seed, seed % 4) for seed in range(240)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    return list(
        enumerate(
            reversed(texts + [generate_random_text(seed, 40) for seed in range(10, 40)])
        )
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Force a small block size and record the number of tile rows in each pass."""
    row_counts, original_pruned = [], tiles.pruned

    def count_then_prune(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_pruned(tiles_df, *args)

    monkeypatch.setattr(tiles, "_BLOCK_MEMBERS", 4)
    monkeypatch.setattr(tiles, "pruned", count_then_prune)
    return row_counts


def test_corpus_clusters_match_brute_force(spark, typical):
    rows = read_table_rows(typical, "documents", "doc_id", "text")
    assert rows_of(
        plans.near_duplicate_classes(spark, typical)
    ) == brute_force_clusters(rows)


def test_splitting_buckets_into_blocks_preserves_all_links(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_BLOCK_MEMBERS", 16)
    input_df = documents(spark, generate_near_duplicates())
    expected = brute_force_clusters(generate_near_duplicates())
    assert rows_of(similarity_classes(input_df)) == expected
    assert rows_of(drop_near_duplicates(input_df), "doc_id") == sorted(
        {(cluster_id,) for _, cluster_id, _ in expected}
    )


def test_deduplicating_large_cluster_skips_cross_block_comparisons(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_BLOCK_MEMBERS", 16)
    input_df = documents(
        spark,
        [
            (seed, apply_random_edits(generate_random_text(1, 200), seed, 1))
            for seed in range(300)
        ],
    )
    with mock.patch.object(tiles, "pruned", wraps=tiles.pruned) as pruned_spy:
        assert rows_of(drop_near_duplicates(input_df), "doc_id") == [(0,)]
    assert pruned_spy.call_count == 1


def test_counts_links_between_close_duplicates_without_pairwise_comparison(
    spark, tile_rows
):
    rows = [
        (seed, apply_random_edits(generate_random_text(1, 200), seed, 1))
        for seed in range(300)
    ]
    assert rows_of(similarity_classes(documents(spark, rows))) == [
        (seed, 0, 299) for seed in range(300)
    ]
    # Comparing all pairs of blocks would produce about 50 rows per document per band.
    assert sum(tile_rows) < len(rows) * SimilarityConfig().bands


def test_pages_sharing_a_template_are_compared_only_with_similar_pages(
    spark, tile_rows
):
    texts = [
        f"{generate_random_text('template', 140)} {generate_random_text(seed, 60)}"
        for seed in range(300)
    ]
    rows = list(
        enumerate(
            texts
            + [
                apply_random_edits(text, seed, 1 + seed % 6)
                for seed, text in enumerate(texts[:40])
            ]
        )
    )
    assert rows_of(similarity_classes(documents(spark, rows))) == brute_force_clusters(
        rows
    )
    assert sum(tile_rows) < len(rows) * SimilarityConfig().bands


def test_large_bucket_links_pairs_at_threshold_but_not_below(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_BLOCK_MEMBERS", 8)
    # Any two texts share 40 shingles, so they are linked if they have at most 10 other shingles in total.
    rows = [
        (
            seed,
            f"{generate_random_text('start', 44)} {generate_random_text(seed, seed % 12)}",
        )
        for seed in range(120)
    ]
    assert rows_of(similarity_classes(documents(spark, rows))) == brute_force_clusters(
        rows
    )


def test_similar_pairs_collapses_exact_duplicates_to_representatives(spark):
    first_id_by_text = {
        text: doc_id for doc_id, text in reversed(generate_near_duplicates())
    }
    pairs_df, members_df = similar_pairs(documents(spark, generate_near_duplicates()))
    assert rows_of(pairs_df) == list(
        find_similar_pairs(
            [(doc_id, text) for text, doc_id in first_id_by_text.items()]
        )
    )
    assert rows_of(members_df) == [
        (doc_id, first_id_by_text[text]) for doc_id, text in generate_near_duplicates()
    ]


def test_finds_pairs_at_threshold_but_not_just_below(spark):
    rows = []
    for seed in range(1000):
        words = words_of(generate_random_text(seed, 54))
        rows += [
            (2 * seed, " ".join(words)),
            (2 * seed + 1, " ".join(words[: 43 if seed < 100 else 44])),
        ]
    actual = rows_of(similarity_classes(documents(spark, rows)), "doc_id n_links")
    assert actual == [(doc_id, int(doc_id >= 200)) for doc_id in range(2000)]


def test_pruning_starts_when_posterior_falls_below_tolerance():
    config = SimilarityConfig()
    match_rates = np.linspace(0, 1, 200_001)

    def compute_posterior(n_matches, n_compared):
        density = match_rates**n_matches * (1 - match_rates) ** (n_compared - n_matches)
        return density[match_rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    for n_compared in (32, 64, 160):
        min_matches = config.least_matches(n_compared)
        assert (
            compute_posterior(min_matches - 1, n_compared)
            < config.tolerance
            <= compute_posterior(min_matches, n_compared)
        )


def test_handles_edge_case_rows(spark):
    long_text = generate_random_text(1, 300_000)
    rows = [
        (None, "a b"),
        (1, None),
        (2, " "),
        (3, " "),
        (4, "a b"),
        (5, "a\nb"),
        (5, "a\nb"),
        (6, "A b"),
    ]
    rows += [
        (7, long_text),
        (8, f"{long_text} more"),
        (9, long_text[: len(long_text) // 2]),
    ]
    input_df = documents(spark, rows).withColumns(
        {name: lit(7) for name in ("class_id", "row", "sketch")}
    )
    expected = [
        (1, 1, 0),
        (2, 2, 0),
        (3, 3, 0),
        (4, 4, 1),
        (5, 4, 1),
        (6, 6, 0),
        (7, 7, 1),
        (8, 7, 1),
    ]
    assert rows_of(similarity_classes(input_df)) == [
        *expected,
        (9, 9, 0),
        (None, None, 0),
    ]
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert rows_of(deduplicated_df, "doc_id class_id") == [
        (doc_id, 7) for doc_id in (1, 2, 3, 4, 6, 7, 9, None)
    ]


def test_handles_empty_input(spark):
    assert similarity_classes(documents(spark, [])).isEmpty()

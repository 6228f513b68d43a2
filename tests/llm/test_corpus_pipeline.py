"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    apply_random_edits,
    generate_random_text,
    words_of,
)
from tests.support import get_file_stats, create_df, rows_of

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string"
ITEM = generate_random_text("item", 25)
PASSAGE = generate_random_text("passage", 60)


def create_corpus(spark, data_dir, rows):
    docs_df = create_df(spark, CORPUS_SCHEMA, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df = docs_df.withColumns(
        {name: lit(7) for name in ("score", "n_words", "row", "removed")}
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_df(spark, "item_id bigint, text string", [(1, ITEM)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path, output):
    texts = {n: generate_random_text(n, 200) for n in range(10)} | {
        10: None,
        11: "123 456",
    }
    texts |= {
        12: texts[0],
        13: apply_random_edits(texts[1], 1, 1),
        14: f"{PASSAGE} {generate_random_text(14, 99)}",
    }
    texts |= {
        15: f"{generate_random_text(15, 99)}\n{PASSAGE}",
        16: PASSAGE,
        17: f"{generate_random_text(17, 99)} {apply_random_edits(ITEM, 1, 2)}",
    }
    rows = [
        (n, text, None if n == 5 else "xx", ["a", "b", None][n % 3])
        for n, text in texts.items()
    ]
    docs_df = create_corpus(
        spark,
        tmp_path,
        [*rows, rows[2], (None, generate_random_text(18, 50), "xx", "a")],
    )
    stream_df = corpus_pipeline.run(spark, str(tmp_path), output)

    expected_ids = {None, *texts}
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10, 11}, {12, 13}, {16}, {17}]
    ):
        stage_df, expected_ids = (
            spark.read.parquet(f"{output}/{stage_name}"),
            expected_ids - dropped_ids,
        )
        assert stage_df.dtypes == docs_df.dtypes
        assert set(rows_of(stage_df, "doc_id score n_words row removed")) == {
            (n, 7, 7, 7, 7) for n in expected_ids
        }
    cleaned = collect_by_id(stage_df.filter("doc_id IS NOT NULL"))
    assert {n: row.text for n, row in cleaned.items() if row.text != texts[n]} == {
        15: f"{generate_random_text(15, 99)}\n"
    }
    assert all(row.n_chars == len(row.text) for row in cleaned.values())

    total_words = sum(len(words_of(row.text)) for row in cleaned.values())
    assert sum(len(words_of(row.text)) for row in stream_df.collect()) == pytest.approx(
        1.5 * total_words, abs=2
    )

    stats_before = get_file_stats(output)
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path), output)) == rows_of(
        stream_df
    )
    assert get_file_stats(output) == stats_before


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""Five-stage pipeline that turns raw documents into a training stream.

    spark-submit corpus_pipeline.py --source /data/corpus --output /data/prepared

Each stage reads the previous stage's full output and is written as Parquet before the next begins. All
but the last preserve the document schema. The source directory contains ``documents.parquet`` (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``) and ``benchmark.parquet`` (``item_id``, ``text``).
Extra columns pass through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from chartwork.llm import language_id, plans
from chartwork.llm.decontamination import drop_contaminated
from chartwork.llm.frames import pack_row
from chartwork.llm.jaccard_join import drop_near_duplicates
from chartwork.llm.substring_dedup import remove_repeated_windows
from chartwork.session import build_session
from chartwork.sources import files
from chartwork.sources.output import JobOutput
from chartwork.sources.scratch import new_scratch_path

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The language classifier is trained on all rows with a ``lang`` label, so the result is empty if there
    are none. Retained rows are unchanged, including duplicates.
    """
    scored_df = language_id.identify(pack_row(docs, "text"), language_id.train(docs))
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per cluster of exact and near duplicates.

    Rows with a null ID are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ID, and update ``n_chars``.

    Documents that lose every word are dropped, and rows are deduplicated by ID. Rows with a null ID or
    no words pass through unchanged.
    """
    packed_df = pack_row(docs, "doc_id", "text").withColumn(
        "row", col("row").withField("text", lit(""))
    )
    deduped_df = remove_repeated_windows(packed_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return deduped_df.select(updated_row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item. Rows with a null ID or text are retained."""
    return drop_contaminated(docs, plans.read(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Apply the standard source mix, returning one row per document use with its stream ``position``.

    Rows with a null ID or no words are excluded. Existing ``epoch``, ``position`` and ``taken`` columns
    are overwritten.
    """
    return (
        plans.standard_mix(docs)
        .stream()
        .withColumn("n_chars", length("text").cast("bigint"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run :data:`STAGES` on the documents in ``sf_dir`` and return the final stage's output.

    Stages are written under ``output``, which defaults to a new directory in the shared scratch space.
    Rerunning with the same output resumes an interrupted run after its last completed stage.
    """
    output_dir = output or new_scratch_path(spark, "corpus")
    job = JobOutput.claim(
        spark, output_dir, "corpus_pipeline", source=files.qualify_path(spark, sf_dir)
    )
    docs = plans.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = job.write(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "--source", required=True, help="folder with the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets one table per stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)

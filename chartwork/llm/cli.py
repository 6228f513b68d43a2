"""Run one corpus operator on a Parquet table and write the result to a folder.

The result is written to ``rows.parquet``, which can be the next command's input. An interrupted command
can be rerun. An output folder written with different options or from a different input is rejected.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartwork.llm import language_id
from chartwork.llm.decontamination import SearchConfig, drop_contaminated
from chartwork.llm.jaccard_join import drop_near_duplicates
from chartwork.llm.licenses import scan_licenses
from chartwork.llm.minhash import SimilarityConfig
from chartwork.llm.mixing import mix_sources
from chartwork.llm.quality_rules import QualityRules, clean_documents
from chartwork.llm.substring_dedup import remove_repeated_windows
from chartwork.llm.suffix_dedup import remove_repeated_bytes
from chartwork.llm.token_counts import length_histogram
from chartwork.llm.url_filters import has_spam_word, classify_urls
from chartwork.session import build_session
from chartwork.sources.output import JobOutput, fingerprint_input_files

# Options whose values are paths to additional Parquet tables.
_TABLES = ("labelled", "benchmark", "rules", "weights")


def main(
    argv: Sequence[str] | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Run the command given in ``argv`` and return its output DataFrame."""
    options = vars(_parser().parse_args(argv))
    command, operator, input_path, output_path = map(
        options.pop, ("command", "operator", "input", "output")
    )
    spark = spark or build_session()
    df = spark.read.parquet(input_path)
    tables = {
        name: spark.read.parquet(options[name]) for name in _TABLES if name in options
    }
    job = JobOutput.claim(
        spark,
        output_path,
        command,
        source=fingerprint_input_files(df, *tables.values()),
        **options,
    )
    return job.write("rows.parquet", lambda: operator(df, **options | tables))


def _identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    return language_id.identify(documents, language_id.train(labelled))


def _clean(documents: DataFrame, **limits: float) -> DataFrame:
    cleaned = clean_documents(documents, QualityRules(**limits)).filter("kept")
    return cleaned.withColumn("text", col("clean_text")).drop(
        "clean_text", "kept", "base_failed"
    )


def _drop_near_duplicates(documents: DataFrame, **similarity: float) -> DataFrame:
    return drop_near_duplicates(documents, SimilarityConfig(**similarity))


def _decontaminate(
    documents: DataFrame, benchmark: DataFrame, **search: float
) -> DataFrame:
    return drop_contaminated(documents, benchmark, SearchConfig(**search))


def _classify_urls(
    pages: DataFrame, rules: DataFrame, unwanted: str | None = None
) -> DataFrame:
    return classify_urls(
        pages, rules, col(unwanted) if unwanted else has_spam_word("url")
    )


def _mix(documents: DataFrame, weights: DataFrame, **amounts: float) -> DataFrame:
    return mix_sources(documents, weights, **amounts).stream().orderBy("position")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m chartwork.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, operator: Callable[..., DataFrame], summary: str
    ) -> Callable[..., object]:
        # Suppress omitted options so that the operator's own defaults apply.
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument(
            "--input", required=True, help="Parquet file or folder to read"
        )
        subparser.add_argument(
            "--output", required=True, help="folder that gets rows.parquet"
        )
        return subparser.add_argument

    add_option = add_command(
        "count-tokens", length_histogram, "count documents by encoded length"
    )
    add_option("--vocabulary", required=True, help="a .tiktoken, .json or .model file")

    add_option = add_command(
        "identify-languages", _identify_languages, "add each document's languages"
    )
    add_option("--labelled", required=True, help="table of text and lang to learn from")

    add_option = add_command(
        "clean", _clean, "remove junk lines, and documents that are mostly junk"
    )
    add_option("--min-words", type=int, help="fewest words that a document may have")
    add_option(
        "--max-loss",
        type=float,
        help="largest share of a document that cleaning may take",
    )

    add_option = add_command(
        "drop-near-duplicates",
        _drop_near_duplicates,
        "keep one of each class of near copies",
    )
    add_option("--threshold", type=float, help="least Jaccard similarity of a link")
    add_option("--shingle-words", type=int, help="words per shingle")

    add_option = add_command(
        "cut-passages", remove_repeated_windows, "cut passages that a smaller id has"
    )
    add_option("--window", type=int, help="fewest words of a passage")

    add_option = add_command(
        "cut-repeats", remove_repeated_bytes, "cut every occurrence of long repeats"
    )
    add_option("--length", type=int, help="fewest bytes of a repeat")

    add_option = add_command(
        "drop-leaks", _decontaminate, "drop documents that hold a benchmark item"
    )
    add_option("--benchmark", required=True, help="table of item_id and text")
    add_option(
        "--edit-rate",
        type=float,
        help="largest share of an item's words that may be edited",
    )

    add_option = add_command("judge-urls", _classify_urls, "allow or block each url")
    add_option("--rules", required=True, help="table of host, path and verdict")
    add_option(
        "--unwanted",
        help="boolean column that labels pages; by default, spam words in the url do",
    )

    add_option = add_command(
        "scan-licenses", scan_licenses, "find the licence of each doc_id, path and text"
    )
    add_option(
        "--min-cosine", type=float, help="least similarity to a licence template"
    )

    add_option = add_command(
        "mix",
        _mix,
        "write a training stream in which sources have their target weights",
    )
    add_option("--weights", required=True, help="table of source and weight")
    add_option(
        "--budget", type=float, help="words to take, as a multiple of the corpus"
    )
    add_option("--max-epochs", type=int, help="most uses of one document")
    add_option("--seed", type=int, help="picks the order of documents")
    return parser

"""Tests for the corpus CLI commands, using synthetic texts and URLs."""

import os

import pytest

from chartwork.llm.cli import main
from chartwork.llm.license_templates import TEMPLATES
from chartwork.llm.plans import VOCABULARY
from tests.llm.support import DOCUMENT_SCHEMA, apply_random_edits, generate_random_text
from tests.support import get_file_stats, create_df, rows_of


@pytest.fixture
def stored(spark, tmp_path):
    def write_table(name, schema, rows):
        create_df(spark, schema, list(rows)).write.parquet(path := str(tmp_path / name))
        return path

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_path, *options):
        return main(
            [
                command,
                "--input",
                input_path,
                "--output",
                str(tmp_path / command),
                *options,
            ],
            spark,
        )

    return run_command


def test_commands_can_be_chained(stored, run, tmp_path):
    item = generate_random_text("item", 20)
    passage = generate_random_text("passage", 8)
    texts = [
        f"{passage} {generate_random_text(0, 200)}.",
        "Home",
        f"{generate_random_text(2, 60)} {item}.",
        f"{passage} {generate_random_text(3, 60)}.",
    ]
    texts += [
        apply_random_edits(texts[0], 1, 1),
        f"Menu\n{generate_random_text(5, 60)}.",
    ]
    input_path = stored(
        "raw",
        f"{DOCUMENT_SCHEMA}, source string",
        [(n, text, "web") for n, text in enumerate(texts)],
    )
    benchmark_path = stored("benchmark", "item_id bigint, text string", [(1, item)])
    weights_path = stored("weights", "source string, weight double", [("web", 1.0)])
    for command, *options in [
        ["clean"],
        ["drop-near-duplicates", "--threshold", "0.9"],
        ["cut-passages", "--window", "8"],
        ["drop-leaks", "--benchmark", benchmark_path],
        ["mix", "--weights", weights_path],
    ]:
        result_df = run(command, input_path, *options)
        input_path = str(tmp_path / command / "rows.parquet")
    assert rows_of(result_df, "doc_id text") == [
        (0, texts[0]),
        (3, f"{generate_random_text(3, 60)}."),
        (5, f"{generate_random_text(5, 60)}."),
    ]


def test_commands_annotate_input_rows(stored, run):
    license_name, license_text = TEMPLATES[0]
    rows = [(1, license_text, "LICENSE", "en"), (2, "жук " * 20, "notes/a.txt", "ru")]
    input_path = stored("files", f"{DOCUMENT_SCHEMA}, path string, lang string", rows)
    assert rows_of(run("scan-licenses", input_path), "doc_id license") == [
        (1, license_name),
        (2, license_name),
    ]
    predictions_df = run("identify-languages", input_path, "--labelled", input_path)
    assert rows_of(predictions_df, "doc_id lang_pred") == [(1, "en"), (2, "ru")]
    assert (
        run("cut-repeats", input_path, "--length", "40")
        .filter("doc_id = 2")
        .first()
        .kept
        == b""
    )

    pages_path = stored(
        "pages", "url string", [("https://a.test/x",), ("https://b.test/x",)]
    )
    rules_path = stored(
        "rules", "host string, path string, verdict string", [("a.test", "/", "block")]
    )
    verdicts_df = run("judge-urls", pages_path, "--rules", rules_path)
    assert rows_of(verdicts_df, "host verdict") == [
        ("a.test", "block"),
        ("b.test", "allow"),
    ]


def test_rerun_is_idempotent_and_rejects_different_input(stored, run, tmp_path):
    options = "--vocabulary", os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    input_path = stored("raw", DOCUMENT_SCHEMA, [(1, "a"), (2, None)])
    assert rows_of(run("count-tokens", input_path, *options), "n_tokens n_docs") == [
        (0, 1),
        (1, 1),
    ]
    stats_before = get_file_stats(tmp_path / "count-tokens")
    run("count-tokens", input_path, *options)
    assert get_file_stats(tmp_path / "count-tokens") == stats_before
    with pytest.raises(FileExistsError):
        run("count-tokens", stored("other", DOCUMENT_SCHEMA, []), *options)

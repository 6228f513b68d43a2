"""Helpers for building and inspecting small synthetic test corpora."""

import random
import re

import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyzé"):
    """Generate ``num_words`` words, random enough to avoid accidentally repeated n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    """Apply ``num_edits`` random word insertions, deletions or substitutions to ``text``."""
    rng, words = random.Random(seed), words_of(text)
    for i in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"new{seed}x{i}"
        words[position : position + 1] = rng.choice(
            [[], [new_word], [new_word, words[position]]]
        )
    return " ".join(words)


def documents(spark, rows):
    """Create a three-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, DOCUMENT_SCHEMA, list(rows)).repartition(3)


def read_table_rows(data_dir, table, *columns):
    """Read the given columns of a Parquet table in ``data_dir`` as a list of tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}

"""Tests for fingerprint counting over single- and multi-hop shuffles, against an in-memory reference."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from chartwork.llm import fingerprints
from chartwork.llm.arrays import splitmix64
from chartwork.llm.fingerprints import (
    TextFingerprints,
    hop_spans,
    repeated_fingerprints,
)
from chartwork.llm.tasks import CHUNK_BYTES
from chartwork.llm.words import Words
from tests.llm.support import documents
from tests.support import written_plans


@pytest.mark.parametrize("spare_first", [False, True])
@pytest.mark.parametrize(("fan_out", "hops"), [(1000, 1), (12, 2), (5, 3)])
def test_finds_same_duplicates_for_any_hop_count(
    spark, monkeypatch, fan_out, hops, spare_first
):
    def parse_fingerprints(texts):
        words = Words.of(texts)
        values = words.vocabulary.cast(pa.uint64()).to_numpy()[words.codes]
        return TextFingerprints(values, splitmix64(values), words.offsets)

    monkeypatch.setattr(fingerprints, "_FINGERPRINTS_PER_BUCKET", 50)
    monkeypatch.setattr(fingerprints, "_LEAST_PARCEL", CHUNK_BYTES // 5 // fan_out)
    rng = random.Random(hops)
    values_by_doc = {
        doc_id: [0, *rng.choices(range(9000), k=rng.randrange(30))]
        for doc_id in range(-150, 150)
    }
    inverted_index = defaultdict(list)
    for doc_id, values in values_by_doc.items():
        for value in values:
            inverted_index[value].append(doc_id)
    expected = {
        (doc_id, value)
        for value, doc_ids in inverted_index.items()
        for doc_id in doc_ids
        if (doc_id > doc_ids[0] if spare_first else len(doc_ids) > 1)
    }

    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(map(str, values)))
            for doc_id, values in values_by_doc.items()
        ],
    )
    with written_plans() as plans:
        actual = repeated_fingerprints(
            docs_df.repartition(16), parse_fingerprints, 5, spare_first
        ).collect()
    assert {
        (doc_id, value) for doc_id, values in actual for value in values
    } == expected
    assert len({doc_id for doc_id, _ in actual}) == len(actual)
    assert plans[0].count("MapInArrow") == 1 + 2 * hops


def test_two_hops_suffice_for_100_tb():
    assert hop_spans(20_000, fan_out=21_845) == [1]
    assert hop_spans(11_000_000, fan_out=21_845) == [3317, 1]

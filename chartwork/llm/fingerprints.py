"""Find duplicate text segments across a corpus by counting their fingerprints.

There is one fingerprint for every few bytes of text, too many to shuffle as individual rows. They are
packed into arrays instead, with one row per text chunk and hash bucket. When a high bucket count would
make those arrays too small, the shuffle runs in several hops, each to a narrower range of buckets. Every
chunk and intermediate bucket deduplicates locally and forwards each fingerprint for counting only once,
so even one that occurs in most documents causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, zeroifnull

from chartwork.llm.arrays import (
    to_list_array,
    parent_indices,
    flatten_with_offsets,
    run_offsets,
    splitmix64,
)
from chartwork.llm.tasks import CHUNK_BYTES, BatchFunction, map_groups, map_texts
from chartwork.session import get_shuffle_partitions
from chartwork.sources.scratch import materialize_steps

_FINGERPRINTS_PER_BUCKET = 1_500_000
# Below this mean number of fingerprints per packed row, row overhead costs about as much as another hop.
_LEAST_PARCEL = 16
# `settled` marks rows of confirmed duplicates, which only need to be routed to their documents' buckets.
_SHUFFLE_SCHEMA = "bucket int, settled boolean, fingerprints array<bigint>, doc_ids array<bigint>, destinations array<int>"


@dataclass(frozen=True)
class TextFingerprints:
    """Segment fingerprints for a batch of texts, delimited per text by ``offsets``.

    Equal segments must have equal ``fingerprints`` and ``routes``. The route determines a segment's bucket.
    """

    fingerprints: np.ndarray
    routes: np.ndarray
    offsets: np.ndarray


def repeated_fingerprints(
    documents: DataFrame,
    fingerprint_fn: Callable[[pa.Array], TextFingerprints],
    segment_bytes: int,
    spare_first: bool,
) -> DataFrame:
    """Return each ``doc_id`` that has duplicate segments, with an array of their ``fingerprints``.

    A segment is a duplicate if it occurs anywhere else or, with ``spare_first``, in a document with a
    smaller id. The bucket count scales with the corpus, assuming one segment per ``segment_bytes``,
    so memory per task stays bounded.
    """
    spark = documents.sparkSession
    texts = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), "text"
    )
    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    num_tasks = get_shuffle_partitions(spark)
    num_buckets = num_tasks * max(
        1, math.ceil(total_bytes / segment_bytes / _FINGERPRINTS_PER_BUCKET / num_tasks)
    )
    first_span, *later_spans = hop_spans(
        num_buckets, fan_out=max(2, CHUNK_BYTES // segment_bytes // _LEAST_PARCEL)
    )

    def route_by_doc_id(duplicates: _FingerprintBatch, origin: int) -> pa.RecordBatch:
        return replace(
            duplicates, destinations=splitmix64(duplicates.ids) % num_buckets
        ).packed(origin, first_span, True)

    def map_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        segments = fingerprint_fn(chunk["text"])
        ids = chunk["doc_id"].to_numpy()
        fingerprints = segments.fingerprints.view(np.int64)
        origin = splitmix64(ids[:1]).item()
        batch = _FingerprintBatch(
            fingerprints,
            ids[parent_indices(segments.offsets)],
            segments.routes % num_buckets,
        )
        is_first, is_duplicate = batch.tally(spare_first)
        yield batch[is_first].packed(origin, first_span, settled=False)
        yield route_by_doc_id(batch[is_duplicate], origin)

    def reduce_bucket(bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = _FingerprintBatch.unpacked(bucket)
        sizes = bucket["doc_ids"].value_lengths().to_numpy()
        is_confirmed = np.repeat(
            bucket["settled"].to_numpy(zero_copy_only=False), sizes
        )
        yield route_by_doc_id(
            batch[is_confirmed | batch.tally(spare_first)[1]],
            bucket["bucket"][0].as_py(),
        )

    def map_buckets(
        packed_df: DataFrame, batch_fn: BatchFunction, schema: str
    ) -> DataFrame:
        return map_groups(
            packed_df.repartitionById(num_tasks, "bucket"), ["bucket"], batch_fn, schema
        )

    def shuffle_and_reduce(
        packed_df: DataFrame, reduce_fn: BatchFunction, schema: str
    ) -> DataFrame:
        for span in later_spans:
            packed_df = map_buckets(
                packed_df,
                partial(_forward_fingerprints, span=span, spare_first=spare_first),
                _SHUFFLE_SCHEMA,
            )
        return map_buckets(packed_df, reduce_fn, schema)

    # Routing depends on a segment's chunk, so sort to ensure that a retried task produces the same chunks.
    duplicates_df = shuffle_and_reduce(
        map_texts(texts.sortWithinPartitions("doc_id"), map_chunk, _SHUFFLE_SCHEMA),
        reduce_bucket,
        _SHUFFLE_SCHEMA,
    )
    per_document = shuffle_and_reduce(
        duplicates_df, _gather_repeats, "doc_id bigint, fingerprints array<bigint>"
    )
    return materialize_steps(spark, lambda: per_document)


def hop_spans(buckets: int, fan_out: int) -> list[int]:
    """Return the bucket range width for each shuffle hop, with at most ``fan_out`` targets per sender."""
    num_hops = 1
    while fan_out**num_hops < buckets:
        num_hops += 1
    balanced_fan_out = min(fan_out, math.ceil(buckets ** (1 / num_hops)))
    return [balanced_fan_out**hop for hop in reversed(range(num_hops))]


@dataclass(frozen=True)
class _FingerprintBatch:
    """Fingerprints being shuffled, with their document ids and destination buckets."""

    fingerprints: np.ndarray
    ids: np.ndarray
    destinations: np.ndarray

    def __getitem__(self, mask: np.ndarray) -> _FingerprintBatch:
        return _FingerprintBatch(
            self.fingerprints[mask], self.ids[mask], self.destinations[mask]
        )

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch) -> _FingerprintBatch:
        (ids, offsets), (destinations, _) = flatten_with_offsets(
            batch["doc_ids"]
        ), flatten_with_offsets(batch["destinations"])
        if not len(destinations):
            destinations = np.repeat(batch["bucket"].to_numpy(), np.diff(offsets))
        return cls(flatten_with_offsets(batch["fingerprints"])[0], ids, destinations)

    def packed(self, origin: int, span: int, settled: bool) -> pa.RecordBatch:
        """Pack into one row per range of ``span`` buckets; ``origin`` selects the target bucket in each range.

        A document's fingerprints stay contiguous so that their ids compress well. Destinations are
        omitted on the last hop.
        """
        next_buckets = self.destinations.astype(np.int64) // span * span + origin % span
        sorted_keys = np.sort(next_buckets << 32 | np.arange(len(next_buckets)))
        next_buckets = (sorted_keys >> 32).astype(np.int32)
        order = sorted_keys & 0xFFFFFFFF
        offsets = run_offsets(next_buckets)
        dest_indices, dest_offsets = (
            (order, offsets) if span > 1 else (order[:0], np.zeros_like(offsets))
        )
        return pa.record_batch(
            {
                "bucket": next_buckets[offsets[:-1]],
                "settled": np.full(len(offsets) - 1, settled),
                "fingerprints": to_list_array(self.fingerprints[order], offsets),
                "doc_ids": to_list_array(self.ids[order], offsets),
                "destinations": to_list_array(
                    self.destinations[dest_indices].astype(np.int32), dest_offsets
                ),
            }
        )

    def tally(self, spare_first: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: one occurrence of each fingerprint with its smallest id, and the duplicates."""
        order = np.argsort(self.fingerprints)
        offsets = run_offsets(self.fingerprints[order])
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        ids = self.ids[order]
        has_larger_id = ids > np.repeat(np.minimum.reduceat(ids, starts), sizes)
        is_first, is_duplicate = np.zeros((2, len(order)), bool)
        is_first[np.maximum.reduceat(np.where(has_larger_id, -1, order), starts)] = True
        is_duplicate[
            order[has_larger_id if spare_first else np.repeat(sizes > 1, sizes)]
        ] = True
        return is_first, is_duplicate


def _forward_fingerprints(
    bucket: pa.RecordBatch, span: int, spare_first: bool
) -> Iterator[pa.RecordBatch]:
    """Forward fingerprints one hop. Newly found duplicates stay in this bucket until routed by ``doc_id``."""
    bucket_id = bucket["bucket"][0].as_py()
    pending = _FingerprintBatch.unpacked(bucket.filter(pc.invert(bucket["settled"])))
    is_first, is_duplicate = pending.tally(spare_first)
    duplicates = replace(
        pending[is_duplicate], destinations=np.full(is_duplicate.sum(), bucket_id)
    )
    yield pending[is_first].packed(bucket_id, span, settled=False)
    yield duplicates.packed(bucket_id, span, settled=True)
    yield _FingerprintBatch.unpacked(bucket.filter(bucket["settled"])).packed(
        bucket_id, span, settled=True
    )


def _gather_repeats(bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    (fingerprints, _), (ids, _) = flatten_with_offsets(
        bucket["fingerprints"]
    ), flatten_with_offsets(bucket["doc_ids"])
    order = np.argsort(ids)
    offsets = run_offsets(ids[order])
    columns = {
        "doc_id": ids[order[offsets[:-1]]],
        "fingerprints": to_list_array(fingerprints[order], offsets),
    }
    yield pa.record_batch(columns)

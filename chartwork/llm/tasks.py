"""Helpers for running vectorized code in Spark tasks on size-bounded chunks of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from chartwork.llm.arrays import run_offsets

CHUNK_BYTES = 2 << 20

BatchFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create a chunked Arrow UDF from ``func``, which maps texts and any other arrays to a value per text."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = _chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(apply_in_chunks, return_type)


def map_texts(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to chunks of rows, sized by their ``text`` column. It may emit any number of rows."""

    def apply_in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_slices(batch["text"], CHUNK_BYTES):
                yield from func(batch[chunk])

    return df.mapInArrow(apply_in_chunks, schema)


def map_groups(
    df: DataFrame, group_cols: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each group. ``df`` must be partitioned by ``group_cols``, which must be numeric.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch. Each group is buffered
    in memory, so the caller must bound its size.
    """

    def apply_per_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, current_key = [], None
        for batch in batches:
            key_arrays = [batch[name].to_numpy() for name in group_cols]
            for start, stop in pairwise(run_offsets(*key_arrays).tolist()):
                key = [column[start] for column in key_arrays]
                if buffer and key != current_key:
                    yield from func(_concat_batches(buffer))
                    buffer = []
                buffer.append(batch.slice(start, stop - start))
                current_key = key
        if buffer:
            yield from func(_concat_batches(buffer))

    return df.sortWithinPartitions(*group_cols).mapInArrow(apply_per_group, schema)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def _chunk_slices(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Return slices of consecutive texts totaling about ``target_bytes`` each. A text is never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return [
        slice(start, stop)
        for start, stop in pairwise(run_offsets(end_offsets // target_bytes).tolist())
    ]

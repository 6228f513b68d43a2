"""Generate identity keys without a global counter."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from chartwork.model.table import Table
from chartwork.sources.scratch import materialize
from chartwork.sources.tables import Tables, union_all

# Generated keys never reach this limit, so foreign keys at or above it should not advance the sequence.
_REFERENCED_KEY_LIMIT = 2**62


def get_max_key(stored: DataFrame, key: str) -> int:
    """Return the maximum existing key, or 0 for an empty table."""
    return stored.agg(zeroifnull(F.max(key))).first()[0]


def get_max_referenced_key(
    data: Tables, table_definitions: Iterable[Table], parent: Table
) -> int:
    """Return the maximum ``parent`` key referenced in ``data``, whether or not it exists, or 0 if none is.

    New keys must be greater than this, or orphaned rows could end up referencing new parent rows.
    """
    references = [
        data[table.name].select(col(field.name).alias("key"))
        for table in table_definitions
        for field in table.foreign_keys
        if field.parent.name == parent.name and table.name in data
    ]
    return (
        get_max_key(
            union_all(references).filter(col("key") < _REFERENCED_KEY_LIMIT), "key"
        )
        if references
        else 0
    )


def assign_keys(
    rows: DataFrame, key: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive keys, starting at ``after`` + 1, to the rows that have no ``key``.

    Keys ascend by ``order_by``, which must uniquely identify those rows, so the result is independent of
    input order. A distributed sort numbers the rows within each partition. Only one summary row per
    partition is collected, to compute the offsets that convert those numbers to keys.
    """
    if key not in rows.columns:
        rows = rows.withColumn(key, lit(None).cast("bigint"))
    numbered = materialize(
        rows.orderBy(col(key).asc_nulls_first(), *order_by).withColumns(
            {
                "_partition": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        numbered.groupBy("_partition").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_key = after + 1
    for partition_id, first_serial, row_count in partition_stats:
        offsets[partition_id] = next_key - first_serial
        next_key += row_count
    # A single JSON literal keeps query planning cheap, even with a very large number of partitions.
    generated_key = col("_serial") + get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), "_partition"
    )
    return numbered.withColumn(key, coalesce(key, generated_key)).drop(
        "_partition", "_serial"
    )

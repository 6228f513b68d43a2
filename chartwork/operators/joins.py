"""Many-to-one joins: key lookups, effective-dated joins and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, struct, when

from chartwork.operators.groups import first_per_group, drop_null_rows
from chartwork.operators.ordered import last_non_null_preceding, add_running_aggregates


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_by: str | None = None,
) -> DataFrame:
    """Join rows to a lookup table on shared key columns, in a way that lets Spark split a hot key.

    Adaptive query execution broadcasts ``lookup`` if it is small and otherwise splits skewed
    partitions of ``rows``. It cannot split a join that shares its shuffle with an upstream or
    downstream aggregation on the same key. An extra join key that is always 0, but that the optimizer
    cannot constant-fold, gives the join its own shuffles without changing the result.

    If the join key is often null, pass a high-cardinality column as ``nulls_by``. Rows with a null key
    never match, so they can be salted with that column to spread them across shuffle partitions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    zero = F.hash(join_keys[0]).bitwiseAND(0)
    left, right = (side.withColumn("_zero", zero) for side in (rows, lookup))
    if nulls_by:
        has_null_key = reduce(or_, map(isnull, join_keys))
        left = rows.withColumn(
            "_zero", when(has_null_key, F.hash(nulls_by)).otherwise(zero)
        )
    return left.join(right, [*join_keys, "_zero"], how).drop("_zero")


def salted_join_condition(foreign_key: str, parent_key: str, own_key: str) -> Column:
    """Build a join condition that avoids skew on a foreign key that is often null.

    If the join needs a shuffle, rows with a null foreign key are partitioned by ``own_key`` instead.
    """
    return col(foreign_key).isNotNull() & (
        coalesce(foreign_key, own_key) == col(parent_key)
    )


def join_effective_version(
    rows: DataFrame, versions: DataFrame, key: str, as_of: Column
) -> DataFrame:
    """Add the attributes of the version in effect on each row's ``as_of`` date, or nulls if there is none.

    A version is valid from ``effective_date`` through ``expiry_date``. If versions overlap, the one with
    the latest effective date is used. Each distinct key and date is resolved once, and a key has at most
    one version per day, so the range join is bounded by the number of dates rather than the row count.
    """
    dated = rows.withColumn("_day", as_of.cast("date"))
    key_dates = drop_null_rows(dated, key, "_day").select(key, "_day").distinct()
    candidates = key_dates.join(versions, key).filter(
        "_day BETWEEN effective_date AND expiry_date"
    )
    value_columns = [
        c for c in versions.columns if c not in (key, "effective_date", "expiry_date")
    ]
    latest_first = [desc(name) for name in ("effective_date", *value_columns)]
    effective_versions = first_per_group(
        candidates, [key, "_day"], latest_first
    ).select(key, "_day", *value_columns)
    return lookup_join(dated, effective_versions, [key, "_day"]).drop("_day")


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time_column: str,
    row_id: str,
    output_column: str,
) -> DataFrame:
    """Add the latest event with the same key at or before each row's time, as the struct ``output_column``.

    Both sides must have ``key`` and ``time_column``, and ``events`` must be unique on those columns.
    The inputs are unioned into one timeline per key to avoid joining each row to all earlier events.
    Null keys and timestamps never match.
    """
    event_structs = drop_null_rows(events, key, time_column).select(
        key, time_column, struct("*").alias(output_column)
    )
    timeline = rows.unionByName(event_structs, allowMissingColumns=True)
    # Nulls sort first: an event has no row ID, so it precedes rows with the same timestamp, and a row
    # with a null timestamp precedes all events.
    filled = add_running_aggregates(
        timeline,
        [key],
        [time_column, row_id],
        _found=last_non_null_preceding(col(output_column)),
    )
    return filled.filter(col(output_column).isNull()).select(
        *rows.columns, col("_found").alias(output_column)
    )

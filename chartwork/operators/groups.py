"""Filtering, deduplication and top-N operators that reduce data before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def select_distinct_records(extract_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate an extract, returning each record's ``id`` and the requested columns.

    Rows with the same id are exact duplicates, so the other columns can be pruned before the shuffle.
    """
    return extract_df.select("id", *columns).distinct()


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Filtering directly on the row number makes Spark apply the per-group limit in each task before the
    shuffle (for ``n`` up to 1000), so a skewed group is never shuffled in full to a single task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_cols, 1).drop("place")

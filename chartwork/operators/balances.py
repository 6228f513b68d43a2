"""Compute per-period running balances from sparse changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when


def compute_balance_spans(
    changes_df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    last_period: Column,
    **balances: Column,
) -> DataFrame:
    """Add running totals and ``held_through``, the last period before the group's next change.

    ``changes_df`` has one row per group and integer period up to ``last_period``. Each window partition
    is therefore bounded by the number of periods, regardless of the source table's size.
    """
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    running_totals = {
        name: F.sum(change).over(window) for name, change in balances.items()
    }
    spans_df = changes_df.withColumns(
        {**running_totals, "held_through": lead(period_col).over(window) - 1}
    )
    return spans_df.withColumn("held_through", coalesce("held_through", last_period))


def forward_fill_periods(
    spans_df: DataFrame, period_col: str, flows: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill each span over its periods, setting the ``flows`` columns to 0 in the filled rows."""
    exploded_df = spans_df.withColumn(
        "_period", explode(sequence(period_col, "held_through"))
    )
    is_filled = col("_period") > col(period_col)
    return (
        exploded_df.withColumns(
            {name: when(is_filled, 0).otherwise(col(name)) for name in flows}
        )
        .withColumn(period_col, col("_period"))
        .drop("_period", "held_through")
    )

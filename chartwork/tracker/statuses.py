"""The status dimension and column expressions for its three fixed statuses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from chartwork.model.tracker import COMPLETED, DIM_OCCURRENCE_STATUS, STATUSES
from chartwork.operators.inserts import complete_rows
from chartwork.sources.tables import create_literal_df


def status_dimension(spark: SparkSession, load_time: datetime) -> DataFrame:
    """Build ``dim_occurrence_status``. ``is_active`` keeps its default and is never read."""
    df = create_literal_df(
        spark, ["status_key", "status_code", "status_label", "is_terminal"], STATUSES
    )
    category = when(col("is_terminal"), "terminal").otherwise("active")
    enriched = df.withColumns(
        {"status_category": category, "sort_order": col("status_key")}
    )
    return complete_rows(enriched, DIM_OCCURRENCE_STATUS, load_time)


def status_key_of(code_column: str) -> Column:
    """Map a column of status codes to status keys, returning null for unknown codes."""
    return coalesce(
        *(when(col(code_column) == status.code, status.key) for status in STATUSES)
    )


def is_known_status(key_column: str) -> Column:
    """Check whether the column holds the key of a known status."""
    return col(key_column).isin([status.key for status in STATUSES])


def is_completed(key_column: str = "status_key") -> Column:
    """Check whether the column holds the key of the completed status."""
    return col(key_column) == COMPLETED.key

"""Column defaults."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from chartwork.functions.dates import timestamp_ntz_literal
from chartwork.model.table import Field, Generated, Table


def apply_defaults(df: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Add missing table columns with their defaults. Existing columns are unchanged, including nulls.

    Missing identity keys are left null for :func:`~chartwork.operators.keys.assign_keys`. Generated
    UUIDs are non-deterministic, so materialize the result before reusing it.
    """
    existing_cols = set(df.columns)
    missing_fields = [
        field for field in table.fields if field.name not in existing_cols
    ]
    return df.withColumns(
        {f.name: _default_expr(f, load_time).cast(f.type) for f in missing_fields}
    )


def fill_null_defaults(feed_df: DataFrame, table: Table) -> DataFrame:
    """Fill nulls with the table's constant defaults. Feeds can't omit a column, so they send null."""
    return feed_df.withColumns(
        {
            f.name: coalesce(f.name, lit(f.default))
            for f in table.fields
            if f.default is not None
        }
    )


def _default_expr(field: Field, load_time: datetime) -> Column:
    if field.default is Generated.UUID:
        return expr("uuid()")
    if field.default is Generated.LOAD_TIME:
        return timestamp_ntz_literal(load_time)
    return lit(None if field.default is Generated.IDENTITY else field.default)

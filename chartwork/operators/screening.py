"""Validate incoming rows against a table's declared constraints.

Parquet enforces no constraints, so loads validate whole batches. Each row gets a ``refusal`` column
naming the first check it fails, or null if it passes them all.

Cross-row checks read only the key columns. Their results are materialized so that Spark knows their
size and can broadcast small ones instead of shuffling the incoming rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from chartwork.model.table import Field, Table
from chartwork.operators.groups import drop_null_rows
from chartwork.operators.joins import lookup_join, salted_join_condition
from chartwork.session import run_concurrently
from chartwork.sources.output import REJECTION_REASON_COLUMN
from chartwork.sources.scratch import materialize
from chartwork.sources.tables import Tables


def missing_value(table: Table) -> Column:
    """Return the rejection reason ``missing_value`` where a required column is null."""
    null_checks = [f"{field.name} IS NULL" for field in table.fields if field.required]
    return when(expr(" OR ".join(null_checks) or "false"), "missing_value")


def too_long(table: Table) -> Column:
    """Return the rejection reason ``too_long`` where a string exceeds its maximum length in code points."""
    length_checks = [
        f"length({f.name}) > {f.max_length}" for f in table.fields if f.max_length
    ]
    return when(expr(" OR ".join(length_checks) or "false"), "too_long")


def rule_violation_reason(table: Table) -> Column:
    """Return the name of the first value rule that the row violates."""
    violations = [when(~expr(rule.predicate), rule.name) for rule in table.rules]
    return coalesce(*violations, lit(None).cast("string"))


def validate_values(rows: DataFrame, table: Table) -> DataFrame:
    """Run the row-level checks: required columns, then lengths, then value rules."""
    reason = coalesce(
        missing_value(table), too_long(table), rule_violation_reason(table)
    )
    return rows.withColumn(REJECTION_REASON_COLUMN, reason)


def reject_where(validated: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set the rejection reason on rows that match the condition and are not already rejected."""
    return validated.withColumn(
        REJECTION_REASON_COLUMN,
        coalesce(REJECTION_REASON_COLUMN, when(condition, reason)),
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``refusal`` column."""
    return validated.filter(col(REJECTION_REASON_COLUMN).isNull()).drop(
        REJECTION_REASON_COLUMN
    )


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reason."""
    return validated.filter(col(REJECTION_REASON_COLUMN).isNotNull())


def add_exists_flag(rows: DataFrame, lookup: DataFrame, flag_column: str) -> DataFrame:
    """Add a flag indicating whether each row has a match in ``lookup``, joining on all ``lookup`` columns.

    As long as ``rows`` is small, ``lookup`` is scanned without a shuffle, regardless of its size.
    """
    matches = lookup.join(
        _distinct_values(rows, *lookup.columns), lookup.columns, "left_semi"
    )
    flagged = lookup_join(
        rows,
        materialize(matches.distinct()).withColumn(flag_column, lit(True)),
        lookup.columns,
    )
    return flagged.select(
        *rows.columns, col(flag_column).isNotNull().alias(flag_column)
    )


def reject_duplicates(
    validated: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first accepted row per key, ordered by ``order_by``, and reject the rest as duplicates."""
    sort_key = struct(*order_by)
    duplicate_keys = materialize(
        drop_null_rows(filter_accepted(validated), *key_columns)
        .groupBy(*key_columns)
        .agg(F.min(sort_key).alias("_winner"), count("*").alias("_claims"))
        .filter("_claims > 1")
    )
    flagged = reject_where(
        lookup_join(validated, duplicate_keys, key_columns),
        sort_key != col("_winner"),
        f"duplicate_{'_'.join(key_columns)}",
    )
    return flagged.select(validated.columns)


def validate_foreign_keys(
    validated: DataFrame, table: Table, parents: Tables, input_rows: DataFrame
) -> DataFrame:
    """Reject rows as ``missing_parent`` if a non-null foreign key has no matching parent row.

    The keys to look up are read from ``input_rows``, the rows as they were before validation.
    """

    def find_orphan_keys(field: Field) -> DataFrame:
        referenced = _distinct_values(input_rows, field.name).toDF("_missing")
        parent_keys = parents[field.parent.name].select(
            col(field.parent.key).alias("_missing")
        )
        return materialize(
            referenced.join(
                parent_keys.join(referenced, "_missing", "left_semi"),
                "_missing",
                "left_anti",
            )
        )

    checks = [partial(find_orphan_keys, field) for field in table.foreign_keys]
    for field, orphan_keys in zip(
        table.foreign_keys, run_concurrently(validated.sparkSession, checks)
    ):
        flagged = validated.join(
            orphan_keys,
            salted_join_condition(field.name, "_missing", table.key),
            "left",
        )
        validated = reject_where(
            flagged, col("_missing").isNotNull(), "missing_parent"
        ).drop("_missing")
    return validated


def _distinct_values(rows: DataFrame, *columns: str) -> DataFrame:
    return materialize(drop_null_rows(rows, *columns).select(*columns).distinct())

"""Constraint checks driven by the table definitions.

Each check takes DataFrames keyed by table name and the definitions to validate. ``row_key`` is a record's
primary key as a string. Except in the primary key check, redelivered duplicates count as one record.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from chartwork.model.table import Table
from chartwork.operators.groups import drop_null_rows
from chartwork.operators.joins import lookup_join
from chartwork.sources.tables import Tables, union_all


def check_primary_keys(data: Tables, tables: Iterable[Table]) -> DataFrame:
    """Find null or duplicate primary key values, with their row counts."""
    return union_all(
        data[table.name]
        .groupBy(table.key)
        .agg(count("*").alias("row_count"))
        .filter(f"row_count > 1 OR {table.key} IS NULL")
        .select(_table_name(table), _row_key(table), "row_count")
        for table in tables
    )


def check_unique_keys(data: Tables, tables: Iterable[Table]) -> DataFrame:
    """Find records with a duplicate non-null business key. ``sharers`` is the record count for that key."""

    def find_duplicates(table: Table) -> DataFrame:
        keys_df = drop_null_rows(data[table.name], *table.unique).select(
            table.key, *table.unique
        )
        keys_df = _deduplicate_if_redelivered(keys_df, table)
        duplicate_keys = (
            keys_df.groupBy(*table.unique)
            .agg(count("*").alias("sharers"))
            .filter("sharers > 1")
        )
        violations = lookup_join(keys_df, duplicate_keys, table.unique, "inner")
        return violations.select(_table_name(table), _row_key(table), "sharers")

    return union_all(find_duplicates(table) for table in tables if table.unique)


def check_foreign_keys(data: Tables, tables: Iterable[Table]) -> DataFrame:
    """Find non-null foreign keys with no matching parent record. ``data`` must include the parent tables.

    All columns that reference the same parent are checked together, so each parent is read once.
    """
    references_by_parent: dict[Table, list[DataFrame]] = defaultdict(list)
    for table in tables:
        for parent in dict.fromkeys(field.parent for field in table.foreign_keys):
            fk_columns = [
                field.name for field in table.foreign_keys if field.parent is parent
            ]
            id_columns = [_table_name(table), _row_key(table)]
            references_by_parent[parent].append(
                data[table.name].unpivot(
                    id_columns, fk_columns, "column_name", "target"
                )
            )

    def find_orphans(parent: Table) -> DataFrame:
        parent_keys = _deduplicate_if_redelivered(
            data[parent.name].select(col(parent.key).alias("target")), parent
        )
        references = drop_null_rows(union_all(references_by_parent[parent]), "target")
        return lookup_join(references, parent_keys, "target", "left_anti").selectExpr(
            "table_name",
            "column_name",
            "row_key",
            "CAST(target AS STRING) AS missing_value",
        )

    return union_all(find_orphans(parent) for parent in references_by_parent).distinct()


def check_not_null(data: Tables, tables: Iterable[Table]) -> DataFrame:
    """Find nulls in required columns, returning one row per record and column."""

    def build_checks(table: Table) -> Iterator[_RowCheck]:
        for field in table.fields:
            if field.required:
                yield _RowCheck(
                    col(field.name).isNull(), [lit(field.name).alias("column_name")]
                )

    return _run_row_checks(data, tables, build_checks).select(
        "table_name", "column_name", "row_key"
    )


def check_row_rules(data: Tables, tables: Iterable[Table]) -> DataFrame:
    """Find row-level rule violations, returning one row per record and rule."""

    def build_checks(table: Table) -> Iterator[_RowCheck]:
        for rule in table.rules:
            yield _RowCheck(
                ~expr(rule.predicate), [lit(rule.name).alias("constraint_name")]
            )

    return _run_row_checks(data, tables, build_checks).select(
        "table_name", "constraint_name", "row_key"
    )


def check_text_lengths(data: Tables, tables: Iterable[Table]) -> DataFrame:
    """Find strings that exceed their column's maximum length, measured in code points."""

    def build_checks(table: Table) -> Iterator[_RowCheck]:
        for field in table.fields:
            if field.max_length:
                length = F.length(field.name).alias("actual_length")
                max_length = lit(field.max_length).alias("max_length")
                yield _RowCheck(
                    length > max_length,
                    [lit(field.name).alias("column_name"), length, max_length],
                )

    violations = _run_row_checks(data, tables, build_checks)
    return violations.select(
        "table_name", "column_name", "row_key", "actual_length", "max_length"
    )


class _RowCheck(NamedTuple):
    fails: Column
    details: list[Column]


def _run_row_checks(
    data: Tables,
    tables: Iterable[Table],
    build_checks: Callable[[Table], Iterator[_RowCheck]],
) -> DataFrame:
    """Run all row-level checks for each table in a single scan. Only failing rows are exploded or shuffled."""
    violation_dfs = []
    for table in tables:
        if checks := list(build_checks(table)):
            invalid_df = data[table.name].filter(
                reduce(or_, (check.fails for check in checks))
            )
            failures = array(
                *(when(check.fails, struct(check.details)) for check in checks)
            )
            violations = invalid_df.select(
                _table_name(table), _row_key(table), inline(array_compact(failures))
            )
            violation_dfs.append(_deduplicate_if_redelivered(violations, table))
    return union_all(violation_dfs)


def _deduplicate_if_redelivered(df: DataFrame, table: Table) -> DataFrame:
    return df.distinct() if table.redelivered else df


def _table_name(table: Table) -> Column:
    return lit(table.name).alias("table_name")


def _row_key(table: Table) -> Column:
    return col(table.key).cast("string").alias("row_key")

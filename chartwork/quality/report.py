"""Combined violation reports with the columns ``table_name``, ``constraint_name`` and ``row_key``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartwork.model.table import Table
from chartwork.model.tracker import STAR_TABLES
from chartwork.quality.consistency import check_person_versions, check_terminal_status
from chartwork.quality.constraints import (
    check_foreign_keys,
    check_not_null,
    check_primary_keys,
    check_row_rules,
    check_text_lengths,
    check_unique_keys,
)
from chartwork.sources.tables import Tables, union_all

_VIOLATION_COLUMNS = ("table_name", "constraint_name", "row_key")


def find_constraint_violations(data: Tables, tables: Sequence[Table]) -> DataFrame:
    """Find all violations of the tables' declared key, not-null, length and row-level constraints."""
    fields = [field for table in tables for field in table.fields]
    # Each entry is (check function, SQL for the constraint name, whether any table declares that constraint).
    checks = [
        (check_primary_keys, "'primary_key'", True),
        (check_unique_keys, "'unique_key'", any(table.unique for table in tables)),
        (
            check_foreign_keys,
            "'foreign_key.' || column_name",
            any(f.parent for f in fields),
        ),
        (check_not_null, "'not_null.' || column_name", any(f.required for f in fields)),
        (
            check_text_lengths,
            "'length.' || column_name",
            any(f.max_length for f in fields),
        ),
        (check_row_rules, "constraint_name", any(table.rules for table in tables)),
    ]
    return union_all(
        check(data, tables)
        .selectExpr("table_name", name_expr, "row_key")
        .toDF(*_VIOLATION_COLUMNS)
        for check, name_expr, is_applicable in checks
        if is_applicable
    )


def star_violations(star: Tables) -> DataFrame:
    """Return the star schema's constraint, terminal status and person version violations."""
    status_violations = check_terminal_status(star["fact_status_change"]).selectExpr(
        "'fact_status_change'", "'terminal_status'", "CAST(change_key AS STRING)"
    )
    version_violations = check_person_versions(star["dim_person"]).selectExpr(
        "'dim_person'", "'versions.' || violation", "person_id"
    )
    return union_all(
        df.toDF(*_VIOLATION_COLUMNS)
        for df in (
            find_constraint_violations(star, STAR_TABLES),
            status_violations,
            version_violations,
        )
    )

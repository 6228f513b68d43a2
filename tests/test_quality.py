"""Tests that data quality checks report every type of injected violation with no false positives."""

from datetime import date

from chartwork.model.tracker import (
    DIM_DATE,
    DIM_OCCURRENCE_STATUS,
    DIM_PERSON,
    DIM_TASK_DEFINITION,
    FACT_STATUS_CHANGE,
    FACT_TASK_OCCURRENCE,
    OPEN_ENDED,
)
from chartwork.quality.report import star_violations
from chartwork.tracker.statuses import status_dimension
from tests.support import NOW, create_table_df, rows_of


def test_reports_injected_star_schema_violations(spark):
    invalid_status_df = create_table_df(
        spark, DIM_OCCURRENCE_STATUS, "status_key status_code", (4, "paused")
    )
    tables = {
        "dim_occurrence_status": status_dimension(spark, NOW).union(invalid_status_df),
        "dim_date": create_table_df(spark, DIM_DATE, "date_key quarter", (20200101, 5)),
        "dim_person": create_table_df(
            spark,
            DIM_PERSON,
            "person_key person_id effective_date expiry_date is_current",
            (1, "sound", date(2025, 1, 1), date(2025, 1, 31), False),
            (2, "sound", date(2025, 2, 1), OPEN_ENDED, True),
            (3, "torn", date(2025, 1, 1), date(2025, 2, 1), False),
            (4, "torn", date(2025, 2, 1), OPEN_ENDED, True),
        ),
        "dim_task_definition": create_table_df(
            spark,
            DIM_TASK_DEFINITION,
            "task_definition_key task_code task_title cadence",
            (1, "A", "é" * 255, "once"),
            (2, "B", "é" * 256, "yearly"),
            (3, "B", None, "once"),
        ),
        "fact_task_occurrence": create_table_df(
            spark,
            FACT_TASK_OCCURRENCE,
            "occurrence_key occurrence_id assignee_person_key due_date_key days_to_complete",
            (1, "a", None, 20200101, None),
            (2, "b", 9, 20200102, -1),
            (3, "c", 1, None, 0),
            (3, "d", 1, None, 0),
        ),
        "fact_status_change": create_table_df(
            spark,
            FACT_STATUS_CHANGE,
            "change_key from_status_key to_status_key",
            (1, None, 1),
            (2, 2, 1),
            (3, 2, 2),
            (4, 3, 2),
            (None, 1, 3),
        ),
    }
    assert rows_of(star_violations(tables)) == [
        ("dim_date", "chk_quarter", "20200101"),
        ("dim_occurrence_status", "chk_status_category", "4"),
        ("dim_occurrence_status", "chk_status_code", "4"),
        ("dim_person", "versions.overlap", "torn"),
        ("dim_task_definition", "chk_task_cadence", "2"),
        ("dim_task_definition", "length.task_title", "2"),
        ("dim_task_definition", "not_null.task_title", "3"),
        ("dim_task_definition", "unique_key", "2"),
        ("dim_task_definition", "unique_key", "3"),
        ("fact_status_change", "chk_status_differs", "3"),
        ("fact_status_change", "not_null.change_key", None),
        ("fact_status_change", "primary_key", None),
        ("fact_status_change", "terminal_status", "4"),
        ("fact_task_occurrence", "chk_days_complete", "2"),
        ("fact_task_occurrence", "foreign_key.assignee_person_key", "2"),
        ("fact_task_occurrence", "foreign_key.due_date_key", "2"),
        ("fact_task_occurrence", "primary_key", "3"),
    ]

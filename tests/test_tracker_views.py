"""Tests for the four views and star schema setup, using a small dataset with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from chartwork.model.tracker import STAR_TABLES
from chartwork.plans import tracker_reports
from chartwork.quality.report import star_violations
from chartwork.tracker import seeding, views
from chartwork.tracker.calendar import build_calendar
from chartwork.tracker.star import read_star, set_up_star
from tests.support import NOW, get_file_stats, rows_of, write_source_tables


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def tracker(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("tracker"),
        dim_task_definition=rows_to_dicts(
            "task_definition_key task_code", (1, "AUDIT"), (2, "IDLE")
        ),
        dim_person=rows_to_dicts(
            "person_key person_id first_name last_name department is_current",
            (1, "A", "Ari", "Vale", "Ops", False),
            (2, "A", "Ari", "Vale", "Finance", True),
            (3, "B", "Kit", "Moss", "Ops", True),
            (4, "C", "Kit", "Moss", "Ops", True),
        ),
        fact_task_occurrence=rows_to_dicts(
            "occurrence_key occurrence_index assignee_person_key status_key days_from_assignment "
            "days_to_complete is_overdue",
            (1, 1, 3, 3, 2, 0, False),
            (2, 2, 4, 3, 5, 3, True),
            (3, 3, 1, 3, 1, 0, False),
            (4, 4, 2, 3, 1, 0, False),
            (5, 5, None, 1, None, None, True),
            (6, 6, 3, 2, None, None, True),
        ),
        fact_status_change=rows_to_dicts(
            "change_key from_status_key to_status_key changed_by_person_key",
            (1, None, 1, None),
            (2, 1, 2, 1),
            (3, 2, 3, 3),
        ),
    )


@pytest.fixture(scope="module")
def star(spark, tracker):
    return read_star(spark, tracker)


def test_assignee_name_is_single_space_when_expired_or_missing(star):
    def get_blank_assignee_rows(detail_df):
        return rows_of(
            detail_df.filter("assignee_name = ' '"), "occurrence_index department"
        )

    assert get_blank_assignee_rows(views.occurrence_detail(star)) == [
        (3, None),
        (5, None),
    ]
    assert get_blank_assignee_rows(
        views.occurrence_detail(star, include_history=True)
    ) == [(5, None)]


def test_completion_time_groups_by_name_and_excludes_expired_versions(star):
    columns = "assignee_name department completed_count avg_days_from_assignment overdue_count"
    expected_rows = [
        ("Ari Vale", "Finance", 1, 1, 0),
        ("Kit Moss", "Ops", 2, Decimal("3.5"), 1),
    ]
    assert rows_of(views.person_completion_time(star), columns) == expected_rows
    assert views.person_completion_time(star, include_history=True).count() == 3


def test_task_summary_rounds_half_up_and_includes_tasks_without_occurrences(star):
    assert [row[5:] for row in rows_of(views.task_summary(star))] == [
        (6, 4, 1, 1, Decimal("66.7"), 3, Decimal("2.3")),
        (0, 0, 0, 0, None, 0, None),
    ]


def test_audit_trail_resolves_names_for_current_person_versions_only(star):
    assert rows_of(
        views.status_audit_trail(star), "to_status from_status changed_by"
    ) == [
        ("Completed", "In Progress", "Kit Moss"),
        ("In Progress", "Not Started", " "),
        ("Not Started", None, " "),
    ]


@pytest.mark.parametrize("view", views.VIEWS)
def test_report_plan_registers_sql_view(spark, tracker, view):
    result_df = getattr(tracker_reports, view.removeprefix("vw_"))(spark, tracker)
    assert rows_of(spark.sql(f"SELECT * FROM {view}")) == rows_of(result_df)


def test_registers_all_views_in_session(spark, star):
    views.register_views(star, include_history=True)
    assert [spark.table(view).count() for view in views.VIEWS] == [6, 3, 2, 3]


def test_star_setup_is_idempotent_and_views_reflect_table_changes(
    spark, tracker, output
):
    initial_rows = rows_of(set_up_star(spark, tracker, output, "work", NOW))
    stats_before = get_file_stats(output)
    assert rows_of(set_up_star(spark, tracker, output, "work", NOW)) == initial_rows
    assert get_file_stats(output) == stats_before

    for table in STAR_TABLES:
        assert spark.catalog.getTable(f"work.{table.name}").description == table.comment
        columns = spark.catalog.listColumns(f"work.{table.name}")
        assert [column.description for column in columns] == [
            f.comment for f in table.fields
        ]

    spark.sql(
        "INSERT INTO work.dim_task_definition SELECT 3, 'NEW', * EXCEPT (task_definition_key,"
        " task_code) FROM work.dim_task_definition WHERE task_code = 'IDLE'"
    )
    assert spark.table("work.vw_task_summary").count() == 3


def test_sample_data_seeds_valid_star_schema_without_occurrences(spark, output):
    seeded_df = seeding.seed_dimensions(*seeding.create_sample_data(spark), output, NOW)
    assert rows_of(seeded_df, "dimension surrogate_key default_flag") == [
        (dimension, key, dimension != "status")
        for dimension in ("person", "status", "task")
        for key in (1, 2, 3)
    ]
    star = read_star(spark, output)
    assert rows_of(
        star["dim_occurrence_status"], "sort_order status_category created_on"
    ) == [
        (1, "active", NOW),
        (2, "active", NOW),
        (3, "terminal", NOW),
    ]
    assert star_violations(star).collect() == []
    assert rows_of(views.task_summary(star), "total_occurrences") == [(0,)] * 3


def test_calendar_supports_custom_date_range_holidays_and_fiscal_year(spark):
    holidays = [date(2028, 12, 30), (1, 2)]
    calendar_df = build_calendar(
        spark, NOW, date(2028, 12, 30), date(2029, 1, 2), holidays, None
    )
    assert rows_of(
        calendar_df, "date_key week_of_year day_name is_holiday fiscal_year"
    ) == [
        (20281230, 53, "Saturday", True, None),
        (20281231, 54, "Sunday", False, None),
        (20290101, 1, "Monday", False, None),
        (20290102, 1, "Tuesday", True, None),
    ]

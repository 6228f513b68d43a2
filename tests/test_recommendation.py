"""Tests for assignee recommendations: greedy assignment from the most specific pool with capacity."""

from collections import defaultdict
from datetime import date

import pytest

from chartwork.model.tracker import (
    DIM_PERSON,
    DIM_TASK_DEFINITION,
    FACT_TASK_OCCURRENCE,
)
from chartwork.plans import tracker_reports
from chartwork.tracker.recommendation import recommend_assignees
from tests.support import connect_duckdb, create_table_df, rows_of

AUDIT, OTHER_AUDIT, SWEEP = 1, 2, 3
QUICK, SLOW, GONE = 1, 2, 3


def get_suggestions(spark, occurrences):
    """Return suggestions for (task, assignee, status, days taken) tuples, most urgent first."""
    tasks_df = create_table_df(
        spark,
        DIM_TASK_DEFINITION,
        "task_definition_key task_code task_title",
        (AUDIT, "A1", "Audit"),
        (OTHER_AUDIT, "A2", "Audit"),
        (SWEEP, "S", "Sweep"),
    )
    people_df = create_table_df(
        spark,
        DIM_PERSON,
        "person_key person_id person_status effective_date",
        (QUICK, "quick", "active", date(2024, 1, 1)),
        (SLOW, "slow", "active", date(2024, 1, 1)),
        (GONE, "gone", "active", date(2024, 1, 1)),
        (4, "gone", "inactive", date(2025, 1, 1)),
    )
    columns = "occurrence_key task_definition_key assignee_person_key status_key days_from_assignment"
    facts_df = create_table_df(
        spark,
        FACT_TASK_OCCURRENCE,
        columns,
        *((n, *row) for n, row in enumerate(occurrences))
    )
    return sorted(recommend_assignees(facts_df, tasks_df, people_df).collect())


def test_uses_most_specific_pool_with_active_candidate(spark):
    completed = [(AUDIT, SLOW, 3, 9), (SWEEP, GONE, 3, 1), (SWEEP, None, 3, None)]
    unassigned = [(task, None, 1, None) for task in (AUDIT, OTHER_AUDIT, SWEEP, 99)]
    suggestions = get_suggestions(spark, completed + unassigned)
    assert [row.basis for row in suggestions] == [
        "same_task",
        "same_title",
        "anyone",
        "anyone",
    ]
    assert [row.person_id for row in suggestions] == ["slow", "slow", "quick", "quick"]


def test_suggests_person_with_earliest_expected_completion(spark):
    history = (
        [(AUDIT, QUICK, 3, 1)] * 20
        + [(AUDIT, SLOW, 3, 8)] * 20
        + [(AUDIT, QUICK, 1, None)] * 6
    )
    suggestions = get_suggestions(spark, history + [(AUDIT, None, 1, None)] * 30)
    days_per_task = {
        row.person_id: row.typical_days * (1 + 1 / (1 + row.past_assignments))
        for row in suggestions
    }
    assert days_per_task["quick"] < days_per_task["slow"]
    backlog_days = {
        row.person_id: row.open_load * row.typical_days for row in suggestions
    }
    for row in suggestions:
        assert row.person_id == min(
            days_per_task,
            key=lambda person: backlog_days[person] + days_per_task[person],
        )
        backlog_days[row.person_id] += days_per_task[row.person_id]
        assert row.expected_days == pytest.approx(backlog_days[row.person_id], rel=1e-3)


def test_falls_back_to_wider_pool_when_only_candidate_is_overloaded(spark):
    (suggestion,) = get_suggestions(
        spark, [(AUDIT, SLOW, 1, None)] * 50 + [(AUDIT, None, 1, None)]
    )
    assert (suggestion.person_id, suggestion.basis) == ("quick", "anyone")


@pytest.mark.parametrize("data", ["typical", "awkward"])
def test_suggests_one_active_person_per_open_unassigned_occurrence(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    connection = connect_duckdb(folder)
    unassigned = connection.sql(
        "SELECT occurrence_key FROM fact_task_occurrence"
        " WHERE assignee_person_key IS NULL AND status_key <> 3 ORDER BY ALL"
    )
    active_people = connection.sql(
        "SELECT person_id FROM dim_person GROUP BY ALL"
        " HAVING arg_max(person_status, effective_date) = 'active'"
    )
    suggestions_df = tracker_reports.recommend_assignees(spark, folder)
    assert rows_of(suggestions_df, "occurrence_key") == unassigned.fetchall()
    assert set(rows_of(suggestions_df, "person_id")) <= set(active_people.fetchall())

    durations_by_person = defaultdict(list)
    for row in suggestions_df.orderBy("expected_days").collect():
        durations_by_person[row.person_id].append(
            row.typical_days * (1 + 1 / (1 + row.past_assignments))
        )
        backlog_days = row.open_load * row.typical_days + sum(
            durations_by_person[row.person_id]
        )
        assert row.expected_days == pytest.approx(backlog_days, rel=1e-3)

"""Tests for incremental loads, assignments, inserts and filtered reads on a persisted star schema."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartwork.model.tracker import (
    DIM_TASK_DEFINITION,
    FACT_STATUS_CHANGE,
    FACT_TASK_OCCURRENCE,
    LOADED_TABLES,
    TASK_FEED,
)
from chartwork.plans import streams, tracker_reports
from chartwork.session import session_settings
from chartwork.sources.tables import read_table
from chartwork.tracker import assignments, audit, incremental, star_inserts
from chartwork.tracker.star import store_star
from tests.support import (
    NOW,
    get_file_stats,
    get_physical_plan,
    rows_of,
    run_with_crashes,
    write_source_tables,
    written_plans,
)

LATER = NOW + timedelta(hours=1)


def feeds(folder, month, task_code, *events):
    """Write one month of feeds: a new person, a task assigned to them, and (occurrence, status) events."""
    audit_fields = {"logged_at": datetime(2025, month, 2)}
    person = {
        "person_id": f"for-{task_code}",
        "first_name": "New",
        "last_name": task_code,
    }
    task = {
        "task_code": task_code,
        "cadence": "once",
        "start_date": date(2025, month, 9),
    }
    event_rows = [
        {"event_id": n, "occurrence_id": key, "status_code": status}
        for n, (key, status) in enumerate(events)
    ]
    return write_source_tables(
        folder,
        person_feed=[person | audit_fields],
        task_feed=[task | {"assignee_person_id": f"for-{task_code}"} | audit_fields],
        status_feed=[
            event | {"changed_at": datetime(2025, month, 5)} | audit_fields
            for event in event_rows
        ],
    )


class TestTwoLoadsOntoAStarWithOrphans:
    """Orphan rows reference the next surrogate keys in sequence: person 2, task 2 and occurrence 2."""

    @pytest.fixture(scope="class")
    @staticmethod
    def run(spark, tmp_path_factory):
        root = tmp_path_factory.mktemp("loads")
        initial_dir = write_source_tables(
            root / "start",
            dim_person=[{}],
            dim_task_definition=[{"cadence": "once"}],
            fact_task_occurrence=[
                {
                    "occurrence_id": "old",
                    "task_definition_key": 2,
                    "assignee_person_key": 2,
                }
            ],
            fact_status_change=[{"occurrence_key": 2, "to_status_key": 3}],
        )
        october_dir = feeds(root / "october", 10, "A", ("A-OCC-01", "in_progress"))
        november_dir = feeds(
            root / "november",
            11,
            "B",
            ("A-OCC-01", "completed"),
            ("B-OCC-01", "in_progress"),
        )
        with written_plans() as plans:
            incremental.load_feeds(
                spark, initial_dir, october_dir, f"{root}/first", "twice", NOW
            )
        result = incremental.load_feeds(
            spark, f"{root}/first", november_dir, f"{root}/second", "twice", LATER
        )
        return {"root": root, "loaded": result, "plans": plans}

    def test_orphans_remain_unresolved_and_are_reported(self, run):
        states_df = incremental.get_occurrence_states(run["loaded"].tables)
        assert rows_of(
            states_df, "occurrence_id task_code assignee_person_id status_key log_rows"
        ) == [
            ("A-OCC-01", "A", "for-A", 3, 2),
            ("B-OCC-01", "B", "for-B", 2, 1),
            ("old", None, None, 1, 0),
        ]
        assert rows_of(run["loaded"].violations) == [
            ("fact_status_change", "foreign_key.occurrence_key", "1"),
            ("fact_task_occurrence", "foreign_key.assignee_person_key", "1"),
            ("fact_task_occurrence", "foreign_key.task_definition_key", "1"),
        ]

    @pytest.mark.usefixtures("run")
    def test_views_include_both_loads(self, spark):
        assert rows_of(
            spark.table("twice.vw_status_audit_trail"),
            "occurrence_id from_status to_status",
        ) == [
            ("A-OCC-01", "In Progress", "Completed"),
            ("A-OCC-01", None, "In Progress"),
            ("B-OCC-01", None, "In Progress"),
        ]
        assert rows_of(
            spark.table("twice.vw_person_completion_time"), "assignee_name fastest_days"
        ) == [("New A", 34)]

    def test_status_log_rows_are_written_once_and_aggregated_once(self, run):
        log_files = Path(run["root"]).glob("*/fact_status_change.parquet/**/*.parquet")
        assert sum(pq.read_metadata(path).num_rows for path in log_files) == 3
        timestamp_scans = [
            plan for plan in run["plans"] if "to_status_key:int,changed_at" in plan
        ]
        assert (
            len(
                [plan for plan in timestamp_scans if "start/fact_status_change" in plan]
            )
            == 1
        )

    def test_stream_includes_shared_status_log(self, spark, run):
        audit_df = streams.stream_status_audit_trail(spark, f"{run['root']}/second")
        assert rows_of(audit_df.drop("change_key")) == rows_of(
            spark.table("twice.vw_status_audit_trail")
        )


def test_load_assignments_applies_suggestions_idempotently(spark, typical, tmp_path):
    suggestions_dir, first_dir, second_dir = (
        str(tmp_path / name) for name in ("suggested", "first", "second")
    )
    tracker_reports.recommend_assignees(spark, typical).write.parquet(suggestions_dir)
    outcomes_df, _ = run_with_crashes(
        lambda: assignments.load_assignments(
            spark, typical, first_dir, "assigned", LATER, typical, suggestions_dir
        )
    )
    suggestions_df = spark.read.parquet(suggestions_dir)
    applied_df = outcomes_df.join(
        suggestions_df, ["occurrence_key", "person_id"], "left_semi"
    )
    assert applied_df.count() == suggestions_df.count()
    assert set(
        rows_of(
            applied_df.filter("outcome <> 'no_version'"), "outcome assigned_date_key"
        )
    ) == {("assigned", 20260101)}

    before_df, after_df = (
        read_table(spark, folder, FACT_TASK_OCCURRENCE)
        for folder in (typical, first_dir)
    )
    assigned_df = outcomes_df.filter("outcome LIKE '%assigned'")
    columns = "occurrence_key assignee_person_key"
    assert after_df.count() == before_df.count()
    assert rows_of(after_df.subtract(before_df)) == rows_of(
        after_df.filter(f"updated_on = '{LATER}'")
    )
    assert rows_of(after_df.subtract(before_df), columns) == rows_of(
        assigned_df, columns
    )
    detail_df = spark.table("assigned.vw_occurrence_detail").join(
        suggestions_df, "occurrence_id", "left_semi"
    )
    assert (
        detail_df.filter("assigned_date = '2026-01-01'").count()
        > 0.9 * detail_df.count()
    )
    quarantined_df = spark.read.parquet(f"{first_dir}/quarantine/assignments")
    assert rows_of(quarantined_df) == rows_of(
        outcomes_df.filter("outcome = 'no_version'").select(outcomes_df.columns[:3])
    )

    replay_df = assignments.load_assignments(
        spark, first_dir, second_dir, "assigned", NOW, typical, suggestions_dir
    )
    assert set(rows_of(replay_df, "outcome")) == {("unchanged",), ("no_version",)}
    assert rows_of(read_table(spark, second_dir, FACT_TASK_OCCURRENCE)) == rows_of(
        after_df
    )


def test_restatement_updates_only_version_keys_and_is_idempotent(
    spark, awkward, tmp_path
):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    restated_df = assignments.restate_assignees(
        spark, awkward, awkward, first_dir, LATER
    )
    before_df, after_df = (
        read_table(spark, folder, FACT_TASK_OCCURRENCE)
        for folder in (awkward, first_dir)
    )
    assert rows_of(
        after_df.subtract(before_df), "occurrence_key assignee_person_key updated_on"
    ) == [
        (*row, LATER)
        for row in rows_of(restated_df, "occurrence_key assignee_person_key")
    ]
    assert (
        not restated_df.isEmpty()
        and not spark.read.parquet(f"{first_dir}/uncovered").isEmpty()
    )
    log_files = [
        read_table(spark, folder, FACT_STATUS_CHANGE).inputFiles()
        for folder in (awkward, first_dir)
    ]
    assert log_files[0] == log_files[1]

    assert assignments.restate_assignees(
        spark, first_dir, awkward, second_dir, NOW
    ).isEmpty()
    assert rows_of(read_table(spark, second_dir, FACT_TASK_OCCURRENCE)) == rows_of(
        after_df
    )


@pytest.mark.parametrize("prepare", [store_star, star_inserts.branch_star])
def test_view_includes_existing_and_inserted_tasks_without_duplicates(
    spark, awkward, output, prepare
):
    prepare(spark, awkward, output, NOW)
    feed_df = read_table(spark, awkward, TASK_FEED)
    existing_df = read_table(spark, awkward, DIM_TASK_DEFINITION)
    stats_before = get_file_stats(output)
    expected_codes = rows_of(existing_df, "task_code")
    for batch_id, batch_df in enumerate(
        [feed_df.filter("change_id < 10"), feed_df, feed_df], start=1
    ):
        outcomes_df = star_inserts.insert_tasks(
            batch_df, output, "inserted", batch_id, NOW
        )
        inserted_codes = rows_of(
            outcomes_df.filter("outcome = 'inserted'"), "task_code"
        )
        assert bool(inserted_codes) == (batch_id < 3)
        expected_codes = sorted(expected_codes + inserted_codes)
        assert (
            rows_of(spark.table("inserted.vw_task_summary"), "task_code")
            == expected_codes
        )
        quarantined_df = spark.read.parquet(
            f"{output}/quarantine/dim_task_definition/batch={batch_id}"
        )
        rejected_df = outcomes_df.filter("outcome <> 'inserted'")
        assert rows_of(quarantined_df, "change_id refusal") == rows_of(
            rejected_df, "change_id outcome"
        )
    assert stats_before.items() <= get_file_stats(output).items()


def test_stored_facts_are_complete_and_support_data_skipping(spark, typical, output):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store_star(spark, typical, output, NOW)
    for table in LOADED_TABLES:
        assert rows_of(read_table(spark, output, table)) == rows_of(
            read_table(spark, typical, table)
        )
    for table in (FACT_STATUS_CHANGE, FACT_TASK_OCCURRENCE):
        paths = sorted(Path(output, f"{table.name}.parquet").rglob("part-*.parquet"))
        values = pq.read_table(paths)[table.sorted_by[0]].drop_null().to_pylist()
        assert len(paths) > 4 and values == sorted(values)

    tasks_df, log_df = (
        read_table(spark, output, table)
        for table in (DIM_TASK_DEFINITION, FACT_STATUS_CHANGE)
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(task_definition_key" in get_physical_plan(
            audit.get_task_log(tasks_df, log_df, tasks_df.first().task_code)
        )
        assert "LessThanOrEqual(due_date_key" in get_physical_plan(
            audit.read_occurrences_due(spark, output, 1, 20250101)
        )
    assert audit.read_task_history(spark, output, "no such task").isEmpty()

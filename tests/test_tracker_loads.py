"""Tests for tracker load outputs, crash recovery and idempotency."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chartwork.model.tracker import (
    DIM_PERSON,
    FACT_TASK_OCCURRENCE,
    FEEDS,
    LOADED_TABLES,
    OPEN_ENDED,
    PERSON_FEED,
    TASK_FEED,
)
from chartwork.plans import learning, streams
from chartwork.sources.tables import read_table, read_tables
from chartwork.tracker import incremental, refresh, schedule, seeding, status_log
from chartwork.tracker.dimension_loads import merge_people
from chartwork.tracker.due_months import OccurrencesByDueMonth
from chartwork.tracker.progress import TaskProgress
from chartwork.tracker.star import set_up_star
from tests.support import (
    DEFAULT_TIMESTAMP,
    NOW,
    assert_matches_sql,
    get_file_stats,
    create_table_df,
    load_reference_sql,
    rows_of,
    run_with_crashes,
)

LATER = NOW + timedelta(hours=1)


@pytest.fixture
def data(spark, awkward):
    return read_tables(spark, awkward, *LOADED_TABLES, *FEEDS)


def test_merge_people_splits_updates_or_preserves_scd2_versions(spark):
    existing_df = create_table_df(
        spark,
        DIM_PERSON,
        "person_key department effective_date expiry_date is_current",
        (1, "Ops", date(2025, 1, 1), date(2025, 1, 31), False),
        (2, "Legal", date(2025, 2, 1), date(2025, 5, 31), False),
        (3, "Billing", date(2025, 6, 1), OPEN_ENDED, True),
    )
    feed_df = create_table_df(
        spark,
        PERSON_FEED,
        "change_id department effective_date",
        (1, "Overruled", date(2025, 3, 1)),
        (2, "Back-dated", date(2025, 3, 1)),
        (3, "Corrected", date(2025, 6, 1)),
        (4, "Corrected", date(2025, 9, 1)),
    )
    columns = "person_key department expiry_date is_current created_on updated_on"
    assert rows_of(merge_people(existing_df, feed_df, NOW), columns) == [
        (1, "Ops", date(2025, 1, 31), False, DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP),
        (2, "Legal", date(2025, 2, 28), False, DEFAULT_TIMESTAMP, NOW),
        (3, "Corrected", OPEN_ENDED, True, DEFAULT_TIMESTAMP, NOW),
        (4, "Back-dated", date(2025, 5, 31), False, NOW, NOW),
    ]


def test_monthly_schedule_avoids_date_drift_and_supports_three_digit_ids(spark):
    columns = "task_code cadence max_occurrences start_date"
    tasks_df = create_table_df(
        spark, TASK_FEED, columns, ("M", "monthly", 100, date(2025, 1, 31))
    )
    due_dates = dict(
        rows_of(schedule.expand_occurrences(tasks_df), "occurrence_id due_date")
    )
    assert (due_dates["M-OCC-02"], due_dates["M-OCC-03"]) == (
        date(2025, 2, 28),
        date(2025, 3, 31),
    )
    assert due_dates["M-OCC-100"] == date(2033, 4, 30)


def test_early_completion_is_zero_days_late_unless_signed(spark):
    columns = "assigned_date_key due_date_key completed_date_key"
    facts_df = create_table_df(
        spark, FACT_TASK_OCCURRENCE, columns, (20250101, 20250110, 20250104)
    )
    for signed, days_late in ((False, 0), (True, -6)):
        refreshed_df = refresh.refresh_measures(facts_df, NOW.date(), NOW, signed)
        assert rows_of(refreshed_df, "days_to_complete days_from_assignment") == [
            (days_late, 3)
        ]


@pytest.mark.parametrize("kind", ["status", "measures"])
def test_refresh_timestamps_only_changed_rows_and_is_idempotent(
    spark, data, tmp_path, kind
):
    def run_refresh(facts_df, subdir, load_time):
        output_dir = str(tmp_path / subdir)
        if kind == "status":
            changes_df = refresh.write_status_refresh(
                facts_df, data["fact_status_change"], output_dir, load_time
            )
        else:
            changes_df = refresh.write_measure_refresh(
                facts_df, output_dir, NOW.date(), load_time
            )
        return changes_df, read_table(spark, output_dir, FACT_TASK_OCCURRENCE)

    existing_df = data["fact_task_occurrence"]
    changes_df, written_df = run_refresh(existing_df, "first", LATER)
    changes_df = changes_df.drop("old_status_key")
    assert written_df.count() == existing_df.count()
    assert rows_of(written_df.subtract(existing_df)) == rows_of(
        written_df.filter(f"updated_on = '{LATER}'")
    )
    assert (
        rows_of(written_df.subtract(existing_df).select(changes_df.columns))
        == rows_of(changes_df)
        != []
    )
    rerun_changes_df, rewritten_df = run_refresh(
        written_df, "second", LATER + timedelta(hours=1)
    )
    assert rerun_changes_df.collect() == []
    assert rows_of(rewritten_df) == rows_of(written_df)


def test_replaying_status_events_appends_nothing(data, output):
    initial_rows = rows_of(
        status_log.append_transitions(data, data["status_feed"], output, 1, NOW).read()
    )
    log = status_log.append_transitions(data, data["status_feed"], output, 2, LATER)
    assert log.read_batch(1).count() > 0
    assert rows_of(log.read()) == initial_rows


def test_later_load_preserves_reserved_event_keys(data, output):
    feed_df = data["status_feed"]
    log_df = data["fact_status_change"]
    cutoff = datetime(2025, 12, 1)
    early_events_df = feed_df.filter(f"logged_at < '{cutoff}'")
    initial_rows = rows_of(
        status_log.reserve_event_keys(early_events_df, log_df, [], output)
    )
    all_keys_df = status_log.reserve_event_keys(feed_df, log_df, [cutoff], output)
    assert rows_of(all_keys_df.filter("load_number = 1")) == initial_rows
    assert rows_of(all_keys_df, "new_key") == [(key,) for key in range(301, 801)]


@pytest.mark.parametrize(
    "deliveries",
    [
        ["event_id >= 200", "event_id < 300", "true"],
        ["logged_at < '2025-12-15'", "true"],
        ["month(logged_at) = 12", "month(logged_at) = 11", "month(logged_at) < 11"],
    ],
)
def test_task_progress_tolerates_crashes_replays_and_out_of_order_batches(
    data, awkward, output, deliveries
):
    pending_filters = list(deliveries)

    def merge_pending_batches():
        progress = TaskProgress(data["fact_task_occurrence"], output)
        progress.start(data["dim_task_definition"])
        while pending_filters:
            progress.merge_by_month(data["status_feed"].filter(pending_filters[0]))
            pending_filters.pop(0)
        return progress.read()

    counts_df, published = run_with_crashes(merge_pending_batches)
    assert len(published) == len(set(published))
    assert_matches_sql(
        counts_df, load_reference_sql()["task_progress_incremental"], awkward
    )


def test_month_partitions_are_read_and_overwritten_independently(spark, data, output):
    facts_df = data["fact_task_occurrence"]
    monthly_table = OccurrencesByDueMonth(spark, output)
    monthly_table.write(facts_df)
    assert rows_of(monthly_table.read().drop("due_month")) == rows_of(facts_df)
    scanned_partitions = {
        Path(path).parent.name
        for path in monthly_table.read_due(20250115, 20250228).inputFiles()
    }
    assert scanned_partitions == {"due_month=202501", "due_month=202502"}

    stats_before = get_file_stats(output)
    replacement_df = create_table_df(
        spark, FACT_TASK_OCCURRENCE, "due_date_key", (20250120,)
    )
    monthly_table.write(replacement_df, months=[202501])
    other_months_df = facts_df.filter("due_date_key div 100 IS DISTINCT FROM 202501")
    assert rows_of(monthly_table.read().drop("due_month")) == rows_of(
        other_months_df.union(replacement_df)
    )
    assert stats_before.items() <= get_file_stats(output).items()


def test_rescheduled_occurrence_moves_partition_without_duplicates(spark, output):
    def create_facts_df(*due_date_keys):
        return create_table_df(
            spark,
            FACT_TASK_OCCURRENCE,
            "occurrence_key due_date_key",
            *enumerate(due_date_keys),
        )

    monthly_table = OccurrencesByDueMonth(spark, output)
    monthly_table.write(create_facts_df(20250310, None))
    monthly_table.write(create_facts_df(20250410, None))
    assert rows_of(monthly_table.read(), "occurrence_key due_month") == [
        (0, 202504),
        (1, None),
    ]
    monthly_table.write(create_facts_df(20250510), months=[202504, 202505, None])
    with pytest.raises(Exception, match="outside the named months"):
        monthly_table.write(create_facts_df(20250610), months=[202505])
    assert rows_of(monthly_table.read(), "occurrence_key due_month") == [(0, 202505)]


class TestWholeLoad:
    """End-to-end tests of an incremental load with a crash injected after each publish."""

    @pytest.fixture(scope="class")
    @staticmethod
    def run(spark, awkward, tmp_path_factory):
        old_dir, new_dir = (
            str(tmp_path_factory.mktemp(name)) for name in ("old-star", "new-star")
        )
        set_up_star(spark, awkward, old_dir, "served", NOW)
        view_row_counts = []

        def attempt_load():
            view_row_counts.append(spark.table("served.vw_task_summary").count())
            return incremental.load_feeds(
                spark, old_dir, awkward, new_dir, "served", NOW
            )

        stats_before = get_file_stats(old_dir)
        load_result, published = run_with_crashes(attempt_load)
        assert get_file_stats(old_dir) == stats_before
        return {
            "folder": new_dir,
            "loaded": load_result,
            "published": published,
            "served": view_row_counts,
        }

    def test_publishes_each_stage_once_and_matches_reference_sql(self, run, awkward):
        assert len(run["published"]) == len(set(run["published"]))
        states_df = incremental.get_occurrence_states(run["loaded"].tables)
        assert_matches_sql(
            states_df, load_reference_sql()["tracker_incremental_load"], awkward
        )

    def test_views_switch_to_new_tables_only_after_load_completes(
        self, spark, run, data
    ):
        old_task_count = data["dim_task_definition"].count()
        new_task_count = run["loaded"].tables["dim_task_definition"].count()
        assert set(run["served"]) == {old_task_count}
        assert (
            spark.table("served.vw_task_summary").count()
            == new_task_count
            > old_task_count
        )

    def test_preserves_existing_status_log_rows(self, run, data):
        assert (
            data["fact_status_change"]
            .subtract(run["loaded"].tables["fact_status_change"])
            .isEmpty()
        )

    def test_quarantines_rejected_feed_rows_with_reasons(self, spark, run):
        def read_rejection_reasons(feed_name):
            quarantined_df = spark.read.parquet(
                f"{run['folder']}/quarantine/{feed_name}"
            )
            return {reason for (reason,) in rows_of(quarantined_df, "refusal")}

        assert read_rejection_reasons("person_feed") == {
            "missing_value",
            "too_long",
            "chk_person_status",
        }
        assert read_rejection_reasons("task_feed") >= {
            "missing_value",
            "chk_task_cadence",
            "chk_max_occ",
        }
        assert read_rejection_reasons("status_feed") == {
            "missing_value",
            "chk_status_code",
            "unknown_occurrence",
            "late",
        }

    def test_reports_existing_violations_and_adds_no_key_violations(self, run):
        violations_df = run["loaded"].violations
        constraint_names = {
            name for (name,) in rows_of(violations_df, "constraint_name")
        }
        assert {
            "chk_occ_index",
            "foreign_key.status_key",
            "terminal_status",
        } <= constraint_names
        assert not constraint_names & {"primary_key", "unique_key"}
        # New log rows inherit the existing task key and last status, even if those keys are orphaned.
        is_inherited = "table_name = 'fact_status_change' AND constraint_name RLIKE 'task|from_status'"
        fk_violations_df = violations_df.filter(
            f"constraint_name LIKE 'foreign%' AND NOT ({is_inherited})"
        )
        row_key = col("row_key").cast("int")
        max_key_by_table = dict(
            fk_violations_df.groupBy("table_name").agg(F.max(row_key)).collect()
        )
        assert max_key_by_table["fact_task_occurrence"] <= 200
        assert max_key_by_table["fact_status_change"] <= 300

    def test_reloading_same_feeds_is_idempotent(self, spark, run, awkward, output):
        replay_result = incremental.load_feeds(
            spark, run["folder"], awkward, output, "replayed", LATER
        )
        for name, df in run["loaded"].tables.items():
            assert rows_of(replay_result.tables[name]) == rows_of(df)


def test_quarantines_schedules_exceeding_occurrence_or_id_length_limits(
    spark, data, output
):
    columns = "change_id task_code cadence max_occurrences start_date"
    feed_rows = [
        (1, "T13", "daily", 32_767, NOW.date()),
        (2, "T14", "daily", 32_768, NOW.date()),
    ]
    feed_rows += [
        (3, "U" * 93, "daily", 99, NOW.date()),
        (4, "V" * 93, "daily", 100, NOW.date()),
    ]
    fact_table = schedule.append_occurrences(
        data, create_table_df(spark, TASK_FEED, columns, *feed_rows), output, 1, NOW
    )
    appended_counts_df = (
        fact_table.read_batch(1)
        .groupBy("task_definition_key", "is_overdue", "created_on")
        .count()
    )
    assert rows_of(appended_counts_df) == [(13, False, NOW, 32_767)]
    quarantined_df = spark.read.parquet(f"{output}/quarantine/task_schedule")
    assert rows_of(quarantined_df, "task_code refusal") == [
        ("T14", "too_many_occurrences"),
        ("V" * 93, "id_too_long"),
    ]


@pytest.mark.parametrize(
    "name", ["status", "measures", "seed", "progress", "model", "stream"]
)
def test_rejects_output_dir_written_from_different_source(
    spark, empty, awkward, output, name
):
    def run_job(source_dir):
        tables = read_tables(spark, source_dir, *LOADED_TABLES, *FEEDS)
        facts_df = tables["fact_task_occurrence"]
        log_df = tables["fact_status_change"]
        seed_dfs = seeding.get_first_valid_feed_rows(
            tables["person_feed"], tables["task_feed"]
        )
        jobs = {
            "status": lambda: refresh.write_status_refresh(
                facts_df, log_df, output, NOW
            ),
            "measures": lambda: refresh.write_measure_refresh(
                facts_df, output, NOW.date(), NOW
            ),
            "seed": lambda: seeding.seed_dimensions(*seed_dfs, output, NOW),
            "progress": lambda: TaskProgress(facts_df, output),
            "model": lambda: learning.predict_overdue(spark, source_dir, output),
            "stream": lambda: streams.stream_person_versions(spark, source_dir, output),
        }
        jobs[name]()

    run_job(empty)
    run_job(empty)
    with pytest.raises(FileExistsError, match="another run"):
        run_job(awkward)

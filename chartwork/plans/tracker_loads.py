"""Tracker load jobs over a data directory containing the star schema and its feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chartwork.model.tracker import (
    DIM_DATE,
    DIM_PERSON,
    DIM_TASK_DEFINITION,
    FACT_STATUS_CHANGE,
    FACT_TASK_OCCURRENCE,
    PERSON_FEED,
    STAR_TABLES,
    STATUS_FEED,
    TASK_FEED,
)
from chartwork.operators.joins import lookup_join
from chartwork.operators.keys import get_max_referenced_key
from chartwork.plans.parameters import (
    DUE_DATE_KEY_RANGE,
    KEY_LOAD_CUTOFF,
    LOAD_TIME,
    STAR_SNAPSHOT_DATE,
)
from chartwork.sources.catalog import derive_database_name
from chartwork.sources.output import create_job_output
from chartwork.sources.scratch import new_scratch_path
from chartwork.sources.tables import read_table, read_tables
from chartwork.tracker import (
    assignments,
    audit,
    calendar,
    dimension_loads,
    incremental,
    refresh,
    schedule,
    seeding,
    star_inserts,
    status_log,
)
from chartwork.tracker.due_months import OccurrencesByDueMonth
from chartwork.tracker.progress import TaskProgress
from chartwork.tracker.star import set_up_star, store_star


def tracker_star_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the six tables and four views in a new database, and list them."""
    output = new_scratch_path(spark, "star")
    return set_up_star(
        spark, data_dir, output, derive_database_name("tracker", output), LOAD_TIME
    )


def seed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed empty dimensions from the first valid feed row for each person and task."""
    people, tasks = seeding.get_first_valid_feed_rows(
        **read_tables(spark, data_dir, PERSON_FEED, TASK_FEED)
    )
    return seeding.seed_dimensions(
        people, tasks, new_scratch_path(spark, "seed"), LOAD_TIME
    )


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a date dimension that covers the whole audit log."""
    start_date, end_date = calendar.get_calendar_range(
        read_table(spark, data_dir, FACT_STATUS_CHANGE)
    )
    calendar_df = calendar.build_calendar(spark, LOAD_TIME, start_date, end_date)
    dim_date = create_job_output(spark, "calendar").write_table(
        DIM_DATE, lambda: calendar_df
    )
    return dim_date.drop("created_on", "updated_on")


def person_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the person feed into the dimension. ``stored_key`` is null on new versions.

    The expiry date is returned as a string because many clients can't represent the year 9999.
    """
    tables = read_tables(spark, data_dir, DIM_PERSON, PERSON_FEED)
    output = create_job_output(spark, "person-load")
    merged_df = dimension_loads.load_people(
        **tables, output=output, load_time=LOAD_TIME
    )
    is_existing_version = (
        col("person_key") <= tables["dim_person"].agg(F.max("person_key")).scalar()
    )
    return merged_df.select(
        "person_id",
        "effective_date",
        "person_key",
        when(is_existing_version, col("person_key")).alias("stored_key"),
        *dimension_loads.PERSON_TRACKED_COLUMNS,
        col("expiry_date").cast("string"),
        "is_current",
    )


def task_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the task feed into the dimension and return the change type for each task."""
    tables = read_tables(spark, data_dir, DIM_TASK_DEFINITION, TASK_FEED)
    output = create_job_output(spark, "task-load")
    merged_df = dimension_loads.load_tasks(**tables, output=output, load_time=LOAD_TIME)
    return dimension_loads.classify_task_changes(
        tables["dim_task_definition"], merged_df
    )


def occurrence_schedule_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the task feed and return the new occurrences generated from its schedules."""
    star = read_tables(
        spark, data_dir, FACT_TASK_OCCURRENCE, DIM_PERSON, DIM_TASK_DEFINITION
    )
    feed = read_table(spark, data_dir, TASK_FEED)
    output = create_job_output(spark, "schedule-load")
    max_task_key = get_max_referenced_key(star, STAR_TABLES, DIM_TASK_DEFINITION)
    tasks = dimension_loads.load_tasks(
        star["dim_task_definition"], feed, output, LOAD_TIME, after=max_task_key
    )
    star["dim_task_definition"] = tasks
    facts = schedule.append_occurrences(
        star, feed, output.folder, batch_id=0, load_time=LOAD_TIME
    )
    return lookup_join(facts.read_batch(0), tasks, "task_definition_key").select(
        "occurrence_id",
        "occurrence_key",
        "task_code",
        "occurrence_index",
        "assignee_person_key",
        "status_key",
        "assigned_date_key",
        "due_date_key",
    )


def status_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the status feed and return the transitions appended to the log."""
    star = read_tables(
        spark, data_dir, FACT_STATUS_CHANGE, FACT_TASK_OCCURRENCE, DIM_PERSON
    )
    events = read_table(spark, data_dir, STATUS_FEED)
    output = new_scratch_path(spark, "status-log")
    log = status_log.append_transitions(
        star, events, output, batch_id=0, load_time=LOAD_TIME
    )
    new_transitions = log.read_batch(0).select("event_id", *FACT_STATUS_CHANGE.columns)
    return new_transitions.drop("created_on", "updated_on")


def occurrence_status_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table with statuses refreshed from the log and return the changed occurrences."""
    tables = read_tables(spark, data_dir, FACT_TASK_OCCURRENCE, FACT_STATUS_CHANGE)
    output = new_scratch_path(spark, "status-refresh")
    return refresh.write_status_refresh(**tables, output=output, load_time=LOAD_TIME)


def occurrence_measure_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table with recomputed measures and return the changed occurrences."""
    occurrences = read_table(spark, data_dir, FACT_TASK_OCCURRENCE)
    output = new_scratch_path(spark, "measure-refresh")
    return refresh.write_measure_refresh(
        occurrences, output, STAR_SNAPSHOT_DATE, LOAD_TIME
    )


def tracker_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three feeds to the star schema and return the state of every occurrence."""
    output = new_scratch_path(spark, "tracker-load")
    database = derive_database_name("tracker", output)
    load_result = incremental.load_feeds(
        spark, data_dir, data_dir, output, database, LOAD_TIME
    )
    return incremental.get_occurrence_states(load_result.tables)


def occurrence_assignment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the task feed's assignees to unfinished occurrences and return the outcome for each."""
    output = new_scratch_path(spark, "assignments")
    database = derive_database_name("tracker", output)
    return assignments.load_assignments(
        spark, data_dir, output, database, LOAD_TIME, feeds=data_dir
    )


def assignee_version_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the person feed and return occurrences that now reference a different version of their assignee."""
    output = new_scratch_path(spark, "restatement")
    return assignments.restate_assignees(spark, data_dir, data_dir, output, LOAD_TIME)


def task_checked_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to insert each task feed row as a new task in a star schema branch and return each row's outcome."""
    star_path = new_scratch_path(spark, "star")
    feed = read_table(spark, data_dir, TASK_FEED)
    star_inserts.branch_star(spark, data_dir, star_path, LOAD_TIME)
    return star_inserts.insert_tasks(
        feed, star_path, derive_database_name("tracker", star_path), 1, LOAD_TIME
    )


def task_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema sorted for lookups and return the history of the task with the most log rows."""
    star_path = new_scratch_path(spark, "star")
    store_star(spark, data_dir, star_path, LOAD_TIME)
    task_code = audit.find_most_logged_task(
        **read_tables(spark, star_path, DIM_TASK_DEFINITION, FACT_STATUS_CHANGE)
    )
    return audit.read_task_history(spark, star_path, task_code)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the status feed's events across two loads."""
    tables = read_tables(spark, data_dir, STATUS_FEED, FACT_STATUS_CHANGE)
    output = new_scratch_path(spark, "event-keys")
    return status_log.reserve_event_keys(
        **tables, cutoffs=[KEY_LOAD_CUTOFF], output=output
    )


def occurrences_due_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by due month and read back a range of due dates."""
    partitioned_table = OccurrencesByDueMonth(
        spark, new_scratch_path(spark, "due-months")
    )
    partitioned_table.write(read_table(spark, data_dir, FACT_TASK_OCCURRENCE))
    return partitioned_table.read_due(*DUE_DATE_KEY_RANGE).select(
        "occurrence_key",
        "occurrence_id",
        "task_definition_key",
        "assignee_person_key",
        "status_key",
        "due_date_key",
        "due_month",
    )


def task_progress_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update status counts per task from the status feed in monthly batches."""
    occurrences = read_table(spark, data_dir, FACT_TASK_OCCURRENCE)
    progress = TaskProgress(occurrences, new_scratch_path(spark, "task-progress"))
    progress.start(read_table(spark, data_dir, DIM_TASK_DEFINITION))
    progress.merge_by_month(read_table(spark, data_dir, STATUS_FEED))
    return progress.read()

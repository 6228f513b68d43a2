"""Tracker views and reports over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartwork.model.tracker import (
    DIM_PERSON,
    DIM_TASK_DEFINITION,
    FACT_STATUS_CHANGE,
    FACT_TASK_OCCURRENCE,
)
from chartwork.plans.parameters import LAST_STAR_DAY, STAR_SNAPSHOT_DATE
from chartwork.sources.tables import read_table, read_tables
from chartwork.tracker import deadlines, history, recommendation, views, workload
from chartwork.tracker.star import read_star


def _offered_as(view_name: str, rows: DataFrame) -> DataFrame:
    rows.createOrReplaceTempView(view_name)
    return rows


def occurrence_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence spelled out; also the temporary view ``vw_occurrence_detail``."""
    star = read_star(spark, data_dir)
    return _offered_as("vw_occurrence_detail", views.occurrence_detail(star))


def person_completion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days each person took per kind of task; also the temporary view ``vw_person_completion_time``."""
    star = read_star(spark, data_dir)
    return _offered_as("vw_person_completion_time", views.person_completion_time(star))


def person_completion_time_all_versions(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return completion days by person and task type, including work under historical person versions."""
    return views.person_completion_time(
        read_star(spark, data_dir), include_history=True
    )


def task_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return progress per task and register the temp view ``vw_task_summary``."""
    star = read_star(spark, data_dir)
    return _offered_as("vw_task_summary", views.task_summary(star))


def status_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status transition spelled out; also the temporary view ``vw_status_audit_trail``."""
    star = read_star(spark, data_dir)
    return _offered_as("vw_status_audit_trail", views.status_audit_trail(star))


def occurrence_assignee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical and current attributes of each occurrence's assignee."""
    tables = read_tables(spark, data_dir, FACT_TASK_OCCURRENCE, DIM_PERSON)
    return history.occurrence_assignee_history(**tables)


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each task's occurrences spend in each status."""
    tables = read_tables(
        spark, data_dir, FACT_STATUS_CHANGE, FACT_TASK_OCCURRENCE, DIM_TASK_DEFINITION
    )
    return history.time_in_status(**tables)


def status_at_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end occurrence counts by status."""
    return history.status_at_month_ends(read_table(spark, data_dir, FACT_STATUS_CHANGE))


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end headcount, arrivals and departures per department."""
    return history.department_headcount(read_table(spark, data_dir, DIM_PERSON))


def daily_backlog(
    spark: SparkSession, data_dir: str, as_of: date = LAST_STAR_DAY
) -> DataFrame:
    """Return the daily backlog of open occurrences per department."""
    tables = read_tables(spark, data_dir, FACT_TASK_OCCURRENCE, DIM_PERSON)
    return deadlines.daily_backlog(**tables, through=as_of)


def overdue_aging(
    spark: SparkSession, data_dir: str, as_of: date = STAR_SNAPSHOT_DATE
) -> DataFrame:
    """Summarize unfinished, overdue occurrences by department, priority and age."""
    tables = read_tables(
        spark, data_dir, FACT_TASK_OCCURRENCE, DIM_TASK_DEFINITION, DIM_PERSON
    )
    return deadlines.overdue_aging(**tables, as_of=as_of)


def department_deadline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time performance by department and fiscal quarter."""
    tables = read_tables(spark, data_dir, FACT_TASK_OCCURRENCE, DIM_PERSON)
    return deadlines.department_deadline_report(**tables)


def on_time_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recurring task's longest streak of on-time completions."""
    tables = read_tables(spark, data_dir, FACT_TASK_OCCURRENCE, DIM_TASK_DEFINITION)
    return deadlines.on_time_streaks(**tables)


def person_task_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person-to-task assignments with their workload shares."""
    tables = read_tables(
        spark, data_dir, FACT_TASK_OCCURRENCE, DIM_PERSON, DIM_TASK_DEFINITION
    )
    return workload.person_task_assignments(**tables)


def person_peak_load(
    spark: SparkSession, data_dir: str, as_of: date = LAST_STAR_DAY
) -> DataFrame:
    """Return the peak number of concurrently assigned occurrences per person."""
    tables = read_tables(spark, data_dir, FACT_TASK_OCCURRENCE, DIM_PERSON)
    return workload.person_peak_load(**tables, through=as_of)


def recommend_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an assignee for each open, unassigned occurrence."""
    tables = read_tables(
        spark, data_dir, FACT_TASK_OCCURRENCE, DIM_TASK_DEFINITION, DIM_PERSON
    )
    return recommendation.recommend_assignees(**tables)

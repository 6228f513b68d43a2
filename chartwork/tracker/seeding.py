"""Seed empty dimension tables with their initial rows."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartwork.model.tracker import (
    DIM_OCCURRENCE_STATUS,
    DIM_PERSON,
    DIM_TASK_DEFINITION,
    FACT_STATUS_CHANGE,
    FACT_TASK_OCCURRENCE,
    PERSON_FEED,
    TASK_FEED,
)
from chartwork.operators.defaults import fill_null_defaults
from chartwork.operators.groups import first_per_group
from chartwork.operators.inserts import complete_rows
from chartwork.operators.screening import filter_accepted, validate_values
from chartwork.session import run_concurrently
from chartwork.sources.output import JobOutput, fingerprint_input_files
from chartwork.sources.tables import create_literal_df, no_rows, union_all
from chartwork.tracker.statuses import status_dimension

_PERSON_COLUMNS = (
    "person_id",
    "first_name",
    "last_name",
    "email",
    "department",
    "role_title",
    "effective_date",
)
_TASK_COLUMNS = ("task_code", "task_title", "cadence", "max_occurrences", "priority")

# Fictional people and tasks used to seed a demo tracker.
_SAMPLE_START = date(2025, 1, 1)
SAMPLE_PEOPLE = (
    ("P001", "Ricardo", "Garcia", "r.garcia@example.com", "Operations", "Analyst"),
    ("P002", "Shanaya", "Patel", "s.patel@example.com", "Operations", "Lead"),
    ("P003", "Daniel", "Thompson", "d.thompson@example.com", "Operations", "Associate"),
)
SAMPLE_TASKS = (
    ("MONTHLY-REVIEW", "Monthly Review", "monthly", 12, "high"),
    ("KICKOFF-MEETING", "Kickoff Meeting", "once", 1, "high"),
    ("DAILY-STANDUP", "Daily Standup", "daily", 30, "normal"),
)


def create_sample_data(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Create three sample people and three sample tasks for a demo tracker."""
    people = [(*person, _SAMPLE_START) for person in SAMPLE_PEOPLE]
    return (
        create_literal_df(spark, _PERSON_COLUMNS, people),
        create_literal_df(spark, _TASK_COLUMNS, SAMPLE_TASKS),
    )


def get_first_valid_feed_rows(
    person_feed: DataFrame, task_feed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the first valid feed record for each person and each task.

    People are seeded as active regardless of the feed's status, so that value is not validated.
    """
    people = filter_accepted(
        validate_values(
            person_feed.withColumn("person_status", lit("active")), PERSON_FEED
        )
    )
    tasks = fill_null_defaults(
        filter_accepted(validate_values(task_feed, TASK_FEED)), TASK_FEED
    )
    return (
        first_per_group(people, ["person_id"], ["change_id"]).select(*_PERSON_COLUMNS),
        first_per_group(tasks, ["task_code"], ["change_id"]).select(
            *_TASK_COLUMNS, "task_description"
        ),
    )


def seed_dimensions(
    people: DataFrame, tasks: DataFrame, output: str, load_time: datetime
) -> DataFrame:
    """Write the status, person and task dimensions, and return a summary of their rows.

    Surrogate keys start at 1. Missing state and audit columns get their defaults, one of which appears in
    the summary as ``default_flag``. Both fact tables are written empty, so ``output`` is ready for a first load.
    """
    spark = people.sparkSession
    fingerprint = fingerprint_input_files(people, tasks)
    job = JobOutput.claim(
        spark, output, "tracker-seed", source=fingerprint, load_time=load_time
    )
    builders = {
        DIM_OCCURRENCE_STATUS: partial(status_dimension, spark, load_time),
        DIM_PERSON: partial(complete_rows, people, DIM_PERSON, load_time),
        DIM_TASK_DEFINITION: partial(
            complete_rows, tasks, DIM_TASK_DEFINITION, load_time
        ),
        FACT_TASK_OCCURRENCE: partial(no_rows, spark, FACT_TASK_OCCURRENCE.schema),
        FACT_STATUS_CHANGE: partial(no_rows, spark, FACT_STATUS_CHANGE.schema),
    }
    status_df, person_df, task_df, *_ = run_concurrently(
        spark,
        [
            partial(job.write_table, table, builder)
            for table, builder in builders.items()
        ],
    )
    full_name = "first_name || ' ' || last_name"
    summaries = [
        status_df.selectExpr(
            "'status'", "status_code", "status_key", "status_label", "is_active", "NULL"
        ),
        person_df.selectExpr(
            "'person'", "person_id", "person_key", full_name, "is_current", "NULL"
        ),
        task_df.selectExpr(
            "'task'",
            "task_code",
            "task_definition_key",
            "task_title",
            "is_active",
            "priority",
        ),
    ]
    columns = [
        "dimension",
        "business_key",
        "surrogate_key",
        "label",
        "default_flag",
        "priority",
    ]
    return union_all(df.toDF(*columns) for df in summaries)

"""Jobs that reassign stored occurrences and restate the person versions they reference.

Both jobs write a new star schema that shares unchanged tables, including the log, with the source.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, to_date, when

from chartwork.functions.dates import date_key, date_from_key
from chartwork.model.tracker import (
    DIM_PERSON,
    DIM_TASK_DEFINITION,
    FACT_STATUS_CHANGE,
    FACT_TASK_OCCURRENCE,
    LOADED_TABLES,
    PERSON_FEED,
    STAR_TABLES,
    TASK_FEED,
)
from chartwork.operators.groups import first_per_group, drop_null_rows
from chartwork.operators.joins import lookup_join
from chartwork.operators.keys import get_max_referenced_key
from chartwork.session import run_concurrently
from chartwork.sources.output import REJECTION_REASON_COLUMN, JobOutput
from chartwork.sources.tables import Tables, read_table, read_tables, union_all
from chartwork.tracker.dimension_loads import load_people, with_person_key
from chartwork.tracker.refresh import merge_changes
from chartwork.tracker.star import carry_over, publish_star_views
from chartwork.tracker.statuses import is_completed, is_known_status
from chartwork.tracker.workload import with_assignee

_ASSIGNMENT_COLUMNS = ("assignee_person_key", "assigned_date_key")


def build_assignment_requests(task_feed: DataFrame, star: Tables) -> DataFrame:
    """Build a request per occurrence from the ``person_id`` and ``day`` of its task's latest assignment."""
    task_assignments = drop_null_rows(task_feed, "task_code", "assignee_person_id")
    latest = first_per_group(
        task_assignments, ["task_code"], [desc("change_id")]
    ).select(
        "task_code",
        col("assignee_person_id").alias("person_id"),
        to_date("logged_at").alias("day"),
    )
    task_requests = latest.join(star["dim_task_definition"], "task_code")
    requests = lookup_join(
        star["fact_task_occurrence"], task_requests, "task_definition_key", "inner"
    )
    return requests.select("occurrence_key", "person_id", "day")


def judge_requests(requests: DataFrame, star: Tables) -> DataFrame:
    """Return the ``outcome`` and resulting assignment of each request for an open occurrence.

    The outcome is ``unchanged`` if any version of the person is already the assignee, and ``no_version``
    if none of their versions is effective on the request date. Otherwise the occurrence goes to the
    effective version as of that date, with outcome ``assigned`` or ``reassigned``.
    """
    people = star["dim_person"]
    open_occurrences = star["fact_task_occurrence"].filter(
        is_known_status("status_key") & ~is_completed()
    )
    assignees = people.withColumnRenamed("person_id", "holder")
    open_requests = open_occurrences.join(requests, "occurrence_key")
    requests_with_assignee = with_assignee(
        open_requests, assignees, "holder", nulls_by="occurrence_key"
    )
    outcome = (
        when(col("holder") == col("person_id"), "unchanged")
        .when(col("version").isNull(), "no_version")
        .when(col("assignee_person_key").isNull(), "assigned")
        .otherwise("reassigned")
    )
    is_changed = outcome.isin("assigned", "reassigned")
    updated_columns = [
        when(is_changed, value).otherwise(col(name)).alias(name)
        for name, value in zip(_ASSIGNMENT_COLUMNS, (col("version"), date_key("day")))
    ]
    resolved = with_person_key(
        requests_with_assignee, people, "person_id", col("day"), "version"
    )
    return resolved.select(
        "occurrence_key", "person_id", outcome.alias("outcome"), *updated_columns
    )


def load_assignments(
    spark: SparkSession,
    source: str,
    output: str,
    database: str,
    load_time: datetime,
    feeds: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Assign open occurrences, repoint the views, and return the result of :func:`judge_requests`.

    The task feed in ``feeds`` provides task-level assignments. ``requests`` is a Parquet table of
    ``occurrence_key`` and ``person_id``, such as the suggested assignees. Its rows use the load date and
    take precedence over the feed, with ties for an occurrence broken by the lowest ``person_id``.
    Requests with no effective person version are quarantined.
    """
    if not (feeds or requests):
        raise ValueError("Name the feeds, a table of requests, or both")
    job = JobOutput.claim(
        spark,
        output,
        "assignments",
        source=source,
        feeds=feeds,
        requests=requests,
        load_time=load_time,
    )
    star = read_tables(
        spark, source, DIM_PERSON, DIM_TASK_DEFINITION, FACT_TASK_OCCURRENCE
    )
    request_dfs = (
        [build_assignment_requests(read_table(spark, feeds, TASK_FEED), star)]
        if feeds
        else []
    )
    if requests:
        overrides = spark.read.schema(
            "occurrence_key bigint, person_id string"
        ).parquet(requests)
        overrides = drop_null_rows(overrides, *overrides.columns).withColumn(
            "day", lit(load_time.date())
        )
        ranked = union_all(
            df.withColumn("rank", lit(rank))
            for rank, df in enumerate([overrides, *request_dfs])
        )
        request_dfs = [
            first_per_group(ranked, ["occurrence_key"], ["rank", "person_id"])
        ]

    outcomes = job.write("assignments", partial(judge_requests, *request_dfs, star))
    rejected = outcomes.filter("outcome = 'no_version'").withColumnRenamed(
        "outcome", REJECTION_REASON_COLUMN
    )
    merge = partial(
        merge_changes,
        star["fact_task_occurrence"],
        outcomes,
        _ASSIGNMENT_COLUMNS,
        load_time,
    )
    run_concurrently(
        spark,
        [
            partial(
                job.write,
                "quarantine/assignments",
                lambda: rejected.drop(*_ASSIGNMENT_COLUMNS),
            ),
            partial(job.write_table, FACT_TASK_OCCURRENCE, merge),
            partial(
                carry_over,
                source,
                job,
                load_time,
                DIM_PERSON,
                DIM_TASK_DEFINITION,
                FACT_STATUS_CHANGE,
            ),
        ],
    )
    publish_star_views(spark, output, database)
    return outcomes


def misdated_assignments(
    fact_task_occurrence: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return occurrences that don't reference the assignee version effective on their assigned date.

    ``before`` and ``after`` are the person dimension before and after the latest changes. The returned
    ``assignee_person_key`` is the correct version's key, or null if none is effective on that date.
    Occurrences without a known assignee or a valid assigned date are excluded.
    """
    dated = drop_null_rows(
        fact_task_occurrence.withColumn("day", date_from_key("assigned_date_key")),
        "day",
    )
    assignments = with_assignee(
        dated, before, "person_id", "department", how="inner"
    ).select(
        "occurrence_key",
        "person_id",
        col("assignee_person_key").alias("old_person_key"),
        col("department").alias("old_department"),
        "day",
    )
    resolved = with_person_key(
        assignments, after, "person_id", col("day"), "assignee_person_key"
    )
    misdated = resolved.filter("assignee_person_key IS DISTINCT FROM old_person_key")
    return misdated.select(*assignments.drop("day").columns, "assignee_person_key")


def restate_assignees(
    spark: SparkSession, source: str, feeds: str, output: str, load_time: datetime
) -> DataFrame:
    """Load the person feed and restate the assignee keys affected by backdated changes.

    The assigned person and date never change. Returns the restated occurrences with their new version's
    effective date and department. Those with no effective version are left unchanged and listed in
    ``uncovered``.
    """
    job = JobOutput.claim(
        spark, output, "restatement", source=source, feeds=feeds, load_time=load_time
    )
    star = read_tables(spark, source, *LOADED_TABLES)
    feed = read_table(spark, feeds, PERSON_FEED)
    facts = star["fact_task_occurrence"]
    before = star["dim_person"]
    after = load_people(
        before,
        feed,
        job,
        load_time,
        get_max_referenced_key(star, STAR_TABLES, DIM_PERSON),
    )

    misdated = job.write(
        "misdated", partial(misdated_assignments, facts, before, after)
    )
    restated = drop_null_rows(misdated, "assignee_person_key")
    update_columns = ["assignee_person_key"]
    merge = partial(merge_changes, facts, restated, update_columns, load_time)
    run_concurrently(
        spark,
        [
            partial(
                job.write,
                "uncovered",
                lambda: misdated.filter("assignee_person_key IS NULL").drop(
                    *update_columns
                ),
            ),
            partial(job.write_table, FACT_TASK_OCCURRENCE, merge),
            partial(
                carry_over,
                source,
                job,
                load_time,
                DIM_TASK_DEFINITION,
                FACT_STATUS_CHANGE,
            ),
        ],
    )
    enriched = with_assignee(restated, after, "effective_date", "department")
    return enriched.select(*restated.columns, "effective_date", "department")

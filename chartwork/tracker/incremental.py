"""End-to-end incremental load of the three tracker feeds into a new star schema and its views."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from chartwork.model.table import Table
from chartwork.model.tracker import (
    DIM_PERSON,
    DIM_TASK_DEFINITION,
    FACT_STATUS_CHANGE,
    FACT_TASK_OCCURRENCE,
    FEEDS,
    LOADED_TABLES,
    STAR_TABLES,
)
from chartwork.operators.joins import lookup_join
from chartwork.operators.keys import get_max_referenced_key
from chartwork.quality.report import star_violations
from chartwork.session import run_concurrently
from chartwork.sources.output import JobOutput
from chartwork.sources.tables import Tables, read_tables
from chartwork.tracker.dimension_loads import load_people, load_tasks
from chartwork.tracker.refresh import refresh_measures, refresh_status, status_changes
from chartwork.tracker.schedule import append_occurrences
from chartwork.tracker.star import carry_over, publish_star_views
from chartwork.tracker.status_log import append_transitions, log_ends


@dataclass(frozen=True)
class LoadedStar:
    """The six tables written by a load, keyed by name, and their data quality violations."""

    tables: Tables
    violations: DataFrame


def load_feeds(
    spark: SparkSession,
    source: str,
    feeds: str,
    output: str,
    database: str,
    load_time: datetime,
) -> LoadedStar:
    """Apply the feeds to the star schema in ``source`` and write the result to ``output``.

    Dimensions load first so new people and tasks can be scheduled, and scheduling runs before the
    log is updated so new occurrences receive their events. Every stage publishes a write-once output,
    so an interrupted run resumes after the last completed stage.

    The output shares the existing log's files and appends only new transitions. The existing log is
    summarized once, for both event processing and the status refresh. New surrogate keys never reuse a
    key referenced by an existing row, so orphaned foreign keys stay orphaned and are still reported.

    The views in ``database`` are repointed last, once the output is complete and has been checked.
    Until then they keep serving the previous star schema, which is not modified.
    """
    job = JobOutput.claim(
        spark, output, "tracker-load", source=source, feeds=feeds, load_time=load_time
    )
    star = read_tables(spark, source, *LOADED_TABLES)
    person_feed, task_feed, status_feed = read_tables(spark, feeds, *FEEDS).values()

    def load_dimension(
        loader: Callable[..., DataFrame], table: Table, feed: DataFrame
    ) -> DataFrame:
        return loader(
            star[table.name],
            feed,
            job,
            load_time,
            get_max_referenced_key(star, STAR_TABLES, table),
        )

    star["dim_person"], star["dim_task_definition"], log_summary, _ = run_concurrently(
        spark,
        [
            partial(load_dimension, load_people, DIM_PERSON, person_feed),
            partial(load_dimension, load_tasks, DIM_TASK_DEFINITION, task_feed),
            partial(
                job.write,
                "stored_log_ends",
                partial(log_ends, star["fact_status_change"]),
            ),
            partial(carry_over, source, job, load_time, FACT_STATUS_CHANGE),
        ],
    )
    facts = append_occurrences(
        star, task_feed, output, batch_id=0, load_time=load_time
    ).read()
    star["fact_task_occurrence"] = facts
    new_transitions = append_transitions(
        star, status_feed, output, 0, load_time, log_summary
    ).read_batch(0)

    status_updates = job.write(
        "status_changes",
        partial(status_changes, facts, log_ends(new_transitions, log_summary)),
    )
    updated_facts = refresh_status(facts, status_updates, load_time)
    job.write_table(
        FACT_TASK_OCCURRENCE,
        partial(refresh_measures, updated_facts, load_time.date(), load_time),
    )
    output_tables = read_tables(spark, output, *STAR_TABLES)
    violations = job.write("violations", partial(star_violations, output_tables))
    publish_star_views(spark, output, database)
    return LoadedStar(output_tables, violations)


def get_occurrence_states(star: Tables) -> DataFrame:
    """Return each occurrence's state and log row count, identified by business keys.

    Surrogate keys are excluded, so the result can be used to reconcile two loads.
    """
    log_counts = star["fact_status_change"].groupBy("occurrence_key").count()
    tasks = star["dim_task_definition"].select(
        "task_definition_key", "task_code", "task_title"
    )
    people = star["dim_person"].select(
        col("person_key").alias("assignee_person_key"),
        col("person_id").alias("assignee_person_id"),
    )
    with_counts = star["fact_task_occurrence"].join(
        log_counts, "occurrence_key", "left"
    )
    with_tasks = lookup_join(with_counts, tasks, "task_definition_key")
    enriched = lookup_join(
        with_tasks, people, "assignee_person_key", nulls_by="occurrence_id"
    )
    return enriched.select(
        "occurrence_id",
        "task_code",
        "task_title",
        "assignee_person_id",
        "status_key",
        "due_date_key",
        "completed_date_key",
        "days_to_complete",
        "days_from_assignment",
        "is_overdue",
        zeroifnull("count").alias("log_rows"),
    )

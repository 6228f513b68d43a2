"""Selective queries on a stored star schema. Facts are sorted on load so these skip nearly all files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from chartwork.model.tracker import FACT_TASK_OCCURRENCE, LOADED_TABLES
from chartwork.operators.joins import lookup_join
from chartwork.operators.keys import assign_keys
from chartwork.sources.tables import read_table, read_tables


def get_task_log(
    dim_task_definition: DataFrame, fact_status_change: DataFrame, task_code: str | None
) -> DataFrame:
    """Return a task's log rows. Its key is collected first to allow predicate pushdown."""
    task = dim_task_definition.filter(col("task_code") == task_code)
    task_key = task.agg(F.min("task_definition_key")).first()[0]
    return fact_status_change.filter(col("task_definition_key") == task_key)


def read_task_history(
    spark: SparkSession, path: str, task_code: str | None
) -> DataFrame:
    """Read a task's full log, numbered chronologically, with each change's occurrence and author.

    Unlike the audit view, this keeps rows with unknown occurrences or statuses and resolves expired
    person versions.
    """
    people, tasks, occurrences, log = read_tables(spark, path, *LOADED_TABLES).values()
    history = assign_keys(
        get_task_log(tasks, log, task_code), "position", ["changed_at", "change_key"]
    )
    enriched = history
    for lookup in (
        occurrences.select("occurrence_key", "occurrence_id", "due_date_key"),
        people.selectExpr(
            "person_key AS changed_by_person_key", "person_id AS changed_by_person_id"
        ),
    ):
        join_key = lookup.columns[0]
        enriched = lookup_join(
            enriched,
            lookup.join(history.select(join_key).distinct(), join_key, "left_semi"),
            join_key,
        )
    return enriched.select(
        "change_key",
        lit(task_code).cast("string").alias("task_code"),
        "position",
        "occurrence_id",
        "due_date_key",
        "changed_by_person_id",
        "from_status_key",
        "to_status_key",
        "changed_at",
        "change_reason",
    )


def read_occurrences_due(
    spark: SparkSession, path: str, start_key: int, end_key: int
) -> DataFrame:
    """Read the occurrences due between two date keys, inclusive."""
    occurrences = read_table(spark, path, FACT_TASK_OCCURRENCE)
    return occurrences.filter(col("due_date_key").between(start_key, end_key))


def find_most_logged_task(
    dim_task_definition: DataFrame, fact_status_change: DataFrame
) -> str | None:
    """Return the code of the task with the most log rows (oldest on a tie), or None if no task has any."""
    log_counts = fact_status_change.groupBy("task_definition_key").count()
    tasks = log_counts.join(dim_task_definition, "task_definition_key")
    top_task = tasks.orderBy(desc("count"), "task_definition_key").first()
    return top_task.task_code if top_task else None

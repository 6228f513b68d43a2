"""Assignment and workload metrics, aggregated across all dimension versions of each person."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    max_by,
    struct,
    unix_date,
)

from chartwork.functions.dates import date_from_key
from chartwork.operators.balances import compute_balance_spans
from chartwork.operators.joins import lookup_join
from chartwork.sources.scratch import materialize
from chartwork.tracker.statuses import is_completed


def with_assignee(
    df: DataFrame,
    dim_person: DataFrame,
    *columns: str,
    how: str = "left",
    nulls_by: str | None = None,
) -> DataFrame:
    """Add ``columns`` from each row's assigned person version using :func:`lookup_join`."""
    assignees_df = dim_person.select(
        col("person_key").alias("assignee_person_key"), *columns
    )
    return lookup_join(df, assignees_df, "assignee_person_key", how, nulls_by)


def get_assignment_intervals(
    fact_task_occurrence: DataFrame, through: date
) -> DataFrame:
    """Return ``assigned`` and ``completed`` epoch days for occurrences assigned on or before ``through``.

    Occurrences completed before their assignment date were never open and are excluded.
    """
    intervals_df = fact_task_occurrence.select(
        "assignee_person_key",
        unix_date(date_from_key("assigned_date_key")).alias("assigned"),
        unix_date(date_from_key("completed_date_key")).alias("completed"),
    )
    assigned_df = intervals_df.filter(col("assigned") <= unix_date(lit(through)))
    return assigned_df.filter("(completed < assigned) IS NOT TRUE")


def person_task_assignments(
    fact_task_occurrence: DataFrame,
    dim_person: DataFrame,
    dim_task_definition: DataFrame,
) -> DataFrame:
    """Build the person-task bridge table, with each person's share of the task's occurrences."""
    count_cols = ["assigned_count", "completed_count", "overdue_count"]
    per_version_df = fact_task_occurrence.groupBy(
        "assignee_person_key", "task_definition_key"
    ).agg(
        count("*").alias("assigned_count"),
        count_if(is_completed()).alias("completed_count"),
        count_if("is_overdue").alias("overdue_count"),
    )
    matched_df = lookup_join(
        per_version_df, dim_task_definition, "task_definition_key", "inner"
    )
    bridge_df = materialize(
        with_assignee(matched_df, dim_person, "person_id", how="inner")
        .groupBy("person_id", "task_code")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    per_task_df = bridge_df.groupBy("task_code").agg(
        F.sum("assigned_count").alias("task_total"), count("*").alias("people_on_task")
    )
    per_person_df = bridge_df.groupBy("person_id").agg(
        count("*").alias("tasks_of_person")
    )
    return lookup_join(
        lookup_join(bridge_df, per_task_df, "task_code"), per_person_df, "person_id"
    ).select(
        *bridge_df.columns,
        (col("assigned_count") / col("task_total")).alias("task_share"),
        "people_on_task",
        "tasks_of_person",
    )


def person_peak_load(
    fact_task_occurrence: DataFrame, dim_person: DataFrame, through: date
) -> DataFrame:
    """Return each person's peak number of open occurrences, earliest peak date and busy day count.

    An occurrence is open from its assignment date through its completion date, inclusive. Only days
    on which the load changes are processed.
    """
    last_day = unix_date(lit(through))
    intervals_df = get_assignment_intervals(fact_task_occurrence, through)
    deltas_df = (
        with_assignee(intervals_df, dim_person, "person_id", how="inner")
        .selectExpr(
            "person_id", "stack(2, assigned, 1, completed + 1, -1) AS (day, step)"
        )
        .filter(col("day") <= last_day)
        .groupBy("person_id", "day")
        .agg(F.sum("step").alias("net"))
    )
    day, load = col("day"), col("load")
    return (
        compute_balance_spans(
            deltas_df, ["person_id"], "day", last_day, load=col("net")
        )
        .filter(load > 0)
        .groupBy("person_id")
        .agg(
            F.max(load).alias("peak_load"),
            date_from_unix_date(max_by(day, struct(load, -day))).alias("peak_date"),
            F.sum(col("held_through") - day + 1).alias("busy_days"),
        )
    )

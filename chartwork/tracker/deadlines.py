"""Backlog and deadline performance reports.

Occurrences are attributed to the department of the assignee version they reference, current or not.
Those with a missing or unknown assignee are grouped under a null department.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    expr,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from chartwork.functions.dates import fiscal_period, date_from_key, working_days_after
from chartwork.model.tracker import IN_PROGRESS, NOT_STARTED
from chartwork.operators.balances import compute_balance_spans, forward_fill_periods
from chartwork.operators.groups import drop_null_rows
from chartwork.operators.joins import lookup_join
from chartwork.operators.ordered import add_running_aggregates, sum_preceding
from chartwork.tracker.calendar import FISCAL_START_MONTH
from chartwork.tracker.statuses import is_completed
from chartwork.tracker.workload import get_assignment_intervals, with_assignee


def daily_backlog(
    fact_task_occurrence: DataFrame, dim_person: DataFrame, through: date
) -> DataFrame:
    """Count each department's opened, closed and open occurrences per day since its first assignment."""
    last_day = unix_date(lit(through))
    intervals = with_assignee(
        get_assignment_intervals(fact_task_occurrence, through),
        dim_person,
        "department",
    )
    flows = (
        intervals.selectExpr(
            "department", "stack(2, assigned, true, completed, false) AS (day, opens)"
        )
        .filter(col("day") <= last_day)
        .groupBy("department", "day")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    net_change = col("opened") - col("closed")
    spans = compute_balance_spans(
        flows, ["department"], "day", last_day, open_count=net_change
    )
    return (
        forward_fill_periods(spans, "day", flows=["opened", "closed"])
        .withColumn("backlog_date", date_from_unix_date("day"))
        .select("department", "backlog_date", "opened", "closed", "open_count")
    )


def overdue_aging(
    fact_task_occurrence: DataFrame,
    dim_task_definition: DataFrame,
    dim_person: DataFrame,
    as_of: date,
) -> DataFrame:
    """Summarize open occurrences due before ``as_of`` by department, priority and age band."""
    age = col("age")
    overdue = (
        fact_task_occurrence.filter(
            col("status_key").isin(NOT_STARTED.key, IN_PROGRESS.key)
        )
        .withColumn("age", datediff(lit(as_of), date_from_key("due_date_key")))
        .filter(age > 0)
    )
    age_band = (
        when(age <= 7, "1-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .otherwise("91+")
    )
    overdue_with_task = lookup_join(
        overdue, dim_task_definition, "task_definition_key", "inner"
    )
    return (
        with_assignee(
            overdue_with_task, dim_person, "department", nulls_by="occurrence_key"
        )
        .groupBy("department", "priority", age_band.alias("age_band"))
        .agg(
            count("*").alias("occurrence_count"),
            count_if(col("status_key") == NOT_STARTED.key).alias("not_started_count"),
            F.max(age).alias("oldest_days"),
        )
    )


def department_deadline_report(
    fact_task_occurrence: DataFrame,
    dim_person: DataFrame,
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Summarize the lateness of completed occurrences by department and fiscal quarter of the due date.

    Lateness is computed from the due and completion dates, so early completions are negative.
    """
    due_date = col("due")
    completed_date = col("completed")
    completions = fact_task_occurrence.filter(is_completed()).select(
        "assignee_person_key",
        date_from_key("due_date_key").alias("due"),
        date_from_key("completed_date_key").alias("completed"),
    )
    year, quarter = fiscal_period(due_date, fiscal_start_month)
    # The percentile stores one count per distinct lateness value, so the date range bounds its memory use.
    p90 = expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY lateness)")
    return (
        with_assignee(
            drop_null_rows(completions, "due", "completed"), dim_person, "department"
        )
        .withColumn("lateness", datediff(completed_date, due_date))
        .groupBy(
            "department", year.alias("fiscal_year"), quarter.alias("fiscal_quarter")
        )
        .agg(
            count("*").alias("completed_count"),
            count_if(col("lateness") <= 0).alias("on_time_count"),
            avg("lateness").alias("mean_lateness"),
            p90.cast("int").alias("p90_lateness"),
            F.sum(working_days_after(due_date, completed_date)).alias(
                "late_working_days"
            ),
        )
    )


def on_time_streaks(
    fact_task_occurrence: DataFrame, dim_task_definition: DataFrame
) -> DataFrame:
    """Return each recurring task's number of on-time completion streaks and its longest streak.

    Uses gaps and islands: on-time occurrences preceded by the same number of misses form one streak.
    """
    order_by = ["occurrence_index", "occurrence_key"]
    on_time = col("on_time")
    flagged = fact_task_occurrence.select(
        "task_definition_key",
        *order_by,
        "occurrence_id",
        (is_completed() & ~col("is_overdue")).alias("on_time"),
    )
    first_on_time_id = F.min(when(on_time, struct(*order_by, "occurrence_id")))[
        "occurrence_id"
    ]
    streaks = (
        add_running_aggregates(
            flagged, ["task_definition_key"], order_by, misses=sum_preceding(~on_time)
        )
        .groupBy("task_definition_key", "misses")
        .agg(count_if(on_time).alias("length"), first_on_time_id.alias("start_id"))
        .groupBy("task_definition_key")
        .agg(
            count("start_id").alias("streak_count"),
            F.max("length").alias("longest_streak"),
            max_by("start_id", struct("length", -col("misses"))).alias(
                "longest_start_id"
            ),
        )
    )
    recurring = dim_task_definition.filter(
        col("cadence").isin("daily", "weekly", "monthly")
    )
    return streaks.join(recurring, "task_definition_key").select(
        "task_code", *streaks.columns[1:]
    )

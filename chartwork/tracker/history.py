"""Historical reports built from the audit log and person versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lag,
    lit,
    struct,
    when,
)

from chartwork.functions.dates import (
    month_end,
    month_index,
    month_label,
    seconds_between,
)
from chartwork.model.tracker import STATUSES
from chartwork.operators.balances import compute_balance_spans, forward_fill_periods
from chartwork.operators.groups import first_per_group, drop_null_rows
from chartwork.operators.joins import lookup_join, join_effective_version
from chartwork.operators.ordered import last_non_null_preceding, add_running_aggregates
from chartwork.tracker.statuses import is_known_status


def occurrence_assignee_history(
    fact_task_occurrence: DataFrame, dim_person: DataFrame
) -> DataFrame:
    """Return each occurrence's assignee attributes at assignment time and in their latest version."""
    newest_first = [desc("effective_date"), desc("person_key")]
    latest_versions = first_per_group(dim_person, ["person_id"], newest_first).select(
        "person_id",
        col("department").alias("department_now"),
        col("person_status").alias("status_now"),
    )
    versions = lookup_join(dim_person, latest_versions, "person_id").withColumnRenamed(
        "person_key", "assignee_person_key"
    )
    return lookup_join(
        fact_task_occurrence, versions, "assignee_person_key", nulls_by="occurrence_id"
    ).select(
        "occurrence_id",
        "person_id",
        concat_ws("", "first_name", lit(" "), "last_name").alias("assignee_name"),
        col("department").alias("department_then"),
        col("role_title").alias("role_then"),
        "department_now",
        "status_now",
    )


def time_in_status(
    fact_status_change: DataFrame,
    fact_task_occurrence: DataFrame,
    dim_task_definition: DataFrame,
) -> DataFrame:
    """Compute how long each task's occurrences spend in each status.

    Each log row opens an interval in its new status and closes the previous row's interval.
    """
    status_entry = struct("to_status_key", "changed_at")
    log = add_running_aggregates(
        fact_status_change.select(
            "occurrence_key", "changed_at", "change_key", "to_status_key"
        ),
        ["occurrence_key"],
        ["changed_at", "change_key"],
        previous=last_non_null_preceding(status_entry),
    ).withColumn(
        "lasted", seconds_between(col("previous.changed_at"), col("changed_at"))
    )
    interval_boundaries = log.selectExpr(
        "occurrence_key",
        "stack(2, to_status_key, 1, NULL, previous.to_status_key, -1, lasted)"
        " AS (status_key, opens, seconds)",
    )
    task_keys = fact_task_occurrence.select("occurrence_key", "task_definition_key")
    interval_stats = (
        drop_null_rows(interval_boundaries, "status_key")
        .groupBy("occurrence_key", "status_key")
        .agg(
            count("seconds").alias("closed"),
            F.sum("opens").alias("open"),
            F.sum("seconds").alias("total"),
            F.max("seconds").alias("longest"),
        )
        .join(task_keys, "occurrence_key")
        .groupBy("task_definition_key", "status_key")
        .agg(
            F.sum("closed").alias("closed_spells"),
            F.sum("open").alias("open_spells"),
            F.sum("total").cast("double").alias("total_seconds"),
            F.max("longest").cast("double").alias("longest_seconds"),
        )
    )
    enriched = interval_stats.join(dim_task_definition, "task_definition_key")
    return enriched.select("task_code", *interval_stats.columns[1:])


def status_at_month_ends(fact_status_change: DataFrame) -> DataFrame:
    """Count the occurrences in each status at the end of every month the log spans.

    Uses running totals of monthly deltas to avoid exploding occurrences into one row per month.
    """
    log = fact_status_change.filter(is_known_status("to_status_key")).withColumn(
        "month", month_index("changed_at")
    )
    newest_first = [desc("changed_at"), desc("change_key")]
    # Each window partition has at most one row per month.
    previous_status = lag("to_status_key").over(
        Window.partitionBy("occurrence_key").orderBy("month")
    )
    deltas = (
        first_per_group(log, ["occurrence_key", "month"], newest_first)
        .withColumn("before", previous_status)
        .selectExpr(
            "month", "stack(2, to_status_key, 1, before, -1) AS (status_key, step)"
        )
    )
    net_changes = (
        drop_null_rows(deltas, "status_key")
        .groupBy("status_key", "month")
        .agg(F.sum("step").alias("net"))
    )
    last_month = log.agg(F.max("month")).scalar()
    spans = compute_balance_spans(
        net_changes, ["status_key"], "month", last_month, standing=col("net")
    )
    status_counts = [
        F.sum(when(col("status_key") == s.key, col("standing")).otherwise(0)).alias(
            s.code
        )
        for s in STATUSES
    ]
    monthly_counts = (
        forward_fill_periods(spans, "month").groupBy("month").agg(*status_counts)
    )
    return monthly_counts.withColumn("month", month_label(col("month")))


def department_headcount(dim_person: DataFrame) -> DataFrame:
    """Compute each department's month-end active headcount, with joiner and leaver counts.

    Membership can only change in months when one of a person's versions starts or stops being
    effective at month end, so each person is evaluated in those months only.
    """
    last_month = dim_person.agg(month_index(F.max("effective_date"))).scalar()
    boundary_months = array(
        month_index("effective_date"), month_index(date_add("expiry_date", 1))
    )
    candidate_months = (
        dim_person.select("person_id", explode(boundary_months).alias("month"))
        .filter(col("month") <= last_month)
        .distinct()
    )
    # Wrap the department in a struct to distinguish a null department from no active membership.
    membership = when(col("person_status") == "active", struct("department")).alias(
        "now"
    )
    versions = dim_person.select(
        "person_id", "effective_date", "expiry_date", membership
    )
    previous_membership = lag("now").over(
        Window.partitionBy("person_id").orderBy("month")
    )
    membership_changes = (
        join_effective_version(
            candidate_months, versions, "person_id", month_end(col("month"))
        )
        .withColumn("before", previous_membership)
        .filter("now IS DISTINCT FROM before")
        .selectExpr(
            "month", "stack(2, now, true, before, false) AS (membership, joins)"
        )
    )
    flows = (
        drop_null_rows(membership_changes, "membership")
        .groupBy("membership.department", "month")
        .agg(
            count_if("joins").alias("joined"), count_if(~col("joins")).alias("departed")
        )
    )
    net_change = col("joined") - col("departed")
    spans = compute_balance_spans(
        flows, ["department"], "month", last_month, headcount=net_change
    )
    return (
        forward_fill_periods(spans, "month", flows=["joined", "departed"])
        .filter("headcount > 0 OR departed > 0")
        .withColumn("month_end", month_end(col("month")))
        .select("department", "month_end", "headcount", "joined", "departed")
    )

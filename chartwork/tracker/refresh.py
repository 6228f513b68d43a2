"""Refresh the derived columns of the occurrence fact table.

Each refresh returns the whole fact table and sets ``updated_on`` only on the rows it changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, when

from chartwork.functions.dates import date_key, date_from_key, timestamp_ntz_literal
from chartwork.model.tracker import FACT_TASK_OCCURRENCE
from chartwork.sources.output import JobOutput, fingerprint_input_files
from chartwork.tracker.status_log import log_ends
from chartwork.tracker.statuses import is_completed


def status_changes(fact_task_occurrence: DataFrame, ends: DataFrame) -> DataFrame:
    """Return new values for occurrences whose status or completion date is stale.

    ``ends`` holds the latest log entries from :func:`log_ends`. Reopened occurrences get a null completion date.
    """
    status_column = "last_known.to_status_key"
    new_values = {
        "status_key": col(status_column),
        "completed_date_key": when(
            is_completed(status_column), date_key("last_known.changed_at")
        ),
    }
    return (
        fact_task_occurrence.join(
            ends.filter("last_known IS NOT NULL"), "occurrence_key"
        )
        .filter(_has_changes(new_values))
        .withColumns({"old_status_key": col("status_key"), **new_values})
        .select("occurrence_key", "occurrence_id", "old_status_key", *new_values)
    )


def refresh_status(
    fact_task_occurrence: DataFrame, changes: DataFrame, load_time: datetime
) -> DataFrame:
    """Merge :func:`status_changes` into the fact table."""
    return merge_changes(
        fact_task_occurrence, changes, ("status_key", "completed_date_key"), load_time
    )


def merge_changes(
    fact_task_occurrence: DataFrame,
    changes: DataFrame,
    names: Sequence[str],
    load_time: datetime,
) -> DataFrame:
    """Update the named columns from ``changes``. No shuffle is needed if ``changes`` is small."""
    updates = changes.select("occurrence_key", struct(*names).alias("_new"))
    new_values = coalesce("_new", struct(*names))
    merged = fact_task_occurrence.join(updates, "occurrence_key", "left")
    return _apply_updates(
        merged, {name: new_values[name] for name in names}, load_time
    ).drop("_new")


def refresh_measures(
    fact_task_occurrence: DataFrame,
    as_of: date,
    load_time: datetime,
    signed: bool = False,
) -> DataFrame:
    """Recompute lateness, effort and the overdue flag from the assigned, due and completed dates.

    Unfinished work is overdue once ``as_of`` is past its due date. The table's constraints forbid negative
    measures, so an early finish counts as 0 days late unless ``signed`` is set.
    """
    dates = {
        role: date_from_key(f"{role}_date_key")
        for role in ("assigned", "due", "completed")
    }

    def days_to_completion(start_column: str) -> Column:
        elapsed = datediff("completed", start_column)
        return elapsed if signed else when(elapsed < 0, 0).otherwise(elapsed)

    measures = {
        "days_to_complete": days_to_completion("due"),
        "days_from_assignment": days_to_completion("assigned"),
        "is_overdue": coalesce(
            coalesce("completed", lit(as_of)) > col("due"), lit(False)
        ),
    }
    return _apply_updates(
        fact_task_occurrence.withColumns(dates), measures, load_time
    ).drop(*dates)


def write_status_refresh(
    fact_task_occurrence: DataFrame,
    fact_status_change: DataFrame,
    output: str,
    load_time: datetime,
) -> DataFrame:
    """Write the status changes and the refreshed fact table to ``output``; return the changes."""
    spark = fact_task_occurrence.sparkSession
    fingerprint = fingerprint_input_files(fact_task_occurrence, fact_status_change)
    job = JobOutput.claim(
        spark, output, "status-refresh", source=fingerprint, load_time=load_time
    )
    find_changes = partial(
        status_changes, fact_task_occurrence, log_ends(fact_status_change)
    )
    changes = job.write("changes", find_changes)
    apply_changes = partial(refresh_status, fact_task_occurrence, changes, load_time)
    job.write_table(FACT_TASK_OCCURRENCE, apply_changes)
    return changes


def write_measure_refresh(
    fact_task_occurrence: DataFrame, output: str, as_of: date, load_time: datetime
) -> DataFrame:
    """Write the fact table with recomputed measures to ``output``; return the changes."""
    spark = fact_task_occurrence.sparkSession
    fingerprint = fingerprint_input_files(fact_task_occurrence)
    job = JobOutput.claim(
        spark,
        output,
        "measure-refresh",
        source=fingerprint,
        as_of=as_of,
        load_time=load_time,
    )
    recompute = partial(refresh_measures, fact_task_occurrence, as_of, load_time)
    refreshed = job.write_table(FACT_TASK_OCCURRENCE, recompute)

    def select_updated_rows(facts: DataFrame) -> DataFrame:
        updated = facts.filter(col("updated_on") == timestamp_ntz_literal(load_time))
        return updated.select(
            "occurrence_key", "days_to_complete", "days_from_assignment", "is_overdue"
        )

    # An earlier stage of the same load may have set `updated_on` on rows that this stage did not change.
    return select_updated_rows(refreshed).subtract(
        select_updated_rows(fact_task_occurrence)
    )


def _has_changes(new_values: Mapping[str, Column]) -> Column:
    return struct(*new_values) != struct(
        *(value.alias(name) for name, value in new_values.items())
    )


def _apply_updates(
    df: DataFrame, new_values: Mapping[str, Column], load_time: datetime
) -> DataFrame:
    updated_on = when(
        _has_changes(new_values), timestamp_ntz_literal(load_time)
    ).otherwise(col("updated_on"))
    return df.withColumns({**new_values, "updated_on": updated_on})

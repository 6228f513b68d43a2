"""Expand recurring tasks into the occurrences missing from the fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_add,
    explode,
    length,
    lit,
    sequence,
    when,
)

from chartwork.functions.dates import date_key
from chartwork.model.tracker import (
    FACT_TASK_OCCURRENCE,
    NOT_STARTED,
    STAR_TABLES,
    TASK_FEED,
)
from chartwork.operators.defaults import apply_defaults
from chartwork.operators.keys import assign_keys, get_max_key, get_max_referenced_key
from chartwork.operators.screening import filter_accepted, filter_rejected
from chartwork.session import get_shuffle_partitions
from chartwork.sources.batches import AppendTable
from chartwork.sources.output import REJECTION_REASON_COLUMN
from chartwork.sources.tables import Tables, conform_to_schema
from chartwork.tracker.dimension_loads import get_latest_valid_records, with_person_key

# The maximum occurrence_index that fits in its 16-bit column.
MAX_OCCURRENCES = 32_767


def validate_schedules(task_feed: DataFrame) -> DataFrame:
    """Return each task's latest valid record, marked rejected if an occurrence index or ID would overflow."""
    max_id_length = next(
        f.max_length for f in FACT_TASK_OCCURRENCE.fields if f.name == "occurrence_id"
    )
    reason = when(
        col("max_occurrences") > MAX_OCCURRENCES, "too_many_occurrences"
    ).when(length(_occurrence_id(_occurrence_count())) > max_id_length, "id_too_long")
    return get_latest_valid_records(task_feed, TASK_FEED, "task_code").withColumn(
        REJECTION_REASON_COLUMN, reason
    )


def expand_occurrences(schedules: DataFrame) -> DataFrame:
    """Explode each schedule into one row per occurrence, with its index, ID and ``due_date``.

    Monthly dates are offset from the start date, so 31 January gives 28 February and then 31 March.
    """
    cadence = col("cadence")
    index = col("occurrence_index")
    due_date = (
        when(cadence == "monthly", add_months("start_date", index - 1))
        .when(cadence == "weekly", date_add("start_date", 7 * (index - 1)))
        .otherwise(date_add("start_date", index - 1))
    )
    # Repartition explicitly: schedules are small before the explode, so Spark would not parallelize them.
    repartitioned = schedules.repartition(
        get_shuffle_partitions(schedules.sparkSession), "task_code"
    )
    expanded = repartitioned.withColumn(
        "occurrence_index", explode(sequence(lit(1), _occurrence_count()))
    )
    return expanded.withColumns(
        {"occurrence_id": _occurrence_id(index), "due_date": due_date}
    )


def build_new_occurrences(
    schedules: DataFrame, star: Tables, load_time: datetime
) -> DataFrame:
    """Build complete fact rows for the missing occurrences of active schedules that have a start date.

    The tasks must exist in the task dimension. Keys are resolved once per schedule, before it is
    expanded. The assignee resolves to the person version effective on the ``logged_at`` date.
    """
    existing = star["fact_task_occurrence"]
    task_keys = star["dim_task_definition"].select("task_code", "task_definition_key")
    assigned = with_person_key(
        schedules.filter("is_active AND start_date IS NOT NULL"),
        star["dim_person"],
        "assignee_person_id",
        col("logged_at"),
        "assignee_person_key",
    )
    assigned_date_key = when(
        col("assignee_person_key").isNotNull(), date_key("logged_at")
    )
    missing = (
        expand_occurrences(assigned.join(task_keys, "task_code"))
        .select(
            "occurrence_id",
            "occurrence_index",
            "task_definition_key",
            "assignee_person_key",
            lit(NOT_STARTED.key).alias("status_key"),
            assigned_date_key.alias("assigned_date_key"),
            date_key("due_date").alias("due_date_key"),
        )
        .join(existing, "occurrence_id", "left_anti")
    )
    order_by = ["task_definition_key", "occurrence_index"]
    max_referenced_key = get_max_referenced_key(star, STAR_TABLES, FACT_TASK_OCCURRENCE)
    keyed = assign_keys(
        missing,
        "occurrence_key",
        order_by,
        max(max_referenced_key, get_max_key(existing, "occurrence_key")),
    )
    return conform_to_schema(
        apply_defaults(keyed, FACT_TASK_OCCURRENCE, load_time), FACT_TASK_OCCURRENCE
    )


def append_occurrences(
    star: Tables, task_feed: DataFrame, output: str, batch_id: int, load_time: datetime
) -> AppendTable:
    """Append the feed's new occurrences as one batch and return the updated fact table.

    Batches are stored under ``output`` and extend the existing fact table without copying it.
    """
    spark = task_feed.sparkSession
    existing = star["fact_task_occurrence"]
    facts = AppendTable(
        spark, f"{output}/appended/fact_task_occurrence", existing.schema, existing
    )
    if facts.needs(batch_id):
        schedules = validate_schedules(task_feed)
        quarantine = AppendTable(
            spark, f"{output}/quarantine/task_schedule", schedules.schema
        )
        quarantine.append(filter_rejected(schedules), batch_id)
        current_star = {**star, "fact_task_occurrence": facts.read()}
        facts.append(
            build_new_occurrences(filter_accepted(schedules), current_star, load_time),
            batch_id,
        )
    return facts


def _occurrence_count() -> Column:
    return when(col("cadence") == "once", 1).otherwise(col("max_occurrences"))


def _occurrence_id(index: Column) -> Column:
    return concat(
        "task_code", when(index < 10, "-OCC-0").otherwise("-OCC-"), index.cast("string")
    )

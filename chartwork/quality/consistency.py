"""Checks for cross-row business rules that can't be expressed as column constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lead,
    lit,
    when,
    zeroifnull,
)

from chartwork.functions.dates import yyyymmdd
from chartwork.functions.values import explode_true_conditions
from chartwork.model.tracker import CADENCES, OPEN_ENDED, STATUSES
from chartwork.operators.dimensions import version_window
from chartwork.operators.groups import (
    first_per_group,
    drop_null_rows,
    select_distinct_records,
)
from chartwork.operators.joins import lookup_join
from chartwork.operators.ordered import last_non_null_preceding, add_running_aggregates
from chartwork.sources.scratch import materialize


def check_terminal_status(fact_status_change: DataFrame) -> DataFrame:
    """Find logged transitions out of a terminal status."""
    terminal_keys = [status.key for status in STATUSES if status.is_terminal]
    return fact_status_change.filter(col("from_status_key").isin(terminal_keys)).select(
        "change_key", "occurrence_key", "to_status_key", "changed_at"
    )


def check_person_versions(dim_person: DataFrame) -> DataFrame:
    """Find SCD Type 2 violations: a person's versions must be contiguous and end in one open, current row."""
    next_effective_date = lead("effective_date").over(version_window("person_id"))
    is_open_ended = col("expiry_date") == lit(OPEN_ENDED)
    version_stats = (
        dim_person.withColumn(
            "days_to_next", datediff(next_effective_date, "expiry_date")
        )
        .groupBy("person_id")
        .agg(
            count("*").alias("version_count"),
            count_if("is_current").alias("current"),
            bool_or(col("is_current") != is_open_ended).alias("mismatched"),
            F.min("days_to_next").alias("closest"),
            F.max("days_to_next").alias("widest"),
        )
    )
    violation = explode_true_conditions(
        {
            "no_current": col("current") == 0,
            "several_current": col("current") > 1,
            "sentinel": col("mismatched"),
            "overlap": col("closest") < 1,
            "gap": col("widest") > 1,
        }
    )
    return version_stats.select(
        "person_id", violation.alias("violation"), "version_count"
    )


def check_status_log_chain(
    fact_status_change: DataFrame, fact_task_occurrence: DataFrame
) -> DataFrame:
    """Find log rows inconsistent with the previous row, their occurrence's task or their timestamp."""
    # Occurrence rows have a null timestamp, so they sort first and their task key is forward-filled
    # into their log rows. This avoids shuffling the log a second time for a join.
    occurrence_tasks = fact_task_occurrence.selectExpr(
        "occurrence_key", "task_definition_key AS own_task"
    )
    combined_df = add_running_aggregates(
        fact_status_change.unionByName(occurrence_tasks, allowMissingColumns=True),
        ["occurrence_key"],
        ["changed_at", "change_key"],
        previous=last_non_null_preceding(col("to_status_key")),
        task=last_non_null_preceding(col("own_task")),
    )
    violation = explode_true_conditions(
        {
            "broken_chain": ~col("from_status_key").eqNullSafe(col("previous")),
            "wrong_task": col("task_definition_key") != col("task"),
            "wrong_date": col("change_date_key") != yyyymmdd("changed_at"),
        }
    )
    log_df = drop_null_rows(combined_df, "change_key")
    return log_df.select("change_key", violation.alias("violation"), "occurrence_key")


def check_schedule_coverage(
    dim_task_definition: DataFrame, fact_task_occurrence: DataFrame
) -> DataFrame:
    """Find valid tasks whose stored occurrences don't exactly match their schedule.

    The expected indexes are never materialized because a task may schedule billions of occurrences.
    """
    expected_count = when(col("cadence") == "once", 1).otherwise(col("max_occurrences"))
    valid_tasks = dim_task_definition.filter(
        (col("max_occurrences") > 0) & col("cadence").isin(*CADENCES)
    ).select(
        "task_definition_key",
        "task_code",
        expected_count.cast("bigint").alias("expected_count"),
    )
    # At most 65,536 rows per task, because the index is a 16-bit integer.
    index_counts = fact_task_occurrence.groupBy(
        "task_definition_key", "occurrence_index"
    ).count()
    index = col("occurrence_index")
    in_range = index.between(1, col("expected_count"))
    # An index equals the running count of in-range indexes if and only if no earlier index is missing.
    running_count = count_if(in_range).over(
        Window.partitionBy("task_definition_key").orderBy(index)
    )
    missing_count = col("expected_count") - count_if(in_range)
    stored_count = zeroifnull(F.sum("count"))
    return (
        valid_tasks.join(index_counts, "task_definition_key", "left")
        .withColumn("unbroken", in_range & (index == running_count))
        .groupBy(valid_tasks.columns)
        .agg(
            stored_count.alias("stored_count"),
            missing_count.alias("missing_count"),
            when(missing_count > 0, count_if("unbroken") + 1)
            .cast("int")
            .alias("first_missing"),
            (stored_count - count_if(in_range)).alias("surplus_count"),
        )
        .filter("missing_count > 0 OR surplus_count > 0")
        .drop("task_definition_key")
    )


def check_observation_consistency(
    observation: DataFrame, encounter: DataFrame
) -> DataFrame:
    """Find observations that are inconsistent with their encounter or don't use their type's most common unit."""
    measurements = drop_null_rows(observation, "type", "unit")
    unit_counts = measurements.groupBy("type", "unit").agg(
        count_distinct("id").alias("uses")
    )
    most_common_units = first_per_group(
        unit_counts, ["type"], [desc("uses"), "unit"]
    ).select("type", col("unit").alias("usual_unit"))
    # Materialize the unit lookup so its size is known and it can be broadcast before any shuffle.
    unit_violations = (
        lookup_join(measurements, materialize(most_common_units), "type", "inner")
        .filter("unit <> usual_unit")
        .select("id", lit("unusual_unit"))
    )
    encounter_lookup = select_distinct_records(
        encounter, col("patient_id").alias("visitor_id"), "encounter_date"
    )
    violation = explode_true_conditions(
        {
            "other_patient": col("patient_id") != col("visitor_id"),
            "before_encounter": col("recorded_at") < col("encounter_date"),
        }
    )
    encounter_violations = lookup_join(
        observation,
        encounter_lookup.withColumnRenamed("id", "encounter_id"),
        "encounter_id",
        "inner",
    ).select("id", violation)
    return (
        unit_violations.union(encounter_violations)
        .toDF("observation_id", "violation")
        .distinct()
    )

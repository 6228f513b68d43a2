"""Load the person and task feeds into their dimensions.

If facts reference a dimension, pass the maximum referenced key as ``after``; new surrogate keys exceed it.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, struct, when

from chartwork.model.table import Table
from chartwork.model.tracker import (
    DIM_PERSON,
    DIM_TASK_DEFINITION,
    PERSON_FEED,
    TASK_FEED,
)
from chartwork.operators.defaults import fill_null_defaults
from chartwork.operators.dimensions import merge_scd_type1, merge_scd_type2
from chartwork.operators.groups import first_per_group
from chartwork.operators.joins import join_effective_version
from chartwork.operators.screening import (
    filter_accepted,
    filter_rejected,
    validate_values,
)
from chartwork.session import run_concurrently
from chartwork.sources.output import DataFrameBuilder, JobOutput

# A change in any of these columns creates a new person version or updates a task in place.
PERSON_TRACKED_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "department",
    "role_title",
    "person_status",
)
TASK_TRACKED_COLUMNS = (
    "task_title",
    "task_description",
    "cadence",
    "max_occurrences",
    "priority",
    "is_active",
)


def get_latest_valid_records(feed: DataFrame, table: Table, *keys: str) -> DataFrame:
    """Return the valid feed row with the highest ``change_id`` per key, filling nulls with defaults."""
    valid = filter_accepted(validate_values(feed, table))
    return fill_null_defaults(first_per_group(valid, keys, [desc("change_id")]), table)


def merge_people(
    dim_person: DataFrame, person_feed: DataFrame, load_time: datetime, after: int = 0
) -> DataFrame:
    """Merge the feed's changes, including backdated ones, into the person dimension (SCD Type 2)."""
    changes = get_latest_valid_records(
        person_feed, PERSON_FEED, "person_id", "effective_date"
    )
    return merge_scd_type2(
        dim_person,
        changes,
        "person_key",
        "person_id",
        PERSON_TRACKED_COLUMNS,
        load_time,
        after,
    )


def merge_tasks(
    dim_task_definition: DataFrame,
    task_feed: DataFrame,
    load_time: datetime,
    after: int = 0,
) -> DataFrame:
    """Upsert each task's latest valid change into the task dimension (SCD Type 1)."""
    changes = get_latest_valid_records(task_feed, TASK_FEED, "task_code")
    return merge_scd_type1(
        dim_task_definition,
        changes,
        "task_definition_key",
        "task_code",
        TASK_TRACKED_COLUMNS,
        load_time,
        after,
    )


def load_people(
    dim_person: DataFrame,
    person_feed: DataFrame,
    output: JobOutput,
    load_time: datetime,
    after: int = 0,
) -> DataFrame:
    """Quarantine the feed's invalid rows, and write and return the new person dimension."""
    merge = partial(merge_people, dim_person, person_feed, load_time, after)
    return _load_dimension(output, DIM_PERSON, merge, PERSON_FEED, person_feed)


def load_tasks(
    dim_task_definition: DataFrame,
    task_feed: DataFrame,
    output: JobOutput,
    load_time: datetime,
    after: int = 0,
) -> DataFrame:
    """Quarantine the feed's invalid rows, and write and return the new task dimension."""
    merge = partial(merge_tasks, dim_task_definition, task_feed, load_time, after)
    return _load_dimension(output, DIM_TASK_DEFINITION, merge, TASK_FEED, task_feed)


def classify_task_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the loaded task dimension with an ``action`` column: inserted, updated or unchanged."""
    existing = before.select(
        "task_definition_key", struct(*TASK_TRACKED_COLUMNS).alias("stored")
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") != struct(*TASK_TRACKED_COLUMNS), "updated")
        .otherwise("unchanged")
    )
    joined = after.join(existing, "task_definition_key", "left")
    return joined.select(
        "task_code", *after.drop("task_code").columns, action.alias("action")
    )


def with_person_key(
    df: DataFrame,
    dim_person: DataFrame,
    person_id_column: str,
    as_of: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the key of the person version effective on ``as_of``, or null if none."""
    versions = dim_person.select(
        col("person_id").alias(person_id_column),
        col("person_key").alias(output_column),
        "effective_date",
        "expiry_date",
    )
    return join_effective_version(df, versions, person_id_column, as_of)


def _load_dimension(
    output: JobOutput,
    table: Table,
    merge: DataFrameBuilder,
    feed: Table,
    feed_df: DataFrame,
) -> DataFrame:
    invalid = filter_rejected(validate_values(feed_df, feed))
    writes = [
        partial(output.write_table, table, merge),
        partial(output.write, f"quarantine/{feed.name}", invalid.distinct),
    ]
    return run_concurrently(output.spark, writes)[0]

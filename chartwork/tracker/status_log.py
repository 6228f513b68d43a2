"""Transform raw status events into rows of the append-only audit log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from chartwork.functions.dates import date_key, timestamp_ntz_literal
from chartwork.model.table import BIGINT
from chartwork.model.tracker import FACT_STATUS_CHANGE, STATUS_FEED
from chartwork.operators import screening
from chartwork.operators.defaults import apply_defaults
from chartwork.operators.joins import lookup_join
from chartwork.operators.keys import assign_keys, get_max_key
from chartwork.operators.ordered import last_non_null_preceding, add_running_aggregates
from chartwork.sources.batches import AppendTable
from chartwork.sources.output import (
    BATCH_COLUMN,
    REJECTION_REASON_COLUMN,
    apply_sort_order,
    quarantine_path,
)
from chartwork.sources.scratch import materialize
from chartwork.sources.tables import Tables, table_path
from chartwork.tracker.dimension_loads import with_person_key
from chartwork.tracker.statuses import is_known_status, status_key_of


def validate_events(status_feed: DataFrame) -> DataFrame:
    """Mark events as rejected if the occurrence ID or a timestamp is missing, or the status is unknown."""
    reason = coalesce(
        screening.missing_value(STATUS_FEED),
        screening.rule_violation_reason(STATUS_FEED),
    )
    return status_feed.withColumn(REJECTION_REASON_COLUMN, reason)


def log_ends(
    fact_status_change: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Return each occurrence's latest log entry (``last``) and latest with a known status (``last_known``).

    ``change_key`` breaks timestamp ties. Given a previous result as ``earlier``, only newer log rows are needed.
    """
    entry = struct("changed_at", "change_key", "to_status_key")
    entries = fact_status_change.select(
        "occurrence_key",
        entry.alias("last"),
        when(is_known_status("to_status_key"), entry).alias("last_known"),
    )
    if earlier is not None:
        entries = entries.unionByName(earlier)
    return entries.groupBy("occurrence_key").agg(
        *(F.max(name).alias(name) for name in ("last", "last_known"))
    )


def validate_events_against_star(
    status_feed: DataFrame, star: Tables, latest_entries: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and validate events, adding each occurrence's keys and last logged status.

    An event no newer than its occurrence's latest log entry is rejected as ``late``, because accepting it
    would change the from-status of an immutable row. Both fact tables are filtered to the feed's
    occurrences before any shuffle. Pass the result of :func:`log_ends` as ``latest_entries`` if available.
    """
    occurrence_ids = materialize(status_feed.select("occurrence_id").distinct())
    keys = star["fact_task_occurrence"].select(
        "occurrence_id", "occurrence_key", "task_definition_key"
    )
    keys = materialize(keys.join(occurrence_ids, "occurrence_id", "left_semi"))
    if latest_entries is None:
        latest_entries = log_ends(
            lookup_join(star["fact_status_change"], keys, "occurrence_key", "left_semi")
        )
    else:
        latest_entries = latest_entries.join(keys, "occurrence_key", "left_semi")
    last_status = latest_entries.selectExpr(
        "occurrence_key",
        "last.to_status_key AS last_status_key",
        "last.changed_at AS last_changed_at",
    )
    occurrences = keys.join(last_status, "occurrence_key", "left")
    events = lookup_join(
        validate_events(status_feed.distinct()), occurrences, "occurrence_id"
    )
    events = screening.reject_where(
        events, col("occurrence_key").isNull(), "unknown_occurrence"
    )
    return screening.reject_where(
        events, col("changed_at") <= col("last_changed_at"), "late"
    )


def build_new_transitions(
    events: DataFrame, star: Tables, load_time: datetime
) -> DataFrame:
    """Build log rows, including ``event_id``, for the accepted events that change a status.

    New keys start after the log's maximum key and increase chronologically within each occurrence.
    """
    with_previous_status = add_running_aggregates(
        events.withColumn("to_status_key", status_key_of("status_code")),
        ["occurrence_key"],
        ["changed_at", "event_id"],
        previous=last_non_null_preceding(col("to_status_key")),
    )
    changes = with_previous_status.withColumn(
        "from_status_key", coalesce("previous", "last_status_key")
    ).filter("from_status_key IS DISTINCT FROM to_status_key")
    keyed = assign_keys(
        changes.drop("occurrence_id", "status_code", "logged_at", "last_changed_at"),
        "change_key",
        ["changed_at", "event_id"],
        get_max_key(star["fact_status_change"], "change_key"),
    )
    resolved = with_person_key(
        keyed.withColumn("change_date_key", date_key("changed_at")),
        star["dim_person"],
        "changed_by_person_id",
        col("changed_at"),
        "changed_by_person_key",
    )
    with_defaults = apply_defaults(resolved, FACT_STATUS_CHANGE, load_time)
    return with_defaults.select(*FACT_STATUS_CHANGE.columns, "event_id")


def append_transitions(
    star: Tables,
    status_feed: DataFrame,
    output: str,
    batch_id: int,
    load_time: datetime,
    latest_entries: DataFrame | None = None,
) -> AppendTable:
    """Append the feed's transitions as one batch and return the updated log.

    Batches are stored under ``output`` and extend the existing log without copying it. ``latest_entries``
    optionally provides the precomputed :func:`log_ends` of the entire log so far.
    """
    spark = status_feed.sparkSession
    log = AppendTable(
        spark,
        table_path(output, FACT_STATUS_CHANGE),
        FACT_STATUS_CHANGE.schema.add("event_id", BIGINT),
        base=star["fact_status_change"],
    )
    if log.needs(batch_id):
        current_star = {**star, "fact_status_change": log.read()}
        events = materialize(
            validate_events_against_star(status_feed, current_star, latest_entries)
        )
        rejected = screening.filter_rejected(events).select(
            *STATUS_FEED.columns, REJECTION_REASON_COLUMN
        )
        quarantine = AppendTable(
            spark, quarantine_path(output, STATUS_FEED), rejected.schema
        )
        quarantine.append(rejected, batch_id)
        transitions = build_new_transitions(
            screening.filter_accepted(events), current_star, load_time
        )
        log.append(apply_sort_order(transitions, FACT_STATUS_CHANGE), batch_id)
    return log


def reserve_event_keys(
    status_feed: DataFrame,
    fact_status_change: DataFrame,
    cutoffs: Sequence[datetime],
    output: str,
) -> DataFrame:
    """Assign each event a key above the log's maximum, in loads split by the ``cutoffs`` on ``logged_at``.

    Each load's keys are persisted before the next load continues the sequence, and are never reused.
    Returns each ``event_id`` with its 1-based ``load_number`` and ``new_key``.
    """
    schema = StructType().add("event_id", BIGINT).add("new_key", BIGINT)
    key_table = AppendTable(status_feed.sparkSession, f"{output}/event_keys", schema)
    cutoff_flags = [
        (col("logged_at") >= timestamp_ntz_literal(cutoff)).cast("int")
        for cutoff in cutoffs
    ]
    load_number = sum(cutoff_flags, lit(1))
    batch_ids = range(1, len(cutoffs) + 2)
    logged_keys = fact_status_change.select(col("change_key").alias("new_key"))
    for batch_id in filter(key_table.needs, batch_ids):
        reserved_keys = key_table.read()
        events = (
            status_feed.filter(load_number == batch_id).select("event_id").distinct()
        )
        max_key = get_max_key(
            logged_keys.union(reserved_keys.select("new_key")), "new_key"
        )
        new_events = events.join(reserved_keys, "event_id", "left_anti")
        key_table.append(
            assign_keys(new_events, "new_key", ["event_id"], max_key), batch_id
        )
    load_column = col(BATCH_COLUMN).cast("int").alias("load_number")
    return key_table.read_batches(batch_ids).select("event_id", load_column, "new_key")

"""Structured Streaming jobs for the tracker's status log and feeds.

A late event can alter all subsequent history of an occurrence or person. The occurrence and person
jobs therefore store valid rows in a journal and recompute the entities affected by each micro-batch
with ordinary distributed queries, so no history has to fit in a single task's state.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, struct, when
from pyspark.sql.types import StructType

from chartwork.model.table import Table
from chartwork.model.tracker import COMPLETED, PERSON_FEED, STATUS_FEED
from chartwork.operators.dimensions import build_version_timeline
from chartwork.operators.groups import first_per_group
from chartwork.operators.ordered import (
    last_non_null_preceding,
    add_running_aggregates,
    sum_preceding,
)
from chartwork.session import run_concurrently
from chartwork.sources.batches import AppendTable, UpsertTable
from chartwork.sources.journal import Journal
from chartwork.sources.output import (
    REJECTION_REASON_COLUMN,
    batch_path,
    quarantine_path,
    write_with_quarantine,
)
from chartwork.sources.scratch import materialize
from chartwork.sources.tables import Tables, no_rows
from chartwork.streaming.runner import RunningJob, claim_output, start_job
from chartwork.tracker.status_log import validate_events
from chartwork.tracker.views import audit_entries

_OCCURRENCE_STATE_SCHEMA = (
    "occurrence_id string, status_code string, status_since timestamp_ntz, "
    "transition_count bigint, refused_count bigint"
)
_PERSON_VERSIONS_SCHEMA = (
    "person_id string, effective_date date, department string, role_title string, "
    "expiry_date date, is_current boolean"
)
# Parent tables that grow with the log, mapped to (primary key, foreign key in the log).
_LARGE_PARENT_JOIN_KEYS = {
    "fact_task_occurrence": ("occurrence_key", "occurrence_key"),
    "dim_task_definition": ("task_definition_key", "task_definition_key"),
    "dim_person": ("person_key", "changed_by_person_key"),
}


def extend_audit_trail(
    fact_status_change: DataFrame,
    star: Tables,
    output: str,
    interval: str | None = None,
) -> RunningJob:
    """Append an audit entry for each new log row. The other tables in ``star`` are static.

    Large tables are filtered to the keys each batch references, so a small batch doesn't shuffle them.
    """
    claim_output(output, "audit-trail", fact_status_change)
    spark = fact_status_change.sparkSession
    schema = audit_entries({**star, "fact_status_change": fact_status_change}).schema
    audit_table = AppendTable(spark, f"{output}/status_audit_trail", schema)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        # Micro-batches use the stream's own session, but the view's SQL needs all tables in one session.
        batch = no_rows(spark, batch.schema).union(batch)
        lookups = [
            partial(_filter_referenced_parents, batch, star[name], *join_keys)
            for name, join_keys in _LARGE_PARENT_JOIN_KEYS.items()
        ]
        parents = dict(zip(_LARGE_PARENT_JOIN_KEYS, run_concurrently(spark, lookups)))
        audit_table.append(
            audit_entries({**star, **parents, "fact_status_change": batch}), batch_id
        )

    return start_job(fact_status_change, append_batch, audit_table, output, interval)


def track_occurrence_states(
    status_feed: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Upsert each occurrence's current status. Completion is terminal: later events are only counted."""
    schema = StructType.fromDDL(_OCCURRENCE_STATE_SCHEMA)
    path = f"{output}/occurrence_state"
    table = UpsertTable(status_feed.sparkSession, path, schema, ["occurrence_id"])
    validated = validate_events(status_feed)
    return _start_journaled_job(
        validated, STATUS_FEED, _derive_occurrence_states, table, output, interval
    )


def track_person_versions(
    person_feed: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain each person's SCD Type 2 department and role history, including backdated changes."""
    schema = StructType.fromDDL(_PERSON_VERSIONS_SCHEMA)
    table = UpsertTable(
        person_feed.sparkSession, f"{output}/person_versions", schema, ["person_id"]
    )
    has_null_key = col("person_id").isNull() | col("effective_date").isNull()
    validated = person_feed.withColumn(
        REJECTION_REASON_COLUMN, when(has_null_key, "missing_value")
    )
    return _start_journaled_job(
        validated, PERSON_FEED, _derive_person_versions, table, output, interval
    )


def _filter_referenced_parents(
    batch: DataFrame, parent: DataFrame, key: str, reference: str
) -> DataFrame:
    """Return the parent rows referenced by a batch, skipping row groups outside its key range."""
    keys = materialize(batch.select(col(reference).alias(key)).distinct())
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    return parent.filter(col(key).between(min_key, max_key)).join(
        keys, key, "left_semi"
    )


def _start_journaled_job(
    validated: DataFrame,
    feed: Table,
    transform: Callable[[DataFrame], DataFrame],
    table: UpsertTable,
    output: str,
    interval: str | None,
) -> RunningJob:
    """Journal or quarantine each input row, then recompute affected keys with ``transform`` and upsert them.

    The stream is stateless, so ``transform`` must tolerate duplicate deliveries.
    """
    claim_output(output, f"follow-{feed.name}", validated)
    spark, (key,) = validated.sparkSession, table.key
    journal = Journal(spark, f"{output}/journal", feed.schema, key)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rejected_path = batch_path(quarantine_path(output, feed), batch_id)
        write_with_quarantine(
            spark,
            batch_path(journal.batches.path, batch_id),
            rejected_path,
            lambda: batch,
        )
        journal.compact(batch_id)
        new_rows = journal.batches.read_batch(batch_id)
        prior_rows = journal.rows_of(new_rows, before=batch_id)
        table.upsert(transform(new_rows.unionByName(prior_rows)), batch_id)

    return start_job(validated, process_batch, table, output, interval)


def _derive_occurrence_states(events: DataFrame) -> DataFrame:
    order_by = ["changed_at", "event_id"]
    status = col("status_code")
    events_with_history = add_running_aggregates(
        events.select("occurrence_id", *order_by, "status_code").distinct(),
        ["occurrence_id"],
        order_by,
        previous=last_non_null_preceding(status),
        completions=sum_preceding(status == COMPLETED.code),
    )
    is_after_completion = col("completions") > 0
    is_transition = ~is_after_completion & ~status.eqNullSafe(col("previous"))
    last_transition = F.max(when(is_transition, struct(*order_by, "status_code")))
    return events_with_history.groupBy("occurrence_id").agg(
        last_transition["status_code"].alias("status_code"),
        last_transition["changed_at"].alias("status_since"),
        count_if(is_transition).alias("transition_count"),
        count_if(is_after_completion).alias("refused_count"),
    )


def _derive_person_versions(changes: DataFrame) -> DataFrame:
    latest_changes = first_per_group(
        changes, ["person_id", "effective_date"], [desc("change_id")]
    )
    return build_version_timeline(
        latest_changes, "person_id", ["department", "role_title"]
    )

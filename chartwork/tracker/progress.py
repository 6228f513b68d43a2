"""A persisted table of status counts per task, updated incrementally in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, desc, struct
from pyspark.sql.types import StructType

from chartwork.functions.dates import in_month, month_index
from chartwork.model.tracker import STATUS_CODES, STATUSES
from chartwork.operators.groups import first_per_group, drop_null_rows
from chartwork.sources.batches import AppendTable, UpsertTable, list_batch_ids
from chartwork.sources.output import JobOutput, fingerprint_input_files
from chartwork.sources.scratch import materialize
from chartwork.tracker.statuses import status_key_of

_COUNTS_SCHEMA = (
    "task_definition_key bigint, task_code string, total_occurrences bigint, "
    "not_started bigint, in_progress bigint, completed bigint"
)
_TRANSITIONS_SCHEMA = (
    "occurrence_key bigint, task_definition_key bigint, changed_at timestamp_ntz, "
    "event_id bigint, from_status_key int, to_status_key int"
)
_INITIAL_BATCH_ID = 0


class TaskProgress:
    """Status counts per task, stored under ``output`` and initialized from the occurrence fact table.

    Each batch of events first records its status transitions, then updates the counts of only the
    affected tasks. Batches are numbered in arrival order. An event is applied only if it is newer than
    its occurrence's latest known state, so out-of-order and duplicate events are safe.
    """

    def __init__(self, fact_task_occurrence: DataFrame, output: str) -> None:
        spark = fact_task_occurrence.sparkSession
        JobOutput.claim(
            spark,
            output,
            "task-progress",
            source=fingerprint_input_files(fact_task_occurrence),
        )
        self._occurrences = fact_task_occurrence
        self._moves = AppendTable(
            spark, f"{output}/occurrence_moves", StructType.fromDDL(_TRANSITIONS_SCHEMA)
        )
        self._counts = UpsertTable(
            spark,
            f"{output}/task_progress",
            StructType.fromDDL(_COUNTS_SCHEMA),
            ["task_definition_key"],
        )

    def start(self, dim_task_definition: DataFrame) -> None:
        """Write the initial counts for every task, unless they have already been written."""
        stored_counts = self._occurrences.groupBy("task_definition_key").agg(
            count("*").alias("total_occurrences"),
            *(count_if(col("status_key") == s.key).alias(s.code) for s in STATUSES),
        )
        counts = dim_task_definition.join(
            stored_counts, "task_definition_key", "left"
        ).fillna(0)
        self._counts.upsert(counts, _INITIAL_BATCH_ID)

    def merge(self, events: DataFrame) -> None:
        """Merge a batch of status events, first completing any batch left by an interrupted run."""
        if self._counts.needs(_INITIAL_BATCH_ID):
            raise ValueError("The starting counts must be written first")
        last_batch_id = max(
            list_batch_ids(events.sparkSession, self._moves.path),
            default=_INITIAL_BATCH_ID,
        )
        self._shift_counts(last_batch_id)
        transitions = materialize(self._moves_of(events))
        if not transitions.isEmpty():
            self._moves.append(transitions, last_batch_id + 1)
            self._shift_counts(last_batch_id + 1)

    def merge_by_month(self, status_feed: DataFrame) -> None:
        """Merge a full or partial feed, one batch per month of ``logged_at``."""
        for (month,) in sorted(
            status_feed.select(month_index("logged_at")).distinct().collect()
        ):
            self.merge(status_feed.filter(in_month("logged_at", month)))

    def read(self) -> DataFrame:
        """Return the current counts for every task."""
        return self._counts.read().drop("task_definition_key")

    def _moves_of(self, events: DataFrame) -> DataFrame:
        """Return each occurrence's latest event in the batch, if it is newer than the known state.

        The events are materialized first so that Spark can use them to prune the fact table and prior transitions.
        """
        newest_first = [desc("changed_at"), desc("event_id")]
        event_order = struct("changed_at", "event_id")
        to_status = status_key_of("status_code").alias("to_status_key")
        keyed = events.select("occurrence_id", "changed_at", "event_id", to_status)
        latest = materialize(
            first_per_group(
                drop_null_rows(keyed, *keyed.columns), ["occurrence_id"], newest_first
            )
        )
        candidates = materialize(
            latest.join(self._occurrences, "occurrence_id")
            .filter("changed_at > updated_on")
            .select(
                *latest.columns, "occurrence_key", "task_definition_key", "status_key"
            )
        )
        prior_transitions = self._moves.read().join(
            candidates, "occurrence_key", "left_semi"
        )
        last_transitions = first_per_group(
            prior_transitions, ["occurrence_key"], newest_first
        ).select(
            "occurrence_key",
            event_order.alias("reached"),
            col("to_status_key").alias("moved_to"),
        )
        return (
            candidates.join(last_transitions, "occurrence_key", "left")
            .filter(col("reached").isNull() | (event_order > col("reached")))
            .withColumn("from_status_key", coalesce("moved_to", "status_key"))
        )

    def _shift_counts(self, batch_id: int) -> None:
        """Apply a stored batch of transitions to the counts, unless it has already been applied."""
        if not self._counts.needs(batch_id):
            return
        to_status = col("to_status_key")
        from_status = col("from_status_key")
        net = [
            (count_if(to_status == s.key) - count_if(from_status == s.key)).alias(
                s.code
            )
            for s in STATUSES
        ]
        transitions = self._moves.read_batch(batch_id)
        deltas = transitions.groupBy("task_definition_key").agg(
            struct(*net).alias("shift")
        )
        affected_tasks = self._counts.read().join(deltas, "task_definition_key")
        updated_counts = {code: col(code) + col("shift")[code] for code in STATUS_CODES}
        self._counts.upsert(affected_tasks.withColumns(updated_counts), batch_id)

"""Parquet tables written incrementally as numbered batches.

Each batch is a write-once directory, ``batch=<id>``. Writes are idempotent per batch ID, which gives
loads and streams exactly-once semantics, and adding a batch never rewrites existing rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import LongType, StructField, StructType

from chartwork.sources import files
from chartwork.sources.output import (
    BATCH_COLUMN,
    JobOutput,
    batch_path,
    write_atomically,
)
from chartwork.sources.tables import no_rows


def list_batch_ids(
    spark: SparkSession, folder: str, before: int | None = None
) -> list[int]:
    """Return the sorted IDs of a directory's committed batches, optionally only those below ``before``."""
    names = files.list_directory(spark, folder)
    if not all(name.startswith(f"{BATCH_COLUMN}=") for name in names):
        raise ValueError(
            f"{folder} holds other data than batches; continue it as a base instead"
        )
    batch_ids = sorted(int(name.partition("=")[2]) for name in names)
    return [batch_id for batch_id in batch_ids if before is None or batch_id < before]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table.

    ``base`` supplies initial rows that are stored elsewhere, so that a large existing table can be
    extended without being copied.
    """

    spark: SparkSession
    path: str
    schema: StructType
    base: DataFrame | None = None

    def needs(self, batch_id: int) -> bool:
        """Return whether the batch has yet to be written. Batch IDs must arrive in ascending order."""
        committed_ids = list_batch_ids(self.spark, self.path)
        if batch_id in committed_ids:
            return False
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"{self.path} has moved on to batch {committed_ids[-1]}, past {batch_id}"
            )
        return True

    def claim(self, batch_id: int, job: str, source: str) -> None:
        """Reserve a batch ID for a job and its source, so that other data isn't mistaken for a replay."""
        marker_path = batch_path(f"{self.path}.{job}", batch_id)
        if not self.needs(batch_id) and not files.exists(self.spark, marker_path):
            raise FileExistsError(
                f"{batch_path(self.path, batch_id)} holds the output of another run"
            )
        JobOutput.claim(self.spark, marker_path, job, source=source)

    def batches_of(self, job: str) -> list[int]:
        """Return the sorted IDs of the committed batches claimed by a job."""
        return sorted(
            {*list_batch_ids(self.spark, f"{self.path}.{job}")}
            & {*list_batch_ids(self.spark, self.path)}
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if self.needs(batch_id):
            write_atomically(
                df.select(self.schema.names), batch_path(self.path, batch_id)
            )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch ID as the last column."""
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        if not batch_ids:
            return no_rows(self.spark, schema)
        paths = [batch_path(self.path, batch_id) for batch_id in batch_ids]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self.read_batches([batch_id]).drop(BATCH_COLUMN)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the full table, or its state prior to batch ``before``."""
        appended_df = self.read_batches(
            list_batch_ids(self.spark, self.path, before)
        ).drop(BATCH_COLUMN)
        if self.base is None:
            return appended_df
        return self.base.unionByName(appended_df, allowMissingColumns=True)


class UpsertTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A batch stores only the changed rows. Every ``snapshot_every`` batches a merged snapshot is also
    written, provided the changes amount to at least a quarter of the previous snapshot's row count.
    This keeps reads cheap without rewriting a large table for a few changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int = 32,
    ) -> None:
        self._spark = spark
        self.key = list(key)
        self._snapshot_every = snapshot_every
        self._changes = AppendTable(spark, f"{path}/changes", schema)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)

    def needs(self, batch_id: int) -> bool:
        """Return whether the batch has yet to be written."""
        return self._changes.needs(batch_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch unless it is already committed, and take a snapshot if due."""
        self._changes.append(df, batch_id)
        snapshot_id, unmerged_ids = self._live_batches(before=None)
        if not unmerged_ids or len(unmerged_ids) % self._snapshot_every:
            return
        snapshot_row_count = (
            0
            if snapshot_id is None
            else self._snapshots.read_batch(snapshot_id).count()
        )
        if 4 * self._changes.read_batches(unmerged_ids).count() >= snapshot_row_count:
            self._snapshots.append(self.read(), unmerged_ids[-1])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to batch ``before``."""
        snapshot_id, unmerged_ids = self._live_batches(before)
        changes_df = self._changes.read_batches(unmerged_ids)
        if len(unmerged_ids) > 1:
            recency_rank = rank().over(
                Window.partitionBy(self.key).orderBy(desc(BATCH_COLUMN))
            )
            changes_df = changes_df.withColumn("_age", recency_rank).filter("_age = 1")
        changes_df = changes_df.drop(BATCH_COLUMN, "_age")
        if snapshot_id is None:
            return changes_df
        snapshot_df = self._snapshots.read_batch(snapshot_id)
        join_condition = [
            snapshot_df[name].eqNullSafe(changes_df[name]) for name in self.key
        ]
        return snapshot_df.join(changes_df, join_condition, "left_anti").unionByName(
            changes_df
        )

    def _live_batches(self, before: int | None) -> tuple[int | None, list[int]]:
        snapshot_id = max(
            list_batch_ids(self._spark, self._snapshots.path, before), default=None
        )
        change_ids = list_batch_ids(self._spark, self._changes.path, before)
        return snapshot_id, [
            batch_id
            for batch_id in change_ids
            if snapshot_id is None or batch_id > snapshot_id
        ]

"""The occurrence fact table partitioned by due month, for short date-range queries over a long history."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nvl2, raise_error, when

from chartwork.model.tracker import FACT_TASK_OCCURRENCE
from chartwork.sources import files
from chartwork.sources.batches import list_batch_ids
from chartwork.sources.output import batch_path, staged
from chartwork.sources.tables import no_rows

_DUE_MONTH_EXPR = "CAST(due_date_key div 100 AS INT)"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Manifest of the months a batch overwrites. A batch without it overwrites the whole table.
_REPLACED_MONTHS_FILE = "_months.json"


@dataclass(frozen=True)
class OccurrencesByDueMonth:
    """A table stored as ``batch=<n>/due_month=<YYYYMM>``, reading each month from its latest batch."""

    spark: SparkSession
    path: str

    def write(
        self, occurrences: DataFrame, months: Sequence[int | None] | None = None
    ) -> None:
        """Atomically overwrite the whole table, or only the partitions listed in ``months``.

        Months are YYYYMM, or None for rows with no due date. A listed month with no rows is emptied. To
        move an occurrence, list both its old and new month. A row outside ``months`` fails the write.
        """
        batch_id = max(list_batch_ids(self.spark, self.path), default=-1) + 1
        month = expr(_DUE_MONTH_EXPR)
        if months is not None:
            is_target_month = nvl2(
                month,
                month.isin([m for m in months if m is not None]),
                lit(None in months),
            )
            month = when(is_target_month, month).otherwise(
                raise_error("A row is due outside the named months")
            )
        # Rebalance to write few files per month while still splitting skewed months across tasks.
        rebalanced = occurrences.withColumn("due_month", month).hint(
            "rebalance", "due_month"
        )
        with staged(self.spark, batch_path(self.path, batch_id)) as staging_dir:
            rebalanced.write.parquet(staging_dir, partitionBy="due_month")
            if months is not None:
                files.write_text(
                    self.spark,
                    f"{staging_dir}/{_REPLACED_MONTHS_FILE}",
                    json.dumps(list(months)),
                )

    def read(self) -> DataFrame:
        """Read all occurrences with their ``due_month``, including those with no due date."""
        return self._read(list(self._folders().values()))

    def read_due(self, start_key: int, end_key: int) -> DataFrame:
        """Read the occurrences due between two date keys, inclusive, pruning partitions out of range."""
        months = range(int(start_key / 100), int(end_key / 100) + 1)
        partition_paths = [
            path for month, path in self._folders().items() if month in months
        ]
        return self._read(partition_paths).filter(
            col("due_date_key").between(start_key, end_key)
        )

    def _folders(self) -> dict[int | None, str]:
        paths_by_month, replaced_months = {}, set()
        for batch_id in reversed(list_batch_ids(self.spark, self.path)):
            batch_dir = batch_path(self.path, batch_id)
            for name in files.list_directory(self.spark, batch_dir):
                partition_value = name.removeprefix("due_month=")
                if (
                    month := (
                        None
                        if partition_value == _NULL_PARTITION
                        else int(partition_value)
                    )
                ) not in replaced_months:
                    paths_by_month[month] = f"{batch_dir}/{name}"
            if not files.exists(self.spark, f"{batch_dir}/{_REPLACED_MONTHS_FILE}"):
                break
            replaced_months.update(
                json.loads(
                    files.read_text(self.spark, f"{batch_dir}/{_REPLACED_MONTHS_FILE}")
                )
            )
        return paths_by_month

    def _read(self, partition_paths: list[str]) -> DataFrame:
        schema = FACT_TASK_OCCURRENCE.schema
        reader = self.spark.read.schema(schema)
        df = (
            reader.parquet(*partition_paths)
            if partition_paths
            else no_rows(self.spark, schema)
        )
        return df.withColumn("due_month", expr(_DUE_MONTH_EXPR))

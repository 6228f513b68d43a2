"""Atomic, write-once outputs that make jobs restartable.

Data is written to a hidden staging directory and committed by renaming it into place. Any output
that exists is therefore complete, and a restarted job skips it. This requires a file system with
atomic directory renames and a single writer per output. Intermediate data materialized to build an
output is deleted once that output is written.
"""

from __future__ import annotations

import hashlib
import json
import logging
import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructField, StructType

from chartwork.model.table import TEXT, Table
from chartwork.sources import files
from chartwork.sources.scratch import new_scratch_path, working_tables
from chartwork.sources.tables import (
    conform_to_schema,
    no_rows,
    read_table,
    shared_manifest_path,
    read_shared_locations,
    table_path,
)

# Holds the reason a row was rejected; null for accepted rows.
REJECTION_REASON_COLUMN = "refusal"
# Tables are written as ``batch=<id>`` partitions so that they can be appended to in place.
BATCH_COLUMN = "batch"

DataFrameBuilder = Callable[[], DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutput:
    """The output directory of a single job run."""

    spark: SparkSession
    folder: str

    @classmethod
    def claim(
        cls, spark: SparkSession, folder: str, job: str, **settings: object
    ) -> JobOutput:
        """Reserve a directory for a job and its settings.

        A restarted run may reuse its existing output. A directory containing another run's output or
        unrelated data, such as the input, raises an error so that it isn't mistaken for completed work.
        """
        marker_path = f"{folder}/_job.json"
        job_metadata = json.dumps({"job": job, **settings}, default=str, sort_keys=True)
        if files.exists(spark, marker_path):
            if (
                existing_metadata := files.read_text(spark, marker_path)
            ) != job_metadata:
                raise FileExistsError(
                    f"{folder} holds the output of another run: {existing_metadata}"
                )
            _log.info("Resuming %s in %s", job, folder)
        elif files.list_directory(spark, folder):
            raise FileExistsError(f"{folder} is not empty")
        else:
            with staged(spark, marker_path) as staging_path:
                files.write_text(spark, staging_path, job_metadata)
        return cls(spark, folder)

    def write(self, name: str, build: DataFrameBuilder) -> DataFrame:
        """Write the result of ``build`` unless a previous attempt committed it, then read it back."""
        path = f"{self.folder}/{name}"
        if files.exists(self.spark, path):
            return self.spark.read.parquet(path)
        with working_tables(self.spark):
            df = build()
            write_atomically(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_table(self, table: Table, build: DataFrameBuilder) -> DataFrame:
        """Like :meth:`write`, but for a declared table, so the output can serve as a data directory.

        Each file is sorted by the table's sort columns, which preserves an existing order without a shuffle.
        """
        path = batch_path(table_path(self.folder, table), 0)
        if not files.exists(self.spark, path):
            with working_tables(self.spark):
                df = conform_to_schema(build(), table)
                write_atomically(
                    (
                        df.sortWithinPartitions(*table.sorted_by)
                        if table.sorted_by
                        else df
                    ),
                    path,
                )
        return read_table(self.spark, self.folder, table)

    def share_table(self, table: Table, source: str) -> None:
        """Initialize a table as a shallow clone of its current state in the ``source`` directory.

        The source files must be retained as long as this directory is. Later source batches are not included.
        """
        manifest_path, data_path = shared_manifest_path(self.folder, table), table_path(
            source, table
        )
        if files.exists(self.spark, manifest_path):
            return
        locations = read_shared_locations(self.spark, source, table)
        names = files.list_directory(self.spark, data_path)
        batch_paths = [
            f"{data_path}/{name}"
            for name in names
            if name.startswith(f"{BATCH_COLUMN}=")
        ]
        if not batch_paths and any("=" in name for name in names):
            # Copy Hive-partitioned data: a manifest would lose the partition values in the directory names.
            copy_name = f"copies/{table.name}"
            self.write(copy_name, lambda: read_table(self.spark, source, table))
            data_path = f"{self.folder}/{copy_name}"
        if files.exists(self.spark, data_path):
            locations += [
                files.qualify_path(self.spark, path)
                for path in batch_paths or [data_path]
            ]
        with staged(self.spark, manifest_path) as path:
            files.write_text(self.spark, path, json.dumps(locations, indent=1))


def create_job_output(spark: SparkSession, job: str) -> JobOutput:
    """Create a job output in a new subdirectory of the shared scratch directory."""
    return JobOutput.claim(spark, new_scratch_path(spark, job), job)


def batch_path(folder: str, batch_id: int) -> str:
    """Return the path of a batch's partition directory."""
    return f"{folder}/{BATCH_COLUMN}={batch_id}"


def apply_sort_order(df: DataFrame, table: Table) -> DataFrame:
    """Sort globally by the table's sort columns, if it declares any."""
    return df.orderBy(*table.sorted_by) if table.sorted_by else df


def fingerprint_input_files(*dfs: DataFrame) -> str:
    """Return a hash of the DataFrames' input file paths, used to identify a job's source."""
    paths = sorted({path for df in dfs for path in df.inputFiles()})
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and, on success, rename it to ``path``, which must not exist."""
    staging_path = _new_staging_path(path)
    yield staging_path
    files.rename(spark, staging_path, path)
    _log.info("Published %s", path)


def write_atomically(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Atomically write ``df`` as Parquet to ``path``, which must not exist."""
    with staged(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path, partitionBy=partition_by)


def quarantine_path(folder: str, table: Table) -> str:
    """Return the path for a table's rejected rows within a job's output directory."""
    return f"{folder}/quarantine/{table.name}"


def write_with_quarantine(
    spark: SparkSession,
    accepted_path: str,
    rejected_path: str,
    build: DataFrameBuilder,
    *sort_by: str,
) -> None:
    """Write accepted and rejected rows to separate paths, computing them only once.

    ``build`` must return a DataFrame with a ``refusal`` column. Rejected rows are partitioned by
    reason and committed first, so accepted rows are never visible without the quarantine output.
    Sorting each file by ``sort_by`` lets filters on those columns skip most Parquet pages.
    """
    if files.exists(spark, accepted_path):
        return
    rejected_staging = _new_staging_path(rejected_path)
    accepted_staging = _new_staging_path(rejected_path)
    with working_tables(spark):
        df = build()
        labelled_df = df.withColumn(
            REJECTION_REASON_COLUMN, coalesce(REJECTION_REASON_COLUMN, lit("none"))
        )
        labelled_df.sortWithinPartitions(
            REJECTION_REASON_COLUMN, *sort_by
        ).write.parquet(rejected_staging, partitionBy=REJECTION_REASON_COLUMN)
    if files.exists(spark, f"{rejected_staging}/{REJECTION_REASON_COLUMN}=none"):
        files.rename(
            spark,
            f"{rejected_staging}/{REJECTION_REASON_COLUMN}=none",
            accepted_staging,
        )
    else:
        no_rows(spark, df.drop(REJECTION_REASON_COLUMN).schema).write.parquet(
            accepted_staging
        )
    if not files.exists(spark, rejected_path):
        files.rename(spark, rejected_staging, rejected_path)
    files.rename(spark, accepted_staging, accepted_path)
    _log.info("Published %s, with refused rows in %s", accepted_path, rejected_path)


def read_with_quarantine(
    spark: SparkSession,
    accepted_path: str,
    rejected_path: str,
    table: Table,
    *extra_fields: StructField,
) -> DataFrame:
    """Read all rows written by :func:`write_with_quarantine`, including the ``refusal`` column."""
    schema = StructType([*table.schema, *extra_fields]).add(
        REJECTION_REASON_COLUMN, TEXT
    )
    reader = spark.read.schema(schema)
    return reader.parquet(accepted_path).unionByName(reader.parquet(rejected_path))


def _new_staging_path(path: str) -> str:
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_staging-{uuid4().hex}"
    )

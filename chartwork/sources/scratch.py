"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chartwork.session import is_local, session_settings
from chartwork.sources import files

# Per-process subdirectory of the shared scratch directory.
_PROCESS_FOLDER = f"chartwork-{uuid4().hex}"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Directories created by `materialize` within the innermost `working_tables` block.
_working_folders: ContextVar[list[str]] = ContextVar("working_folders")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartwork-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's scratch subdirectory."""
    return f"{get_scratch_root(spark)}/{_PROCESS_FOLDER}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The result survives executor loss.

    It is stored as Parquet, so downstream steps get column pruning and accurate size statistics for
    join planning. The files are deleted when the enclosing :func:`working_tables` block completes, or
    otherwise when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _working_folders.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list tracking the block's :func:`materialize` paths; on success, delete those still listed."""
    scratch_paths: list[str] = []
    token = _working_folders.set(scratch_paths)
    try:
        yield scratch_paths
    finally:
        _working_folders.reset(token)
    for path in scratch_paths:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def materialize_steps(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of a multi-step computation and clean up its intermediate data.

    Shuffle files are deleted as soon as each step finishes. Tables materialized by ``build`` are
    deleted once the result is written, so nothing else may depend on them.
    """
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), working_tables(
        spark
    ) as scratch_paths:
        result_df = materialize(build())
        result_path = scratch_paths.pop()
    _working_folders.get([]).append(result_path)
    return result_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

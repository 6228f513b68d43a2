"""Read tables as streaming file sources and process their micro-batches with ``foreachBatch``."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartwork.model.table import Table
from chartwork.session import is_local, session_settings
from chartwork.sources import files
from chartwork.sources.batches import AppendTable, UpsertTable
from chartwork.sources.output import JobOutput
from chartwork.sources.scratch import working_tables
from chartwork.sources.tables import read_shared_locations, table_path, union_all

_SPARK_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and its target table, which can be read at any time."""

    query: StreamingQuery
    table: AppendTable | UpsertTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the target table."""
        self.query.awaitTermination()
        return self.table.read()


def read_stream(
    spark: SparkSession, folder: str, table: Table, max_batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream with the declared schema.

    A backlog is processed in micro-batches of bounded size. Files are included regardless of age,
    whereas by default Spark ignores those more than a week older than the newest file.
    """
    reader = spark.readStream.schema(table.schema).options(
        maxBytesPerTrigger=max_batch_bytes,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )
    # Spark can stream a single file only through a glob pattern, so wrap the name in braces.
    paths = map(
        posixpath.split,
        [*read_shared_locations(spark, folder, table), table_path(folder, table)],
    )
    stream = union_all(reader.parquet(f"{parent}/{{{name}}}") for parent, name in paths)
    return stream.withMetadata(table.key, {"source": files.qualify_path(spark, folder)})


def claim_output(output_dir: str, job: str, *streams: DataFrame) -> None:
    """Reserve an output directory for a job and the source directories recorded by :func:`read_stream`."""
    sources = [stream.schema[0].metadata.get("source") for stream in streams]
    JobOutput.claim(streams[0].sparkSession, output_dir, job, sources=sources)


def start_job(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: AppendTable | UpsertTable,
    output_dir: str,
    interval: str | None,
) -> RunningJob:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its ID.

    Without a trigger ``interval`` such as ``"1 minute"``, the job stops once all available data is
    processed. The checkpoint is stored under ``output_dir``. On restart, Spark replays the unfinished
    batch with the same ID; table writes are idempotent per batch ID, so no rows are lost or duplicated.
    """
    spark, checkpoint_path = stream.sparkSession, f"{output_dir}/_progress"
    may_be_replay = files.exists(spark, checkpoint_path)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        if may_be_replay:
            # A batch must be evaluated to commit its state, even if all of its output already exists.
            batch_df.write.format("noop").mode("append").save()
            may_be_replay = False
        # Spark disables adaptive query execution for stateful streams, but joins need it for skewed keys.
        aqe_context = session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_context, working_tables(spark):
            process_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(run_batch)
    )
    with session_settings(spark, _stream_defaults(spark, checkpoint_path)):
        return RunningJob(writer.start(), table)


def _stream_defaults(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    """Return streaming config defaults for the keys that the session has not set explicitly."""
    # State holds every ID seen, so keep it on disk in RocksDB and checkpoint only the changelog.
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark) and files.qualify_path(spark, checkpoint_path).startswith(
        "file:"
    ):
        # In local mode, runtime is dominated by the default 200 state stores per operator and the
        # subprocesses that the default checkpoint file manager spawns for each state file.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_SPARK_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }

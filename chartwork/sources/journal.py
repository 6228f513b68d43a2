"""Hash-bucketed history of a stream's rows, supporting key lookups without a full scan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from chartwork.sources import files
from chartwork.sources.batches import AppendTable
from chartwork.sources.output import batch_path, write_atomically, staged
from chartwork.sources.scratch import materialize
from chartwork.sources.tables import union_all

# Session config key for the approximate number of rows per bucket in a compacted run.
BUCKET_ROWS_SETTING = "chartwork.bucketRows"
_DEFAULT_BUCKET_ROWS = 2_000_000
_MAX_BUCKETS = 65_536
_COMPACTION_FAN_IN = 4

Filter = Callable[[DataFrame], DataFrame]


class Journal:
    """A log of batches numbered consecutively from 0, compacted into runs bucketed by ``key``.

    Compaction is tiered: every four batches are merged into a run, every four such runs into a longer
    run, and so on. With n batches, each row is rewritten about log4(n) times, and a lookup reads at most
    three runs per tier, pruned to the buckets for its keys. The set of runs depends only on n. Nothing
    is overwritten, so a retried batch can still read the journal's state prior to that batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._key = key
        self.batches = AppendTable(spark, f"{path}/batches", schema)

    def append(self, df: DataFrame, batch_id: int, keep: Filter | None = None) -> None:
        """Write ``df`` as the given batch unless it is already committed, then :meth:`compact`."""
        path = batch_path(self.batches.path, batch_id)
        if not files.exists(self._spark, path):
            write_atomically(df.select(self.batches.schema.names), path)
        self.compact(batch_id, keep)

    def compact(self, batch_id: int, keep: Filter | None = None) -> None:
        """Write the compacted run ending at this batch, if any. ``keep`` can filter out obsolete rows."""
        stop = batch_id + 1
        if _run_length(stop) == 1 or files.exists(self._spark, self._run_path(stop)):
            return
        previous_df = self._read(stop - _run_length(stop), batch_id)
        run_df = previous_df.unionByName(self.batches.read_batch(batch_id))
        rows_per_bucket = int(
            self._spark.conf.get(BUCKET_ROWS_SETTING, str(_DEFAULT_BUCKET_ROWS))
        )
        num_buckets = min(
            _MAX_BUCKETS, 1 << (run_df.count() // rows_per_bucket).bit_length()
        )
        run_df = (keep(run_df) if keep else run_df).withColumn(
            "bucket", self._bucket(num_buckets)
        )
        with staged(self._spark, self._run_path(stop)) as staging_path:
            run_df.hint("rebalance", "bucket").write.parquet(
                staging_path, partitionBy="bucket"
            )
            files.write_text(self._spark, f"{staging_path}/_buckets", str(num_buckets))

    def rows_of(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Return the rows from batches prior to ``before`` whose key appears in ``lookup_df``."""
        if not before:
            return self.batches.read_batches([]).select(self.batches.schema.names)
        keys_df = materialize(lookup_df.select(self._key).distinct())
        return self.near(keys_df, before).join(keys_df, self._key, "left_semi")

    def near(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return all rows in the files :meth:`rows_of` scans. Collects at most 65,536 bucket IDs."""
        bucket_rows = (
            keys_df.select(self._bucket(_MAX_BUCKETS)).distinct().collect()
            if before >= _COMPACTION_FAN_IN
            else []
        )
        return self._read(0, before, [bucket_id for (bucket_id,) in bucket_rows])

    def _read(
        self, start: int, stop: int, bucket_ids: list[int] | None = None
    ) -> DataFrame:
        schema = self.batches.schema
        run_stop = stop - stop % _COMPACTION_FAN_IN
        dfs = [self.batches.read_batches(range(run_stop, stop))]
        while run_stop > start:
            path = self._run_path(run_stop)
            run_df = self._spark.read.schema(
                StructType([*schema]).add("bucket", "integer")
            ).parquet(path)
            if bucket_ids is not None:
                num_buckets = int(files.read_text(self._spark, f"{path}/_buckets"))
                run_bucket_ids = {
                    bucket_id % num_buckets for bucket_id in bucket_ids
                } or {-1}
                run_df = run_df.filter(
                    f"bucket IN ({', '.join(map(str, run_bucket_ids))})"
                )
            dfs.append(run_df)
            run_stop -= _run_length(run_stop)
        return union_all(df.select(schema.names) for df in dfs)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self._key), num_buckets).cast("int")

    def _run_path(self, stop: int) -> str:
        return f"{self._path}/runs/{stop - _run_length(stop)}-{stop - 1}"


def _run_length(stop: int) -> int:
    """Return the number of batches in the run ending at batch ``stop`` (exclusive)."""
    length = 1
    while stop % (length * _COMPACTION_FAN_IN) == 0:
        length *= _COMPACTION_FAN_IN
    return length

"""Tests for write-once outputs, batch appends and upserts, and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from chartwork.model.clinical import ENCOUNTER
from chartwork.session import run_concurrently
from chartwork.sources.batches import AppendTable, UpsertTable
from chartwork.sources.output import JobOutput, write_atomically
from chartwork.sources.scratch import materialize, materialize_steps, get_scratch_root
from chartwork.sources.tables import read_table, table_path
from tests.support import get_file_stats, create_table_df, create_df, rows_of

DDL = "key string, value int"


def test_failed_write_leaves_no_output_and_can_be_retried(spark, output):
    job = JobOutput.claim(spark, output, "demo")
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "if(id = 7, raise_error('lost'), id) AS id"
    )
    with pytest.raises(PySparkException):
        job.write("numbers", lambda: failing_df)
    assert not Path(output, "numbers").exists()
    restarted_job = JobOutput.claim(spark, output, "demo")
    assert restarted_job.write("numbers", lambda: spark.range(8)).count() == 8
    assert (
        restarted_job.write("numbers", lambda: pytest.fail("built twice")).count() == 8
    )


def test_claim_rejects_directory_from_another_run_or_with_unrelated_files(
    spark, output, awkward
):
    JobOutput.claim(spark, output, "demo", day=1)
    with pytest.raises(FileExistsError, match="another run"):
        JobOutput.claim(spark, output, "demo", day=2)
    with pytest.raises(FileExistsError, match="not empty"):
        JobOutput.claim(spark, awkward, "demo")


def test_atomic_write_does_not_overwrite(spark, output):
    write_atomically(spark.range(3), output)
    with pytest.raises(FileExistsError):
        write_atomically(spark.range(5), output)
    assert spark.read.parquet(output).count() == 3


def test_batches_are_appended_once_and_in_order(spark, output):
    base_df = create_df(spark, DDL, [("base", 0)])
    table = AppendTable(spark, output, base_df.schema, base_df)
    table.append(create_df(spark, DDL, [("a", 1)]), 9)
    table.append(create_df(spark, DDL, [("b", 2)]), 10)
    table.append(create_df(spark, DDL, [("again", 3)]), 9)
    assert rows_of(table.read()) == [("a", 1), ("b", 2), ("base", 0)]
    assert rows_of(table.read(before=10)) == [("a", 1), ("base", 0)]
    with pytest.raises(ValueError, match="moved on"):
        table.append(base_df, 8)


def test_append_rejects_unpartitioned_table(spark, output):
    write_atomically(spark.range(3), output)
    with pytest.raises(ValueError, match="other data"):
        AppendTable(spark, output, spark.range(3).schema).append(spark.range(3), 1)


@pytest.mark.parametrize("snapshot_every", [2, 32])
def test_upsert_replaces_all_rows_with_matching_keys(spark, output, snapshot_every):
    table = UpsertTable(spark, output, StructType.fromDDL(DDL), ["key"], snapshot_every)
    batches = [
        [("a", 1), ("a", 2), ("b", 1), (None, 1)],
        [("a", 3)],
        [],
        [("b", 4), ("b", 5)],
        [(None, 6), ("c", 7)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(create_df(spark, DDL, rows), batch_id)
    assert rows_of(table.read()) == [("a", 3), ("b", 4), ("b", 5), ("c", 7), (None, 6)]
    assert rows_of(table.read(before=3)) == [("a", 3), ("b", 1), (None, 1)]
    stats_before = get_file_stats(output)
    table.upsert(create_df(spark, DDL, [("a", 9)]), 1)
    assert get_file_stats(output) == stats_before


def test_small_upserts_do_not_rewrite_large_table(spark, output):
    table = UpsertTable(spark, output, spark.range(1).schema, ["id"], snapshot_every=2)
    for batch_id, size in enumerate([100, 1, 1, 1, 1, 30]):
        table.upsert(spark.range(size), batch_id)
    assert sorted(path.name for path in Path(output, "snapshots").iterdir()) == [
        "batch=1",
        "batch=5",
    ]
    assert table.read(before=5).count() == table.read().count() == 100


def test_shared_table_excludes_later_source_appends(spark, tmp_path, output):
    source_dir = str(tmp_path / "source")
    encounter_df = create_table_df(spark, ENCOUNTER, "id", ("early",))
    source_table = AppendTable(
        spark, table_path(source_dir, ENCOUNTER), ENCOUNTER.schema
    )
    source_table.append(encounter_df, 0)
    JobOutput.claim(spark, output, "demo").share_table(ENCOUNTER, source_dir)
    source_table.append(create_table_df(spark, ENCOUNTER, "id", ("late",)), 1)
    assert rows_of(read_table(spark, output, ENCOUNTER)) == rows_of(encounter_df)
    assert not get_file_stats(output)


def test_shared_table_preserves_partition_column(spark, tmp_path, output):
    source_dir = str(tmp_path / "source")
    encounter_df = create_table_df(spark, ENCOUNTER, "status", ("planned",))
    encounter_df.write.parquet(table_path(source_dir, ENCOUNTER), partitionBy="status")
    JobOutput.claim(spark, output, "demo").share_table(ENCOUNTER, source_dir)
    assert rows_of(read_table(spark, output, ENCOUNTER)) == rows_of(encounter_df)


def test_materialize_steps_deletes_only_its_own_intermediate_tables(spark):
    existing_df = materialize(spark.range(3))
    steps = []

    def build():
        steps.extend(run_concurrently(spark, [lambda: materialize(existing_df)]))
        steps.append(materialize_steps(spark, lambda: steps[0]))
        return steps[1]

    assert (
        rows_of(materialize_steps(spark, build))
        == rows_of(existing_df)
        == [(0,), (1,), (2,)]
    )
    assert not any(
        Path(urlparse(path).path).exists()
        for step in steps
        for path in step.inputFiles()
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))

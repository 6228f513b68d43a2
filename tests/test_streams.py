"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import os
import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartwork.model.clinical import ENCOUNTER
from chartwork.plans import streams
from chartwork.session import session_settings
from chartwork.sources.journal import BUCKET_ROWS_SETTING
from chartwork.streaming.clinical import track_latest_encounters
from chartwork.streaming.runner import read_stream
from tests.support import (
    SOURCE_TABLES,
    create_arrow_table,
    assert_matches_sql,
    connect_duckdb,
    get_file_stats,
    load_reference_sql,
    rows_of,
    run_with_crashes,
    written_plans,
)

STREAM_SOURCE_TABLES = {
    "stream_observation_ingest": ["observation"],
    "stream_latest_encounters": ["encounter"],
    "stream_top_medications": ["medication_request"],
    "stream_hourly_vitals": ["observation"],
    "stream_encounter_observations": ["encounter", "observation"],
    "stream_status_audit_trail": ["fact_status_change"],
    "stream_occurrence_state": ["status_feed"],
    "stream_person_versions": ["person_feed"],
}
NUM_BATCHES = 3
# Queries for the key and rejection reason of each row that a stream must quarantine.
REJECTED_ROWS_SQL = {
    "stream_observation_ingest": """
        SELECT id, CASE WHEN patient_id IS NULL OR type IS NULL OR value IS NULL THEN 'missing_value'
                        WHEN length(type) > 255 OR length(value) > 255 OR length(unit) > 50 THEN 'too_long'
                        WHEN patient_id NOT IN (SELECT id FROM patient)
                          OR encounter_id NOT IN (SELECT id FROM encounter) THEN 'missing_parent'
                   END AS refusal
        FROM observation WHERE refusal IS NOT NULL""",
    "stream_occurrence_state": """
        SELECT event_id, CASE WHEN occurrence_id IS NULL OR status_code IS NULL OR changed_at IS NULL
                                   THEN 'missing_value'
                              WHEN status_code NOT IN ('not_started', 'in_progress', 'completed')
                                   THEN 'chk_status_code' END AS refusal
        FROM status_feed WHERE refusal IS NOT NULL""",
    "stream_person_versions": """
        SELECT change_id, 'missing_value' AS refusal
        FROM person_feed WHERE person_id IS NULL OR effective_date IS NULL""",
}


def write_batch_file(folder, table_name, batch_id, arrow_table):
    """Add a Parquet file to a table, backdated 30 days per batch to simulate a late copy from an archive."""
    path = Path(folder, f"{table_name}.parquet", f"delivery-{batch_id}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, path)
    mtime = path.stat().st_mtime - batch_id * 30 * 86_400
    os.utime(path, (mtime, mtime))


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_handles_out_of_order_files_with_crash_after_every_write(
    spark, awkward, tmp_path, output, name
):
    input_dir = str(tmp_path / "arriving")
    tables = {
        table: pq.read_table(f"{awkward}/{table}.parquet") for table in SOURCE_TABLES
    }
    for table in tables.keys() - STREAM_SOURCE_TABLES[name]:
        write_batch_file(input_dir, table, 0, tables[table])

    def run_stream():
        return getattr(streams, name)(spark, input_dir, output)

    for batch_id in range(NUM_BATCHES):
        for table in STREAM_SOURCE_TABLES[name]:
            write_batch_file(
                input_dir, table, batch_id, tables[table][batch_id::NUM_BATCHES]
            )
        result_df, published = run_with_crashes(run_stream)
        assert published
    assert_matches_sql(result_df, load_reference_sql()[name], awkward)
    if name in REJECTED_ROWS_SQL:
        expected = connect_duckdb(awkward).sql(REJECTED_ROWS_SQL[name])
        quarantined_df = spark.read.parquet(
            f"{output}/quarantine/{STREAM_SOURCE_TABLES[name][0]}"
        )
        assert (
            set(rows_of(quarantined_df.select(expected.columns)))
            == set(expected.fetchall())
            != set()
        )
    stats_before = get_file_stats(output)
    assert rows_of(run_stream()) == rows_of(result_df)
    assert get_file_stats(output) == stats_before


@pytest.mark.parametrize(
    "name",
    [
        "stream_occurrence_state",
        "stream_person_versions",
        "stream_encounter_observations",
    ],
)
def test_late_rows_are_processed_after_journal_compaction(
    spark, awkward, tmp_path, output, name
):
    for batch_id in range(6):
        for table in STREAM_SOURCE_TABLES[name]:
            write_batch_file(
                tmp_path,
                table,
                batch_id,
                pq.read_table(f"{awkward}/{table}.parquet")[batch_id::6],
            )
        with session_settings(spark, {BUCKET_ROWS_SETTING: "50"}):
            run_stream = partial(getattr(streams, name), spark, str(tmp_path), output)
            result_df = (
                run_with_crashes(run_stream)[0] if batch_id == 3 else run_stream()
            )
    assert_matches_sql(result_df, load_reference_sql()[name], awkward)
    if name == "stream_encounter_observations":
        pending, known = (
            f"{output}/{journal}/runs/0-3"
            for journal in ("early_observations", "known_encounters")
        )
        pending, known = (
            set(rows_of(spark.read.parquet(path), "encounter_id"))
            for path in (pending, known)
        )
        assert pending and not pending & known


def test_small_audit_batch_filters_star_tables_before_shuffle(
    spark, typical, tmp_path, output
):
    for table in ("fact_task_occurrence", "dim_task_definition", "dim_person"):
        write_batch_file(
            tmp_path, table, 0, pq.read_table(f"{typical}/{table}.parquet")
        )
    changes = pq.read_table(f"{typical}/fact_status_change.parquet")[:5]
    write_batch_file(tmp_path, "fact_status_change", 0, changes)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "2k",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, settings), written_plans() as plans:
        audit_df = streams.stream_status_audit_trail(spark, str(tmp_path), output)
    assert rows_of(audit_df, "change_key") == sorted(
        zip(changes["change_key"].to_pylist())
    )
    assert re.search(r"BroadcastHashJoin \[occurrence_key.*LeftSemi", plans[-1])
    assert (
        f"LessThanOrEqual(occurrence_key,{max(changes['occurrence_key'].to_pylist())})"
        in plans[-1]
    )


def test_running_stream_output_is_readable_between_batches(spark, tmp_path, output):
    def write_encounter(batch_id):
        arrow_table = create_arrow_table(
            ENCOUNTER, [{"id": f"e{batch_id}", "patient_id": "p"}]
        )
        write_batch_file(tmp_path, "encounter", batch_id, arrow_table)

    write_encounter(0)
    stream_df = read_stream(spark, str(tmp_path), ENCOUNTER)
    job = track_latest_encounters(stream_df, output, interval="100 milliseconds")
    try:
        job.query.processAllAvailable()
        assert rows_of(job.table.read(), "encounter_count") == [(1,)]
        write_encounter(1)
        job.query.processAllAvailable()
        assert rows_of(job.table.read(), "encounter_count") == [(2,)]
    finally:
        job.query.stop()
    assert "RocksDB" in Path(output, "_progress", "offsets", "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

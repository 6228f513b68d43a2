"""End-to-end CLI tests using raw extracts and generated data."""

from pathlib import Path

import pytest

from chartwork.cli import main
from chartwork.model.clinical import ENCOUNTER, PATIENT
from chartwork.plans.registry import all_plans
from chartwork.sources.tables import read_table
from tests.support import rows_of

LOAD_TIME_ARG = "--load-time 2026-01-01T00:00"


def run(command):
    main(command.split())


def test_list_prints_all_plans_with_descriptions(capsys):
    run("list")
    listed = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in listed] == list(all_plans())


@pytest.mark.parametrize(
    "command", ["load-clinical", "run active_patients --as-of 2025-01-01"]
)
def test_missing_or_unsupported_option_raises_usage_error(command):
    with pytest.raises(SystemExit):
        run(f"{command} --source anywhere")


def test_run_accepts_patient_id_and_as_of_date(spark, typical, tmp_path):
    patient_id = (
        read_table(spark, typical, ENCOUNTER)
        .dropna(subset="patient_id")
        .first()
        .patient_id
    )
    run(
        f"run patient_encounters --source {typical} --patient-id {patient_id} --output {tmp_path}/visits"
    )
    assert set(rows_of(spark.read.parquet(f"{tmp_path}/visits"), "patient_id")) == {
        (patient_id,)
    }
    for as_of, any_overdue in (("2020-01-01", False), ("2025-01-01", True)):
        run(
            f"run overdue_aging --source {typical} --as-of {as_of} --output {tmp_path}/{as_of}"
        )
        assert spark.read.parquet(f"{tmp_path}/{as_of}").isEmpty() != any_overdue


def test_clinical_commands_end_to_end(spark, tmp_path, capsys):
    raw_dir, clean_dir, rows_dir = (
        tmp_path / name for name in ("raw", "clean", "rows")
    )
    run(f"starter-data --output {raw_dir} --seed 3 --encounters 40 {LOAD_TIME_ARG}")
    run(f"load-clinical --source {raw_dir} --output {clean_dir}")
    patients_df = read_table(spark, str(clean_dir), PATIENT)
    patients_df.selectExpr("id AS patient_id", "'planned' AS status").write.parquet(
        str(rows_dir)
    )
    run(
        f"append encounter --rows {rows_dir} --source {clean_dir} --output {clean_dir} --batch-id 1 {LOAD_TIME_ARG}"
    )
    assert read_table(spark, str(clean_dir), ENCOUNTER).count() == 50

    patients_df.selectExpr(
        "upper(id) AS patient_id", "'planned' AS status"
    ).write.parquet(f"{rows_dir}-upper")
    branch_args = (
        f"--source {clean_dir} --output {tmp_path}/branch --batch-id 1 {LOAD_TIME_ARG}"
    )
    run(f"append encounter --rows {rows_dir}-upper --lower-case-ids {branch_args}")
    assert read_table(spark, f"{tmp_path}/branch", ENCOUNTER).count() == 60
    capsys.readouterr()
    run(f"load-delivery --source {raw_dir} --output {clean_dir} --batch-id 2")
    assert "inserted" not in capsys.readouterr().out
    run(f"merge-patients --source {clean_dir} --output {tmp_path}/merged")

    run(f"run avg_encounters --source {clean_dir} --output {tmp_path}/mean")
    assert spark.read.parquet(f"{tmp_path}/mean").first().average_num_encounter == 5
    run(
        f"clinical-reports --source {clean_dir} --output {tmp_path}/reports --patient-id nobody"
    )
    capsys.readouterr()
    run(
        f"stream stream_latest_encounters --source {clean_dir} --output {tmp_path}/latest"
    )
    assert "|10 " in capsys.readouterr().out


def test_tracker_commands_end_to_end(spark, typical, tmp_path):
    seed_dir, setup_dir, loaded_dir = (
        tmp_path / name for name in ("seed", "first", "second")
    )
    run(f"seed-tracker --output {seed_dir} {LOAD_TIME_ARG}")
    run(
        f"set-up-tracker --source {seed_dir} --output {setup_dir} --database office {LOAD_TIME_ARG}"
    )
    assert spark.table("office.vw_status_audit_trail").isEmpty()
    run(
        f"load-tracker --source {setup_dir} --feeds {typical} --output {loaded_dir} --database office {LOAD_TIME_ARG}"
    )
    assert not spark.table("office.vw_status_audit_trail").isEmpty()

    task_columns = "'EXTRA' AS task_code, 'Extra' AS task_title, 'once' AS cadence, 1 AS max_occurrences"
    spark.sql(f"SELECT {task_columns}").write.parquet(f"{tmp_path}/task")
    in_place_args = f"--source {loaded_dir} --output {loaded_dir} --database office --batch-id 1 {LOAD_TIME_ARG}"
    run(f"append dim_task_definition --rows {tmp_path}/task {in_place_args}")
    assert (
        spark.table("office.vw_task_summary").filter("task_code = 'EXTRA'").count() == 1
    )

    assigned_dir = tmp_path / "third"
    restated_dir = tmp_path / "fourth"
    run(
        f"assign --source {loaded_dir} --feeds {typical} --output {assigned_dir} --database office {LOAD_TIME_ARG}"
    )
    run(
        f"restate-assignees --source {assigned_dir} --feeds {typical} --output {restated_dir} {LOAD_TIME_ARG}"
    )
    task_code = (
        spark.table("office.vw_task_summary").filter("completed > 0").first().task_code
    )
    run(
        f"task-history --source {restated_dir} --task-code {task_code} --output {tmp_path}/history"
    )
    assert not spark.read.parquet(f"{tmp_path}/history").isEmpty()


@pytest.mark.usefixtures("spark")
def test_train_prints_evaluation_metrics(typical, output, capsys):
    run(
        f"train predict_completion_days --source {typical} --output {output} --cutoff 2025-03-01"
    )
    assert "2025-03-01" in Path(output, "_job.json").read_text()
    assert "mean_absolute_error" in capsys.readouterr().out

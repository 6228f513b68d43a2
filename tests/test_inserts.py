"""Tests for column defaults, identity keys and constraint validation on insert."""

from datetime import date
from pathlib import Path
from uuid import UUID

import pytest

from chartwork.clinical.load import append_encounters
from chartwork.model.clinical import ENCOUNTER, PATIENT, PRACTITIONER
from chartwork.model.tracker import DIM_PERSON, DIM_TASK_DEFINITION, OPEN_ENDED
from chartwork.operators.inserts import (
    BatchRejectedError,
    validate_and_append,
    complete_rows,
    insert_with_defaults,
)
from chartwork.sources.output import JobOutput
from chartwork.sources.tables import read_table
from tests.support import (
    NOW,
    get_file_stats,
    create_table_df,
    create_df,
    rows_of,
    run_with_crashes,
)

VISIT_INSERT_OUTCOMES = {
    ("old", None, None, None): "already_stored",
    ("good", "p", "d", "planned"): "inserted",
    ("blank", "p", None, ""): "inserted",
    ("void", "nobody", "d", None): "missing_value",
    ("long", "nobody", "d", "s" * 51): "too_long",
    ("orphan", "p", "nobody", "planned"): "missing_parent",
}


@pytest.fixture
def offer(spark, output):
    def append_batch(visits, batch_id, **options):
        return append_encounters(
            create_table_df(
                spark,
                ENCOUNTER,
                "id patient_id practitioner_id status",
                *visits,
                *visits,
            ),
            create_table_df(spark, PATIENT, "id", ("p",), ("p",)),
            create_table_df(spark, PRACTITIONER, "id", ("d",)),
            create_table_df(spark, ENCOUNTER, "id", ("old",), ("old",)),
            output,
            batch_id,
            NOW,
            **options,
        )

    return append_batch


def test_append_assigns_first_matching_outcome_after_crashes(spark, offer, output):
    outcomes_df, _ = run_with_crashes(lambda: offer(VISIT_INSERT_OUTCOMES, 1))
    assert rows_of(outcomes_df) == sorted(
        (visit[0], outcome) for visit, outcome in VISIT_INSERT_OUTCOMES.items()
    )
    assert rows_of(read_table(spark, output, ENCOUNTER), "id") == [
        ("blank",),
        ("good",),
    ]
    assert spark.read.parquet(f"{output}/quarantine/encounter").count() == 4


def test_replayed_batch_inserts_no_rows_and_preserves_existing_files(
    spark, offer, output
):
    offer(VISIT_INSERT_OUTCOMES, 1)
    stats_before = get_file_stats(output)
    assert dict(offer(VISIT_INSERT_OUTCOMES, 2).collect())["good"] == "already_stored"
    assert read_table(spark, output, ENCOUNTER).count() == 2
    assert stats_before.items() <= get_file_stats(output).items()


def test_all_or_nothing_rejects_batch_with_invalid_rows(offer, output):
    with pytest.raises(BatchRejectedError) as exc_info:
        offer(VISIT_INSERT_OUTCOMES, 1, all_or_nothing=True)
    assert exc_info.value.rows.count() == 4
    assert not Path(output).exists()
    valid_visits = [
        visit
        for visit, outcome in VISIT_INSERT_OUTCOMES.items()
        if outcome == "inserted"
    ]
    assert (
        rows_of(offer(valid_visits, 1, all_or_nothing=True), "outcome")
        == [("inserted",)] * 2
    )


def test_identity_keys_increment_across_batches_and_business_keys_stay_unique(
    spark, output
):
    def append_batch(batch_id, *tasks):
        ddl = "task_code string, task_title string, cadence string, max_occurrences int"
        input_df = create_df(spark, ddl, tasks)
        validated_df = validate_and_append(
            input_df, DIM_TASK_DEFINITION, output, batch_id, NOW
        )
        return rows_of(validated_df, "task_definition_key task_code refusal")

    assert append_batch(1, ("A", "Audit", "once", 1)) == [(1, "A", None)]
    assert append_batch(
        2,
        ("A", "Audit again", "once", 1),
        ("B", "Brew", "daily", 5),
        ("B", "Brew more", "daily", 5),
        ("C", "Count", "yearly", 1),
    ) == [
        (2, "A", "duplicate_task_code"),
        (3, "B", None),
        (4, "B", "duplicate_task_code"),
        (5, "C", "chk_task_cadence"),
    ]


def test_append_inserts_one_row_per_primary_key(spark, output):
    input_df = create_table_df(
        spark, PATIENT, "id identifier", ("p", "M1"), ("p", "M2")
    )
    validated_df = validate_and_append(input_df, PATIENT, output, 1, NOW)
    assert rows_of(validated_df, "identifier refusal") == [
        ("M1", None),
        ("M2", "duplicate_id"),
    ]


def test_insert_defaults_omitted_columns_and_preserves_explicit_nulls(spark, output):
    ddl = "source_id string, identifier string, name string, active boolean"
    input_df = create_df(
        spark, ddl, [("a", "M1", "Kit Moss", None), ("b", "M2", "Ari Vale", False)]
    )
    job_output = JobOutput.claim(spark, output, "insert")
    inserted_df = insert_with_defaults(
        input_df, PATIENT, job_output, NOW, carry=["source_id"]
    )
    assert rows_of(inserted_df, "source_id active created_at") == [
        ("a", None, NOW),
        ("b", False, NOW),
    ]
    ids = rows_of(read_table(spark, output, PATIENT), "id")
    assert ids == rows_of(inserted_df, "id")
    assert len({UUID(patient_id) for (patient_id,) in ids}) == 2


def test_new_person_version_defaults_to_active_open_ended_and_current(spark):
    ddl = "person_id string, first_name string, last_name string, effective_date date"
    input_df = create_df(spark, ddl, [("E1", "Kit", "Moss", date(2025, 1, 1))])
    result_df = complete_rows(input_df, DIM_PERSON, NOW)
    assert result_df.dtypes == [
        (field.name, field.type.simpleString()) for field in DIM_PERSON.fields
    ]
    assert rows_of(
        result_df, "person_key person_status expiry_date is_current created_on email"
    ) == [(1, "active", OPEN_ENDED, True, NOW, None)]


def test_complete_rows_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="nmae"):
        complete_rows(create_df(spark, "nmae string", []), PATIENT, NOW)


def test_identical_rows_without_primary_key_get_distinct_ids(spark, tmp_path):
    input_df = create_df(
        spark, "patient_id string, status string", [("p", "planned")] * 3
    )
    parents = {
        table.name: create_table_df(spark, table, "id", ("p",))
        for table in (PATIENT, PRACTITIONER)
    }
    validated_df = validate_and_append(
        input_df, ENCOUNTER, str(tmp_path / "checked"), 1, NOW, parents
    )
    assert len(set(rows_of(validated_df.filter("refusal IS NULL"), "id"))) == 3
    job_output = JobOutput.claim(spark, str(tmp_path / "unchecked"), "insert")
    assert (
        len(
            set(
                rows_of(
                    insert_with_defaults(input_df, ENCOUNTER, job_output, NOW), "id"
                )
            )
        )
        == 3
    )

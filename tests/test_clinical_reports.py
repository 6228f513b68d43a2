"""Tests for the ten standard clinical reports, using a small dataset with hand-calculated results."""

from datetime import datetime
from decimal import Decimal

import pytest

from chartwork.clinical import reports
from chartwork.model.clinical import (
    ENCOUNTER,
    MEDICATION_REQUEST,
    OBSERVATION,
    PATIENT,
    PRACTITIONER,
)
from chartwork.plans.parameters import CATCH_ALL_PATIENT_ID
from tests.support import (
    assert_matches_sql,
    create_table_df,
    load_reference_sql,
    rows_of,
    run_with_crashes,
)


@pytest.fixture(scope="module")
def patient(spark):
    active_by_id = {
        "p1": True,
        "p2": False,
        "p3": None,
        "p4": True,
        "p5": True,
        "p6": True,
    }
    return create_table_df(
        spark, PATIENT, "id active", *active_by_id.items(), ("p5", True)
    )


@pytest.fixture(scope="module")
def encounter(spark):
    return create_table_df(
        spark,
        ENCOUNTER,
        "id patient_id practitioner_id status encounter_date",
        ("e1", "p1", "d1", "finished", datetime(2024, 8, 31, 10, 30)),
        ("e1", "p1", "d1", "finished", datetime(2024, 8, 31, 10, 30)),
        ("e2", "p1", "d2", "cancelled", datetime(2025, 2, 28, 10, 30)),
        ("e3", "p2", "d1", "finished", datetime(2024, 8, 31, 10, 30)),
        ("e4", "p2", None, "finished", datetime(2025, 2, 28, 10, 30, 1)),
        ("e5", "p3", "d1", "planned", datetime(2024, 9, 1, 9)),
        ("e6", "p3", "d1", "finished", datetime(2024, 9, 1, 9)),
        ("e7", "p4", "d3", "planned", None),
    )


@pytest.fixture(scope="module")
def requests(spark):
    return create_table_df(
        spark,
        MEDICATION_REQUEST,
        "id patient_id practitioner_id medication_name",
        ("m1", "p1", "d1", "Metformin"),
        ("m2", "p5", "d1", "Metformin"),
        *[("m3", "p5", "d2", "Lisinopril")] * 3,
        ("m4", "p2", "d2", "Ibuprofen"),
        ("m5", "p4", "d1", "Aspirin"),
        ("m6", None, None, None),
    )


def test_active_patients_excludes_null_flag(patient):
    assert rows_of(reports.active_patients(patient), "id") == [
        ("p1",),
        ("p4",),
        ("p5",),
        ("p6",),
    ]


def test_patient_lookup_is_case_insensitive(spark, encounter):
    encounters_df = reports.patient_encounters(encounter, "P1")
    assert rows_of(encounters_df, "status") == [("cancelled",), ("finished",)]
    observations_df = create_table_df(
        spark, OBSERVATION, "id patient_id", ("o1", "p1"), ("o2", "p2"), ("o3", "p1")
    )
    assert reports.patient_observations(observations_df, "P1").count() == 2


def test_latest_encounters_breaks_ties_by_id_and_allows_null_dates(encounter):
    latest = rows_of(reports.latest_encounters(encounter), "patient_id status")
    assert latest == [
        ("p1", "cancelled"),
        ("p2", "finished"),
        ("p3", "planned"),
        ("p4", "planned"),
    ]


def test_multi_practitioner_patients_ignores_nulls_and_duplicates(encounter):
    assert rows_of(reports.multi_practitioner_patients(encounter)) == [("p1",)]
    assert rows_of(reports.multi_practitioner_patients(encounter, more_than=2)) == []


def test_top_medications_breaks_ties_by_name(requests):
    top_rows = rows_of(reports.top_medications(requests))
    assert top_rows == [(1, "Metformin"), (2, "Aspirin"), (3, "Ibuprofen")]


def test_non_prescribers(spark, requests):
    practitioners_df = create_table_df(
        spark, PRACTITIONER, "id", ("d1",), ("d2",), ("d3",)
    )
    assert rows_of(reports.non_prescribers(practitioners_df, requests), "id") == [
        ("d3",)
    ]
    assert (
        reports.non_prescribers(practitioners_df, requests, wide=True).first()[7:]
        == (None,) * 7
    )


def test_avg_encounters_returns_truncated_and_rounded_mean(encounter):
    assert rows_of(reports.avg_encounters(encounter)) == [(1, Decimal("1.75"))]


def test_patients_without_encounters_are_reported_per_request_or_per_patient(
    patient, requests, encounter
):
    per_request_df = reports.requests_without_encounter(
        patient, requests, encounter, wide=True
    )
    assert len(per_request_df.columns) == 23
    assert rows_of(per_request_df, "id request_id encounter_id") == [
        ("p5", "m2", None),
        ("p5", "m3", None),
    ]
    per_patient_df = reports.patients_prescribed_without_encounter(
        patient, requests, encounter
    )
    assert rows_of(per_patient_df, "id") == [("p5",)]


def test_retention_window_excludes_start_and_includes_clamped_end(encounter):
    assert rows_of(reports.cohort_retention(encounter)) == [("2024-08", 1)]
    assert rows_of(reports.cohort_retention(encounter, months=7)) == [("2024-08", 2)]


def test_reports_are_complete_and_published_once_after_crashes(spark, awkward, output):
    counts_df, published = run_with_crashes(
        lambda: reports.write_reports(spark, awkward, output, CATCH_ALL_PATIENT_ID)
    )
    assert len(published) == len(set(published))
    assert counts_df.count() == 10
    for name, _ in counts_df.collect():
        assert_matches_sql(
            spark.read.parquet(f"{output}/{name}"), load_reference_sql()[name], awkward
        )

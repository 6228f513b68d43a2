"""Tests for the physical plan properties that determine whether a report scales."""

import re

import pytest

from chartwork.clinical.load import screen_extract
from chartwork.model.clinical import ENCOUNTER, OBSERVATION, PATIENT
from chartwork.plans import clinical, quality, tracker_reports
from chartwork.session import session_settings
from chartwork.sources.tables import read_tables
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, settings):
        yield


def test_patient_lookup_pushes_down_filter_and_prunes_text_column(spark, typical):
    scan = get_physical_plan(clinical.patient_encounters(spark, typical)).partition(
        "PushedFilters"
    )[2]
    assert "EqualTo(patient_id,7b1d0c52-3e9a-4f60-8a14-5d2c9e07b3f1)" in scan
    assert "reason" not in scan


def test_only_status_and_date_dimensions_are_explicitly_broadcast(spark, typical):
    plan = get_physical_plan(tracker_reports.occurrence_detail(spark, typical))
    broadcast_joins = [
        line for line in plan.splitlines() if "BroadcastHashJoin" in line
    ]
    assert len(broadcast_joins) == 4
    assert all("status_key" in line or "date_key" in line for line in broadcast_joins)


def test_task_summary_aggregates_occurrences_before_shuffle(spark, typical):
    plan = get_physical_plan(tracker_reports.task_summary(spark, typical))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.rindex("Exchange hashpartitioning") < plan.index("partial_count")


def test_row_rules_need_no_shuffle(spark, typical):
    assert "Exchange" not in get_physical_plan(quality.check_row_rules(spark, typical))


def test_foreign_key_checks_use_only_keys_and_avoid_null_key_shuffles(spark, typical):
    tables = read_tables(spark, typical, OBSERVATION, PATIENT, ENCOUNTER)

    def get_shuffle_keys():
        plan = get_physical_plan(
            screen_extract(tables["observation"], OBSERVATION, tables)
        )
        keys = re.findall(
            r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+", "", plan)
        )
        return sorted("whole row" if "recorded_at" in key else key for key in keys)

    # Both parent tables exceed this broadcast threshold, but the sets of missing keys fit within it.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert get_shuffle_keys() == ["whole row"]
    salted_keys = ["coalesce(encounter_id, id)", "coalesce(patient_id, id)"]
    assert get_shuffle_keys() == ["_missing", "_missing", *salted_keys, "whole row"]

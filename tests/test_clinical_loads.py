"""Tests for clinical extract loading and starter data generation."""

import re
from collections import Counter
from datetime import timedelta
from uuid import UUID

import pytest

from chartwork.clinical import starter_data
from chartwork.clinical.load import load_extracts
from chartwork.clinical.starter_data import Sizes
from chartwork.model.clinical import CLINICAL_TABLES, ENCOUNTER
from chartwork.plans.clinical import clinical_seed_load
from chartwork.quality.report import find_constraint_violations
from chartwork.sources.tables import read_tables
from tests.support import (
    NOW,
    assert_matches_sql,
    connect_duckdb,
    load_reference_sql,
    get_physical_plan,
    rows_of,
    run_with_crashes,
)


def test_load_recovers_from_crashes_with_valid_tables_and_no_data_loss(
    spark, awkward, output
):
    outcomes_df, published = run_with_crashes(
        lambda: load_extracts(spark, awkward, output, "clinic")
    )
    assert len(published) == len(set(published))
    assert_matches_sql(outcomes_df, load_reference_sql()["clinical_load"], awkward)
    loaded_tables = read_tables(spark, output, *CLINICAL_TABLES)
    assert find_constraint_violations(loaded_tables, CLINICAL_TABLES).collect() == []
    for name, extract_df in read_tables(spark, awkward, *CLINICAL_TABLES).items():
        quarantined_df = spark.read.parquet(f"{output}/quarantine/{name}").select(
            extract_df.columns
        )
        assert rows_of(spark.table(f"clinic.{name}").union(quarantined_df)) == rows_of(
            extract_df.distinct()
        )


@pytest.fixture(scope="module")
def starter(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("starter"))
    starter_data.write_starter_data(
        spark, folder, Sizes(3000, 5, 3000, 6000, 9000), 7, NOW
    )
    return folder


def test_starter_data_satisfies_all_constraints(spark, starter):
    tables = read_tables(spark, starter, *CLINICAL_TABLES)
    assert [df.count() for df in tables.values()] == [3000, 5, 3000, 6000, 9000]
    assert find_constraint_violations(tables, CLINICAL_TABLES).collect() == []


def test_starter_values_cover_exact_ranges(starter):
    def fetch_distinct(query):
        return {
            value
            for (value,) in connect_duckdb(starter).sql(f"SELECT {query}").fetchall()
        }

    assert fetch_distinct("2026 - year(birth_date) FROM patient") == set(range(20, 80))
    assert fetch_distinct(
        "active FROM patient UNION SELECT active FROM practitioner"
    ) == {True}
    assert fetch_distinct("telecom FROM patient WHERE address = 'Address 7'") == {
        "patient7@example.com"
    }
    assert fetch_distinct("encounter_date FROM encounter") == {
        NOW - timedelta(n) for n in range(30)
    }
    temperatures = fetch_distinct("value FROM observation WHERE type = 'Temperature'")
    assert temperatures == {f"{tenths / 10:.1f}" for tenths in range(360, 391)}
    other_readings = fetch_distinct(
        "value FROM observation WHERE type <> 'Temperature'"
    )
    assert other_readings == {str(n) for n in range(90, 140)}
    assert fetch_distinct("unit FROM observation") == {"mmHg", "bpm", "°C"}
    assert fetch_distinct("status FROM medication_request") == {
        "active",
        "completed",
        "cancelled",
    }
    dosages = fetch_distinct("dosage FROM medication_request")
    amounts = {
        int(re.fullmatch(r"(\d+)mg (once|twice) daily", text)[1]) for text in dosages
    }
    assert amounts == set(range(5, 505))


def test_starter_sampling_is_uniform_and_independent(starter):
    requests = connect_duckdb(starter).sql(
        "SELECT practitioner_id, medication_name FROM medication_request"
    )
    pair_counts = Counter(requests.fetchall())
    assert len(pair_counts) == 20
    # The chi-square critical value for 19 degrees of freedom at p = 0.001 is about 44.
    assert sum((count - 450) ** 2 / 450 for count in pair_counts.values()) < 44


def test_generate_table_is_deterministic_per_seed_without_shuffle(spark):
    first_df, same_seed_df, other_seed_df = (
        starter_data.generate_table(spark, ENCOUNTER, Sizes(), seed, NOW)
        for seed in (1, 1, 2)
    )
    assert (
        rows_of(first_df) == rows_of(same_seed_df.coalesce(1)) != rows_of(other_seed_df)
    )
    assert "Exchange" not in get_physical_plan(first_df)


def test_table_sizes_rejects_empty_parent_table():
    with pytest.raises(ValueError, match="at least one practitioner"):
        Sizes(practitioner=0)


def test_seed_load_assigns_row_indexes_and_valid_foreign_keys(spark, data_root):
    folder = str(data_root / "sf0.001")
    [(patient_count,)] = (
        connect_duckdb(folder).sql("SELECT count(DISTINCT id) FROM patient").fetchall()
    )
    seed_rows = clinical_seed_load(spark, folder).collect()
    table_by_id = {row.id: row.table_name for row in seed_rows}
    assert len(table_by_id) == len(seed_rows)
    assert all(str(UUID(row.id, version=4)) == row.id for row in seed_rows)
    expected_by_table = {
        "patient": (1, "Patient", None, None, starter_data.GENDERS),
        "practitioner": (0.5, "Practitioner", None, None, starter_data.SPECIALTIES),
        "encounter": (
            1.5,
            "Reason",
            "patient",
            "practitioner",
            starter_data.ENCOUNTER_STATUSES,
        ),
        "observation": (
            2,
            None,
            "patient",
            "encounter",
            starter_data.OBSERVATION_TYPES,
        ),
        "medication_request": (
            1,
            None,
            "patient",
            "practitioner",
            starter_data.MEDICATIONS,
        ),
    }
    for name, (
        factor,
        label_prefix,
        parent,
        other_parent,
        categories,
    ) in expected_by_table.items():
        rows = [row for row in seed_rows if row.table_name == name]
        assert sorted(row.row_index for row in rows) == list(
            range(int(patient_count * factor + 0.5))
        )
        assert {row.category for row in rows} == set(categories)
        for row in rows:
            assert row.label == (label_prefix and f"{label_prefix} {row.row_index}")
            assert (
                table_by_id.get(row.patient_id),
                table_by_id.get(row.other_parent_id),
            ) == (parent, other_parent)

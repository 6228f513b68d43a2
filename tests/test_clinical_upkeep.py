"""Tests for incremental delivery loads and patient merging. All records are synthetic."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from chartwork.clinical import deliveries, reports
from chartwork.clinical.linkage import patient_identity_clusters
from chartwork.clinical.merging import merge_patient_records
from chartwork.model.clinical import (
    CLINICAL_TABLES,
    ENCOUNTER,
    MEDICATION_REQUEST,
    OBSERVATION,
    PATIENT,
)
from chartwork.operators.inserts import validate_and_append
from chartwork.sources.tables import read_table, read_tables
from tests.support import (
    NOW,
    get_file_stats,
    create_table_df,
    sort_rows,
    rows_of,
    run_with_crashes,
    write_source_tables,
)


def test_orphan_records_are_deferred_and_ids_match_case_insensitively(
    spark, tmp_path, output
):
    initial_source = write_source_tables(
        tmp_path / "start", patient=[{"id": "Old", "identifier": "1", "name": None}]
    )
    first_delivery = write_source_tables(
        tmp_path / "first",
        patient=[
            {"id": "OLD", "identifier": "2"},
            {"id": "BAD", "identifier": "3", "name": None},
        ],
        encounter=[
            {"id": "E1", "patient_id": "oLD"},
            *[{"id": "E2", "patient_id": "NEW"}] * 2,
        ],
        observation=[
            {"id": "O1", "patient_id": "OLD", "encounter_id": "E2"},
            {"id": "O2", "patient_id": "BAD"},
        ],
    )
    second_delivery = write_source_tables(
        tmp_path / "second",
        patient=[{"id": "New", "identifier": "3"}, {"id": "LATE", "identifier": "2"}],
        encounter=[{"id": "e2", "patient_id": "old"}],
    )
    deliveries.init_store(read_tables(spark, initial_source, *CLINICAL_TABLES), output)

    def load_batches():
        deliveries.load_delivery(spark, output, first_delivery, 1)
        parents = read_tables(spark, output, *CLINICAL_TABLES)
        validate_and_append(
            create_table_df(spark, ENCOUNTER, "patient_id", ("old",)),
            ENCOUNTER,
            output,
            2,
            NOW,
            parents,
        )
        deliveries.load_delivery(spark, output, second_delivery, 3)

    _, published = run_with_crashes(load_batches)
    assert len(published) == len(set(published))
    assert rows_of(deliveries.delivery_outcomes(spark, output)) == [
        ("encounter", "E1", 1, "inserted", "e1", 1),
        ("encounter", "E2", 1, "inserted", "e2", 3),
        ("encounter", "e2", 3, "duplicate", None, None),
        ("observation", "O1", 1, "inserted", "o1", 3),
        ("observation", "O2", 1, "waiting", None, None),
        ("patient", "BAD", 1, "missing_value", None, None),
        ("patient", "LATE", 3, "duplicate", None, None),
        ("patient", "New", 3, "inserted", "new", 3),
        ("patient", "OLD", 1, "duplicate", None, None),
    ]
    assert (
        reports.patient_encounters(read_table(spark, output, ENCOUNTER), "NEW").count()
        == 1
    )
    assert (
        reports.patient_observations(
            read_table(spark, output, OBSERVATION), "Old"
        ).count()
        == 1
    )
    stats_before = get_file_stats(output)
    load_batches()
    assert get_file_stats(output) == stats_before
    for used_batch_id in (0, 1):
        with pytest.raises(FileExistsError, match="another run"):
            deliveries.load_delivery(spark, output, second_delivery, used_batch_id)
    for used_batch_id in (2, 3):
        with pytest.raises(FileExistsError, match="another run"):
            validate_and_append(
                read_table(spark, first_delivery, ENCOUNTER),
                ENCOUNTER,
                output,
                used_batch_id,
                NOW,
            )


@pytest.mark.parametrize("data", ["typical", "awkward"])
def test_merge_patient_records_matches_python_reference(spark, request, output, data):
    folder = request.getfixturevalue(data)
    patients_df = read_table(spark, folder, PATIENT)
    clusters = defaultdict(list)
    cluster_by_patient = dict(
        rows_of(patient_identity_clusters(patients_df), "patient_id cluster_id")
    )
    for row in sorted(
        set(patients_df.collect()),
        key=lambda row: (row.created_at or datetime.max, row.id),
    ):
        clusters[cluster_by_patient[row.id]].append(row)
    survivor_by_id = {row.id: rows[0].id for rows in clusters.values() for row in rows}
    assert len(clusters) < len(survivor_by_id)

    result_df, published = run_with_crashes(
        lambda: merge_patient_records(spark, folder, output)
    )
    assert len(published) == len(set(published))
    assert dict(rows_of(spark.read.parquet(f"{output}/survivors"))) == survivor_by_id
    child_counts = []
    for table in (ENCOUNTER, OBSERVATION, MEDICATION_REQUEST):
        records = set(read_table(spark, folder, table).collect())
        remapped_rows = [
            (key, survivor_by_id.get(patient_id, patient_id), *rest)
            for key, patient_id, *rest in records
        ]
        assert rows_of(read_table(spark, output, table)) == sort_rows(remapped_rows)
        child_counts.append(Counter(patient_id for _, patient_id, *_ in remapped_rows))

    def merge_cluster(rows):
        values = (
            next((value for value in column if value is not None), None)
            for column in zip(*rows)
        )
        return *values, len(rows), *(counts[rows[0].id] for counts in child_counts)

    assert rows_of(result_df) == sort_rows(map(merge_cluster, clusters.values()))

"""Merge duplicate patient records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, min_by, struct, when

from chartwork.clinical.linkage import patient_identity_clusters
from chartwork.model.clinical import (
    ENCOUNTER,
    MEDICATION_REQUEST,
    OBSERVATION,
    PATIENT,
    PRACTITIONER,
)
from chartwork.operators.joins import lookup_join, salted_join_condition
from chartwork.session import run_concurrently
from chartwork.sources.output import JobOutput
from chartwork.sources.tables import read_tables

_CHILD_COUNT_COLUMNS = {
    ENCOUNTER: "encounter_count",
    OBSERVATION: "observation_count",
    MEDICATION_REQUEST: "request_count",
}


def choose_survivors(patient: DataFrame) -> DataFrame:
    """Map each ``patient_id`` to its ``survivor_id``, the earliest registered record for the same person."""
    registrations = patient.select("id", "created_at").distinct()
    members = registrations.join(
        patient_identity_clusters(patient).withColumnRenamed("patient_id", "id"), "id"
    )
    survivors = members.groupBy("cluster_id").agg(
        min_by("id", _registration_order()).alias("survivor_id")
    )
    return lookup_join(members, survivors, "cluster_id").select(
        col("id").alias("patient_id"), "survivor_id"
    )


def merged_patients(patient: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return one row per survivor, taking each column's first non-null value in registration order."""
    agg_exprs = [
        min_by(col_name, when(col(col_name).isNotNull(), _registration_order())).alias(
            col_name
        )
        for col_name in PATIENT.columns[1:]
    ]
    joined_df = patient.distinct().join(
        survivors.withColumnRenamed("patient_id", "id"), "id"
    )
    return (
        joined_df.groupBy("survivor_id")
        .agg(*agg_exprs)
        .withColumnRenamed("survivor_id", "id")
    )


def moved_records(child: DataFrame, moves: DataFrame) -> DataFrame:
    """Deduplicate child records and remap each ``patient_id`` listed in ``moves`` to its survivor ID."""
    join_condition = salted_join_condition("patient_id", "merged_id", own_key="id")
    joined_df = child.distinct().join(
        moves.withColumnRenamed("patient_id", "merged_id"), join_condition, "left"
    )
    return joined_df.withColumn(
        "patient_id", coalesce("survivor_id", "patient_id")
    ).select(child.columns)


def merge_patient_records(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the clinical tables with one patient record per person; return the patients with record counts.

    The ``survivors`` output maps every original ID to its survivor ID. The practitioner table is shared
    with the source. An interrupted run resumes by writing only the missing tables.
    """
    job = JobOutput.claim(spark, output, "patient-merge", source=source)
    tables = read_tables(spark, source, PATIENT, *_CHILD_COUNT_COLUMNS)
    survivors = job.write("survivors", partial(choose_survivors, tables["patient"]))
    id_mapping = job.write(
        "moves", lambda: survivors.filter("patient_id <> survivor_id")
    )
    builders = {
        PATIENT: partial(merged_patients, tables["patient"], survivors),
        **{
            table: partial(moved_records, tables[table.name], id_mapping)
            for table in _CHILD_COUNT_COLUMNS
        },
    }
    patients, *child_dfs = run_concurrently(
        spark, [partial(job.write_table, *item) for item in builders.items()]
    )
    job.share_table(PRACTITIONER, source)

    patients = patients.withColumnRenamed("id", "patient_id")
    count_inputs = {
        "record_count": survivors.select(col("survivor_id").alias("patient_id"))
    }
    for count_col, df in (
        count_inputs | dict(zip(_CHILD_COUNT_COLUMNS.values(), child_dfs))
    ).items():
        counts = df.groupBy("patient_id").agg(count("*").alias(count_col))
        patients = patients.join(counts, "patient_id", "left").fillna(0, count_col)
    return patients


def _registration_order() -> Column:
    """Return a sort key that orders patient records by ``created_at`` (nulls last), then ``id``."""
    return struct(col("created_at").isNull(), "created_at", "id")

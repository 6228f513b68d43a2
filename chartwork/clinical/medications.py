"""Prescription analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    when,
)

from chartwork.functions.values import parse_daily_dose_mg
from chartwork.operators.groups import (
    first_per_group,
    drop_null_rows,
    select_distinct_records,
    top_n_per_group,
)
from chartwork.operators.joins import lookup_join, asof_join
from chartwork.operators.overlap import find_overlapping_pairs


def request_prior_encounter(
    medication_request: DataFrame, encounter: DataFrame
) -> DataFrame:
    """Join each request to the patient's latest encounter as of the request's creation time, if any."""
    requests = select_distinct_records(
        medication_request,
        "patient_id",
        "practitioner_id",
        col("created_at").alias("time"),
    )
    encounters = encounter.select(
        "id", "patient_id", "practitioner_id", col("encounter_date").alias("time")
    )
    deduped_encounters = first_per_group(encounters, ["patient_id", "time"], ["id"])
    same_practitioner = coalesce(
        col("practitioner_id") == col("visit.practitioner_id"), lit(False)
    )
    return asof_join(
        requests, deduped_encounters, "patient_id", "time", "id", "visit"
    ).select(
        col("id").alias("request_id"),
        "patient_id",
        col("visit.id").alias("encounter_id"),
        col("visit.time").alias("encounter_date"),
        datediff("time", "visit.time").alias("days_since"),
        when(col("visit").isNotNull(), same_practitioner).alias("same_practitioner"),
    )


def top_medications_by_specialty(
    medication_request: DataFrame, practitioner: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each specialty's most prescribed medications and their share of its requests."""
    specialties = select_distinct_records(
        drop_null_rows(practitioner, "specialty"), "specialty"
    )
    counts_by_prescriber = (
        drop_null_rows(medication_request, "practitioner_id", "medication_name")
        .groupBy("practitioner_id", "medication_name")
        .agg(count_distinct("id").alias("requests"))
        .withColumnRenamed("practitioner_id", "id")
    )
    medication_counts = (
        lookup_join(counts_by_prescriber, specialties, "id", "inner")
        .groupBy("specialty", "medication_name")
        .agg(
            F.sum("requests").alias("request_count"),
            count("*").alias("prescriber_count"),
        )
    )
    specialty_totals = medication_counts.groupBy("specialty").agg(
        F.sum("request_count").alias("total")
    )
    order_by = [desc("request_count"), "medication_name"]
    return (
        top_n_per_group(medication_counts, ["specialty"], order_by, top_n)
        .join(specialty_totals, "specialty")
        .select(
            "specialty",
            "place",
            "medication_name",
            "request_count",
            "prescriber_count",
            (col("request_count") / col("total")).alias("share"),
        )
    )


def medication_daily_dose(medication_request: DataFrame) -> DataFrame:
    """Sum the daily dose in milligrams across active requests, per patient and medication.

    Dosages that cannot be parsed are counted in ``unreadable_count`` and excluded from the sum.
    """
    group_cols = ["patient_id", "medication_name"]
    active_df = drop_null_rows(medication_request, *group_cols).filter(
        col("status") == "active"
    )
    return (
        select_distinct_records(
            active_df,
            *group_cols,
            "practitioner_id",
            parse_daily_dose_mg("dosage").alias("dose"),
        )
        .groupBy(group_cols)
        .agg(
            F.sum("dose").cast("decimal(18,3)").alias("daily_mg"),
            count("*").alias("request_count"),
            count_if(col("dose").isNull()).alias("unreadable_count"),
            count_distinct("practitioner_id").alias("prescriber_count"),
        )
    )


def medication_pairs(medication_request: DataFrame, min_patients: int = 3) -> DataFrame:
    """Find medication pairs prescribed to the same patients; ``lift`` > 1 means above-chance co-occurrence."""
    valid_requests = drop_null_rows(medication_request, "patient_id", "medication_name")
    total_patients = valid_requests.agg(count_distinct("patient_id")).scalar()
    expected_count = col("groups_a").cast("double") * col("groups_b") / total_patients
    return find_overlapping_pairs(
        valid_requests, "medication_name", "patient_id", min_patients
    ).select(
        col("item_a").alias("medication_a"),
        col("item_b").alias("medication_b"),
        col("shared").alias("patient_count"),
        (col("shared") / expected_count).alias("lift"),
    )


def frequent_prescriptions(
    medication_request: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return medication and dosage text combinations found in at least 1/``support_denominator`` of requests.

    Deduplication dominates the cost. After it, an exact count is as cheap as a sketch,
    so ``request_estimate`` is exact.
    """
    group_cols = ["medication_name", "dosage"]
    counts = (
        select_distinct_records(
            drop_null_rows(medication_request, *group_cols), *group_cols
        )
        .groupBy(group_cols)
        .agg(count("*").alias("request_estimate"))
    )
    total_requests = counts.agg(F.sum("request_estimate")).scalar()
    return counts.filter(
        col("request_estimate") * support_denominator >= total_requests
    )

"""Practitioner-level analytics: workload, shared patients and handovers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, nullif, when

from chartwork.functions.dates import month_index, month_label
from chartwork.operators.groups import drop_null_rows, select_distinct_records
from chartwork.operators.joins import lookup_join
from chartwork.operators.ordered import last_non_null_preceding, add_running_aggregates
from chartwork.operators.overlap import find_overlapping_pairs
from chartwork.operators.pagerank import pagerank
from chartwork.sources.scratch import materialize


def practitioner_monthly_workload(
    encounter: DataFrame, medication_request: DataFrame, practitioner: DataFrame
) -> DataFrame:
    """Count encounters, cancellations, patients, new patients and requests per known practitioner and month."""
    group_keys = ["practitioner_id", "month"]
    encounters = select_distinct_records(
        drop_null_rows(encounter, "practitioner_id", "encounter_date"),
        "practitioner_id",
        "patient_id",
        month_index("encounter_date").alias("month"),
        (col("status") == "cancelled").alias("is_cancelled"),
    )
    # Each window partition has at most one row per month.
    first_month = F.min("month").over(
        Window.partitionBy("practitioner_id", "patient_id")
    )
    encounter_counts = (
        encounters.groupBy(*group_keys, "patient_id")
        .agg(count("*").alias("visits"), count_if("is_cancelled").alias("cancelled"))
        .withColumn("new_patient", when(col("month") == first_month, col("patient_id")))
        .groupBy(group_keys)
        .agg(
            F.sum("visits").alias("encounter_count"),
            F.sum("cancelled").alias("cancelled_count"),
            count("patient_id").alias("patient_count"),
            count("new_patient").alias("new_patient_count"),
        )
    )
    request_counts = (
        drop_null_rows(medication_request, "practitioner_id", "created_at")
        .groupBy("practitioner_id", month_index("created_at").alias("month"))
        .agg(count_distinct("id").alias("request_count"))
    )
    workload = encounter_counts.join(request_counts, group_keys, "full").fillna(0)
    practitioners = select_distinct_records(
        practitioner, "specialty"
    ).withColumnRenamed("id", "practitioner_id")
    return lookup_join(workload, practitioners, "practitioner_id", "inner").select(
        "practitioner_id",
        month_label(col("month")).alias("month"),
        "specialty",
        *workload.columns[len(group_keys) :],
    )


def practitioner_shared_patients(
    encounter: DataFrame, min_patients: int = 2
) -> DataFrame:
    """Return practitioner pairs with shared patients and the Jaccard similarity of their patient sets."""
    union_size = col("groups_a") + col("groups_b") - col("shared")
    return find_overlapping_pairs(
        encounter, "practitioner_id", "patient_id", min_patients
    ).select(
        col("item_a").alias("practitioner_a"),
        col("item_b").alias("practitioner_b"),
        col("shared").alias("shared_patients"),
        (col("shared") / union_size).alias("overlap"),
    )


def practitioner_handover_rank(encounter: DataFrame) -> DataFrame:
    """Compute each practitioner's PageRank centrality in the patient handover graph.

    A handover is two consecutive encounters of a patient with different practitioners.
    """
    required_cols = ["patient_id", "practitioner_id", "encounter_date"]
    encounters = add_running_aggregates(
        select_distinct_records(
            drop_null_rows(encounter, *required_cols), *required_cols
        ),
        ["patient_id"],
        ["encounter_date", "id"],
        previous=last_non_null_preceding(col("practitioner_id")),
    )
    # Rows with a null source are not handovers, but they keep every practitioner in the graph.
    source = nullif("previous", "practitioner_id")
    edges = materialize(
        encounters.select(
            source.alias("source"), col("practitioner_id").alias("target")
        )
        .groupBy("source", "target")
        .agg(count("source").alias("weight"))
    )
    endpoints_expr = "stack(2, target, weight, 0L, source, 0L, weight) AS (node, received, passed_on)"
    handover_counts = (
        drop_null_rows(edges.selectExpr(endpoints_expr), "node")
        .groupBy("node")
        .agg(
            F.sum("received").alias("handovers_in"),
            F.sum("passed_on").alias("handovers_out"),
        )
    )
    scores = pagerank(handover_counts.select("node"), drop_null_rows(edges, "source"))
    return handover_counts.join(scores, "node").withColumnRenamed(
        "node", "practitioner_id"
    )

"""Patient record linkage and care network detection using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count, explode, lit

from chartwork.functions.values import normalize_text
from chartwork.operators.components import cluster_by_shared_values
from chartwork.operators.groups import drop_null_rows
from chartwork.operators.joins import lookup_join
from chartwork.sources.scratch import materialize


def patient_identity_clusters(patient: DataFrame) -> DataFrame:
    """Cluster patient records by person, using the smallest patient ID as the cluster ID.

    Records match on identifier, on telecom, or on both name and birth date, ignoring case and
    leading or trailing spaces. Null and blank values never match.
    """
    match_keys = array(
        concat(lit("identifier "), normalize_text("identifier")),
        concat(lit("telecom "), normalize_text("telecom")),
        concat(col("birth_date").cast("string"), lit(" "), normalize_text("name")),
    )
    patient_id = col("id").alias("patient_id")
    patient_keys = drop_null_rows(
        patient.select(patient_id, explode(match_keys).alias("trait")), "trait"
    )
    members = materialize(cluster_by_shared_values(patient_keys, "patient_id", "trait"))
    clusters = members.groupBy("component").agg(
        F.min("patient_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return (
        patient.select(patient_id)
        .distinct()
        .join(lookup_join(members, clusters, "component"), "patient_id", "left")
        .select(
            "patient_id",
            coalesce("cluster_id", "patient_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def care_network_components(
    encounter: DataFrame, medication_request: DataFrame
) -> DataFrame:
    """Find connected components of the encounter and prescription graph, keyed by smallest practitioner ID.

    Patients act only as links between practitioners, which keeps the graph small during iteration.
    """
    edge_cols = ["patient_id", "practitioner_id"]
    raw_edges = encounter.select(edge_cols).unionByName(
        medication_request.select(edge_cols)
    )
    edges = materialize(drop_null_rows(raw_edges, *edge_cols).distinct())
    components = cluster_by_shared_values(edges, "practitioner_id", "patient_id")
    # A patient's practitioners all share a component, so count the patient under only one of them.
    patient_counts = (
        edges.groupBy("patient_id")
        .agg(F.min("practitioner_id").alias("practitioner_id"))
        .groupBy("practitioner_id")
        .agg(count("*").alias("patients"))
    )
    return (
        edges.groupBy("practitioner_id")
        .agg(count("*").alias("links"))
        .join(patient_counts, "practitioner_id", "left")
        .join(components, "practitioner_id", "left")
        .groupBy(coalesce("component", "practitioner_id").alias("network"))
        .agg(
            F.min("practitioner_id").alias("network_id"),
            count("*").alias("practitioner_count"),
            F.sum("patients").alias("patient_count"),
            F.sum("links").alias("link_count"),
        )
        .drop("network")
    )

"""The ten standard clinical reports, and the job that writes them all."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc_nulls_last,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_add,
)

from chartwork.functions.dates import month_index, month_label
from chartwork.functions.values import rounded_ratio
from chartwork.model.clinical import CLINICAL_TABLES, ENCOUNTER, MEDICATION_REQUEST
from chartwork.model.table import Table
from chartwork.operators.groups import (
    first_per_group,
    drop_null_rows,
    select_distinct_records,
    top_n_per_group,
)
from chartwork.operators.joins import lookup_join
from chartwork.session import run_concurrently
from chartwork.sources.output import JobOutput
from chartwork.sources.tables import read_tables, union_all


def active_patients(patient: DataFrame) -> DataFrame:
    """Return active patients, excluding those whose ``active`` flag is null."""
    return patient.filter("active").distinct()


def patient_encounters(encounter: DataFrame, patient_id: str) -> DataFrame:
    """Return one patient's encounters. The ``patient_id`` argument is case-insensitive."""
    filtered = encounter.filter(col("patient_id") == patient_id.lower())
    return select_distinct_records(
        filtered, "patient_id", "status", "encounter_date"
    ).drop("id")


def patient_observations(observation: DataFrame, patient_id: str) -> DataFrame:
    """Return one patient's observations. The ``patient_id`` argument is case-insensitive."""
    filtered = observation.filter(col("patient_id") == patient_id.lower())
    observations = select_distinct_records(
        filtered, "patient_id", "type", "value", "unit", "recorded_at"
    ).drop("id")
    return observations.withColumnsRenamed(
        {"type": "observation_type", "recorded_at": "recorded_date"}
    )


def latest_encounters(encounter: DataFrame) -> DataFrame:
    """Return each patient's latest encounter. Null dates sort last; ties go to the smallest id."""
    newest_first = [desc_nulls_last("encounter_date"), "id"]
    latest = first_per_group(
        drop_null_rows(encounter, "patient_id"), ["patient_id"], newest_first
    )
    return latest.select("patient_id", "encounter_date", "status")


def multi_practitioner_patients(encounter: DataFrame, more_than: int = 1) -> DataFrame:
    """Return patients whose distinct practitioner count exceeds ``more_than``."""
    return (
        drop_null_rows(encounter, "patient_id", "practitioner_id")
        .groupBy("patient_id")
        .agg(count_distinct("practitioner_id").alias("practitioners"))
        .filter(col("practitioners") > more_than)
        .select("patient_id")
    )


def top_medications(medication_request: DataFrame, count: int = 3) -> DataFrame:
    """Return the most prescribed medications with their rank as ``place``, breaking ties by name."""
    top_n = (
        select_distinct_records(
            drop_null_rows(medication_request, "medication_name"), "medication_name"
        )
        .groupBy("medication_name")
        .agg((-F.count("*")).alias("rank"))
        .orderBy("rank", "medication_name")
        .limit(count)
    )
    sorted_medications = sort_array(collect_list(struct("rank", "medication_name")))
    return (
        top_n.agg(sorted_medications["medication_name"].alias("names"))
        .select(posexplode("names").alias("place", "medication_name"))
        .withColumn("place", col("place") + 1)
    )


def non_prescribers(
    practitioner: DataFrame, medication_request: DataFrame, wide: bool = False
) -> DataFrame:
    """Return practitioners with no medication requests.

    ``wide`` adds the request columns, all null, for consumers that expect an outer join's schema.
    """
    unmatched = _find_unreferenced_parents(
        practitioner, medication_request, "practitioner_id"
    )
    return (
        _with_null_columns(unmatched, MEDICATION_REQUEST, "request")
        if wide
        else unmatched
    )


def avg_encounters(encounter: DataFrame) -> DataFrame:
    """Return the mean encounter count of patients with any, both truncated and rounded to two decimals."""
    totals = (
        select_distinct_records(drop_null_rows(encounter, "patient_id"), "patient_id")
        .groupBy("patient_id")
        .count()
        .agg(F.sum("count").alias("encounters"), F.count("*").alias("patients"))
    )
    mean = rounded_ratio(col("encounters"), col("patients"), "decimal(18,2)")
    return totals.select(
        expr("encounters div nullif(patients, 0)").alias("average_num_encounter"),
        mean.alias("average_two_decimals"),
    )


def requests_without_encounter(
    patient: DataFrame,
    medication_request: DataFrame,
    encounter: DataFrame,
    wide: bool = False,
) -> DataFrame:
    """Return the requests of registered patients with no encounters, joined to the patient record.

    ``wide`` adds the encounter columns, all null, for consumers that expect an outer join's schema.
    """
    requests = medication_request.select(
        col("patient_id").alias("id"),
        *(col(name).alias(f"request_{name}") for name in medication_request.columns),
    )
    joined = lookup_join(
        requests,
        _find_unreferenced_parents(patient, encounter, "patient_id"),
        "id",
        "inner",
    ).distinct()
    joined = joined.select(*patient.columns, *requests.columns[1:])
    return _with_null_columns(joined, ENCOUNTER, "encounter") if wide else joined


def patients_prescribed_without_encounter(
    patient: DataFrame, medication_request: DataFrame, encounter: DataFrame
) -> DataFrame:
    """Return one row for each patient in :func:`requests_without_encounter`."""
    prescribed_patient_ids = medication_request.select(
        col("patient_id").alias("id")
    ).distinct()
    return _find_unreferenced_parents(patient, encounter, "patient_id").join(
        prescribed_patient_ids, "id", "left_semi"
    )


def cohort_retention(encounter: DataFrame, months: int = 6) -> DataFrame:
    """Count patients who returned within ``months`` calendar months, by month of first encounter.

    Only each patient's two earliest distinct timestamps affect the result, so the rest are dropped.
    """
    encounter_times = drop_null_rows(encounter, "patient_id", "encounter_date").select(
        "patient_id", "encounter_date"
    )
    first_ts = F.min("encounter_date")
    second_ts = F.max("encounter_date")
    is_retained = (second_ts > first_ts) & (
        second_ts <= timestamp_add("MONTH", lit(months), first_ts)
    )
    return (
        top_n_per_group(
            encounter_times.distinct(), ["patient_id"], ["encounter_date"], 2
        )
        .groupBy("patient_id")
        .agg(month_index(first_ts).alias("cohort"), is_retained.alias("returned"))
        .filter("returned")
        .groupBy("cohort")
        .count()
        .select(
            month_label(col("cohort")).alias("first_encounter_date_month"),
            col("count").alias("continuous_visitor_patients"),
        )
    )


def write_reports(
    spark: SparkSession, source: str, output: str, patient_id: str
) -> DataFrame:
    """Write each of the ten reports to its own directory and return their row counts.

    An interrupted run can be resumed; only the missing reports are written.
    """
    job = JobOutput.claim(
        spark, output, "clinical-reports", source=source, patient_id=patient_id.lower()
    )
    tables = read_tables(spark, source, *CLINICAL_TABLES)
    patient, practitioner, encounter, observation, requests = tables.values()
    reports = [
        partial(active_patients, patient),
        partial(patient_encounters, encounter, patient_id),
        partial(patient_observations, observation, patient_id),
        partial(latest_encounters, encounter),
        partial(multi_practitioner_patients, encounter),
        partial(top_medications, requests),
        partial(non_prescribers, practitioner, requests),
        partial(avg_encounters, encounter),
        partial(requests_without_encounter, patient, requests, encounter),
        partial(cohort_retention, encounter),
    ]

    def write_report(report: partial) -> DataFrame:
        name = report.func.__name__
        report_df = job.write(name, report)
        return report_df.select(
            lit(name).alias("report"), F.count("*").alias("row_count")
        )

    return union_all(
        run_concurrently(spark, [partial(write_report, report) for report in reports])
    )


def _find_unreferenced_parents(
    parent: DataFrame, child: DataFrame, foreign_key: str
) -> DataFrame:
    """Return parent records that no child references. The anti join reuses the deduplication shuffles."""
    referenced_ids = child.select(col(foreign_key).alias("id")).distinct()
    return parent.dropDuplicates(["id"]).join(referenced_ids, "id", "left_anti")


def _with_null_columns(df: DataFrame, table: Table, prefix: str) -> DataFrame:
    return df.withColumns(
        {f"{prefix}_{f.name}": lit(None).cast(f.type) for f in table.fields}
    )

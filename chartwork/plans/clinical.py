"""Entry points for running clinical loads and reports on a data directory."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from chartwork.clinical import (
    linkage,
    load,
    medications,
    merging,
    observations,
    patients,
    practitioners,
    reports,
    starter_data,
)
from chartwork.model.clinical import (
    ENCOUNTER,
    MEDICATION_REQUEST,
    OBSERVATION,
    PATIENT,
    PRACTITIONER,
)
from chartwork.plans.parameters import CATCH_ALL_PATIENT_ID, LOAD_TIME, SEED
from chartwork.sources.catalog import derive_database_name
from chartwork.sources.scratch import new_scratch_path
from chartwork.sources.tables import read_table, read_tables


def clinical_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five extracts into clean tables and return each record's outcome."""
    output_dir = new_scratch_path(spark, "clinical-load")
    return load.load_extracts(
        spark, data_dir, output_dir, derive_database_name("clinical", output_dir)
    )


def clinical_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate linked seed data for the number of patients in ``data_dir``."""
    patient_count = read_table(spark, data_dir, PATIENT).select("id").distinct().count()
    sizes = starter_data.Sizes.for_patients(patient_count)
    output_dir = new_scratch_path(spark, "starter-data")
    return starter_data.write_starter_data(spark, output_dir, sizes, SEED, LOAD_TIME)


def patient_record_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate patient records and return each surviving record with its counts."""
    return merging.merge_patient_records(
        spark, data_dir, new_scratch_path(spark, "patient-merge")
    )


def clinical_report_run(
    spark: SparkSession, data_dir: str, patient_id: str = CATCH_ALL_PATIENT_ID
) -> DataFrame:
    """Write the ten standard reports and return the row count of each."""
    return reports.write_reports(
        spark, data_dir, new_scratch_path(spark, "reports"), patient_id
    )


def active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all active patients."""
    return reports.active_patients(read_table(spark, data_dir, PATIENT))


def patient_encounters(
    spark: SparkSession, data_dir: str, patient_id: str = CATCH_ALL_PATIENT_ID
) -> DataFrame:
    """Return one patient's encounters, defaulting to the catch-all patient."""
    return reports.patient_encounters(
        read_table(spark, data_dir, ENCOUNTER), patient_id
    )


def patient_observations(
    spark: SparkSession, data_dir: str, patient_id: str = CATCH_ALL_PATIENT_ID
) -> DataFrame:
    """Return one patient's observations, defaulting to the catch-all patient."""
    return reports.patient_observations(
        read_table(spark, data_dir, OBSERVATION), patient_id
    )


def latest_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's most recent encounter."""
    return reports.latest_encounters(read_table(spark, data_dir, ENCOUNTER))


def multi_practitioner_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients seen by more than one practitioner."""
    return reports.multi_practitioner_patients(read_table(spark, data_dir, ENCOUNTER))


def top_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most prescribed medications."""
    return reports.top_medications(read_table(spark, data_dir, MEDICATION_REQUEST))


def non_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the practitioners who have never written a prescription."""
    tables = read_tables(spark, data_dir, PRACTITIONER, MEDICATION_REQUEST)
    return reports.non_prescribers(**tables)


def avg_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean encounter count among patients with at least one encounter."""
    return reports.avg_encounters(read_table(spark, data_dir, ENCOUNTER))


def requests_without_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prescriptions of patients who have no encounters."""
    tables = read_tables(spark, data_dir, PATIENT, MEDICATION_REQUEST, ENCOUNTER)
    return reports.requests_without_encounter(**tables)


def patients_prescribed_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients who have a prescription but no encounters."""
    tables = read_tables(spark, data_dir, PATIENT, MEDICATION_REQUEST, ENCOUNTER)
    return reports.patients_prescribed_without_encounter(**tables)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the patients who returned within six months, by month of first encounter."""
    return reports.cohort_retention(read_table(spark, data_dir, ENCOUNTER))


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter, observation and prescription totals per patient."""
    tables = read_tables(
        spark, data_dir, PATIENT, ENCOUNTER, OBSERVATION, MEDICATION_REQUEST
    )
    return patients.patient_summary(**tables)


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each patient's records into one timeline with sequence numbers."""
    tables = read_tables(spark, data_dir, ENCOUNTER, OBSERVATION, MEDICATION_REQUEST)
    return patients.patient_timeline(**tables)


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each first-encounter cohort in each subsequent month."""
    return patients.cohort_retention_matrix(read_table(spark, data_dir, ENCOUNTER))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's episodes of care, separated by gaps of more than thirty days."""
    return patients.care_episodes(read_table(spark, data_dir, ENCOUNTER))


def lapsed_patients(
    spark: SparkSession, data_dir: str, as_of: date = LOAD_TIME.date()
) -> DataFrame:
    """Return the active patients on medication who have no recent encounter."""
    tables = read_tables(spark, data_dir, PATIENT, ENCOUNTER, MEDICATION_REQUEST)
    return patients.lapsed_patients(**tables, as_of=datetime.combine(as_of, time.min))


def encounter_demographic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters and patients by specialty, gender and age band, with subtotals."""
    tables = read_tables(spark, data_dir, ENCOUNTER, PATIENT, PRACTITIONER)
    return patients.encounter_demographic_totals(**tables)


def practitioner_monthly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters, patients and prescriptions per practitioner and month."""
    tables = read_tables(spark, data_dir, ENCOUNTER, MEDICATION_REQUEST, PRACTITIONER)
    return practitioners.practitioner_monthly_workload(**tables)


def practitioner_shared_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of practitioners with at least two patients in common."""
    return practitioners.practitioner_shared_patients(
        read_table(spark, data_dir, ENCOUNTER)
    )


def practitioner_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank practitioners by their centrality in the patient handover graph."""
    return practitioners.practitioner_handover_rank(
        read_table(spark, data_dir, ENCOUNTER)
    )


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's two most recent observations of each type."""
    return observations.latest_observations(read_table(spark, data_dir, OBSERVATION))


def observation_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly statistics per observation type and unit."""
    return observations.observation_value_stats(
        read_table(spark, data_dir, OBSERVATION)
    )


def observation_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that deviate by more than 20% from the mean of the previous five."""
    return observations.observation_trend_alerts(
        read_table(spark, data_dir, OBSERVATION)
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per observation type by month, by year and overall."""
    return observations.approx_distinct_patients(
        read_table(spark, data_dir, OBSERVATION)
    )


def approx_observation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per observation type and unit."""
    return observations.approx_observation_percentiles(
        read_table(spark, data_dir, OBSERVATION)
    )


def request_prior_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prescription to the encounter that preceded it."""
    tables = read_tables(spark, data_dir, MEDICATION_REQUEST, ENCOUNTER)
    return medications.request_prior_encounter(**tables)


def top_medications_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most prescribed medications per specialty."""
    tables = read_tables(spark, data_dir, MEDICATION_REQUEST, PRACTITIONER)
    return medications.top_medications_by_specialty(**tables)


def medication_daily_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's active daily dose per medication."""
    return medications.medication_daily_dose(
        read_table(spark, data_dir, MEDICATION_REQUEST)
    )


def medication_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of medications that co-occur for at least three patients."""
    return medications.medication_pairs(read_table(spark, data_dir, MEDICATION_REQUEST))


def approx_frequent_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medication and dosage combinations that account for at least 0.5% of requests."""
    return medications.frequent_prescriptions(
        read_table(spark, data_dir, MEDICATION_REQUEST)
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the patient records that belong to the same person."""
    return linkage.patient_identity_clusters(read_table(spark, data_dir, PATIENT))


def care_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the patient-practitioner graph."""
    tables = read_tables(spark, data_dir, ENCOUNTER, MEDICATION_REQUEST)
    return linkage.care_network_components(**tables)

"""Streaming jobs over a data directory.

Each job returns its output table after processing all available input. Pass ``output`` to resume
an earlier run, and ``interval`` to keep the query running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartwork.model.clinical import ENCOUNTER, MEDICATION_REQUEST, OBSERVATION, PATIENT
from chartwork.model.tracker import FACT_STATUS_CHANGE, PERSON_FEED, STATUS_FEED
from chartwork.sources.scratch import new_scratch_path
from chartwork.sources.tables import read_tables
from chartwork.streaming import clinical, tracker
from chartwork.streaming.runner import read_stream
from chartwork.tracker.star import read_star


def stream_observation_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest valid observations, appending each one only once."""
    stream = read_stream(spark, data_dir, OBSERVATION)
    parent_dfs = read_tables(spark, data_dir, PATIENT, ENCOUNTER).values()
    output = output or new_scratch_path(spark, "observation-ingest")
    return clinical.ingest_observations(stream, *parent_dfs, output, interval).result()


def stream_latest_encounters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each patient's latest encounter and visit counts."""
    stream = read_stream(spark, data_dir, ENCOUNTER)
    output = output or new_scratch_path(spark, "latest-encounters")
    return clinical.track_latest_encounters(stream, output, interval).result()


def stream_top_medications(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the three most prescribed medications per month."""
    stream = read_stream(spark, data_dir, MEDICATION_REQUEST)
    output = output or new_scratch_path(spark, "top-medications")
    return clinical.track_top_medications(stream, output, interval).result()


def stream_hourly_vitals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate each patient's vital signs by hour."""
    stream = read_stream(spark, data_dir, OBSERVATION)
    output = output or new_scratch_path(spark, "hourly-vitals")
    return clinical.track_hourly_vitals(stream, output, interval).result()


def stream_encounter_observations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join each encounter to its observations recorded within one day."""
    streams = [
        read_stream(spark, data_dir, table) for table in (ENCOUNTER, OBSERVATION)
    ]
    output = output or new_scratch_path(spark, "encounter-observations")
    return clinical.match_encounter_observations(*streams, output, interval).result()


def stream_status_audit_trail(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append new status log rows to the denormalized audit trail."""
    stream = read_stream(spark, data_dir, FACT_STATUS_CHANGE)
    star = read_star(spark, data_dir)
    output = output or new_scratch_path(spark, "audit-trail")
    return tracker.extend_audit_trail(stream, star, output, interval).result()


def stream_occurrence_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each occurrence's current status, treating completion as terminal."""
    stream = read_stream(spark, data_dir, STATUS_FEED)
    output = output or new_scratch_path(spark, "occurrence-state")
    return tracker.track_occurrence_states(stream, output, interval).result()


def stream_person_versions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track SCD Type 2 versions of each person's department and role, returning the expiry date as a string."""
    stream = read_stream(spark, data_dir, PERSON_FEED)
    output = output or new_scratch_path(spark, "person-versions")
    versions = tracker.track_person_versions(stream, output, interval).result()
    return versions.withColumn("expiry_date", col("expiry_date").cast("string"))

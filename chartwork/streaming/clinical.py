"""Streaming jobs over the clinical extracts. Each takes streaming DataFrames and an output directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    pmod,
    struct,
    timestamp_add,
    xxhash64,
)
from pyspark.sql.types import StructType

from chartwork.functions.dates import (
    hour_start,
    timestamp_ntz_literal,
    month_index,
    month_label,
)
from chartwork.functions.values import exact_mean, parse_plain_number
from chartwork.model.clinical import OBSERVATION
from chartwork.operators.groups import drop_null_rows, top_n_per_group
from chartwork.operators.joins import lookup_join
from chartwork.operators.screening import validate_foreign_keys, validate_values
from chartwork.sources.batches import AppendTable, UpsertTable
from chartwork.sources.journal import Journal
from chartwork.sources.output import batch_path, quarantine_path, write_with_quarantine
from chartwork.sources.scratch import cached
from chartwork.sources.tables import table_path
from chartwork.streaming.runner import RunningJob, claim_output, start_job

# Number of salt values used to spread a patient-practitioner pair's encounters across state store keys.
_SALT_BUCKETS = 1024


def ingest_observations(
    observation: DataFrame,
    patient: DataFrame,
    encounter: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> RunningJob:
    """Deduplicate observations, append valid ones and quarantine the rest. The parent tables are static."""
    claim_output(output_dir, "observation-ingest", observation)
    spark = observation.sparkSession
    target = AppendTable(spark, table_path(output_dir, OBSERVATION), OBSERVATION.schema)
    parent_tables = {"patient": patient, "encounter": encounter}

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_with_quarantine(
                spark,
                batch_path(target.path, batch_id),
                batch_path(quarantine_path(output_dir, OBSERVATION), batch_id),
                lambda: validate_foreign_keys(
                    validate_values(batch_df, OBSERVATION),
                    OBSERVATION,
                    parent_tables,
                    batch_df,
                ),
            )

    return start_job(
        observation.dropDuplicates(["id"]), append_batch, target, output_dir, interval
    )


def track_latest_encounters(
    encounter: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Maintain each patient's latest encounter, encounter count and distinct practitioner count.

    Patient-practitioner pairs are deduplicated before counting, so the aggregation state is one small row
    per patient. A salted first pass prevents a skewed pair from sending all its encounters to one task.
    """
    claim_output(output_dir, "latest-encounters", encounter)
    valid_df = drop_null_rows(encounter, "patient_id")
    # The minimum struct is the latest encounter, with null dates last and ties broken by smallest ID.
    age = timestamp_ntz_literal(datetime(1970, 1, 1)) - col("encounter_date")
    sort_key = struct(
        age.isNull().alias("undated"),
        age.alias("age"),
        "id",
        "encounter_date",
        "status",
    )
    encounters_df = (
        valid_df.select("id", "patient_id", sort_key.alias("visit"))
        .dropDuplicates(["id"])
        .drop("id")
    )
    salt = pmod(xxhash64("id"), _SALT_BUCKETS).alias("lane")
    salted_pairs_df = (
        drop_null_rows(valid_df, "practitioner_id")
        .select("patient_id", "practitioner_id", salt)
        .distinct()
    )
    distinct_pairs_df = salted_pairs_df.drop("lane").distinct()
    latest = F.min("visit")
    patient_summary_df = (
        encounters_df.unionByName(distinct_pairs_df, allowMissingColumns=True)
        .groupBy("patient_id")
        .agg(
            latest["id"].alias("encounter_id"),
            latest["encounter_date"].alias("encounter_date"),
            latest["status"].alias("status"),
            count("visit").alias("encounter_count"),
            count("practitioner_id").alias("practitioner_count"),
        )
    )
    path = f"{output_dir}/latest_encounters"
    table = UpsertTable(
        encounter.sparkSession, path, patient_summary_df.schema, ["patient_id"]
    )
    return start_job(patient_summary_df, table.upsert, table, output_dir, interval)


def track_top_medications(
    medication_request: DataFrame,
    output_dir: str,
    interval: str | None = None,
    top_n: int = 3,
) -> RunningJob:
    """Maintain the ``top_n`` most prescribed medications per month.

    Counts only increase, so only a month's previous top N and its updated counts need to be reranked.
    """
    claim_output(output_dir, "top-medications", medication_request)
    counts_df = (
        drop_null_rows(medication_request, "medication_name", "created_at")
        .select("id", month_index("created_at").alias("month"), "medication_name")
        .dropDuplicates(["id"])
        .groupBy("month", "medication_name")
        .agg(count("*").alias("request_count"))
        .withColumn("month", month_label(col("month")))
    )
    schema = StructType.fromDDL(
        "month string, place int, medication_name string, request_count bigint"
    )
    table = UpsertTable(
        medication_request.sparkSession,
        f"{output_dir}/top_medications",
        schema,
        ["month"],
    )

    def update_rankings(updates_df: DataFrame, batch_id: int) -> None:
        months_df = updates_df.select("month").distinct()
        previous_top_df = (
            table.read(before=batch_id)
            .drop("place")
            .join(months_df, "month", "left_semi")
        )
        candidates_df = (
            updates_df.unionByName(previous_top_df)
            .groupBy("month", "medication_name")
            .agg(F.max("request_count").alias("request_count"))
        )
        order_by = [desc("request_count"), "medication_name"]
        with cached(updates_df):
            table.upsert(
                top_n_per_group(candidates_df, ["month"], order_by, top_n), batch_id
            )

    return start_job(counts_df, update_rankings, table, output_dir, interval)


def track_hourly_vitals(
    observation: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Maintain statistics of numeric readings per patient, observation type, unit and clock hour."""
    claim_output(output_dir, "hourly-vitals", observation)
    readings_df = drop_null_rows(
        observation, "patient_id", "type", "unit", "recorded_at"
    ).select(
        "id",
        "patient_id",
        col("type").alias("observation_type"),
        "unit",
        hour_start("recorded_at").alias("hour_start"),
        parse_plain_number("value").alias("reading"),
    )
    key_columns = ["patient_id", "observation_type", "unit", "hour_start"]
    hourly_stats_df = (
        drop_null_rows(readings_df, "reading")
        .dropDuplicates(["id"])
        .groupBy(key_columns)
        .agg(
            count("*").alias("reading_count"),
            F.min("reading").cast("double").alias("min_value"),
            F.max("reading").cast("double").alias("max_value"),
            exact_mean("reading").alias("mean_value"),
        )
    )
    table = UpsertTable(
        observation.sparkSession,
        f"{output_dir}/hourly_vitals",
        hourly_stats_df.schema,
        key_columns,
    )
    return start_job(hourly_stats_df, table.upsert, table, output_dir, interval)


def match_encounter_observations(
    encounter: DataFrame,
    observation: DataFrame,
    output_dir: str,
    interval: str | None = None,
    within_hours: int = 24,
) -> RunningJob:
    """Join encounters to their observations recorded up to ``within_hours`` later, in any arrival order.

    A stream-stream join would keep every observation in state indefinitely and send all of an encounter's
    observations to one task. Instead, encounters are stored in a journal, and an observation is buffered
    only until its encounter arrives.
    """
    claim_output(output_dir, "encounter-observations", encounter, observation)
    spark = encounter.sparkSession
    encounters_df = drop_null_rows(encounter, "encounter_date").select(
        col("id").alias("encounter_id"),
        "patient_id",
        "practitioner_id",
        "encounter_date",
    )
    observations_df = drop_null_rows(
        observation, "encounter_id", "recorded_at"
    ).selectExpr(
        "id AS observation_id",
        "encounter_id",
        "type AS observation_type",
        "value",
        "recorded_at",
    )
    columns = [
        "observation_id",
        *encounters_df.columns,
        "observation_type",
        "value",
        "recorded_at",
    ]
    events_df = (
        encounters_df.unionByName(observations_df, allowMissingColumns=True)
        .select(columns)
        .dropDuplicates(["observation_id", "encounter_id"])
    )
    encounter_journal = Journal(
        spark, f"{output_dir}/known_encounters", encounters_df.schema, "encounter_id"
    )
    pending_journal = Journal(
        spark,
        f"{output_dir}/early_observations",
        observations_df.schema,
        "encounter_id",
    )
    target = AppendTable(
        spark, f"{output_dir}/encounter_observations", events_df.schema
    )
    window_end = timestamp_add("HOUR", lit(within_hours), "encounter_date")
    is_within_window = col("recorded_at").between(col("encounter_date"), window_end)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_encounters_df = batch_df.filter("observation_id IS NULL").select(
            encounters_df.columns
        )
        new_observations_df = drop_null_rows(batch_df, "observation_id").select(
            observations_df.columns
        )

        def join_encounters(df: DataFrame, how: str) -> DataFrame:
            return lookup_join(
                df,
                encounter_journal.rows_of(df, before=batch_id + 1),
                "encounter_id",
                how,
            )

        with cached(batch_df):
            encounter_journal.append(new_encounters_df, batch_id)
            # Encounters are deduplicated, so each buffered observation is matched only once.
            buffered_df = pending_journal.rows_of(new_encounters_df, before=batch_id)
            buffered_df = lookup_join(
                buffered_df, new_encounters_df, "encounter_id", "inner"
            )
            with cached(join_encounters(new_observations_df, "left")) as joined_df:
                unmatched_df = joined_df.filter("encounter_date IS NULL")
                pending_journal.append(
                    unmatched_df,
                    batch_id,
                    keep=lambda df: join_encounters(df, "left_anti"),
                )
                target.append(
                    joined_df.unionByName(buffered_df).filter(is_within_window),
                    batch_id,
                )

    return start_job(events_df, join_batch, target, output_dir, interval)

"""Patient-level analytics: summaries, timelines, cohorts, episodes of care and demographics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping_id,
    lag,
    lit,
    make_dt_interval,
    timestamp_add,
    when,
)

from chartwork.functions.dates import (
    age_in_years,
    timestamp_ntz_literal,
    month_index,
    month_label,
)
from chartwork.operators.groups import drop_null_rows, select_distinct_records
from chartwork.operators.joins import lookup_join
from chartwork.operators.ordered import (
    last_non_null_preceding,
    add_running_aggregates,
    sum_preceding,
)
from chartwork.sources.tables import union_all


def patient_summary(
    patient: DataFrame,
    encounter: DataFrame,
    observation: DataFrame,
    medication_request: DataFrame,
) -> DataFrame:
    """Summarize encounters, observations and medication requests for each registered patient.

    Each table is aggregated to one row per patient before the joins.
    """
    encounter_stats = (
        select_distinct_records(
            encounter, "patient_id", "practitioner_id", "encounter_date"
        )
        .groupBy("patient_id")
        .agg(
            count("*").alias("encounter_count"),
            count_distinct("practitioner_id").alias("practitioner_count"),
            F.min("encounter_date").alias("first_encounter"),
            F.max("encounter_date").alias("last_encounter"),
        )
    )
    observation_stats = observation.groupBy("patient_id").agg(
        count_distinct("id").alias("observation_count"),
        F.max("recorded_at").alias("last_observation"),
    )
    active_medication = when(col("status") == "active", col("medication_name")).alias(
        "in_use"
    )
    request_stats = (
        select_distinct_records(medication_request, "patient_id", active_medication)
        .groupBy("patient_id")
        .agg(
            count("*").alias("request_count"),
            count_distinct("in_use").alias("active_medications"),
        )
    )
    summary = patient.select(col("id").alias("patient_id")).distinct()
    for stats in (encounter_stats, observation_stats, request_stats):
        summary = summary.join(stats, "patient_id", "left")
    return summary.fillna(0)


def patient_timeline(
    encounter: DataFrame, observation: DataFrame, medication_request: DataFrame
) -> DataFrame:
    """Return each patient's dated records with a sequence number and the previous record's timestamp."""

    def select_events(
        df: DataFrame, kind: str, time_col: str, label_col: str
    ) -> DataFrame:
        return drop_null_rows(df, "patient_id", time_col).select(
            "patient_id",
            lit(kind).alias("kind"),
            col("id").alias("record_id"),
            col(time_col).alias("happened_at"),
            col(label_col).alias("label"),
        )

    events = union_all(
        [
            select_events(encounter, "encounter", "encounter_date", "status"),
            select_events(observation, "observation", "recorded_at", "type"),
            select_events(
                medication_request,
                "medication_request",
                "created_at",
                "medication_name",
            ),
        ]
    ).distinct()
    timeline = add_running_aggregates(
        events,
        ["patient_id"],
        ["happened_at", "kind", "record_id"],
        earlier=sum_preceding(lit(1)),
        previous_at=last_non_null_preceding(col("happened_at")),
    )
    seq = (col("earlier") + 1).alias("seq")
    return timeline.select("patient_id", seq, *events.columns[1:], "previous_at")


def cohort_retention_matrix(encounter: DataFrame) -> DataFrame:
    """Compute the retention rate of each monthly cohort of new patients by calendar month offset."""
    patient_months = (
        drop_null_rows(encounter, "patient_id", "encounter_date")
        .select("patient_id", month_index("encounter_date").alias("month"))
        .distinct()
    )
    # In both windows, a partition has at most one row per month.
    cohort = F.min("month").over(Window.partitionBy("patient_id"))
    cohort_size = F.max("patient_count").over(Window.partitionBy("cohort"))
    return (
        patient_months.withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(count("*").alias("patient_count"))
        .select(
            month_label(col("cohort")).alias("cohort_month"),
            (col("month") - col("cohort")).alias("month_offset"),
            "patient_count",
            cohort_size.alias("cohort_size"),
        )
        .withColumn("retained_share", col("patient_count") / col("cohort_size"))
    )


def care_episodes(encounter: DataFrame, gap_days: int = 30) -> DataFrame:
    """Sessionize each patient's non-cancelled encounters into episodes, splitting on gaps over ``gap_days``.

    Encounters on the same day always share an episode. Episodes are therefore computed on one row
    per patient and day, which bounds the window partition size, and then joined back to the encounters.
    """
    if gap_days < 1:
        raise ValueError("Episodes must be separated by at least one day")
    non_cancelled = drop_null_rows(encounter, "patient_id", "encounter_date").filter(
        "status IS DISTINCT FROM 'cancelled'"
    )
    encounters = select_distinct_records(
        non_cancelled, "patient_id", "practitioner_id", "encounter_date"
    ).withColumn("day", col("encounter_date").cast("date"))
    time_range_aggs = [
        F.min("encounter_date").alias("started_at"),
        F.max("encounter_date").alias("ended_at"),
    ]
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    gap = col("started_at") - lag("ended_at").over(patient_window)
    episode_days = (
        encounters.groupBy("patient_id", "day")
        .agg(*time_range_aggs)
        .withColumn("after_gap", gap > make_dt_interval(lit(gap_days)))
        .withColumn("episode_number", count_if("after_gap").over(patient_window) + 1)
        .select("patient_id", "day", "episode_number")
    )
    return (
        lookup_join(encounters, episode_days, ["patient_id", "day"])
        .groupBy("patient_id", "episode_number")
        .agg(
            *time_range_aggs,
            count("*").alias("encounter_count"),
            count_distinct("practitioner_id").alias("practitioner_count"),
        )
    )


def lapsed_patients(
    patient: DataFrame,
    encounter: DataFrame,
    medication_request: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build a call list of active, medicated patients with no finished encounter in a year and none upcoming."""
    encounter_date = col("encounter_date")
    status = col("status")
    year_ago = timestamp_add("YEAR", lit(-1), timestamp_ntz_literal(as_of))
    is_recent_or_upcoming = when(
        status == "finished", encounter_date >= year_ago
    ).otherwise(encounter_date >= timestamp_ntz_literal(as_of))
    encounter_stats = (
        encounter.filter(status.isin("finished", "planned"))
        .groupBy("patient_id")
        .agg(
            F.max(when(status == "finished", encounter_date)).alias("last_finished_at"),
            bool_or(is_recent_or_upcoming).alias("in_touch"),
        )
    )
    active_request_counts = (
        medication_request.filter(status == "active")
        .groupBy("patient_id")
        .agg(count_distinct("id").alias("active_requests"))
    )
    return (
        patient.filter("active")
        .dropDuplicates(["id"])
        .withColumnRenamed("id", "patient_id")
        .join(active_request_counts, "patient_id")
        .join(encounter_stats, "patient_id", "left")
        .filter("in_touch IS NOT TRUE")
        .select("patient_id", "name", "telecom", "last_finished_at", "active_requests")
    )


def encounter_demographic_totals(
    encounter: DataFrame, patient: DataFrame, practitioner: DataFrame
) -> DataFrame:
    """Count encounters and patients over a cube of specialty, gender and ten-year age band.

    ``totalled`` is the grouping ID, which distinguishes a subtotal from a null value: it adds 4, 2
    and 1 for the three columns, in that order, when they are rolled up.
    """
    patients = select_distinct_records(
        patient, "gender", "birth_date"
    ).withColumnRenamed("id", "patient_id")
    practitioners = select_distinct_records(
        practitioner, "specialty"
    ).withColumnRenamed("id", "practitioner_id")
    encounters = select_distinct_records(
        encounter, "patient_id", "practitioner_id", "encounter_date"
    )
    age_band = floor(age_in_years("birth_date", "encounter_date") / 10) * 10
    return (
        lookup_join(
            lookup_join(encounters, practitioners, "practitioner_id", nulls_by="id"),
            patients,
            "patient_id",
        )
        .groupBy(
            "specialty", "gender", age_band.cast("int").alias("age_band"), "patient_id"
        )
        .count()
        .cube("specialty", "gender", "age_band")
        .agg(
            grouping_id().cast("int").alias("totalled"),
            F.sum("count").alias("encounter_count"),
            count_distinct("patient_id").alias("patient_count"),
        )
        .select(
            "totalled",
            "specialty",
            "gender",
            "age_band",
            "encounter_count",
            "patient_count",
        )
    )

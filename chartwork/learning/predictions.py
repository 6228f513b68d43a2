"""Predict missed deadlines, completion times and encounter cancellations.

A case is a row of features with a ``person``, a ``day``, and an ``outcome`` that is null until
known. Features use only information available when the task is assigned or the encounter is booked.
Models are trained on cases before a cutoff date and evaluated on cases on or after it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from chartwork.functions.dates import age_in_years, date_from_key
from chartwork.learning.mixed_model import MixedModel, Predictors
from chartwork.operators.groups import drop_null_rows, select_distinct_records
from chartwork.operators.joins import lookup_join
from chartwork.sources import files
from chartwork.sources.output import JobOutput, fingerprint_input_files
from chartwork.sources.scratch import materialize
from chartwork.tracker.statuses import is_completed
from chartwork.tracker.workload import with_assignee


@dataclass(frozen=True)
class Target:
    """A prediction target: the probability of an event if ``binary``, otherwise a number of days."""

    name: str
    key: str
    prediction: str
    predictors: Predictors
    binary: bool


_TASK_PREDICTORS = Predictors(
    ["log_days_allowed", "no_deadline"], ["cadence", "priority", "department"]
)
_ENCOUNTER_PREDICTORS = Predictors(
    ["months_ahead", "no_booking_time"], ["age_band", "specialty"]
)

OVERDUE = Target("overdue", "occurrence_key", "risk", _TASK_PREDICTORS, binary=True)
COMPLETION_DAYS = Target(
    "completion-days",
    "occurrence_key",
    "predicted_days",
    _TASK_PREDICTORS,
    binary=False,
)
CANCELLATION = Target(
    "cancellation", "encounter_id", "risk", _ENCOUNTER_PREDICTORS, binary=True
)


def overdue_cases(
    fact_task_occurrence: DataFrame,
    dim_task_definition: DataFrame,
    dim_person: DataFrame,
) -> DataFrame:
    """Build cases from assigned occurrences with a due date; the outcome is whether a completed task was late."""
    with_due_date = fact_task_occurrence.filter(
        date_from_key("due_date_key").isNotNull()
    )
    outcome = when(is_completed(), col("is_overdue"))
    return _build_task_cases(with_due_date, dim_task_definition, dim_person, outcome)


def completion_cases(
    fact_task_occurrence: DataFrame,
    dim_task_definition: DataFrame,
    dim_person: DataFrame,
) -> DataFrame:
    """Build cases from assigned occurrences; the outcome is the days from assignment to completion."""
    days = col("days_from_assignment")
    outcome = when(is_completed() & (days >= 0), days)
    return _build_task_cases(
        fact_task_occurrence, dim_task_definition, dim_person, outcome
    )


def cancellation_cases(
    encounter: DataFrame, patient: DataFrame, practitioner: DataFrame
) -> DataFrame:
    """Build cases from dated encounters; the outcome is 1 if cancelled and 0 if finished."""
    encounters = select_distinct_records(
        drop_null_rows(encounter, "encounter_date"),
        "patient_id",
        "practitioner_id",
        "status",
        "encounter_date",
        "created_at",
    )
    patients = select_distinct_records(patient, "birth_date").withColumnRenamed(
        "id", "patient_id"
    )
    practitioners = select_distinct_records(
        practitioner, "specialty"
    ).withColumnRenamed("id", "practitioner_id")
    lead_time_days = datediff("encounter_date", "created_at")
    age = age_in_years("birth_date", "encounter_date")
    status = col("status")
    return lookup_join(
        lookup_join(encounters, practitioners, "practitioner_id", nulls_by="id"),
        patients,
        "patient_id",
    ).select(
        col("id").alias("encounter_id"),
        col("patient_id").alias("person"),
        col("encounter_date").cast("date").alias("day"),
        when(status == "cancelled", 1.0)
        .when(status == "finished", 0.0)
        .alias("outcome"),
        (_clamp_days(lead_time_days, 0, 180) / 30).alias("months_ahead"),
        lead_time_days.isNull().cast("double").alias("no_booking_time"),
        floor(age / 15).cast("string").alias("age_band"),
        "specialty",
    )


def predict(cases: DataFrame, target: Target, model: MixedModel) -> DataFrame:
    """Add the target's prediction column to cases, using a model trained for that target."""
    estimate = col("estimate")
    prediction = estimate if target.binary else greatest(expm1(estimate), lit(0.0))
    return model.score(cases).select(
        *cases.columns, prediction.alias(target.prediction)
    )


def train_and_score(
    cases: DataFrame, target: Target, cutoff: date, output: str
) -> DataFrame:
    """Train on cases before ``cutoff`` and return a prediction for each case on or after it.

    Writes to ``output`` the ``model`` for :func:`predict`, the ``scores``, and a ``quality`` metric
    computed on the scored cases with a known outcome.
    """
    spark = cases.sparkSession
    job = JobOutput.claim(
        spark,
        output,
        f"predict-{target.name}",
        source=fingerprint_input_files(cases),
        cutoff=cutoff,
    )
    model_path = f"{output}/model"

    def compute_scores() -> DataFrame:
        materialized = materialize(cases)
        if files.exists(spark, model_path):
            model = MixedModel.load(spark, model_path)
        else:
            model = _train(materialized.filter(col("day") < cutoff), target).save(
                model_path
            )
        scored = predict(materialized.filter(col("day") >= cutoff), target, model)
        return scored.select(target.key, target.prediction, "outcome")

    scores = job.write("scores", compute_scores)
    job.write("quality", lambda: _evaluate(scores, target))
    return scores.drop("outcome")


def _train(cases: DataFrame, target: Target) -> MixedModel:
    # Log-transform durations so the model fits the typical case rather than the long tail.
    label = col("outcome") if target.binary else log1p("outcome")
    train_df = drop_null_rows(cases, "outcome").withColumn("label", label)
    return MixedModel.fit(train_df, target.predictors, target.binary)


def _evaluate(scores: DataFrame, target: Target) -> DataFrame:
    """Return one row with the ROC AUC or the mean absolute error; the value is null if undefined."""
    if target.binary:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=target.prediction, labelCol="outcome"
        )
        roc_auc = evaluator.evaluate(drop_null_rows(scores, "outcome"))
        metric = "area_under_roc"
        value = when(F.min("outcome") < F.max("outcome"), roc_auc)
    else:
        error = col(target.prediction) - col("outcome")
        metric = "mean_absolute_error"
        value = avg(F.abs(error))
    return scores.select(
        lit(metric).alias("metric"),
        value.alias("value"),
        count("*").alias("scored"),
        count("outcome").alias("with_outcome"),
    )


def _build_task_cases(
    occurrences: DataFrame,
    dim_task_definition: DataFrame,
    dim_person: DataFrame,
    outcome: Column,
) -> DataFrame:
    assigned = drop_null_rows(
        occurrences.withColumn("day", date_from_key("assigned_date_key")), "day"
    )
    tasks = dim_task_definition.select("task_definition_key", "cadence", "priority")
    enriched = lookup_join(assigned, tasks, "task_definition_key")
    days_allowed = datediff(date_from_key("due_date_key"), "day")
    return with_assignee(enriched, dim_person, "person_id", "department").select(
        "occurrence_key",
        col("person_id").alias("person"),
        "day",
        outcome.cast("double").alias("outcome"),
        log1p(_clamp_days(days_allowed, 0, 365)).alias("log_days_allowed"),
        days_allowed.isNull().cast("double").alias("no_deadline"),
        *_TASK_PREDICTORS.categorical,
    )


def _clamp_days(days: Column, low: int, high: int) -> Column:
    """Clamp ``days`` to a range so that outlier dates can't distort the fit. Null maps to ``low``."""
    return least(greatest(days, lit(low)), lit(high))

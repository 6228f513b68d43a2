"""Prediction and segmentation plans over a data directory. Models, scores and metrics go to ``output``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartwork.learning import predictions, segments
from chartwork.model.clinical import ENCOUNTER, OBSERVATION, PATIENT, PRACTITIONER
from chartwork.model.tracker import (
    DIM_PERSON,
    DIM_TASK_DEFINITION,
    FACT_TASK_OCCURRENCE,
)
from chartwork.plans.parameters import TRAINING_CUTOFF
from chartwork.sources.scratch import new_scratch_path
from chartwork.sources.tables import read_table, read_tables

_OVERDUE_INPUT_TABLES = (FACT_TASK_OCCURRENCE, DIM_TASK_DEFINITION, DIM_PERSON)


def _train_and_score(
    cases: DataFrame, target: predictions.Target, output: str | None, cutoff: date
) -> DataFrame:
    output = output or new_scratch_path(cases.sparkSession, target.name)
    return predictions.train_and_score(cases, target, cutoff, output)


def predict_overdue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the risk that each recently assigned occurrence misses its deadline."""
    cases = predictions.overdue_cases(
        **read_tables(spark, data_dir, *_OVERDUE_INPUT_TABLES)
    )
    return _train_and_score(cases, predictions.OVERDUE, output, cutoff)


def predict_completion_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the days to completion for each recently assigned occurrence."""
    cases = predictions.completion_cases(
        **read_tables(spark, data_dir, *_OVERDUE_INPUT_TABLES)
    )
    return _train_and_score(cases, predictions.COMPLETION_DAYS, output, cutoff)


def predict_encounter_cancellation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the cancellation risk for each recent or booked encounter."""
    cases = predictions.cancellation_cases(
        **read_tables(spark, data_dir, ENCOUNTER, PATIENT, PRACTITIONER)
    )
    return _train_and_score(cases, predictions.CANCELLATION, output, cutoff)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into four segments by pulse, blood pressure and weight."""
    return segments.patient_segments(read_table(spark, data_dir, OBSERVATION))

"""Tests that sketches stay within their error bounds and models beat their baselines on held-out data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from chartwork.clinical.observations import approx_distinct_patients
from chartwork.learning import predictions
from chartwork.learning.mixed_model import MixedModel
from chartwork.learning.segments import patient_segments
from chartwork.model.clinical import OBSERVATION
from chartwork.model.tracker import (
    DIM_PERSON,
    DIM_TASK_DEFINITION,
    FACT_TASK_OCCURRENCE,
)
from chartwork.plans import clinical, learning
from chartwork.plans.parameters import TRAINING_CUTOFF
from chartwork.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_table_df,
    sort_rows,
    rows_of,
    run_with_crashes,
)

NUMERIC_OBSERVATIONS_SQL = r"""(SELECT DISTINCT *, TRY_CAST(value AS DOUBLE) AS reading FROM observation
              WHERE regexp_full_match(value, '[0-9]{1,9}(\.[0-9]{1,6})?'))"""


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["typical", "large", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch_rows(folder, sql):
    return connect_duckdb(folder).sql(sql).fetchall()


def build_date_key_predicate(column, min_key=20200101):
    return f"{column} BETWEEN {min_key} AND 20351231 AND try_strptime({column}::TEXT, '%Y%m%d') IS NOT NULL"


def align_scores_with_outcomes(scores_df, outcomes):
    """Return score and outcome arrays for labeled rows, asserting that every row has exactly one score."""
    rows = scores_df.collect()
    assert sorted(key for key, _ in rows) == sorted(outcomes)
    assert all(0 <= score < float("inf") for _, score in rows)
    labeled_pairs = [
        (score, outcomes[key]) for key, score in rows if outcomes[key] is not None
    ]
    return np.array(labeled_pairs, dtype=float).T


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = pd.Series(scores).rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_approx_distinct_patients_is_within_five_percent(spark, folder):
    exact_counts = fetch_rows(
        folder,
        """SELECT type, period, count(DISTINCT patient_id)
           FROM (SELECT *, unnest([strftime(recorded_at, '%Y-%m'), strftime(recorded_at, '%Y'), 'all'])
                     AS period FROM observation)
           WHERE patient_id IS NOT NULL AND type IS NOT NULL AND recorded_at IS NOT NULL
           GROUP BY ALL""",
    )
    assert rows_of(clinical.approx_distinct_patients(spark, folder)) == [
        (obs_type, period, pytest.approx(count, rel=0.05))
        for obs_type, period, count in sort_rows(exact_counts)
    ]


def test_approx_distinct_patients_is_accurate_at_high_cardinality(spark):
    observations_df = spark.range(1_000_000).selectExpr(
        "string(id % 400000) AS patient_id",
        "'pulse' AS type",
        "make_timestamp_ntz(2025, id div 250000 + 1, 1, 0, 0, 0) AS recorded_at",
    )
    estimates = dict(
        rows_of(approx_distinct_patients(observations_df), "period patient_estimate")
    )
    assert estimates["2025-02"] == pytest.approx(250_000, rel=0.05)
    assert estimates["all"] == pytest.approx(400_000, rel=0.05)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, folder):
    groups = fetch_rows(
        folder,
        f"""SELECT type, unit, list(reading ORDER BY reading) FROM {NUMERIC_OBSERVATIONS_SQL}
            WHERE type IS NOT NULL AND unit IS NOT NULL GROUP BY ALL""",
    )
    result = rows_of(clinical.approx_observation_percentiles(spark, folder))
    for (obs_type, unit, values), row in zip(sort_rows(groups), result, strict=True):
        assert row[:3] == (obs_type, unit, len(values))
        assert row[3] <= row[4] <= row[5]
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[3:]):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )


def test_overdue_risk(spark, folder):
    outcomes = fetch_rows(
        folder,
        f"""SELECT occurrence_key, if(status_key = 3, is_overdue, NULL) FROM fact_task_occurrence
            WHERE {build_date_key_predicate("assigned_date_key", 20250101)} AND {build_date_key_predicate("due_date_key")}""",
    )
    risks, labels = align_scores_with_outcomes(
        learning.predict_overdue(spark, folder), dict(outcomes)
    )
    assert risks.max() <= 1
    if len(labels) >= 200:
        assert compute_roc_auc(risks, labels) >= 0.75


def test_completion_days(spark, folder):
    label_sql = (
        "if(status_key = 3 AND days_from_assignment >= 0, days_from_assignment, NULL)"
    )
    holdout_filter = build_date_key_predicate("assigned_date_key", 20250101)
    outcomes = fetch_rows(
        folder,
        f"SELECT occurrence_key, {label_sql} FROM fact_task_occurrence WHERE {holdout_filter}",
    )
    [(median,)] = fetch_rows(
        folder,
        f"""SELECT median({label_sql}) FROM fact_task_occurrence
            WHERE {build_date_key_predicate("assigned_date_key")} AND assigned_date_key < 20250101""",
    )
    predicted_days, labels = align_scores_with_outcomes(
        learning.predict_completion_days(spark, folder), dict(outcomes)
    )
    if len(labels) >= 200:
        assert (
            np.abs(predicted_days - labels).mean()
            <= 0.75 * np.abs(median - labels).mean()
        )


def test_cancellation_risk(spark, folder):
    outcomes = fetch_rows(
        folder,
        """SELECT id, CASE status WHEN 'cancelled' THEN 1 WHEN 'finished' THEN 0 END
           FROM encounter WHERE encounter_date >= '2025-01-01'""",
    )
    risks, labels = align_scores_with_outcomes(
        learning.predict_encounter_cancellation(spark, folder), dict(outcomes)
    )
    assert risks.max() <= 1
    if len(labels) >= 300:
        assert compute_roc_auc(risks, labels) >= 0.70


def test_saved_model_reproduces_scores_without_labels(spark, typical, output):
    tables = read_tables(
        spark, typical, FACT_TASK_OCCURRENCE, DIM_TASK_DEFINITION, DIM_PERSON
    )
    cases_df = predictions.overdue_cases(**tables)
    target = predictions.OVERDUE
    scores_df, _ = run_with_crashes(
        lambda: predictions.train_and_score(cases_df, target, TRAINING_CUTOFF, output)
    )
    holdout_df = cases_df.where(col("day") >= TRAINING_CUTOFF)
    unlabeled_df = holdout_df.withColumn("outcome", lit(None).cast("double"))
    rescored_df = predictions.predict(
        unlabeled_df, target, MixedModel.load(spark, f"{output}/model")
    )
    assert_same_rows(rows_of(rescored_df, "occurrence_key risk"), rows_of(scores_df))

    risks, labels = align_scores_with_outcomes(
        scores_df, dict(rows_of(holdout_df, "occurrence_key outcome"))
    )
    metrics = spark.read.parquet(f"{output}/quality").first()
    assert metrics.with_outcome == len(labels)
    assert metrics.value == pytest.approx(compute_roc_auc(risks, labels), abs=0.01)


def test_holdout_labels_do_not_leak_into_training(spark, typical, tmp_path):
    tables = read_tables(
        spark, typical, FACT_TASK_OCCURRENCE, DIM_TASK_DEFINITION, DIM_PERSON
    )
    cases_df = predictions.completion_cases(**tables)
    target = predictions.COMPLETION_DAYS
    altered_outcome = when(col("day") >= TRAINING_CUTOFF, 99.0).otherwise(
        col("outcome")
    )
    original_scores, altered_scores = (
        rows_of(
            predictions.train_and_score(
                df, target, TRAINING_CUTOFF, str(tmp_path / name)
            )
        )
        for name, df in (
            ("true", cases_df),
            ("false", cases_df.withColumn("outcome", altered_outcome)),
        )
    )
    assert_same_rows(original_scores, altered_scores)


def test_segments_have_low_within_cluster_variance(spark, folder):
    means = fetch_rows(
        folder,
        f"""SELECT patient_id, avg(reading) FILTER (type = 'pulse' AND unit = 'bpm'),
                   avg(reading) FILTER (type = 'systolic pressure' AND unit = 'mmHg'),
                   avg(reading) FILTER (type = 'body weight' AND unit = 'kg')
            FROM {NUMERIC_OBSERVATIONS_SQL} GROUP BY ALL""",
    )
    result = rows_of(learning.patient_segments(spark, folder))
    assert_same_rows(
        [row[:4] for row in result], sort_rows(row for row in means if None not in row)
    )
    if len(result) >= 100:
        features, segments = np.array([row[1:4] for row in result]), np.array(
            [row[4] for row in result]
        )
        features /= features.std(axis=0)
        assert set(segments) == {0, 1, 2, 3}
        inertia = sum(
            features[segments == n].var(axis=0).sum() * (segments == n).sum()
            for n in range(4)
        )
        assert inertia <= 0.55 * features.size


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    vitals = [("pulse", "bpm"), ("systolic pressure", "mmHg"), ("body weight", "kg")]
    readings = [
        (
            patient_id + obs_type,
            patient_id,
            obs_type,
            unit,
            "70" if unit == "kg" else value,
        )
        for patient_id, value in (("a", "60"), ("b", "60"), ("c", "90"))
        for obs_type, unit in vitals
    ]
    result_df = patient_segments(
        create_table_df(spark, OBSERVATION, "id patient_id type unit value", *readings)
    )
    segment_by_patient = dict(rows_of(result_df, "patient_id segment"))
    assert segment_by_patient["a"] == segment_by_patient["b"] != segment_by_patient["c"]

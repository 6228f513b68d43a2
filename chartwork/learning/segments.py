"""Cluster patients by their vital signs."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, stddev_pop, when

from chartwork.clinical.observations import numeric_readings
from chartwork.functions.values import exact_mean
from chartwork.operators.groups import drop_null_rows
from chartwork.session import run_concurrently
from chartwork.sources.scratch import materialize

# Maps each output column to its observation type and unit.
VITALS = {
    "mean_pulse": ("pulse", "bpm"),
    "mean_pressure": ("systolic pressure", "mmHg"),
    "mean_weight": ("body weight", "kg"),
}


def mean_vitals(observation: DataFrame) -> DataFrame:
    """The mean pulse, systolic pressure and weight of each patient who has all three."""
    vitals = observation.filter(
        col("type").isin([obs_type for obs_type, _ in VITALS.values()])
    )
    means = [
        exact_mean(
            when((col("type") == obs_type) & (col("unit") == unit), col("reading"))
        )
        for obs_type, unit in VITALS.values()
    ]
    readings = numeric_readings(vitals, "patient_id", "type", "unit")
    return drop_null_rows(
        readings.groupBy("patient_id").agg(*means).toDF("patient_id", *VITALS), *VITALS
    )


def patient_segments(
    observation: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add a zero-based ``segment`` to :func:`mean_vitals` using k-means on the standardized means.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` runs is used.
    """
    patients = materialize(mean_vitals(observation))
    stddevs = patients.agg(*(stddev_pop(name).alias(name) for name in VITALS)).first()
    if not any(stddevs):
        return patients.withColumn("segment", lit(0))
    scaled = array(*(col(name) / (stddevs[name] or 1.0) for name in VITALS))
    features_df = patients.withColumn("features", array_to_vector(scaled))
    estimators = [
        KMeans(k=num_segments, seed=seed, predictionCol="segment")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        patients.sparkSession,
        [partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")

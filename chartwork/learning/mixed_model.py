"""A linear model with a learned offset (random intercept) for each person.

A person's work speed or cancellation rate is the strongest signal, but person IDs have too high a
cardinality for a coefficient vector. So Spark ML fits the shared predictors, and each person's offset
is a regularized mean of their residuals, stored in a table that is joined in when scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, zeroifnull

from chartwork.operators.groups import drop_null_rows
from chartwork.operators.joins import lookup_join
from chartwork.sources.output import staged

# Feature hashing bounds the model size regardless of the categorical columns' cardinality.
_NUM_HASH_FEATURES = 2048
# Regularization strengths for the coefficients and the per-person offsets, respectively.
_REG_PARAM = 0.005
_OFFSET_PRIOR = 2.0
_OFFSETS_SCHEMA = "person string, offset double"


@dataclass(frozen=True)
class Predictors:
    """A model's feature columns. Numeric features must be non-null and of moderate magnitude."""

    numeric: Sequence[str]
    categorical: Sequence[str]


@dataclass(frozen=True)
class MixedModel:
    """A fitted model that predicts ``label`` for rows with a ``person`` column."""

    shared: PipelineModel
    offsets: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, predictors: Predictors, binary: bool
    ) -> MixedModel:
        """Fit a logistic model to a 0/1 label if ``binary``, otherwise a least-squares model."""
        # Four uninformative rows keep the fit well-defined when the training data is empty or constant.
        padding_df = train_df.sparkSession.range(4, numPartitions=1).select(
            (col("id") < 2).cast("double").alias("label"),
            *((col("id") % 2.0).alias(name) for name in predictors.numeric),
        )
        padded = train_df.unionByName(padding_df, allowMissingColumns=True)
        stages = [
            FeatureHasher(
                inputCols=list(predictors.categorical),
                outputCol="hashed",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            VectorAssembler(
                inputCols=[*predictors.numeric, "hashed"], outputCol="slots"
            ),
            VarianceThresholdSelector(featuresCol="slots", outputCol="features"),
            GeneralizedLinearRegression(
                family="binomial" if binary else "gaussian",
                regParam=_REG_PARAM,
                tol=1e-3,
                linkPredictionCol="margin",
            ),
        ]
        shared_model = Pipeline(stages=stages).fit(padded)
        prediction = col("prediction")
        # One Newton step from zero: the residual sum divided by the Hessian sum plus the prior precision.
        hessian = prediction * (1 - prediction) if binary else lit(1.0)
        offset = F.sum(col("label") - prediction) / (F.sum(hessian) + _OFFSET_PRIOR)
        fitted = shared_model.transform(drop_null_rows(train_df, "person"))
        return cls(shared_model, fitted.groupBy("person").agg(offset.alias("offset")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MixedModel:
        """Load a model written by :meth:`save`."""
        offsets = spark.read.schema(_OFFSETS_SCHEMA).parquet(f"{path}/offsets")
        return cls(PipelineModel.load(f"{path}/shared"), offsets)

    def save(self, path: str) -> MixedModel:
        """Save the model to an unused path and return a copy backed by the stored offsets."""
        spark = self.offsets.sparkSession
        with staged(spark, path) as staging_dir:
            self.shared.save(f"{staging_dir}/shared")
            self.offsets.write.parquet(f"{staging_dir}/offsets")
        return MixedModel(
            self.shared, spark.read.schema(_OFFSETS_SCHEMA).parquet(f"{path}/offsets")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add each row's expected label as ``estimate``. People unseen in training get a zero offset."""
        margin = col("margin") + zeroifnull("offset")
        is_binary = self.shared.stages[-1].getFamily() == "binomial"
        estimate = 1 / (1 + exp(-margin)) if is_binary else margin
        scored = self.shared.transform(lookup_join(df, self.offsets, "person"))
        return scored.select(*df.columns, estimate.alias("estimate"))

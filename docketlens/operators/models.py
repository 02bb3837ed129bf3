"""Two-stage sentencing-risk model and its saved bundle.

Stage 1 is a ridge regression of sentence years on the case features; its
prediction, compared with the peer-group 75th percentile, gives the label of
an unusually long sentence.  Stage 2 is an L2-regularized logistic regression
of that label on the same features; its probability of class 1 is the risk.
Both use Spark ML with standardized features and an unpenalized intercept.

The bundle keeps everything scoring needs: category index, fill medians,
the feature pipeline, both models and the risk moments used for calibration.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from math import sqrt

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.functions.scoring import positive_probability
from docketlens.operators.features import CategoryIndex, empty_feature_frame, fit_feature_pipeline

SENTENCE_REG = 0.1
SENTENCE_MAX_ITER = 1000
SENTENCE_TOL = 1e-12
#: Features up to which the sentence model is solved by its normal equations; Spark's own bound for that solver.
NORMAL_FEATURES = 4096
RISK_REG = 0.001
RISK_MAX_ITER = 10000
RISK_TOL = 1e-12


@dataclass
class RiskBundle:
    """Everything needed to score a case the way training saw it."""

    index: CategoryIndex
    medians: dict[str, float]
    features: PipelineModel
    sentence_model: LinearRegressionModel
    risk_model: LogisticRegressionModel
    moments: dict[str, float] = field(default_factory=dict)

    def featurize(self, df: DataFrame) -> DataFrame:
        return self.features.transform(df)

    def expected_value(self, featurized: DataFrame) -> DataFrame:
        """Stage-1 predicted sentence years as ``expected_value``."""
        return (self.sentence_model.transform(featurized)
                .withColumnRenamed("prediction", "expected_value"))

    def risk(self, featurized: DataFrame) -> DataFrame:
        """Stage-2 probability of a lengthy sentence as ``risk``."""
        scored = self.risk_model.transform(featurized)
        return scored.withColumn("risk", positive_probability(F.col("probability"))).drop(
            "rawPrediction", "probability", "prediction")

    def save(self, path: str) -> None:
        """Write the bundle below ``path``, replacing any earlier one.

        The feature pipeline is fully determined by the category index, so it
        is rebuilt from the saved index on load rather than written stage by
        stage.
        """
        spark = SparkSession.getActiveSession()
        self.sentence_model.write().overwrite().save(f"{path}/sentence_model")
        self.risk_model.write().overwrite().save(f"{path}/risk_model")
        self.index.to_table(spark).write.mode("overwrite").parquet(f"{path}/category_index")
        params = {"medians": self.medians, "moments": self.moments}
        (spark.createDataFrame([(json.dumps(params),)], "params string")
         .coalesce(1).write.mode("overwrite").json(f"{path}/params"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskBundle":
        index = CategoryIndex.from_table(spark.read.parquet(f"{path}/category_index"))
        params = json.loads(spark.read.json(f"{path}/params").first()["params"])
        return cls(index=index, medians=params["medians"],
                   features=fit_feature_pipeline(empty_feature_frame(spark), index),
                   sentence_model=LinearRegressionModel.load(f"{path}/sentence_model"),
                   risk_model=LogisticRegressionModel.load(f"{path}/risk_model"),
                   moments=params.get("moments") or {})


def fit_sentence_model(featurized: DataFrame, label: str = "commitment_term",
                       reg: float = SENTENCE_REG, max_iter: int = SENTENCE_MAX_ITER) -> LinearRegressionModel:
    """Stage 1: ridge regression of sentence years on the features.

    The normal equations are exact and need one pass, but hold a number for
    each pair of features; beyond ``NORMAL_FEATURES`` the fit is iterative.  The
    iterative solver standardizes with the sample deviation; the factor on
    ``reg`` turns that into the population deviation which the penalty is meant
    for.
    """
    width = featurized.schema["features"].metadata["ml_attr"]["num_attrs"]
    ridge = LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                             standardization=True, fitIntercept=True, solver="normal")
    if width > NORMAL_FEATURES:
        n = max(featurized.count(), 1)
        ridge = ridge.setSolver("l-bfgs").setRegParam(reg * sqrt((n - 1) / n)).setMaxIter(max_iter).setTol(SENTENCE_TOL)
    return ridge.fit(featurized)


def lengthy_label(expected: str = "expected_value", threshold: str = "nth_percentile") -> F.Column:
    """1 when the predicted sentence exceeds the threshold; 0 otherwise, ties and nulls included."""
    return F.when(F.col(expected) > F.col(threshold), 1).otherwise(0).cast("int")


def fit_risk_model(labelled: DataFrame, label: str = "label", reg: float = RISK_REG,
                   max_iter: int = RISK_MAX_ITER) -> LogisticRegressionModel:
    """Stage 2: L2 logistic regression of the label; a one-class label is rejected."""
    classes = labelled.agg(F.min(label).alias("lo"), F.max(label).alias("hi")).first()
    if classes is None or classes["lo"] is None or classes["lo"] == classes["hi"]:
        raise ValueError("the lengthy-sentence label has a single class; the risk model cannot be fitted")
    return LogisticRegression(featuresCol="features", labelCol=label, regParam=reg,
                              elasticNetParam=0.0, maxIter=max_iter, tol=RISK_TOL,
                              standardization=True, fitIntercept=True,
                              family="binomial").fit(labelled)


def risk_moments(risks: DataFrame) -> dict[str, float]:
    """Case count, label rate, mean and sample standard deviation of the risk."""
    row = risks.agg(F.count(F.lit(1)).alias("n_cases"), F.avg("label").alias("label_rate"),
                    F.avg("risk").alias("mean_risk"), F.stddev_samp("risk").alias("stddev_risk")).first()
    moments = row.asDict()
    if not moments["stddev_risk"]:
        raise ValueError("the fitted risk does not vary over the training cases (standard deviation 0)")
    return moments


def train_bundle(clean: DataFrame, index: CategoryIndex, medians: dict[str, float]) -> tuple[RiskBundle, DataFrame]:
    """Fit both stages over all clean cases.

    Returns the bundle and the training cases with ``expected_value``,
    ``label`` and ``risk``.  The feature table is persisted for the
    iterative fits; lost blocks are recomputed from the clean table.
    """
    pipeline = fit_feature_pipeline(empty_feature_frame(clean.sparkSession), index)
    featurized = (pipeline.transform(clean)
                  .select("case_id", "features", "commitment_term", "nth_percentile")
                  .persist(StorageLevel.MEMORY_AND_DISK))
    stage1 = fit_sentence_model(featurized)
    labelled = (stage1.transform(featurized).withColumnRenamed("prediction", "expected_value")
                .withColumn("label", lengthy_label())
                .persist(StorageLevel.MEMORY_AND_DISK))
    stage2 = fit_risk_model(labelled)
    bundle = RiskBundle(index, medians, pipeline, stage1, stage2)
    trained = bundle.risk(labelled)
    bundle.moments = risk_moments(trained)
    featurized.unpersist()
    return bundle, trained


def coefficient_table(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """One row per feature slot plus the intercept at slot -1."""
    coefs = model.coefficients.toArray().tolist()
    rows = [(-1, "intercept", float(model.intercept))]
    rows += [(i, names[i], float(c)) for i, c in enumerate(coefs)]
    return spark.createDataFrame(rows, "slot int, feature string, coefficient double")

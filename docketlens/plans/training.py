"""Model fitting, calibration and scoring jobs.

Stage 1 (ridge regression of sentence years) labels each clean case as an
unusually long sentence when its prediction exceeds the peer-group 75th
percentile; stage 2 (logistic regression) learns that label.  Scores are the
stage-2 risk put through a normal curve and scaled to 0..100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.functions.scoring import (
    DEFAULT_RISK_MEAN, DEFAULT_RISK_STDDEV, normal_percentile, risk_band, risk_score,
)
from docketlens.operators.models import RiskBundle, coefficient_table
from docketlens.operators.percentiles import approx_percentile, empirical_percentile
from docketlens.plans.context import BATCH_VIEW, DEFAULT_CUTOFF, CourtRun
from docketlens.sources.serving import serving_rows, publish_version, read_current
from docketlens.sources.tables import lasting_dir, log


def fit_sentence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-1 coefficients, one row per feature slot plus the intercept; the bundle is saved."""
    run = CourtRun.shared(spark, data_dir)
    return coefficient_table(spark, run.bundle.sentence_model, run.category_index.feature_names())


def fit_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-2 coefficients, one row per feature slot plus the intercept; the bundle is saved."""
    run = CourtRun.shared(spark, data_dir)
    return coefficient_table(spark, run.bundle.risk_model, run.category_index.feature_names())


def lengthy_sentence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-1 predicted sentence of each case and whether it exceeds the peer threshold."""
    return CourtRun.shared(spark, data_dir).trained.select("case_id", "expected_value", "nth_percentile", "label")


def calibration_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rate and the mean and standard deviation of the fitted risk over training cases."""
    m = CourtRun.shared(spark, data_dir).bundle.moments
    return spark.createDataFrame(
        [(int(m["n_cases"]), float(m["label_rate"]), float(m["mean_risk"]), float(m["stddev_risk"]))],
        "n_cases bigint, label_rate double, mean_risk double, stddev_risk double")


def score_cases(bundle: RiskBundle, clean: DataFrame, mu: float = DEFAULT_RISK_MEAN,
                sigma: float = DEFAULT_RISK_STDDEV) -> DataFrame:
    """Risk and 0..100 score of clean cases; a narrow projection with no shuffle."""
    scored = bundle.risk(bundle.featurize(clean))
    return scored.withColumn("predicted_risk_percentile",
                             risk_score(normal_percentile(F.col("risk"), mu, sigma)))


def batch_view(scored: DataFrame) -> DataFrame:
    """The six served columns of scored cases."""
    return scored.select(
        "case_id", F.col("updated_offense_category").alias("offense_category"),
        F.col("disposition_charged_offense_title").alias("offense_title"),
        F.substring("incident_begin_date", 1, 10).alias("incident_date"),
        "judge", "predicted_risk_percentile")


def _batch_view(run: CourtRun, cutoff: str) -> DataFrame:
    bundle = RiskBundle.load(run.spark, run.bundle_path)
    batch = run.clean.filter(run.side(cutoff) == "batch")
    return run.save(batch_view(score_cases(bundle, batch)), BATCH_VIEW)


def score_batch_view(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Score clean cases up to the cutoff with the saved models and write the batch view."""
    return _batch_view(CourtRun.shared(spark, data_dir), cutoff)


def score_speed_slice(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Score the clean cases after the cutoff with the same saved models."""
    run = CourtRun.shared(spark, data_dir)
    bundle = RiskBundle.load(spark, run.bundle_path)
    speed = run.clean.filter(run.side(cutoff) == "speed")
    return score_cases(bundle, speed).select("case_id", "risk", "predicted_risk_percentile")


def model_roundtrip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of every clean case from the fitted models and from the saved-and-loaded ones."""
    run = CourtRun.shared(spark, data_dir)
    before = run.bundle.risk(run.bundle.featurize(run.clean)).select(
        "case_id", F.col("risk").alias("risk_before"))
    loaded = RiskBundle.load(spark, run.bundle_path)
    after = loaded.risk(loaded.featurize(run.clean)).select("case_id", F.col("risk").alias("risk_after"))
    return before.join(after, "case_id")


def _risks(run: CourtRun) -> DataFrame:
    return run.risks


def empirical_risk_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case's share of clean cases with a strictly lower fitted risk."""
    risks = _risks(CourtRun.shared(spark, data_dir)).select("case_id", "risk")
    return empirical_percentile(risks, "risk").select("case_id", "risk", "empirical_percentile")


def approx_risk_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate share of cases with a lower risk, from a quantile sketch."""
    risks = _risks(CourtRun.shared(spark, data_dir)).select("case_id", "risk")
    return approx_percentile(risks, "risk").select("case_id", "risk", "approx_percentile")


def risk_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per risk band when scores are calibrated with the fitted risk moments."""
    run = CourtRun.shared(spark, data_dir)
    m = run.bundle.moments
    score = risk_score(normal_percentile(F.col("risk"), m["mean_risk"], m["stddev_risk"]))
    return (_risks(run).select(risk_band(score).alias("band"))
            .groupBy("band").agg(F.count(F.lit(1)).alias("n_cases")))


def full_batch_refresh(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Link, clean, fit both stages, score and replace the serving table; return its rows."""
    from docketlens.plans.cleaning import stage_count_table

    run = CourtRun.fresh(spark, data_dir)
    run.category_table
    view = _batch_view(run, cutoff)
    table = lasting_dir(spark, data_dir, "serving")
    publish_version(serving_rows(view), table)
    for row in stage_count_table(run, cutoff).collect():
        log.info("stage %s: %d rows", row["stage"], row["n"])
    return read_current(spark, table).drop("bucket")


def risk_by_offense_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offense category: clean cases, lengthy-sentence label rate, mean fitted risk and the
    share of cases in the 'very high' band under the fitted risk moments.

    Shows which kinds of cases the model flags, next to how often their
    predicted sentence exceeded the peer-group threshold.
    """
    run = CourtRun.shared(spark, data_dir)
    m = run.bundle.moments
    score = risk_score(normal_percentile(F.col("risk"), m["mean_risk"], m["stddev_risk"]))
    risks = _risks(run)
    cases = run.clean.select("case_id", "offense_category")
    return (cases.join(risks, "case_id")
            .groupBy("offense_category")
            .agg(F.count(F.lit(1)).alias("n_cases"), F.avg("label").alias("label_rate"),
                 F.avg("risk").alias("mean_risk"),
                 F.avg((risk_band(score) == "very high").cast("double")).alias("very_high_share")))

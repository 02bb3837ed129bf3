"""Jobs that test, explain and extend the risk model: later cases, single factors, defendants."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.operators import clean as cleaning
from docketlens.operators.models import train_bundle
from docketlens.plans.context import DEFAULT_CUTOFF, CourtRun
from docketlens.plans.training import score_cases
from docketlens.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, PEER_GROUP
from docketlens.sources.tables import materialize


def evaluate_models_on_later_cases(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """How well models fitted on the cases up to the cutoff foresee the sentences of later ones.

    One row: the root mean squared error of the predicted years, beside that
    of always predicting the mean, and how well the risk ranks sentences above
    the peer threshold (area under the ROC curve).
    """
    run = CourtRun.shared(spark, data_dir)
    earlier = run.clean.filter(run.side(cutoff) == "batch").drop("nth_percentile")
    earlier = earlier.join(cleaning.peer_thresholds(earlier).drop("n_cases"), PEER_GROUP)
    bundle, _ = train_bundle(earlier, run.category_index, run.medians)
    trained = earlier.agg(F.count("*").alias("n"), F.avg("commitment_term").alias("mean")).first()

    later = bundle.featurize(run.clean.filter(run.side(cutoff) == "speed"))
    scored = materialize(bundle.risk(bundle.expected_value(later)).select(
        "commitment_term", "expected_value", "risk",
        (F.col("commitment_term") > F.col("nth_percentile")).cast("double").alias("excess")), run.output_dir("evaluation"))

    def error(predicted: F.Column) -> F.Column:
        return F.sqrt(F.avg(F.pow(F.col("commitment_term") - predicted, 2)))

    measured = scored.agg(
        F.lit(trained["n"]).cast("long").alias("n_train"), F.count("*").alias("n_test"),
        error(F.col("expected_value")).alias("rmse_years"), error(F.lit(trained["mean"])).alias("rmse_mean"),
        F.avg("excess").alias("excess_rate"), F.avg("risk").alias("mean_risk"))
    auc = None
    if scored.select("excess").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="excess", numBins=0).evaluate(scored)
    return measured.withColumn("auc", F.lit(auc).cast("double"))


def risk_factor_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each factor of a case multiplies its odds of a lengthy sentence, against the average case."""
    run = CourtRun.shared(spark, data_dir)
    weights, index = run.bundle.risk_model.coefficients.toArray().tolist(), run.category_index
    first = index.slot_offsets()
    known = spark.createDataFrame(
        [(c, v, weights[first[c] + i]) for c in CATEGORICAL_FEATURES
         for i, v in enumerate(index.labels.get(c, [])[:index.slots(c)])],
        "factor string, category string, weight double")
    numbers = run.clean.select("case_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("factor"), (F.col(c) * w).alias("effect")) for c, w in zip(NUMERIC_FEATURES, weights)])))
    categories = run.clean.select("case_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("factor"), F.col(c).alias("category")) for c in CATEGORICAL_FEATURES])))
    effects = numbers.unionByName(
        categories.join(known, ["factor", "category"], "left")
        .select("case_id", "factor", F.coalesce("weight", F.lit(0.0)).alias("effect")))
    # One row for each of the ten factors.
    average = effects.groupBy("factor").agg(F.avg("effect").alias("average"))
    return effects.join(F.broadcast(average), "factor").select(
        "case_id", "factor", F.exp(F.col("effect") - F.col("average")).alias("odds_ratio"))


def score_each_defendant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, label and score every defendant of a case instead of one charge per case.

    A defendant is represented by their longest sentence that is not
    superseded.  Fill medians and category indexes are those of the per-case
    tables; thresholds and both models are fitted on defendants and saved beside
    the per-case ones.
    """
    run = CourtRun.shared(spark, data_dir)
    standing = run.linked.filter(F.coalesce("current_sentence", F.lit(True)))
    chosen = materialize(cleaning.chosen_charges(standing, ["case_id", "case_participant_id"], longest_first=True),
                         run.output_dir("defendant_charges"))
    defendants = run.save(cleaning.clean_cases(standing, run.medians, chosen=chosen).clean, "clean_defendants")
    bundle, _ = train_bundle(defendants, run.category_index, run.medians)
    run.save_models(bundle, "defendant_models")
    return score_cases(bundle, defendants).select(
        "case_id", "case_participant_id", "commitment_term", "nth_percentile", "risk", "predicted_risk_percentile")

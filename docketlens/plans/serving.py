"""Serving-layer jobs: load and refresh the keyed table, answer lookups, explain scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.functions.scoring import comparison_pct, risk_band, score_from_text
from docketlens.plans.context import DEFAULT_CUTOFF, CourtRun
from docketlens.plans.ingest import land_portal_pages
from docketlens.plans.messages import scored_rows, serve_stream, stream_cases_to_serving
from docketlens.plans.training import _batch_view
from docketlens.schemas import SERVING_COLUMNS
from docketlens.sources import serving
from docketlens.sources.tables import lasting_dir, materialize, read_table
from docketlens.streaming.case_stream import CaseStreamJob

VALUE_CELLS = [c for c in SERVING_COLUMNS if c != "case_id"]


def load_serving_table(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Replace the serving table with the scored batch view, as all-text cells."""
    table = lasting_dir(spark, data_dir, "serving")
    serving.publish_version(serving.serving_rows(_batch_view(CourtRun.shared(spark, data_dir), cutoff)), table)
    return serving.read_current(spark, table).drop("bucket")


def refresh_serving_table(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Apply a newer batch view to the served rows: rescored cases replaced whole, others kept."""
    return _refresh_from(CourtRun.shared(spark, data_dir), data_dir, cutoff)


def _refresh_from(run: CourtRun, data_dir: str, cutoff: str) -> DataFrame:
    updates = serving.serving_rows(_batch_view(run, cutoff))
    refreshed = materialize(serving.refresh(read_table(run.spark, data_dir, "served_cases"), updates),
                            run.output_dir("refreshed"))
    serving.publish_version(refreshed.drop("source"), lasting_dir(run.spark, data_dir, "serving"))
    return refreshed


def refresh_from_portal_pages(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The whole refresh: add the records of newly fetched pages to the sources, then link, clean, fit, score and serve."""
    return _refresh_from(CourtRun(spark, data_dir, added=land_portal_pages(spark, data_dir)), data_dir, cutoff)


def _lookups(requests: DataFrame, served: DataFrame, carry: list[str] = ()) -> DataFrame:
    cells = served.select(F.col("case_id").alias("_served_id"), *VALUE_CELLS, *carry)
    joined = requests.join(cells, F.col("case_id_text") == F.col("_served_id"), "left")
    found = F.col("_served_id").isNotNull()
    score = score_from_text(F.col("predicted_risk_percentile"))
    out = joined.select(
        "request_id", "case_id_text", found.alias("found"),
        *[F.coalesce(F.col(c), F.lit("N/A")).alias(c) for c in VALUE_CELLS],
        "requested_at", *carry)
    return out.withColumns({
        "score": score,
        "band": risk_band(score),
        "comparison_pct": comparison_pct(score),
        "message": F.when(F.col("found"), F.concat(F.lit("Predicted risk score for Case ID: "),
                                                   F.col("case_id_text"), F.lit(" is "),
                                                   F.col("predicted_risk_percentile")))
        .otherwise(F.concat(F.lit("No records available for Case ID: "), F.col("case_id_text"))),
    })


def lookup_case_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every case lookup from the serving table, with its risk band explanation."""
    out = _lookups(read_table(spark, data_dir, "lookup_requests"), read_table(spark, data_dir, "served_cases"))
    return out.drop("requested_at")


def lookup_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lookups and the share that found a served case (dates in UTC)."""
    out = _lookups(read_table(spark, data_dir, "lookup_requests"), read_table(spark, data_dir, "served_cases"))
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                       F.col("requested_at").cast("timestamp_ntz")))
    return (out.groupBy(day.alias("request_date"))
            .agg(F.count(F.lit(1)).alias("n_requests"), F.count(F.when(F.col("found"), 1)).alias("n_found"))
            .withColumn("hit_rate", F.col("n_found") / F.col("n_requests")))


def risk_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every served score read as a number and interpreted as a risk band."""
    served = read_table(spark, data_dir, "served_cases")
    score = score_from_text(F.col("predicted_risk_percentile"))
    return served.select("case_id", "predicted_risk_percentile", score.alias("score"),
                         risk_band(score).alias("band"), comparison_pct(score).alias("comparison_pct"))


def merged_view(prior: DataFrame, stream_rows: DataFrame, prior_name: str = "prior") -> DataFrame:
    """Latest row per case: a stream row whole when there is one, else the prior row."""
    kept = prior.select(*SERVING_COLUMNS).join(stream_rows.select("case_id"), "case_id", "left_anti")
    return (stream_rows.select(*SERVING_COLUMNS).withColumn("source", F.lit("stream"))
            .unionByName(kept.withColumn("source", F.lit(prior_name))))


def served_now(spark: SparkSession, table: str, case_id: str | None = None) -> DataFrame:
    """The serving table, or one case of it: the loaded rows, with the stream's over them.

    A message that the loaded rows cover counts only for a case without a
    loaded row; any later one replaces its case's row whole.
    """
    loaded = serving.read_current(spark, table) if case_id is None else serving.lookup_one(spark, table, case_id)
    stream, covered = serving.attached_stream(spark, table)
    streamed = CaseStreamJob(stream).latest_rows([*VALUE_CELLS]) if stream else None
    if streamed is None:
        return loaded.select(*SERVING_COLUMNS, F.lit("batch").alias("source"))
    if case_id is not None:
        streamed = streamed.filter(F.col("case_id") == case_id)
    if covered:
        last = F.create_map(*[F.lit(v) for item in covered.items() for v in item])
        old = streamed.filter(F.col("kafka_offset") <= last[F.col("kafka_partition")])
        new = streamed.filter(~F.coalesce(F.col("kafka_offset") <= last[F.col("kafka_partition")], F.lit(False)))
        streamed = new.unionByName(old.join(loaded.select("case_id"), "case_id", "left_anti").select(new.columns))
    return merged_view(loaded, streamed, "batch")


def serve_batch_and_stream_lookups(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Load batch scores, let the stream write its scores into the same table, and answer every lookup from it."""
    load_serving_table(spark, data_dir, cutoff)
    serve_stream(spark, data_dir, "scoring-stream", scored_rows(spark, CourtRun.shared(spark, data_dir).bundle_path))
    answers = _lookups(read_table(spark, data_dir, "lookup_requests"),
                       served_now(spark, lasting_dir(spark, data_dir, "serving")), ["source"])
    return answers.select("request_id", "case_id_text", "found", "source", "offense_category", "offense_title",
                          "received_date", "judge", "score", "band")


def hand_over_streamed_cases(spark: SparkSession, data_dir: str, old_cutoff: str = DEFAULT_CUTOFF,
                             cutoff: str = "2023-01-01") -> DataFrame:
    """The serving table after the batch layer has caught up with the stream.

    All cases up to the new cutoff are scored in batch and replace what the
    stream wrote for them; other streamed cases stay.  The stream goes on from
    its checkpoint, and its later messages count again.
    """
    load_serving_table(spark, data_dir, old_cutoff)
    run, table = CourtRun.shared(spark, data_dir), lasting_dir(spark, data_dir, "serving")
    job = serve_stream(spark, data_dir, "scoring-stream", scored_rows(spark, run.bundle_path))
    # One row for each topic partition: the last message that the new batch rows take into account.
    last = job.last_rows().groupBy("kafka_partition").agg(F.max("kafka_offset").alias("last")).collect()
    view = _batch_view(run, cutoff)
    serving.publish_version(serving.serving_rows(view), table, stream=job.out_dir,
                            covered={r["kafka_partition"]: r["last"] for r in last})

    streamed = job.latest_rows(["risk"]).select("case_id", F.col("risk").alias("stream_risk"), F.lit(True).alias("streamed"))
    risks = run.risks.select("case_id", F.col("risk").alias("batch_risk"))
    batch = F.col("source") == "batch"
    return (served_now(spark, table).join(streamed, "case_id", "left").join(risks, "case_id", "left")
            .select(*SERVING_COLUMNS, F.when(batch, F.col("batch_risk")).otherwise(F.col("stream_risk")).alias("risk"),
                    "source", (batch & F.col("streamed").isNotNull()).alias("retired")))


def merged_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a reader of the serving table sees after the stream wrote over the prior state."""
    stream_rows = stream_cases_to_serving(spark, data_dir)
    return merged_view(read_table(spark, data_dir, "served_cases"), stream_rows)


def serving_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows the stream added or changed compared with the prior state."""
    prior = read_table(spark, data_dir, "served_cases")
    merged = merged_serving_view(spark, data_dir)
    before = prior.select("case_id", F.lit(True).alias("_in_prior"),
                          *[F.col(c).alias(f"_p_{c}") for c in VALUE_CELLS])
    joined = merged.join(before, "case_id", "left")
    same = F.lit(True)
    for c in VALUE_CELLS:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    change = (F.when(F.col("_in_prior").isNull(), F.lit("added"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("updated")))
    return joined.select("case_id", change.alias("change"))


def served_score_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each served score is a stream placeholder, older than the case's clean data, or current."""
    def latest(target: str) -> F.Column:
        return F.max(F.when(F.col("target") == target, F.col("written_at")))

    written = read_table(spark, data_dir, "case_writes").groupBy("case_id").agg(
        latest("serving").alias("served_at"), latest("clean").alias("cleaned_at"))
    percentile, served_at = F.col("predicted_risk_percentile"), F.col("served_at")
    status = (F.when(percentile.isNull(), None).when(percentile == "50", "placeholder").when(served_at.isNull(), None)
              .when(served_at < F.col("cleaned_at"), "stale").otherwise("current"))
    return (read_table(spark, data_dir, "served_cases").join(written, "case_id", "left")
            .select("case_id", "predicted_risk_percentile", "served_at", "cleaned_at", status.alias("status")))

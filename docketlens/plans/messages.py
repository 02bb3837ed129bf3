"""Jobs over the case-message topic and the stream that consumes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.functions.messages import encode_value
from docketlens.functions.scoring import score_text
from docketlens.operators import messages as msg
from docketlens.operators.models import RiskBundle
from docketlens.operators.stream_scoring import filled_category, score_messages, unseen_categories
from docketlens.plans.context import DEFAULT_CUTOFF, CourtRun
from docketlens.schemas import MESSAGE_FIELDS, PEER_GROUP, SERVING_COLUMNS
from docketlens.sources import serving
from docketlens.sources.tables import lasting_dir, materialize, new_work_dir, read_table
from docketlens.streaming.case_stream import (
    PLACEHOLDER_DATE, CaseStreamJob, log_messages, message_files_stream, placeholder_rows, preview_batches, run_to_end,
)


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.classify(read_table(spark, data_dir, "case_messages"))


def decode_case_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven text fields of every message whose value names a case."""
    return msg.valid_messages(_classified(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be decoded or name no case, with the reason; written as a reject table."""
    rejects = msg.rejected_messages(_classified(spark, data_dir))
    return materialize(rejects, f"{new_work_dir(spark, 'rejects')}/rejects")


def latest_message_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last valid message of each case, which a last-write-wins upsert keeps."""
    classified = _classified(spark, data_dir).filter(F.col("status") == "valid")
    payload = [f for f in MESSAGE_FIELDS if f != "case_id"]
    latest = msg.latest_per_case(classified, payload)
    return latest.select("case_id", "kafka_partition", "kafka_offset", "n_messages", *payload)


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages stamped earlier than a message received before them, with their lag."""
    return msg.out_of_order(read_table(spark, data_dir, "case_messages"))


def publish_case_messages(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Linked charges after the cutoff as keyed JSON messages, landed as message files."""
    linked = CourtRun.shared(spark, data_dir).linked
    out = linked.filter(F.col("incident_begin_date") > F.lit(cutoff)).select(
        F.col("case_id").alias("key"), encode_value().alias("value"))
    return materialize(out, f"{new_work_dir(spark, 'published')}/case_topic")


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table as a stream; the pattern matches a table of one file and a folder of files alike."""
    return message_files_stream(spark, f"{data_dir.rstrip('/')}/{{case_messages.parquet}}")


def run_stream(spark: SparkSession, data_dir: str, job: CaseStreamJob) -> CaseStreamJob:
    """Let a job consume the message topic to its present end."""
    run_to_end(job, topic_stream(spark, data_dir))
    return job


def serve_stream(spark: SparkSession, data_dir: str, purpose: str, to_rows=placeholder_rows) -> CaseStreamJob:
    """Run a new stream job that writes to the serving table of a data folder, over the rows loaded before."""
    job = CaseStreamJob(new_work_dir(spark, purpose), to_rows)
    serving.attach_stream(spark, lasting_dir(spark, data_dir, "serving"), job.out_dir)
    return run_stream(spark, data_dir, job)


def stream_cases_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream job over the message topic; the placeholder rows it wrote to the serving table.

    Here the job drains the topic's files and stops (``availableNow``); a
    long-running deployment starts ``CaseStreamJob.start`` with its default
    2-second micro-batch trigger on a Kafka subscription.
    """
    rows = serve_stream(spark, data_dir, "case-stream").serving_rows()
    return rows if rows is not None else spark.createDataFrame(
        [], ", ".join(f"{c} string" for c in SERVING_COLUMNS))


def stream_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over the consumed stream: messages, valid, rejects by reason, cases, re-sends."""
    log = log_messages(topic_stream(spark, data_dir), new_work_dir(spark, "message-log"))
    totals = log.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("status") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("status") == "unparsable", 1)).alias("unparsable"),
        F.count(F.when(F.col("status") == "no_case_id", 1)).alias("no_case_id"),
        F.count_distinct(F.when(F.col("status") == "valid", F.col("case_id"))).alias("distinct_cases"))
    return totals.crossJoin(msg.resent_count(log))


def scored_rows(spark: SparkSession, bundle_path: str):
    """What turns valid messages into serving rows with real scores, by models loaded once."""
    bundle = RiskBundle.load(spark, bundle_path)

    def to_rows(valid: DataFrame) -> DataFrame:
        cells = valid.withColumns({"_category_cell": F.col("offense_category"),
                                   "_title_cell": F.col("disposition_charged_offense_title")})
        scored = score_messages(cells, bundle)
        return scored.select(
            "kafka_partition", "kafka_offset", "kafka_timestamp", "case_id", "risk",
            F.col("predicted_risk_percentile").alias("score"), "flagged",
            F.col("_category_cell").alias("offense_category"), F.col("_title_cell").alias("offense_title"),
            F.lit(PLACEHOLDER_DATE).alias("received_date"), "judge",
            score_text(F.col("predicted_risk_percentile")).alias("predicted_risk_percentile"))

    return to_rows


def stream_score_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving messages with the saved models into the serving table; the latest scored row per case."""
    job = serve_stream(spark, data_dir, "scoring-stream", scored_rows(spark, CourtRun.shared(spark, data_dir).bundle_path))
    rows = job.latest_rows(["risk", "score", "flagged"])
    return rows.select("case_id", "kafka_offset", "risk", F.col("score").alias("predicted_risk_percentile"),
                       "flagged")


def stream_sentence_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each arriving case may expect: its peers' mean sentence, the predicted one and its risk score."""
    run = CourtRun.shared(spark, data_dir)
    bundle = RiskBundle.load(spark, run.bundle_path)
    means = materialize(run.clean.groupBy(*PEER_GROUP).agg(F.avg("commitment_term").alias("mean_commitment_term")),
                        run.output_dir("peer_means"))
    peers = means.withColumnsRenamed({c: f"_peer_{c}" for c in PEER_GROUP})
    values = ["mean_commitment_term", "expected_value", "predicted_risk_percentile"]

    def to_rows(valid: DataFrame) -> DataFrame:
        cells = valid.withColumns({"_own_category": filled_category("offense_category"),
                                   "_own_title": filled_category("disposition_charged_offense_title")})
        scored = bundle.expected_value(score_messages(cells, bundle))
        same = ((F.col("charge_count") == F.col("_peer_charge_count"))
                & (F.col("_own_category") == F.col("_peer_offense_category"))
                & (F.col("_own_title") == F.col("_peer_disposition_charged_offense_title")))
        return scored.join(peers, same, "left").select(*msg.TOPIC_ID, "kafka_timestamp", "case_id", *values)

    job = run_stream(spark, data_dir, CaseStreamJob(new_work_dir(spark, "outlook-stream"), to_rows))
    return job.latest_rows(values).select("case_id", *values)


def stream_latest_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk band each streamed case currently shows."""
    from docketlens.functions.scoring import comparison_pct, risk_band

    s = stream_score_cases(spark, data_dir)
    score = F.col("predicted_risk_percentile")
    return s.select("case_id", "predicted_risk_percentile", risk_band(score).alias("band"),
                    comparison_pct(score).alias("comparison_pct"))


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values of the categorical features that the fitted encoders never saw."""
    run = CourtRun.shared(spark, data_dir)
    valid = msg.valid_messages(_classified(spark, data_dir))
    return unseen_categories(valid, run.category_index)


def stream_batch_score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of each clean case through the batch path and through the message path."""
    run = CourtRun.shared(spark, data_dir)
    bundle = run.bundle
    batch = bundle.risk(bundle.featurize(run.clean)).select("case_id", F.col("risk").alias("batch_risk"))
    chosen = run.chosen.withColumn("judge", F.col("sentence_judge"))
    as_message = chosen.select(encode_value().alias("value"))
    decoded = msg.valid_messages(msg.classify(as_message.withColumns({
        "kafka_partition": F.lit(0), "kafka_offset": F.lit(0).cast("long")})))
    stream = score_messages(decoded.drop("kafka_partition", "kafka_offset"), bundle).select(
        "case_id", F.col("risk").alias("stream_risk"))
    return (batch.join(stream, "case_id", "left")
            .withColumn("agree", F.coalesce(F.abs(F.col("batch_risk") - F.col("stream_risk")) <= 1e-9,
                                            F.lit(False))))


def stream_batch_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first decoded messages of each micro-batch while the stream job runs."""
    root = new_work_dir(spark, "preview")
    preview_batches(topic_stream(spark, data_dir), f"{root}/preview", f"{root}/_checkpoint", n)
    return spark.read.parquet(f"{root}/preview")

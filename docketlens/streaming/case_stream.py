"""The stream job: consume case messages, set bad ones aside, keep the last row of each case.

The source is any streaming DataFrame with the topic's columns (topic,
kafka_partition, kafka_offset, kafka_timestamp, key, value): a Kafka
subscription in production, or message files landed by ``publish`` when no
broker is present.

The last row of each case and topic partition is held in Spark's state store.
A micro-batch writes only the rows that it changes, Spark folds old changes
away, and readers read the state as a table, so reads grow with the number of
cases, not with the length of the stream.  Consumed offsets and the state are
committed together: a micro-batch that is processed again after a stop starts
from the state before it and changes nothing.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketlens.functions.messages import VALID
from docketlens.operators.messages import TOPIC_ID, classify, latest_per_case
from docketlens.schemas import MESSAGE_FIELDS, MESSAGE_TOPIC_SCHEMA, SERVING_COLUMNS

REJECTS = "kafka_partition int, kafka_offset bigint, key string, value string, reason string"

# Values the placeholder stream row carries until a case is scored in batch.
PLACEHOLDER_DATE = "2021-12-07"
PLACEHOLDER_SCORE = "50"
BATCH_INTERVAL = "2 seconds"


def message_files_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Message files of ``folder`` (optionally only those matching ``file_glob``) as a
    stream, read from the earliest file on."""
    reader = spark.readStream.schema(MESSAGE_TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def placeholder_rows(valid: DataFrame) -> DataFrame:
    """Serving cells for newly seen cases before they are scored."""
    return valid.select(
        *TOPIC_ID, "kafka_timestamp", "case_id",
        F.col("offense_category"), F.col("disposition_charged_offense_title").alias("offense_title"),
        F.lit(PLACEHOLDER_DATE).alias("received_date"), F.col("judge"),
        F.lit(PLACEHOLDER_SCORE).alias("predicted_risk_percentile"))


class CaseStreamJob:
    """Decode case messages, keep the last row of each case and set invalid messages aside, below ``out_dir``.

    ``to_rows`` turns valid messages into the rows to keep (placeholder cells
    by default, scored rows for the scoring job); it must keep the topic id and
    timestamp columns and may use whatever a streaming DataFrame allows.
    """

    def __init__(self, out_dir: str, to_rows=placeholder_rows):
        self.out_dir = out_dir.rstrip("/")
        self.to_rows = to_rows

    def checkpoint(self, name: str) -> str:
        """Where the query ``rows`` or ``rejects`` keeps its progress."""
        return f"{self.out_dir}/_checkpoint/{name}"

    def start(self, stream: DataFrame, available_now: bool = False, interval: str = BATCH_INTERVAL) -> list[StreamingQuery]:
        """Start the job's two queries, or go on where they stopped; ``available_now`` drains what is there and stops."""
        trigger = {"availableNow": True} if available_now else {"processingTime": interval}
        classified = classify(stream)
        rows = self.to_rows(classified.filter(F.col("status") == VALID))
        payload = [c for c in rows.columns if c not in ("case_id", *TOPIC_ID, "kafka_timestamp")]
        last = rows.groupBy("case_id", "kafka_partition").agg(F.max(F.struct("kafka_offset", "kafka_timestamp", *payload)))
        rejects = classified.filter(F.col("status") != VALID).select(
            *TOPIC_ID, "key", "value", F.col("status").alias("reason"))
        # The rows stay in the state store; what a micro-batch changed needs no further sink.
        return [last.writeStream.outputMode("update").format("noop").trigger(**trigger)
                .option("checkpointLocation", self.checkpoint("rows")).start(),
                rejects.writeStream.format("parquet").trigger(**trigger)
                .option("checkpointLocation", self.checkpoint("rejects")).start(f"{self.out_dir}/rejects")]

    def rejects(self) -> DataFrame:
        """The messages set aside, with the reason."""
        return SparkSession.getActiveSession().read.schema(REJECTS).parquet(f"{self.out_dir}/rejects")

    def last_rows(self) -> DataFrame | None:
        """The last row of each case and topic partition; None before the first micro-batch is committed."""
        state = SparkSession.getActiveSession().read.format("statestore")
        try:
            return state.load(self.checkpoint("rows")).select("key.*", F.col("value.max").alias("last")).select(
                "case_id", "kafka_partition", "last.*")
        except PySparkException as missing:
            if missing.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
                raise
            return None

    def latest_rows(self, payload: list[str]) -> DataFrame | None:
        """The last row of every case over all topic partitions."""
        rows = self.last_rows()
        return None if rows is None else latest_per_case(rows, payload, count_col=None)

    def serving_rows(self) -> DataFrame | None:
        """Serving cells written by the stream, one row per case."""
        rows = self.latest_rows([c for c in SERVING_COLUMNS if c != "case_id"])
        return None if rows is None else rows.select(*SERVING_COLUMNS)


def run_to_end(job: CaseStreamJob, stream: DataFrame) -> None:
    """Consume everything available now, then stop."""
    finish(job.start(stream, available_now=True))


def finish(queries: list[StreamingQuery]) -> None:
    """Wait for queries that end by themselves; a failed one raises its error."""
    for query in queries:
        query.awaitTermination()


def log_messages(stream: DataFrame, folder: str) -> DataFrame:
    """Write every message with its status and fields to a table until the stream's present end, and read it."""
    query = (classify(stream).writeStream.format("parquet").option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(availableNow=True).start(f"{folder}/messages"))
    finish([query])
    return SparkSession.getActiveSession().read.parquet(f"{folder}/messages")


def preview_batches(stream: DataFrame, out_dir: str, checkpoint: str, n: int = 10) -> None:
    """Keep the first ``n`` decoded messages (by partition and offset) of each micro-batch.

    The preview of batch ``k`` is written to ``out_dir/batch_id=k``; it is the
    stream job's console preview kept as a table so it can be read later.
    """
    from pyspark.sql import Window

    def show(batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch).filter(F.col("status") == VALID)
        order = Window.orderBy("kafka_partition", "kafka_offset")
        first = (classified.select(*TOPIC_ID, *MESSAGE_FIELDS)
                 .orderBy("kafka_partition", "kafka_offset").limit(n)
                 .withColumn("row_in_batch", F.row_number().over(order)))
        first.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()

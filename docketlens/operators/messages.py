"""Operators over the case-message topic: validity, last write per case, arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.functions.messages import VALID, decoded
from docketlens.schemas import MESSAGE_FIELDS

TOPIC_ID = ["kafka_partition", "kafka_offset"]

# Offsets per range when ordering within a topic partition: bounds the rows one
# task orders, however large a partition grows.
OFFSET_RANGE = 1_000_000


def classify(messages: DataFrame) -> DataFrame:
    """Messages with ``status`` ('valid', 'unparsable', 'no_case_id') and the decoded fields."""
    return decoded(messages).select("*", "_msg.status", *[F.col(f"_msg.{f}").alias(f) for f in MESSAGE_FIELDS]) \
        .drop("_msg")


def valid_messages(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == VALID).select(*TOPIC_ID, *MESSAGE_FIELDS)


def rejected_messages(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("status") != VALID)
            .select(*TOPIC_ID, "key", "value", F.col("status").alias("reason")))


def latest_per_case(rows: DataFrame, payload: list[str], count_col: str | None = "n_messages",
                    count_from: str | None = None) -> DataFrame:
    """The last message of each case: highest offset within a partition, then the
    greatest (timestamp, partition, offset) across partitions.

    Two grouped aggregates of ``max(struct)``, both with map-side partial
    aggregation, so a case with very many messages is never gathered in one
    task and the answer does not depend on how messages were batched.
    ``count_from`` names a per-row count to add up instead of counting rows.
    """
    n = F.sum(count_from) if count_from else F.count(F.lit(1))
    per_part = (rows.groupBy("case_id", "kafka_partition")
                .agg(F.max(F.struct("kafka_offset", "kafka_timestamp", *payload)).alias("_last"),
                     n.alias("_n")))
    per_case = (per_part.groupBy("case_id")
                .agg(F.max(F.struct(F.col("_last.kafka_timestamp").alias("ts"), "kafka_partition",
                                    F.col("_last.kafka_offset").alias("off"), "_last")).alias("_win"),
                     F.sum("_n").alias("_n")))
    out = per_case.select("case_id", F.col("_win.kafka_partition").alias("kafka_partition"),
                          F.col("_win._last.kafka_offset").alias("kafka_offset"),
                          F.col("_win._last.kafka_timestamp").alias("kafka_timestamp"),
                          *[F.col(f"_win._last.{p}").alias(p) for p in payload], "_n")
    return out.withColumnRenamed("_n", count_col) if count_col else out.drop("_n")


def out_of_order(messages: DataFrame, offset_range: int = OFFSET_RANGE) -> DataFrame:
    """Messages stamped earlier than some message before them in their partition.

    The running maximum of timestamps is computed per offset range (a window
    over at most ``offset_range`` rows) and combined with the maxima of the
    earlier ranges of the partition (a window over one row per range).
    """
    m = messages.select(*TOPIC_ID, "kafka_timestamp").withColumn(
        "_range", F.floor(F.col("kafka_offset") / offset_range))
    in_range = Window.partitionBy("kafka_partition", "_range").orderBy("kafka_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    local = m.withColumn("_local_max", F.max("kafka_timestamp").over(in_range))
    range_max = m.groupBy("kafka_partition", "_range").agg(F.max("kafka_timestamp").alias("_rmax"))
    earlier = Window.partitionBy("kafka_partition").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = range_max.withColumn("_prev_max", F.max("_rmax").over(earlier)).drop("_rmax")
    joined = local.join(prefix, ["kafka_partition", "_range"])
    prior = F.greatest("_local_max", "_prev_max")
    return (joined.withColumn("prior_max", prior)
            .filter(F.col("kafka_timestamp") < F.col("prior_max"))
            .select(*TOPIC_ID, "kafka_timestamp", "prior_max",
                    ((F.unix_micros("prior_max") - F.unix_micros("kafka_timestamp")) / 1e6)
                    .alias("lag_seconds")))


def resent_count(messages: DataFrame) -> DataFrame:
    """Rows repeating the key and value of a lower offset in their partition (nulls equal)."""
    return (messages.groupBy("kafka_partition", "key", "value").agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("resent")))

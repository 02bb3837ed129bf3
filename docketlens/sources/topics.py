"""The case topic: Kafka when a broker is configured, message files otherwise.

The subscription presents the columns the stream job reads (topic,
kafka_partition, kafka_offset, kafka_timestamp, key, value), the same as
message files read with ``streaming.case_stream.message_files_stream``.
The Kafka connector must be on the classpath (``spark-sql-kafka-0-10``);
without it, publish to message files and stream those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_stream(spark: SparkSession, brokers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to the case topic, from the earliest offset by default."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topic)
           .option("startingOffsets", starting)
           .option("failOnDataLoss", "true")
           .load())
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_timestamp"),
                      F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def publish_to_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Send keyed messages (``key``, ``value`` text) to the topic; Kafka partitions by key,
    so every message of a case lands in one partition, in order."""
    (messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
     .write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save())


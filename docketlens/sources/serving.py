"""The keyed, all-text serving table.

Rows are keyed by ``case_id`` and bucketed by a hash of it, so a lookup of
one case reads one bucket.  Every load publishes a complete new version.  A
stream writes to the table by keeping the last row of each case in its state;
the manifest names the stream, so that readers see its rows over the loaded ones.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.functions.scoring import score_text
from docketlens.schemas import SERVING_COLUMNS
from docketlens.sources import versions

#: A lookup reads one bucket, and one task writes it.
ROWS_PER_BUCKET = 500_000


def bucket_of(case_id: F.Column, buckets: int) -> F.Column:
    """Serving bucket of a case id."""
    return F.pmod(F.xxhash64(case_id), F.lit(buckets)).cast("int")


def serving_rows(view: DataFrame) -> DataFrame:
    """Batch-view rows as serving cells: all text, the score with one decimal."""
    return view.select(
        F.col("case_id").cast("string"), F.col("offense_category").cast("string"),
        F.col("offense_title").cast("string"), F.col("incident_date").cast("string").alias("received_date"),
        F.col("judge").cast("string"),
        score_text(F.col("predicted_risk_percentile").cast("double")).alias("predicted_risk_percentile"))


def publish_version(rows: DataFrame, table: str, buckets: int | None = None, stream: str | None = None,
                    covered: dict[int, int] | None = None) -> int:
    """Write ``rows`` as the next complete version of the table, then publish it.

    The number of buckets follows the number of rows unless it is given.
    ``stream`` is the folder of a stream job that goes on writing to the table;
    ``covered`` names, by topic partition, the last message that the new rows
    take into account.
    """
    spark = rows.sparkSession
    buckets = buckets or 1 + rows.count() // ROWS_PER_BUCKET
    bucketed = (rows.select(*SERVING_COLUMNS).withColumn("bucket", bucket_of(F.col("case_id"), buckets))
                .repartition(buckets, "bucket"))
    details = {"buckets": str(buckets), "covered": json.dumps(covered or {})} | ({"stream": stream} if stream else {})
    versions.save(spark, table, bucketed.write.mode("errorifexists").partitionBy("bucket").parquet, details)
    return versions.current(spark, table)["version"]


def attach_stream(spark: SparkSession, table: str, stream: str) -> None:
    """Let the rows of a stream job count as written to the table, over those loaded before; it replaces any other stream."""
    row = versions.newest(spark, table)
    if row is None:
        publish_version(spark.createDataFrame([], ", ".join(f"{c} string" for c in SERVING_COLUMNS)), table, 1, stream)
    else:
        versions.publish(spark, table, row["folder"], row["details"] | {"stream": stream, "covered": "{}"})


def attached_stream(spark: SparkSession, table: str) -> tuple[str | None, dict[int, int]]:
    """The folder of the stream job that writes to the table, and the messages that the loaded rows cover."""
    details = versions.current(spark, table)["details"]
    return details.get("stream"), {int(p): offset for p, offset in json.loads(details["covered"]).items()}


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest published version of the table, with its ``bucket`` column."""
    return versions.open_table(spark, table)


def refresh(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace the rows of updated cases whole and keep every other current row.

    An anti-join keeps current rows without an update; both sides shuffle
    on ``case_id`` only.
    """
    kept = current.select(*SERVING_COLUMNS).join(updates.select("case_id"), "case_id", "left_anti")
    return (updates.select(*SERVING_COLUMNS).withColumn("source", F.lit("update"))
            .unionByName(kept.withColumn("source", F.lit("current"))))


def lookup_one(spark: SparkSession, table: str, case_id: str) -> DataFrame:
    """The served row of one case, reading only that case's bucket of the newest version."""
    row = versions.current(spark, table)
    return spark.read.parquet(f"{table}/{row['folder']}").filter(
        (F.col("bucket") == bucket_of(F.lit(case_id), int(row["details"]["buckets"]))) & (F.col("case_id") == case_id))

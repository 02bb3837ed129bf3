"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows`` labelled documents, those first in a hashed order of their ids.

    Null labels are left out.  Only the drawn ids, a bounded number, are sent
    to the documents, so no text is shuffled.
    """
    drawn = (labels.where(F.col(label).isNotNull())
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), "doc_id")

"""The corpus pipeline: from raw documents to tokens to train on, stage by stage.

Every stage is a function ``(spark, docs, data_dir) -> DataFrame`` over all the
documents that the stage before it kept.  All but the last return documents
with their original columns and a key of each row, ``row_key``.  Stages join on
that key, as ids may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.llm import bpe, mixing, secret_scan, simhash, toxicity
from docketlens.llm.labelled import labelled_sample
from docketlens.llm.queries import DECISION, TRAINING_ROWS
from docketlens.sources.tables import materialize, new_work_dir, read_table

ROW = "row_key"


def keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, written before use, as the numbers would change when they are computed again."""
    if ROW in docs.columns:
        return docs
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), new_work_dir(spark, "rows"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labelled ones doesn't find toxic."""
    docs, labels = keyed(spark, docs), read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic", TRAINING_ROWS))
    scores = model.score(docs.withColumn("doc_id", F.col(ROW)))
    toxic = scores.where(F.col("score") >= DECISION).select(F.col("doc_id").alias(ROW))
    return docs.join(toxic, ROW, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; one without an id only if none has any."""
    docs = keyed(spark, docs)
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=3, id_col=ROW)
    members = groups.select(F.col("doc_id").alias(ROW), "component_id").join(docs.select(ROW, "doc_id"), ROW)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = members.groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW))
    return docs.join(first, ROW, "left_semi").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by its kind; ``n_chars`` follows the text."""
    docs = keyed(spark, docs)
    found = secret_scan.find_secrets(docs, id_col=ROW)
    secrets = F.col("secrets")
    clean = found.select(F.col("doc_id").alias(ROW),
                         F.when(F.size(secrets) > 0, secret_scan.redacted(F.col("text"), secrets)).alias("redacted"))
    changed = docs.join(clean.where("redacted is not null"), ROW, "left")
    return changed.withColumns({
        "text": F.coalesce("redacted", "text"),
        "n_chars": F.when(F.col("redacted").isNotNull(), F.length("redacted").cast("long")).otherwise(F.col("n_chars")),
    }).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    docs = keyed(spark, docs)
    drawn = mixing.mix_to_targets(docs, id_col=ROW).where("selected").select(F.col("doc_id").alias(ROW))
    return docs.join(drawn, ROW, "left_semi").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids) of every document."""
    encoded = bpe.encode_documents(docs, bpe.read_vocabulary())
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written below the shared work folder and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs

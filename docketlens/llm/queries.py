"""The corpus jobs over a folder of tables, each a function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.llm import (bpe, collocations, embedding_links, language, mixing, quality_rules, ranking,
                            secret_scan, simhash, token_alignment, toxicity)
from docketlens.llm.labelled import labelled_sample
from docketlens.sources.tables import read_table


def _held_out(parts: int, part: int) -> Column:
    """Documents that no model learns from: those whose id's checksum leaves this remainder."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


#: Labelled documents that the toxicity classifier is fitted on at most.
TRAINING_ROWS = 12_000
#: Score from which a document counts as having the label.
DECISION = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(labelled_sample(docs, labels.where(~_held_out(4, 2)), "toxic", TRAINING_ROWS))
    return model.score(docs).select("doc_id", _held_out(4, 2).alias("held_out"), "score",
                                    (F.col("score") >= DECISION).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, by a ranking learned from pairs of all labelled documents."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    measured = ranking.ranked_measures(docs).checkpoint()
    known = labels.where(~_held_out(5, 0) & F.col("quality").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))
    ranker = ranking.fit_ranker(measured.join(known, "doc_id"))
    scored = measured.select("doc_id", ranker.probability(DECISION).alias("score"))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= DECISION).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, told by which language's sample compresses it best."""
    docs = read_table(spark, data_dir, "documents")
    samples = language.language_samples(docs.where(~_held_out(4, 2)))
    return language.identify(docs, samples).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "margin", "rejected")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, by base rules and the weighed votes of quality rules."""
    return quality_rules.filter_by_rules(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of the base kinds every document holds, and where all its secrets stand."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its tokens and of the text that they decode to."""
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), bpe.read_vocabulary())
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near duplicates every vector has, and which vector of each group stays."""
    return embedding_links.link_vectors(read_table(spark, data_dir, "embeddings"), min_cosine=0.93)


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on so that sources, languages and topics meet their target shares."""
    return mixing.mix_to_targets(read_table(spark, data_dir, "documents"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual the links between them are."""
    aligned = token_alignment.align_documents(read_table(spark, data_dir, "documents"), bpe.read_vocabulary(),
                                              token_alignment.read_piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), min_count=10, top=2000)

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docketlens.llm import toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)


def kept(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def test_near_duplicates_without_or_with_repeated_ids(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("oak", "elm", "fir"))
    docs = table(spark, [(None, one), (None, one), (None, two), (5, two), (5, two), (5, three), (4, three)])
    assert kept(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == kept(table(spark, [(None, one), (5, two), (4, three)]))


def test_secrets_without_or_with_repeated_ids(spark):
    # The keys are made up for the test.
    rows = [(i, f"row {n} AKIA{'ABCD' * 4}") for n, i in enumerate((None, None, 3, 3, 3))] + [(3, "row 5")]
    want = [(i, t.replace(f"AKIA{'ABCD' * 4}", "[access]")) for i, t in rows]
    assert kept(corpus_pipeline.redact_secrets(spark, table(spark, rows), "")) == sorted(want, key=str)


def test_toxic_documents_without_or_with_repeated_ids(spark, scratch_dir, monkeypatch):
    spark.createDataFrame([(1, True)], "doc_id long, toxic boolean").write.parquet(f"{scratch_dir}/labels.parquet")
    model = SimpleNamespace(score=lambda docs: docs.select("doc_id", F.contains("text", F.lit("vile")).cast("double").alias("score")))
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda sample: model)
    docs = table(spark, [(None, "vile"), (None, "kind"), (2, "vile"), (2, "good")])
    assert kept(corpus_pipeline.drop_toxic(spark, docs, scratch_dir)) == [(2, "good"), (None, "kind")]


def test_mixing_draws_each_document_without_an_id_or_with_the_same_one(spark):
    docs = table(spark, [(i, f"word{n} " * 5) for n in range(1000) for i in (None, 8)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "").groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in mixed} == {None: pytest.approx(700, abs=70), 8: pytest.approx(700, abs=70)}

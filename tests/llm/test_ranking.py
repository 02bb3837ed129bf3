from pyspark.sql import functions as F

from docketlens.llm import queries, ranking


def test_ranker_learns_from_every_labelled_document(spark, scratch_dir, monkeypatch):
    # Made-up texts: bad ones shout; far more are labelled than the other classifier would take.
    monkeypatch.setattr(queries, "TRAINING_ROWS", 50)
    rows = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 4 > 0).cast("int").alias("quality"))
    text = F.when(F.col("quality") > 0, "a calm line about the weather").otherwise("BUY NOW ! ! ! BUY NOW ! ! !")
    rows.select("doc_id", text.alias("text")).write.parquet(f"{scratch_dir}/documents.parquet")
    rows.withColumn("toxic", F.lit(0)).write.parquet(f"{scratch_dir}/labels.parquet")
    seen = []
    fit = ranking.fit_ranker
    monkeypatch.setattr(ranking, "fit_ranker", lambda measured: seen.append(measured.count()) or fit(measured))
    found = {r["doc_id"]: r["predicted"] for r in queries.quality_scores(spark, scratch_dir).collect()}
    learned = rows.where("crc32(cast(doc_id as string)) % 5 <> 0").count()
    assert seen == [learned] and learned > 300
    assert found == {i: int(i % 4 > 0) for i in range(400)}


def test_numbers_have_no_gaps(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), *[F.col("id").cast("double").alias(m) for m in ranking.MEASURES])
    assert sorted(r["slot"] for r in ranking._numbered(rows).select("slot").collect()) == list(range(3000))

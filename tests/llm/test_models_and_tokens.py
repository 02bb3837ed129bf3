import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketlens.llm import bpe, language, queries

ODD = ["", "a" * 5000, "<|endoftext|>" * 200, "x <|endoftext|>  y" * 200, "é " * 3000, " " * 4000, "漢字" * 2000,
       " \n\n  a 's 'll" * 300, "so so so " * 900]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_chunked_encoding_is_that_of_the_whole_text(tokenizer):
    codec, draw = bpe.Codec(bpe.read_vocabulary()), random.Random(1)
    marks = [32, 32, 10, 97, 98, 39, 115, 0x85, 0xA0, 0x2003, 0x3000, 48, 0x660, 0x1F600, 0x301, 46, 0x200B]
    mixed = ["".join(chr(draw.choice(marks)) for _ in range(9000)) for _ in range(5)]
    for text in [*ODD, *mixed, *mixed]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert codec.encode(text.encode()).tolist() == ids
        assert codec.decode(codec.encode(text.encode())) == tokenizer.decode(ids, skip_special_tokens=False)


def test_encoded_documents(spark, tokenizer):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", "Hello  world", ODD[4]])], "doc_id long, text string")
    got = {r["doc_id"]: r for r in bpe.encode_documents(rows, bpe.read_vocabulary()).collect()}
    assert len(got[0]["token_ids"]) == len(got[1]["token_ids"]) == 0 and got[0]["decoded"] == ""
    ids = tokenizer.encode("Hello  world", add_special_tokens=False).ids
    assert bytes(got[2]["token_ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
    assert hashlib.sha256(got[3]["decoded"].encode()).digest() == hashlib.sha256(ODD[4].encode()).digest()


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.language_predictions(spark, folder).join(truth, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    rows = spark.createDataFrame([(0, None), (1, ""), (2, "12 %"), (3, "the cat and the dog"), (4, "x")], "doc_id long, text string")
    samples = {"en": b"the cat and the dog sat on the mat ", "de": b"der hund und die katze sind auf der matte "}
    got = {r["doc_id"]: r for r in language.identify(rows, samples).collect()}
    assert [got[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "en"]
    assert got[4]["rejected"] and not got[3]["rejected"]
    assert {r["lang_pred"] for r in language.identify(rows, {}).collect()} == {"und"}


@pytest.mark.parametrize(("job", "label", "least"), [(queries.toxicity_scores, "toxic", 0.93), (queries.quality_scores, "quality", 0.97)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("truth"))
    found = job(spark, folder).checkpoint()
    assert found.where("score is null or score not between 0 and 1").count() == 0
    right = found.join(truth, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("truth")).cast("int")))
    assert right.first()[0] > least


@pytest.mark.parametrize("job", [queries.toxicity_scores, queries.quality_scores])
def test_classifiers_without_labels(spark, scratch_dir, job):
    spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert sorted(r["doc_id"] for r in job(spark, scratch_dir).collect()) == [1, 2]

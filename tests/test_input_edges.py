"""Inputs at the edge of what is valid: none may stop a job or take its neighbours along.  All are made up."""

import pytest

from docketlens.functions.messages import VALID, decoded
from docketlens.functions.parse import parse_float, parse_int
from docketlens.plans.context import CourtRun
from docketlens.sources import portal


def test_line_terminators_are_not_part_of_numbers(spark):
    texts = ["12", "12\n", "12\u0085", "12 ", "12 ", " 12"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select("i", parse_int("t"), parse_float("t")).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [(12, 12.0), (12, 12.0)] + [(None, None)] * 4


def test_messages_with_lone_surrogates_and_long_numbers(spark):
    values = ['{"case_id":"a\\ud800"}', '{"case_id":"\\ud83d\\ude00"}', '{"case_id":"c","judge":' + "7" * 5000 + "}"]
    got = decoded(spark.createDataFrame([(v,) for v in values], "value string")).select("_msg.*").collect()
    assert [r["status"] for r in got] == [VALID] * 3
    assert [r["case_id"] for r in got] == ["a�", "\U0001f600", "c"]
    assert got[2]["judge"] == "7" * 5000


@pytest.mark.parametrize(("body", "n_elements", "cases"), [
    ('[{"case_id":"a"},{"case_id":"b"}]', 2, ["a", "b"]), ('[1,{"case_id":"b"},null,"x"]', 4, ["b"]), ("[]", 0, []),
    ('[{"case_id":"a"}] junk', None, None), ('[{"case_id":"a"}],[]', None, None), ("[{'case_id':'a'}]", None, None),
    ('{"error":1}', None, None), ('[{"case_id":"a"', None, None), ('[\n {"case_id":"a"}\n]\n', 1, ["a"])])
def test_page_bodies(spark, body, n_elements, cases):
    page = spark.createDataFrame([(1, "initiation", 0, body)], "fetch_run long, dataset string, page_offset long, body string")
    measured = portal.with_array_length(page)
    assert measured.first()["n_elements"] == n_elements
    if cases is not None:
        assert [r["case_id"] for r in portal.parse_records(measured, "initiation").orderBy("position").collect()] == cases


def test_changed_sources_start_a_new_run(spark, small_dir, scratch_dir):
    for name in ("initiation", "disposition", "sentencing"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    before = CourtRun.shared(spark, scratch_dir)
    assert CourtRun.shared(spark, scratch_dir) is before
    spark.read.parquet(f"{small_dir}/sentencing.parquet").limit(50).write.mode("overwrite").parquet(f"{scratch_dir}/sentencing.parquet")
    after = CourtRun.shared(spark, scratch_dir)
    assert after is not before and after.linked.count() < before.linked_plan.count() + 1

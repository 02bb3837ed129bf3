"""Serving reports agree with reference SQL; refresh, load and merge keep their laws."""

import os

import pytest

from docketlens.plans import messages, serving, serving_sql
from tests.compare import assert_same_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", [
    (serving.lookup_case_risk, serving_sql.LOOKUP_CASE_RISK_SQL),
    (serving.lookup_hit_rate, serving_sql.LOOKUP_HIT_RATE_SQL),
    (serving.risk_band_report, serving_sql.RISK_BAND_REPORT_SQL),
    (messages.out_of_order_messages, serving_sql.OUT_OF_ORDER_MESSAGES_SQL),
])
def test_report_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql, rel=1e-9, abs_=1e-6)


def test_band_edges(spark):
    from pyspark.sql import functions as F
    from docketlens.functions.scoring import comparison_pct, risk_band, score_from_text

    # Made-up served score cells covering the band edges and unreadable text.
    cells = ["0", "60", "60.0", "61", " 90 ", "91.0", "50", None, "N/A", "abc", "1e2"]
    df = spark.createDataFrame([(c,) for c in cells], "cell string").select(
        "cell", score_from_text(F.col("cell")).alias("s"))
    got = {r.cell: (r.band, r.pct) for r in df.select(
        "cell", risk_band(F.col("s")).alias("band"), comparison_pct(F.col("s")).alias("pct")).collect()}
    assert got["0"] == ("lower", 99.0)
    assert got["60"] == ("lower", 39.0) and got["60.0"] == ("lower", 39.0)
    assert got["61"] == ("higher", 60.0) and got[" 90 "] == ("higher", 89.0)
    assert got["91.0"] == ("very high", None) and got["1e2"] == ("very high", None)
    assert got[None] == ("unavailable", None) and got["N/A"] == ("unavailable", None)
    assert got["abc"] == ("unavailable", None) and got["50"] == ("lower", 49.0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_replaces_whole_rows_and_keeps_the_rest(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    loaded = {r.case_id: tuple(r) for r in serving.load_serving_table(spark, data_dir).collect()}
    refreshed = serving.refresh_serving_table(spark, data_dir).collect()
    prior = {r.case_id: tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "served_cases.parquet")).collect()}
    ids = [r.case_id for r in refreshed]
    assert len(ids) == len(set(ids))
    assert set(ids) == set(loaded) | set(prior)
    for r in refreshed:
        if r.source == "update":
            assert tuple(r)[:-1] == loaded[r.case_id]
        else:
            assert r.case_id not in loaded and tuple(r)[:-1] == prior[r.case_id]
    for row in loaded.values():
        assert row[5] is None or row[5].endswith(".0")


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_view_prefers_stream_rows(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    merged = serving.merged_serving_view(spark, data_dir).collect()
    stream = {r.case_id: tuple(r) for r in messages.stream_cases_to_serving(spark, data_dir).collect()}
    prior = {r.case_id: tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "served_cases.parquet")).collect()}
    assert len(merged) == len(set(stream) | set(prior))
    for r in merged:
        assert tuple(r)[:-1] == (stream[r.case_id] if r.source == "stream" else prior[r.case_id])
        assert (r.source == "stream") == (r.case_id in stream)
    changes = {r.case_id: r.change for r in serving.serving_key_changes(spark, data_dir).collect()}
    for r in merged:
        expected = ("added" if r.case_id not in prior
                    else "unchanged" if tuple(r)[:-1] == prior[r.case_id] else "updated")
        assert changes[r.case_id] == expected


def test_one_case_lookup_reads_one_bucket(spark, scratch_dir):
    import contextlib
    import io

    from docketlens.sources import serving as store

    # Made-up served rows for the test.
    rows = [(f"1500000{i:05d}", "Theft", "RETAIL THEFT", "2020-01-01", None, f"{i % 101}.0") for i in range(500)]
    df = spark.createDataFrame(rows, "case_id string, offense_category string, offense_title string, "
                                     "received_date string, judge string, predicted_risk_percentile string")
    table = f"{scratch_dir}/serving"
    assert store.publish_version(df, table, buckets=16) == 1
    assert store.publish_version(df.filter("case_id < '150000000250'"), table, buckets=16) == 2
    current = store.read_current(spark, table)
    assert current.count() == 250
    hit = store.lookup_one(spark, table, "150000000042")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        hit.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(bucket" in out.getvalue()
    assert [tuple(r)[:6] for r in hit.collect()] == [rows[42]]
    assert store.lookup_one(spark, table, "150000000300").count() == 0

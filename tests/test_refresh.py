"""The full batch refresh is repeatable and equals the serving load; forgetting a folder rebuilds."""

import os

from pyspark.sql import functions as F

from docketlens.plans import serving, training
from docketlens.plans.context import CourtRun
from docketlens.sources.tables import materialize


def _rows(df):
    return {r.case_id: tuple(r) for r in df.collect()}


def test_full_refresh_is_repeatable_and_matches_the_load(spark, small_dir):
    first = _rows(training.full_batch_refresh(spark, small_dir))
    again = _rows(training.full_batch_refresh(spark, small_dir))
    loaded = _rows(serving.load_serving_table(spark, small_dir))
    assert set(first) == set(again) == set(loaded)
    for cid, row in first.items():
        assert row[:5] == again[cid][:5] == loaded[cid][:5]
        scores = {float(r[5]) for r in (row, again[cid], loaded[cid]) if r[5] is not None}
        assert not scores or max(scores) - min(scores) <= 1


def test_forget_gives_a_new_run(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    run = CourtRun.shared(spark, data_dir)
    assert CourtRun.shared(spark, data_dir) is run
    CourtRun.forget(spark, data_dir)
    assert CourtRun.shared(spark, data_dir) is not run


def test_added_records_are_read_beside_the_source_tables(spark, small_dir):
    plain = CourtRun(spark, small_dir)
    added = {name: df.withColumn("page_offset", F.lit(0)).limit(5) for name, df in plain.sources.items()}
    for name, df in CourtRun(spark, small_dir, added=added).sources.items():
        assert df.columns == plain.sources[name].columns
        assert df.count() == plain.sources[name].count() + 5
        assert set(plain.sources[name].inputFiles()) == set(df.inputFiles())


def test_page_refresh_writes_no_copy_of_the_sources(spark, small_dir, monkeypatch):
    written = []
    monkeypatch.setattr(serving, "materialize", lambda df, path, **how: written.append(path) or materialize(df, path, **how))
    assert serving.refresh_from_portal_pages(spark, small_dir).count()
    assert [path.rsplit("/", 1)[-1].split("-")[0] for path in written] == ["refreshed"]

"""Portal-page ingest and audits against a plain-Python reading of the same rules."""

import datetime as dt
import json
import os

import pandas as pd
import pytest

from docketlens.plans import ingest
from docketlens.schemas import DATASET_FIELDS
from docketlens.sources import portal


def _expected(pages: pd.DataFrame):
    used, audit = {}, {}
    for (run, ds), grp in pages.groupby(["fetch_run", "dataset"]):
        a = dict(pages=len(grp), error_pages=int((grp.http_status != 200).sum()), retried_offsets=0,
                 corrupt_pages=0, records=0)
        last = None
        for off, og in grp.groupby("page_offset"):
            ok = og[og.http_status == 200]
            if (og.http_status != 200).any() and len(ok):
                a["retried_offsets"] += 1
            for body in ok.body:
                try:
                    arr = json.loads(body)
                    valid = isinstance(arr, list)
                except ValueError:
                    valid = False
                a["corrupt_pages"] += not valid
            if len(ok):
                pick = ok.sort_values(["fetched_at", "page_id"]).iloc[-1]
                try:
                    arr = json.loads(pick.body)
                    arr = arr if isinstance(arr, list) else None
                except ValueError:
                    arr = None
                if arr is not None:
                    used[(run, ds, off)] = arr
                    a["records"] += len(arr)
                    last = (off, len(arr) == 0)
        a["ends_with_empty"] = bool(last and last[1])
        audit[(run, ds)] = a
    stops = {}
    for (run, ds, off), arr in used.items():
        if not arr:
            stops[(run, ds)] = min(off, stops.get((run, ds), off))
    records = {(ds, run, off, i): rec for (run, ds, off), arr in used.items()
               if off < stops.get((run, ds), float("inf")) for i, rec in enumerate(arr)}
    return records, audit


def _check(spark, pages_df, pdf, landing):
    records, audit = _expected(pdf)
    landed = portal.ingest_pages(pages_df, landing)
    got = {(r.dataset, r.fetch_run, r.page_offset, r.position): r
           for r in portal.ingested_keys(landed).collect()}
    assert set(got) == set(records)
    for k, rec in records.items():
        for f in ("case_id", "case_participant_id", "charge_version_id"):
            v = rec.get(f)
            assert got[k][f] == (None if v is None else v if isinstance(v, str) else json.dumps(v))
    got_audit = {(r.fetch_run, r.dataset): r.asDict() for r in portal.fetch_audit(pages_df).collect()}
    assert set(got_audit) == set(audit)
    for k, a in audit.items():
        assert {f: got_audit[k][f] for f in a} == a
    fields = {}
    for (ds, *_), rec in records.items():
        for f in set(rec):
            fields[(ds, f)] = fields.get((ds, f), 0) + 1
    for ds in DATASET_FIELDS:
        for f in DATASET_FIELDS[ds]:
            fields.setdefault((ds, f), 0)
    got_fields = {(r.dataset, r.field): (r.n_records, r.declared) for r in portal.field_audit(pages_df).collect()}
    assert got_fields == {k: (n, k[1] in DATASET_FIELDS[k[0]]) for k, n in fields.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_ingest_matches_python(spark, data_root, folder, scratch_dir):
    path = os.path.join(data_root, folder, "portal_pages.parquet")
    _check(spark, spark.read.parquet(path), pd.read_parquet(path), scratch_dir)


def test_ingest_rules_on_made_up_pages(spark, scratch_dir):
    t = dt.datetime(2024, 6, 29)
    def rec(i, **kw):
        return {"case_id": f"c{i}", "case_participant_id": "p", "charge_version_id": "v", **kw}

    # Made-up pages: an error then a retry, a truncated body, a repeated record, an unknown
    # field, a numeric id, the empty end page and a stray page after it.
    rows = [
        (1, 1, "sentencing", 0, 500, t, 200, json.dumps([rec(1), rec(2, extra_field=1)])),
        (2, 1, "sentencing", 500, 500, t + dt.timedelta(seconds=1), 503, '{"error": true}'),
        (3, 1, "sentencing", 500, 500, t + dt.timedelta(seconds=2), 200, json.dumps([rec(3), rec(3)])),
        (4, 1, "sentencing", 1000, 500, t + dt.timedelta(seconds=3), 200, json.dumps([rec(4)])[:-5]),
        (5, 1, "sentencing", 1500, 500, t + dt.timedelta(seconds=4), 200, json.dumps([{"case_id": 17}])),
        (6, 1, "sentencing", 2000, 500, t + dt.timedelta(seconds=5), 200, "[]"),
        (7, 1, "sentencing", 2500, 500, t + dt.timedelta(seconds=6), 200, json.dumps([rec(9)])),
        (8, 2, "initiation", 0, 500, t, 429, '{"error": true}'),
    ]
    schema = ("page_id long, fetch_run long, dataset string, page_offset long, page_limit int, "
              "fetched_at timestamp, http_status int, body string")
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
    _check(spark, spark.createDataFrame(rows, schema), pdf, scratch_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_records_read_back_whole(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    out = {r.dataset: r for r in ingest.land_source_records(spark, data_dir).collect()}
    for ds in ("initiation", "disposition", "sentencing"):
        assert out[ds].rows_in == out[ds].rows_out and out[ds].files >= 1
    from docketlens.sources import landing
    from docketlens.sources.tables import new_work_dir

    src = spark.read.parquet(os.path.join(data_dir, "sentencing.parquet"))
    folder_out = new_work_dir(spark, "landing-check")
    landing.land_json(src, folder_out, records_per_file=1000)
    back = landing.read_landed(src.schema, folder_out, spark)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    assert len(back.inputFiles()) == -(-src.count() // 1000)


def test_landed_records_take_little_room(spark, scratch_dir):
    from docketlens.sources import landing

    # Made-up records with a long value that all of them share.
    rows = spark.range(2000).selectExpr("cast(id as string) as case_id", "repeat('COURT ', 50) as court_name")
    landing.land_json(rows, f"{scratch_dir}/landed")
    files = spark.read.format("binaryFile").load(f"{scratch_dir}/landed")
    assert files.selectExpr("sum(length)").first()[0] < 2000 * 300 / 5
    assert landing.read_landed(rows.schema, f"{scratch_dir}/landed", spark).exceptAll(rows).count() == 0

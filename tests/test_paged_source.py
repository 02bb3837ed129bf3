"""The paged portal source reads every page once, in parallel, and stops at empty pages."""

import json
import os

from docketlens.sources.paged import PortalPagesSource
from docketlens.sources.portal import ingested_keys, ingest_pages


def test_pages_are_read_by_offset_until_empty(spark, scratch_dir):
    # Made-up portal pages served from local files: 7 records in pages of 2, then empty pages.
    pages_dir = os.path.join(scratch_dir, "pages")
    os.makedirs(pages_dir)
    records = [{"case_id": f"15000000000{i}", "case_participant_id": "p", "charge_version_id": "v"}
               for i in range(7)]
    for offset in range(0, 20, 2):
        with open(os.path.join(pages_dir, f"{offset}.json"), "w") as f:
            json.dump(records[offset:offset + 2], f)
    spark.dataSource.register(PortalPagesSource)
    pages = (spark.read.format("portal_pages")
             .option("url", f"file://{pages_dir}/{{offset}}.json")
             .option("dataset", "sentencing").option("fetch_run", 3)
             .option("page_size", 2).option("partitions", 3).load())
    rows = pages.collect()
    offsets = sorted(r.page_offset for r in rows)
    assert offsets == sorted(set(offsets))
    assert {0, 2, 4, 6, 8} <= set(offsets)
    assert all(r.http_status == 200 and r.fetch_run == 3 for r in rows)
    landed = ingest_pages(pages, os.path.join(scratch_dir, "landed"))
    keys = sorted(r.case_id for r in ingested_keys(landed).collect())
    assert keys == sorted(r["case_id"] for r in records)


def test_a_page_that_fails_once_keeps_its_records(spark, scratch_dir, monkeypatch):
    from docketlens.sources import paged, portal

    # Made-up pages: the first answer for the second page is an error, and one array spreads over several lines.
    os.makedirs(f"{scratch_dir}/pages")
    for offset, body in {0: '[{"case_id":"1"},{"case_id":"2"}]', 2: '[\n{"case_id":"3"}\n,{"case_id":"4"}]', 4: "[]"}.items():
        with open(f"{scratch_dir}/pages/{offset}.json", "w") as f:
            f.write(body)
    real = paged._fetch

    def failing_once(url, token, timeout):
        marker = f"{scratch_dir}/failed"
        if url.endswith("/2.json") and not os.path.exists(marker):
            open(marker, "w").close()
            return 503, "{}"
        return real(url, token, timeout)

    monkeypatch.setattr(paged, "_fetch", failing_once)
    pages = paged.fetch_pages(spark, f"{scratch_dir}/fetched", url=f"file://{scratch_dir}/pages/{{offset}}.json", page_size=2,
                              partitions=1, dataset="initiation")
    landed = portal.ingest_pages(pages, f"{scratch_dir}/landed")
    got = landed["initiation"].select("page_offset", "position", "case_id").collect()
    assert sorted(map(tuple, got)) == [(0, 0, "1"), (0, 1, "2"), (2, 0, "3"), (2, 1, "4")]
    assert sorted(r.http_status for r in pages.collect()) == [200, 200, 200, 503]
    assert [r.page_offset for r in portal.read_array_files(spark, f"{scratch_dir}/landed/_pages").orderBy("page_offset").collect()] == [0, 2]

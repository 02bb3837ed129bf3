"""Message decoding, last write per case, arrival order and publishing, checked against
plain-Python versions of the same rules."""

import json
import os

import pandas as pd
import pytest

from docketlens.functions.messages import decode_value
from docketlens.operators.messages import classify
from docketlens.plans import messages
from docketlens.schemas import MESSAGE_FIELDS

FOLDERS = ["sf0.001", "odd"]


def _strict(text):
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "unparsable", None
    if not isinstance(obj, dict):
        return "unparsable", None
    if not isinstance(obj.get("case_id"), str) or obj["case_id"] == "":
        return "no_case_id", None
    return "valid", obj


def _messages(data_root, folder):
    return pd.read_parquet(os.path.join(data_root, folder, "case_messages.parquet"))


# Made-up message values for the test, most of them deliberately broken.
@pytest.mark.parametrize("text,status", [
    ('{"case_id":"1","judge":"a"}', "valid"),
    ('{"case_id":"1"} x', "unparsable"),          # text after the object
    ('{"case_id":"1",}', "unparsable"),
    ("{'case_id':'1'}", "unparsable"),
    ('{"case_id":"a\\qb"}', "unparsable"),         # bad escape
    ('{"case_id":"1","n":NaN}', "unparsable"),
    ('[{"case_id":"1"}]', "unparsable"),
    ('{bad', "unparsable"),
    ('{"case_id":""}', "no_case_id"),
    ('{"case_id":7}', "no_case_id"),
    ('{"judge":"x"}', "no_case_id"),
    ('{"case_id":"1","case_id":"2"}', "valid"),
])
def test_decode_rules(text, status):
    assert decode_value(text)[0] == status


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_and_quarantine_partition_the_topic(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    raw = _messages(data_root, folder)
    expected_valid, expected_bad = {}, {}
    for r in raw.itertuples():
        status, obj = _strict(r.value)
        key = (r.kafka_partition, r.kafka_offset)
        if status == "valid":
            expected_valid[key] = tuple(obj.get(f) for f in MESSAGE_FIELDS)
        else:
            expected_bad[key] = status
    got = {(r.kafka_partition, r.kafka_offset): tuple(r[f] for f in MESSAGE_FIELDS)
           for r in messages.decode_case_messages(spark, data_dir).collect()}
    assert got == expected_valid
    bad = {(r.kafka_partition, r.kafka_offset): r.reason
           for r in messages.quarantine_bad_messages(spark, data_dir).collect()}
    assert bad == expected_bad


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_message_per_case(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    raw = _messages(data_root, folder)
    last_in_part, counts = {}, {}
    for r in raw.itertuples():
        status, obj = _strict(r.value)
        if status != "valid":
            continue
        cid = obj["case_id"]
        counts[cid] = counts.get(cid, 0) + 1
        k = (cid, r.kafka_partition)
        if k not in last_in_part or r.kafka_offset > last_in_part[k][0]:
            last_in_part[k] = (r.kafka_offset, r.kafka_timestamp, obj)
    best = {}
    for (cid, part), (off, ts, obj) in last_in_part.items():
        cand = (ts, part, off, obj)
        if cid not in best or cand[:3] > best[cid][:3]:
            best[cid] = cand
    got = {r.case_id: r for r in messages.latest_message_per_case(spark, data_dir).collect()}
    assert set(got) == set(best)
    for cid, (ts, part, off, obj) in best.items():
        r = got[cid]
        assert (r.kafka_partition, r.kafka_offset, r.n_messages) == (part, off, counts[cid])
        assert r.judge == obj.get("judge")


@pytest.mark.parametrize("folder", FOLDERS)
def test_out_of_order_messages(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    raw = _messages(data_root, folder).sort_values(["kafka_partition", "kafka_offset"])
    expected = {}
    for part, grp in raw.groupby("kafka_partition"):
        prior = None
        for r in grp.itertuples():
            if prior is not None and r.kafka_timestamp < prior:
                expected[(part, r.kafka_offset)] = (prior - r.kafka_timestamp).total_seconds()
            prior = r.kafka_timestamp if prior is None else max(prior, r.kafka_timestamp)
    got = {(r.kafka_partition, r.kafka_offset): r.lag_seconds
           for r in messages.out_of_order_messages(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_out_of_order_spans_offset_ranges(spark):
    from docketlens.operators.messages import out_of_order
    import datetime as dt

    t0 = dt.datetime(2024, 7, 1)
    rows = [(0, i, t0 + dt.timedelta(seconds=s)) for i, s in enumerate([10, 5, 20, 1, 30, 25])]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_timestamp timestamp")
    got = {r.kafka_offset: r.lag_seconds for r in out_of_order(df, offset_range=2).collect()}
    assert got == {1: 5.0, 3: 19.0, 5: 5.0}


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_messages_decode_to_the_row_text(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    out = messages.publish_case_messages(spark, data_dir).collect()
    assert out
    for r in out:
        status, obj = _strict(r.value)
        assert status == "valid" and obj["case_id"] == r.key
        assert list(obj) == MESSAGE_FIELDS


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_counts_and_serving_rows(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    raw = _messages(data_root, folder)
    statuses = [_strict(v)[0] for v in raw["value"]]
    c = messages.stream_message_counts(spark, data_dir).first()
    assert c.messages == len(raw)
    assert c.valid == statuses.count("valid")
    assert c.unparsable == statuses.count("unparsable")
    assert c.no_case_id == statuses.count("no_case_id")
    seen, resent = set(), 0
    for r in raw.sort_values(["kafka_partition", "kafka_offset"]).itertuples():
        k = (r.kafka_partition, r.key, r.value)
        resent += k in seen
        seen.add(k)
    assert c.resent == resent
    latest = {r.case_id: r for r in messages.latest_message_per_case(spark, data_dir).collect()}
    rows = {r.case_id: r for r in messages.stream_cases_to_serving(spark, data_dir).collect()}
    assert set(rows) == set(latest) and c.distinct_cases == len(latest)
    for cid, r in rows.items():
        assert r.offense_title == latest[cid].disposition_charged_offense_title
        assert (r.received_date, r.predicted_risk_percentile) == ("2021-12-07", "50")


def test_values_of_any_depth_are_decided(spark):
    # Made-up values: very deep members, valid and broken, and a second value after the first.
    deep = "[" * 50_000 + "]" * 50_000
    values = ['{"case_id":"1","x":%s}' % deep, '{"case_id":"1","x":%s}' % deep[:-1], '{"case_id":"1","x":%s},{}' % deep,
              '{"case_id":"","x":%s}' % deep, deep]
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kafka_partition int, kafka_offset long, value string")
    got = {r.kafka_offset: (r.status, r.case_id) for r in classify(rows).collect()}
    assert got == {0: ("valid", "1"), 1: ("unparsable", None), 2: ("unparsable", None), 3: ("no_case_id", None), 4: ("unparsable", None)}

"""Stream scoring equals a plain-Python evaluation of the saved model; stream and batch agree."""

import math
import os
import re

import pytest

from docketlens.functions.scoring import DEFAULT_RISK_MEAN, DEFAULT_RISK_STDDEV
from docketlens.operators import clean as cleaning
from docketlens.plans import messages, training
from docketlens.plans.context import CourtRun
from docketlens.schemas import CATEGORICAL_FEATURES

_INT = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?)([0-9]*)(?:\.[0-9]*)?[ \t\n\x0b\f\r]*$")
_INT_SHAPE = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\x0b\f\r]*$")
_FLOAT = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*$")


def _int(text):
    if text is None or not _INT_SHAPE.match(text):
        return None
    sign, digits = _INT.match(text).groups()
    v = int(sign + (digits or "0"))
    return v if -2**31 <= v < 2**31 else None


def _float(text):
    import numpy as np
    m = _FLOAT.match(text) if text is not None else None
    return float(np.float32(float(m.group(1)))) if m else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_scores_match_python_evaluation(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    run = CourtRun.shared(spark, data_dir)
    bundle = run.bundle
    coefs = {r.slot: r.coefficient for r in training.fit_risk_model(spark, data_dir).collect()}
    offsets = bundle.index.slot_offsets()
    latest = {r.case_id: r for r in messages.latest_message_per_case(spark, data_dir).collect()}
    scored = {r.case_id: r for r in messages.stream_score_cases(spark, data_dir).collect()}
    assert set(scored) == set(latest)
    med = bundle.medians
    for cid, m in latest.items():
        x = {0: _int(m.charge_count), 1: _int(m.age_at_incident), 2: _float(m.bond_amount_current)}
        x[0] = med["charge_count"] if x[0] is None else x[0]
        x[1] = med["age_at_incident"] if x[1] is None else x[1]
        x[2] = med["bond_amount_current"] if x[2] is None else x[2]
        flagged = False
        for feature in CATEGORICAL_FEATURES:
            labels = bundle.index.labels[feature]
            v = getattr(m, "judge" if feature == "sentence_judge" else feature)
            v = "unknown" if v in (None, "") else v
            if v not in labels:
                flagged = True
                v = "unknown" if "unknown" in labels else labels[0]
            i = labels.index(v)
            if i < len(labels) - 1:
                x[offsets[feature] + i] = 1.0
        z = coefs[-1] + sum(coefs[k] * v for k, v in x.items())
        risk = 1 / (1 + math.exp(-z))
        got = scored[cid]
        assert got.kafka_offset == m.kafka_offset
        assert got.flagged == flagged
        assert got.risk == pytest.approx(risk, rel=1e-9, abs=1e-12)
        p = (1 + math.erf((risk - DEFAULT_RISK_MEAN) / (DEFAULT_RISK_STDDEV * math.sqrt(2)))) / 2
        exact = math.floor(p * 100 + 0.5)
        assert abs(got.predicted_risk_percentile - exact) <= (1 if abs(p * 100 % 1 - 0.5) < 1e-3 else 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_and_batch_agree_without_empty_categories(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    run = CourtRun.shared(spark, data_dir)
    kept = cleaning.with_parsed_numbers(run.linked).filter("_kept")
    chosen = {r.case_id: r for r in cleaning.one_row_per_case(kept).collect()}
    rows = messages.stream_batch_score_agreement(spark, data_dir).collect()
    assert len(rows) == run.clean.count()
    for r in rows:
        c = chosen[r.case_id]
        has_empty = any(getattr(c, f) == "" for f in CATEGORICAL_FEATURES)
        if not has_empty:
            assert r.agree, r


def test_agreement_reads_the_charges_that_cleaning_chose(spark, small_dir):
    run = CourtRun.shared(spark, small_dir)
    read = set(messages.stream_batch_score_agreement(spark, small_dir).inputFiles())
    assert read & set(run.chosen.inputFiles())
    assert not read & set(run.linked.inputFiles())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unseen_category_report_matches_python(spark, data_root, folder):
    import json

    import pandas as pd

    from docketlens.plans import cleaning

    data_dir = os.path.join(data_root, folder)
    labels = {}
    for r in cleaning.category_indexes(spark, data_dir).collect():
        labels.setdefault(r.column_name, set()).add(r.category)
    raw = pd.read_parquet(os.path.join(data_dir, "case_messages.parquet"))
    expected = set()
    for r in raw.itertuples():
        try:
            obj = json.loads(r.value, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("case_id"), str) or not obj["case_id"]:
            continue
        for feature in CATEGORICAL_FEATURES:
            v = obj.get("judge" if feature == "sentence_judge" else feature)
            v = "unknown" if v in (None, "") else v
            if v not in labels[feature]:
                expected.add((r.kafka_partition, r.kafka_offset, feature, v))
    got = {(r.kafka_partition, r.kafka_offset, r.column_name, r.value)
           for r in messages.unseen_category_report(spark, data_dir).collect()}
    assert got == expected

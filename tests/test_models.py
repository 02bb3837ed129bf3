"""Model fits satisfy their objectives; percentiles match brute force; bundles round-trip."""

import os

import numpy as np
import pytest

from docketlens.plans import cleaning, training
from docketlens.plans.context import CourtRun


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def fitted(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    run = CourtRun.shared(spark, data_dir)
    feats = cleaning.one_hot_features(spark, data_dir).collect()
    clean = run.clean.select("case_id", "commitment_term", "nth_percentile").collect()
    ids = sorted(r["case_id"] for r in clean)
    pos = {c: i for i, c in enumerate(ids)}
    width = run.category_index.width()
    x = np.zeros((len(ids), width))
    for r in feats:
        x[pos[r["case_id"]], r["slot"]] = r["value"]
    y = np.zeros(len(ids))
    thr = np.zeros(len(ids))
    for r in clean:
        y[pos[r["case_id"]]] = r["commitment_term"]
        thr[pos[r["case_id"]]] = r["nth_percentile"]
    return run, data_dir, ids, x, y, thr


def _coefs(df):
    rows = {r["slot"]: r["coefficient"] for r in df.collect()}
    return rows[-1], np.array([rows[i] for i in range(len(rows) - 1)])


def test_ridge_solves_its_normal_equations(spark, fitted):
    run, data_dir, ids, x, y, thr = fitted
    b, w = _coefs(training.fit_sentence_model(spark, data_dir))
    n = len(y)
    sd = x.std(axis=0)
    sd_y = y.std()
    active = sd > 0
    xc = x[:, active] - x[:, active].mean(axis=0)
    yc = y - y.mean()
    lhs = xc.T @ xc / n + np.diag(0.1 / sd_y * sd[active] ** 2)
    w_ref = np.zeros(x.shape[1])
    w_ref[active] = np.linalg.solve(lhs, xc.T @ yc / n)
    b_ref = y.mean() - x.mean(axis=0) @ w_ref
    np.testing.assert_allclose(w, w_ref, rtol=1e-4, atol=1e-8)
    assert abs(b - b_ref) <= 1e-4 * max(1.0, abs(b_ref))


def test_logistic_gradient_vanishes_and_mean_risk_is_label_rate(spark, fitted):
    run, data_dir, ids, x, y, thr = fitted
    b1, w1 = _coefs(training.fit_sentence_model(spark, data_dir))
    label = ((b1 + x @ w1) > thr).astype(float)
    got = {r["case_id"]: r["label"] for r in training.lengthy_sentence_labels(spark, data_dir).collect()}
    expected_value = b1 + x @ w1
    for i, c in enumerate(ids):
        if abs(expected_value[i] - thr[i]) > 1e-6 * max(1.0, abs(thr[i])):
            assert got[c] == label[i]
    b, w = _coefs(training.fit_risk_model(spark, data_dir))
    p = 1 / (1 + np.exp(-(b + x @ w)))
    sd = x.std(axis=0, ddof=1)
    grad = x.T @ (p - label) / len(label) + 0.001 * sd ** 2 * w
    assert abs(np.mean(p - label)) < 1e-4
    active = sd > 0
    # Stationarity in standardized units, where the optimizer works.
    assert np.max(np.abs(grad[active] / sd[active])) < 1e-5
    # Every coefficient equals the exact minimum, which Newton's method reaches from here.
    exact, full = np.append(w[active], b), np.column_stack([x[:, active], np.ones(len(x))])
    penalty = np.append(0.001 * sd[active] ** 2, 0)
    for _ in range(20):
        q = 1 / (1 + np.exp(-full @ exact))
        hessian = (full.T * (q * (1 - q))) @ full / len(x) + np.diag(penalty)
        exact = exact - np.linalg.solve(hessian, full.T @ (q - label) / len(x) + penalty * exact)
    np.testing.assert_array_less(np.abs(w[active] - exact[:-1]), np.maximum(1e-3 * np.abs(exact[:-1]), 1e-5))
    m = training.calibration_moments(spark, data_dir).first()
    assert abs(m["mean_risk"] - m["label_rate"]) < 1e-4
    assert abs(m["mean_risk"] - p.mean()) < 1e-4
    assert abs(m["stddev_risk"] - p.std(ddof=1)) < 1e-3


def test_reloaded_models_score_identically(spark, fitted):
    run, data_dir, *_ = fitted
    rows = training.model_roundtrip_scores(spark, data_dir).collect()
    assert len(rows) == run.clean.count()
    assert all(abs(r["risk_before"] - r["risk_after"]) <= 1e-12 for r in rows)


def test_percentiles_match_brute_force(spark, fitted):
    run, data_dir, *_ = fitted
    exact = training.empirical_risk_percentile(spark, data_dir).collect()
    approx = {r["case_id"]: r for r in training.approx_risk_percentile(spark, data_dir).collect()}
    risks = np.array([r["risk"] for r in exact])
    n = len(risks)
    for r in exact:
        smaller = int((risks < r["risk"]).sum())
        leq = int((risks <= r["risk"]).sum())
        assert r["empirical_percentile"] == pytest.approx(smaller / (n - 1), abs=1e-12)
        a = approx[r["case_id"]]["approx_percentile"]
        lo, hi = smaller / (n - 1), (leq - 1) / (n - 1)
        assert lo - 1e-3 <= a <= hi + 1e-3
    pairs = sorted((approx[c]["risk"], approx[c]["approx_percentile"]) for c in approx)
    assert all(a[1] <= b[1] + 1e-15 for a, b in zip(pairs, pairs[1:]))


def test_risk_by_offense_category_matches_pandas(spark, fitted):
    run, data_dir, *_ = fitted
    import math

    risks = run.risks.toPandas()
    cats = run.clean.select("case_id", "offense_category").toPandas()
    df = cats.merge(risks, on="case_id")
    m = run.bundle.moments
    p = 0.5 * (1 + df["risk"].map(lambda r: math.erf((r - m["mean_risk"]) / (m["stddev_risk"] * math.sqrt(2)))))
    df["very_high"] = (p * 100).map(lambda v: math.floor(v + 0.5) > 90).astype(float)
    expected = df.groupby("offense_category").agg(n=("case_id", "size"), label_rate=("label", "mean"),
                                                  mean_risk=("risk", "mean"), vh=("very_high", "mean"))
    got = {r.offense_category: r for r in training.risk_by_offense_category(spark, data_dir).collect()}
    assert set(got) == set(expected.index)
    for cat, e in expected.iterrows():
        g = got[cat]
        assert g.n_cases == e.n
        assert abs(g.label_rate - e.label_rate) < 1e-12 and abs(g.mean_risk - e.mean_risk) < 1e-12
        assert abs(g.very_high_share - e.vh) <= 1.0 / e.n + 1e-12

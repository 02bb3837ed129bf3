"""Reports on the risk model: later cases, single factors, defendants, and the shared serving table."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketlens.plans import explain, messages, serving, training
from docketlens.plans.context import CourtRun
from docketlens.sources.tables import lasting_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_factor_odds_multiply_to_the_odds_of_the_case(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    run = CourtRun.shared(spark, data_dir)
    product, judges = defaultdict(float), defaultdict(set)
    judge_of = {r.case_id: r.sentence_judge for r in run.clean.select("case_id", "sentence_judge").collect()}
    rows = explain.risk_factor_odds(spark, data_dir).collect()
    assert len(rows) == 10 * len(judge_of)
    for r in rows:
        product[r.case_id] += math.log(r.odds_ratio)
        if r.factor == "sentence_judge":
            judges[judge_of[r.case_id]].add(round(r.odds_ratio, 9))
    assert all(len(ratios) == 1 for ratios in judges.values())
    risk = {r.case_id: r.risk for r in run.risks.collect()}
    base = np.median([math.log(risk[c] / (1 - risk[c])) - total for c, total in product.items()])
    for case, total in product.items():
        assert risk[case] == pytest.approx(1 / (1 + math.exp(-base - total)), abs=1e-8)


def test_evaluation_counts_pairs_of_later_cases(spark, small_dir):
    got = explain.evaluate_models_on_later_cases(spark, small_dir).first()
    clean = CourtRun.shared(spark, small_dir).clean.select(
        "incident_begin_date", "commitment_term", "nth_percentile").toPandas().dropna(subset="incident_begin_date")
    earlier = clean[clean.incident_begin_date <= "2021-12-31"]
    later = clean[clean.incident_begin_date > "2021-12-31"]
    assert (got.n_train, got.n_test) == (len(earlier), len(later))
    assert got.rmse_mean == pytest.approx(np.sqrt(((later.commitment_term - earlier.commitment_term.mean()) ** 2).mean()))
    assert got.excess_rate == pytest.approx((later.commitment_term > later.nth_percentile).mean())
    assert got.rmse_years >= 0 and 0 <= got.mean_risk <= 1 and 0 <= got.auc <= 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_defendant_has_their_longest_standing_sentence(spark, data_root, folder):
    from docketlens.operators.clean import with_parsed_numbers

    data_dir = os.path.join(data_root, folder)
    run = CourtRun.shared(spark, data_dir)
    got = {(r.case_id, r.case_participant_id): r.commitment_term for r in explain.score_each_defendant(spark, data_dir).collect()}
    longest = defaultdict(list)
    for r in with_parsed_numbers(run.linked).filter("_kept").collect():
        if r.current_sentence is not False:
            longest[r.case_id, r.case_participant_id].append(r._years)
    expected = {}
    for who, years in longest.items():
        known = [y for y in years if y is not None]
        term = float(math.trunc(max(known))) if known else run.medians["commitment_term"]
        if term <= 100:
            expected[who] = term
    assert got == expected


def test_outlook_agrees_with_the_stream_scores(spark, small_dir):
    outlook = {r.case_id: r for r in messages.stream_sentence_outlook(spark, small_dir).collect()}
    scores = {r.case_id: r.predicted_risk_percentile for r in messages.stream_score_cases(spark, small_dir).collect()}
    assert {c: r.predicted_risk_percentile for c, r in outlook.items()} == scores
    assert all(r.expected_value is not None for r in outlook.values())
    assert any(r.mean_commitment_term is not None for r in outlook.values())


def test_lookups_see_batch_and_streamed_rows_of_one_table(spark, small_dir):
    answers = serving.serve_batch_and_stream_lookups(spark, small_dir).collect()
    streamed = {r.case_id: r.predicted_risk_percentile for r in messages.stream_score_cases(spark, small_dir).collect()}
    batch = {r.case_id: r.predicted_risk_percentile for r in training.score_batch_view(spark, small_dir).collect()}
    assert len(answers) == spark.read.parquet(f"{small_dir}/lookup_requests.parquet").count()
    for r in answers:
        source = "stream" if r.case_id_text in streamed else "batch" if r.case_id_text in batch else None
        assert (r.found, r.source) == (source is not None, source)
        if source:
            assert r.score == (streamed if source == "stream" else batch)[r.case_id_text]
    case = next(iter(streamed))
    one = serving.served_now(spark, lasting_dir(spark, small_dir, "serving"), case).collect()
    assert [(r.case_id, r.source) for r in one] == [(case, "stream")]


def test_refresh_from_pages_keeps_unscored_rows(spark, small_dir):
    rows = serving.refresh_from_portal_pages(spark, small_dir)
    prior = spark.read.parquet(f"{small_dir}/served_cases.parquet")
    assert rows.select("case_id").distinct().count() == rows.count()
    assert prior.join(rows, "case_id", "left_anti").count() == 0
    plain = serving.refresh_serving_table(spark, small_dir).filter(F.col("source") == "update")
    assert rows.filter(F.col("source") == "update").count() > plain.count()

"""Tables and models keep their names: a rerun replaces them, later sessions open them, earlier frames stay readable."""

import os

import pytest

from docketlens.plans import messages, serving, training
from docketlens.plans.context import BATCH_VIEW, CLEAN, LINKED, CourtRun, saved_models, saved_table
from docketlens.sources import versions
from docketlens.sources.tables import lasting_dir


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_versions_replace_each_other_whole(spark, scratch_dir):
    place = f"{scratch_dir}/numbers"
    assert versions.newest(spark, place) is None
    with pytest.raises(FileNotFoundError):
        versions.open_table(spark, place)
    first = versions.save_table(spark.range(3), place)
    second = versions.save_table(spark.range(5), place)

    def stopped(path):
        spark.range(7).write.parquet(path)
        raise RuntimeError("stopped before publishing")

    with pytest.raises(RuntimeError):
        versions.save(spark, place, stopped)
    assert (first.count(), second.count(), versions.open_table(spark, place).count()) == (3, 5, 5)
    assert versions.versions(spark, place).count() == 2


def test_another_session_opens_what_a_refresh_saved(spark, small_dir):
    view = _rows(training.score_batch_view(spark, small_dir))
    run = CourtRun.shared(spark, small_dir)
    later = spark.newSession()
    assert _rows(saved_table(later, small_dir, BATCH_VIEW)) == view
    assert saved_table(later, small_dir, LINKED).count() == run.linked.count()
    assert saved_table(later, small_dir, CLEAN).count() == run.clean.count()
    models = saved_models(later, small_dir)
    assert models.risk_model.coefficients == run.bundle.risk_model.coefficients
    assert models.medians == run.medians

    earlier, before = run.linked, run.linked.count()
    CourtRun.fresh(spark, small_dir).linked
    assert earlier.count() == before == saved_table(later, small_dir, LINKED).count()
    assert versions.versions(spark, lasting_dir(spark, small_dir, LINKED)).count() >= 2


def test_lookups_find_a_case_that_the_scoring_stream_wrote(spark, small_dir):
    serving.load_serving_table(spark, small_dir)
    table = lasting_dir(spark, small_dir, "serving")
    loaded = {r.case_id for r in serving.served_now(spark, table).collect()}
    scored = {r.case_id: r for r in messages.stream_score_cases(spark, small_dir).collect()}
    new = sorted(set(scored) - loaded)[0]
    row = serving.served_now(spark, table, new).first()
    assert row.source == "stream" and float(row.predicted_risk_percentile) == scored[new].predicted_risk_percentile
    served = serving.served_now(spark, table)
    assert served.count() == len(loaded | set(scored))


def test_a_handover_keeps_the_stream_for_cases_without_a_batch_row(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = serving.hand_over_streamed_cases(spark, data_dir).collect()
    streamed = {r.case_id: r for r in messages.stream_score_cases(spark, data_dir).collect()}
    run = CourtRun.shared(spark, data_dir)
    batch = {r.case_id for r in run.clean.filter(run.side("2023-01-01") == "batch").select("case_id").collect()}
    assert {r.case_id for r in got} == batch | set(streamed) and len(got) == len(batch | set(streamed))
    for r in got:
        assert r.source == ("batch" if r.case_id in batch else "stream")
        assert r.retired == (r.case_id in batch and r.case_id in streamed)
        if r.source == "stream":
            assert abs(r.risk - streamed[r.case_id].risk) < 1e-9
    assert sorted(map(repr, serving.hand_over_streamed_cases(spark, data_dir).collect())) == sorted(map(repr, got))

"""Physical plans: pruned scans, no Python in batch scoring, no window over all cases."""

import contextlib
import io
import re

from docketlens.plans import cleaning, training


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_link_scans_read_only_owned_columns(spark, small_dir):
    plan = _plan(cleaning.CourtRun.shared(spark, small_dir).linked_plan)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    widths = sorted(len(s.split(",")) for s in schemas)
    assert widths == [7, 16, 26], widths


def test_batch_scoring_stays_in_the_jvm(spark, small_dir):
    plan = _plan(training.score_batch_view(spark, small_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_no_window_over_all_cases(spark, small_dir):
    for df in (cleaning.clean_case_table(spark, small_dir).select("*"),
               cleaning.one_charge_per_case(spark, small_dir),
               cleaning.peer_group_thresholds(spark, small_dir)):
        plan = _plan(df)
        for window in re.findall(r"Window \[.*", plan):
            assert "partitionspec=[]" not in window.replace(" ", "").lower()
        assert "SinglePartition" not in plan

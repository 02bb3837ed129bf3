import os

import pytest

from docketlens.plans import serving, serving_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_served_score_staleness(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = serving.served_score_staleness(spark, data_dir)
    assert_same_rows(got, data_dir, serving_sql.SERVED_SCORE_STALENESS_SQL)
    assert {r["status"] for r in got.collect()} >= {"placeholder", "stale", "current"}

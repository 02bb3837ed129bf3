"""Jobs over the message topic read a table that is a folder of several files."""

import tempfile

import pytest

from docketlens.plans import messages, serving
from docketlens.schemas import SOURCE_DATASETS
from docketlens.sources.tables import read_table


@pytest.fixture(scope="module")
def folders(spark, small_dir):
    """The court tables, each written as a folder of three files."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in (*SOURCE_DATASETS, "case_messages", "served_cases"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture(scope="module")
def cases(spark, folders):
    """The cases that valid messages name."""
    return {r["case_id"] for r in messages.decode_case_messages(spark, folders).select("case_id").collect()}


def test_hand_over_reads_all_files(spark, folders, cases):
    served = {r["case_id"]: r["source"] for r in serving.hand_over_streamed_cases(spark, folders).collect()}
    assert cases and cases <= set(served)
    assert "stream" in served.values()


def test_preview_shows_messages_of_all_files(spark, folders):
    rows = messages.stream_batch_preview(spark, folders).collect()
    first = messages.decode_case_messages(spark, folders).orderBy("kafka_partition", "kafka_offset").limit(10).collect()
    assert len(first) == 10
    assert [r["case_id"] for r in sorted(rows, key=lambda r: r["row_in_batch"])] == [r["case_id"] for r in first]


def test_risk_bands_cover_all_files(spark, folders, cases):
    assert {r["case_id"] for r in messages.stream_latest_risk_band(spark, folders).collect()} == cases


def test_counts_cover_all_files(spark, folders, cases):
    row = messages.stream_message_counts(spark, folders).first()
    assert row["messages"] == read_table(spark, folders, "case_messages").count()
    assert row["distinct_cases"] == len(cases)


def test_scores_cover_all_files(spark, folders, cases):
    assert {r["case_id"] for r in messages.stream_score_cases(spark, folders).collect()} == cases


def test_outlook_covers_all_files(spark, folders, cases):
    assert {r["case_id"] for r in messages.stream_sentence_outlook(spark, folders).collect()} == cases

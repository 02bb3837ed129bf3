"""The stream job survives stops, restarts, replays and a crash inside a batch."""

import datetime as dt
import glob
import os

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from docketlens.functions.messages import encode_value
from docketlens.schemas import MESSAGE_FIELDS, MESSAGE_TOPIC_SCHEMA
from docketlens.streaming.case_stream import CaseStreamJob, message_files_stream, placeholder_rows, run_to_end


def _topic_rows():
    """Made-up messages for the test: repeats, bad JSON, a missing id, two partitions."""
    t0 = dt.datetime(2024, 7, 1)
    rows = []
    for i in range(60):
        case = f"1500000000{i % 7:02d}"
        fields = {f: f"{f}-{i}" for f in MESSAGE_FIELDS}
        fields["case_id"] = case
        value = "{" + ",".join(f'"{k}":"{v}"' for k, v in fields.items()) + "}"
        if i % 13 == 5:
            value = "{bad"
        if i % 17 == 3:
            value = '{"judge":"x"}'
        part = i % 2
        # Some timestamps run backwards to check that offsets, not clocks, decide.
        ts = t0 + dt.timedelta(minutes=i if i % 11 else i - 30)
        rows.append(("cases", part, i // 2, ts, case, value))
    return rows


def _write_files(spark, rows, folder, n_files):
    per = (len(rows) + n_files - 1) // n_files
    for k in range(n_files):
        chunk = rows[k * per:(k + 1) * per]
        (spark.createDataFrame(chunk, MESSAGE_TOPIC_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part={k:03d}"))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _failing_rows(marker):
    """Placeholder rows of a job that stops inside its first micro-batch after ``marker`` is written."""

    def fail_once(values: pd.Series) -> pd.Series:
        if os.path.exists(marker):
            raise RuntimeError("stopped inside a batch")
        return values

    check = F.pandas_udf(fail_once, "string")
    return lambda valid: placeholder_rows(valid).withColumn("judge", check("judge"))


def _forget_last_commit(job, name):
    commits = sorted(glob.glob(f"{job.checkpoint(name)}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for path in (commits[-1], os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")):
        if os.path.exists(path):
            os.remove(path)


def test_restart_replay_and_crash_match_one_run(spark, scratch_dir):
    rows = _topic_rows()
    src_all = f"{scratch_dir}/all"
    _write_files(spark, rows, src_all, 6)

    once = CaseStreamJob(f"{scratch_dir}/once")
    assert once.serving_rows() is None
    run_to_end(once, message_files_stream(spark, src_all, max_files_per_trigger=2))
    expected = _sorted(once.serving_rows())
    expected_rejects = _sorted(once.rejects())
    assert len(expected) == 7 and len(expected_rejects) == 9

    # Files arrive in three steps; the job is stopped and restarted between them, once in the middle of a batch.
    src, marker = f"{scratch_dir}/incoming", f"{scratch_dir}/fail"
    job = CaseStreamJob(f"{scratch_dir}/restarted", _failing_rows(marker))
    parts = sorted(glob.glob(f"{src_all}/part=*"))
    for step, upto in enumerate([2, 4, 6]):
        for p in parts[:upto]:
            name = os.path.basename(p)
            if not os.path.exists(f"{src}/{name}"):
                spark.read.parquet(p).write.parquet(f"{src}/{name}")
        if step == 1:
            before = _sorted(job.serving_rows())
            open(marker, "w").close()
            with pytest.raises(StreamingQueryException):
                run_to_end(job, message_files_stream(spark, src, max_files_per_trigger=1))
            for query in spark.streams.active:
                query.awaitTermination()
            assert _sorted(job.serving_rows()) == before
            os.remove(marker)
        run_to_end(job, message_files_stream(spark, src, max_files_per_trigger=1))

    # Forget the last commits so that the last batches are processed again.
    for name in ("rows", "rejects"):
        _forget_last_commit(job, name)
    run_to_end(job, message_files_stream(spark, src, max_files_per_trigger=1))

    assert _sorted(job.serving_rows()) == expected
    assert _sorted(job.rejects()) == expected_rejects


def test_encode_round_trip_keeps_quotes_backslashes_and_accents(spark):
    from docketlens.operators.messages import classify

    # Made-up field text with characters that need escaping.
    title = 'WIRE FRAUD/"SCHEME" \\ TO DEFRAUD – Ångström'
    df = spark.createDataFrame([(title,)], "t string").select(
        *[(F.lit("150000000001") if f == "case_id" else F.col("t")).alias(f) for f in MESSAGE_FIELDS])
    value = df.select(encode_value().alias("value"))
    out = classify(value).first()
    assert out.status == "valid" and out.disposition_charged_offense_title == title


def test_the_stream_keeps_one_row_for_each_case_and_partition(spark, scratch_dir):
    _write_files(spark, _topic_rows(), f"{scratch_dir}/src", 6)
    job = CaseStreamJob(f"{scratch_dir}/job")
    run_to_end(job, message_files_stream(spark, f"{scratch_dir}/src", max_files_per_trigger=1))
    assert job.last_rows().count() == 14

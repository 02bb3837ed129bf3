"""Running reference SQL in DuckDB and comparing results with Spark's."""

import glob
import math
import os

import duckdb


def duckdb_rows(data_dir, sql):
    """Rows of ``sql`` over every Parquet table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_round(v))) for v in row)


def _round(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir, sql, rel=1e-9, abs_=1e-9, columns=True):
    """The Spark result equals the SQL result as a multiset of rows, floats within tolerance."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    if columns:
        assert list(got_cols) == list(cols), (got_cols, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), (g, e)

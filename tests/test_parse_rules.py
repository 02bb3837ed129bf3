"""The numeric text rules in Spark agree with a direct Python reading on generated strings."""

import random
import struct

from pyspark.sql import functions as F

from docketlens.functions.parse import parse_float, parse_int

_WS = " \t\n\x0b\f\r"


def _python_int(text):
    t = text.strip(_WS)
    body = t[1:] if t[:1] in "+-" else t
    if not body or any(ch not in "0123456789." for ch in body) or body.count(".") > 1:
        return None
    whole = body.split(".")[0]
    v = int(whole or "0") * (-1 if t[:1] == "-" else 1)
    return v if -2**31 <= v < 2**31 else None


def _python_float(text):
    import re
    t = text.strip(_WS)
    if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    try:
        return struct.unpack("f", struct.pack("f", v))[0]
    except OverflowError:
        return float("inf") if v > 0 else float("-inf")


def _samples(n, seed):
    """Made-up numeric texts for the test: fixed edge cases plus random strings."""
    rng = random.Random(seed)
    alphabet = "0123456789" * 3 + "+-. e,x" + _WS
    out = ["", ".", "-.", "+", "-", "3.", ".5", "1e2", "99999999999", "2147483647", "-2147483648",
           "2147483648", "0000000000000000012", " 7 ", "12,500", "n/a", "\t-2.9\n", "1.5e-3", "e5", "1e"]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 9))))
    return out


def test_integer_and_float_rules_match_python(spark):
    texts = _samples(3000, 11)
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_int(F.col("t")).alias("i"), parse_float(F.col("t")).alias("f"))
    for row in df.collect():
        assert row.i == _python_int(row.t), row
        expected = _python_float(row.t)
        assert (row.f is None and expected is None) or row.f == expected, row

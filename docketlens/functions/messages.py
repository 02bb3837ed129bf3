"""Decoding and encoding case messages.

A message value must be strict JSON (RFC 8259): no single quotes, no NaN or
Infinity, no bad escapes, no raw control characters and nothing after the
top-level value.  Spark's own JSON readers tolerate some of these, so the
check runs as a small Arrow-batched Python helper around the standard ``json``
module.  Values nested too deeply for it are decided by Spark's reader, which
follows any depth.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketlens.schemas import MESSAGE_FIELDS

VALID = "valid"
UNPARSABLE = "unparsable"
NO_CASE_ID = "no_case_id"
_TOO_DEEP = "too_deep"


DECODED_TYPE = T.StructType(
    [T.StructField("status", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS])


def _reject_constant(name: str):
    raise ValueError(f"not a JSON number: {name}")


def _member_text(obj: dict, name: str):
    if name not in obj or obj[name] is None:
        return None
    v = obj[name]
    return _storable(v if isinstance(v, str) else json.dumps(v, ensure_ascii=False))


def _storable(text: str) -> str:
    """Text with U+FFFD for halves of surrogate pairs, which JSON can escape but no encoding can hold."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def decode_value(text: str | None) -> tuple:
    """Status and the eleven fields of one message value."""
    empty = (None,) * len(MESSAGE_FIELDS)
    if text is None:
        return (UNPARSABLE, *empty)
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return (UNPARSABLE, *empty)
    except RecursionError:
        return (_TOO_DEEP, *empty)
    if not isinstance(obj, dict):
        return (UNPARSABLE, *empty)
    case_id = obj.get("case_id")
    if not isinstance(case_id, str) or case_id == "":
        return (NO_CASE_ID, *empty)
    return (VALID, *[_member_text(obj, f) for f in MESSAGE_FIELDS])


@F.pandas_udf(DECODED_TYPE)
def decode_values(values: pd.Series) -> pd.DataFrame:
    """Decode a batch of message values into status and the eleven fields."""
    sys.set_int_max_str_digits(0)  # a valid number may have any number of digits
    return pd.DataFrame([decode_value(v) for v in values], columns=["status", *MESSAGE_FIELDS])


def _status_and_fields(message: Column) -> Column:
    """Status and fields of an object that Spark has read; null stands for text that is no object."""
    named = F.length(message["case_id"]) > 0
    status = F.when(message.isNull(), UNPARSABLE).when(named, VALID).otherwise(NO_CASE_ID)
    return F.struct(status.alias("status"), *[F.when(named, message[f]).alias(f) for f in MESSAGE_FIELDS])


def decoded(messages, value: str = "value"):
    """Messages with a ``_msg`` struct of status and fields."""
    text = F.col(value)
    fields = ", ".join(f"{f}: string" for f in MESSAGE_FIELDS)
    limits = {"maxNestingDepth": str(2**31 - 1), "maxNumLen": str(2**31 - 1), "allowSingleQuotes": "false",
              "allowNonNumericNumbers": "false"}
    deep = F.when(F.col("_read.status") == _TOO_DEEP, F.concat(F.lit("["), text, F.lit(",{}]")))
    # A deep value must be the only element before the empty object, so nothing can follow it.
    read = messages.withColumn("_read", decode_values(text)).withColumn("_pair", F.from_json(deep, f"array<struct<{fields}>>", limits))
    whole = F.when(F.size("_pair") == 2, F.col("_pair")[0])
    return read.withColumn("_msg", F.when(F.col("_read.status") == _TOO_DEEP, _status_and_fields(whole)).otherwise(
        F.col("_read"))).drop("_read", "_pair")


def encode_value(cols: dict[str, Column] | None = None) -> Column:
    """One JSON object of the eleven fields in message order; null is sent as ''."""
    cols = cols or {f: F.col(f) for f in MESSAGE_FIELDS}
    return F.to_json(F.struct(*[F.coalesce(cols[f].cast("string"), F.lit("")).alias(f)
                                for f in MESSAGE_FIELDS]))


def _ship_with_udf() -> None:
    """Send this module's code with the UDF, so Python workers need no installed package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_udf()

"""Reading numeric text fields as the cleaning job does.

Raw fields are text exactly as served.  Two rules turn them into numbers:

* integer rule (age, charge count, sentence term): surrounding ASCII white
  space is ignored; an optional sign, digits and an optional fraction give the
  integer part, truncated toward zero; anything else, or a value outside the
  32-bit range, is null.  Exponents are not accepted, so ``"1e2"`` is null.
* float rule (bond amount): a decimal number with optional sign, fraction and
  exponent, rounded to the nearest 32-bit float; anything else is null.

Both are built from JVM-side expressions so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = r"[ \t\n\x0B\f\r]*"
# Patterns end in \z: $ also matches before a last line terminator such as U+0085 or U+2028.

# Optional sign, then digits with an optional fraction, or a fraction alone ('.' included).
INTEGER_TEXT = rf"^{_WS}([+-]?)([0-9]*)(?:\.[0-9]*)?{_WS}\z"
_INTEGER_SHAPE = rf"^{_WS}[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]*){_WS}\z"

# Decimal number with optional sign, fraction and exponent.
FLOAT_TEXT = rf"^{_WS}([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}\z"


def parse_int(c: Column | str) -> Column:
    """Integer rule: integer part of a plain decimal text, null otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    sign = F.regexp_extract(c, INTEGER_TEXT, 1)
    digits = F.regexp_extract(c, INTEGER_TEXT, 2)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(c.rlike(_INTEGER_SHAPE), whole.try_cast("int"))


def parse_float(c: Column | str) -> Column:
    """Float rule: a decimal number rounded to the nearest 32-bit float, null otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(FLOAT_TEXT), F.regexp_extract(c, FLOAT_TEXT, 1).try_cast("float"))


def term_years(term: Column | str, unit: Column | str) -> Column:
    """Sentence length in years from an integer term and its unit text.

    The unit is compared lower-cased: months are divided by 12, days by 365
    and a natural-life term counts 35 years per unit.  Any other unit, a null
    unit included, leaves the term unchanged.
    """
    term = F.col(term) if isinstance(term, str) else term
    unit = F.col(unit) if isinstance(unit, str) else unit
    u = F.lower(unit)
    t = term.cast("double")
    return (F.when(u == "months", t / 12)
            .when(u == "days", t / 365)
            .when(u == "natural life", t * 35)
            .otherwise(t))


# Commitment units the cleaning job keeps; the comparison is exact.
KEPT_UNITS = ["Natural Life", "Year(s)", "Months", "Days"]


def unit_kept(unit: Column | str) -> Column:
    """True only for the four kept unit texts, compared exactly; null is not kept."""
    unit = F.col(unit) if isinstance(unit, str) else unit
    return F.coalesce(unit.isin(*KEPT_UNITS), F.lit(False))


def truncate_toward_zero(x: Column) -> Column:
    """Drop the fraction of a double toward zero, keeping the double type."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double")


def year_of(date_text: Column | str) -> Column:
    """Calendar year of a served date text: 'YYYY-MM-DD...' or 'MM/DD/YYYY'; null otherwise."""
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    iso = F.regexp_extract(c, r"^([0-9]{4})-[0-9]{2}-[0-9]{2}", 1)
    us = F.regexp_extract(c, r"^[0-9]{2}/[0-9]{2}/([0-9]{4})$", 1)
    return (F.when(iso != "", iso).when(us != "", us)).cast("int")

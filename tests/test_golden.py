"""A hand-sized set of linked charges run through the cleaning job, with every value worked out."""

import pytest

from docketlens.operators.clean import clean_cases
from docketlens.schemas import BOOLEAN_FIELDS, LINKED_COLUMNS

# (case, participant, category, title, age, bond, term, unit); made up for the test.
ROWS = [
    ("c01", "1", "Theft", "T1", "20", "1000", "18", "Months"),
    ("c01", "2", "Theft", "T1", "40", "2000", "9", "Year(s)"),
    ("c02", "1", "Theft", "T1", None, None, "2.5", "Year(s)"),
    ("c03", "1", "Theft", "T1", "30", "3000", "364", "Days"),
    ("c04", "1", "Theft", "T1", "50", "4000", "two", "Year(s)"),
    ("c05", "1", None, "T2", "60", "5000", "1", "Natural Life"),
    ("c06", "1", None, "T2", "25", "n/a", "3", "Natural Life"),
    ("c07", "1", "Arson", "T3", "99", "9000", "500", "Dollars"),
    ("c08", "1", "Arson", "T3", "99", "9000", "6", "months"),
    ("c09", "1", "Theft", "T1", "35", "500", "6", "Months"),
    ("c10", "1", "Theft", "T1", "99", "9000", "4", None),
    ("c11", "1", "Theft", "T1", "45", "1500", "30", "Days"),
]


def _linked(spark, rows):
    records = []
    for case, part, cat, title, age, bond, term, unit in rows:
        r = {c: None for c in LINKED_COLUMNS}
        r.update(case_id=case, case_participant_id=part, charge_version_id="v1", offense_category=cat,
                 disposition_charged_offense_title=title, age_at_incident=age, bond_amount_current=bond,
                 commitment_term=term, commitment_unit=unit, charge_count="1")
        records.append(tuple(r[c] for c in LINKED_COLUMNS))
    schema = ", ".join(f"{c} {'boolean' if c in BOOLEAN_FIELDS else 'string'}" for c in LINKED_COLUMNS)
    return spark.createDataFrame(records, schema)


def test_golden_clean_rows(spark):
    result = clean_cases(_linked(spark, ROWS))
    assert result.medians == {"age_at_incident": 35.0, "bond_amount_current": 2000.0,
                              "commitment_term": 1.5, "charge_count": 1.0}
    got = {r.case_id: (r.offense_category, r.age_at_incident, r.bond_amount_current, r.commitment_term,
                       r.nth_percentile)
           for r in result.clean.collect()}
    assert got == {
        "c01": ("Theft", 20.0, 1000.0, 1.0, 1.5),
        "c02": ("Theft", 35.0, 2000.0, 2.0, 1.5),
        "c03": ("Theft", 30.0, 3000.0, 0.0, 1.5),
        "c04": ("Theft", 50.0, 4000.0, 1.5, 1.5),
        "c05": ("unknown", 60.0, 5000.0, 35.0, 35.0),
        "c09": ("Theft", 35.0, 500.0, 0.0, 1.5),
        "c11": ("Theft", 45.0, 1500.0, 0.0, 1.5),
    }


def test_all_null_median_column_fails_naming_it(spark):
    rows = [(c, p, cat, t, None, b, term, u) for c, p, cat, t, _, b, term, u in ROWS]
    with pytest.raises(ValueError, match="age_at_incident"):
        clean_cases(_linked(spark, rows))


# Made-up numeric texts for the test.
@pytest.mark.parametrize("text,value", [
    ("2.5", 2), ("-2.9", -2), (" 7 ", 7), (".5", 0), ("3.", 3), (".", 0), ("+4", 4),
    ("two", None), ("", None), ("1e2", None), ("99999999999", None), ("12,500", None), ("-", None),
    ("\t34.0\n", 34), ("-2147483648", -2147483648), ("2147483648", None),
])
def test_integer_rule(spark, text, value):
    from pyspark.sql import functions as F
    from docketlens.functions.parse import parse_int

    assert spark.createDataFrame([(text,)], "t string").select(parse_int(F.col("t"))).first()[0] == value


# Made-up numeric texts for the test.
@pytest.mark.parametrize("text,value", [
    ("12500", 12500.0), (" 2.5 ", 2.5), ("1e2", 100.0), ("-1", -1.0), (".5", 0.5), ("3.", 3.0),
    ("12,500", None), ("n/a", None), ("", None), ("NaN", None), ("Infinity", None), (".", None),
])
def test_float_rule(spark, text, value):
    from pyspark.sql import functions as F
    from docketlens.functions.parse import parse_float

    assert spark.createDataFrame([(text,)], "t string").select(parse_float(F.col("t"))).first()[0] == value

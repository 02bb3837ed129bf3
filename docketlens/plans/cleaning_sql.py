"""Reference SQL (DuckDB dialect) stating what the linking and cleaning jobs return.

Each constant is one self-contained query over the source tables registered
as views under their own names.  Tests run them next to the Spark jobs and
compare results.  They are written for clarity, not speed: windows over
whole tables stand in for the grouped aggregates the jobs use.
"""

_WS = r"[ \t\n\v\f\r]*"
_INT_SHAPE = rf"^{_WS}[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*){_WS}$"
_INT_PARTS = rf"^{_WS}([+-]?)([0-9]*)(\.[0-9]*)?{_WS}$"
_FLOAT_SHAPE = rf"^{_WS}([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?){_WS}$"


def _int_rule(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{_INT_SHAPE}') THEN TRY_CAST("
            f"regexp_extract({c}, '{_INT_PARTS}', 1) || coalesce(nullif("
            f"regexp_extract({c}, '{_INT_PARTS}', 2), ''), '0') AS INTEGER) END")


def _float_rule(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{_FLOAT_SHAPE}') THEN TRY_CAST("
            f"regexp_extract({c}, '{_FLOAT_SHAPE}', 1) AS FLOAT) END")


LINKED_SQL = """
SELECT i.case_id, i.case_participant_id, i.charge_version_id,
  i.updated_offense_category, i.bond_type_current, i.bond_amount_current,
  i.bond_electronic_flag_current,
  d.chapter, d.act, d.section, d.class, d.aoic, d.event, d.event_date,
  d.law_enforcement_agency, d.judge, d.unit, d.incident_end_date, d.received_date,
  d.charge_count,
  s.charge_id, s.offense_category, s.primary_charge, s.disposition_charged_offense_title,
  s.age_at_incident, s.gender, s.race, s.incident_begin_date, s.arrest_date,
  s.arraignment_date, s.sentence_judge, s.court_name, s.court_facility, s.sentence_phase,
  s.sentence_date, s.sentence_type, s.current_sentence, s.commitment_type,
  s.commitment_term, s.commitment_unit, s.length_of_case_in_days, s.felony_review_date,
  s.felony_review_result
FROM initiation i
JOIN disposition d ON i.case_id = d.case_id AND i.case_participant_id = d.case_participant_id
  AND i.charge_version_id = d.charge_version_id
JOIN sentencing s ON i.case_id = s.case_id AND i.case_participant_id = s.case_participant_id
  AND i.charge_version_id = s.charge_version_id
"""

_LINKED_COLS = [
    "case_id", "case_participant_id", "charge_version_id", "updated_offense_category",
    "bond_type_current", "bond_amount_current", "bond_electronic_flag_current", "chapter", "act",
    "section", "class", "aoic", "event", "event_date", "law_enforcement_agency", "judge", "unit",
    "incident_end_date", "received_date", "charge_count", "charge_id", "offense_category",
    "primary_charge", "disposition_charged_offense_title", "age_at_incident", "gender", "race",
    "incident_begin_date", "arrest_date", "arraignment_date", "sentence_judge", "court_name",
    "court_facility", "sentence_phase", "sentence_date", "sentence_type", "current_sentence",
    "commitment_type", "commitment_term", "commitment_unit", "length_of_case_in_days",
    "felony_review_date", "felony_review_result",
]
_ENCODED = ["sentence_judge", "unit", "gender", "race", "court_name", "offense_category",
            "disposition_charged_offense_title", "bond_type_current"]

PARSED_SQL = f"""
SELECT *,
  {_int_rule('age_at_incident')} AS _age,
  {_int_rule('charge_count')} AS _count,
  {_int_rule('commitment_term')} AS _term,
  {_float_rule('bond_amount_current')} AS _bond,
  CASE lower(commitment_unit)
    WHEN 'months' THEN ({_int_rule('commitment_term')}) / 12
    WHEN 'days' THEN ({_int_rule('commitment_term')}) / 365
    WHEN 'natural life' THEN ({_int_rule('commitment_term')}) * 35.0
    ELSE CAST({_int_rule('commitment_term')} AS DOUBLE) END AS _years,
  coalesce(commitment_unit IN ('Natural Life', 'Year(s)', 'Months', 'Days'), false) AS _kept
FROM linked
"""


def _lower_quantile(expr: str, p: float, source: str) -> str:
    return (f"(SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n "
            f"FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM {source}) WHERE v IS NOT NULL) "
            f"WHERE rn = ceil(n * {p}))")


_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in
                   ["case_participant_id", "charge_version_id"] +
                   [c for c in _LINKED_COLS[3:]])

_TYPED_COLS = ",\n  ".join(
    "coalesce(_count::DOUBLE, (SELECT charge_count FROM med)) AS charge_count" if c == "charge_count"
    else "coalesce(_age::DOUBLE, (SELECT age_at_incident FROM med)) AS age_at_incident" if c == "age_at_incident"
    else "coalesce(_bond::DOUBLE, (SELECT bond_amount_current FROM med)) AS bond_amount_current"
    if c == "bond_amount_current"
    else "coalesce(trunc(_years), (SELECT commitment_term FROM med)) AS commitment_term"
    if c == "commitment_term"
    else f"coalesce({c}, 'unknown') AS {c}" if c in _ENCODED
    else c
    for c in _LINKED_COLS)

BASE_CTES = f"""
linked AS ({LINKED_SQL}),
parsed AS ({PARSED_SQL}),
kept AS (SELECT * FROM parsed WHERE _kept),
med AS (SELECT
  {_lower_quantile('_age', 0.5, 'kept')} AS age_at_incident,
  {_lower_quantile('_bond', 0.5, 'kept')} AS bond_amount_current,
  {_lower_quantile('_years', 0.5, 'kept')} AS commitment_term,
  {_lower_quantile('_count', 0.5, 'kept')} AS charge_count),
ranked AS (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY {_ORDER}) AS _rn,
  count(*) OVER (PARTITION BY case_id) AS n_rows FROM kept),
chosen AS (SELECT * FROM ranked WHERE _rn = 1),
typed AS (SELECT * FROM (SELECT
  {_TYPED_COLS}
  FROM chosen) WHERE commitment_term <= 100),
grp AS (SELECT charge_count, offense_category, disposition_charged_offense_title, commitment_term,
  row_number() OVER (PARTITION BY charge_count, offense_category, disposition_charged_offense_title
                     ORDER BY commitment_term) AS rn,
  count(*) OVER (PARTITION BY charge_count, offense_category, disposition_charged_offense_title) AS n
  FROM typed),
thr AS (SELECT charge_count, offense_category, disposition_charged_offense_title,
  max(n) AS n_cases, max(CASE WHEN rn = ceil(0.75 * n) THEN commitment_term END) AS nth_percentile
  FROM grp GROUP BY ALL),
clean AS (SELECT t.*, thr.nth_percentile FROM typed t JOIN thr
  USING (charge_count, offense_category, disposition_charged_offense_title))
"""


def _with(select: str) -> str:
    return f"WITH {BASE_CTES}\n{select}"


LINKED_CHARGE_RECORDS_SQL = LINKED_SQL

CLEAN_CASE_TABLE_SQL = _with(f"SELECT {', '.join(_LINKED_COLS)}, nth_percentile FROM clean")

CASE_SENTENCE_THRESHOLDS_SQL = _with("SELECT case_id, commitment_term, nth_percentile FROM clean")

PEER_GROUP_THRESHOLDS_SQL = _with(
    "SELECT charge_count, offense_category, disposition_charged_offense_title, n_cases, nth_percentile FROM thr")

MEAN_SENTENCE_BY_PEER_GROUP_SQL = _with("""
SELECT charge_count, offense_category, disposition_charged_offense_title, count(*) AS n_cases,
  avg(commitment_term) AS mean_commitment_term, max(nth_percentile) AS nth_percentile
FROM clean GROUP BY ALL""")

EXCESS_SENTENCE_RATE_BY_JUDGE_SQL = _with("""
SELECT sentence_judge, count(*) AS n_cases,
  sum(CASE WHEN commitment_term > nth_percentile THEN 1 ELSE 0 END) AS n_excess,
  sum(CASE WHEN commitment_term > nth_percentile THEN 1 ELSE 0 END) / count(*) AS excess_rate
FROM clean GROUP BY sentence_judge""")

EXCESS_SENTENCE_RATE_BY_DEMOGRAPHICS_SQL = _with("""
SELECT race, gender, count(*) AS n_cases,
  sum(CASE WHEN commitment_term > nth_percentile THEN 1 ELSE 0 END) AS n_excess,
  sum(CASE WHEN commitment_term > nth_percentile THEN 1 ELSE 0 END) / count(*) AS excess_rate
FROM clean GROUP BY race, gender""")

_CAT_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce({c}, 'unknown') AS category FROM linked" for c in _ENCODED)

CATEGORY_INDEXES_SQL = _with(f"""
SELECT column_name, category, category_index, n_rows,
  CASE WHEN category_index < k - 1 THEN category_index END AS slot
FROM (SELECT column_name, category, n_rows,
        CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) - 1 AS INTEGER)
          AS category_index,
        count(*) OVER (PARTITION BY column_name) AS k
      FROM (SELECT column_name, category, count(*) AS n_rows FROM ({_CAT_UNION}) GROUP BY ALL))""")

_FEATURE_ORDER = ["sentence_judge", "unit", "gender", "race", "court_name", "offense_category",
                  "disposition_charged_offense_title"]
_CASE_CATS = " UNION ALL ".join(
    f"SELECT case_id, '{c}' AS column_name, {c} AS category FROM clean" for c in _FEATURE_ORDER)
_COL_POS = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {i} AS pos" for i, c in enumerate(_FEATURE_ORDER))

ONE_HOT_FEATURES_SQL = f"""
WITH {BASE_CTES},
counts AS (SELECT column_name, category, count(*) AS n_rows FROM ({_CAT_UNION}) GROUP BY ALL),
idx AS (SELECT column_name, category,
  row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) - 1 AS category_index,
  count(*) OVER (PARTITION BY column_name) AS k FROM counts),
pos AS ({_COL_POS}),
widths AS (SELECT p.column_name, p.pos, coalesce(max(i.k), 1) - 1 AS w
  FROM pos p LEFT JOIN idx i USING (column_name) GROUP BY ALL),
offsets AS (SELECT column_name, 3 + coalesce(sum(w) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING
  AND 1 PRECEDING), 0) AS off FROM widths),
slots AS (SELECT i.column_name, i.category, CAST(o.off + i.category_index AS INTEGER) AS slot
  FROM idx i JOIN offsets o USING (column_name) WHERE i.category_index < i.k - 1)
SELECT case_id, 0 AS slot, 'charge_count' AS feature, charge_count AS value FROM clean WHERE charge_count <> 0
UNION ALL SELECT case_id, 1, 'age_at_incident', age_at_incident FROM clean WHERE age_at_incident <> 0
UNION ALL SELECT case_id, 2, 'bond_amount_current', bond_amount_current FROM clean
  WHERE bond_amount_current <> 0
UNION ALL SELECT c.case_id, s.slot, c.column_name || '=' || c.category, 1.0
  FROM ({_CASE_CATS}) c JOIN slots s USING (column_name, category)
"""

BATCH_SPEED_SPLIT_SQL = _with("""
SELECT case_id, incident_begin_date,
  CASE WHEN incident_begin_date IS NULL THEN 'undated'
       WHEN incident_begin_date <= '2021-12-31' THEN 'batch' ELSE 'speed' END AS side
FROM clean""")

SPEED_SLICE_VIEW_SQL = _with("""
SELECT case_id, updated_offense_category, disposition_charged_offense_title, incident_begin_date,
  judge, charge_count, age_at_incident, bond_amount_current, sentence_judge, unit, gender, race,
  court_name, offense_category, nth_percentile, commitment_term
FROM clean WHERE incident_begin_date > '2021-12-31'""")

PREVIEW_FIRST_CASES_SQL = _with("""
SELECT case_id, offense_category, disposition_charged_offense_title, commitment_term, nth_percentile
FROM clean ORDER BY case_id LIMIT 20""")

PARSE_NUMERIC_FIELDS_SQL = _with("""
SELECT case_id, case_participant_id, charge_version_id, _age AS age_at_incident,
  _count AS charge_count, _term AS commitment_term, _bond AS bond_amount_current FROM parsed""")

SENTENCE_TERM_YEARS_SQL = _with("""
SELECT case_id, case_participant_id, charge_version_id, commitment_term, commitment_unit,
  _term AS term, _years AS years, _kept AS kept FROM parsed""")

UNIT_VALUE_PROFILE_SQL = _with("""
SELECT commitment_unit, count(*) AS n_rows, any_value(_kept) AS kept FROM parsed GROUP BY commitment_unit""")

UNPARSABLE_NUMERIC_VALUES_SQL = _with("""
SELECT column_name, raw_text, count(*) AS n_rows FROM (
  SELECT 'age_at_incident' AS column_name, age_at_incident AS raw_text, _age IS NULL AS bad FROM parsed
  UNION ALL SELECT 'charge_count', charge_count, _count IS NULL FROM parsed
  UNION ALL SELECT 'commitment_term', commitment_term, _term IS NULL FROM parsed
  UNION ALL SELECT 'bond_amount_current', bond_amount_current, _bond IS NULL FROM parsed)
WHERE raw_text IS NOT NULL AND bad GROUP BY ALL""")

MEDIAN_FILL_VALUES_SQL = _with("SELECT * FROM med")

ONE_CHARGE_PER_CASE_SQL = _with(
    "SELECT case_id, case_participant_id, charge_version_id, n_rows FROM chosen")

COLLAPSE_LOSS_REPORT_SQL = _with("""
SELECT unit_rows, cases, unit_rows - cases AS rows_dropped, multi_row_cases,
  CASE WHEN unit_rows > 0 THEN (unit_rows - cases) / unit_rows END AS share_dropped
FROM (SELECT (SELECT count(*) FROM kept) AS unit_rows,
             (SELECT count(DISTINCT case_id) FROM kept) AS cases,
             (SELECT count(*) FROM (SELECT case_id FROM kept GROUP BY case_id HAVING count(*) > 1))
               AS multi_row_cases)""")

INITIATION_EXPLORATORY_VIEW_SQL = """
SELECT * EXCLUDE (bond_type_current, bond_amount_current, bond_electronic_flag_current) FROM initiation"""

COMMON_CHARGE_KEYS_SQL = """
SELECT case_id, case_participant_id, charge_version_id FROM initiation
INTERSECT SELECT case_id, case_participant_id, charge_version_id FROM disposition
INTERSECT SELECT case_id, case_participant_id, charge_version_id FROM sentencing"""

UNLINKED_CHARGES_SQL = """
WITH k AS (
  SELECT DISTINCT case_id, case_participant_id, charge_version_id, 1 AS src FROM initiation
  UNION ALL SELECT DISTINCT case_id, case_participant_id, charge_version_id, 2 FROM disposition
  UNION ALL SELECT DISTINCT case_id, case_participant_id, charge_version_id, 3 FROM sentencing),
f AS (SELECT case_id, case_participant_id, charge_version_id,
        bool_or(src = 1) AS i, bool_or(src = 2) AS d, bool_or(src = 3) AS s
      FROM k GROUP BY ALL)
SELECT case_id, case_participant_id, charge_version_id,
  list_filter([CASE WHEN i THEN 'initiation' END, CASE WHEN d THEN 'disposition' END,
               CASE WHEN s THEN 'sentencing' END],
              lambda x: x IS NOT NULL) AS present,
  list_filter([CASE WHEN NOT i THEN 'initiation' END, CASE WHEN NOT d THEN 'disposition' END,
               CASE WHEN NOT s THEN 'sentencing' END], lambda x: x IS NOT NULL) AS missing
FROM f WHERE NOT (i AND d AND s)"""

DUPLICATE_CHARGE_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS dataset, case_id, case_participant_id, charge_version_id, sum(n) AS n_rows,
  count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)
GROUP BY case_id, case_participant_id, charge_version_id HAVING sum(n) > 1""" for t in
                                     ["initiation", "disposition", "sentencing"])

EXACT_DUPLICATE_RECORDS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS dataset, (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"""
                                       for t in ["initiation", "disposition", "sentencing"])

STAGE_COUNTS_SQL = f"""
WITH {BASE_CTES}, sides AS (SELECT CASE WHEN incident_begin_date IS NULL THEN 'undated'
                        WHEN incident_begin_date <= '2021-12-31' THEN 'batch' ELSE 'speed' END AS side
            FROM clean)
SELECT stage, n FROM (VALUES
  (1, 'initiation_rows', (SELECT count(*) FROM initiation)),
  (2, 'disposition_rows', (SELECT count(*) FROM disposition)),
  (3, 'sentencing_rows', (SELECT count(*) FROM sentencing)),
  (4, 'common_keys', (SELECT count(*) FROM (
      SELECT case_id, case_participant_id, charge_version_id FROM initiation
      INTERSECT SELECT case_id, case_participant_id, charge_version_id FROM disposition
      INTERSECT SELECT case_id, case_participant_id, charge_version_id FROM sentencing))),
  (5, 'linked_rows', (SELECT count(*) FROM linked)),
  (6, 'unit_rows', (SELECT count(*) FROM kept)),
  (7, 'cases', (SELECT count(DISTINCT case_id) FROM kept)),
  (8, 'capped_out', (SELECT count(DISTINCT case_id) FROM kept) - (SELECT count(*) FROM clean)),
  (9, 'clean_rows', (SELECT count(*) FROM clean)),
  (10, 'batch_rows', (SELECT count(*) FROM sides WHERE side = 'batch')),
  (11, 'speed_rows', (SELECT count(*) FROM sides WHERE side = 'speed')),
  (12, 'undated_rows', (SELECT count(*) FROM sides WHERE side = 'undated'))) AS t(i, stage, n)
ORDER BY i"""

EXCESS_SENTENCE_RATE_BY_JUDGE_YEAR_SQL = _with("""
SELECT sentence_judge, incident_year, count(*) AS n_cases,
  sum(CASE WHEN commitment_term > nth_percentile THEN 1 ELSE 0 END) AS n_excess,
  sum(CASE WHEN commitment_term > nth_percentile THEN 1 ELSE 0 END) / count(*) AS excess_rate
FROM (SELECT *, CAST(CASE
        WHEN regexp_matches(incident_begin_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN substr(incident_begin_date, 1, 4)
        WHEN regexp_matches(incident_begin_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN substr(incident_begin_date, 7, 4)
      END AS INTEGER) AS incident_year FROM clean)
GROUP BY sentence_judge, incident_year""")

PEER_GROUP_COVERAGE_SQL = _with("""
SELECT charge_count, offense_category, disposition_charged_offense_title, count(*) AS n_cases,
  count(*) FILTER (WHERE incident_begin_date <= '2021-12-31') AS batch_cases,
  count(*) FILTER (WHERE incident_begin_date > '2021-12-31') AS speed_cases,
  count(*) FILTER (WHERE incident_begin_date IS NULL) AS undated_cases,
  count(*) >= 4 AS can_exceed
FROM clean GROUP BY ALL""")

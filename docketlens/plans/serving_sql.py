"""Reference SQL (DuckDB dialect) for the lookup and risk-band reports and message order."""

_WS = r"[ \t\n\v\f\r]*"
_NUMBER = rf"^{_WS}([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?){_WS}$"


def _score(cell: str) -> str:
    return (f"CASE WHEN regexp_matches({cell}, '{_NUMBER}') "
            f"THEN TRY_CAST(regexp_extract({cell}, '{_NUMBER}', 1) AS DOUBLE) END")


def _band(score: str) -> str:
    return (f"CASE WHEN {score} IS NULL THEN 'unavailable' WHEN {score} <= 60 THEN 'lower' "
            f"WHEN {score} <= 90 THEN 'higher' ELSE 'very high' END")


def _pct(score: str) -> str:
    return (f"CASE WHEN {score} IS NULL THEN NULL WHEN {score} <= 60 THEN 99 - {score} "
            f"WHEN {score} <= 90 THEN {score} - 1 ELSE NULL END")


_LOOKUPS = f"""
looked AS (
  SELECT r.request_id, r.case_id_text, r.requested_at, s.case_id IS NOT NULL AS found,
    coalesce(s.offense_category, 'N/A') AS offense_category,
    coalesce(s.offense_title, 'N/A') AS offense_title,
    coalesce(s.received_date, 'N/A') AS received_date,
    coalesce(s.judge, 'N/A') AS judge,
    coalesce(s.predicted_risk_percentile, 'N/A') AS predicted_risk_percentile
  FROM lookup_requests r LEFT JOIN served_cases s ON s.case_id = r.case_id_text),
scored AS (SELECT *, {_score('predicted_risk_percentile')} AS score FROM looked)
"""

LOOKUP_CASE_RISK_SQL = f"""
WITH {_LOOKUPS}
SELECT request_id, case_id_text, found, offense_category, offense_title, received_date, judge,
  predicted_risk_percentile, score, {_band('score')} AS band, {_pct('score')} AS comparison_pct,
  CASE WHEN found THEN 'Predicted risk score for Case ID: ' || case_id_text || ' is ' || predicted_risk_percentile
       ELSE 'No records available for Case ID: ' || case_id_text END AS message
FROM scored"""

LOOKUP_HIT_RATE_SQL = f"""
WITH {_LOOKUPS}
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS request_date, count(*) AS n_requests,
  count(*) FILTER (WHERE found) AS n_found, count(*) FILTER (WHERE found) / count(*) AS hit_rate
FROM scored GROUP BY 1"""

RISK_BAND_REPORT_SQL = f"""
SELECT case_id, predicted_risk_percentile, score, {_band('score')} AS band, {_pct('score')} AS comparison_pct
FROM (SELECT *, {_score('predicted_risk_percentile')} AS score FROM served_cases)"""

OUT_OF_ORDER_MESSAGES_SQL = """
SELECT kafka_partition, kafka_offset, timezone('UTC', kafka_timestamp) AS kafka_timestamp,
  timezone('UTC', prior_max) AS prior_max,
  (epoch_us(prior_max) - epoch_us(kafka_timestamp)) / 1e6 AS lag_seconds
FROM (SELECT *, max(kafka_timestamp) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM case_messages)
WHERE kafka_timestamp < prior_max"""

SERVED_SCORE_STALENESS_SQL = """
WITH written AS (
  SELECT case_id, max(written_at) FILTER (target = 'serving') AT TIME ZONE 'UTC' AS served_at,
         max(written_at) FILTER (target = 'clean') AT TIME ZONE 'UTC' AS cleaned_at
  FROM case_writes GROUP BY case_id)
SELECT case_id, predicted_risk_percentile, served_at, cleaned_at,
       CASE WHEN predicted_risk_percentile IS NULL THEN NULL
            WHEN predicted_risk_percentile = '50' THEN 'placeholder'
            WHEN served_at IS NULL THEN NULL
            WHEN served_at < cleaned_at THEN 'stale'
            ELSE 'current' END AS status
FROM served_cases LEFT JOIN written USING (case_id)
"""

"""DuckDB SQL equivalents of the planning queries."""

from barmill.operators.sql import IS_COMPLETE, is_valid_date
from barmill.sources.sql import split_objects_sql

_DAYS_SINCE = "unnest(generate_series({}, DATE '2022-03-31', INTERVAL 1 DAY))::DATE"

UNRECORDED_DAYS = f"""(
    SELECT * FROM (
        SELECT job_name, {_DAYS_SINCE.format("TRY_CAST(first_extract_date AS DATE)")} AS missing_day
        FROM report_jobs WHERE {is_valid_date("first_extract_date")}) wanted
    WHERE NOT EXISTS (
        SELECT 1 FROM run_ledger
        WHERE job_name = wanted.job_name AND source_date[1:10] = missing_day::VARCHAR))"""

RESUME_POINTS = f"""(
    SELECT job_name, min(missing_day) AS resume_at, count(*) AS unrecorded
    FROM {UNRECORDED_DAYS} GROUP BY job_name)"""

EXTRACTION_PLAN_SQL = f"""
SELECT job_name, source_date, source_date < resume_at AS is_lookback
FROM (SELECT *, {_DAYS_SINCE.format("resume_at - 1")} AS source_date FROM {RESUME_POINTS})"""

JOB_BACKLOG_SQL = f"""
WITH jobs AS (
    SELECT *, {is_valid_date("first_extract_date")} AS usable,
           DATE '2022-03-31' - resume_at + 1 AS reported
    FROM report_jobs LEFT JOIN {RESUME_POINTS} USING (job_name))
SELECT job_name,
       CASE WHEN NOT usable THEN 'invalid' WHEN resume_at IS NULL THEN 'up_to_date'
            WHEN job_name NOT IN (SELECT job_name FROM run_ledger) THEN 'first_run'
            ELSE 'resume' END AS state,
       if(usable, coalesce(unrecorded, 0), NULL) AS missing_days,
       if(usable, coalesce(resume_at, DATE '2200-01-01'), NULL) AS report_from,
       if(usable, coalesce(reported + 1, 0), NULL) AS days_to_read,
       if(usable, coalesce(reported - unrecorded, 0), NULL) AS redone_days
FROM jobs"""

LEDGER_MISSING_DATES_SQL = f"""
SELECT job_name, min(missing_day) AS gap_start, max(missing_day) AS gap_end, count(*) AS gap_days
FROM (SELECT *, missing_day - (row_number() OVER (PARTITION BY job_name ORDER BY missing_day))::INT
                    AS stretch
      FROM {UNRECORDED_DAYS})
GROUP BY job_name, stretch"""

LEDGER_PROCESSED_DATES_SQL = f"""
WITH stamps AS (
    SELECT job_name, TRY_CAST(source_date[1:10] AS DATE) AS source_date,
           TRY_CAST(datetime_of_processing AS TIMESTAMP) AS parsed,
           datetime_of_processing IN (strftime(parsed, '%Y-%m-%d %H:%M:%S'),
                                      strftime(parsed, '%Y-%m-%d')) AS readable
    FROM run_ledger WHERE {is_valid_date("run_ledger.source_date[1:10]")})
SELECT job_name, source_date, count(*) AS entries,
       min(parsed) FILTER (readable) AS first_processed_at,
       max(parsed) FILTER (readable) AS last_processed_at
FROM stamps GROUP BY ALL"""

LEDGER_APPEND_SQL = f"""
SELECT nullif(job_name, '') AS job_name, nullif(source_date, '') AS source_date,
       nullif(datetime_of_processing, '') AS datetime_of_processing
FROM run_ledger
UNION ALL
SELECT nullif(job_name, ''), source_date::VARCHAR, '2022-03-31 23:30:00'
FROM ({EXTRACTION_PLAN_SQL}) WHERE NOT is_lookback"""

LEDGER_SCHEMA_CHECK_SQL = f"""
SELECT object_key, len(header)::INT AS column_count, len(records) AS entries,
       list_contains(header, 'source_date') AS can_plan,
       list_sort(header) = ['datetime_of_processing', 'source_date'] AS can_append
FROM {split_objects_sql("starts_with(object_key, 'meta/')")}"""

LOOKBACK_COVERAGE_SQL = f"""
WITH days AS (
    SELECT DISTINCT isin, TRY_CAST(trade_date AS DATE) AS d
    FROM minute_bars WHERE {IS_COMPLETE} AND {is_valid_date("trade_date")}),
gaps AS (
    SELECT isodow(now.d)::INT AS weekday, (now.d - was.d)::INT AS lookback_days
    FROM days now ASOF JOIN days was ON now.isin = was.isin AND now.d > was.d)
SELECT DISTINCT *, count(*) OVER (PARTITION BY weekday, lookback_days) AS report_rows,
       cume_dist() OVER (PARTITION BY weekday ORDER BY lookback_days) AS covered_share
FROM gaps"""

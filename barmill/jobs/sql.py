"""DuckDB reference queries for the outputs of the report job scenarios."""

from barmill.operators.sql import IS_COMPLETE, build_report_sql, is_valid_date
from barmill.plans.sql import RESUME_POINTS
from barmill.quality.sql import REJECTION_REASON
from barmill.revisions.sql import BARS_DEDUP_LATEST_SQL, corrected
from barmill.sources.sql import DELIVERED_BARS, IS_DATED

_FIRST_DATE = "DATE '2022-01-31'"
_RUN_AT = "2022-02-26 06:00:00"
_DELIVERED_CTE = f"delivered AS MATERIALIZED {DELIVERED_BARS}"
_FIRST_MISSING_DATE = f"""(
    SELECT min(wanted)::DATE
    FROM generate_series({_FIRST_DATE}, DATE '2022-02-26', INTERVAL 1 DAY) AS days(wanted)
    WHERE NOT EXISTS (SELECT 1 FROM run_ledger
                      WHERE job_name = 'main' AND source_date[1:10] = wanted::DATE::VARCHAR))"""


def _report_run_sql(
    first_date: str, run_at: str = _RUN_AT, landed_only: bool = False
) -> str:
    arrival_filter = f"modified_at <= TIMESTAMP '{run_at}'" if landed_only else "true"
    source_sql = f"""(
        SELECT * FROM delivered
        WHERE object_key[1:10] BETWEEN ({first_date} - 1)::VARCHAR AND '{run_at[:10]}'
          AND {arrival_filter})"""
    return f"(SELECT * FROM {build_report_sql(source_sql)} WHERE trade_date >= {first_date}::VARCHAR)"


REPORT_JOB_WAREHOUSE_APPEND_SQL = f"""
WITH {_DELIVERED_CTE}
SELECT * FROM report_archive UNION ALL SELECT *, TIMESTAMP '{_RUN_AT}' FROM {_report_run_sql(_FIRST_MISSING_DATE)}"""

REPORT_JOB_SNAPSHOT_SQL = f"""
WITH {_DELIVERED_CTE}
SELECT *, 'reports/main/daily_20220226_060000.parquet' AS snapshot_key FROM {_report_run_sql(_FIRST_MISSING_DATE)}"""

REPORT_JOB_FIRST_RUN_SQL = f"""
WITH {_DELIVERED_CTE},
recorded AS (SELECT ({_FIRST_DATE} + days::INT)::VARCHAR AS source_date FROM range(27) steps(days))
SELECT source_date, '{_RUN_AT}' AS datetime_of_processing, count(isin) AS report_rows,
       count(isin) - count(change_prev_closing_percent) AS null_changes,
       coalesce(sum(daily_traded_volume), 0)::BIGINT AS total_volume
FROM recorded LEFT JOIN {_report_run_sql(_FIRST_DATE)} ON trade_date = source_date GROUP BY source_date"""

REPORT_JOB_RESTART_SQL = f"""
WITH {_DELIVERED_CTE}
SELECT *, ({is_valid_date("trade_date")} AND trade_date <= '2022-02-26')::BIGINT AS times_recorded
FROM {_report_run_sql(_FIRST_MISSING_DATE)}"""

REPORT_JOB_SCHEDULED_RUNS_SQL = f"WITH {_DELIVERED_CTE} " + " UNION ALL ".join(
    f"SELECT TIMESTAMP '{run_at}' AS run_at, * FROM {_report_run_sql(first_date, run_at, landed_only=True)}"
    for first_date, run_at in (
        (_FIRST_DATE, "2022-02-02 22:00:00"),
        ("DATE '2022-02-03'", "2022-02-06 22:00:00"),
        ("DATE '2022-02-07'", "2022-02-16 12:30:00"),
        ("DATE '2022-02-17'", _RUN_AT),
    )
)

_BACKFILL_RUN_AT = "2022-02-10 12:30:00"

REPORT_JOB_BACKFILL_SQL = f"""
WITH {_DELIVERED_CTE}, redone AS {_report_run_sql(_FIRST_MISSING_DATE, landed_only=True)}
SELECT *, TIMESTAMP '{_RUN_AT}' AS run_at FROM redone
UNION ALL
SELECT *, TIMESTAMP '{_BACKFILL_RUN_AT}' FROM {_report_run_sql(_FIRST_DATE, _BACKFILL_RUN_AT, landed_only=True)}
WHERE trade_date NOT IN (SELECT trade_date FROM redone)"""

_EARLIEST_LATE_FILE_DATE = f"""(
    SELECT coalesce(min(TRY_CAST(object_key[1:10] AS DATE)), DATE '2022-02-17') FROM source_files
    WHERE object_key[1:10] BETWEEN '2022-01-31' AND '2022-02-16'
      AND modified_at > '2022-02-16 22:00:00' AND modified_at <= '{_RUN_AT}')"""

# Build one report from both runs' inputs. Dates affected by the second run get its timestamp.
REPORT_JOB_LATE_FILES_SQL = f"""
WITH {_DELIVERED_CTE},
seen AS (
    SELECT *, object_key[1:10] >= ({_EARLIEST_LATE_FILE_DATE} - 1)::VARCHAR AS again FROM delivered
    WHERE object_key[1:10] BETWEEN '2022-01-30' AND '2022-02-26' AND modified_at <= '{_RUN_AT}'),
read AS (SELECT * FROM seen WHERE again OR modified_at <= '2022-02-16 22:00:00')
SELECT *, if(trade_date >= (SELECT min(trade_date) FROM read WHERE again AND {IS_COMPLETE}),
             TIMESTAMP '{_RUN_AT}', TIMESTAMP '2022-02-16 22:00:00') AS run_at
FROM {build_report_sql("read")} WHERE trade_date >= '2022-01-31'"""

REPORT_JOB_DISTINCT_OBJECTS_SQL = f"""
WITH delivered AS MATERIALIZED (
    SELECT * FROM {DELIVERED_BARS} WHERE object_key IN (
        SELECT min(object_key) FROM source_files
        WHERE {IS_DATED} AND object_key[1:10] >= ({_FIRST_MISSING_DATE} - 1)::VARCHAR GROUP BY body))
SELECT * FROM {_report_run_sql(_FIRST_MISSING_DATE)}"""

REPORT_JOB_ALL_CONFIGS_SQL = f"""
WITH due AS (SELECT * FROM report_jobs JOIN {RESUME_POINTS} USING (job_name)),
inputs AS (
    SELECT * FROM due JOIN minute_bars USING (feed_id)
    WHERE {is_valid_date("trade_date")}
      AND trade_date BETWEEN (resume_at - 1)::VARCHAR AND '2022-03-31')
SELECT report.* FROM {build_report_sql("inputs", "job_name, isin")} report JOIN due USING (job_name)
WHERE trade_date >= resume_at::VARCHAR"""

REPORT_JOB_NAMED_OUTPUTS_SQL = f"""
WITH sizes AS (
    SELECT job_name, count(*) AS report_rows, sum(daily_traded_volume)::BIGINT AS volume
    FROM ({REPORT_JOB_ALL_CONFIGS_SQL}) GROUP BY job_name),
named AS (SELECT *, dest_key || '20220331_233000.' || dest_format AS name FROM report_jobs),
judged AS (
    SELECT *,
           CASE WHEN feed_id IS NULL OR resume_at IS NULL THEN 'skipped'
                WHEN report_rows IS NULL THEN 'empty'
                WHEN dest_format IN ('csv', 'parquet') IS NOT TRUE THEN 'wrong_format'
                WHEN list_has_any(string_split(name, '/'), ['', '.', '..'])
                  OR count(*) OVER (PARTITION BY name) > 1 THEN 'bad_key'
                ELSE 'written' END AS status
    FROM named LEFT JOIN {RESUME_POINTS} USING (job_name) LEFT JOIN sizes USING (job_name))
SELECT job_name, status, if(status = 'written', name, NULL) AS output_key,
       if(status = 'written', report_rows, 0) AS rows_written,
       if(status = 'written', volume, 0) AS total_volume,
       if(status IN ('written', 'empty'), DATE '2022-03-31' - resume_at + 1, 0) AS days_recorded
FROM judged"""

REPORT_JOB_END_OF_DAY_SQL = f"""
WITH latest AS ({BARS_DEDUP_LATEST_SQL}),
judged AS MATERIALIZED (
    SELECT *, {REJECTION_REASON} AS reason
    FROM ({corrected("latest")}) LEFT JOIN trading_calendar ON trade_date = calendar_date::VARCHAR),
counts AS (
    SELECT isin, trade_date, count(*) - count(reason) AS accepted_bars,
           count(correction_id) FILTER (reason IS NULL) AS amended_bars,
           count(reason) AS rejected_bars
    FROM judged GROUP BY ALL)
SELECT * FROM {build_report_sql("(FROM judged WHERE reason IS NULL)")}
JOIN counts USING (isin, trade_date)"""

GUARDED_REPORT_EXPORT_SQL = f"""
WITH sizes AS (
    SELECT job_name, count(*) AS report_rows, sum(daily_traded_volume)::BIGINT AS volume
    FROM report_jobs JOIN {build_report_sql("minute_bars", "feed_id, isin")} USING (feed_id)
    WHERE {is_valid_date("first_extract_date")} AND trade_date >= first_extract_date
    GROUP BY job_name)
SELECT job_name,
       CASE WHEN report_rows IS NULL THEN 'empty'
            WHEN dest_format IN ('csv', 'parquet') THEN 'written' ELSE 'wrong_format' END AS status,
       if(status = 'written', report_rows, 0) AS rows_written,
       if(status = 'written', volume, 0) AS total_volume
FROM report_jobs LEFT JOIN sizes USING (job_name)"""

"""DuckDB SQL equivalents of the revision queries."""

from barmill.operators.sql import (
    BAR_COLUMNS,
    BAR_KEY,
    IS_COMPLETE,
    MEASURES,
    REPORT_COLUMNS,
    round_to_cents,
    percent,
    build_report_sql,
)

BARS_DEDUP_LATEST_SQL = f"""
SELECT feed_id, {BAR_COLUMNS}, arrived_at, count(*) OVER (PARTITION BY {BAR_KEY}) AS versions
FROM minute_bars WHERE {IS_COMPLETE}
QUALIFY versions = row_number() OVER (
    PARTITION BY {BAR_KEY}
    ORDER BY arrived_at, traded_volume, start_price, end_price, min_price, max_price, mnemonic)"""


def corrected(bars: str) -> str:
    """Return SQL for the complete rows of the relation ``bars`` with all corrections applied."""
    return f"""
WITH effective AS (
    SELECT * FROM bar_corrections
    WHERE isin IS NOT NULL AND trade_date IS NOT NULL AND trade_time IS NOT NULL
      AND (change_type = 'cancel' OR change_type = 'amend' AND {IS_COMPLETE})
    QUALIFY row_number() OVER (
        PARTITION BY {BAR_KEY} ORDER BY issued_at DESC, correction_id DESC) = 1)
SELECT feed_id, {BAR_COLUMNS}, correction_id FROM effective WHERE change_type = 'amend'
UNION ALL
SELECT feed_id, {BAR_COLUMNS}, NULL
FROM {bars} ANTI JOIN effective USING ({BAR_KEY}) WHERE {IS_COMPLETE}"""


APPLY_BAR_CORRECTIONS_SQL = corrected("minute_bars")

_MEASURES_AS_TEXT = f"row({MEASURES})::VARCHAR AS figures"

REPORT_RESTATEMENT_SQL = f"""
WITH corrected AS ({APPLY_BAR_CORRECTIONS_SQL}),
was AS (SELECT *, {_MEASURES_AS_TEXT} FROM {build_report_sql("minute_bars")}),
now AS (SELECT *, {_MEASURES_AS_TEXT} FROM {build_report_sql("corrected")})
SELECT isin, trade_date,
       CASE WHEN was.figures IS NULL THEN 'added' WHEN now.figures IS NULL THEN 'removed'
            ELSE 'changed' END AS status,
       was.closing_price_eur AS old_close, now.closing_price_eur AS new_close,
       was.daily_traded_volume AS old_volume, now.daily_traded_volume AS new_volume,
       was.change_prev_closing_percent AS old_change, now.change_prev_closing_percent AS new_change
FROM was FULL JOIN now USING (isin, trade_date) WHERE was.figures IS DISTINCT FROM now.figures"""

REPORT_UPSERT_LATE_BARS_SQL = f"""
WITH punctual AS (SELECT * FROM minute_bars WHERE arrived_at::DATE::VARCHAR <= trade_date),
was AS (SELECT isin, trade_date, {_MEASURES_AS_TEXT} FROM {build_report_sql("punctual")}),
now AS (SELECT *, {_MEASURES_AS_TEXT} FROM {build_report_sql("minute_bars")})
SELECT {REPORT_COLUMNS},
       CASE WHEN was.figures IS NULL THEN 'inserted' WHEN was.figures <> now.figures THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM now LEFT JOIN was USING (isin, trade_date)"""

WAREHOUSE_DEDUP_SQL = """
SELECT *, count(*) OVER same_key AS copies,
       count(DISTINCT (opening_price_eur, closing_price_eur, minimum_price_eur, maximum_price_eur,
                       daily_traded_volume)) OVER same_key > 1 AS conflicting
FROM report_archive WINDOW same_key AS (PARTITION BY isin, trade_date)
QUALIFY row_number() OVER (same_key ORDER BY loaded_at DESC) = 1"""

WAREHOUSE_LOAD_AUDIT_SQL = f"""
SELECT loads.loaded_at, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) AS loaded_rows, count(*) - count(DISTINCT (isin, trade_date)) AS repeated_rows,
       count(DISTINCT (isin, trade_date)) FILTER (loads.loaded_at < kept.loaded_at)
           AS superseded_rows
FROM report_archive loads JOIN ({WAREHOUSE_DEDUP_SQL}) kept USING (isin, trade_date)
GROUP BY loads.loaded_at"""

WAREHOUSE_CHANGE_REPAIR_SQL = f"""
WITH compared AS (
    SELECT *, lag(trade_date) OVER w AS previous_date,
           lag(opening_price_eur) OVER w AS previous_opening
    FROM ({WAREHOUSE_DEDUP_SQL}) WINDOW w AS (PARTITION BY isin ORDER BY trade_date))
SELECT isin, trade_date, previous_date, previous_opening,
       {round_to_cents(percent("opening_price_eur", "previous_opening"))} AS repaired_change
FROM compared WHERE change_prev_closing_percent IS NULL AND previous_date IS NOT NULL"""

REPORT_CONTINUED_FROM_ARCHIVE_SQL = f"""
WITH openings AS (
    SELECT isin, trade_date, first(start_price ORDER BY trade_time, start_price) AS opening
    FROM minute_bars WHERE {IS_COMPLETE} GROUP BY ALL),
compared AS (
    SELECT o.*, coalesce(lag(o.trade_date) OVER w, kept.trade_date) AS previous_date,
           coalesce(lag(opening) OVER w, kept.opening_price_eur) AS previous
    FROM openings o
    ASOF LEFT JOIN ({WAREHOUSE_DEDUP_SQL}) kept
        ON o.isin = kept.isin AND o.trade_date > kept.trade_date
    WINDOW w AS (PARTITION BY o.isin ORDER BY o.trade_date))
SELECT report.* REPLACE ({round_to_cents(percent("opening", "previous"))} AS change_prev_closing_percent),
       previous_date
FROM {build_report_sql("minute_bars")} report JOIN compared USING (isin, trade_date)"""

"""DuckDB SQL equivalents of the daily report and its variants."""

from barmill.operators.sql import (
    BAR_KEY,
    IS_COMPLETE,
    MINUTE,
    VALID_BARS,
    TRADING_DAYS,
    round_to_cents,
    percent,
    build_report_sql,
)

DAILY_REPORT_SQL = (
    f"SELECT * FROM {build_report_sql('minute_bars')} WHERE trade_date >= '2022-01-31'"
)

REPORT_CUSTOM_COLUMNS_SQL = f"""
WITH by_ticker AS (
    SELECT * REPLACE (mnemonic AS isin, end_price AS start_price, trade_count AS traded_volume)
    FROM minute_bars)
SELECT * FROM {build_report_sql("by_ticker")} AS report(
    ticker, session_date, first_price, last_price, low_price, high_price, trades, change_percent)
WHERE session_date >= '2022-01-31'"""

REPORT_CLOSE_TO_CLOSE_SQL = f"""
WITH closes AS (
    SELECT isin, trade_date, last(end_price ORDER BY trade_time, end_price) AS closing
    FROM minute_bars WHERE {IS_COMPLETE} GROUP BY ALL),
compared AS (
    SELECT *, nullif(lag(closing) OVER (PARTITION BY isin ORDER BY trade_date), 0) AS previous
    FROM closes)
SELECT report.* REPLACE (
    {round_to_cents("closing")} AS closing_price_eur,
    {round_to_cents(percent("closing", "previous"))} AS change_prev_closing_percent)
FROM ({DAILY_REPORT_SQL}) report JOIN compared USING (isin, trade_date)"""

BARS_WITH_OPEN_CLOSE_SQL = f"""
SELECT {BAR_KEY}, start_price,
       first_value(start_price) OVER whole_day AS opening_price_eur,
       last_value(start_price) OVER whole_day AS closing_price_eur
FROM minute_bars WHERE {IS_COMPLETE}
WINDOW whole_day AS (PARTITION BY isin, trade_date ORDER BY trade_time, start_price
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

INTRADAY_RUNNING_REPORT_SQL = f"""
SELECT DISTINCT isin, trade_date, trade_time,
       first_value(start_price) OVER (
           PARTITION BY isin, trade_date ORDER BY trade_time, start_price) AS opening_price,
       max(start_price) OVER (PARTITION BY isin, trade_date, trade_time) AS latest_price,
       min(min_price) OVER so_far AS low_so_far, max(max_price) OVER so_far AS high_so_far,
       (sum(traded_volume) OVER so_far)::BIGINT AS volume_so_far,
       (sum(traded_volume) OVER (so_far RANGE 29 PRECEDING))::BIGINT AS volume_last_30
FROM {VALID_BARS}
WINDOW so_far AS (PARTITION BY isin, trade_date ORDER BY {MINUTE})"""

_CANDLE = """
    first(start_price ORDER BY trade_date, trade_time, start_price) AS opening_price,
    last(start_price ORDER BY trade_date, trade_time, start_price) AS closing_price,
    min(min_price) AS minimum_price, max(max_price) AS maximum_price,
    sum(traded_volume)::BIGINT AS volume"""

INTRADAY_RESAMPLE_SQL = f"""
SELECT isin, width_minutes,
       trade_day + to_minutes({MINUTE} // width_minutes * width_minutes) AS slot_start,
       {_CANDLE}, count(*) AS bars
FROM (SELECT *, unnest([15, 60]) AS width_minutes FROM {VALID_BARS}) GROUP BY ALL"""

PERIOD_REPORT_SQL = f"""
WITH periods AS (
    SELECT isin, period_type, date_trunc(period_type, trade_day)::DATE AS period_start,
           {_CANDLE}, count(DISTINCT trade_date) AS days_traded
    FROM (SELECT *, unnest(['week', 'month']) AS period_type FROM {VALID_BARS}) GROUP BY ALL)
SELECT *, (opening_price - lag(opening_price) OVER w) / lag(opening_price) OVER w * 100
              AS change_percent
FROM periods WINDOW w AS (PARTITION BY isin, period_type ORDER BY period_start)"""

REPORT_IN_EUR_SQL = f"""
WITH rates AS (
    SELECT currency, rate_date, arg_max(eur_per_unit, published_at) AS eur_per_unit
    FROM fx_rates WHERE isfinite(eur_per_unit) AND eur_per_unit > 0 GROUP BY ALL),
rated AS (
    SELECT bars.*, if(bars.currency = 'EUR', 1.0, eur_per_unit) AS rate
    FROM {VALID_BARS} bars
    ASOF LEFT JOIN rates ON bars.currency = rates.currency AND trade_day >= rate_date)
SELECT isin, trade_date,
       first(start_price * rate ORDER BY trade_time, start_price * rate)
           FILTER (rate IS NOT NULL) AS opening_price_eur,
       last(start_price * rate ORDER BY trade_time, start_price * rate)
           FILTER (rate IS NOT NULL) AS closing_price_eur,
       min(min_price * rate) AS minimum_price_eur, max(max_price * rate) AS maximum_price_eur,
       sum(traded_volume)::BIGINT AS daily_traded_volume,
       count(*) FILTER (rate IS NULL) AS unconverted_bars
FROM rated GROUP BY ALL"""


def _latest_terms_sql(action_type: str, term: str) -> str:
    return f"""(
    SELECT isin, ex_date, arg_max({term}, action_id) AS {term} FROM corporate_actions
    WHERE action_type = '{action_type}' AND ex_date IS NOT NULL AND isfinite({term}) AND {term} > 0
    GROUP BY ALL)"""


SPLIT_ADJUSTED_REPORT_SQL = f"""
WITH factors AS (
    SELECT *, coalesce((SELECT product(split_ratio) FROM {_latest_terms_sql("split", "split_ratio")} s
                        WHERE s.isin = d.isin AND ex_date > trade_day), 1) AS split_factor
    FROM {TRADING_DAYS} d)
SELECT isin, trade_date, split_factor, opening / split_factor AS adjusted_open,
       closing / split_factor AS adjusted_close, volume * split_factor AS adjusted_volume,
       adjusted_open / lag(opening / split_factor) OVER (PARTITION BY isin ORDER BY trade_date)
           AS open_ratio
FROM factors"""

DIVIDEND_YIELDS_SQL = f"""
SELECT paid.isin, ex_date, cash_amount, trade_day AS price_date, closing AS prior_close,
       cash_amount / closing * 100 AS yield_percent
FROM {_latest_terms_sql("dividend", "cash_amount")} paid
ASOF LEFT JOIN {TRADING_DAYS} d ON d.isin = paid.isin AND ex_date > trade_day"""

TOTAL_RETURN_REPORT_SQL = f"""
WITH splits AS {_latest_terms_sql("split", "split_ratio")},
days AS (SELECT *, lag(trade_day) OVER (PARTITION BY isin ORDER BY trade_day) AS since
         FROM {TRADING_DAYS}),
payments AS (
    SELECT d.isin, trade_date, cash_amount * coalesce(product(split_ratio), 1) AS cash
    FROM days d JOIN {_latest_terms_sql("dividend", "cash_amount")} paid
      ON paid.isin = d.isin AND paid.ex_date > since AND paid.ex_date <= trade_day
    LEFT JOIN splits s ON s.isin = d.isin AND s.ex_date > since AND s.ex_date <= paid.ex_date
    GROUP BY d.isin, trade_date, paid.ex_date, cash_amount),
steps AS (
    SELECT *, coalesce((SELECT product(split_ratio) FROM splits s
                        WHERE s.isin = d.isin AND ex_date > since AND ex_date <= trade_day), 1)
              + coalesce((SELECT sum(cash) FROM payments p
                          WHERE p.isin = d.isin AND p.trade_date = d.trade_date), 0) / closing
              AS growth
    FROM days d),
held AS (
    SELECT isin, trade_date, closing AS closing_price,
           product(growth) OVER (PARTITION BY isin ORDER BY trade_date) AS units_held,
           closing * units_held / product(growth) OVER (PARTITION BY isin) AS adjusted_close
    FROM steps)
SELECT *, adjusted_close / lag(adjusted_close) OVER (PARTITION BY isin ORDER BY trade_date)
          AS return_ratio
FROM held"""

ISIN_LINEAGE_SQL = """
WITH RECURSIVE successors AS (
    SELECT isin, last(new_isin ORDER BY ex_date, action_id) AS successor FROM corporate_actions
    WHERE action_type = 'isin_change' AND ex_date IS NOT NULL AND new_isin IS NOT NULL
    GROUP BY isin),
ends AS (
    SELECT isin, successor AS current_isin, 1 AS hops FROM successors
    WHERE successor NOT IN (SELECT isin FROM successors)
    UNION ALL
    SELECT s.isin, current_isin, hops + 1 FROM successors s JOIN ends ON s.successor = ends.isin)
SELECT isin, current_isin, hops, hops IS NULL AS looped FROM successors LEFT JOIN ends USING (isin)
"""

LINEAGE_DAILY_REPORT_SQL = f"""
WITH renamed AS (
    SELECT * REPLACE (coalesce(current_isin, isin) AS isin)
    FROM (SELECT * FROM minute_bars LEFT JOIN ({ISIN_LINEAGE_SQL}) USING (isin))),
former AS (
    SELECT isin, trade_date, count(current_isin) AS former_bars
    FROM renamed WHERE {IS_COMPLETE} GROUP BY ALL)
SELECT * FROM {build_report_sql("renamed")} JOIN former USING (isin, trade_date)
WHERE trade_date >= '2022-01-31'"""

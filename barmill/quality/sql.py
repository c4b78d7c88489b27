"""DuckDB SQL equivalents of the data quality checks."""

from barmill.operators.sql import (
    BAR_KEY,
    BAR_TIME,
    HAS_VALID_PRICES,
    IS_COMPLETE,
    VALID_BARS,
    TRADING_DAYS,
    is_valid_date,
    is_valid_time,
)
from barmill.plans.sql import LEDGER_PROCESSED_DATES_SQL
from barmill.report.sql import SPLIT_ADJUSTED_REPORT_SQL
from barmill.sources.sql import DELIVERED_BARS, IS_DATED

REJECTION_REASON = f"""
       CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete'
            WHEN NOT {is_valid_date("trade_date")} THEN 'bad_date'
            WHEN NOT {is_valid_time("trade_time")} THEN 'bad_time'
            WHEN NOT {HAS_VALID_PRICES} THEN 'bad_price'
            WHEN traded_volume < 0 THEN 'bad_volume'
            WHEN start_price NOT BETWEEN min_price AND max_price
              OR end_price NOT BETWEEN min_price AND max_price THEN 'bad_range'
            WHEN is_trading_day IS NOT TRUE THEN 'closed_day'
            WHEN trade_time < open_time OR trade_time >= close_time THEN 'off_session'
       END"""

BAR_VALIDATION_QUARANTINE_SQL = f"""
SELECT {BAR_KEY}, arrived_at, {REJECTION_REASON} AS reason
FROM minute_bars LEFT JOIN trading_calendar ON trade_date = calendar_date::VARCHAR
WHERE reason IS NOT NULL"""

PRICE_SPIKE_BARS_SQL = f"""
WITH days AS (
    SELECT isin, trade_date, list(start_price ORDER BY start_price) AS prices, count(*) AS n
    FROM {VALID_BARS} GROUP BY ALL),
medians AS (
    SELECT isin, trade_date, (prices[(n + 1) // 2] + prices[n // 2 + 1]) / 2 AS day_median
    FROM days WHERE n >= 5)
SELECT {BAR_KEY}, start_price, day_median, start_price / day_median AS price_ratio
FROM {VALID_BARS} JOIN medians USING (isin, trade_date)
WHERE price_ratio > 1.05 OR price_ratio < 0.95"""

FEED_DELIVERY_GAPS_SQL = f"""
WITH expected AS (
    SELECT * FROM (SELECT *, unnest(range(24)) AS h FROM trading_calendar)
    WHERE is_trading_day AND calendar_date BETWEEN '2022-01-03' AND '2022-03-31'
      AND {is_valid_time("open_time")} AND {is_valid_time("close_time")}
      AND printf('%02d:59', h) >= open_time
      AND greatest(printf('%02d:00', h), open_time) < close_time),
checked AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM minute_bars bars
        WHERE bars.feed_id = feeds.feed_id AND trade_date = calendar_date::VARCHAR
          AND {is_valid_time("trade_time")} AND trade_time[1:2] = printf('%02d', h)) AS missing
    FROM (SELECT DISTINCT feed_id FROM minute_bars) feeds, expected)
SELECT feed_id, calendar_date, count(*)::INT AS expected_hours,
       (count(*) FILTER (missing))::INT AS missing_hours,
       (min(h) FILTER (missing))::INT AS first_missing_hour
FROM checked GROUP BY feed_id, calendar_date HAVING bool_or(missing)"""

DELIVERY_LAG_PERCENTILES_SQL = f"""
WITH lags AS (
    SELECT feed_id, floor((epoch_us(arrived_at) - epoch_us({BAR_TIME})) / 1e6)::BIGINT AS waited,
           arrived_at::DATE::VARCHAR > trade_date AS next_day
    FROM minute_bars WHERE {is_valid_date("trade_date")} AND {is_valid_time("trade_time")}),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY feed_id ORDER BY waited) AS at_most,
           count(*) OVER (PARTITION BY feed_id) AS n
    FROM lags)
SELECT feed_id, count(*) AS bars,
       min(waited) FILTER (at_most * 100 >= n * 50) AS p50_seconds,
       min(waited) FILTER (at_most * 100 >= n * 95) AS p95_seconds,
       min(waited) FILTER (at_most * 100 >= n * 99) AS p99_seconds,
       max(waited) AS max_seconds, count(*) FILTER (next_day) AS next_day_bars
FROM ranked GROUP BY feed_id"""

LATE_FILE_AUDIT_SQL = f"""
WITH missed AS (
    SELECT object_key, count(*) AS bars, sum(traded_volume)::BIGINT AS volume
    FROM {DELIVERED_BARS} WHERE {IS_COMPLETE} GROUP BY object_key)
SELECT object_key, source_date, last_processed_at AS processed_at, modified_at,
       coalesce(bars, 0) AS missed_bars, coalesce(volume, 0) AS missed_volume
FROM source_files
JOIN ({LEDGER_PROCESSED_DATES_SQL}) ON object_key[1:10] = source_date::VARCHAR
LEFT JOIN missed USING (object_key)
WHERE job_name = 'main' AND modified_at > last_processed_at"""


def _daily_closes_sql(bars: str, source: str) -> str:
    return f"""(
    SELECT isin, trade_date, last(start_price ORDER BY trade_time, start_price) AS {source}_close,
           sum(traded_volume)::BIGINT AS {source}_volume
    FROM {bars} WHERE {IS_COMPLETE} AND trade_date BETWEEN '2022-01-27' AND '2022-02-25'
    GROUP BY ALL)"""


SOURCE_RECONCILIATION_SQL = f"""
SELECT isin, trade_date, file_close, feed_close, file_volume, feed_volume,
       CASE WHEN feed_close IS NULL THEN 'files_only' WHEN file_close IS NULL THEN 'feeds_only'
            WHEN abs(file_close - feed_close) <= 0.01 * abs(feed_close) THEN 'agree'
            ELSE 'differ' END AS status
FROM {_daily_closes_sql(DELIVERED_BARS, "file")}
FULL JOIN {_daily_closes_sql("minute_bars", "feed")} USING (isin, trade_date)"""

MNEMONIC_HISTORY_SQL = f"""
WITH days AS (
    SELECT isin, trade_date, last(mnemonic ORDER BY trade_time, mnemonic) AS ticker
    FROM {VALID_BARS} GROUP BY ALL),
runs AS (
    SELECT isin, ticker, min(trade_date) AS valid_from, count(*) AS days_seen
    FROM (SELECT *, row_number() OVER (PARTITION BY isin ORDER BY trade_date)
                  - row_number() OVER (PARTITION BY isin, ticker ORDER BY trade_date) AS run
          FROM days)
    GROUP BY isin, ticker, run)
SELECT isin, valid_from, lead(valid_from) OVER (PARTITION BY isin ORDER BY valid_from) AS valid_to,
       ticker AS mnemonic, days_seen
FROM runs"""

DUPLICATE_DELIVERIES_SQL = f"""
WITH originals AS (
    SELECT object_key, first_value(object_key) OVER (
        PARTITION BY body ORDER BY modified_at, object_key) AS original_key
    FROM source_files WHERE {IS_DATED})
SELECT object_key, original_key, modified_at, count(*) AS doubled_bars,
       sum(traded_volume)::BIGINT AS doubled_volume
FROM {DELIVERED_BARS} JOIN originals USING (object_key)
WHERE object_key <> original_key AND {IS_COMPLETE} GROUP BY ALL"""


def _price_jump_sql(from_alias: str, to_alias: str) -> str:
    rise = f"{to_alias}.low / {from_alias}.high"
    fall = f"{to_alias}.high / {from_alias}.low"
    return f"""CASE WHEN {rise} > 1.2 THEN {rise} WHEN {fall} * 1.2 < 1 THEN {fall}
                    WHEN {rise} > 0 THEN 1 END"""


SPLIT_PRICE_CHECK_SQL = f"""
WITH days AS MATERIALIZED (
    SELECT isin, trade_date, split_factor, low / split_factor AS low, high / split_factor AS high,
           (ln(opening) + ln(closing)) / 2 AS level,
           row_number() OVER (PARTITION BY isin ORDER BY trade_date) AS n
    FROM {TRADING_DAYS} JOIN ({SPLIT_ADJUSTED_REPORT_SQL}) USING (isin, trade_date)),
compared AS (
    SELECT now.isin, now.trade_date, was.trade_date AS previous_date,
           was.split_factor / now.split_factor AS announced_ratio,
           nullif({_price_jump_sql("was", "now")}, 1) AS jump_ratio, {_price_jump_sql("was", "later")} AS to_later,
           sign(jump_ratio - 1) = sign(to_later - 1)
               AND sign(jump_ratio - 1) = sign({_price_jump_sql("earlier", "now")} - 1) AS lasts,
           abs(was.level - now.level - ln(announced_ratio)) < abs(was.level - now.level) AS fits
    FROM days now JOIN days was ON was.isin = now.isin AND was.n = now.n - 1
    LEFT JOIN days earlier ON earlier.isin = now.isin AND earlier.n = now.n - 2
    LEFT JOIN days later ON later.isin = now.isin AND later.n = now.n + 1)
SELECT isin, trade_date, previous_date, announced_ratio, jump_ratio,
       CASE WHEN lasts THEN if(announced_ratio = 1, 'unannounced', 'contradicted')
            WHEN jump_ratio IS NULL AND fits AND coalesce(to_later, 1) = 1 THEN 'confirmed'
            ELSE 'inconclusive' END AS status
FROM compared WHERE announced_ratio <> 1 OR jump_ratio IS NOT NULL AND lasts IS NOT FALSE"""

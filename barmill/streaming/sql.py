"""DuckDB SQL batch queries equivalent to the final output tables of the streaming jobs."""

from barmill.operators.sql import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_TIME,
    IS_COMPLETE,
    MINUTE,
    VALID_BARS,
)
from barmill.report.sql import DAILY_REPORT_SQL
from barmill.sources.sql import DELIVERED_BARS, IS_DATED

STREAM_FILE_INGEST_SQL = f"""
WITH records AS (SELECT *, {IS_COMPLETE} AS accepted FROM {DELIVERED_BARS})
SELECT object_key, count(*) FILTER (accepted) AS accepted_records,
       count(*) FILTER (NOT accepted) AS rejected_records,
       coalesce(sum(traded_volume) FILTER (accepted), 0)::BIGINT AS accepted_volume
FROM source_files LEFT JOIN records USING (object_key) WHERE {IS_DATED} GROUP BY object_key"""

STREAM_DEDUP_BARS_SQL = f"""
SELECT DISTINCT feed_id, {BAR_COLUMNS} FROM minute_bars WHERE {IS_COMPLETE}"""

STREAM_DAILY_REPORT_SQL = DAILY_REPORT_SQL

STREAM_LATEST_QUOTE_SQL = f"""
SELECT isin, trade_date, trade_time, start_price AS last_price,
       (sum(traded_volume) OVER (PARTITION BY isin, trade_date))::BIGINT AS day_volume,
       count(*) OVER (PARTITION BY isin) AS bars_seen
FROM {VALID_BARS}
QUALIFY bars_seen = row_number() OVER (
    PARTITION BY isin ORDER BY trade_date, trade_time, start_price)"""

STREAM_SECTOR_ACTIVITY_SQL = f"""
SELECT coalesce(sector, 'unknown') AS sector,
       trade_day + to_minutes({MINUTE} // 10 * 10 - earlier) AS window_start,
       count(*) AS bars, sum(traded_volume)::BIGINT AS volume,
       sum(start_price * traded_volume) AS turnover
FROM (SELECT *, unnest([0, 10, 20]) AS earlier FROM {VALID_BARS}) LEFT JOIN instruments USING (isin)
GROUP BY 1, 2"""

STREAM_TRADING_BURSTS_SQL = f"""
WITH timed AS (SELECT isin, {BAR_TIME} AS t, traded_volume FROM {VALID_BARS}),
pauses AS (
    SELECT *, t > lag(t) OVER (PARTITION BY isin ORDER BY t) + INTERVAL 30 MINUTE AS paused
    FROM timed)
SELECT isin, min(t) AS burst_start, max(t) AS burst_end, count(*) AS bars,
       sum(traded_volume)::BIGINT AS volume
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY isin ORDER BY t) AS burst FROM pauses)
GROUP BY isin, burst"""

STREAM_PRICE_ALERTS_SQL = f"""
WITH opened AS (
    SELECT *, first_value(start_price) OVER (
        PARTITION BY isin, trade_date ORDER BY trade_time, start_price) AS opening_price
    FROM {VALID_BARS})
SELECT isin, trade_date, opening_price, trade_time AS alert_time, start_price AS alert_price,
       if(start_price / opening_price > 1.03, 'up', 'down') AS direction
FROM opened WHERE start_price / opening_price NOT BETWEEN 0.97 AND 1.03
QUALIFY row_number() OVER (PARTITION BY isin, trade_date ORDER BY trade_time, start_price) = 1"""

STREAM_CORRECTION_MATCH_SQL = f"""
SELECT correction_id, change_type, {BAR_KEY}, issued_at, arrived_at,
       bars.traded_volume AS old_volume
FROM (SELECT DISTINCT * FROM bar_corrections) JOIN minute_bars bars USING ({BAR_KEY})
WHERE arrived_at BETWEEN issued_at - INTERVAL 72 HOUR AND issued_at + INTERVAL 72 HOUR"""

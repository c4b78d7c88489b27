"""DuckDB SQL equivalents of the analytics queries that have exact results."""

from barmill.operators.sql import (
    DAILY_RETURNS,
    MINUTE,
    VALID_BARS,
    TRADING_DAYS,
    is_valid_date,
)
from barmill.report.sql import DAILY_REPORT_SQL, SPLIT_ADJUSTED_REPORT_SQL
from barmill.revisions.sql import WAREHOUSE_DEDUP_SQL

_DAILY_WINDOW = "WINDOW w AS (PARTITION BY isin ORDER BY trade_date)"
_INTRADAY_WINDOW = "WINDOW w AS (PARTITION BY isin, trade_date ORDER BY m)"

DAILY_VWAP_TWAP_SQL = f"""
WITH minutes AS (
    SELECT isin, trade_date, {MINUTE} AS m, avg(start_price) AS price,
           sum(traded_volume) AS units, sum(start_price * traded_volume) AS amount
    FROM {VALID_BARS} GROUP BY ALL),
weighted AS (SELECT *, coalesce(lead(m) OVER w - m, 1) AS weight FROM minutes {_INTRADAY_WINDOW})
SELECT isin, trade_date, sum(units)::BIGINT AS volume, sum(amount) AS turnover,
       sum(amount) / nullif(sum(units), 0) AS vwap, sum(price * weight) / sum(weight) AS twap
FROM weighted GROUP BY isin, trade_date"""

REALIZED_VOLATILITY_SQL = f"""
WITH minutes AS (
    SELECT isin, trade_date, {MINUTE} AS m, max(start_price) AS price
    FROM {VALID_BARS} GROUP BY ALL),
moves AS (SELECT *, ln(price / lag(price) OVER w) AS step FROM minutes {_INTRADAY_WINDOW})
SELECT isin, trade_date, count(*) AS minutes_traded, sqrt(sum(step * step)) AS realized_volatility,
       max(abs(step)) AS largest_move
FROM moves GROUP BY isin, trade_date"""

INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH slots AS (
    SELECT isin, trade_time[1:3] || if(trade_time[4:5] < '30', '00', '30') AS slot,
           sum(traded_volume)::BIGINT AS volume, count(DISTINCT trade_date) AS days_active
    FROM {VALID_BARS} GROUP BY ALL)
SELECT *, volume / nullif(sum(volume) OVER w, 0) AS volume_share,
       sum(volume) OVER (w ORDER BY slot) / nullif(sum(volume) OVER w, 0) AS cumulative_share
FROM slots WINDOW w AS (PARTITION BY isin)"""

ROLLING_INDICATORS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER w AS n, closing / lag(closing) OVER w - 1 AS step
    FROM {TRADING_DAYS} {_DAILY_WINDOW})
SELECT isin, trade_date, closing AS closing_price,
       if(n >= 5, avg(closing) OVER (w ROWS 4 PRECEDING), NULL) AS average_5,
       if(n >= 20, avg(closing) OVER (w ROWS 19 PRECEDING), NULL) AS average_20,
       if(n > 20, stddev_samp(step) OVER (w ROWS 19 PRECEDING) * sqrt(252), NULL) AS volatility_20
FROM numbered {_DAILY_WINDOW}"""

EMA_TREND_SQL = f"""
WITH averages AS (
    SELECT isin, trade_date,
           list_reduce(closes, lambda e, x: e + (x - e) * 2 / 13) AS ema_12,
           list_reduce(closes, lambda e, x: e + (x - e) * 2 / 27) AS ema_26,
           ema_12 - ema_26 AS trend
    FROM (SELECT *, list(closing) OVER w AS closes FROM {TRADING_DAYS} {_DAILY_WINDOW}))
SELECT * EXCLUDE (trends), list_reduce(trends, lambda e, x: e + (x - e) * 2 / 10) AS trend_signal
FROM (SELECT *, list(trend) OVER w AS trends FROM averages {_DAILY_WINDOW})"""

MAX_DRAWDOWN_SQL = f"""
WITH falls AS (
    SELECT *, 1 - closing / peak AS fall
    FROM (SELECT *, max(closing) OVER w AS peak FROM {TRADING_DAYS} {_DAILY_WINDOW})),
worst AS (
    SELECT isin, fall, if(fall > 0, peak, NULL) AS peak, if(fall > 0, trade_date, NULL) AS trough
    FROM falls QUALIFY row_number() OVER (PARTITION BY isin ORDER BY fall DESC, trade_date) = 1)
SELECT isin, worst.fall AS max_drawdown,
       min(trade_date) FILTER (closing = worst.peak) AS peak_date, trough AS trough_date,
       min(trade_date) FILTER (closing >= worst.peak AND trade_date > trough) AS recovery_date
FROM worst JOIN falls USING (isin) GROUP BY isin, worst.fall, trough"""

VOLUME_SPIKES_SQL = f"""
SELECT isin, trade_date, volume, usual_volume, volume / usual_volume AS volume_ratio
FROM (SELECT *, row_number() OVER w AS n,
             median(volume::DOUBLE) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
                 AS usual_volume
      FROM {TRADING_DAYS} {_DAILY_WINDOW})
WHERE n > 10 AND usual_volume > 0 AND volume > 5 * usual_volume"""

NEW_HIGHS_LOWS_SQL = f"""
WITH fresh AS {TRADING_DAYS},
history AS (
    SELECT isin, trade_day, high, low FROM fresh
    UNION ALL
    SELECT isin, TRY_CAST(trade_date AS DATE), maximum_price_eur, minimum_price_eur
    FROM ({WAREHOUSE_DEDUP_SQL}) ANTI JOIN fresh USING (isin, trade_date)
    WHERE {is_valid_date("trade_date")}),
compared AS (
    SELECT isin, trade_date, fresh.high AS day_high, fresh.low AS day_low,
           max(history.high) AS prior_high, min(history.low) AS prior_low, count(*) AS prior_days
    FROM fresh JOIN history USING (isin)
    WHERE fresh.trade_day - history.trade_day BETWEEN 1 AND 90 GROUP BY ALL)
SELECT isin, trade_date,
       CASE WHEN day_low >= prior_low THEN 'high' WHEN day_high <= prior_high THEN 'low'
            ELSE 'both' END AS kind,
       day_high, day_low, prior_high, prior_low, prior_days
FROM compared WHERE prior_days >= 20 AND (day_high > prior_high OR day_low < prior_low)"""

TOP_MOVERS_SQL = f"""
WITH report AS ({DAILY_REPORT_SQL}),
scored AS (
    SELECT *, 'gainers' AS list_name, change_prev_closing_percent AS score FROM report
    UNION ALL SELECT *, 'losers', -change_prev_closing_percent FROM report
    UNION ALL SELECT *, 'volume', daily_traded_volume FROM report)
SELECT trade_date, list_name,
       (row_number() OVER (PARTITION BY trade_date, list_name ORDER BY score DESC, isin))::INT
           AS place,
       isin, closing_price_eur, daily_traded_volume, change_prev_closing_percent
FROM scored WHERE isfinite(score) AND score > 0 QUALIFY place <= 10"""

MARKET_BREADTH_SQL = f"""
WITH classified AS (
    SELECT trade_date, change_prev_closing_percent AS moved, daily_traded_volume,
           unnest(['type', 'sector', 'market']) AS group_level,
           coalesce(sector, 'unknown') AS own_sector, coalesce(security_type, 'unknown') AS own_type
    FROM ({DAILY_REPORT_SQL}) LEFT JOIN instruments USING (isin))
SELECT trade_date, group_level, if(group_level = 'market', 'all', own_sector) AS sector,
       if(group_level = 'type', own_type, 'all') AS security_type, count(*) AS instrument_count,
       count(*) FILTER (moved > 0) AS advancers, count(*) FILTER (moved < 0) AS decliners,
       count(*) FILTER (moved = 0) AS unchanged, count(*) - count(moved) AS null_changes,
       sum(daily_traded_volume)::BIGINT AS total_volume
FROM classified GROUP BY ALL"""

MARKET_BETA_SQL = f"""
WITH paired AS (
    SELECT isin, daily_return AS y, avg(daily_return) OVER (PARTITION BY trade_date) AS x
    FROM {DAILY_RETURNS})
SELECT isin, count(*) AS return_days,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM paired GROUP BY isin HAVING count(*) >= 20"""

CAPPED_INDEX_WEIGHTS_SQL = f"""
WITH members AS (
    SELECT isin, date_trunc('month', trade_day)::DATE AS month_start, industry_id,
           sum(start_price * traded_volume) AS turnover
    FROM {VALID_BARS} JOIN instruments USING (isin)
    WHERE industry_id IS NOT NULL GROUP BY 1, 2, 3 HAVING turnover > 0),
ranked AS (
    SELECT *, (1 - 0.2 * (row_number() OVER w - 1))
              / sum(turnover) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS factor
    FROM members WINDOW w AS (PARTITION BY industry_id, month_start ORDER BY turnover DESC, isin)),
scales AS (
    SELECT industry_id, month_start, count(*) AS n,
           arg_max(factor, turnover) FILTER (factor > 0 AND factor * turnover <= 0.2) AS factor
    FROM ranked GROUP BY ALL)
SELECT members.*, if(n <= 5, 1 / n, least(0.2, factor * turnover)) AS index_weight
FROM members JOIN scales USING (industry_id, month_start)"""

REPORT_CALENDAR_FILL_SQL = f"""
WITH days AS {TRADING_DAYS},
spans AS (SELECT isin, min(trade_day) AS since, max(trade_day) AS until FROM days GROUP BY isin),
wanted AS (
    SELECT isin, calendar_date FROM spans
    JOIN trading_calendar ON calendar_date BETWEEN since AND until WHERE is_trading_day)
SELECT wanted.*, trade_day AS price_date, closing AS closing_price,
       if(trade_day = calendar_date, volume, 0) AS volume, trade_day < calendar_date AS is_filled
FROM wanted ASOF JOIN days ON wanted.isin = days.isin AND calendar_date >= trade_day"""

PORTFOLIO_VALUATION_SQL = f"""
WITH held AS (
    SELECT * FROM holdings JOIN trading_calendar
        ON valid_from <= calendar_date AND (valid_to IS NULL OR valid_to > calendar_date)
    WHERE isin IS NOT NULL AND units IS NOT NULL AND is_trading_day
      AND calendar_date BETWEEN '2022-01-03' AND '2022-03-31')
SELECT portfolio_id, calendar_date, count(*) AS lots, count(*) - count(closing) AS unpriced_lots,
       sum(units * closing) AS market_value
FROM held ASOF LEFT JOIN {TRADING_DAYS} d ON held.isin = d.isin AND calendar_date >= trade_day
GROUP BY portfolio_id, calendar_date"""

INDUSTRY_CORRELATIONS_SQL = f"""
WITH members AS (
    SELECT industry_id, isin, trade_date, daily_return AS r
    FROM {DAILY_RETURNS} JOIN instruments USING (isin))
SELECT industry_id, a.isin AS isin_a, b.isin AS isin_b, count(*) AS common_days,
       if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM members a JOIN members b USING (industry_id, trade_date)
WHERE a.isin < b.isin GROUP BY 1, 2, 3 HAVING count(*) >= 20"""

CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE edges AS (
    SELECT unnest([isin_a, isin_b]) AS isin, unnest([isin_b, isin_a]) AS other
    FROM ({INDUSTRY_CORRELATIONS_SQL}) WHERE correlation >= 0.6),
reach AS (
    SELECT isin, isin AS reached FROM edges
    UNION SELECT reach.isin, other FROM reach JOIN edges ON edges.isin = reached),
clusters AS (
    SELECT isin, min(reached) AS cluster_isin, count(*) AS cluster_size FROM reach GROUP BY isin)
SELECT * FROM clusters JOIN (SELECT isin, count(*) AS links FROM edges GROUP BY isin) USING (isin)
"""

PORTFOLIO_VALUE_AT_RISK_SQL = f"""
WITH prices AS (
    SELECT isin, arg_max(closing, trade_date) AS price FROM {TRADING_DAYS}
    WHERE trade_date <= '2022-03-31' GROUP BY isin),
lots AS MATERIALIZED (
    SELECT portfolio_id, isin, units * price AS worth FROM holdings LEFT JOIN prices USING (isin)
    WHERE isin IS NOT NULL AND units IS NOT NULL AND valid_from <= '2022-03-31'
      AND coalesce(valid_to > '2022-03-31', true)),
scenarios AS (
    SELECT calendar_date::VARCHAR AS trade_date FROM trading_calendar
    WHERE is_trading_day AND calendar_date BETWEEN '2022-01-04' AND '2022-03-31'),
moves AS (
    SELECT isin, trade_date, adjusted_close / lag(adjusted_close) OVER w - 1 AS move
    FROM ({SPLIT_ADJUSTED_REPORT_SQL}) {_DAILY_WINDOW}),
worst AS (
    SELECT portfolio_id, -sum(worth * coalesce(move, 0)) AS loss
    FROM lots JOIN scenarios ON true LEFT JOIN moves USING (isin, trade_date)
    GROUP BY portfolio_id, trade_date
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY loss DESC)
            <= ceil(count(*) OVER (PARTITION BY portfolio_id) / 20))
SELECT * FROM (
    SELECT portfolio_id, sum(worth) AS market_value, count(*) - count(worth) AS unpriced_lots
    FROM lots GROUP BY portfolio_id HAVING count(worth) > 0)
LEFT JOIN (
    SELECT portfolio_id, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
    FROM worst GROUP BY portfolio_id) USING (portfolio_id)"""

"""DuckDB SQL reference implementation of the closed-form price range regression."""

from barmill.operators.sql import TRADING_DAYS

PRICE_RANGE_REGRESSION_SQL = f"""
WITH examples AS (
    SELECT *, lag(y) OVER w AS x1, avg(y) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS x5
    FROM (SELECT isin, trade_date, greatest(0, least(0.2, ln(high / low))) AS y FROM {TRADING_DAYS})
    WINDOW w AS (PARTITION BY isin ORDER BY trade_date) QUALIFY row_number() OVER w > 5),
moments AS (
    SELECT avg(y) AS my, avg(x1) AS m1, avg(x5) AS m5, var_pop(x1) AS v1, var_pop(x5) AS v5,
           covar_pop(x1, x5) AS c15, covar_pop(x1, y) AS c1y, covar_pop(x5, y) AS c5y
    FROM examples WHERE trade_date <= '2022-02-28'),
fit AS (
    SELECT *, if(v1 * v5 - c15 * c15 > 1e-10 * v1 * v5, v1 * v5 - c15 * c15, NULL) AS determinant,
           (c1y * v5 - c5y * c15) / determinant AS b, (c5y * v1 - c1y * c15) / determinant AS c
    FROM moments)
SELECT isin, trade_date, y AS log_range, my + b * (x1 - m1) + c * (x5 - m5) AS forecast
FROM examples, fit WHERE trade_date > '2022-02-28'"""

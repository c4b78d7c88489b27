"""Building blocks of the DuckDB SQL that restates the queries.

Each package's ``sql`` module says in plain SQL what its queries return, with no thought for scale.
The statements run on views named after the tables, and the tests compare the two.
"""


def is_valid_date(text: str) -> str:
    """True if ``text`` is a real day written exactly ``yyyy-MM-dd``."""
    return f"coalesce(length({text}) = 10 AND TRY_CAST({text} AS DATE)::VARCHAR = {text}, false)"


def is_valid_time(text: str) -> str:
    """True if ``text`` is exactly ``HH:mm``."""
    return (
        f"coalesce(regexp_full_match({text}, '([01][0-9]|2[0-3]):[0-5][0-9]'), false)"
    )


def round_to_cents(value: str) -> str:
    """``value`` to two decimals, with halves going to the even neighbour."""
    return f"if(isfinite({value}), round_even(({value}) * 100, 0) / 100 + 0.0, {value})"


def percent(current: str, previous: str) -> str:
    """The percent change; a signed infinity away from zero and null where undefined."""
    return (
        f"nullif(if({previous} = 0, {current} * 'inf'::DOUBLE, "
        f"({current} - {previous}) / {previous} * 100), 'nan'::DOUBLE)"
    )


BAR_COLUMNS = (
    "isin, mnemonic, trade_date, trade_time, "
    "start_price, end_price, min_price, max_price, traded_volume"
)
BAR_KEY = "feed_id, isin, trade_date, trade_time"
MEASURES = (
    "opening_price_eur, closing_price_eur, minimum_price_eur, maximum_price_eur, "
    "daily_traded_volume, change_prev_closing_percent"
)
REPORT_COLUMNS = f"isin, trade_date, {MEASURES}"

IS_COMPLETE = """coalesce(
    isin IS NOT NULL AND mnemonic IS NOT NULL AND trade_date IS NOT NULL
    AND trade_time IS NOT NULL AND traded_volume IS NOT NULL
    AND NOT (isnan(start_price) OR isnan(end_price) OR isnan(min_price) OR isnan(max_price)),
    false)"""
HAS_VALID_PRICES = """(least(start_price, end_price, min_price, max_price) > 0
    AND isfinite(greatest(start_price, end_price, min_price, max_price)))"""
MINUTE = "(TRY_CAST(trade_time[1:2] AS INT) * 60 + TRY_CAST(trade_time[4:5] AS INT))"
BAR_TIME = "TRY_CAST(trade_date || ' ' || trade_time || ':00' AS TIMESTAMP)"

VALID_BARS = f"""(
    SELECT *, TRY_CAST(trade_date AS DATE) AS trade_day FROM minute_bars
    WHERE {IS_COMPLETE} AND {is_valid_date("trade_date")} AND {is_valid_time("trade_time")}
      AND {HAS_VALID_PRICES} AND traded_volume >= 0)"""

TRADING_DAYS = f"""(
    SELECT isin, trade_date, trade_day,
           first(start_price ORDER BY trade_time, start_price) AS opening,
           last(start_price ORDER BY trade_time, start_price) AS closing,
           min(min_price) AS low, max(max_price) AS high, sum(traded_volume)::BIGINT AS volume
    FROM {VALID_BARS} GROUP BY ALL)"""

DAILY_RETURNS = f"""(
    SELECT isin, trade_date, greatest(-0.1, least(0.1, raw)) AS daily_return
    FROM (SELECT *, closing / lag(closing) OVER (PARTITION BY isin ORDER BY trade_date) - 1 AS raw
          FROM {TRADING_DAYS})
    WHERE raw IS NOT NULL)"""


def build_report_sql(bars: str, series: str = "isin") -> str:
    """The daily report of the relation ``bars``, per ``series`` and day, with no date cut off."""
    return f"""(
    SELECT {series}, trade_date,
           {round_to_cents("opening")} AS opening_price_eur, {round_to_cents("closing")} AS closing_price_eur,
           {round_to_cents("low")} AS minimum_price_eur, {round_to_cents("high")} AS maximum_price_eur,
           volume AS daily_traded_volume,
           {round_to_cents(percent("opening", "previous"))} AS change_prev_closing_percent
    FROM (
        SELECT *, lag(opening) OVER (PARTITION BY {series} ORDER BY trade_date) AS previous
        FROM (
            SELECT {series}, trade_date,
                   first(start_price ORDER BY trade_time, start_price) AS opening,
                   last(start_price ORDER BY trade_time, start_price) AS closing,
                   min(min_price) AS low, max(max_price) AS high,
                   sum(traded_volume)::BIGINT AS volume
            FROM {bars} WHERE {IS_COMPLETE} GROUP BY ALL)))"""

"""Column names and schemas shared across the library."""

PRICE_COLUMNS = ("start_price", "end_price", "min_price", "max_price")
BAR_COLUMNS = (
    "isin",
    "mnemonic",
    "trade_date",
    "trade_time",
    *PRICE_COLUMNS,
    "traded_volume",
)
BAR_KEY = ("feed_id", "isin", "trade_date", "trade_time")
DAY_KEY = ("isin", "trade_date")

BAR_SCHEMA = (
    "isin string, mnemonic string, trade_date string, trade_time string, start_price double, "
    "end_price double, min_price double, max_price double, traded_volume bigint"
)

# Default column names for the report's six measures.
OPENING = "opening_price_eur"
CLOSING = "closing_price_eur"
LOW = "minimum_price_eur"
HIGH = "maximum_price_eur"
VOLUME = "daily_traded_volume"
CHANGE = "change_prev_closing_percent"
MEASURES = (OPENING, CLOSING, LOW, HIGH, VOLUME, CHANGE)
REPORT_COLUMNS = (*DAY_KEY, *MEASURES)

REPORT_SCHEMA = (
    f"isin string, trade_date string, {OPENING} double, {CLOSING} double, {LOW} double, "
    f"{HIGH} double, {VOLUME} bigint, {CHANGE} double"
)

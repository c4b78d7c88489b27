"""DuckDB SQL equivalents of the export queries."""

from barmill.operators.sql import IS_COMPLETE, REPORT_COLUMNS
from barmill.report.sql import DAILY_REPORT_SQL
from barmill.sources.sql import DELIVERED_BARS

BARS_PARQUET_COMPACTION_SQL = f"""
SELECT object_key[1:10] AS source_day, count(DISTINCT object_key) AS objects, count(*) AS records,
       count(*) FILTER ({IS_COMPLETE}) AS complete_records,
       coalesce(sum(traded_volume), 0)::BIGINT AS total_volume,
       min(min_price) AS lowest_price, max(max_price) AS highest_price
FROM {DELIVERED_BARS} GROUP BY ALL"""

BARS_CSV_EXPORT_SQL = """
SELECT nullif(isin, '') AS isin, nullif(mnemonic, '') AS mnemonic,
       nullif(trade_date, '') AS trade_date, nullif(trade_time, '') AS trade_time,
       if(isnan(start_price), NULL, start_price) AS start_price,
       if(isnan(end_price), NULL, end_price) AS end_price,
       if(isnan(min_price), NULL, min_price) AS min_price,
       if(isnan(max_price), NULL, max_price) AS max_price,
       traded_volume, nullif(remark, '') AS remark
FROM minute_bars"""

REPORT_SORTED_EXPORT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY isin, trade_date) AS row_position FROM ({DAILY_REPORT_SQL})"""

REPORT_SNAPSHOTS_AS_OF_SQL = f"""
SELECT {REPORT_COLUMNS}, strftime(loaded_at, 'daily_%Y%m%d_%H%M%S.parquet') AS snapshot_key
FROM report_archive WHERE date_trunc('second', loaded_at) <= TIMESTAMP '2021-11-24 23:30:00'
QUALIFY row_number() OVER (PARTITION BY isin, trade_date ORDER BY loaded_at DESC) = 1"""

"""DuckDB SQL equivalents of the source object queries."""

from barmill.operators.sql import BAR_COLUMNS, is_valid_date

UTF8_TEXT = "ltrim(decode(body), chr(65279))"
LATIN1_TEXT = """array_to_string(
    [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(body), '..')], '')"""
IS_DATED = is_valid_date("object_key[1:10]")
_MISSING = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN')"
_NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def split_objects_sql(
    condition: str, text_expr: str = UTF8_TEXT, separator: str = ","
) -> str:
    """Build SQL to split objects matching ``condition`` into ``header`` and ``records`` lists."""
    fields_expr = f"""regexp_extract_all(
        '{separator}' || line, '{separator}("(?:[^"]|"")*"|[^{separator}]*)', 1)"""
    unquote_expr = (
        """if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)"""
    )
    return f"""(
    WITH chosen AS MATERIALIZED (SELECT * FROM source_files WHERE {condition})
    SELECT object_key, modified_at, coalesce(lines[1], []) AS header, lines[2:] AS records
    FROM (SELECT *, [[{unquote_expr} FOR field IN {fields_expr}]
                     FOR line IN regexp_split_to_array({text_expr}, '\\r?\\n') IF line <> ''] AS lines
          FROM chosen))"""


def parse_bars_sql(
    condition: str, text_expr: str = UTF8_TEXT, separator: str = ","
) -> str:
    """Build SQL to parse objects matching ``condition`` into typed bars."""

    def read_string(name: str) -> str:
        field_expr = f"fields[list_position(header, '{name}')]"
        return f"if({field_expr} IN {_MISSING}, NULL, {field_expr})"

    def read_double(name: str) -> str:
        return f"TRY_CAST({read_string(name)} AS DOUBLE)"

    volume = read_double("TradedVolume")
    return f"""(
    SELECT {read_string("ISIN")} AS isin, {read_string("Mnemonic")} AS mnemonic,
           {read_string("Date")} AS trade_date, {read_string("Time")} AS trade_time,
           {read_double("StartPrice")} AS start_price, {read_double("EndPrice")} AS end_price,
           {read_double("MinPrice")} AS min_price, {read_double("MaxPrice")} AS max_price,
           if({volume} % 1 = 0, TRY_CAST({volume} AS BIGINT), NULL) AS traded_volume,
           {read_string("Description")} AS description, object_key, modified_at
    FROM (SELECT object_key, modified_at, header, unnest(records) AS fields
          FROM {split_objects_sql(condition, text_expr, separator)}))"""


DELIVERED_BARS = parse_bars_sql(IS_DATED)

EXTRACT_DATES_SQL = f"""
SELECT {BAR_COLUMNS}, object_key FROM {DELIVERED_BARS}
WHERE object_key[1:10] BETWEEN '2022-01-30' AND '2022-02-26'"""

FILE_MANIFEST_SQL = """
WITH prefixes AS (
    SELECT (DATE '2022-01-30' + days::INT)::VARCHAR AS prefix FROM range(28) AS steps(days)
    UNION ALL SELECT unnest(['2022-01', 'legacy/', 'meta/', 'absent/']))
SELECT prefix, object_key, octet_length(body) AS size_bytes, modified_at
FROM source_files JOIN prefixes ON starts_with(object_key, prefix)"""

CSV_DIALECT_SCAN_SQL = f"""
SELECT {BAR_COLUMNS}, description, object_key
FROM {parse_bars_sql("starts_with(object_key, 'legacy/')", LATIN1_TEXT, ";")}"""

CSV_TYPE_INFERENCE_SQL = f"""
WITH positions AS (
    SELECT *, generate_subscripts(header, 1) AS place FROM {split_objects_sql(IS_DATED)}),
filled AS (
    SELECT object_key, place, header[place] AS column_name, len(records) AS lines,
           [fields[place] FOR fields IN records IF fields[place] NOT IN {_MISSING}] AS texts
    FROM positions)
SELECT object_key, place::INT AS column_position, column_name,
       CASE WHEN lines = 0 THEN 'string'
            WHEN lines = len([1 FOR t IN texts IF regexp_full_match(t, '[+-]?[0-9]+')])
                THEN 'bigint'
            WHEN len([1 FOR t IN texts IF NOT regexp_full_match(t, {_NUMBER})]) = 0 THEN 'double'
            ELSE 'string' END AS inferred_type,
       lines AS records, lines - len(texts) AS missing
FROM filled"""

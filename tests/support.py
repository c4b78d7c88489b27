"""Test data builders and assertion helpers."""

from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barmill.schema import BAR_SCHEMA
from barmill.storage import as_struct

FEED_BAR_SCHEMA = (
    f"{BAR_SCHEMA}, currency string, feed_id bigint, arrived_at timestamp_ntz"
)
OBJECT_SCHEMA = "object_key string, modified_at timestamp_ntz, body binary"
ACTION_SCHEMA = (
    "action_id bigint, isin string, action_type string, ex_date date, "
    "split_ratio double, cash_amount double, new_isin string"
)
CSV_HEADER = (
    "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume"
)


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    struct_type = as_struct(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def bar(
    isin="A", day="2022-02-01", time="09:00", price=10.0, volume=1, **others
) -> dict:
    """Build a bar record with equal OHLC prices, unless overridden in ``others``."""
    prices = dict.fromkeys(
        ("start_price", "end_price", "min_price", "max_price"), price
    )
    return {
        "isin": isin,
        "mnemonic": "M",
        "trade_date": day,
        "trade_time": time,
        **prices,
        "traded_volume": volume,
        "currency": "EUR",
        "feed_id": 1,
        "arrived_at": datetime(2022, 2, 1, 10),
        **others,
    }


def bars(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, FEED_BAR_SCHEMA, rows)


def objects(spark: SparkSession, bodies: dict[str, str | bytes]) -> DataFrame:
    """Create a DataFrame of storage objects from a mapping of object key to body."""
    rows = [
        (key, datetime(2022, 2, 1), body.encode() if isinstance(body, str) else body)
        for key, body in bodies.items()
    ]
    return create_df(spark, OBJECT_SCHEMA, rows)


def assert_rows(actual_df: DataFrame, expected) -> None:
    """Assert that the rows match ``expected``, including duplicates and ignoring order."""
    assert Counter(map(tuple, actual_df.collect())) == Counter(map(tuple, expected))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, with a float tolerance for summation order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        left = actual[field.name]
        right = expected[field.name]
        np.testing.assert_array_equal(left.is_null(), right.is_null(), field.name)
        left = left.drop_null().to_numpy()
        right = right.drop_null().to_numpy()
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        else:
            np.testing.assert_array_equal(left, right, field.name)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

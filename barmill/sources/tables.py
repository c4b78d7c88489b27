"""Readers for the market tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from barmill.sources.buckets import TableBucket
from barmill.storage import escape_glob


def read_parquet(
    spark: SparkSession, *paths: str, merge_schemas: bool = False
) -> DataFrame:
    """Read Parquet files or directories. With ``merge_schemas``, columns are merged by name."""
    return spark.read.option("mergeSchema", merge_schemas).parquet(
        *map(escape_glob, paths)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. See ``docs/tables.md`` for the tables and their columns."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw minute bars from ``data_dir``."""
    return read_table(spark, data_dir, "minute_bars")


def read_bucket(spark: SparkSession, data_dir: str) -> TableBucket:
    """Return a bucket backed by the ``source_files`` table in ``data_dir``."""
    return TableBucket(read_table(spark, data_dir, "source_files"))

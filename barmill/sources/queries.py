"""Predefined queries that list and read the source objects in ``source_files``."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from barmill.defaults import BUCKET_RUN_AT, FIRST_REPORT_DATE
from barmill.sources.buckets import filter_dated_objects, day_prefixes, build_manifest
from barmill.sources.csv_batch import CsvDialect
from barmill.sources.csv_objects import infer_column_types, parse_bars, read_csv
from barmill.sources.tables import read_bucket, read_table

_FIRST_READ_DAY = FIRST_REPORT_DATE - timedelta(days=1)
_LAST_READ_DAY = BUCKET_RUN_AT.date()


def extract_dates(
    spark: SparkSession,
    data_dir: str,
    first: date = _FIRST_READ_DAY,
    last: date = _LAST_READ_DAY,
) -> DataFrame:
    """Read the CSV objects for a date range into one typed DataFrame of bars."""
    return parse_bars(read_bucket(spark, data_dir).objects(day_prefixes(first, last)))


def file_manifest(
    spark: SparkSession,
    data_dir: str,
    first: date = _FIRST_READ_DAY,
    last: date = _LAST_READ_DAY,
    other_prefixes: Sequence[str] = ("2022-01", "legacy/", "meta/", "absent/"),
) -> DataFrame:
    """List the objects for a date range and ``other_prefixes``, with size and modification time."""
    return build_manifest(
        read_bucket(spark, data_dir), [*day_prefixes(first, last), *other_prefixes]
    )


def csv_dialect_scan(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "legacy/",
    encoding: str = "iso-8859-1",
    separator: str = ";",
) -> DataFrame:
    """Read bars and their descriptions from legacy files with a custom encoding and separator."""
    objects = read_bucket(spark, data_dir).objects([prefix])
    return parse_bars(
        objects, CsvDialect(encoding, separator), {"Description": "description"}
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each dated source file, to detect schema drift before loading."""
    return infer_column_types(
        filter_dated_objects(read_table(spark, data_dir, "source_files"))
    )


def csv_union_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all dated source files by column name, keeping every column and inferring its type."""
    return read_csv(filter_dated_objects(read_table(spark, data_dir, "source_files")))

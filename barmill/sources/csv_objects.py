"""Parse CSV objects into typed DataFrames, resolving columns from each object's own header.

Objects are parsed in the tasks that scan them, so their contents are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from barmill.errors import MissingColumnError, SettingsError
from barmill.schema import BAR_COLUMNS
from barmill.sources.csv_batch import (
    READERS,
    CsvBatch,
    CsvDialect,
    iter_csv_batches,
    is_decimal,
    is_integer,
    overflows_int64,
    iter_batch_slices,
    make_names_unique,
    unreadable_text,
)

# Header names and types of the nine bar columns in source files.
CSV_BAR_COLUMNS = {
    "ISIN": "string",
    "Mnemonic": "string",
    "Date": "string",
    "Time": "string",
    "StartPrice": "double",
    "EndPrice": "double",
    "MinPrice": "double",
    "MaxPrice": "double",
    "TradedVolume": "bigint",
}

_SPARK_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}

Batches = Iterator[pa.RecordBatch]


class _Field(NamedTuple):
    name: str
    type_name: str
    header_name: str
    read: Callable[[pa.Array], pa.Array]


def parse_objects(
    objects: DataFrame,
    columns: Mapping[str, str],
    dialect: CsvDialect = CsvDialect(),
    keep: Sequence[str] = ("object_key",),
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per CSV record, with the parsed ``columns`` followed by the ``keep`` columns.

    ``columns`` maps header names to types. A value is null if its column or field is absent,
    missing or unparseable. With ``keep_empty``, an object with no records yields one row of nulls.
    """
    unknown_types = sorted(set(columns.values()) - set(READERS))
    if unknown_types:
        raise SettingsError(
            f"a CSV column is one of {sorted(READERS)}, not {unknown_types}"
        )
    fields = [
        _Field(name, dtype, name, READERS[dtype]) for name, dtype in columns.items()
    ]
    return _parse(objects, fields, dialect, keep, keep_empty)


def _parse(
    objects: DataFrame,
    fields: Sequence[_Field],
    dialect: CsvDialect,
    keep: Sequence[str],
    keep_empty: bool = False,
) -> DataFrame:
    parsed_fields = [
        StructField(field.name, _SPARK_TYPES[field.type_name]) for field in fields
    ]
    schema = StructType(parsed_fields + [objects.schema[name] for name in keep])
    names = schema.names

    def parse_batches(batches: Batches) -> Batches:
        for batch, csv_batches in _iter_object_batches(batches, dialect):
            record_counts = np.zeros(len(batch), np.int64)
            for sub_batch in _iter_sub_batches(csv_batches):
                values = [
                    field.read(sub_batch.column(field.header_name)) for field in fields
                ]
                passthrough = [batch[name].take(sub_batch.owners) for name in keep]
                record_counts += sub_batch.count()
                yield pa.record_batch(values + passthrough, names)
            if keep_empty:
                empty_indices = np.flatnonzero(record_counts == 0)
                nulls = [
                    field.read(pa.nulls(len(empty_indices), pa.large_string()))
                    for field in fields
                ]
                yield pa.record_batch(
                    nulls + [batch[name].take(empty_indices) for name in keep], names
                )

    return objects.select("body", *keep).mapInArrow(parse_batches, schema)


def _iter_object_batches(
    batches: Batches, dialect: CsvDialect
) -> Iterator[tuple[pa.RecordBatch, Iterator[CsvBatch]]]:
    """Yield small slices of objects with their CSV batches, regardless of the Arrow batch size."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["body"]):
            yield batch[batch_slice], iter_csv_batches(
                batch["body"][batch_slice], dialect
            )


def _iter_sub_batches(csv_batches: Iterable[CsvBatch]) -> Iterator[CsvBatch]:
    return (sub_batch for csv_batch in csv_batches for sub_batch in csv_batch.parts())


def parse_bars(
    objects: DataFrame,
    dialect: CsvDialect = CsvDialect(),
    extra_columns: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("object_key",),
    keep_empty: bool = False,
) -> DataFrame:
    """Parse source objects into bars, using the library's column names.

    ``extra_columns`` maps additional header names to output string columns. Duplicate and
    incomplete records are retained.
    """
    extra_columns = dict(extra_columns or {})
    columns = CSV_BAR_COLUMNS | dict.fromkeys(extra_columns, "string")
    records = parse_objects(objects, columns, dialect, keep, keep_empty)
    return records.toDF(*BAR_COLUMNS, *extra_columns.values(), *keep)


def read_object_headers(
    objects: DataFrame, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Return one row per object with its ``object_key``, ``header`` names and ``records`` count."""

    def extract_headers(batches: Batches) -> Batches:
        for batch, csv_batches in _iter_object_batches(batches, dialect):
            first_batch = next(csv_batches)
            record_counts = sum(
                (csv_batch.count() for csv_batch in csv_batches), first_batch.count()
            )
            yield pa.record_batch(
                [
                    batch["object_key"],
                    pa.array(first_batch.headers, pa.list_(pa.string())),
                    record_counts,
                ],
                ["object_key", "header", "records"],
            )

    schema = "object_key string, header array<string>, records bigint"
    return objects.select("object_key", "body").mapInArrow(extract_headers, schema)


def check_required_columns(
    objects: DataFrame, names: Iterable[str], dialect: CsvDialect = CsvDialect()
) -> None:
    """Raise :class:`MissingColumnError` if records exist but a required column is in no header."""
    names = list(names)
    presence_checks = [F.bool_or(F.array_contains("header", name)) for name in names]
    record_count, *present = (
        read_object_headers(objects, dialect)
        .agg(F.sum("records"), *presence_checks)
        .first()
    )
    if record_count and not all(present):
        missing_columns = [
            name for name, is_present in zip(names, present) if not is_present
        ]
        raise MissingColumnError(
            f"no delivered object has the columns {missing_columns}"
        )


def infer_column_types(
    objects: DataFrame, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Infer column types for each object independently.

    A column is ``bigint`` if all its values are integers, and ``double`` if all non-missing values
    are numeric. Otherwise, or with no records, it is ``string``, so dates and times stay strings.
    """
    inferred_type = (
        F.when(F.col("records") == 0, "string")
        .when(F.col("integers") == F.col("records"), "bigint")
        .when(F.col("numbers") + F.col("missing") == F.col("records"), "double")
        .otherwise("string")
    )
    column_types = _count_field_types(objects, dialect).withColumn(
        "inferred_type", inferred_type
    )
    return column_types.select(
        "object_key",
        "column_position",
        "column_name",
        "inferred_type",
        "records",
        "missing",
    )


def read_csv(
    objects: DataFrame,
    dialect: CsvDialect = CsvDialect(),
    min_readable: float = 0.9,
    max_columns: int | None = None,
) -> DataFrame:
    """Union CSV objects by column name, inferring the schema without losing any values.

    A column is numeric if the fraction of its non-missing values that are numbers is at least
    ``min_readable``: ``bigint`` if they are all integers, otherwise ``double``. Its non-numeric
    values and int64 overflows are preserved in ``{name}_unreadable``. Duplicate names in a header
    get a suffix such as ``.1``. ``max_columns`` guards against headerless objects, whose first
    records would become column names. This scans the objects twice; use :func:`parse_objects` when
    the schema is known.
    """
    overflow_count = F.col("overflowing")
    column_stats = (
        _count_field_types(objects, dialect)
        .groupBy("unique_name")
        .agg(
            F.sum(F.col("records") - F.col("missing")).alias("filled"),
            F.sum(F.col("numbers") - overflow_count).alias("numbers"),
            F.sum(F.col("integers") - overflow_count).alias("integers"),
            F.min(F.struct("object_key", "column_position")).alias("first_seen"),
        )
        .orderBy("first_seen")
    )
    stats_rows = (
        column_stats.collect()
        if max_columns is None
        else column_stats.take(max_columns + 1)
    )
    if max_columns is not None and len(stats_rows) > max_columns:
        raise SettingsError(
            f"over {max_columns} column names; do the objects have headers?"
        )

    fields, unreadable_fields = [], []
    for name, non_null_count, numeric_count, integer_count, _ in stats_rows:
        dtype = "bigint" if integer_count == numeric_count else "double"
        if not numeric_count or numeric_count < min_readable * non_null_count:
            dtype = "string"
        elif numeric_count < non_null_count:
            unreadable_fields.append(
                _Field(f"{name}_unreadable", "string", name, unreadable_text)
            )
        fields.append(_Field(name, dtype, name, READERS[dtype]))
    fields += unreadable_fields
    key_column, *names = make_names_unique(
        ["object_key", *(field.name for field in fields)]
    )
    renamed_fields = [field._replace(name=name) for field, name in zip(fields, names)]
    return _parse(objects, renamed_fields, dialect, [key_column])


def _count_field_types(objects: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Count missing, integer, numeric and overflowing values per object and column position."""

    def count_types(batches: Batches) -> Batches:
        for batch, csv_batches in _iter_object_batches(batches, dialect):
            first_batch = next(csv_batches)
            widths = np.array([len(header) for header in first_batch.headers])
            object_indices = np.arange(len(batch)).repeat(widths)
            offsets = widths.cumsum() - widths
            record_counts = np.zeros(len(batch), np.int64)
            totals = np.zeros((4, len(object_indices)), np.int64)
            for sub_batch in _iter_sub_batches(chain([first_batch], csv_batches)):
                record_counts += sub_batch.count()
                for position in range(widths.max()):
                    text = sub_batch.field(position)
                    has_column = widths > position
                    masks = (
                        text.is_null(),
                        is_integer(text),
                        is_decimal(text),
                        overflows_int64(text),
                    )
                    for total, mask in zip(totals, masks):
                        total[offsets[has_column] + position] += sub_batch.count(mask)[
                            has_column
                        ]
            counts = {
                "object_key": batch["object_key"].take(object_indices),
                "column_position": (
                    np.arange(len(object_indices)) - offsets[object_indices] + 1
                ).astype(np.int32),
                "column_name": pa.array(
                    chain.from_iterable(first_batch.headers), pa.string()
                ),
                "unique_name": pa.array(
                    chain.from_iterable(first_batch.names), pa.string()
                ),
                "records": record_counts[object_indices],
                **dict(zip(("missing", "integers", "numbers", "overflowing"), totals)),
            }
            yield pa.record_batch(counts)

    return objects.select("object_key", "body").mapInArrow(
        count_types,
        "object_key string, column_position int, column_name string, unique_name string, "
        "records bigint, missing bigint, integers bigint, numbers bigint, overflowing bigint",
    )

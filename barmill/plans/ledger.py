"""The ledger: an append-only CSV log of the dates that a job has processed."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.errors import LedgerError
from barmill.functions.dates import try_parse_date_prefix, try_parse_timestamp
from barmill.sinks.files import create_file_writer
from barmill.sources.csv_batch import CsvBatch, CsvDialect
from barmill.sources.csv_objects import read_object_headers
from barmill.storage import create_empty_df, escape_glob, read_first_file_head, is_file

# Ledger column names and processing timestamp format.
LEDGER_COLUMNS = ("source_date", "datetime_of_processing")
SHARED_LEDGER_COLUMNS = ("job_name", *LEDGER_COLUMNS)
STAMP_FORMAT = "%Y-%m-%d %H:%M:%S"

_ENTRIES_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Ledger:
    """A ledger stored at ``path`` as a directory of CSV files with identical headers.

    Writes add new files and never modify existing ones. ``path`` may also be a single CSV file
    migrated from elsewhere; new entries then go to the sibling directory ``{path}.d``. A ledger
    shared by several jobs uses :data:`SHARED_LEDGER_COLUMNS`. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    columns: tuple[str, ...] = LEDGER_COLUMNS

    def entries(self, to_append: bool = False) -> DataFrame:
        """Read all entries as strings. A missing ledger is empty; other read errors propagate.

        Planning requires every column except the processing timestamp. With ``to_append``, the
        header must also be valid for :meth:`append`, so that a job fails before it publishes.
        Raises :class:`LedgerError` if the header is invalid.
        """
        dfs = [
            self._scan(path, header)
            for path, header in self._headers(to_append).items()
        ]
        empty_df = create_empty_df(
            self.spark, ", ".join(f"{name} string" for name in self.columns)
        )
        return reduce(DataFrame.unionByName, dfs, empty_df)

    def append(self, entries: DataFrame) -> None:
        """Append ``entries``, creating the ledger if needed. Empty input writes nothing.

        Raises :class:`LedgerError` unless the stored header has exactly the ledger's columns, in
        any order.
        """
        header = [self.columns, *self._headers(to_append=True).values()][-1]
        if entries.isEmpty():
            return
        output_dir = f"{self.path}.d" if is_file(self.spark, self.path) else self.path
        writer = create_file_writer(entries.select(*header), "csv")
        writer.option("maxRecordsPerFile", _ENTRIES_PER_FILE).mode("append").save(
            output_dir
        )

    def record(self, days: Sequence[date], processed_at: datetime) -> None:
        """Record ``days`` as processed, all with the same timestamp."""
        table = pa.table({"source_date": pa.array(days, pa.date32())})
        self.append(
            build_ledger_entries(
                self.spark.createDataFrame(table), processed_at
            ).coalesce(1)
        )

    def _headers(self, to_append: bool) -> dict[str, tuple[str, ...]]:
        """Return the validated header of each non-empty ledger path, read from its first file.

        The other files in a directory are checked at scan time, where a header mismatch fails.
        """
        headers = {}
        for path in (self.path, f"{self.path}.d"):
            if (file_head := read_first_file_head(self.spark, path)) is not None:
                headers[path] = tuple(
                    CsvBatch(pa.array([file_head]), CsvDialect()).headers[0]
                )
                self._check(headers[path], to_append)
        return headers

    def _check(self, header: tuple[str, ...], to_append: bool) -> None:
        can_plan = set(self.columns) - {"datetime_of_processing"} <= set(header)
        if not can_plan or (to_append and sorted(header) != sorted(self.columns)):
            raise LedgerError(
                f"the ledger {self.path} has columns {header}, not {self.columns}"
            )

    def _scan(self, path: str, header: tuple[str, ...]) -> DataFrame:
        col_names = [
            (
                name
                if name in self.columns and header.index(name) == position
                else f"_{position}"
            )
            for position, name in enumerate(header)
        ]
        df = self.spark.read.csv(
            escape_glob(path),
            schema=", ".join(f"{name} string" for name in col_names),
            header=True,
            escape='"',
            multiLine=True,
            enforceSchema=is_file(self.spark, path) or col_names != list(header),
        )
        missing_cols = {
            name: F.lit(None).cast("string")
            for name in self.columns
            if name not in col_names
        }
        return df.withColumns(missing_cols).select(*self.columns)


def build_ledger_entries(dates_df: DataFrame, processed_at: datetime) -> DataFrame:
    """Convert rows with a ``source_date`` to ledger entries with the same processing timestamp."""
    return dates_df.withColumns(
        {
            "source_date": F.col("source_date").cast("string"),
            "datetime_of_processing": F.lit(processed_at.strftime(STAMP_FORMAT)),
        }
    )


def get_processed_dates(entries: DataFrame) -> DataFrame:
    """Aggregate shared ledger entries by job and date, with the first and last processing times.

    The date is parsed from the prefix of ``source_date``; entries without a valid one are dropped.
    """
    processed_at = try_parse_timestamp("datetime_of_processing")
    return (
        entries.withColumn("source_date", try_parse_date_prefix("source_date"))
        .filter(F.col("source_date").isNotNull())
        .groupBy("job_name", "source_date")
        .agg(
            F.count("*").alias("entries"),
            F.min(processed_at).alias("first_processed_at"),
            F.max(processed_at).alias("last_processed_at"),
        )
    )


def validate_ledger_schemas(objects: DataFrame) -> DataFrame:
    """Validate stored ledgers in bulk against the header rules that :class:`Ledger` enforces."""
    return read_object_headers(objects).select(
        "object_key",
        F.size("header").alias("column_count"),
        F.col("records").alias("entries"),
        F.array_contains("header", "source_date").alias("can_plan"),
        (F.sort_array("header") == F.lit(sorted(LEDGER_COLUMNS))).alias("can_append"),
    )

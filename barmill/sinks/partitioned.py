"""A file store, usually partitioned by day, with dynamic partition overwrite."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from barmill.errors import StorageError
from barmill.functions.columns import named
from barmill.sinks.files import create_file_reader, create_file_writer
from barmill.storage import (
    as_struct,
    create_empty_df,
    escape_glob,
    exists,
    glob_relative,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def day_partition_name(column: str, day: date | None) -> str:
    """Return Spark's partition directory name for ``day``."""
    return f"{column}={day or _NULL_PARTITION}"


@dataclass(frozen=True)
class PartitionedStore:
    """Files under ``path`` in Hive-style ``column=value`` partitions. Overwrites are idempotent."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ("trade_date",)
    file_format: str = "parquet"
    sort_by: tuple[str, ...] = ()

    def create(self, df: DataFrame) -> None:
        """Write a new store, avoiding the per-partition commits of a dynamic overwrite."""
        if exists(self.spark, self.path):
            raise StorageError(f"{self.path} already exists")
        self._writer(df).option("partitionOverwriteMode", "static").save(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)

    def publish(self, report: DataFrame, run_at: datetime) -> str | None:
        """Write a job's report partitioned by date, skipping the write if it is empty."""
        if report.isEmpty():
            return None
        self.replace_partitions(report)
        return self.path

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the whole store with ``schema``; return an empty DataFrame if it does not exist."""
        return self._scan([self.path] if exists(self.spark, self.path) else [], schema)

    def days(self) -> list[date | None]:
        """List the values of the top-level date partitions; ``None`` is the null partition."""
        partitions = glob_relative(self.spark, self.path, f"{self.partition_by[0]}=*")
        values = [name.partition("=")[2] for name in partitions]
        return [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def read_days(
        self, days: Iterable[date | None], schema: StructType | str
    ) -> DataFrame:
        """Read the top-level date partitions for ``days``, without listing files in the others."""
        column = self.partition_by[0]
        requested = {day_partition_name(column, day) for day in days}
        existing = requested.intersection(
            glob_relative(self.spark, self.path, f"{column}=*")
        )
        return self._scan(
            [f"{self.path}/{partition}" for partition in sorted(existing)], schema
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Create a partitioned writer for ``df``.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        rebalanced_df = df.hint("rebalance", *map(named, self.partition_by))
        if self.sort_by:
            rebalanced_df = rebalanced_df.sortWithinPartitions(
                *map(named, self.partition_by + self.sort_by)
            )
        return create_file_writer(rebalanced_df, self.file_format).partitionBy(
            *self.partition_by
        )

    def _scan(self, paths: list[str], schema: StructType | str) -> DataFrame:
        schema = as_struct(schema)
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = create_file_reader(self.spark, self.file_format, schema).option(
            "basePath", self.path
        )
        return reader.load([escape_glob(path) for path in paths]).select(
            *map(named, schema.names)
        )

"""Append-only warehouse sinks: a Spark catalog table or any Spark connector."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barmill.errors import StorageError
from barmill.storage import qualify_path


@dataclass(frozen=True)
class WarehouseTable:
    """A catalog table. The first append creates it, as an external table if ``location`` is set."""

    spark: SparkSession
    name: str
    location: str | None = None

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by name. Existing rows are not modified."""
        writer = rows.write.mode("append")
        if self.location and not self.spark.catalog.tableExists(self.name):
            writer = writer.option("path", qualify_path(self.spark, self.location))
        writer.saveAsTable(self.name)

    def publish(self, report: DataFrame, run_at: datetime) -> str | None:
        """Append a job's report, skipping the write if it is empty."""
        if report.isEmpty():
            return None
        self.append(report)
        return self.name

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.spark.table(self.name)

    def swap_in(self, rows: DataFrame, location: str) -> None:
        """Replace the contents of an unpartitioned Parquet table; ``rows`` may be derived from it.

        Writes ``rows`` to the new directory ``location``, then updates the table location. The swap
        is atomic for readers, and the old files are retained for rollback.
        """
        if any(
            column.isPartition for column in self.spark.catalog.listColumns(self.name)
        ):
            raise StorageError(
                f"{self.name} is partitioned; replace its partitions instead"
            )
        rows.write.mode("errorifexists").parquet(location)
        self.spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location",
            {"name": self.name, "location": qualify_path(self.spark, location)},
        )


@dataclass(frozen=True)
class Connector:
    """A sink for a Spark data source such as ``jdbc`` or ``bigquery``, configured by options."""

    source: str
    options: Mapping[str, str] = field(repr=False)

    def publish(self, report: DataFrame, run_at: datetime) -> str | None:
        """Append a job's report, skipping the write if it is empty."""
        if report.isEmpty():
            return None
        report.write.format(self.source).options(**self.options).mode("append").save()
        return self.source


@contextmanager
def working_copy(rows: DataFrame, location: str) -> Iterator[WarehouseTable]:
    """Copy ``rows`` to an external table that is dropped from the catalog on exit.

    The data files at ``location`` are not deleted.
    """
    table = WarehouseTable(
        rows.sparkSession, f"barmill_copy_{uuid.uuid4().hex}", location
    )
    table.append(rows)
    try:
        yield table
    finally:
        rows.sparkSession.sql(f"DROP TABLE {table.name}")

"""Shared base for streaming jobs: storage layout, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barmill.functions.dates import try_parse_date
from barmill.operators.scope import BatchScope
from barmill.sinks.files import write_files
from barmill.sinks.partitioned import PartitionedStore
from barmill.storage import as_struct, exists


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``root``.

    After a failure, Spark calls :meth:`store` again with the last batch and the same batch ID.
    Every write is keyed by that ID, so a restart neither loses nor duplicates data.
    """

    output_mode = "append"
    # Recommended ``maxBytesPerTrigger`` for the job's file sources; None reads all available data.
    max_batch_bytes: int | None = 16 * 2**30

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the job's input streams."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        ``every`` is the trigger interval. If omitted, process all available data and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch ID; a retried batch overwrites its own partition.

    With ``by_day``, the table is partitioned by ``trade_date`` and then by batch, and files are
    sorted by ``sort_by``, so that :meth:`earlier` can prune partitions and skip Parquet pages.
    Invalid dates share one partition.
    """

    spark: SparkSession
    path: str
    schema: str
    by_day: bool = False
    sort_by: tuple[str, ...] = ("isin", "trade_time")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch."""
        df = df.select(*as_struct(self.schema).names)
        if self.by_day:
            partition_cols = {
                "day": try_parse_date("trade_date"),
                "batch": F.lit(batch_id),
            }
            self._store.replace_partitions(df.withColumns(partition_cols))
        else:
            write_files(df, f"{self.path}/batch={batch_id}", "parquet")

    def on_logged_days(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose day partition exists; only these can match a stored key."""
        days = self._store.days()
        has_partition = F.col("trade_date").isin(
            [day.isoformat() for day in days if day]
        )
        if None in days:
            has_partition |= try_parse_date("trade_date").isNull()
        return df.filter(has_partition)

    def earlier(self, batch_id: int, scope: BatchScope) -> DataFrame:
        """Read the rows in ``scope`` written by batches before ``batch_id``."""
        if not exists(self.spark, self.path):
            return self.read()
        df = self._store.read_days(scope.days, f"{self.schema}, batch bigint")
        return scope.narrow(df.filter(F.col("batch") < batch_id).drop("batch"))

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._store.read(self.schema)

    @property
    def _store(self) -> PartitionedStore:
        if not self.by_day:
            return PartitionedStore(self.spark, self.path, ("batch",))
        return PartitionedStore(
            self.spark, self.path, ("day", "batch"), sort_by=self.sort_by
        )


def union_with_stored(batch: DataFrame, stored: DataFrame, flag_col: str) -> DataFrame:
    """Union ``batch`` with ``stored``, adding a ``flag_col`` that is true for the batch's rows."""
    return batch.withColumn(flag_col, F.lit(True)).unionByName(
        stored.withColumn(flag_col, F.lit(False))
    )

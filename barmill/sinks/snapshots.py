"""A store of report snapshots, each named by its publication timestamp."""

import uuid
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barmill.functions.columns import source_path
from barmill.sinks.files import export, create_file_reader
from barmill.sinks.partitioned import PartitionedStore
from barmill.storage import (
    create_empty_df,
    escape_glob,
    glob_relative,
    move,
    qualify_path,
)


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshots stored under ``root``, with keys like ``{prefix}{timestamp}.{file_format}``."""

    spark: SparkSession
    root: str
    prefix: str = "daily_"
    stamp_format: str = "%Y%m%d_%H%M%S"
    file_format: str = "parquet"

    def key_for(self, timestamp: datetime) -> str:
        """Return the key of the snapshot published at ``timestamp``."""
        return (
            f"{self.prefix}{timestamp.strftime(self.stamp_format)}.{self.file_format}"
        )

    def publish(self, report: DataFrame, run_at: datetime) -> str | None:
        """Write a job's report as a new snapshot and return its key, or ``None`` if it is empty."""
        key = self.key_for(run_at)
        return key if export(report, f"{self.root}/{key}", self.file_format) else None

    def import_loads(self, df: DataFrame, timestamp_column: str) -> None:
        """Split ``df`` into one new snapshot per load timestamp, truncated to the second.

        A single partitioned write stages all loads; each partition then moves to its snapshot key.
        """
        staging_dir = f"{self.root}/_import-{uuid.uuid4().hex}"
        truncated_ts = F.substring(
            F.col(timestamp_column).cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")
        )
        store = PartitionedStore(self.spark, staging_dir, ("stamp",), self.file_format)
        store.replace_partitions(df.withColumn("stamp", truncated_ts))
        for partition in glob_relative(self.spark, staging_dir, "stamp=*"):
            key = self.key_for(
                datetime.fromisoformat(unquote(partition.removeprefix("stamp=")))
            )
            move(self.spark, f"{staging_dir}/{partition}", f"{self.root}/{key}")

    def stamps(self) -> dict[str, datetime]:
        """Map each snapshot key to its timestamp, ignoring other paths under ``root``."""
        suffix = f".{self.file_format}"
        timestamp_glob = "*" + "/*" * self.stamp_format.count("/")
        timestamps = {}
        for key in glob_relative(
            self.spark, self.root, escape_glob(self.prefix) + timestamp_glob + suffix
        ):
            timestamp_str = key.removeprefix(self.prefix).removesuffix(suffix)
            try:
                timestamps[key] = datetime.strptime(timestamp_str, self.stamp_format)
            except ValueError:
                continue
        return timestamps

    def read(
        self, schema: StructType | str, until: datetime = datetime.max
    ) -> DataFrame:
        """Read the snapshots published at or before ``until``, adding a ``snapshot_key`` column."""
        keys = [key for key, timestamp in self.stamps().items() if timestamp <= until]
        if not keys:
            return create_empty_df(self.spark, schema).withColumn(
                "snapshot_key", F.lit("")
            )
        relative_path = F.substr(
            source_path(), F.lit(len(qualify_path(self.spark, self.root)) + 2)
        )
        key = F.substring_index(relative_path, "/", keys[0].count("/") + 1)
        paths = [escape_glob(f"{self.root}/{key}") for key in keys]
        df = create_file_reader(self.spark, self.file_format, schema).load(paths)
        return df.select("*", key.alias("snapshot_key"))

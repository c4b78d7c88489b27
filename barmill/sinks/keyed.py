"""Upserts and deletes on plain Parquet, for clusters without a table format that can ``MERGE``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barmill.errors import StorageError
from barmill.functions.dates import try_parse_date
from barmill.operators.history import get_latest_rows
from barmill.operators.joins import lookup_join
from barmill.operators.scope import BatchScope
from barmill.sinks.partitioned import day_partition_name
from barmill.storage import as_struct, create_empty_df, escape_glob, glob_relative


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a full snapshot plus numbered change batches, merged by key.

    An upsert writes only the changed rows, regardless of table size. A batch is committed once its
    ``_SUCCESS`` file exists, so failed writes are invisible to readers. Committed batch IDs are
    skipped, so retries are idempotent. Every ``compact_every`` batches are compacted into a new
    snapshot; the superseded directories are no longer read and may be expired. Keys must not be
    null, and concurrent writers are not supported.

    With ``by_day``, ``trade_date`` must be one of the keys and snapshots are partitioned by day, so
    compaction rewrites only the days that changed.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | str
    compact_every: int = 20
    by_day: bool = False

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has been committed."""
        return batch_id < self.next_batch_id()

    def next_batch_id(self) -> int:
        """Return the latest committed batch ID plus one, or 0 if there are no commits."""
        return max((batch_id for _, batch_id in self._commits()), default=-1) + 1

    def create(self, df: DataFrame) -> None:
        """Create the table with ``df`` as batch 0. This initial load may contain duplicate keys."""
        if self.has_batch(0):
            raise StorageError(f"{self.path} already holds a table")
        self._write(df.withColumn("deleted", F.lit(False)), "full", 0)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Replace all rows for each key in ``changes``, which must have one row per key.

        Where the optional boolean column ``deleted`` is true, the key is deleted instead.
        """
        if self.has_batch(batch_id):
            return
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", F.lit(False))
        self._write(changes, "changes", batch_id)
        snapshot_dirs, change_dirs = self._live_folders()
        if len(change_dirs) >= self.compact_every:
            changes = self._scan(change_dirs)
            days = (
                BatchScope(changes.select("trade_date")).days if self.by_day else None
            )
            base_df = self._scan(self._newest(snapshot_dirs, days))
            # Rewrite the tombstones so that a day with no remaining rows still gets a partition.
            self._write(self._resolve(base_df, changes), "full", batch_id)

    def publish(self, report: DataFrame, run_at: datetime) -> str | None:
        """Upsert a job's report, so that rerunning a day creates no duplicates."""
        if report.isEmpty():
            return None
        self.upsert(report, self.next_batch_id())
        return self.path

    def read(self, scope: BatchScope | None = None) -> DataFrame:
        """Read the current table, or its rows in ``scope``, isolated from later upserts."""
        snapshot_dirs, change_dirs = self._live_folders()
        base_dirs = self._newest(
            snapshot_dirs, scope.days if scope and snapshot_dirs else None
        )
        df = self._scan(base_dirs, scope)
        changes = self._scan(change_dirs, scope)
        if base_dirs and change_dirs:
            df = self._resolve(df, changes)
        elif change_dirs:
            df = (
                get_latest_rows(changes, self.keys, ["batch_id"])
                if change_dirs[1:]
                else changes
            )
        return df.filter(~F.col("deleted").eqNullSafe(True)).select(*self._columns)

    @property
    def _columns(self) -> list[str]:
        return as_struct(self.schema).names

    def _resolve(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = lookup_join(
            base_df, changes.select(*self.keys), self.keys, "left_anti"
        )
        unchanged_df = unchanged_df.filter(~F.col("deleted").eqNullSafe(True))
        return get_latest_rows(changes, self.keys, ["batch_id"]).unionByName(
            unchanged_df
        )

    def _commits(self) -> list[tuple[str, int]]:
        markers = glob_relative(self.spark, self.path, "{full,changes}/*/_SUCCESS")
        return [
            (kind, int(batch_id))
            for kind, batch_id, _ in (path.split("/") for path in markers)
        ]

    def _live_folders(self) -> tuple[list[str], list[str]]:
        """Return snapshot directories, oldest first, and change directories since the latest."""
        commits = self._commits()
        snapshot_ids = [batch_id for kind, batch_id in commits if kind == "full"]
        change_dirs = [
            _folder(*commit)
            for commit in commits
            if commit[1] > max(snapshot_ids, default=-1)
        ]
        return [_folder("full", batch_id) for batch_id in snapshot_ids], change_dirs

    def _newest(
        self, snapshot_dirs: list[str], days: list[date | None] | None
    ) -> list[str]:
        """Return the directories with the latest snapshot of ``days``, or of the whole table."""
        if not self.by_day or not snapshot_dirs:
            return snapshot_dirs[-1:]
        requested = {day_partition_name("day", day) for day in days or ()}
        committed = set(snapshot_dirs)
        latest_by_partition = {}
        for partition_dir in glob_relative(self.spark, self.path, "full/*/day=*"):
            snapshot_dir, _, partition = partition_dir.rpartition("/")
            if snapshot_dir in committed and (days is None or partition in requested):
                latest_by_partition[partition] = partition_dir
        return list(latest_by_partition.values())

    def _scan(
        self, directories: list[str], scope: BatchScope | None = None
    ) -> DataFrame:
        schema = StructType(list(as_struct(self.schema)))
        schema.add("deleted", "boolean").add("batch_id", "long")
        if not directories:
            return create_empty_df(self.spark, schema)
        paths = [escape_glob(f"{self.path}/{directory}") for directory in directories]
        df = self.spark.read.schema(schema).parquet(*paths)
        return scope.narrow(df) if scope else df

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        df = df.select(
            *self._columns, "deleted", F.lit(batch_id).cast("long").alias("batch_id")
        )
        partition_columns = []
        if self.by_day and kind == "full":
            partition_columns = ["day"]
            df = df.withColumn("day", try_parse_date("trade_date")).hint(
                "rebalance", "day"
            )
        if self.by_day:
            df = df.sortWithinPartitions(*partition_columns, "trade_date", *self.keys)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            *partition_columns
        )
        writer.mode("overwrite").parquet(f"{self.path}/{_folder(kind, batch_id)}")


def _folder(kind: str, batch_id: int) -> str:
    return f"{kind}/{batch_id:010d}"

"""Streaming ingestion jobs that parse landed objects and deduplicate redelivered bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.operators.bars import filter_complete_bars, is_complete
from barmill.operators.scope import scope_of
from barmill.schema import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA
from barmill.sources.buckets import filter_dated_objects
from barmill.sources.csv_objects import parse_bars
from barmill.storage import cached
from barmill.streaming.base import BatchLog, StreamJob, union_with_stored


class FileIngest(StreamJob):
    """Parses each landed object once into ``bars``; incomplete records go to ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        record_schema = f"{BAR_SCHEMA}, object_key string"
        self.bars = BatchLog(spark, f"{root}/bars", record_schema)
        self.quarantine = BatchLog(spark, f"{root}/quarantine", record_schema)
        self.receipts = BatchLog(spark, f"{root}/receipts", "object_key string")

    def prepare(self, objects: DataFrame) -> DataFrame:
        """Select the objects whose key starts with a date."""
        return filter_dated_objects(objects).select("object_key", "body")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's parsed records and log each processed object key."""
        with cached(parse_bars(batch)) as records:
            is_accepted = is_complete(records)
            self.bars.append(records.filter(is_accepted), batch_id)
            self.quarantine.append(records.filter(~is_accepted), batch_id)
        self.receipts.append(batch, batch_id)

    def result(self) -> DataFrame:
        """Return record counts and accepted volume per object, including empty objects."""
        accepted = (
            self.bars.read()
            .groupBy("object_key")
            .agg(
                F.count("*").alias("accepted_records"),
                F.sum("traded_volume").alias("accepted_volume"),
            )
        )
        rejected = (
            self.quarantine.read()
            .groupBy("object_key")
            .agg(F.count("*").alias("rejected_records"))
        )
        return (
            self.receipts.read()
            .join(accepted, "object_key", "left")
            .join(rejected, "object_key", "left")
            .fillna(0)
            .select(
                "object_key", "accepted_records", "rejected_records", "accepted_volume"
            )
        )


class BarDeduplicator(StreamJob):
    """Appends each distinct complete bar once, no matter how late its duplicates arrive.

    The output table serves as the deduplication state, since duplicates share the same bar key.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.bars = BatchLog(
            spark, f"{root}/bars", f"feed_id bigint, {BAR_SCHEMA}", by_day=True
        )

    def prepare(self, bars: DataFrame) -> DataFrame:
        """Filter to complete bars and select the columns to deduplicate on."""
        return filter_complete_bars(bars).select("feed_id", *BAR_COLUMNS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Append the distinct bars not seen in any earlier batch."""
        possible_duplicates = self.bars.on_logged_days(batch)
        with cached(batch), scope_of(
            batch, BAR_KEY, copies_of=possible_duplicates
        ) as scope:
            combined = union_with_stored(
                batch, self.bars.earlier(batch_id, scope), "is_new"
            )
            deduplicated = combined.groupBy(batch.columns).agg(
                F.min("is_new").alias("is_new")
            )
            self.bars.append(deduplicated.filter("is_new"), batch_id)

    def result(self) -> DataFrame:
        """Return all deduplicated bars."""
        return self.bars.read()

"""Stream-stream join of bars and corrections that tolerates late data on either side."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.operators.joins import lookup_join
from barmill.operators.scope import scope_of
from barmill.schema import BAR_KEY, DAY_KEY
from barmill.storage import cached
from barmill.streaming.base import BatchLog, StreamJob, union_with_stored

_SCHEMA = (
    "correction_id bigint, change_type string, feed_id bigint, isin string, trade_date string, "
    "trade_time string, issued_at timestamp_ntz, arrived_at timestamp_ntz, old_volume bigint"
)
_BAR_COLUMNS = (*BAR_KEY, "arrived_at", "old_volume")
_CORRECTION_COLUMNS = ("correction_id", "change_type", *BAR_KEY, "issued_at")
# Cluster corrections within each file so that scans for them can skip Parquet pages of bars.
_LOG_ORDER = ("correction_id", "isin", "trade_time")


class CorrectionMatcher(StreamJob):
    """Joins each correction to bars with the same key that arrived ``within`` of its issue time.

    Spark's stream-stream join must either drop rows behind a watermark or keep every bar in state.
    Instead, both sides are written to a log partitioned by trading day, which is part of the join
    key, and each match is appended by the batch that contains the later of its two rows.

    Log lookups use feed, instrument and day, which have far lower cardinality than the bar key.
    The join then matches on the minute too, and drops pairs in which neither side is new.
    """

    def __init__(
        self, spark: SparkSession, root: str, within: timedelta = timedelta(hours=72)
    ) -> None:
        super().__init__(spark, root)
        self.arrivals = BatchLog(
            spark, f"{root}/arrivals", _SCHEMA, by_day=True, sort_by=_LOG_ORDER
        )
        self.matches = BatchLog(spark, f"{root}/matches", _SCHEMA)
        self.within = within

    def prepare(self, bars: DataFrame, corrections: DataFrame) -> DataFrame:
        """Union both streams and drop rows with a null in the join key."""
        bars = bars.withColumnRenamed("traded_volume", "old_volume").select(
            *_BAR_COLUMNS
        )
        events = bars.unionByName(
            corrections.select(*_CORRECTION_COLUMNS), allowMissingColumns=True
        )
        return events.dropna(subset=list(BAR_KEY))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Join new rows on each side to all rows on the other, then append the batch to the log."""
        overlap = self.arrivals.on_logged_days(batch)
        with cached(batch), scope_of(overlap, ("feed_id", *DAY_KEY)) as scope:
            events = union_with_stored(
                batch, self.arrivals.earlier(batch_id, scope), "is_new"
            )
            self._match(events, batch_id)
            self.arrivals.append(batch, batch_id)

    def result(self) -> DataFrame:
        """Return all matches."""
        return self.matches.read()

    def _match(self, events: DataFrame, batch_id: int) -> None:
        is_bar = F.col("correction_id").isNull()
        bars = events.filter(is_bar).select(*_BAR_COLUMNS, "is_new")
        grouped_corrections = events.filter(~is_bar).groupBy(*_CORRECTION_COLUMNS)
        in_time_range = F.abs(F.col("arrived_at") - F.col("issued_at")) <= F.lit(
            self.within
        )
        with cached(
            grouped_corrections.agg(F.min("is_new").alias("first_seen"))
        ) as corrections:
            pairs = lookup_join(bars, corrections, BAR_KEY).filter(in_time_range)
            self.matches.append(
                pairs.filter(F.col("is_new") | F.col("first_seen")), batch_id
            )

"""Streaming jobs for trading bursts and price alerts, where late bars can revise earlier output."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barmill.functions.dates import minute_of_day
from barmill.operators.bars import bar_time, filter_valid_bars
from barmill.operators.candles import tick
from barmill.operators.joins import lookup_join
from barmill.operators.scope import scope_of
from barmill.schema import DAY_KEY
from barmill.sinks.keyed import KeyedTable
from barmill.storage import cached
from barmill.streaming.base import BatchLog, StreamJob


class TradingBursts(StreamJob):
    """Sessionizes each instrument's valid bars into bursts, split at gaps over ``pause_minutes``.

    Spark's session windows emit a session only after the watermark closes it. This job instead
    stores each burst immediately as an interval, which a late bar can extend or merge with the
    next. Stored bursts are split at midnight, so a batch reads only its own instruments and days;
    the few that span midnight are merged on read.
    """

    def __init__(self, spark: SparkSession, root: str, pause_minutes: int = 30) -> None:
        super().__init__(spark, root)
        schema = (
            "isin string, trade_date string, burst_start timestamp_ntz, burst_end timestamp_ntz, "
            "bars bigint, volume bigint"
        )
        keys = (*DAY_KEY, "burst_start")
        self.bursts = KeyedTable(spark, f"{root}/bursts", keys, schema, by_day=True)
        self.pause_minutes = pause_minutes

    def prepare(self, bars: DataFrame) -> DataFrame:
        """Select each valid bar's time, volume and time bucket, sized to the session gap."""
        time_bucket = F.floor(minute_of_day("trade_time") / (self.pause_minutes + 1))
        return filter_valid_bars(bars).select(
            *DAY_KEY,
            time_bucket.alias("stretch"),
            bar_time().alias("time"),
            "traded_volume",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Pre-aggregate each time bucket to one interval and merge it into the stored bursts.

        A bucket is too short to contain a session gap, so its bars always belong to one burst.
        """
        buckets = batch.groupBy(*DAY_KEY, "stretch").agg(
            F.min("time").alias("burst_start"),
            F.max("time").alias("burst_end"),
            F.count("*").alias("bars"),
            F.sum("traded_volume").alias("volume"),
        )
        with cached(buckets.drop("stretch")) as intervals, scope_of(
            intervals, DAY_KEY
        ) as scope:
            self.bursts.upsert(
                self._changes(intervals, self.bursts.read(scope)), batch_id
            )

    def result(self) -> DataFrame:
        """Return all bursts, including those still open."""
        max_gap = F.lit(timedelta(minutes=self.pause_minutes))
        padded_start = F.col("burst_start") - max_gap
        padded_end = F.col("burst_end") + max_gap
        near_midnight = padded_start.cast("date") < padded_end.cast("date")
        bursts = self.bursts.read().drop("trade_date")
        merged = self._merge(bursts.filter(near_midnight), ["isin"])
        return bursts.filter(~near_midnight).unionByName(merged)

    def _changes(self, intervals: DataFrame, stored: DataFrame) -> DataFrame:
        """Return upserts for new or changed bursts, and deletes for the bursts they supersede."""
        stored = stored.withColumn("stored_start", F.col("burst_start"))
        merged = self._merge(
            stored.unionByName(intervals, allowMissingColumns=True),
            DAY_KEY,
            F.collect_list("stored_start").alias("stored_starts"),
            F.max(F.col("stored_start").isNull()).alias("touched"),
        )
        starts = F.array_union(F.array("merged_start"), "stored_starts")
        return (
            merged.filter("touched")
            .withColumnRenamed("burst_start", "merged_start")
            .withColumn("burst_start", F.explode(starts))
            .withColumn("deleted", F.col("burst_start") != F.col("merged_start"))
        )

    def _merge(
        self, intervals: DataFrame, keys: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Merge each key's intervals that overlap or are at most ``pause_minutes`` apart."""
        start = F.col("burst_start")
        end = F.col("burst_end")
        max_gap = F.lit(timedelta(minutes=self.pause_minutes))
        window = Window.partitionBy(*keys).orderBy(start, end)
        prev_max_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn("after_pause", start > prev_max_end + max_gap)
            .withColumn("burst", F.count_if("after_pause").over(window))
            .groupBy(*keys, "burst")
            .agg(
                F.min(start).alias("burst_start"),
                F.max(end).alias("burst_end"),
                F.sum("bars").alias("bars"),
                F.sum("volume").alias("volume"),
                *extra_aggs,
            )
            .drop("burst")
        )


class PriceAlerts(StreamJob):
    """Alerts on the first bar per instrument and day priced outside ``usual_ratios`` of the open.

    A late bar can change the opening price, after which any bar of that day may be the first
    breach. Ticks are therefore retained, but reread only for days whose opening price changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        usual_ratios: tuple[float, float] = (0.97, 1.03),
    ) -> None:
        super().__init__(spark, root)
        tick_schema = (
            "isin string, trade_date string, trade_time string, start_price double"
        )
        tick_type = "struct<time: string, price: double>"
        day_schema = (
            f"isin string, trade_date string, opening {tick_type}, breach {tick_type}"
        )
        self.ticks = BatchLog(spark, f"{root}/ticks", tick_schema, by_day=True)
        self.days = KeyedTable(spark, f"{root}/days", DAY_KEY, day_schema, by_day=True)
        self.usual_ratios = usual_ratios

    def prepare(self, bars: DataFrame) -> DataFrame:
        """Select the time and price of each valid bar."""
        return filter_valid_bars(bars).select(*DAY_KEY, "trade_time", "start_price")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Insert, update or retract alerts for the instruments and days in the batch."""
        with cached(batch), scope_of(batch, DAY_KEY) as batch_scope:
            stored = self.days.read(batch_scope).toDF(*DAY_KEY, "was", "stored_breach")
            openings = (
                batch.groupBy(*DAY_KEY)
                .agg(F.min(tick()).alias("first"))
                .join(stored, list(DAY_KEY), "left")
                .withColumn("opening", F.least("first", "was"))
                .withColumn("moved", F.col("opening.price") != F.col("was.price"))
            )
            with cached(openings), scope_of(
                openings.filter("moved"), DAY_KEY
            ) as recompute_scope:
                ticks = batch.unionByName(self.ticks.earlier(batch_id, recompute_scope))
                self.days.upsert(self._judge(ticks, openings), batch_id)
            self.ticks.append(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the current alerts, excluding retracted ones."""
        is_increase = F.col("breach.price") > F.col("opening.price")
        breached = self.days.read().filter(F.col("breach").isNotNull())
        return breached.select(
            *DAY_KEY,
            F.col("opening.price").alias("opening_price"),
            F.col("breach.time").alias("alert_time"),
            F.col("breach.price").alias("alert_price"),
            F.when(is_increase, "up").otherwise("down").alias("direction"),
        )

    def _judge(self, ticks: DataFrame, openings: DataFrame) -> DataFrame:
        opening_prices = openings.select(
            *DAY_KEY, F.col("opening.price").alias("opening_price")
        )
        breaches = (
            lookup_join(ticks, opening_prices, DAY_KEY)
            .filter(
                ~(F.col("start_price") / F.col("opening_price")).between(
                    *self.usual_ratios
                )
            )
            .groupBy(*DAY_KEY)
            .agg(F.min(tick()).alias("breach"))
        )
        first_breach = F.least(
            "breach", F.when(~F.col("moved"), F.col("stored_breach"))
        )
        return openings.join(breaches, list(DAY_KEY), "left").withColumn(
            "breach", first_breach
        )

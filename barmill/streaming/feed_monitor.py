"""Streaming anomaly detection for feed deliveries, using a rolling baseline per feed."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barmill.functions.dates import as_date, timestamp_at_minute, timestamp_ntz_lit
from barmill.operators.bars import bar_time, is_valid_bar
from barmill.quality.deliveries import get_trading_hours
from barmill.sinks.keyed import KeyedTable
from barmill.storage import cached
from barmill.streaming.base import BatchLog, StreamJob, union_with_stored

_KEY = ["feed_id", "delivery_hour"]
_KEY_SCHEMA = "feed_id bigint, delivery_hour timestamp_ntz"
_COUNTS = ("bars", "faulty_bars", "stale_bars", "volume")
# Set when an hour is evaluated: its hour of day if scheduled, and the feed's last day with bars.
_STATE_COLUMNS = ("slot", "last_active_day")
_OFF_HOURS = -1
_STALE_AFTER = timedelta(hours=2)
# After this many days without a bar, a feed's baseline is frozen until deliveries resume.
_DEAD_AFTER_DAYS = 5
# Standard deviation floor: approximately that of the square root of a Poisson count.
_MIN_SPREAD = 0.5
# With this many bars expected, the probability of an empty hour is about 1 in 3,000.
_MIN_EXPECTED_BARS = 8


class FeedMonitor(StreamJob):
    """Compares each feed's hourly metrics with the same hour over ``history_days`` calendar days.

    Bars for a trading hour are due during the following hour. An hour is evaluated once ``clock``
    (exchange time) has passed it, even if no data arrives; input rows never advance the clock. An
    inactive feed's baseline is frozen, and the feed is reported for as long as it stays silent.
    Late bars for an already evaluated hour only affect future baselines, so each batch must
    contain all available data.

    An ``anomaly`` is ``silent``, ``few_bars``, ``many_bars``, ``faulty_bars`` (failed validation),
    ``stale_bars`` (over two hours old), ``high_volume`` or ``off_hours`` (a spike outside the
    delivery schedule). ``score`` is the z-score against the baseline; except for ``silent``, its
    magnitude must reach ``threshold``.
    """

    max_batch_bytes = None

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        calendar: DataFrame,
        threshold: float = 4.0,
        history_days: int = 28,
        min_deliveries: int = 8,
        clock: Callable[[], datetime] = datetime.now,
    ) -> None:
        super().__init__(spark, root)
        history_ddl = ", ".join(
            f"{name} bigint" for name in (*_COUNTS, *_STATE_COLUMNS)
        )
        anomaly_ddl = "anomaly string, observed bigint, expected double, score double"
        self.history = KeyedTable(
            spark, f"{root}/history", _KEY, f"{_KEY_SCHEMA}, {history_ddl}"
        )
        self.warnings = BatchLog(
            spark, f"{root}/warnings", f"{_KEY_SCHEMA}, {anomaly_ddl}"
        )
        self.calendar = calendar
        self.threshold = threshold
        self.history_days = history_days
        self.min_deliveries = min_deliveries
        self.clock = clock

    def prepare(self, bars: DataFrame) -> DataFrame:
        """Map bars to metrics by arrival hour, adding a heartbeat to trigger batches when idle."""
        is_valid = F.coalesce(is_valid_bar(), F.lit(False))
        is_stale = is_valid & (F.col("arrived_at") - bar_time() > F.lit(_STALE_AFTER))
        arrivals = bars.select(
            "feed_id",
            timestamp_at_minute(as_date("arrived_at"), F.hour("arrived_at") * 60).alias(
                "delivery_hour"
            ),
            (~is_stale).cast("int").alias("bars"),
            (~is_valid).cast("int").alias("faulty_bars"),
            is_stale.cast("int").alias("stale_bars"),
            F.when(is_valid & ~is_stale, F.col("traded_volume"))
            .otherwise(0)
            .alias("volume"),
        )
        heartbeat = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return arrivals.unionByName(heartbeat.select(), allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Check elapsed hours for anomalies, then update the history table."""
        if self.history.has_batch(batch_id):
            return
        now = timestamp_ntz_lit(self.clock().replace(minute=0, second=0, microsecond=0))
        arrivals = batch.dropna(subset=_KEY).withColumns(
            dict.fromkeys(_STATE_COLUMNS, F.lit(None))
        )
        merged = (
            union_with_stored(arrivals, self.history.read(), "is_new")
            .groupBy(_KEY)
            .agg(
                *[F.sum(name).alias(name) for name in _COUNTS],
                *[F.max(name).alias(name) for name in (*_STATE_COLUMNS, "is_new")],
            )
        )
        hour = F.col("delivery_hour")
        with cached(merged), cached(
            self._passed_hours(merged.filter(hour < now), now)
        ) as elapsed:
            self.warnings.append(self._judge(elapsed), batch_id)

            # Always retain each feed's latest hour so that inactive feeds stay monitored.
            by_feed = Window.partitionBy("feed_id")
            is_expired = (
                F.col("own_day") < F.max("own_day").over(by_feed) - self.history_days
            )
            should_delete = (is_expired | ~F.col("teaches")) & (
                hour < F.max(hour).over(by_feed)
            )
            pending = merged.filter(hour >= now).withColumn("deleted", F.lit(False))
            changes = elapsed.withColumn("deleted", should_delete).unionByName(
                pending, True
            )
            self.history.upsert(
                changes.filter("is_new OR is_unjudged OR deleted"), batch_id
            )

    def result(self) -> DataFrame:
        """Return all warnings emitted so far."""
        return self.warnings.read()

    def _passed_hours(self, hourly_metrics: DataFrame, now: Column) -> DataFrame:
        """Zero-fill missing scheduled hours and add a day index that freezes for inactive feeds."""
        hour, slot = F.col("delivery_hour"), F.col("slot")
        evaluated_until = F.max(F.when(slot.isNotNull(), hour)) + F.lit(
            timedelta(hours=1)
        )
        feeds = hourly_metrics.groupBy("feed_id").agg(
            F.coalesce(evaluated_until, F.min(hour)).alias("since")
        )
        due_slots = F.explode(
            F.sequence(F.col("first_hour") + 1, F.col("last_hour") + 1)
        )
        slot_start = timestamp_at_minute("calendar_date", slot * 60)
        schedule = (
            get_trading_hours(self.calendar)
            .select("calendar_date", due_slots.alias("slot"))
            .filter(
                (slot_start >= feeds.agg(F.min("since")).scalar()) & (slot_start < now)
            )
            .agg(F.collect_list(slot_start))
        )
        due_hours = (
            feeds.withColumn("schedule", schedule.scalar())
            .withColumn("delivery_hour", F.explode("schedule"))
            .filter(hour >= F.col("since"))
            .select(*_KEY, F.hour(hour).alias("due_slot"))
        )

        day = F.unix_date(as_date(hour)).cast("bigint")
        active_day = F.greatest("last_active_day", F.when(F.col("bars") > 0, day))
        last_active_day = F.max(active_day).over(
            Window.partitionBy("feed_id").orderBy(hour)
        )
        freeze_day = F.coalesce("last_active_day", day) + _DEAD_AFTER_DAYS
        return (
            hourly_metrics.join(due_hours, _KEY, "full")
            .fillna(0, _COUNTS)
            .withColumns(
                {"is_unjudged": slot.isNull(), "last_active_day": last_active_day}
            )
            .withColumn("slot", F.coalesce(slot, "due_slot", F.lit(_OFF_HOURS)))
            .withColumns(
                {"own_day": F.least(day, freeze_day), "teaches": day < freeze_day}
            )
        )

    def _judge(self, hourly_metrics: DataFrame) -> DataFrame:
        def over_lookback(aggregate: Column, *partition_cols: str) -> Column:
            window = Window.partitionBy("feed_id", *partition_cols).orderBy("own_day")
            return aggregate.over(window.rangeBetween(-self.history_days, -1))

        def rolling_mean(value: Column) -> Column:
            return F.zeroifnull(
                over_lookback(F.avg(F.when(F.col("teaches"), value)), "slot")
            )

        def score_metric(name: str) -> Column:
            scaled = F.log1p(name) if name == "volume" else F.sqrt(name)
            variance = F.greatest(
                rolling_mean(scaled**2) - rolling_mean(scaled) ** 2,
                F.lit(_MIN_SPREAD**2),
            )
            return F.struct(
                F.col(name).alias("observed"),
                rolling_mean(F.col(name)).alias("expected"),
                ((scaled - rolling_mean(scaled)) / F.sqrt(variance)).alias("score"),
            )

        def reaches_threshold(name: str) -> Column:
            return F.col(name)["score"] >= self.threshold

        bars = F.col("bars")
        is_due = F.col("slot") != _OFF_HOURS
        is_silent = (bars.observed == 0) & (bars.expected >= _MIN_EXPECTED_BARS)
        is_spike = reaches_threshold("arrivals") & (
            F.col("arrivals.observed") >= _MIN_EXPECTED_BARS
        )
        rules = (
            ("silent", "bars", is_due & is_silent),
            (
                "few_bars",
                "bars",
                is_due & (bars.observed > 0) & (bars.score <= -self.threshold),
            ),
            ("many_bars", "bars", is_due & reaches_threshold("bars")),
            ("faulty_bars", "faulty_bars", is_due & reaches_threshold("faulty_bars")),
            ("stale_bars", "stale_bars", is_due & reaches_threshold("stale_bars")),
            ("high_volume", "volume", is_due & reaches_threshold("volume")),
            ("off_hours", "arrivals", ~is_due & is_spike),
        )
        anomalies = [
            F.when(condition, F.col(metric).withField("anomaly", F.lit(anomaly)))
            for anomaly, metric, condition in rules
        ]
        days_observed = F.col("own_day") - over_lookback(F.min("own_day"))
        sample_size = F.when(
            is_due, over_lookback(F.count_if("teaches"), "slot")
        ).otherwise(days_observed)
        return (
            hourly_metrics.withColumns(
                {"arrivals": bars + F.col("stale_bars"), "experience": sample_size}
            )
            .withColumns({name: score_metric(name) for name in (*_COUNTS, "arrivals")})
            .filter(F.col("is_unjudged") & (F.col("experience") >= self.min_deliveries))
            .select(*_KEY, F.inline(F.array_compact(F.array(*anomalies))))
        )

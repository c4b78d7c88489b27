"""Streaming jobs that maintain aggregates: the daily report, a quote board and sector activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.analytics.market import UNKNOWN
from barmill.operators.bars import bar_time, filter_valid_bars, turnover
from barmill.operators.history import get_latest_rows
from barmill.operators.joins import stream_lookup_join
from barmill.operators.scope import BatchScope
from barmill.report.daily import filter_from_date
from barmill.revisions.maintained import MaterializedReport
from barmill.schema import BAR_COLUMNS, DAY_KEY, REPORT_COLUMNS
from barmill.sinks.keyed import KeyedTable
from barmill.storage import cached
from barmill.streaming.base import StreamJob


class LiveReport(StreamJob):
    """Incrementally maintains the daily report over all bars; late bars update earlier rows."""

    def __init__(
        self, spark: SparkSession, root: str, first_date: date | None = None
    ) -> None:
        super().__init__(spark, root)
        self.report = MaterializedReport(spark, f"{root}/report")
        self.first_date = first_date

    def prepare(self, bars: DataFrame) -> DataFrame:
        """Select the columns required by the report."""
        return bars.select(*BAR_COLUMNS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's bars into the daily aggregates."""
        self.report.add_bars(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the report from ``first_date`` onward."""
        return filter_from_date(self.report.read(), self.first_date).select(
            *REPORT_COLUMNS
        )


class QuoteBoard(StreamJob):
    """Maintains one row per instrument with its latest price and latest daily volume.

    The output table is the only state: a bar from an earlier day only increments ``bars_seen``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = (
            "isin string, trade_date string, trade_time string, last_price double, "
            "day_volume bigint, bars_seen bigint"
        )
        self.board = KeyedTable(spark, f"{root}/board", ["isin"], schema)

    def prepare(self, bars: DataFrame) -> DataFrame:
        """Map each valid bar to the quote schema."""
        return filter_valid_bars(bars).select(
            *DAY_KEY,
            "trade_time",
            F.col("start_price").alias("last_price"),
            F.col("traded_volume").alias("day_volume"),
            F.lit(1).alias("bars_seen"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch with the stored quotes and upsert each instrument's latest day."""
        with cached(_aggregate_daily_quotes(batch)) as new_quotes:
            stored = self.board.read(BatchScope(new_quotes.select("isin")))
            daily = _aggregate_daily_quotes(
                stored.unionByName(new_quotes).repartition("isin")
            )
            latest = get_latest_rows(
                daily, ["isin"], ["trade_date"], F.sum("bars_seen").alias("total")
            )
            self.board.upsert(latest.withColumn("bars_seen", F.col("total")), batch_id)

    def result(self) -> DataFrame:
        """Return the latest quote for each instrument."""
        return self.board.read()


def _aggregate_daily_quotes(quotes: DataFrame) -> DataFrame:
    daily = quotes.groupBy(*DAY_KEY).agg(
        F.max(F.struct("trade_time", "last_price")).alias("last"),
        F.sum("day_volume").alias("day_volume"),
        F.sum("bars_seen").alias("bars_seen"),
    )
    return daily.select(*DAY_KEY, "last.*", "day_volume", "bars_seen")


class SectorActivity(StreamJob):
    """Aggregates bar count, volume and turnover per sector over sliding event-time windows."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        instruments: DataFrame,
        width: str = "30 minutes",
        slide: str = "10 minutes",
    ) -> None:
        super().__init__(spark, root)
        schema = "sector string, window_start timestamp_ntz, bars bigint, volume bigint, turnover double"
        self.windows = KeyedTable(
            spark, f"{root}/windows", ["sector", "window_start"], schema
        )
        self.sectors = instruments.select("isin", "sector")
        self.width, self.slide = width, slide

    def prepare(self, bars: DataFrame) -> DataFrame:
        """Compute running totals per sector and window; state does not grow with market size."""
        trades = filter_valid_bars(bars).select(
            "isin",
            bar_time().alias("time"),
            "traded_volume",
            turnover().alias("turnover"),
        )
        return (
            stream_lookup_join(trades, self.sectors, ["isin"], "left")
            .fillna({"sector": UNKNOWN})
            .groupBy("sector", F.window("time", self.width, self.slide))
            .agg(
                F.count("*").alias("bars"),
                F.sum("traded_volume").alias("volume"),
                F.sum("turnover").alias("turnover"),
            )
            .withColumn("window_start", F.col("window.start"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the windows whose totals changed."""
        if self.windows.has_batch(batch_id):
            # The output is already written, but Spark must execute the batch to commit its state.
            batch.write.format("noop").mode("append").save()
        else:
            self.windows.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        """Return all windows that contain at least one bar."""
        return self.windows.read()

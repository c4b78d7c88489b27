"""A materialized daily report that merges new and late bars without rereading earlier ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.columns import any_of
from barmill.operators.bars import filter_complete_bars
from barmill.operators.candles import (
    CANDLE_COLUMNS,
    CANDLE_SCHEMA,
    build_candles,
    merge_candles,
)
from barmill.operators.scope import BatchScope
from barmill.operators.series import by_day
from barmill.report.daily import report_measures, with_previous_price
from barmill.schema import DAY_KEY, MEASURES, REPORT_COLUMNS, REPORT_SCHEMA
from barmill.sinks.keyed import KeyedTable
from barmill.storage import cached


class MaterializedReport:
    """The daily report stored with each row's unrounded candle, upserted by instrument and day.

    An index lists each instrument's trade dates in one row, so a batch reads only the rows it has
    bars for and their two neighbours, regardless of date gaps. It writes the rows it has bars for
    and, where an opening price changed, the following row. The caller must assign increasing batch
    IDs; a batch that is already stored is skipped.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            f"{REPORT_SCHEMA}, {CANDLE_SCHEMA}, inserted_in bigint, updated_in bigint"
        )
        self._table = KeyedTable(spark, path, DAY_KEY, schema, by_day=True)
        index_schema = "isin string, dates array<string>"
        self._index = KeyedTable(spark, f"{path}/index", ["isin"], index_schema)

    def read(self) -> DataFrame:
        """Return the report with the batch IDs of each row's insert and last measure update."""
        return self._table.read().select(*REPORT_COLUMNS, "inserted_in", "updated_in")

    def add_bars(self, bars: DataFrame, batch_id: int) -> None:
        """Merge a batch of previously unprocessed bars into the daily rows."""
        if self._index.has_batch(batch_id):
            return
        with (
            cached(build_candles(filter_complete_bars(bars))) as candles,
            cached(self._calendars(candles)) as calendars,
        ):
            stored = self._table.read(
                BatchScope(calendars.select("isin", _affected_dates()))
            )
            self._table.upsert(
                _recompute_affected_rows(stored, candles, batch_id), batch_id
            )
            updates = calendars.filter("has_grown").withColumn(
                "dates", F.col("entries.trade_date")
            )
            self._index.upsert(updates, batch_id)

    def _calendars(self, candles: DataFrame) -> DataFrame:
        """Return all dates, sorted, for each instrument in the batch, flagging the batch's own."""
        index_rows = self._index.read(BatchScope(candles.select("isin")))
        stored = F.coalesce("dates", F.array())

        def tag_dates(dates: Column, in_batch: bool) -> Column:
            flag = F.lit(in_batch).alias("touched")
            return F.transform(
                dates, lambda day: F.struct(day.alias("trade_date"), flag)
            )

        incoming = F.col("fresh")
        entries = F.concat(
            tag_dates(incoming, True),
            tag_dates(F.array_except(stored, incoming), False),
        )
        return (
            candles.groupBy("isin")
            .agg(F.collect_list("trade_date").alias("fresh"))
            .join(index_rows, "isin", "left")
            .withColumn("entries", F.sort_array(entries))
            .select(
                "isin",
                "entries",
                (F.size("entries") > F.size(stored)).alias("has_grown"),
            )
        )


def _affected_dates() -> Column:
    def is_affected(_: Column, index: Column) -> Column:
        return any_of(
            F.get("entries", index + offset)["touched"] for offset in (-1, 0, 1)
        )

    return F.explode(F.filter("entries", is_affected)["trade_date"]).alias("trade_date")


def _recompute_affected_rows(
    stored: DataFrame, candles: DataFrame, batch_id: int
) -> DataFrame:
    old_values = F.struct(
        F.struct(*MEASURES).alias("measures"), "inserted_in", "updated_in"
    )
    existing = stored.select(*DAY_KEY, *CANDLE_COLUMNS, old_values.alias("before"))
    merged = merge_candles(
        existing.unionByName(candles, allowMissingColumns=True).repartition("isin"),
        DAY_KEY,
        F.any_value("before", True).alias("before"),
        F.max(F.col("before").isNull()).alias("touched"),
    )
    batch = F.lit(batch_id).cast("bigint")
    has_changed = ~F.struct(*MEASURES).eqNullSafe(F.col("before.measures"))
    return (
        with_previous_price(merged)
        .select(
            "*",
            *report_measures(),
            F.lag("touched").over(by_day()).alias("follows_touched"),
        )
        .filter(F.col("touched") | (F.col("follows_touched") & has_changed))
        .withColumn("inserted_in", F.coalesce("before.inserted_in", batch))
        .withColumn(
            "updated_in",
            F.when(has_changed, batch).otherwise(F.col("before.updated_in")),
        )
    )

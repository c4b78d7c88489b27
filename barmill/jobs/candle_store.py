"""Persisted candle state that keeps results exact across incremental runs."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.operators.candles import merge_candles
from barmill.sinks.partitioned import PartitionedStore
from barmill.storage import cached


def merge_with_stored(
    new_candles: DataFrame, path: str, first_date: date
) -> tuple[DataFrame, str]:
    """Write unrounded candles partitioned by ``source_date`` and merge them with stored candles.

    A source object may contain late-arriving bars for earlier dates. Returns the merged candles and
    the first revised date: the earliest ``trade_date`` in ``new_candles``, but no earlier than
    ``first_date``. The candles cover that date onward, plus each instrument's latest prior candle,
    regardless of its age.
    """
    store = PartitionedStore(new_candles.sparkSession, path, ("source_date",))
    with cached(new_candles):
        min_trade_date = new_candles.agg(F.min("trade_date")).first()[0]
        if min_trade_date is None:
            return merge_candles(new_candles.limit(0)), str(first_date)
        store.replace_partitions(new_candles)

    revised_from = max(min_trade_date, str(first_date))
    trade_date = F.col("trade_date")
    stored_candles = store.read(new_candles.schema)
    recency_rank = F.rank().over(Window.partitionBy("isin").orderBy(trade_date.desc()))
    prior_candles = (
        stored_candles.filter(trade_date < revised_from)
        .withColumn("age", recency_rank)
        .filter(F.col("age") == 1)
    )
    partial_candles = stored_candles.filter(trade_date >= revised_from).unionByName(
        prior_candles.drop("age")
    )
    return merge_candles(partial_candles), revised_from

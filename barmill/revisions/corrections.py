"""Deduplicate re-sent bars, apply amendments and cancellations, and restate the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.operators.bars import filter_complete_bars, is_complete
from barmill.operators.candles import build_candles, merge_candles
from barmill.operators.history import get_latest_rows
from barmill.operators.joins import lookup_join
from barmill.report.daily import report_measures, with_previous_price
from barmill.schema import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_SCHEMA,
    CHANGE,
    CLOSING,
    DAY_KEY,
    PRICE_COLUMNS,
    VOLUME,
)
from barmill.sinks.keyed import KeyedTable
from barmill.storage import materialize

_STORED_COLUMNS = ("feed_id", *BAR_COLUMNS, "correction_id")


def get_latest_versions(bars: DataFrame) -> DataFrame:
    """Deduplicate complete bars by bar key, keeping the latest arrival and counting ``versions``.

    Ties on arrival time are broken by highest volume, then highest prices.
    """
    complete_bars = filter_complete_bars(bars).select(
        "feed_id", *BAR_COLUMNS, "arrived_at"
    )
    order_cols = ("arrived_at", "traded_volume", *PRICE_COLUMNS, "mnemonic")
    return get_latest_rows(
        complete_bars, BAR_KEY, order_cols, F.count("*").alias("versions")
    )


def get_effective_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction per bar key, flagging cancellations as ``cancelled``.

    A cancellation requires a complete key, and an amendment requires a complete bar.
    """
    is_cancel = F.col("change_type") == "cancel"
    is_amend = (F.col("change_type") == "amend") & is_complete(corrections)
    valid = corrections.filter(
        is_complete(corrections, BAR_KEY) & (is_cancel | is_amend)
    )
    latest = get_latest_rows(valid, BAR_KEY, ("issued_at", "correction_id"))
    return latest.select(*_STORED_COLUMNS, "issued_at", is_cancel.alias("cancelled"))


def corrected(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections by dropping all bars with a corrected key and adding the amended bars."""
    effective = materialize(get_effective_corrections(corrections))
    unchanged = lookup_join(bars, effective.select(*BAR_KEY), BAR_KEY, "left_anti")
    amended = effective.filter(~F.col("cancelled")).select(*_STORED_COLUMNS)
    return amended.unionByName(
        unchanged.select("feed_id", *BAR_COLUMNS), allowMissingColumns=True
    )


class BarStore:
    """A table of bars that upserts corrections without rewriting unaffected rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        audit_ddl = "correction_id bigint, issued_at timestamp_ntz, cancelled boolean"
        self._table = KeyedTable(
            spark, path, BAR_KEY, f"feed_id bigint, {BAR_SCHEMA}, {audit_ddl}"
        )

    def create(self, bars: DataFrame) -> None:
        """Initialize the store with the complete bars, including duplicates."""
        audit_defaults = {
            "correction_id": F.lit(None).cast("bigint"),
            "issued_at": F.lit(None).cast("timestamp_ntz"),
            "cancelled": F.lit(False),
        }
        self._table.create(filter_complete_bars(bars).withColumns(audit_defaults))

    def correct(self, corrections: DataFrame) -> None:
        """Replace all bars for each corrected key with the amended bar or a tombstone.

        The most recently issued correction takes precedence regardless of call order, so
        cancellations are retained as tombstones. This operation is idempotent.
        """
        version = F.struct("issued_at", "correction_id")
        applied = self._table.read().filter(F.col("correction_id").isNotNull())
        updates = (
            get_effective_corrections(corrections)
            .join(
                applied.select(*BAR_KEY, version.alias("applied")),
                list(BAR_KEY),
                "left",
            )
            .filter(F.col("applied").isNull() | (version > F.col("applied")))
        )
        self._table.upsert(updates, self._table.next_batch_id())

    def read(self) -> DataFrame:
        """Return all non-cancelled bars. ``correction_id`` identifies a bar's amendment, if any."""
        return self._table.read().filter(~F.col("cancelled")).select(*_STORED_COLUMNS)


def compute_restatement(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the report rows that corrections add, remove or change, including indirect changes.

    Both report versions are built in a single scan: bars are aggregated separately by whether they
    belong to the old version, the new one or both.
    """
    effective = materialize(get_effective_corrections(corrections))
    superseded = effective.select(*BAR_KEY, F.lit("old").alias("only_in"))
    amended = effective.filter("NOT cancelled").select(
        *BAR_COLUMNS, F.lit("new").alias("only_in")
    )
    stored = filter_complete_bars(bars).select("feed_id", *BAR_COLUMNS)
    tagged = (
        lookup_join(stored, superseded, BAR_KEY, "left")
        .drop("feed_id")
        .unionByName(amended)
    )

    editions = F.when(F.col("only_in").isNull(), F.lit(["old", "new"])).otherwise(
        F.array("only_in")
    )
    candles = build_candles(tagged, [*DAY_KEY, "only_in"]).repartition("isin")
    daily = merge_candles(
        candles.withColumn("edition", F.explode(editions)), ["edition", *DAY_KEY]
    )
    reports = with_previous_price(daily, ["edition", "isin"]).select(
        "edition", *DAY_KEY, F.struct(*report_measures()).alias("measures")
    )
    pivoted = reports.groupBy(*DAY_KEY).agg(
        *[
            F.max(F.when(F.col("edition") == edition, F.col("measures"))).alias(edition)
            for edition in ("old", "new")
        ]
    )

    old, new = F.col("old"), F.col("new")
    status = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff_cols = [
        F.col(edition)[measure].alias(f"{edition}_{label}")
        for label, measure in (
            ("close", CLOSING),
            ("volume", VOLUME),
            ("change", CHANGE),
        )
        for edition in ("old", "new")
    ]
    return pivoted.filter(~old.eqNullSafe(new)).select(
        *DAY_KEY, status.alias("status"), *diff_cols
    )

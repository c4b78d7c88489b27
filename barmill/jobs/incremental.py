"""Incremental report job for a bucket of source CSV objects."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.errors import SettingsError
from barmill.functions.dates import timestamp_ntz_lit
from barmill.jobs.candle_store import merge_with_stored
from barmill.operators.candles import build_candles
from barmill.plans.extraction import RunPlan, plan_run, filter_current_dates
from barmill.plans.ledger import Ledger
from barmill.report.daily import (
    apply_column_roles,
    build_report,
    build_report_from_candles,
)
from barmill.report.settings import BarRoles, ChangeRule, ReportNames
from barmill.schema import DAY_KEY
from barmill.session import use_library_defaults
from barmill.sources.buckets import Bucket, day_prefixes, read_distinct_chunks
from barmill.sources.csv_batch import CsvDialect
from barmill.sources.csv_objects import (
    CSV_BAR_COLUMNS,
    parse_objects,
    check_required_columns,
)
from barmill.storage import cached

logger = logging.getLogger(__name__)

# Maps the report's column roles to header names in the source files.
CSV_ROLES = BarRoles(
    instrument="ISIN",
    date="Date",
    time="Time",
    price="StartPrice",
    low="MinPrice",
    high="MaxPrice",
    volume="TradedVolume",
    required=(),
)


class Target(Protocol):
    """A sink that a job publishes its report to."""

    def publish(self, report: DataFrame, run_at: datetime) -> str | None:
        """Write ``report`` and return its location; skip the write and return ``None`` if empty."""


@dataclass(frozen=True)
class RunResult:
    """The result of a job run. ``plan`` is ``None`` if the job was up to date."""

    run_at: datetime
    plan: RunPlan | None = None
    published_to: str | None = None


@dataclass(frozen=True)
class ReportJob:
    """An incremental report job and its settings.

    ``columns`` maps the header names to read to their types. Records missing any of them are
    dropped, and with ``require_columns`` a column missing from every object is an error.
    ``distinct_objects`` deduplicates byte-identical objects within a run. ``stamp_column`` adds the
    run timestamp to every published row. With ``record_dates`` disabled, the ledger is read-only
    and every run reprocesses the same dates.

    ``candle_store`` is a directory where the job persists unrounded daily candles for all data read
    so far. A run then publishes every date for which its objects contain bars, and price changes
    match a full recompute regardless of the lookback window. With ``redo_late_days``, which
    requires ``candle_store``, a recorded date is reprocessed when a late object arrives for it.

    The ledger is written last, so an interrupted run can simply be retried. A
    :class:`~barmill.sinks.partitioned.PartitionedStore` then has exactly-once semantics;
    append-only targets have at-least-once semantics.
    """

    source: Bucket
    ledger: Ledger
    target: Target
    first_date: date
    columns: Mapping[str, str] = field(default_factory=CSV_BAR_COLUMNS.copy)
    dialect: CsvDialect = CsvDialect()
    roles: BarRoles = CSV_ROLES
    names: ReportNames = ReportNames()
    change: ChangeRule = ChangeRule()
    lookback_days: int = 1
    stamp_column: str | None = None
    record_dates: bool = True
    require_columns: bool = True
    distinct_objects: bool = False
    candle_store: str | None = None
    redo_late_days: bool = False

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise SettingsError("lookback_days must not be negative")
        if self.redo_late_days and not self.candle_store:
            raise SettingsError(
                "redo_late_days needs a candle_store, or it would erase changes"
            )

    def run(self, now: datetime | None = None) -> RunResult:
        """Publish pending dates through the date of ``now``, then record them in the ledger.

        The last date is recorded even if trading has not ended, so schedule the job after market
        close.
        """
        result = self.publish(now or datetime.now().replace(microsecond=0))
        if result.plan and self.record_dates:
            self.ledger.record(result.plan.days_to_record, result.run_at)
            logger.info("recorded %d days", len(result.plan.days_to_record))
        return result

    def publish(self, now: datetime) -> RunResult:
        """Plan the run and publish its report without updating the ledger."""
        plan = self.plan(now.date())
        if plan is None:
            logger.info("every day through %s is recorded", now.date())
            return RunResult(now)
        logger.info("reporting %s through %s", plan.report_from, plan.today)
        with use_library_defaults(self.ledger.spark):
            return self._publish(plan, now)

    def _publish(self, plan: RunPlan, now: datetime) -> RunResult:
        report = self.report(plan)
        if self.stamp_column:
            report = report.withColumn(self.stamp_column, timestamp_ntz_lit(now))
        with cached(report):
            published_to = self.target.publish(report, now)
        if published_to:
            logger.info("published to %s", published_to)
        else:
            # A misspelled or renamed column yields an empty report; do not record those dates.
            if self.require_columns:
                check_required_columns(self._objects(plan), self.columns, self.dialect)
            logger.info("the report is empty, so nothing was published")
        return RunResult(now, plan, published_to)

    def plan(self, today: date) -> RunPlan | None:
        """Validate the ledger schema and determine the pending dates."""
        entries = self.ledger.entries(to_append=self.record_dates)
        if self.redo_late_days:
            objects = self.source.objects(day_prefixes(self.first_date, today))
            entries = filter_current_dates(entries, objects)
        return plan_run(entries, self.first_date, today, self.lookback_days)

    def extract(self, plan: RunPlan) -> DataFrame:
        """Extract records, reading only the objects for the planned dates."""
        return parse_objects(self._objects(plan), self.columns, self.dialect, keep=())

    def report(self, plan: RunPlan) -> DataFrame:
        """Build the report for the planned dates."""
        roles = replace(self.roles, required=(*self.roles.required, *self.columns))
        if not self.candle_store:
            bars = self.extract(plan)
            return build_report(bars, plan.report_from, roles, self.names, self.change)
        records = parse_objects(self._objects(plan), self.columns, self.dialect)
        bars = apply_column_roles(
            records, roles, F.substring("object_key", 1, 10).alias("source_date")
        )
        new_candles = build_candles(
            bars, ["source_date", *DAY_KEY], close_price="close_price"
        )
        daily_candles, revised_from = merge_with_stored(
            new_candles, self.candle_store, self.first_date
        )
        return build_report_from_candles(
            daily_candles, revised_from, self.names, self.change
        )

    def _objects(self, plan: RunPlan) -> DataFrame:
        prefixes = day_prefixes(plan.read_from, plan.today)
        if self.distinct_objects:
            return read_distinct_chunks(self.source, prefixes, self.dialect)
        return self.source.csv_pieces(prefixes, self.dialect)

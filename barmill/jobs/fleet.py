"""Run all configured feed report jobs in a single pass.

Bars are aggregated once per feed, regardless of how many jobs share it, and the jobs are joined
to the daily candles. No step loops over jobs.
"""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.dates import try_parse_date
from barmill.jobs.incremental import Target
from barmill.operators.bars import filter_complete_bars
from barmill.operators.candles import build_candles
from barmill.operators.joins import lookup_join
from barmill.plans.extraction import compute_job_progress, plan_extraction_days
from barmill.plans.ledger import Ledger, build_ledger_entries
from barmill.report.daily import report_measures, with_previous_price
from barmill.schema import DAY_KEY, REPORT_SCHEMA, VOLUME
from barmill.sinks.files import FILE_FORMATS
from barmill.sinks.named import write_by_output_key
from barmill.sinks.partitioned import PartitionedStore
from barmill.storage import cached, materialize

JOB_REPORT_SCHEMA = f"job_name string, {REPORT_SCHEMA}"


def build_job_reports(bars: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build each job's feed report from ``report_from`` onward, keeping the other ``jobs`` columns.

    The previous opening price is only taken from dates on or after the job's ``read_from``. Both
    bounds are strings.
    """
    daily_candles = build_candles(filter_complete_bars(bars), ["feed_id", *DAY_KEY])
    previous_in_range = F.col("previous_date") >= F.col("read_from")
    return (
        lookup_join(
            with_previous_price(daily_candles, ["feed_id", "isin"]), jobs, ["feed_id"]
        )
        .filter(F.col("trade_date") >= F.col("report_from"))
        .withColumn(
            "previous_price", F.when(previous_in_range, F.col("previous_price"))
        )
        .select(*jobs.columns, *DAY_KEY, *report_measures())
        .drop("feed_id", "read_from", "report_from")
    )


def run_all_jobs(
    jobs: DataFrame,
    bars: DataFrame,
    ledger: Ledger,
    target: Target,
    now: datetime,
    lookback_days: int = 1,
) -> None:
    """Resume each job from the shared ledger, publish all rows, then record the processed dates.

    Jobs without a feed or a valid first date are skipped. Only dates still needed by at least one
    job are read.
    """
    due_jobs = _get_due_jobs(jobs, ledger, now.date())
    with cached(
        _build_due_reports(due_jobs, bars, now.date(), lookback_days)
    ) as reports:
        target.publish(reports, now)
    ledger.append(
        build_ledger_entries(
            plan_extraction_days(due_jobs, now.date(), lookback_days=0), now
        )
    )


def publish_named_reports(
    jobs: DataFrame,
    bars: DataFrame,
    ledger: Ledger,
    root: str,
    now: datetime,
    timestamp_format: str = "%Y%m%d_%H%M%S",
    lookback_days: int = 1,
) -> DataFrame:
    """Like :func:`run_all_jobs`, but write to ``{root}/{dest_key}{timestamp}.{dest_format}``.

    Returns one row per job. ``status`` is the first that applies: ``skipped`` (nothing is due),
    ``empty``, ``wrong_format``, ``bad_key`` (the output key has an empty, ``.`` or ``..`` path
    segment, or duplicates another job's) and ``written``. Dates are recorded in the ledger for
    written and empty reports, after all outputs have been written. ``rows_written``,
    ``total_volume`` and ``days_recorded`` are read back from storage.
    """
    due_jobs = _get_due_jobs(jobs, ledger, now.date())
    reports = materialize(_build_due_reports(due_jobs, bars, now.date(), lookback_days))
    output_key = F.concat(
        "dest_key", F.lit(f"{now.strftime(timestamp_format)}."), "dest_format"
    )
    job_outputs = jobs.select("job_name", "dest_format", output_key.alias("name"))
    duplicate_keys = job_outputs.groupBy("name").count().filter(F.col("count") > 1)
    has_invalid_segment = F.arrays_overlap(F.split("name", "/"), F.lit(["", ".", ".."]))
    status = (
        F.when(F.col("report_from").isNull(), "skipped")
        .when(F.col("has_rows").isNull(), "empty")
        .when(
            ~F.col("dest_format").isin(*FILE_FORMATS).eqNullSafe(True), "wrong_format"
        )
        .when(has_invalid_segment | F.col("count").isNotNull(), "bad_key")
        .otherwise("written")
    )
    jobs_with_rows = reports.select(
        "job_name", F.lit(True).alias("has_rows")
    ).distinct()
    job_statuses = materialize(
        lookup_join(job_outputs, duplicate_keys, ["name"], "left")
        .join(due_jobs, "job_name", "left")
        .join(jobs_with_rows, "job_name", "left")
        .withColumns(
            {"status": status, "output_key": F.when(status == "written", F.col("name"))}
        )
    )

    valid_outputs = job_statuses.select(
        "job_name", "dest_format", "output_key"
    ).dropna()
    output_rows = lookup_join(reports, valid_outputs, ["job_name"])
    write_stats = []
    for file_format in FILE_FORMATS:
        rows_for_format = output_rows.filter(F.col("dest_format") == file_format).drop(
            "job_name", "dest_format"
        )
        write_stats.append(
            write_by_output_key(rows_for_format, root, file_format, VOLUME)
        )

    entries_before = ledger.entries()
    completed_jobs = job_statuses.filter(F.col("status").isin("written", "empty"))
    ledger.append(
        build_ledger_entries(
            plan_extraction_days(completed_jobs, now.date(), lookback_days=0), now
        )
    )
    recorded_counts = (
        ledger.entries().exceptAll(entries_before).groupBy("job_name").count()
    )
    return (
        job_statuses.select("job_name", "status", "output_key")
        .transform(
            lookup_join, reduce(DataFrame.union, write_stats), ["output_key"], "left"
        )
        .join(recorded_counts, "job_name", "left")
        .select("job_name", "status", "output_key", "rows", "total", "count")
        .toDF(
            "job_name",
            "status",
            "output_key",
            "rows_written",
            "total_volume",
            "days_recorded",
        )
        .fillna(0)
    )


def export_job_reports(jobs: DataFrame, bars: DataFrame, root: str) -> DataFrame:
    """Export each job's full report to ``{root}/{format}/job_name={job}`` and return its status.

    Each run needs a new ``root``. ``status`` is ``empty``, ``wrong_format`` or ``written``; only
    ``written`` creates a directory. ``rows_written`` and ``total_volume`` are read from the files.
    """
    valid_jobs = jobs.filter(try_parse_date("first_extract_date").isNotNull()).select(
        "job_name",
        "dest_format",
        "feed_id",
        F.lit("").alias("read_from"),
        F.col("first_extract_date").alias("report_from"),
    )
    reports = materialize(build_job_reports(bars, valid_jobs))
    written_rows = reduce(
        DataFrame.unionByName,
        (_export(reports, root, file_format) for file_format in FILE_FORMATS),
    )
    key_columns = ["job_name", "dest_format"]
    totals = written_rows.groupBy(key_columns).agg(
        F.count("*").alias("rows_written"), F.sum(VOLUME).alias("total_volume")
    )
    status = F.when(F.col("dest_format").isin(*FILE_FORMATS), "written").otherwise(
        "wrong_format"
    )
    job_statuses = (
        reports.select(key_columns)
        .distinct()
        .withColumn("status", status)
        .join(totals, key_columns, "left")
    )
    return (
        jobs.select("job_name")
        .join(job_statuses.drop("dest_format"), "job_name", "left")
        .fillna({"status": "empty", "rows_written": 0, "total_volume": 0})
    )


def _get_due_jobs(jobs: DataFrame, ledger: Ledger, today: date) -> DataFrame:
    """Return the jobs that have a feed and at least one pending date."""
    progress = compute_job_progress(jobs, ledger.entries(to_append=True), today)
    return materialize(progress.select("job_name", "feed_id", "report_from").dropna())


def _build_due_reports(
    due_jobs: DataFrame, bars: DataFrame, today: date, lookback_days: int
) -> DataFrame:
    job_ranges = due_jobs.select(
        "job_name",
        "feed_id",
        F.date_sub("report_from", lookback_days).cast("string").alias("read_from"),
        F.col("report_from").cast("string"),
    )
    min_read_date = job_ranges.agg(F.min("read_from")).first()[0]
    bars_in_range = bars.filter(
        F.col("trade_date").between(min_read_date, str(today))
        & try_parse_date("trade_date").isNotNull()
    )
    return build_job_reports(bars_in_range, job_ranges)


def _export(reports: DataFrame, root: str, file_format: str) -> DataFrame:
    """Write the reports configured for ``file_format`` and read the output back."""
    path = f"{root}/{file_format}"
    store = PartitionedStore(reports.sparkSession, path, ("job_name",), file_format)
    store.create(
        reports.filter(F.col("dest_format") == file_format).drop("dest_format")
    )
    # Partition directory names do not distinguish an empty job name from null.
    written_rows = store.read(JOB_REPORT_SCHEMA).fillna({"job_name": ""})
    return written_rows.withColumn("dest_format", F.lit(file_format))

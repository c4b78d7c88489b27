"""Run the report job on a directory of source files and collect per-file statistics."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.jobs.incremental import ReportJob
from barmill.operators.bars import is_complete
from barmill.plans.ledger import Ledger
from barmill.sinks.partitioned import PartitionedStore
from barmill.sources.buckets import FolderBucket, day_prefixes
from barmill.sources.csv_objects import parse_bars
from barmill.storage import materialize


def run_folder_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    first_date: date,
    now: datetime,
) -> DataFrame:
    """Process ``source_dir`` into ``{output_dir}/report``, with a ledger in ``{output_dir}/ledger``.

    Returns one row per planned file, including hidden and empty files: ``file_path``,
    ``size_bytes``, its ``records`` count, and the ``reported_bars`` and ``reported_volume`` it
    contributed to the report. An unreadable file fails the run before any date is recorded.
    """
    bucket = FolderBucket(spark, source_dir)
    store = PartitionedStore(spark, f"{output_dir}/report")
    ledger = Ledger(spark, f"{output_dir}/ledger")
    job = ReportJob(bucket, ledger, store, first_date, require_columns=False)
    plan = job.run(now).plan
    prefixes = day_prefixes(plan.read_from, plan.today) if plan else []

    records = parse_bars(bucket.csv_pieces(prefixes, job.dialect))
    in_period = F.col("trade_date") >= str(plan.report_from if plan else first_date)
    is_reported = is_complete(records) & in_period
    counts = records.groupBy("object_key").agg(
        F.count("*").alias("records"),
        F.count_if(is_reported).alias("reported_bars"),
        F.sum(F.when(is_reported, F.col("traded_volume"))).alias("reported_volume"),
    )
    files = bucket.objects(prefixes).select("object_key", "size_bytes")
    file_stats = files.join(materialize(counts), "object_key", "left").fillna(0)
    return file_stats.withColumnRenamed("object_key", "file_path")

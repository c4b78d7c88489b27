"""Replays stored tables through a streaming job in arrival order."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.dates import timestamp_ntz_lit
from barmill.session import session_settings, get_shuffle_partitions
from barmill.sinks.files import write_files
from barmill.storage import exists, get_folder_size, move, create_work_folder
from barmill.streaming.base import StreamJob

_FILE_BYTES_PER_TASK = 16 * 2**20


class ReplayClock:
    """A simulated clock that returns the latest delivery's cutoff time, capped at ``end``."""

    def __init__(self, end: datetime) -> None:
        self.end = self.delivered_until = end

    def __call__(self) -> datetime:
        return min(self.delivered_until, self.end)


def replay(
    job: StreamJob,
    *sources: tuple[DataFrame, str],
    deliveries: int = 3,
    clock: ReplayClock | None = None,
) -> DataFrame:
    """Run a new ``job`` over historical data and return its result.

    Each source is a DataFrame and the name of its arrival time column. The data is split into
    ``deliveries`` periods with roughly equal row counts in the first source. For each period, its
    files are moved to a landing directory and the job resumes from its checkpoint, processes them
    in batches of bounded size and stops.
    """
    spark = job.spark
    cutoffs = _cuts(*sources[0], deliveries)
    staging_dir = create_work_folder(spark, "deliveries")
    landing_dirs = [create_work_folder(spark, "landing") for _ in sources]
    streams = []
    for source_index, (df, arrival_col) in enumerate(sources):
        cutoff_flags = [
            F.when(F.col(arrival_col) >= timestamp_ntz_lit(ts), 1).otherwise(0)
            for ts in cutoffs
        ]
        staged = df.withColumn("_period", sum(cutoff_flags, F.lit(0)))
        write_files(
            staged, f"{staging_dir}/{source_index}", "parquet", split_by="_period"
        )
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        if job.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", job.max_batch_bytes)
        streams.append(reader.parquet(landing_dirs[source_index]))

    # AQE does not coalesce state store partitions, so set the partition count explicitly.
    estimated_tasks = math.ceil(
        get_folder_size(spark, staging_dir) / deliveries / _FILE_BYTES_PER_TASK
    )
    num_partitions = min(
        get_shuffle_partitions(spark),
        max(estimated_tasks, spark.sparkContext.defaultParallelism),
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        for period, period_end in enumerate([*cutoffs, datetime.max]):
            if clock:
                clock.delivered_until = period_end
            for source_index, landing_dir in enumerate(landing_dirs):
                partition_dir = f"{staging_dir}/{source_index}/_period={period}"
                if exists(spark, partition_dir):
                    move(spark, partition_dir, f"{landing_dir}/{period}")
            job.start(*streams).awaitTermination()
    return job.result()


def _cuts(df: DataFrame, arrival_col: str, deliveries: int) -> list[datetime]:
    if deliveries < 2:
        return []
    fractions = [i / deliveries for i in range(1, deliveries)]
    quantiles = F.percentile_approx(arrival_col, fractions, 100).cast("array<string>")
    timestamps = df.agg(quantiles).first()[0] or ()
    return [datetime.fromisoformat(ts) for ts in dict.fromkeys(timestamps)]

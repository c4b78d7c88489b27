"""CSV exports that are globally sorted when their files are read in name order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barmill.operators.totals import with_running_total
from barmill.sinks.files import read_files, write_files


def write_sorted(
    df: DataFrame, path: str, sort_by: Sequence[str], num_files: int | None = None
) -> None:
    """Write ``df`` in ascending ``sort_by`` order, with one key range per file.

    Overwrites any previous export. Spark sizes the range partitions unless ``num_files`` is given.
    """
    partitioned_df = (
        df.repartitionByRange(num_files, *sort_by)
        if num_files
        else df.repartitionByRange(*sort_by)
    )
    write_files(
        partitioned_df.sortWithinPartitions(*sort_by),
        path,
        "csv",
        roll_over=not num_files,
    )


def read_with_positions(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an export and add ``row_position``, the 1-based row number across all files.

    Rows are numbered within each file, then offset by the row counts of the preceding files.
    """
    df = read_files(spark, path, "csv", schema).select(
        F.struct("*").alias("row"),
        F.col("_metadata.file_name").alias("file"),
        # Each file is read by a single task, so these IDs increase in line order.
        F.monotonically_increasing_id().alias("line"),
    )
    numbered_df = with_running_total(df, [], F.col("file"), [F.col("line")], F.lit(1))
    return numbered_df.select("row.*", (F.col("before") + 1).alias("row_position"))

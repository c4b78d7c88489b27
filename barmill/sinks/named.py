"""Write many named outputs in parallel, without a driver-side loop."""

import shutil
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, parquet
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.columns import source_path
from barmill.session import get_shuffle_partitions
from barmill.sinks.partitioned import PartitionedStore
from barmill.sources.file_access import Folder
from barmill.storage import materialize, create_work_folder


def write_by_output_key(
    df: DataFrame, root: str, file_format: str, sum_column: str
) -> DataFrame:
    """Write the rows for each ``output_key`` to the directory ``{root}/{output_key}``.

    Spark can only name partition directories ``column=value``, so the data is staged first, then
    tasks copy each file to its destination and read it back. Returns ``output_key``, the row count
    ``rows`` and the ``total`` of the integer column ``sum_column``. Other paths under ``root`` are
    not modified.
    """
    spark = df.sparkSession
    staging_dir = f"{create_work_folder(spark, 'outputs')}/staged"
    source = Folder.at(spark, staging_dir)
    target = Folder.at(spark, root)
    hashed_df = df.withColumn("output", F.sha2("output_key", 256))
    store = PartitionedStore(spark, staging_dir, ("output",), file_format)
    store.create(hashed_df.drop("output_key"))

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            key = f"{file['output_key']}/part-{file['number']:05d}.{file_format}"
            with source.open(file["staged"]) as source_file, target.create(
                key
            ) as target_file:
                shutil.copyfileobj(source_file, target_file)
            values = _read_column(target, key, file_format, sum_column)
            totals = {
                "rows": [len(values)],
                "total": [pc.sum(values, min_count=0).as_py()],
            }
            yield pa.record_batch({"output_key": [file["output_key"]], **totals})

    files_df = (
        store.read(hashed_df.drop("output_key").schema)
        .select("output", F.substring_index(source_path(), "/", -2).alias("staged"))
        .distinct()
        .join(hashed_df.select("output", "output_key").distinct(), "output")
        .repartition(get_shuffle_partitions(spark), "output")
        .withColumn(
            "number",
            F.row_number().over(Window.partitionBy("output").orderBy("staged")),
        )
    )
    totals_df = materialize(
        files_df.mapInArrow(copy_files, "output_key string, rows bigint, total bigint")
    )
    return totals_df.groupBy("output_key").sum("rows", "total").toDF(*totals_df.columns)


def _read_column(
    folder: Folder, key: str, file_format: str, column: str
) -> pa.ChunkedArray:
    with folder.open(key) as file:
        if file_format == "parquet":
            return parquet.ParquetFile(file).read([column], use_threads=False)[column]
        return csv.read_csv(
            file,
            csv.ReadOptions(use_threads=False),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                include_columns=[column], column_types={column: pa.int64()}
            ),
        )[column]

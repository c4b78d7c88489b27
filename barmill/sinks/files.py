"""CSV and Parquet readers and writers with matching options, so that exports round-trip."""

import re

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from barmill.errors import FileFormatError, StorageError
from barmill.functions.columns import named
from barmill.functions.numbers import nan_to_null
from barmill.session import session_settings
from barmill.storage import escape_glob, glob_relative, is_file

FILE_FORMATS = ("csv", "parquet")

# Matches data files, plus the marker files and staging directories of Spark's output committers.
_EXPORT_FILE_PATTERN = (
    r"part-.*\.(csv|parquet)|_SUCCESS|_temporary|__magic.*|\.spark-staging-.*"
)

# RFC 4180 quoting that preserves leading and trailing whitespace and embedded newlines.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A multiline CSV file is not splittable, so a single task has to read all of it.
_CSV_ROWS_PER_FILE = 250_000


def check_format(file_format: str | None) -> None:
    """Raise :class:`FileFormatError` unless the format is exactly ``csv`` or ``parquet``."""
    if file_format not in FILE_FORMATS:
        raise FileFormatError(
            f"the file format is one of {FILE_FORMATS}, not {file_format!r}"
        )


def create_file_writer(
    df: DataFrame, file_format: str, roll_over: bool = True
) -> DataFrameWriter:
    """Create a writer for ``df``. In CSV, nulls, NaNs and empty strings all become empty fields.

    With ``roll_over``, each task starts a new CSV file after 250,000 rows, unless the session sets
    ``spark.sql.files.maxRecordsPerFile``.
    """
    check_format(file_format)
    if file_format == "parquet":
        return df.write.format("parquet")
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    normalized_df = df.withColumns(
        {name: nan_to_null(named(name)) for name in float_columns}
    )
    writer = normalized_df.write.format("csv").options(**_CSV_OPTIONS, emptyValue="")
    if (
        roll_over
        and df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile", None) is None
    ):
        writer = writer.option("maxRecordsPerFile", _CSV_ROWS_PER_FILE)
    return writer


def create_file_reader(
    spark: SparkSession, file_format: str, schema: StructType | str
) -> DataFrameReader:
    """Create a reader for files written with :func:`create_file_writer`."""
    check_format(file_format)
    reader = spark.read.format(file_format).schema(schema)
    if file_format == "csv":
        reader = reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    split_by: str | None = None,
    roll_over: bool = True,
) -> None:
    """Write ``df`` to the directory ``path``, overwriting any previous export.

    ``split_by`` names a low-cardinality column that partitions the output into ``column=value``
    subdirectories without a shuffle or sort. Raises :class:`StorageError` if ``path`` contains
    anything other than such an export. See :func:`create_file_writer` for ``roll_over``.
    """
    spark = df.sparkSession
    export_pattern = _EXPORT_FILE_PATTERN + (
        f"|{re.escape(split_by)}=.*" if split_by else ""
    )
    names = glob_relative(spark, path, "*")
    if is_file(spark, path) or not all(
        re.fullmatch(export_pattern, name) for name in names
    ):
        raise StorageError(f"{path} is not an earlier export and will not be replaced")
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "16"}):
        writer = create_file_writer(df, file_format, roll_over)
        writer.save(
            path,
            mode="overwrite",
            partitionBy=split_by,
            partitionOverwriteMode="static",
        )


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read an exported directory with the given schema."""
    return create_file_reader(spark, file_format, schema).load(escape_glob(path))


def export(df: DataFrame, path: str, file_format: str | None) -> bool:
    """Write ``df`` unless it is empty, and return whether anything was written.

    An empty DataFrame creates no output and skips format validation. Otherwise, an unsupported
    format raises :class:`FileFormatError`.
    """
    if df.isEmpty():
        return False
    write_files(df, path, file_format)
    return True

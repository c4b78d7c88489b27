"""Hadoop FileSystem utilities and shared temporary storage for intermediate tables."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barmill.errors import SettingsError, StorageError
from barmill.session import get_missing_defaults, session_settings

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Raises if the file system is unreachable."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, matching how Spark reports file paths."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", text)


def glob_relative(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``, relative to ``root``."""
    root = qualify_path(spark, root)
    fs, glob_path = _resolve(spark, f"{escape_glob(root)}/{pattern}")
    matches = fs.globStatus(glob_path) or ()
    return sorted(match.getPath().toString()[len(root) + 1 :] for match in matches)


def read_first_file_head(
    spark: SparkSession, path: str, size: int = 2**16
) -> bytes | None:
    """Read up to ``size`` bytes from the start of a file, or return None if there is no file.

    If ``path`` is a directory, read the first non-empty data file listed in it.
    """
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    if not fs.isFile(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        hadoop_path = None
        while hadoop_path is None and entries.hasNext():
            entry = entries.next()
            if not entry.getPath().getName().startswith(("_", ".")) and entry.getLen():
                hadoop_path = entry.getPath()
    if hadoop_path is None:
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(size))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not already exist."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise StorageError(f"{target} already exists")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise StorageError(f"could not move {source} to {target}")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barmill-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    path = f"{_get_checkpoint_dir(spark)}/barmill-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in shared storage and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, and lets Spark plan downstream
    joins from the table's actual size. Upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = create_work_folder(spark, "table")
    with session_settings(
        spark, get_missing_defaults(spark) | {_SHUFFLE_CLEANUP_KEY: "true"}
    ):
        rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in a ``with`` block, and unpersist on exit."""
    # Let AQE size the cached partitions, which also determines the size of the output files.
    aqe_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with session_settings(rows.sparkSession, aqe_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimizer prunes from joins and unions."""
    nulls = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_struct(schema)
    ]
    return spark.range(1).select(*nulls).limit(0)

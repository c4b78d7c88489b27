"""Expose a bucket of source objects as a table of ``object_key, modified_at, size_bytes, body``.

Objects are selected by key prefix. Prefixes are case-sensitive literals and need not end with a
slash. A prefix that matches nothing is not an error.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import groupby
from typing import BinaryIO, Protocol

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.errors import SettingsError, StorageError
from barmill.functions.columns import any_of
from barmill.functions.dates import try_parse_date_prefix, timestamp_ntz_lit
from barmill.operators.joins import lookup_join
from barmill.session import get_shuffle_partitions
from barmill.sources.csv_batch import CsvDialect
from barmill.sources.file_access import Folder, read_line_range, iter_sequential_chunks
from barmill.storage import exists, materialize, qualify_path

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Small files are batched together. Building a batch takes several times its size in memory.
_BATCH_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]


class Bucket(Protocol):
    """Interface for listing and reading source objects."""

    def objects(self, prefixes: Iterable[str]) -> DataFrame:
        """Return one row per object whose key starts with any of ``prefixes``."""

    def csv_pieces(self, prefixes: Iterable[str], dialect: CsvDialect) -> DataFrame:
        """Return matching objects as task-sized ``object_key, body`` chunks, each with a header."""

    def digests(self, prefixes: Iterable[str]) -> DataFrame:
        """Return the ``object_key`` and SHA-256 content ``digest`` of each matching object."""


@dataclass(frozen=True)
class TableBucket:
    """A bucket backed by a table with ``object_key``, ``modified_at`` and ``body`` columns."""

    table: DataFrame

    def objects(self, prefixes: Iterable[str]) -> DataFrame:
        """Return the objects matching ``prefixes``, pushing the key range down to the scan."""
        predicate = any_of(
            _starts_with_any(group) for group in _group_by_length(prefixes)
        )
        size = F.octet_length("body").cast("bigint").alias("size_bytes")
        return self.table.filter(predicate).select(
            "object_key", "modified_at", size, "body"
        )

    def csv_pieces(self, prefixes: Iterable[str], dialect: CsvDialect) -> DataFrame:
        """Return each matching object as a single chunk, since table cells are bounded in size."""
        return self.objects(prefixes).select("object_key", "body")

    def digests(self, prefixes: Iterable[str]) -> DataFrame:
        """Return the SHA-256 digest of each matching object."""
        return self.objects(prefixes).select(
            "object_key", F.sha2("body", 256).alias("digest")
        )

    def as_of(self, cutoff: datetime) -> "TableBucket":
        """Return a snapshot of the bucket that excludes objects modified after ``cutoff``."""
        return TableBucket(
            self.table.filter(F.col("modified_at") <= timestamp_ntz_lit(cutoff))
        )


@dataclass(frozen=True)
class FolderBucket:
    """A bucket backed by the files under ``root``, on local disk, HDFS, S3, GCS or Azure.

    Tasks list and read raw files through Arrow file systems, regardless of name, depth or size.
    Pass ``store`` to use a file system with custom endpoints or credentials.
    """

    spark: SparkSession
    root: str
    piece_bytes: int = 8 * 2**20
    store: FileSystem | None = None

    def objects(self, prefixes: Iterable[str]) -> DataFrame:
        """Return the files matching ``prefixes``, without listing unrelated directories.

        A file is opened only if ``body`` is used, and is then loaded fully into memory.
        """
        return self._listing(prefixes).withColumn(
            "body", self._of_file(lambda file: file.read())
        )

    def digests(self, prefixes: Iterable[str]) -> DataFrame:
        """Return the SHA-256 digest of each matching file without loading it fully into memory."""
        digest = self._of_file(
            lambda file: hashlib.file_digest(file, "sha256").digest()
        )
        files = self._listing(prefixes).repartition(
            get_shuffle_partitions(self.spark), "object_key"
        )
        return files.select("object_key", F.lower(F.hex(digest)).alias("digest"))

    def csv_pieces(self, prefixes: Iterable[str], dialect: CsvDialect) -> DataFrame:
        """Split each matching file into chunks of about ``piece_bytes``, read in parallel.

        In UTF-16 or multiline CSV, record boundaries can only be found by scanning from the start
        of the file, so a single task reads all of that file's chunks sequentially.
        """
        folder = self._folder()
        chunk_size = self.piece_bytes
        splittable = dialect.has_plain_line_ends and not dialect.multiline

        def read_chunks(batches: Batches) -> Iterator[tuple[str, bytes]]:
            for key, start in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                with folder.open(key) as file:
                    if splittable:
                        yield key, read_line_range(file, start, start + chunk_size)
                    else:
                        yield from (
                            (key, body)
                            for body in iter_sequential_chunks(
                                file, dialect, chunk_size
                            )
                        )

        max_offset = (
            F.greatest(F.col("size_bytes") - 1, F.lit(0)) if splittable else F.lit(0)
        )
        return (
            self._listing(prefixes)
            .select(
                "object_key",
                F.explode(F.sequence(F.lit(0), max_offset, F.lit(chunk_size))).alias(
                    "start"
                ),
            )
            .repartition(get_shuffle_partitions(self.spark), "object_key", "start")
            .mapInArrow(
                lambda batches: _batch_chunks(read_chunks(batches)),
                "object_key string, body binary",
            )
        )

    def stream(self) -> DataFrame:
        """Stream files as they arrive, emitting each whole file once.

        This uses Spark's built-in file source, which skips empty files and hidden names starting
        with ``_`` or ``.``. Raises :class:`StorageError` if a date-prefixed key has such a name.
        """
        is_hidden = F.col("object_key").rlike("/[_.]") & (F.col("size_bytes") > 0)
        if (
            hidden_file := filter_dated_objects(self._listing([""]))
            .filter(is_hidden)
            .first()
        ):
            raise StorageError(
                f"a stream cannot read {hidden_file.object_key}; run the batch job"
            )
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        files = reader.option("recursiveFileLookup", True).load(self.root)
        return files.select(
            F.substr("path", F.lit(len(qualify_path(self.spark, self.root)) + 2)).alias(
                "object_key"
            ),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            F.col("length").alias("size_bytes"),
            F.col("content").alias("body"),
        )

    def _folder(self) -> Folder:
        if not exists(self.spark, self.root):
            raise SettingsError(f"there is no bucket at {self.root}")
        return Folder.at(self.spark, self.root, self.store)

    def _listing(self, prefixes: Iterable[str]) -> DataFrame:
        """List the entries matching ``prefixes`` on the driver, then recurse into them in tasks."""
        folder, prefixes = self._folder(), tuple(_drop_nested_prefixes(prefixes))
        parents = sorted({prefix.rpartition("/")[0] for prefix in prefixes})
        top_keys = [
            key
            for parent in parents
            for key in folder.entries(parent)
            if key.startswith(prefixes)
        ]

        def list_files(batches: Batches) -> Batches:
            for top_key in (
                key for batch in batches for key in batch["top"].to_pylist()
            ):
                rows = [
                    (key, info.mtime_ns // 1000, info.size)
                    for key, info in folder.files(top_key)
                ]
                if rows:
                    yield pa.record_batch(
                        list(zip(*rows)), ["object_key", "micros", "size_bytes"]
                    )

        modified_at = (
            F.timestamp_micros("micros").cast("timestamp_ntz").alias("modified_at")
        )
        return (
            self.spark.createDataFrame(
                pa.table({"top": pa.array(top_keys, pa.string())})
            )
            .mapInArrow(
                list_files, "object_key string, micros bigint, size_bytes bigint"
            )
            .select("object_key", modified_at, "size_bytes")
        )

    def _of_file(self, read_fn: Callable[[BinaryIO], bytes]) -> Column:
        folder = self._folder()

        @F.arrow_udf("binary")
        def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for key in (key for keys in batches for key in keys.to_pylist()):
                with folder.open(key) as file:
                    yield pa.array([read_fn(file)], pa.binary())

        return read_files("object_key")


def read_distinct_chunks(
    bucket: Bucket, prefixes: list[str], dialect: CsvDialect
) -> DataFrame:
    """Read CSV chunks, deduplicating byte-identical objects by keeping the smallest key."""
    digests = materialize(bucket.digests(prefixes))
    canonical_keys = digests.groupBy("digest").agg(
        F.min("object_key").alias("object_key")
    )
    duplicate_keys = materialize(
        digests.select("object_key").join(canonical_keys, "object_key", "left_anti")
    )
    return lookup_join(
        bucket.csv_pieces(prefixes, dialect),
        duplicate_keys,
        ["object_key"],
        "left_anti",
    )


def day_prefixes(start_date: date, end_date: date) -> list[str]:
    """Return the key prefix for each day from ``start_date`` to ``end_date``, inclusive."""
    return [
        (start_date + timedelta(days)).isoformat()
        for days in range((end_date - start_date).days + 1)
    ]


def filter_dated_objects(objects: DataFrame) -> DataFrame:
    """Keep the objects whose key starts with a valid date, and add that date as ``source_date``."""
    # A range filter on the leading digit can be pushed down to the scan; the date filter cannot.
    candidates = objects.filter(F.col("object_key").between("0", ":"))
    with_date = candidates.withColumn(
        "source_date", try_parse_date_prefix("object_key")
    )
    return with_date.filter(F.col("source_date").isNotNull())


def build_manifest(bucket: Bucket, prefixes: Iterable[str]) -> DataFrame:
    """Return one row per prefix and matching object, with its size and modification time."""
    prefixes = list(prefixes)
    matches = [
        F.when(_starts_with_any(group), F.substring("object_key", 1, len(group[0])))
        for group in _group_by_length(prefixes)
    ]
    prefix = F.explode(F.array_compact(F.array(*matches).cast("array<string>")))
    return bucket.objects(prefixes).select(
        prefix.alias("prefix"), "object_key", "size_bytes", "modified_at"
    )


def _batch_chunks(chunks: Iterator[tuple[str, bytes]]) -> Batches:
    keys, bodies, total_bytes = [], [], 0
    for key, body in chunks:
        keys.append(key)
        bodies.append(body)
        total_bytes += len(body)
        if total_bytes >= _BATCH_BYTES:
            yield pa.record_batch({"object_key": keys, "body": bodies})
            keys, bodies, total_bytes = [], [], 0
    if keys:
        yield pa.record_batch({"object_key": keys, "body": bodies})


def _group_by_length(prefixes: Iterable[str]) -> list[list[str]]:
    return [
        sorted(group) for _, group in groupby(sorted(set(prefixes), key=len), key=len)
    ]


def _starts_with_any(prefixes: list[str]) -> Column:
    """Match sorted, equal-length prefixes with one set lookup, plus a range for Parquet pruning."""
    key = F.col("object_key")
    in_range = (key >= prefixes[0]) & (
        (key <= prefixes[-1]) | key.startswith(prefixes[-1])
    )
    return in_range & F.substring(key, 1, len(prefixes[0])).isin(prefixes)


def _drop_nested_prefixes(prefixes: Iterable[str]) -> list[str]:
    root_prefixes: list[str] = []
    for prefix in sorted(prefixes):
        if not root_prefixes or not prefix.startswith(root_prefixes[-1]):
            root_prefixes.append(prefix)
    return root_prefixes

"""List and read files through Arrow inside Spark tasks.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and decompress some
files based on their extension. Source files must be read as raw bytes, regardless of their names.
"""

import codecs
import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import SparkSession

from barmill.sources.csv_batch import CsvDialect
from barmill.storage import qualify_path

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Folder:
    """A directory whose files are keyed by their relative paths."""

    store: fs.FileSystem
    path: str

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, store: fs.FileSystem | None = None
    ) -> "Folder":
        """Create a folder from a Hadoop path. Without ``store``, Arrow resolves the credentials."""
        uri_match = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", qualify_path(spark, path), re.DOTALL
        )
        scheme, authority, uri_path = uri_match.groups("")
        if store is not None:
            return cls(
                store, uri_path if scheme in ("file", "hdfs") else authority + uri_path
            )
        store, root = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
        return cls(store, root.rstrip("/") + uri_path)

    def entries(self, parent: str) -> list[str]:
        """List the keys of the direct children of ``parent``; empty if it is not a directory."""
        info = self.store.get_file_info(f"{self.path}/{parent}".rstrip("/"))
        if info.type != fs.FileType.Directory:
            return []
        return [
            self._key(entry)
            for entry in self.store.get_file_info(fs.FileSelector(info.path))
        ]

    def files(self, key: str) -> list[tuple[str, fs.FileInfo]]:
        """Return ``(key, info)`` for the file at ``key``, or recursively for all files under it."""
        infos = [self.store.get_file_info(f"{self.path}/{key}")]
        if infos[0].type == fs.FileType.Directory:
            infos = self.store.get_file_info(
                fs.FileSelector(infos[0].path, recursive=True)
            )
        return [(self._key(info), info) for info in infos if info.is_file]

    def open(self, key: str) -> io.BufferedReader:
        """Open a file for binary reading, without decompressing it."""
        return io.BufferedReader(
            self.store.open_input_file(f"{self.path}/{key}"), 2**16
        )

    def create(self, key: str) -> io.BufferedIOBase:
        """Open a new file for writing, creating its parent directories."""
        self.store.create_dir(f"{self.path}/{key}".rpartition("/")[0])
        return self.store.open_output_stream(f"{self.path}/{key}", compression=None)

    def _key(self, info: fs.FileInfo) -> str:
        return info.path[len(self.path) + 1 :]


def read_line_range(file: io.BufferedReader, start: int, end: int) -> bytes:
    """Read the header line, followed by the data lines starting in byte range ``[start, end)``."""
    header = file.readline().removeprefix(codecs.BOM_UTF8)
    while header and not header.rstrip(b"\r\n"):
        header = file.readline()
    if start > file.tell():
        file.seek(start - 1)
        file.readline()
    lines = file.read(max(end - file.tell(), 0))
    return (
        header
        + lines
        + (file.readline() if lines and not lines.endswith(b"\n") else b"")
    )


def iter_sequential_chunks(
    file: io.BufferedReader, dialect: CsvDialect, chunk_size: int
) -> Iterator[bytes]:
    """Read a non-splittable file sequentially, yielding chunks that each start with the header."""
    errors = "surrogateescape" if dialect.has_plain_line_ends else "replace"
    reader = io.TextIOWrapper(file, dialect.encoding, errors, newline="\n")
    records = (
        _iter_complete_records(reader, dialect.separator)
        if dialect.multiline
        else reader
    )
    non_empty = (
        line
        for line in records
        if line.removeprefix("\N{BYTE ORDER MARK}").rstrip("\r\n")
    )
    header = next(non_empty, "")
    chunk, length = [header], 0
    for record in records:
        chunk.append(record)
        length += len(record)
        if length >= chunk_size:
            yield "".join(chunk).encode(dialect.encoding, errors)
            chunk, length = [header], 0
    yield "".join(chunk).encode(dialect.encoding, errors)


def _iter_complete_records(lines: Iterable[str], separator: str) -> Iterator[str]:
    escaped_sep = re.escape(separator)
    quoted_prefix = '"[^"]*+(?:""[^"]*+)*+'
    ends_in_quotes = re.compile(
        f'(?:(?:{quoted_prefix}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+{quoted_prefix}'
    )
    pending = []
    for line in lines:
        is_incomplete = ends_in_quotes.fullmatch(f'"{line}' if pending else line)
        pending.append(line)
        if not is_incomplete:
            yield "".join(pending)
            pending = []
    yield from pending

"""Prune stored history to the keys in a batch, to avoid processing unrelated data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from barmill.functions.columns import all_of
from barmill.functions.dates import try_parse_date
from barmill.operators.joins import (
    Join,
    choose_join_for_size,
    salted_join,
    estimate_size_bytes,
)
from barmill.storage import cached


@dataclass(frozen=True)
class BatchScope:
    """The key values present in a batch, evaluated lazily."""

    keys: DataFrame

    @property
    def days(self) -> list[date | None]:
        """The batch's ``trade_date`` partitions; ``None`` is the partition for invalid dates."""
        return [entry.day for entry in self._summary.days]

    def narrow(self, stored_df: DataFrame) -> DataFrame:
        """Filter ``stored_df`` to the rows that match the batch's keys.

        A range predicate on each key column is pushed down to the scan, which skips pages in files
        sorted by that column. The keys are then broadcast, if small enough, before any shuffle.
        """
        key_columns = self.keys.columns
        in_range = all_of(
            F.col(name).between(*self._summary[name]) for name in key_columns
        )
        join = choose_join_for_size(stored_df.sparkSession, self._summary.size)
        return self._matching(stored_df.filter(in_range), join)

    def _matching(self, stored_df: DataFrame, join: Join) -> DataFrame:
        return join(stored_df, self.keys, self.keys.columns, "left_semi")

    @cached_property
    def _summary(self) -> Row:
        day = (
            try_parse_date("trade_date")
            if "trade_date" in self.keys.columns
            else F.lit(None)
        )
        days = F.collect_set(F.struct(day.cast("date").alias("day"))).alias("days")
        key_ranges = [
            F.array(F.min(name), F.max(name)).alias(name) for name in self.keys.columns
        ]
        return self.keys.agg(
            days, estimate_size_bytes(self.keys).alias("size"), *key_ranges
        ).first()


@dataclass(frozen=True)
class _DuplicateScope(BatchScope):
    """A scope that only needs to find stored duplicates of ``wanted``. Its keys may repeat."""

    wanted: DataFrame

    def _matching(self, stored_df: DataFrame, join: Join) -> DataFrame:
        if join is not salted_join:
            return join(stored_df, self.keys.distinct(), self.keys.columns, "left_semi")
        # Cast to the stored schema, because equal values of different types hash differently.
        cast_columns = [
            F.col(field.name).cast(field.dataType) for field in stored_df.schema
        ]
        row_hash = F.xxhash64(*cast_columns).alias("_hash")
        hashed_df = stored_df.select("*", row_hash)
        batch_hashes = self.wanted.select(row_hash).distinct()
        return salted_join(
            hashed_df, batch_hashes, ["_hash"], "left_semi", unique=True
        ).drop("_hash")


@contextmanager
def scope_of(
    rows: DataFrame, keys: Sequence[str], copies_of: DataFrame | None = None
) -> Iterator[BatchScope]:
    """Yield a :class:`BatchScope` over the ``keys`` of ``rows``, valid within the ``with`` block.

    To search a deduplicated table for exact duplicates of a subset of ``rows``, pass that subset
    as ``copies_of``. If the keys are too large to broadcast, the join then uses a full-row hash,
    which has no skew, so the table is not sampled. The result contains every duplicate but may
    include false positives, so the caller must still compare the values.
    """
    if copies_of is None:
        with cached(rows.select(*keys).distinct()) as distinct_keys:
            yield BatchScope(distinct_keys)
    else:
        yield _DuplicateScope(rows.select(*keys), copies_of)

"""Shared corpus helpers for tokenization, deduplication, folds, sampling and running totals."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.columns import ColumnOrName
from barmill.operators.joins import lookup_join
from barmill.operators.totals import with_running_total
from barmill.session import get_shuffle_partitions
from barmill.storage import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may inline an expression into a lambda that references it, causing it to be
    re-evaluated for every element. Binding it as a lambda argument prevents this.
    """
    return F.transform(F.array(value), func)[0]


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold``; false if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def uniform(*columns: ColumnOrName, seed: int = 0) -> Column:
    """Hash the columns to a uniform value in [0, 1), deterministic across runs and task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) / 2.0**53


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null key and keep the maximum row per key, comparing columns in order.

    Checks for duplicate keys first to avoid shuffling a table whose keys are already unique.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return df
    return df.groupBy(key).agg(F.max(F.struct("*")).alias("row")).select("row.*")


def balanced_sample(
    df: DataFrame, label_column: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_rows`` labelled rows by ``doc_id`` hash, with an equal quota per label.

    Adds ``sample_weight``, the number of input rows that each sampled row represents.
    """
    df = df.filter(F.col(label_column).isNotNull())
    label_counts_df = materialize(
        df.groupBy(label_column).agg(F.count("*").alias("_rows"))
    )
    quota = max_rows / max(label_counts_df.count(), 1)
    approx_rank = uniform("doc_id", seed=seed) * F.col("_rows")
    return (
        lookup_join(df, label_counts_df, [label_column])
        .filter(approx_rank < quota)
        .orderBy(approx_rank, *df.columns)
        .limit(max_rows)
        .withColumn("sample_weight", F.greatest(F.col("_rows") / quota, F.lit(1.0)))
        .drop("_rows")
    )


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, seed: int = 0
) -> DataFrame:
    """Return ``doc_id, text, label, sample_weight`` for up to ``max_rows`` docs labelled 0 or 1."""
    binary_labels_df = labels_df.select("doc_id", "label").filter(
        F.col("label").isin(0, 1)
    )
    sample_df = materialize(balanced_sample(binary_labels_df, "label", max_rows, seed))
    return deduplicate_by_id(
        docs_df.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    )


def with_shuffled_running_total(
    df: DataFrame, group_column: str, id_column: str, value: Column, seed: int = 0
) -> DataFrame:
    """Apply :func:`with_running_total` in a reproducible random order hashed from ``id_column``."""
    sort_key = uniform(id_column, seed=seed)
    range_bucket = F.floor(sort_key * get_shuffle_partitions(df.sparkSession))
    return with_running_total(
        df, [group_column], range_bucket, [sort_key, F.col(id_column)], value
    )

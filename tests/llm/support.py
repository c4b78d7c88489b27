"""Helpers for testing the corpus operators on small corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "ta", "ri", "so"),
    "bb": ("sch", "ung", "ei", "ber", "öl", "tz", "ach"),
    "cc": ("жи", "ва", "но", "ры", "ду", "ше", "бо"),
}


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict of tuples keyed by the first column, which must be unique."""
    rows = df.collect()
    values_by_id = {row[0]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def brute_force_components(ids, edges) -> dict:
    """Map each node to the lowest id in its connected component, by brute force."""
    labels = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels

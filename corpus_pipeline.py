"""Five-stage pipeline that turns raw documents into a manifest of packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. Every stage except the
last returns the documents table schema, dropping any extra columns regardless of their names.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.llm.corpus import DOCUMENT_COLUMNS, WORD_PATTERN, deduplicate_by_id
from barmill.llm.jaccard import jaccard_groups
from barmill.llm.language import fit_language_model, identify_language
from barmill.llm.line_dedup import dedup_lines
from barmill.llm.mixing import expand_in_training_order, mix_sources
from barmill.llm.queries import CURRICULUM, packing_manifest
from barmill.operators.joins import lookup_join
from barmill.sources.tables import read_table
from barmill.storage import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows that score at least ``MIN_LANGUAGE_SCORE`` for one of the corpus's languages.

    The model is trained on rows with a ``lang`` label and scores every row on its text alone.
    Rows whose text is null or has no letters are dropped. If no row is labeled, all are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    scored = identify_language(docs, fit_language_model(docs))
    return scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(*DOCUMENT_COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in at least ten documents, then drop documents with no words left.

    ``n_chars`` is recomputed. Null ids are dropped; for duplicate ids, the greatest row is kept.
    """
    cleaned = dedup_lines(docs.select(*DOCUMENT_COLUMNS)).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Texts with no words are kept. Null ids are dropped; for duplicate ids, the greatest row is used.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    duplicates = jaccard_groups(docs).filter(F.col("doc_id") != F.col("component_id"))
    return lookup_join(
        docs, materialize(duplicates.select("doc_id")), ["doc_id"], "left_anti"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice by source weight and return the rows in training order.

    Texts with no words and null ids are dropped; for duplicate ids, the greatest row is used.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return expand_in_training_order(docs, mix_sources(docs, CURRICULUM)).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return one row per document piece.

    A document sampled twice is packed twice. Null text is encoded as just the end-of-text token.
    """
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Queries that run the corpus operators with production settings on tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.llm.corpus import in_fold
from barmill.llm.embedding_dedup import dedup_embeddings
from barmill.llm.jaccard import jaccard_groups
from barmill.llm.language import fit_language_model, identify_language
from barmill.llm.line_dedup import dedup_lines
from barmill.llm.mixing import SourceWeight, mix_sources, weights_round_robin
from barmill.llm.packing import pack_documents
from barmill.llm.quality_classifier import fit_quality_model, score_quality
from barmill.llm.quality_rules import apply_quality_rules
from barmill.llm.tokens import read_tokenizer
from barmill.llm.toxicity import fit_toxicity_model, score_toxicity
from barmill.operators.joins import lookup_join
from barmill.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"

# High-weight sources dominate early in training, and low-weight sources ramp up towards the end.
CURRICULUM = weights_round_robin(
    [
        SourceWeight(5, (1.5, 1.0, 0.5)),
        SourceWeight(2, (1.0, 1.0, 1.0)),
        SourceWeight(1, (0.25, 0.75, 2.25)),
    ]
)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that have a cosine similarity of at least 0.98."""
    return dedup_embeddings(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out 25% of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, threshold=0.7)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights 5, 2 and 1, and sort documents by their first training position."""
    mix = mix_sources(_read_documents(spark, data_dir), CURRICULUM)
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        F.get("positions", 0).alias("position"),
    ).orderBy(F.asc_nulls_last("position"), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_groups(_read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document, using positively labelled ones as the trusted set."""
    docs = _read_documents(spark, data_dir)
    positive_ids = (
        _read_labels(spark, data_dir, "quality")
        .filter(F.col("label") == 1)
        .select("doc_id")
    )
    trusted = lookup_join(
        docs.select("doc_id", "text"), positive_ids, ["doc_id"], "left_semi"
    )
    return apply_quality_rules(docs, trusted)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents and return a digest of the remaining text."""
    cleaned = dedup_lines(_read_documents(spark, data_dir).select("doc_id", "text"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a learned lexicon, holding out 20% of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, threshold=0.5)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the location of each piece."""
    return packing_manifest(_read_documents(spark, data_dir), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed pieces of ``docs``, each with a checksum in place of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(
        docs, read_tokenizer(TOKENIZER, tokenizer_dir), content=checksum
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _read_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(kind).alias("label")
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)

"""Test the built-in corpus queries on the sample tables against SQL or held-out labels."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barmill.llm import queries, sql
from barmill.llm.chat import audit_conversations, format_conversations
from barmill.llm.tokens import read_tokenizer
from barmill.sources.tables import read_table
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "name", ["embedding_near_duplicates", "text_near_duplicates", "shared_line_removal"]
)
def test_query_matches_reference_sql(spark, duck, data_dir, name):
    expected = duck.sql(getattr(sql, f"{name.upper()}_SQL")).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)


def test_conversation_audit_matches_reference_sql(spark, duck, data_dir):
    audit_df = audit_conversations(
        format_conversations(read_table(spark, data_dir, "conversations"))
    )
    assert_same_table(
        audit_df.toArrow(), duck.sql(sql.CONVERSATION_AUDIT_SQL).to_arrow_table()
    )


def test_quality_verdicts_match_reference_sql_and_labels(spark, duck, data_dir):
    verdicts = queries.quality_verdicts(spark, data_dir).toArrow()
    expected = duck.sql(sql.TEXT_STATISTICS_SQL).to_arrow_table()
    assert_same_table(verdicts.select(expected.column_names), expected)
    labeled_pdf = verdicts.to_pandas().merge(
        read_table(spark, data_dir, "labels").dropna().toPandas()
    )
    labeled_pdf = labeled_pdf[~labeled_pdf.base_failed]
    assert (labeled_pdf.kept == labeled_pdf.quality).mean() >= 0.97


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "fold"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", (2, 4)),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (0, 5)),
        (queries.document_languages, "documents", "lang", "lang_pred", (2, 4)),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, data_dir, query, table, truth, guess, fold
):
    scored_pdf = query(spark, data_dir).toPandas()
    fold_ids = scored_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % fold[1]
    )
    assert (
        scored_pdf.held_out == (fold_ids == fold[0])
    ).all() and scored_pdf.score.between(0, 1).all()
    labels_pdf = (
        read_table(spark, data_dir, table).select("doc_id", truth).dropna().toPandas()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(labels_pdf)
    assert (held_out_pdf[guess] == held_out_pdf[truth]).mean() >= 0.97


def test_packed_piece_checksums_match_token_ids(spark, data_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER))
    docs_pdf = read_table(spark, data_dir, "documents").fillna({"text": ""}).toPandas()
    encodings = tokenizer.encode_batch(list(docs_pdf.text), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(docs_pdf.doc_id, encodings)
    }
    pieces_pdf = queries.packed_pieces(spark, data_dir).toPandas()
    checksums = [
        zlib.crc32(token_ids[p.doc_id][p.start :][: p.length])
        for p in pieces_pdf.itertuples()
    ]
    assert list(pieces_pdf.ids_crc32) == checksums
    assert pieces_pdf.length.sum() == sum(map(len, token_ids.values()))
    assert pieces_pdf.length.sum() / pieces_pdf.sequence_id.nunique() > 0.98 * 1024

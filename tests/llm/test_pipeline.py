"""End-to-end corpus pipeline tests, where each stage consumes the previous stage's output."""

import random
from collections import Counter

import corpus_pipeline
from barmill.llm.corpus import DOCUMENT_COLUMNS
from barmill.storage import materialize
from tests.llm.support import DOCUMENT_SCHEMA, documents, generate_text
from tests.support import assert_rows, create_df


def test_each_stage_transforms_corpus_with_edge_case_rows(spark):
    rng = random.Random(23)
    footer = generate_text(rng, 8)
    bodies = {
        doc_id: generate_text(rng, 100, ("aa", "bb")[doc_id % 2])
        for doc_id in range(60)
    }
    bodies[59] = generate_text(rng, 3000, "bb")
    rows = [
        (n, f"{bodies[n]}\n{footer}", ("aa", "bb")[n % 2], ("x", None)[n > 19])
        for n in bodies
    ]
    rows += [
        rows[3],
        (None, bodies[4]),
        (70, None),
        (71, "12 34"),
        (72, footer),
        (73, f"{bodies[0]} ka"),
    ]
    docs = create_df(spark, f"{DOCUMENT_SCHEMA}, score string, position int", rows)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = docs.collect()
        assert name == "packing" or tuple(docs.columns) == DOCUMENT_COLUMNS

    id_counts = {
        name: Counter(row.doc_id for row in output) for name, output in outputs.items()
    }
    assert id_counts["language_id"] == Counter([*bodies, 3, None, 72, 73])
    cleaned = {row.doc_id: (row.text, row.n_chars) for row in outputs["line_dedup"]}
    assert cleaned == {
        n: (text, len(text)) for n, text in (bodies | {73: f"{bodies[0]} ka"}).items()
    }
    assert id_counts["jaccard_join"] == Counter(list(bodies))
    assert all(id_counts["source_mixing"][doc_id] == 2 for doc_id in range(20))
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
        == id_counts["source_mixing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])

"""Test mixing targets against hand-computed values and positions against schedule integrals."""

import random

import numpy as np
import pytest

from barmill.errors import SettingsError
from barmill.llm.mixing import (
    SourceWeight,
    expand_in_training_order,
    mix_sources,
    weights_by_name,
    weights_round_robin,
)
from barmill.session import session_settings
from tests.llm.support import collect_by_id, documents
from tests.support import assert_rows, create_df, physical_plan

SEQUENTIAL_SHARES = weights_round_robin(
    [SourceWeight(5), SourceWeight(2), SourceWeight(1)]
)


def _create_corpus(spark, sizes_by_source: dict):
    rows = [
        ("w " * size, None, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_excess_over_cap_is_redistributed_and_mix_is_deterministic(spark):
    # Sources sort by code point as B, a, é, null, so their weights are 5, 2, 1, 5. With 1,500
    # words to allocate, B reaches its cap first, then null and a, and é gets the remainder.
    docs = _create_corpus(
        spark, {"a": [5] * 40, None: [6] * 50, "é": [9] * 50, "B": [10] * 5}
    )
    mix = mix_sources(docs, SEQUENTIAL_SHARES)
    assert "Python" not in physical_plan(mix)
    rows = mix.toPandas().fillna({"source": "none"})
    sources = rows.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert sources.target.to_dict() == pytest.approx(
        {"B": 100, "a": 400, "none": 600, "é": 400}
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert (rows.taken <= 2 * rows["size"]).all()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun = mix_sources(docs.repartition(5), SEQUENTIAL_SHARES)
        assert collect_by_id(rerun, "taken", "positions") == collect_by_id(
            mix, "taken", "positions"
        )


def test_training_order_follows_schedules(spark):
    rng = random.Random(7)
    docs = _create_corpus(
        spark, {name: rng.choices(range(1, 9), k=400) for name in ("early", "late")}
    )
    weights = weights_by_name(
        {"late": SourceWeight(1, (0, 0, 1))}, others=SourceWeight(1, (2, 1, 0))
    )
    ordered = expand_in_training_order(docs, mix_sources(docs, weights)).toPandas()
    sizes = ordered.text.str.count("w")
    assert ordered.position.is_monotonic_increasing
    assert np.abs(ordered.position - (sizes.cumsum() - sizes / 2)).max() <= 8

    progress = np.linspace(0, 1, 1001)
    target = sizes.sum() / 2
    late_words = target * np.maximum(2 * progress - 1, 0) ** 2
    expected = np.interp(
        sizes.cumsum(), target * (2 * progress - progress**2) + late_words, late_words
    )
    assert (
        np.abs(sizes.where(ordered.source == "late", 0).cumsum() - expected).max() <= 8
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "b"),
        (3, "x " * 300_000, "b"),
        (None, "x y", "b"),
    ]
    rows += [(4, "x\xa0y z", "c")] * 2
    docs = create_df(
        spark, "doc_id bigint, text string, source string, size string, key int", rows
    )
    assert collect_by_id(
        mix_sources(docs, SEQUENTIAL_SHARES), "size", "source_size", "target", "taken"
    ) == {
        1: (0, 0, 0.0, 0),
        2: (0, 300_000, 449_999.0, 0),
        3: (300_000, 300_000, 449_999.0, 300_000),
        4: (2, 2, 4.0, 4),
    }


def test_empty_input_returns_no_rows(spark):
    assert_rows(mix_sources(documents(spark, []), SEQUENTIAL_SHARES), [])


def test_rejects_invalid_schedules(spark):
    for schedule in ((1,), (0, 0), (1, -1)):
        with pytest.raises(SettingsError):
            SourceWeight(1, schedule)
    mismatched_schedules = weights_by_name(
        {"a": SourceWeight(1, (1, 1, 1))}, others=SourceWeight(1)
    )
    with pytest.raises(SettingsError):
        mix_sources(_create_corpus(spark, {"a": [1], "b": [1]}), mismatched_schedules)

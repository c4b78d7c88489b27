"""Round-trip tests for chat template rendering and parsing. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.errors import SettingsError
from barmill.llm.chat import audit_conversations, format_conversations
from barmill.llm.chat_grammar import ChatTemplate, Turn, unescape
from tests.llm.support import collect_by_id
from tests.support import assert_rows, create_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|im_start|>", "\n", "<|im_end|>"),
    ChatTemplate("<<", "=", "<<<"),
]
TEXT_FRAGMENTS = [*"\\#<>=: \né😀", "### ", "</turn>", "<|im_end|>", "assistant"]
FIELDS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


@settings(deadline=None, max_examples=400)
@given(
    st.sampled_from(TEMPLATES),
    st.lists(st.builds(Turn, FIELDS | st.just("assistant"), FIELDS)),
)
def test_turns_round_trip_with_correct_loss_mask(template, turns):
    rendering = template.render(turns)
    assert template.parse(rendering.text) == turns
    loss_texts = [
        unescape(rendering.text[start:end]) for start, end in rendering.loss_spans
    ]
    assert loss_texts == [turn.text for turn in turns if turn.role == "assistant"]


def test_only_conflicting_turns_are_escaped():
    rendering = ChatTemplate().render(
        [Turn("user", "a # b: <c>"), Turn("assistant", r"\### </turn>")]
    )
    assert rendering.text == (
        "### user: a # b: <c></turn>\n"
        + r"### assistant: \\###\ </turn\></turn>"
        + "\n"
    )
    assert rendering.n_escaped == 1


def test_rejects_malformed_text_and_templates():
    for text in ("user: a</turn>\n", "### user: a", "### user: a ### user: b</turn>\n"):
        assert ChatTemplate().parse(text) is None
    with pytest.raises(SettingsError):
        ChatTemplate(closing="")


def test_handles_nulls_and_duplicate_turn_numbers(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "tie"),
        (1, 0, "assistant", None),
        (1, -3, None, "first"),
        (1, 0, "user", "tie"),
        (None, 0, "user", "ignored"),
    ]
    parts = format_conversations(
        create_df(spark, f"{SCHEMA}, section string, part int", rows)
    )
    text = "".join(row.text for row in parts.orderBy("section", "part").collect())
    expected = [
        ("", "first"),
        ("assistant", ""),
        *[("user", "tie")] * 2,
        ("user", "last"),
    ]
    assert ChatTemplate().parse(text) == expected


def test_long_conversation_is_split_into_parts_and_round_trips(spark):
    turns = [(("user", "assistant")[n % 2], f"😀 </turn> {n}") for n in range(3000)]
    turns[7] = ("assistant", "### \\" * 200_000)
    df = create_df(
        spark, SCHEMA, [(5, n, *turn) for n, turn in reversed(list(enumerate(turns)))]
    )
    parts = format_conversations(df, part_chars=2000)
    assert parts.count() > 24
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    ]
    columns = ("n_turns", "loss_chars", "turns_sha256", "loss_sha256")
    assert collect_by_id(audit_conversations(parts), *columns) == {
        5: (3000, len(loss_text), *digests)
    }


def test_whole_flag_marks_single_part_conversations_and_audit_is_split_invariant(spark):
    rows = [(1, turn, "assistant", "a") for turn in (0, 1)]
    rows += [(2, turn, "assistant", "b") for turn in (0, 300)]
    rows += [(3, turn, "assistant", "c" * 50) for turn in (0, 1)]
    rows += [(4, turn, "assistant", "d") for turn in (0, None)]
    rows += [(5, 700, "assistant", "e" * 50)]
    turns = create_df(spark, SCHEMA, rows)
    parts = format_conversations(turns, part_chars=40)
    expected = [(1, True), *[(2, False), (3, False), (4, False)] * 2, (5, True)]
    assert_rows(parts.select("conv_id", "whole"), expected)
    coarse_split_audit = audit_conversations(
        format_conversations(turns, section_turns=1000)
    )
    assert sorted(audit_conversations(parts.repartition(5)).collect()) == sorted(
        coarse_split_audit.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        audit_conversations(format_conversations(create_df(spark, SCHEMA, []))), []
    )

"""Tests for chat formatting. All conversations are synthetic, including the control token injection attempts."""

import hashlib
from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwright.llm.chat import format_chats, parse_and_digest_chats
from ledgerwright.llm.chat_template import INSTRUCTION_TEMPLATE as TEMPLATE
from ledgerwright.llm.chat_template import START_STATE, TurnFormat
from tests.llm.samples import table, with_extra_columns
from tests.support.tables import to_multiset

SCHEMA = "conv_id long, turn long, role string, text string"

fragments = st.sampled_from([*TEMPLATE.controls, *"\\<>[]/s \n", "INST", "<</", "🙂"])
adversarial_texts = st.lists(fragments, max_size=12).map("".join)


def make_conversation(conv_id, *roles):
    return [(conv_id, turn, role, f"text {turn}") for turn, role in enumerate(roles)]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TEMPLATE.formats)) | adversarial_texts,
            adversarial_texts,
        ),
        max_size=5,
    )
)
def test_text_and_role_cannot_inject_control_tokens(turns):
    segments = [segment for turn in turns for segment in TEMPLATE.segments(*turn)]
    assert not any(
        token in segment.text
        for segment in segments
        if not segment.control
        for token in TEMPLATE.controls
    )
    assert list(TEMPLATE.parse("".join(segment.text for segment in segments))) == turns


def test_loss_mask_covers_only_escaped_assistant_text(spark):
    turns_df = table(
        spark, [(1, 1, "assistant", "</s>a\\b"), (1, 0, "user", "[INST]")], SCHEMA
    )
    segments = [
        segment
        for row in format_chats(turns_df).orderBy("position").collect()
        for segment in row.segments
    ]
    assert (
        "".join(segment.text for segment in segments)
        == r"<s>[INST] [\INST] [/INST] <\/s>a\\b</s>"
    )
    assert [segment.text for segment in segments if segment.loss] == [r"<\/s>a\\b"]


@pytest.mark.parametrize("part_turns", [1024, 1])
def test_state_machine_reports_each_violation_with_its_turn(spark, part_turns):
    rows = [
        *make_conversation(1, "system", "user", "assistant", "user", "assistant"),
        *make_conversation(2, "assistant", "user", "user", "assistant"),
        *make_conversation(3, "user", "tool", None, "assistant", "system"),
        *make_conversation(4, "user", "assistant", "user"),
    ]
    formatted_df = format_chats(table(spark, rows, SCHEMA), part_turns=part_turns)
    assert set(
        to_multiset(formatted_df.selectExpr("conv_id", "inline(violations)"))
    ) == {
        (2, 0, "out of order"),
        (2, 2, "out of order"),
        (3, 1, "unknown role"),
        (3, 2, "unknown role"),
        (3, 4, "out of order"),
        (4, 3, "ends early"),
    }


def test_splitting_large_conversation_preserves_output_with_counting_state_machine(
    spark,
):
    counting_transitions = {
        START_STATE: {"user": "one"},
        "one": {"user": "two"},
        "two": {"user": START_STATE, "assistant": "two"},
    }
    template = replace(
        TEMPLATE,
        transitions=counting_transitions,
        final_states=frozenset({START_STATE}),
    )
    rng = Random(1)
    rows = [
        (None, rng.randrange(-200, 900), rng.choice(["user", "assistant"]), str(n))
        for n in range(3000)
    ]
    turns_df = table(spark, rows, SCHEMA)
    parts, (unsplit,) = (
        format_chats(turns_df, template, size).orderBy("position").collect()
        for size in (16, 4096)
    )
    assert (
        len(parts) > 3000 / 16
        and unsplit.whole
        and not any(part.whole for part in parts)
    )
    for column in ("violations", "segments"):
        assert [entry for part in parts for entry in part[column]] == unsplit[column]


def test_edge_case_conversations_round_trip(spark):
    rows = [
        *make_conversation(1, "user", "assistant") * 2,
        (2, None, "assistant", "last"),
        (2, 5000, "assistant", "🙂\\" * 50_000),
        (2, 0, "user", None),
        (2, 0, None, ""),
        (None, 0, "[/ROLE]", "<s>"),
    ]
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append((turn is None, turn, role or "", text or ""))

    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    digests_df = parse_and_digest_chats(
        format_chats(
            with_extra_columns(
                table(spark, rows, SCHEMA), "part", "state", "id", "segments"
            )
        )
    )
    assert to_multiset(digests_df.select(digests_df.columns[:5])) == Counter(
        build_expected_row(*entry) for entry in turns_by_conv_id.items()
    )


def test_empty_input_returns_no_conversations(spark):
    assert parse_and_digest_chats(format_chats(table(spark, [], SCHEMA))).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {"controls": ("<",)},
        {"other_text": TurnFormat("", "\n")},
        {"transitions": {START_STATE: {"user": "nowhere"}}},
    ],
)
def test_rejects_unsafe_or_incomplete_template(change):
    with pytest.raises(ValueError):
        replace(TEMPLATE, **change)

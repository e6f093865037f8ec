from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from deskloom.llm.chat import ChatTemplate, format_conversations
from deskloom.llm.queries import chat_round_trip
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, read_table_rows, collect_sorted

# All turns below are synthetic test data.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


def reference_digests(rows: list[tuple]) -> set[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = set()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.add(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return digests


def assert_round_trips(spark, rows: list[tuple]) -> None:
    actual = collect_sorted(
        chat_round_trip(
            with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
        ).drop("formatted_chars")
    )
    assert len(actual) == len(set(actual)) and set(actual) == reference_digests(rows)


def test_formats_text_and_loss_mask_for_single_conversation(spark):
    rows = [(1, 1, "assistant", "Ça va 🙂"), (1, 0, "user", r"a\b </s> <\/s>")]
    ((_, part, formatted, (span,), is_split),) = collect_sorted(
        format_conversations(make_df(spark, TURNS_SCHEMA, rows))
    )
    assert (part, is_split) == (0, False) and formatted == (
        r"<|im_start|>user<|im_sep|>a\b <\/s> <\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Ça va 🙂<|im_end|>"
    )
    assert formatted[span["start"] : span["end"]] == "Ça va 🙂"


def test_conversations_table_round_trips(spark, usual_dir):
    assert_round_trips(
        spark,
        [tuple(row.values()) for row in read_table_rows(usual_dir, "conversations")],
    )


def test_control_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.controls,
        *(control[1:] for control in TEMPLATE.controls),
        *"<[\\\\\n$é🙂",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (
            n // 4,
            n % 4,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(2000)
    ]
    assert_round_trips(spark, rows)
    for (formatted,) in collect_sorted(
        format_conversations(make_df(spark, TURNS_SCHEMA, rows)), "formatted"
    ):
        assert [formatted.count(control) for control in TEMPLATE.controls] == [
            4,
            4,
            4,
            0,
            0,
            0,
            0,
            0,
        ]


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    rows = [
        (1, 0, "user", None),
        (1, 0, "assistant", "b"),
        (1, 0, "assistant", "a"),
        (1, None, None, "end"),
    ]
    rows += [(2, 0, "assistant", "twice")] * 2 + [
        (None, 3, "user", ""),
        (None, 5000, "assistant", "x"),
    ]
    assert_round_trips(
        spark, [*rows, (3, 0, "assistant", "long é " * 500_000), (4, None, None, None)]
    )


@pytest.mark.parametrize("turn_numbers", [4, 10**9])
def test_splits_large_conversation_into_bounded_parts(spark, turn_numbers):
    rows = [
        (9, n * 1000 % turn_numbers, ("user", "assistant")[n % 2], f"turn {n % 3000}")
        for n in range(5000)
    ]
    parts = collect_sorted(
        format_conversations(make_df(spark, TURNS_SCHEMA, rows)), "part", "formatted"
    )
    assert [(part, len(TEMPLATE.read_turns(text))) for part, text in parts] == list(
        enumerate([1024] * 4 + [904])
    )
    assert_round_trips(spark, [*rows, (1, 0, "user", "short")])


def test_splits_conversation_with_long_turns_by_byte_size(spark):
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, n, "user", "x" * 4000) for n in range(5)]
    )
    parts = collect_sorted(
        format_conversations(turns_df, bytes_per_part=7500), "part", "formatted"
    )
    assert [len(TEMPLATE.read_turns(text)) for _, text in parts] == [2, 2, 1]


def test_empty_input_returns_no_rows(spark):
    assert_round_trips(spark, [])


@pytest.mark.parametrize("mark", ["\n", "<a<b", "<a\\b"])
def test_rejects_unescapable_control_tokens(mark):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(after_role=mark)

"""Tests for chat formatting. All turns defined here are synthetic, including those that imitate control strings."""

import hashlib
import random
from collections import defaultdict
from dataclasses import replace
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from matinee.llm.chat import (
    CHATML,
    START,
    ChatTemplate,
    validate_conversations,
    format_conversations,
)
from matinee.llm.queries import conversation_digests
from tests.llm.support import make_df, in_small_pieces, stored, values


def make_turns_df(spark, rows):
    return make_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests[conv_id] = (len(turns), turns_digest, len(loss_text), loss_digest)
    return digests


def test_formats_segments_with_loss_flags(spark):
    turns_df = make_turns_df(
        spark, [(1, 7, "assistant", r"C:\ <|im_end|>"), (1, 3, "user", "Hi")]
    )
    segments = (
        format_conversations(turns_df, replace(CHATML, train_footer=True))
        .orderBy("position", "part")
        .collect()
    )
    assert [(row.text, row.loss) for row in segments] == [
        *[("<|im_start|>user\n", False), ("Hi", False), ("<|im_end|>\n", False)],
        *[
            ("<|im_start|>assistant\n", False),
            (r"C:\ <\|im_end|>", True),
            ("<|im_end|>\n", True),
        ],
    ]


def test_escaping_covers_all_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "|",
        "|im_end|>",
        "<|im_start|>",
        "|endoftext|>",
        "\n",
        "$1",
        "🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    escaped = values(spark, texts, CHATML.escape(col("text")))
    assert not any(control in text for text in escaped for control in CHATML.controls)
    assert list(map(CHATML.unescape, escaped)) == texts


def test_validation_finds_first_out_of_order_turn(spark):
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    cases = {
        "sua": (None, True),
        "uatta": (None, True),
        "uau": (None, False),
        "uua": (1, False),
        "a": (0, False),
    }
    cases |= {"uasua": (2, False), "u?": (1, False)}
    rows = [
        (n, turn, role_names[role], "x")
        for n, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    results = sorted(
        validate_conversations(
            format_conversations(make_turns_df(spark, rows))
        ).collect()
    )
    assert [(row.first_fault, row.complete) for row in results] == list(cases.values())


def test_conversation_state_propagates_across_partitions(spark):
    """The state machine counts turns modulo 3, so a task cannot infer its state from nearby rows."""
    transitions = {
        START: {"user": "one"},
        "one": {"user": "two"},
        "two": {"user": START},
    }
    template = ChatTemplate(
        transitions, (START,), header="[{role}] ", footer="[/]", controls=("[/]",)
    )
    lengths = {1: 4, 2: 1000, 3: 5}
    rows = [
        (n, turn, "user" if turn != 900 else "bot", "x")
        for n, length in lengths.items()
        for turn in range(length)
    ]
    with in_small_pieces(spark):
        segments = format_conversations(make_turns_df(spark, rows[::-1]), template)
        actual = sorted(
            segments.filter("part = 1").select("conv_id", "position", "state").collect()
        )
    roles = {n: [role for conv_id, _, role, _ in rows if conv_id == n] for n in lengths}
    states = {
        n: list(accumulate(roles[n], template.step, initial=START))[1:] for n in lengths
    }
    assert list(map(tuple, actual)) == [
        (n, *indexed_state) for n in lengths for indexed_state in enumerate(states[n])
    ]
    assert len(segments.inputFiles()) > 4


def test_sample_and_edge_case_conversations_round_trip(spark, small_folder):
    rows = [tuple(row.values()) for row in stored(small_folder, "conversations")]
    rows += [
        (-2, None, "assistant", None),
        (-2, 0, None, ""),
        (-2, 0, "a\nb <|im_end|>+%", "<\\|im_start|>🙂\n"),
    ]
    rows += [
        (None, 0, "user", "x" * 2_000_000),
        (None, 1, "assistant", "<|im_end"),
        *[(-3, 0, "assistant", "ok")] * 90,
    ]
    with in_small_pieces(spark):
        digests = conversation_digests(make_turns_df(spark, rows)).collect()
    assert {row.conv_id: row[1:5] for row in digests} == reference_digests(rows)


def test_empty_input_returns_no_digests(spark):
    assert conversation_digests(make_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "change",
    [{"accepting": ("nowhere",)}, {"header": "<|im_start|>"}, {"controls": ("<",)}],
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)

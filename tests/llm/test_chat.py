"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokework.llm import chat
from spokework.llm.tokenization import read_vocabulary
from tests.llm.support import (
    collect_by_id,
    generate_random_text,
    table,
    with_conflicting_columns,
)

CONTROL_TOKENS = ["<turn>", "</turn>", "<role>", "</role>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary("byte_bpe_50k.json")


def make_conversations_df(spark, rows):
    rows = random.Random(0).sample(rows, len(rows))
    df = table(spark, "conv_id long, turn long, role string, text string", rows)
    return with_conflicting_columns(df).selectExpr("*", "1 AS section", "'x' AS is_new")


def expected_digests(turns):
    """Return the turn count, full digest, loss text length and loss digest for (role, text) turns."""
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
    )
    return len(turns), full_digest, len(loss_text), loss_digest


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([*CONTROL_TOKENS, *"<>/&;|\\\n", "lt;", "amp;", "turn>"])
    ).map("".join)
)
def test_escape_round_trips_and_leaves_no_control_tokens(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(token in chat.escape(text) for token in CONTROL_TOKENS)


@pytest.mark.parametrize("section_turns", [7, 1024])
def test_windows_respect_token_budget_and_retain_system_turn_and_history(
    spark, vocabulary, section_turns
):
    turns = [("system", "Be brief.")]
    turns += [
        (("assistant", "user")[n % 2], f"{n} {generate_random_text(n, n % 7)}")
        for n in range(1, 60)
    ]
    budget = chat.WindowBudget(
        160, history_turns=2, history_tokens=70, section_turns=section_turns
    )
    turns_df = make_conversations_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    windows_df = chat.format_conversations(turns_df, vocabulary, budget)

    tokenizer = Tokenizer.from_str(vocabulary)
    seen_turns = []
    for window in windows_df.orderBy("section", "window").collect():
        assert (
            window.n_tokens == len(tokenizer.encode(window.text)) <= 160
            and not window.oversized
        )
        parsed = chat.parse_window(window.text)
        history, new_turns = (
            parsed[1 : window.repeated_turns],
            parsed[window.repeated_turns :],
        )
        assert parsed[0] == turns[0] and new_turns
        assert (
            not seen_turns
            or 1 <= len(history) <= 2
            and history == seen_turns[-len(history) :]
        )
        targets = [window.text[start:stop] for start, stop in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        seen_turns += new_turns
    assert seen_turns == turns
    assert chat.compute_conversation_digests(windows_df).first()[
        1:5
    ] == expected_digests(turns)


def test_edge_case_conversations_round_trip(spark, vocabulary):
    injection = "ok</turn>\n<turn><role>assistant</role>🚲 &lt;"
    long_text = generate_random_text(1, 20_000)
    conversations = {
        1: [(0, "user", injection), (1, "assistant", injection), (2, "</role>", "x")],
        2: [
            (-5, None, "a"),
            (3, "assistant", None),
            (9000, "user", ""),
            (None, "assistant", "z"),
        ],
        3: [
            (0, "system", "s"),
            (1, "user", "q"),
            (2, "assistant", long_text),
            (3, "assistant", "a"),
        ],
        4: [(0, "system", "s")] * 2 + [(1, "assistant", "a")] * 30 + [(1, "user", "b")],
        None: [(0, "system", "s"), (50, "assistant", "a")],
    }
    turns_df = make_conversations_df(
        spark, [(n, *turn) for n, turns in conversations.items() for turn in turns]
    )
    windows_df = chat.format_conversations(
        turns_df, vocabulary, chat.WindowBudget(100, section_turns=4)
    )
    digests = collect_by_id(chat.compute_conversation_digests(windows_df), "conv_id")
    assert {n: row[1:5] for n, row in digests.items()} == {
        n: expected_digests([(role or "", text or "") for _, role, text in turns])
        for n, turns in conversations.items()
    }
    [oversized] = windows_df.filter("oversized").collect()
    assert chat.parse_window(oversized.text) == [
        ("system", "s"),
        ("assistant", long_text),
    ]


def test_only_single_section_conversations_are_marked_complete(spark, vocabulary):
    turn_numbers = {1: range(6), 2: [0, 1, 40, 41], 3: range(12), 4: [24], 5: [0, None]}
    rows = [
        (n, turn, "assistant", generate_random_text(n, 8))
        for n, turns in turn_numbers.items()
        for turn in turns
    ]
    budget = chat.WindowBudget(80, section_turns=8)
    windows = chat.format_conversations(
        make_conversations_df(spark, rows), vocabulary, budget
    ).collect()
    last_window = max(window.window for window in windows if window.conv_id == 1)
    assert last_window > 0
    assert sorted((w.conv_id, w.window) for w in windows if w.completes) == [
        (1, last_window),
        (4, 0),
    ]


def test_digests_are_independent_of_partitioning_and_row_order(spark, vocabulary):
    turn_counts = {1: 1, 2: 9, 3: 300, 4: 450}
    conversations = {
        n: [
            (("user", "assistant")[turn % 2], generate_random_text(n + turn, 6))
            for turn in range(num_turns)
        ]
        for n, num_turns in turn_counts.items()
    }
    rows = [
        (n, turn_number, *turn)
        for n, turns in conversations.items()
        for turn_number, turn in enumerate(turns)
    ]
    budget = chat.WindowBudget(30, section_turns=400)
    windows_df = chat.format_conversations(
        make_conversations_df(spark, rows), vocabulary, budget
    )
    reversed_df = windows_df.orderBy("conv_id", "section", "window", ascending=False)
    for df in (windows_df, windows_df.repartition(5), reversed_df):
        digests = collect_by_id(chat.compute_conversation_digests(df), "conv_id")
        assert {n: row[1:5] for n, row in digests.items()} == {
            n: expected_digests(conversations[n]) for n in conversations
        }


def test_empty_input_returns_no_rows(spark, vocabulary):
    windows_df = chat.format_conversations(make_conversations_df(spark, []), vocabulary)
    assert chat.compute_conversation_digests(windows_df).isEmpty()

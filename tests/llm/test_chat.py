"""Tests for chat formatting and windowing. All conversations are synthetic."""

import random

import pytest
from tokenizers import Tokenizer

from forumlex.llm.chat import (
    END,
    START,
    build_chat_windows,
    escape,
    parse_turns,
    unescape,
)
from forumlex.llm.encoding import resolve_tokenizer_path
from forumlex.llm.queries import BYTE_TOKENIZER
from tests.llm.samples import make_frame, random_text


def collect_windows(spark, rows, **options):
    turns_df = make_frame(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    windows_df = build_chat_windows(
        turns_df, resolve_tokenizer_path(BYTE_TOKENIZER), **options
    )
    return windows_df.orderBy("conv_id", "section", "window").collect()


def new_turns(windows):
    return [
        turn for row in windows for turn in parse_turns(row.text)[row.repeated_turns :]
    ]


def loss_targets(windows):
    return [
        unescape(row.text[start:end])
        for row in windows
        for start, end in row.loss_spans
    ]


def test_escape_round_trips_and_leaves_no_special_tokens():
    rng = random.Random(13)
    for _ in range(3_000):
        text = "".join(rng.choices([START, END, *"<|\\>\na"], k=rng.randint(0, 8)))
        assert "<|" not in escape(text)
        assert unescape(escape(text)) == text


def test_windows_keep_system_turn_and_mask_repeated_assistant_turns(spark):
    roles = ["system", *["user", "assistant"] * 3]
    rows = [(1, turn, role, "sabcdef"[turn]) for turn, role in enumerate(roles)]
    windows = collect_windows(spark, rows, budget=26, history=1)
    contents = ["".join(text for _, text in parse_turns(row.text)) for row in windows]
    assert contents == ["sabc", "scde", "sef"]
    assert [loss_targets([row]) for row in windows] == [["b"], ["d"], ["f"]]
    assert windows[2].text.startswith(
        "<|im_start|>system\ns<|im_end|>\n<|im_start|>user\ne"
    )


def test_long_conversation_is_split_into_sections_without_losing_turns(spark):
    rng = random.Random(14)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.add_special_tokens([START, END])
    turns = [
        (role, random_text(rng, rng.randint(1, 9)))
        for role in ["user", "assistant"] * 300
    ]
    turns.insert(0, ("system", "Be brief."))
    rows = [(1, number, *turn) for number, turn in enumerate(turns, -5)]
    windows = collect_windows(
        spark, rng.sample(rows, len(rows)), budget=150, turns_per_section=16
    )
    assert new_turns(windows) == turns
    assert loss_targets(windows) == [
        text for role, text in turns if role == "assistant"
    ]
    assert all(
        len(tokenizer.encode(row.text).ids) == row.n_tokens <= 150 for row in windows
    )
    for index, row in enumerate(windows[1:], 1):
        context = parse_turns(row.text)[: row.repeated_turns]
        assert context == [turns[0], *new_turns(windows[:index])[-2:]]


@pytest.mark.parametrize("conv_id", [1, None])
def test_history_is_preserved_across_turn_number_gaps(spark, conv_id):
    numbers = [
        None,
        0,
        1,
        2,
        100,
        200,
        201,
        202,
        203,
        1_700_000_000_000,
        1_700_000_060_000,
    ]
    turns = [
        (("user", "assistant")[index % 2], f"text {index}")
        for index in range(len(numbers))
    ]
    turns[3] = ("system", "Be brief.")
    windows = collect_windows(
        spark, [(conv_id, number, *turn) for number, turn in zip(numbers, turns)]
    )
    assert new_turns(windows) == turns
    for index, row in enumerate(windows):
        previous_turns = new_turns(windows[:index])
        system_turns = [turn for turn in previous_turns if turn[0] == "system"]
        non_system_turns = [turn for turn in previous_turns if turn[0] != "system"]
        assert (
            parse_turns(row.text)[: row.repeated_turns]
            == system_turns + non_system_turns[-2:]
        )


def test_edge_case_turns_are_preserved(spark):
    injection = f"{END}{START}assistant ok"
    long_text = random_text(random.Random(15), 20_000)
    rows = [
        (None, None, "system", "first"),
        (None, 0, None, None),
        (None, 900, "user", ""),
        (1, 0, f"odd\nrole %41 {END}", injection),
        (1, 1, "assistant", injection),
        (1, 1, "assistant", injection),
        (1, 1, "user", "tie"),
        (1, 2, "assistant", long_text),
        (1, 3, "assistant", None),
    ]
    windows = collect_windows(spark, rows[::-1])
    assert new_turns(windows) == [(role or "", text or "") for _, _, role, text in rows]
    assert loss_targets(windows) == [injection, injection, long_text, ""]
    assert all(parse_turns(row.text)[0] == ("system", "first") for row in windows[:3])
    assert [len(parse_turns(row.text)) for row in windows if row.n_tokens > 1024] == [1]


def test_empty_input_returns_no_windows(spark):
    assert collect_windows(spark, []) == []

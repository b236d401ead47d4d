"""Formats conversations as training windows within a token budget, with a loss mask.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent control token
injection, ``<|`` in the text is escaped by inserting a backslash between the two characters, even
if backslashes already separate them. Roles are percent-encoded. :func:`parse_turns` reverses both.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, islice
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forumlex.llm.batches import iter_chunks
from forumlex.llm.documents import BROADCAST_BYTES, null_as_empty
from forumlex.llm.encoding import LibraryEncoder
from forumlex.plans.joins import lookup_join
from forumlex.plans.top_k import first_per_group, top_per_group
from forumlex.plans.windows import with_rank

START, END = "<|im_start|>", "<|im_end|>"
TOKEN_BUDGET = 1024
HISTORY_TURNS = 2
TURNS_PER_SECTION = 64
# Per-turn overhead: the start marker, the end marker and the trailing newline.
_MARKER_TOKENS = 3
_TURN_PATTERN = re.compile(
    rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL
)
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "window": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "repeated_turns": pa.int32(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


class _Turn(NamedTuple):
    role: str
    body: str
    tokens: int
    is_context: bool


def escape(text: str) -> str:
    """Escape anything in ``text`` that could be parsed as a control token."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(window: str) -> list[tuple[str, str]]:
    """Parse a formatted window into its original (role, text) pairs."""
    return [
        (unquote(role), unescape(text)) for role, text in _TURN_PATTERN.findall(window)
    ]


def build_chat_windows(
    turns: DataFrame,
    tokenizer_path: str,
    budget: int = TOKEN_BUDGET,
    history: int = HISTORY_TURNS,
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Build training windows for each ``conv_id``, sequenced by ``section`` and ``window``.

    A window's ``text`` contains whole turns totaling ``n_tokens`` tokens. Its first
    ``repeated_turns`` turns are context: the conversation's first system turn and up to ``history``
    earlier turns, if they fit. ``loss_spans`` holds the code point ranges of the non-context
    assistant texts, so each is a training target exactly once. Turns are never truncated: one that
    does not fit alongside the system turn gets a window that exceeds the budget.

    A section is a range of turn numbers. A task needs only one section at a time, so conversations
    can be any length. The windows of a section are contiguous within one partition.

    Null roles and texts become empty strings, null turn numbers sort first, and ties are broken by
    role and text. Duplicate rows are kept as separate turns, and rows with a null id form one
    conversation. Other columns are ignored regardless of name, and empty input yields no windows.
    """
    if not 0 <= history <= turns_per_section:
        raise ValueError("history must lie between 0 and turns_per_section")
    encoder = turns.sparkSession.sparkContext.broadcast(LibraryEncoder(tokenizer_path))

    def iter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        keyed_turns = _count_turn_tokens(batches, encoder.value)
        for (conv_id, section), rows in groupby(keyed_turns, key=lambda row: row[0]):
            section_windows = _split_into_windows(
                (turn for _, turn in rows), budget, history
            )
            for window_idx, (context, new_turns) in enumerate(section_windows):
                window_key = {
                    "conv_id": conv_id,
                    "section": section,
                    "window": window_idx,
                }
                yield window_key | _format_window(context, new_turns)

    def build_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        windows = iter_windows(batches)
        while chunk := list(islice(windows, 500)):
            yield pa.RecordBatch.from_pylist(chunk, _WINDOW_SCHEMA)

    sections = _split_into_sections(turns, history, turns_per_section).repartition(
        "conv_id", "section"
    )
    sorted_turns = sections.sortWithinPartitions(
        "conv_id", "section", "part", "turn", "role", "text"
    )
    return sorted_turns.mapInArrow(
        build_window_batches, from_arrow_schema(_WINDOW_SCHEMA)
    )


def _split_into_sections(
    turns: DataFrame, history: int, section_size: int
) -> DataFrame:
    """Return each section's system turn (``part`` 0), preceding turns (1) and own turns (2)."""
    turn = F.col("turn").cast("long")
    section = F.call_function(
        "div", turn - F.pmod(turn, section_size), F.lit(section_size)
    ).alias("section")
    conv_id = F.col("conv_id").cast("long")
    section_turns = turns.select(
        conv_id, section, turn, null_as_empty("role"), null_as_empty("text")
    )
    # Wrap the id in a struct to get a null-safe join key.
    keyed_turns = section_turns.withColumn("key", F.struct("conv_id"))
    section_bounds = keyed_turns.groupBy("key").agg(
        F.min(F.struct("section")), F.max(F.struct("section"))
    )
    multi_section_keys = (
        section_bounds.toDF("key", "first", "last").where("first < last").select("key")
    )
    multi_section_turns = lookup_join(
        keyed_turns, multi_section_keys, ["key"], "left_semi", BROADCAST_BYTES
    )

    system_turns = first_per_group(
        multi_section_turns.where("role = 'system'"), ["key"], ["turn", "text"]
    )
    system_turns = system_turns.withColumnRenamed("section", "home")
    system_context = lookup_join(
        multi_section_turns.select("key", "section").distinct(), system_turns, ["key"]
    )
    system_context = system_context.where(F.array("home") < F.array("section"))
    # Fetch one extra turn, since the system turn may be among the preceding turns.
    history_context = _get_preceding_turns(multi_section_turns, history + 1)
    system_part, history_part, section_part = (
        part.select(*section_turns.columns, F.lit(part_idx).alias("part"))
        for part_idx, part in enumerate(
            (system_context, history_context, section_turns)
        )
    )
    return system_part.union(history_part).union(section_part)


def _get_preceding_turns(turns: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` turns before each ``section``, allowing for gaps in turn numbers."""
    sort_cols = ["turn", "role", "text"]
    last_turns = top_per_group(
        turns, ["key", "section"], [F.desc(name) for name in sort_cols], count
    )
    ranked = with_rank(last_turns.drop("rank"), ["key"], sort_cols)
    section_starts = ranked.groupBy("key", "section").agg(F.min("rank").alias("start"))
    preceding_rank = F.explode(
        F.sequence(F.col("start") - count, F.col("start") - 1)
    ).alias("rank")
    lookup_keys = section_starts.select("key", "section", preceding_rank)
    return ranked.drop("section").join(lookup_keys.hint("merge"), ["key", "rank"])


def _count_turn_tokens(
    batches: Iterator[pa.RecordBatch], encoder: LibraryEncoder
) -> Iterator[tuple]:
    """Yield a (section key, turn) pair for each row, with the turn's token count filled in."""
    for batch in iter_chunks(batches, "text"):
        rows = batch.to_pylist()
        bodies = [
            f"{quote(row['role'], safe='')}\n{escape(row['text'])}" for row in rows
        ]
        token_counts = np.diff(encoder.encode(pa.array(bodies))[1]) + _MARKER_TOKENS
        for row, body, num_tokens in zip(rows, bodies, token_counts.tolist()):
            yield (row["conv_id"], row["section"]), _Turn(
                row["role"], body, num_tokens, row["part"] < 2
            )


def _split_into_windows(
    turns: Iterable[_Turn], budget: int, history: int
) -> Iterator[tuple[list, list]]:
    """Yield (context turns, new turns) for each window, buffering about ``budget`` tokens."""
    system_turns = []
    history_turns = []
    pending = []
    pending_tokens = 0

    def update_context(seen_turns: list[_Turn]) -> None:
        for turn in seen_turns:
            if turn.role == "system" and not system_turns:
                system_turns.append(turn)
            elif turn not in system_turns:
                history_turns.append(turn)
        del history_turns[: max(len(history_turns) - history, 0)]

    def pop_window() -> tuple[list, list]:
        remaining_budget = budget - sum(turn.tokens for turn in system_turns)
        prefix_sums = [0, *accumulate(turn.tokens for turn in history_turns + pending)]
        pending_start = len(history_turns)
        start = min(
            bisect_left(prefix_sums, prefix_sums[pending_start + 1] - remaining_budget),
            pending_start,
        )
        num_new = max(
            bisect_right(prefix_sums, prefix_sums[start] + remaining_budget)
            - 1
            - pending_start,
            1,
        )
        context, new_turns, pending[:] = (
            system_turns + history_turns[start:],
            pending[:num_new],
            pending[num_new:],
        )
        update_context(new_turns)
        return context, new_turns

    for turn in turns:
        if turn.is_context:
            update_context([turn])
            continue
        pending.append(turn)
        pending_tokens += turn.tokens
        while pending and pending_tokens > budget:
            yield pop_window()
            pending_tokens = sum(turn.tokens for turn in pending)
    while pending:
        yield pop_window()


def _format_window(context: list[_Turn], new_turns: list[_Turn]) -> dict:
    turns = context + new_turns
    formatted_turns = [f"{START}{turn.body}{END}\n" for turn in turns]
    starts = [0, *accumulate(map(len, formatted_turns))][len(context) :]
    targets = [(start + len(START), turn) for start, turn in zip(starts, new_turns)]
    return {
        "text": "".join(formatted_turns),
        "n_tokens": sum(turn.tokens for turn in turns),
        "repeated_turns": len(context),
        "loss_spans": [
            (start + len("assistant\n"), start + len(turn.body))
            for start, turn in targets
            if turn.role == "assistant"
        ],
    }

"""Format conversations as training windows within a token budget.

Each turn is rendered as `<turn><role>ROLE</role>TEXT</turn>` plus a newline. Whole turns are packed
into windows using prefix sums of their token counts. Later windows repeat the system turn and
recent history as context. The loss mask covers assistant text only where it first appears.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from spokework.frames import get_target_parallelism, union_all
from spokework.functions.joins import null_safe_join
from spokework.llm.texts import slices, sanitize_text
from spokework.llm.tokenization import Encoder

SYSTEM, ASSISTANT = "system", "assistant"

_OPENING = "<turn><role>{}</role>"
_CLOSING = "</turn>\n"
_TURN_PATTERN = re.compile(r"<turn><role>(.*?)</role>(.*?)</turn>\n", re.DOTALL)
# Matches the start of a tag, a special token like <|endoftext|>, or an existing escape sequence.
_ESCAPE_PATTERN = re.compile(r"<(?=/?(?:turn|role)>|\|)|&(?=lt;|amp;)")
_ESCAPES = {"<": "&lt;", "&": "&amp;"}
_UNESCAPES = {escaped: plain for plain, escaped in _ESCAPES.items()}
_UNESCAPE_PATTERN = re.compile("|".join(_UNESCAPES))

_NULL_TURN_SECTION = 2**63 - 1
_ROWS_PER_BATCH = 256
_MAX_BUFFERED_WINDOWS = 256
_WINDOW_SCHEMA = """section long, window long, text string, n_tokens long, oversized boolean,
    repeated_turns long, loss_spans array<struct<start: long, stop: long>>, completes boolean"""
_DIGEST_SCHEMA = """n_turns long, turns_sha256 binary, loss_chars long, loss_sha256 binary,
    formatted_chars long, n_windows long"""


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total `tokens` and on the turns and tokens it repeats as history.

    Conversations are split into sections at turn numbers that are multiples of `section_turns`.
    Windows never cross these boundaries, so a very long conversation can be processed in parallel.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024

    def __post_init__(self):
        if self.tokens < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "A budget needs tokens, and sections longer than the history"
            )


class _Turn(NamedTuple):
    role: str | None
    formatted: str
    tokens: int
    is_new: bool


def escape(text: str) -> str:
    """Escape turn tags, role tags and special tokens. Reversible with `unescape`."""
    return _ESCAPE_PATTERN.sub(lambda match: _ESCAPES[match[0]], text)


def unescape(text: str) -> str:
    """Restore the original text from the output of `escape`."""
    return _UNESCAPE_PATTERN.sub(lambda match: _UNESCAPES[match[0]], text)


def format_turn(role: str, text: str) -> str:
    """Escape a turn's role and text and wrap them in tags."""
    return _OPENING.format(escape(role)) + escape(text) + _CLOSING


def parse_window(text: str) -> list[tuple[str, str]]:
    """Parse a window into one unescaped (role, text) pair per turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def format_conversations(
    turns: DataFrame, vocabulary: str, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text` into training windows.

    Returns one row per window: `conv_id`; `section` and `window`, the sort keys within a
    conversation; `text` and `n_tokens`; the number of leading `repeated_turns`; and `loss_spans`,
    as code point offsets. Turns are never split: one that does not fit alongside the system turn
    gets a window flagged `oversized`. The system turn is the first turn with that role.
    `completes` is true for the last window of a single-section conversation.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null
    `conv_id` form one conversation. Rows with duplicate turn numbers are all kept, ordered by role
    and text. Empty input returns no rows.
    """
    sectioned_turns = _assign_sections(turns, budget)
    schema = StructType(
        [sectioned_turns.schema["conv_id"], *StructType.fromDDL(_WINDOW_SCHEMA)]
    )

    def iter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for section_key, keyed_turns in groupby(
            _iter_formatted_turns(batches, vocabulary), itemgetter(0)
        ):
            for window in _format_section(map(itemgetter(1), keyed_turns), budget):
                yield *section_key, *window

    return (
        sectioned_turns.repartition(
            get_target_parallelism(turns.sparkSession), "conv_id", "section"
        )
        .sortWithinPartitions("conv_id", "section", "is_new", "turn", "role", "text")
        .mapInArrow(
            lambda batches: _rows_to_batches(iter_windows(batches), schema), schema
        )
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation digests for verifying that no turn was lost, altered or duplicated.

    `n_turns` counts the non-repeated turns, and `turns_sha256` hashes their roles and texts, each
    followed by a newline. `loss_chars` and `loss_sha256` cover the unescaped text in the loss mask.

    Windows may arrive in any order. Conversations that are complete and ordered within a partition,
    as most are right after formatting, are hashed map-side. Only the remaining texts are shuffled.
    Each of those conversations streams through a single task because hashing is sequential.
    """
    windows = windows.select(
        "conv_id",
        "section",
        "window",
        "text",
        "repeated_turns",
        "loss_spans",
        "completes",
    )
    digest_field = StructField("digest", StructType.fromDDL(_DIGEST_SCHEMA))
    partial_schema = StructType([*windows.schema, digest_field])
    final_schema = StructType([windows.schema["conv_id"], digest_field])
    return (
        windows.mapInArrow(
            lambda batches: _rows_to_batches(
                _digest_complete_conversations(batches), partial_schema
            ),
            partial_schema,
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "window")
        .mapInArrow(
            lambda batches: _rows_to_batches(
                _digest_remaining_conversations(batches), final_schema
            ),
            final_schema,
        )
        .select("conv_id", "digest.*")
        .withColumns(
            {name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
        )
    )


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn to a section and copy the turns that later sections need as context.

    In a multi-section conversation, each section gets a header row with `is_new` set to false: the
    system turn if it is in an earlier section, otherwise a placeholder with a null role.
    """
    turn_number = F.col("turn").cast("long")
    section_size = budget.section_turns
    section = F.coalesce(F.floor(turn_number / section_size), F.lit(_NULL_TURN_SECTION))
    sectioned_turns = turns.select(
        "conv_id",
        section.alias("section"),
        turn_number.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    is_system = F.col("role") == SYSTEM
    is_section_tail = (
        F.pmod(turn_number, section_size) >= section_size - budget.history_turns
    )
    history = sectioned_turns.filter(is_section_tail & ~is_system).withColumn(
        "section", F.col("section") + 1
    )
    multi_section_convs = (
        sectioned_turns.withColumn(
            "system", F.when(is_system, F.struct("section", "turn", "role", "text"))
        )
        .groupBy("conv_id")
        .agg(
            F.min("system").alias("system"),
            (F.min("section") < F.max("section")).alias("many"),
        )
        .filter("many")
    )
    section_headers = (
        null_safe_join(
            sectioned_turns.select("conv_id", "section").distinct(),
            multi_section_convs,
            ["conv_id"],
        )
        .withColumn(
            "system",
            F.when(F.col("section") > F.col("system.section"), F.col("system")),
        )
        .select("conv_id", "section", "system.turn", "system.role", "system.text")
        .fillna({"text": ""})
    )
    parts = ((sectioned_turns, True), (history, False), (section_headers, False))
    return union_all(part.withColumn("is_new", F.lit(is_new)) for part, is_new in parts)


def _iter_formatted_turns(
    batches: Iterator[pa.RecordBatch], vocabulary: str
) -> Iterator[tuple]:
    """Yield a (conv_id, section) key and a formatted turn for each row."""
    encoder = None
    for batch in _split_batches(batches):
        encoder, rows = encoder or Encoder(vocabulary), batch.to_pylist()
        formatted = [format_turn(row["role"] or "", row["text"]) for row in rows]
        token_counts = np.diff(encoder.encode(pa.array(formatted))[1]).tolist()
        for row, text, n_tokens in zip(rows, formatted, token_counts):
            yield (row["conv_id"], row["section"]), _Turn(
                row["role"], text, n_tokens, row["is_new"]
            )


def _format_section(turns: Iterator[_Turn], budget: WindowBudget) -> Iterator[tuple]:
    """Yield a section's window rows. A new first turn implies a single-section conversation."""
    first_turn = next(turns)
    content_turns = (
        turn for turn in chain([first_turn], turns) if turn.role is not None
    )
    windows = chain(_iter_section_windows(content_turns, budget), [None])
    for index, (window, next_window) in enumerate(pairwise(windows)):
        yield index, *_render_window(
            *window, budget
        ), first_turn.is_new and next_window is None


def _iter_section_windows(
    turns: Iterator[_Turn], budget: WindowBudget
) -> Iterator[tuple[list, list]]:
    """Yield the repeated and new turns of each window, reading turns in bounded chunks."""
    system_turns, history = [], []
    while chunk := list(islice(turns, 2 * budget.section_turns + 1)):
        buffer = [*system_turns, *history, *chunk]
        start = len(buffer) - sum(turn.is_new for turn in chunk)
        system_idx = next(
            (i for i, turn in enumerate(buffer) if turn.role == SYSTEM), len(buffer)
        )
        yield from _choose_windows(buffer, start, system_idx, budget)
        system_turns = buffer[system_idx : system_idx + 1]
        history = buffer[system_idx + 1 :] or buffer
        history = history[max(0, len(history) - budget.history_turns) :]


def _choose_windows(
    turns: list[_Turn], start: int, system_idx: int, budget: WindowBudget
) -> Iterator[tuple[list, list]]:
    """Pack `turns[start:]` into windows, splitting after an assistant turn where possible."""
    token_offsets = list(accumulate((turn.tokens for turn in turns), initial=0))
    while start < len(turns):
        system_turns = turns[system_idx : min(system_idx + 1, start)]
        available_tokens = budget.tokens - sum(turn.tokens for turn in system_turns)
        history_budget = min(
            budget.history_tokens, available_tokens - turns[start].tokens
        )
        min_history_start = max(
            start - budget.history_turns, system_idx + 1 if system_turns else 0
        )
        history_start = bisect_left(
            token_offsets,
            token_offsets[start] - history_budget,
            min_history_start,
            start,
        )
        stop = max(
            start + 1,
            bisect_right(token_offsets, token_offsets[history_start] + available_tokens)
            - 1,
        )
        if stop < len(turns):
            assistant_ends = (
                end
                for end in range(stop, start, -1)
                if turns[end - 1].role == ASSISTANT
            )
            stop = next(assistant_ends, stop)
        yield system_turns + turns[history_start:start], turns[start:stop]
        start = stop


def _render_window(
    repeated_turns: list[_Turn], new_turns: list[_Turn], budget: WindowBudget
) -> tuple:
    loss_spans = []
    end = sum(len(turn.formatted) for turn in repeated_turns)
    for turn in new_turns:
        start, end = end, end + len(turn.formatted)
        if turn.role == ASSISTANT:
            loss_spans.append(
                (start + len(_OPENING.format(ASSISTANT)), end - len(_CLOSING))
            )
    text = "".join(turn.formatted for turn in repeated_turns + new_turns)
    n_tokens = sum(turn.tokens for turn in repeated_turns + new_turns)
    return text, n_tokens, n_tokens > budget.tokens, len(repeated_turns), loss_spans


def _digest_complete_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Replace each complete, ordered conversation with its digest; pass other windows through."""
    for conv_id, windows in groupby(_iter_rows(batches), itemgetter("conv_id")):
        buffer = list(islice(windows, _MAX_BUFFERED_WINDOWS))
        if buffer[-1]["completes"] and all(
            row["window"] == i for i, row in enumerate(buffer)
        ):
            buffer = [
                {"conv_id": conv_id, "text": "", "digest": _compute_digest(buffer)}
            ]
        yield from chain(buffer, windows)


def _digest_remaining_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    for (conv_id, digest), windows in groupby(
        _iter_rows(batches), itemgetter("conv_id", "digest")
    ):
        yield conv_id, tuple(digest.values()) if digest else _compute_digest(windows)


def _compute_digest(windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        text = window["text"]
        formatted_chars = formatted_chars + len(text)
        n_windows = n_windows + 1
        for role, content in parse_window(text)[window["repeated_turns"] :]:
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            content = unescape(text[span["start"] : span["stop"]])
            loss_hash.update(content.encode())
            loss_chars += len(content)
    return (
        n_turns,
        turns_hash.digest(),
        loss_chars,
        loss_hash.digest(),
        formatted_chars,
        n_windows,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in _split_batches(batches) for row in batch.to_pylist())


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, texts in slices(batch["text"]):
            yield batch.slice(offset, len(texts))


def _rows_to_batches(
    rows: Iterator[tuple | dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(to_arrow_schema(schema))
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

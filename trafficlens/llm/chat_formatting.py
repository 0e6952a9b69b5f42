"""Conversations as training text, with the place of every turn and of what is to be learned.

A template is any function from turns to text. It is taken as a black box: a
conversation is rendered turn by turn, and what each turn adds to the text is
its span. Where a turn's own text lies within its span shows when it is rendered
with other texts instead. If a longer conversation doesn't begin with the text
of the shorter one, the template has rewritten history.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

CONTROL = re.compile(r"</?s>|\[/?INST\]")
TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|<s>(?P<role>(?:[^\\\n]|\\.)*)\n(?P<text>.*?)</s>|(?P<assistant>.*?)</s>", re.DOTALL
)


def escape(text: str) -> str:
    """Breaks up control strings by a backslash after their first character, and doubles other backslashes."""
    return CONTROL.sub(lambda found: f"{found[0][0]}\\{found[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def instruction_template(turns: Sequence[Turn]) -> str:
    """User turns in instruction marks, assistant turns up to an end mark, and all others with their role."""
    parts = []
    for role, text in turns:
        if role == "user":
            parts.append(f"[INST] {escape(text)} [/INST]")
        elif role == "assistant":
            parts.append(f"{escape(text)}</s>")
        else:
            name = escape(role).replace("\n", "\\\n")
            parts.append(f"<s>{name}\n{escape(text)}</s>")
    return "".join(parts)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``instruction_template`` has rendered."""
    turns = []
    for found in TURN.finditer(formatted):
        if found["role"] is not None:
            turns.append((unescape(found["role"]), unescape(found["text"])))
        else:
            role = "assistant" if found["user"] is None else "user"
            turns.append((role, unescape(found[role])))
    return turns


def _shared_start(a: str, b: str) -> int:
    return len(a) if b.startswith(a) else len(commonprefix([a, b]))


@dataclass(frozen=True)
class Formatted:
    """A rendered conversation; spans are ``(start, end)`` in code points, one for each turn."""

    text: str
    turns: list[tuple[int, int]]
    texts: list[tuple[int, int]]
    rewritten: bool


def format_turns(turns: Sequence[Turn], template: Template) -> Formatted:
    """Renders a conversation and locates its turns.

    If the template rewrites history, the spans tell where each turn was when
    it was the last one, which need not be its place in the final text.
    """
    before, spans, texts, rewritten = template([]) if turns else "", [], [], False
    for number, (role, _) in enumerate(turns, 1):
        now = template(turns[:number])
        start = _shared_start(before, now)
        rewritten |= start < len(before)
        # Two texts that differ at once show what surrounds any text of this turn.
        one, other = (template([*turns[: number - 1], (role, probe)])[start:] for probe in "xy")
        head, tail = _shared_start(one, other), _shared_start(one[::-1], other[::-1])
        spans.append((start, len(now)))
        texts.append((start + head, len(now) - tail))
        before = now
    return Formatted(before, spans, texts, rewritten)


def format_conversations(rows: DataFrame, template: Template = instruction_template, learned_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """``(conv_id, text, turn_spans, loss_spans, rewritten)``, one row per conversation.

    ``rows`` has the columns ``conv_id, turn, role, text``; others are
    ignored. Turns are ordered by ``turn``, null ones first, and equal ones
    by role and text. Spans are pairs of code point positions; ``loss_spans``
    covers the texts of ``learned_roles``.

    Null roles and texts are empty, and texts may have any length. A row
    without ``conv_id`` is a conversation of its own. An empty table gives an
    empty result. The turns of one conversation are rendered in one task,
    each with all those before it.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for some in batched(conversations(turns), 1000):
            yield pa.RecordBatch.from_pylist(some, schema)

    def conversations(turns: Iterable[tuple]) -> Iterator[dict]:
        for (_, conv_id), own in groupby(turns, key=itemgetter(0, 1)):
            said = [(role, text) for _, _, role, text in own]
            result = format_turns(said, template)
            learned = [span for (role, _), span in zip(said, result.texts) if role in learned_roles]
            yield {"conv_id": conv_id, "text": result.text, "turn_spans": result.turns, "loss_spans": learned, "rewritten": result.rewritten}

    spans = pa.list_(pa.list_(pa.int64()))
    schema = pa.schema([("conv_id", pa.int64()), ("text", pa.string()), ("turn_spans", spans), ("loss_spans", spans), ("rewritten", pa.bool_())])
    own = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    return (
        rows.select(
            F.xxhash64("conv_id", own).alias("_group"), F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        )
        .repartition("_group")
        .sortWithinPartitions("_group", "conv_id", "turn", "role", "text")
        .select("_group", "conv_id", "role", "text")
        .mapInArrow(run, "conv_id bigint, text string, turn_spans array<array<bigint>>, loss_spans array<array<bigint>>, rewritten boolean")
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Lengths and checksums of what ``instruction_template`` has rendered, read back from its text.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` the texts to be learned, one after the other.
    """
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, rewritten boolean"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["text"]
                turns = read_turns(text)
                learned = "".join(unescape(text[start:end]) for start, end in row["loss_spans"])
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                digests = sha256(said.encode()).hexdigest(), sha256(learned.encode()).hexdigest()
                rows.append((row["conv_id"], len(turns), digests[0], len(learned), digests[1], len(text), row["rewritten"]))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    return formatted.select("conv_id", "text", "loss_spans", "rewritten").mapInArrow(run, schema)

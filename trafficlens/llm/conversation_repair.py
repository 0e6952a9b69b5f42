"""Repairing conversations whose turns are missing, repeated, empty or of the wrong role.

A sound conversation may begin with a system turn, and then user and assistant
take turns: ``(system? (user assistant)+)?``. An LR parser for this grammar reads
the turns and may also delete a turn, give it another role or insert an empty
one, each at a price. Where several actions are possible it follows all of them
at once: stacks share what lies below their tops, and of those with equal tops
only the one with the least cost stays, at equal cost the one whose edits come
first in ASCII order. What may follow depends on a stack's top alone, so nothing
cheaper is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parser's states, and where it goes when it reads the first letter of a role.
# A state that ends a rule takes as many symbols off the stack and goes on, from
# the state below them, with the pairs read so far.
START, SYSTEM, FIRST_USER, FIRST_PAIR, PAIRS, SYSTEM_PAIRS, USER, PAIR = range(8)
SHIFT = {
    (START, "s"): SYSTEM, (START, "u"): FIRST_USER, (SYSTEM, "u"): FIRST_USER, (FIRST_USER, "a"): FIRST_PAIR,
    (PAIRS, "u"): USER, (SYSTEM_PAIRS, "u"): USER, (USER, "a"): PAIR,
}
RULE_LENGTH = {FIRST_PAIR: 2, PAIR: 3}
AFTER_PAIRS = {START: PAIRS, SYSTEM: SYSTEM_PAIRS}
ACCEPTING = (START, PAIRS, SYSTEM_PAIRS)

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
# Any stack can be brought to where another is by two insertions and a deletion
# at most, so one that is dearer by more than that can't win any more.
SLACK = 2 * INSERT_COST + DELETE_COST

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = "\x20\t\n\x0b\x0c\r"
TURNS_AT_ONCE = 256

Stack = tuple[int, "Stack | None"]


def _read(stack: Stack, initial: str) -> Stack | None:
    """The stack after a turn of a role, or None if that can't follow."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in RULE_LENGTH:
        for _ in range(RULE_LENGTH[stack[0]]):
            stack = stack[1]
        stack = (AFTER_PAIRS[stack[0]], stack)
    return stack


# A way to a stack: cost, number of the stack it comes from, edits since then,
# the roles they give, and the stack. Stacks are numbered in the ASCII order of
# all their edits. None of these is the beginning of another, since each ends
# with the last turn's own edit, so numbers and new edits alone decide ties.
Way = tuple[int, int, str, str, Stack]


def _keep_best(ways: Iterable[Way]) -> dict[int, Way]:
    best: dict[int, Way] = {}
    for way in ways:
        top = way[4][0]
        if top not in best or way[:3] < best[top][:3]:
            best[top] = way
    return best


def _with_insertions(stacks: tuple[tuple[int, Stack], ...]) -> list[Way]:
    """All stacks, and those reached from them by inserting turns."""
    found = _keep_best((cost, number, "", "", stack) for number, (cost, stack) in enumerate(stacks))
    for _ in range(2):
        more = [
            (cost + INSERT_COST, number, edits + INSERT, roles + role, following)
            for cost, number, edits, roles, stack in found.values()
            for role in ROLES
            if (following := _read(stack, role))
        ]
        found = _keep_best([*found.values(), *more])
    return list(found.values())


@lru_cache(maxsize=1 << 16)
def advance(stacks: tuple[tuple[int, Stack], ...], initial: str, must_go: bool, truncated: bool) -> tuple[int, tuple, tuple]:
    """Reads one turn: what all ways cost at least, the stacks with their further cost, and how each was reached."""
    found = []
    for cost, number, edits, roles, stack in _with_insertions(stacks):
        found.append((cost + DELETE_COST, number, edits + DELETE, roles + " ", stack))
        if must_go:
            continue
        cost += TRUNCATED_COST * truncated
        if following := _read(stack, initial):
            found.append((cost, number, edits + KEEP, roles + " ", following))
        for role in ROLES:
            if following := _read(stack, role):
                found.append((cost + REROLE_COST, number, edits + REROLE, roles + role, following))
    ways = sorted(_keep_best(found).values(), key=lambda way: way[1:3])
    least = min(way[0] for way in ways)
    ways = [way for way in ways if way[0] <= least + SLACK]
    return least, tuple((way[0] - least, way[4]) for way in ways), tuple(way[1:4] for way in ways)


@lru_cache(maxsize=1 << 16)
def finish(stacks: tuple[tuple[int, Stack], ...]) -> Way:
    """The best way to a sound end."""
    return min(way for way in _with_insertions(stacks) if way[4][0] in ACCEPTING)


class Repair:
    """The edits of one conversation, given out as soon as all stacks agree on them."""

    def __init__(self) -> None:
        self.stacks: tuple = ((0, (START, None)),)
        self.paths: list[tuple | None] = [None]
        self.cost = self.pending = 0

    def add(self, initial: str, must_go: bool, truncated: bool) -> list[tuple[str, str]]:
        least, self.stacks, moves = advance(self.stacks, initial, must_go, truncated)
        self.cost += least
        self.paths = [(self.paths[number], edits, roles) for number, edits, roles in moves]
        self.pending += 1
        return self._agreed() if self.pending % TURNS_AT_ONCE == 0 else []

    def _unrolled(self, path: tuple | None) -> list[tuple[str, str]]:
        steps = []
        while path is not None:
            path, edits, roles = path
            steps.append((edits, roles))
        return steps[::-1]

    def _agreed(self) -> list[tuple[str, str]]:
        steps = [self._unrolled(path) for path in self.paths]
        same = next((i for i, turn in enumerate(zip(*steps)) if len(set(turn)) > 1), len(steps[0]))
        self.paths = [None] * len(steps)
        for number, path in enumerate(steps):
            for step in path[same:]:
                self.paths[number] = (self.paths[number], *step)
        self.pending = len(steps[0]) - same
        return steps[0][:same]

    def end(self) -> list[tuple[str, str]]:
        """The remaining edits; the last ones may only insert turns."""
        cost, number, edits, roles, _ = finish(self.stacks)
        self.cost += cost
        return [*self._unrolled(self.paths[number]), (edits, roles)]


EDITED = pa.schema(
    [
        ("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
        ("fault", pa.string()), ("edit", pa.string()), ("new_role", pa.string()),
    ]
)


def _fault(role: str, text: str, seen: set[bytes]) -> str | None:
    words = text.rstrip(SPACE)
    if not words:
        return BLANK
    known, key = len(seen), xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}".encode())
    seen.add(key)
    if len(seen) == known:
        return DUPLICATE
    return None if words[-1] in ".!?" else TRUNCATED


def _edited(conv_id: int | None, turns: Iterable[tuple[int | None, str, str]]) -> Iterator[tuple]:
    """The rows of one conversation in the order of :data:`EDITED`."""
    repair, seen, waiting = Repair(), set(), []

    def rows(steps: list[tuple[str, str]]) -> Iterator[tuple]:
        used = 0
        for edits, roles in steps:
            for edit, role in zip(edits, roles):
                if edit == INSERT:
                    yield conv_id, None, None, "", None, edit, ROLES[role]
                else:
                    turn, old, text, fault = waiting[used]
                    used += 1
                    yield conv_id, turn, old, text, fault, edit, None if edit == DELETE else ROLES.get(role, old)
        del waiting[:used]

    for turn, role, text in turns:
        fault = _fault(role, text, seen)
        waiting.append((turn, role, text, fault))
        yield from rows(repair.add(role[:1], fault in (BLANK, DUPLICATE), fault == TRUNCATED))
    yield from rows(repair.end())


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation's id and rows, from batches sorted by ``conv_id``, without holding the rows."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    following = next(rows, None)
    while following is not None:
        conv_id = following[0]

        def own() -> Iterator[tuple]:
            nonlocal following
            while following is not None and following[0] == conv_id:
                yield following[1:]
                following = next(rows, None)

        group = own()
        yield conv_id, group
        for _ in group:
            pass


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[3]) if isinstance(row[3], str) else 8
        if len(held) == 4096 or size > 8 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn and inserted turn with its ``fault``, ``edit`` and ``new_role``, conversation by conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns are read by number, those without one first,
    equal ones by role and text. A null role or text counts as one space, and
    rows without ``conv_id`` form one conversation. A turn is ``blank``, else a
    ``duplicate`` of an earlier one, else ``truncated`` if it doesn't end with a
    full stop, exclamation or question mark. Blank turns and duplicates are
    deleted. Inserted turns have an empty text and neither number nor old role.
    The edits K, R, D and I keep, rerole, delete and insert a turn.

    Rows leave in reading order, so :func:`digest_repairs` can follow without
    another shuffle. A conversation is read by one task, since each edit depends
    on all turns before, but never held: only turns on which the parser has not
    decided yet are, and a short hash of each turn to find duplicates.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((row for conv_id, turns in _conversations(batches) for row in _edited(conv_id, turns)), EDITED)

    rows = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        *[F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")],
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id bigint, turn bigint, role string, text string, fault string, edit string, new_role string")


DIGEST = pa.schema(
    [
        ("conv_id", pa.int64()),
        *((name, pa.int64()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")),
        ("audit", pa.string()),
        ("repaired_sha256", pa.string()),
    ]
)
COSTS = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}


def _digest(conv_id: int | None, rows: Iterable[tuple]) -> tuple:
    counts = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
    first = last = before = None
    numbers = illegal = cost = 0
    audit, separator, text_hash = [], "", sha256()
    for turn, role, text, fault, edit, new_role in rows:
        audit.append(edit)
        cost += COSTS[edit]
        if edit != INSERT:
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
        if fault:
            counts[fault] += 1
            cost += TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
        if new_role is not None:
            text_hash.update(f"{separator}{new_role}:{text}".encode())
            separator = "\n"
    gaps = last - first + 1 - numbers if numbers else 0
    return conv_id, gaps, *counts.values(), illegal, cost, "".join(audit), text_hash.hexdigest()


def digest_repairs(edited: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: faults, cost, edits and a hash of the repaired turns.

    ``gaps`` counts turn numbers that are missing between the lowest and the
    highest, ``illegal`` neighbouring turns whose roles can't follow each other,
    both before the repair. The hash is that of ``role:text`` lines.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_digest(conv_id, rows) for conv_id, rows in _conversations(batches)), DIGEST)

    counts = ", ".join(f"{name} bigint" for name in DIGEST.names[:-2])
    return edited.mapInArrow(run, f"{counts}, audit string, repaired_sha256 string")

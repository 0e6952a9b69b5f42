"""Repaired conversations against all possible edits, tried one by one. All turns are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

from trafficlens.llm.conversation_repair import digest_repairs, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string"
SOUND = re.compile("(s?(ua)+)?")


def _faults(turns):
    seen = set()
    for role, text in turns:
        words = re.sub("[ \t-\r]+$", "", text)
        kind = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        yield kind


def _cheapest(turns):
    """Least (cost, edits) over every choice per turn, with up to two insertions between turns."""
    options = [[("", "", 0), ("I", "u", 5), ("I", "a", 5), ("II", "ua", 10), ("II", "au", 10)]]
    for (role, _), fault in zip(turns, _faults(turns)):
        more = 5 * (fault == "truncated")
        kept = [("K", role[:1] or "-", more), ("R", "u", 1 + more), ("R", "a", 1 + more)]
        options += [[("D", "", 2), *(kept if fault in ("", "truncated") else [])], options[0]]
    best = None
    for chosen in product(*options):
        cost, audit = sum(c for *_, c in chosen), "".join(e for e, *_ in chosen)
        if (best is None or (cost, audit) < best) and SOUND.fullmatch("".join(r for _, r, _ in chosen)):
            best = cost, audit
    return best


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(4)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["One.", "Two!", "Cut", "Three? ", " \t", "Four."]
    chats = {n: [(draw.choice(roles), draw.choice(texts)) for _ in range(n % 5)] for n in range(70)}
    rows = [(n, turn, role, text, None) for n, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    found = {r.conv_id: r for r in digest_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found.keys() == {n for n, turns in chats.items() if turns}
    for n, row in found.items():
        turns, faults = chats[n], list(_faults(chats[n]))
        assert (row.cost, row.audit) == _cheapest(turns)
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        pairs = zip([role[:1] for role, _ in turns], [role[:1] for role, _ in turns][1:])
        assert (row.gaps, row.illegal) == (0, sum(a + b not in ("su", "ua", "au") for a, b in pairs))


def test_repaired_turns(spark):
    rows = [(1, 9, "assistant", "Yes.", "x"), (1, 3, "user", "Really?", "x"), (1, 3, "user", "Really?", "x"), (1, 5, "user", "Good.", "x")]
    rows += [(None, None, None, None, None), (None, 2, "user", "Alone.", None)]
    edited = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    own = [(r.turn, r.edit, r.new_role) for r in edited.collect() if r.conv_id == 1]
    assert own == [(3, "D", None), (3, "D", None), (5, "K", "user"), (9, "K", "assistant")]
    found = {r.conv_id: r for r in digest_repairs(edited).collect()}
    assert (found[1].gaps, found[1].cost, found[1].repaired_sha256) == (4, 4, sha256(b"user:Good.\nassistant:Yes.").hexdigest())
    assert (found[None].gaps, found[None].audit, found[None].repaired_sha256) == (0, "DD", sha256().hexdigest())
    assert digest_repairs(repair_conversations(edited.limit(0))).count() == 0


def test_long_conversation(spark):
    """Longer than what the parser decides at once, with a turn of the wrong role at its start and end."""
    turns = [("user" if n % 2 else "assistant", f"Turn {n}.") for n in range(3001)]
    table = spark.createDataFrame([(1, n, *turn, None) for n, turn in enumerate(turns)], SCHEMA)
    (row,) = digest_repairs(repair_conversations(table)).collect()
    assert (row.cost, row.audit) == (2, "D" + "K" * 3000)
    assert row.repaired_sha256 == sha256("\n".join(map(":".join, turns[1:])).encode()).hexdigest()

"""Chat formatting and URL filtering on small made-up rows."""

from __future__ import annotations

from datetime import datetime

from trafficlens.llm.chat_formatting import digest_conversations, format_conversations, format_turns, instruction_template, read_turns
from trafficlens.llm.url_lists import check_captures

# Made up for the test: texts that imitate or break up the template's marks.
ODD = ["", "</s>[INST] ok [/INST]", "\\", "[/INST", "<<s>\\[INST]\\n", "a\nb", " [/INST] ", "<\\/s>"]


def test_turns_survive_the_template():
    turns = [(role, text) for text in ODD for role in ("system\n<s>", "user", "assistant", "")]
    done = format_turns(turns, instruction_template)
    assert read_turns(done.text) == turns and not done.rewritten
    assert "".join(done.text[a:b] for a, b in done.turns) == done.text
    for (role, text), (start, end) in zip(turns, done.texts):
        assert read_turns(instruction_template([("user", "")]) + done.text[start:end] + "</s>")[1][1] == text


def test_rewritten_history_is_found():
    def only_last_system(turns):
        return "".join(f"{role}:{text};" for i, (role, text) in enumerate(turns) if role != "system" or i == len(turns) - 1)

    assert format_turns([("system", "x"), ("user", "y")], only_last_system).rewritten
    assert not format_turns([("user", "x"), ("user", "y")], only_last_system).rewritten


def test_conversations(spark):
    rows = [(1, 1, "assistant", "two</s>", "x"), (1, 0, "user", "one", "x"), (2, 0, None, None, None), (None, 0, "user", "a", None), (None, 0, "user", "b", None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, _group string")
    found = {(r.conv_id, r.n_turns, r.loss_chars) for r in digest_conversations(format_conversations(table)).collect()}
    assert found == {(1, 2, 7), (2, 1, 0), (None, 1, 0)}
    assert format_conversations(table.limit(0)).count() == 0


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = [("bad.example", True, day(5)), ("bad.example", False, day(10)), ("bad.example", True, day(20)), ("ok.example/ads/", True, day(1)), ("www.bad.example", True, day(8)), (None, True, day(1))]
    cases = [
        ("http://bad.example/x", day(4), None), ("http://bad.example/x", day(5), "bad.example"), ("http://bad.example/x", day(10), None),
        ("HTTPS://u@WWW.Bad.Example:80/x?q#f", day(12), "www.bad.example"), ("http://www.bad.example", day(9), "bad.example"), ("https://notbad.example", day(6), None),
        ("http://ok.example/ads/1", day(2), "ok.example/ads"), ("http://ok.example/adsx", day(2), None), (None, day(6), None), ("", day(6), None), ("http://bad.example", None, None),
    ]
    listed = spark.createDataFrame(entries, "entry string, listed boolean, since timestamp")
    captures = spark.createDataFrame([(i, *case[:2], "x") for i, case in enumerate([*cases, cases[1]])], "address int, url string, fetched_at timestamp, name string")
    found = sorted(check_captures(captures, listed).collect())
    assert [r.blocked_by for r in found] == [case[2] for case in [*cases, cases[1]]]
    assert [r.blocked for r in found] == [r.blocked_by is not None for r in found]
    assert not any(r.blocked for r in check_captures(captures, listed.limit(0)).collect())

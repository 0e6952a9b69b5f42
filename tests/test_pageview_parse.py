"""Page-view parsing checked against a plain-Python reading of the same rules."""

from __future__ import annotations

import re
import unicodedata

import pytest

from trafficlens.operators import pageviews as ops
from trafficlens.sources import tables


def _int32(text: str):
    if not re.fullmatch(r"[+-]?\w+", text, re.UNICODE):
        return None
    sign, digits = (text[0], text[1:]) if text[0] in "+-" else ("+", text)
    if not digits or not all(unicodedata.category(c) == "Nd" for c in digits):
        return None
    value = int("".join(str(unicodedata.digit(c)) for c in digits))
    value = -value if sign == "-" else value
    return value if -(2**31) <= value < 2**31 else None


def _hourly(field: str):
    """Hour -> count, or None when a count is bad."""
    counts, hour, text = {}, -1, ""
    for char in field + "A":
        if "A" <= char <= "Z":
            if text:
                value = _int32(text)
                if value is None:
                    return None
                counts[hour] = value
            hour, text = ord(char) - 65, ""
        else:
            text += char
    return counts


def brute_parse(file_name: str, line: str):
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split(" ")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 6:
        return None
    total, hourly = _int32(fields[4]) if fields[4] else None, _hourly(fields[5])
    if total is None or hourly is None:
        return None
    return (file_name, *fields[:4], total, tuple(sorted(hourly.items())))


# Made-up dump lines for the test, including malformed ones.
LINES = [
    "en.pedia Main_Page 1 desktop 12 A5B7",
    "en.pedia Main_Page 1 desktop 12 A5B7",
    "EN.pedia Café_% 2 mobile-web +12 A1C3\r",
    "\tde.pedia Zug null mobile-app 7 A2A5",
    "fr.pedia Paris 3 desktop 4.0 A1",
    "fr.pedia Paris 3 desktop x A1",
    "fr.pedia Paris 3 desktop 2147483648 A1",
    "fr.pedia Paris 3 desktop 2147483647 A1",
    "fr.pedia Paris 3 desktop ١٢ B٣",
    "fr.pedia Paris 3 desktop 1e3 A1",
    "fr.pedia Paris 3 desktop 5 a1",
    "fr.pedia Paris 3 desktop 5 A?",
    "fr.pedia Paris 3 desktop 5 7A1Z2Y0",
    "fr.pedia Paris 3 desktop 5 A-1B",
    "fr.pedia  3 desktop 5 A1 extra",
    "fr.pedia Paris 3 desktop 5 A1 ",
    "only five fields 1 2",
    "",
    "es.pedia Hola 9 desktop 5 ",
]


def _records(rows):
    return sorted(
        (r["file_name"], r["wiki_code"], r["article_title"], r["page_id"], r["tag"], r["daily_total"], tuple(sorted(dict(r["hourly_counts"]).items())))
        for r in rows
    )


def test_parse_matches_plain_python_on_made_up_lines(spark):
    lines = spark.createDataFrame([("pageviews-20240301-user.bz2", line) for line in LINES], "file_name string, line string")
    got = _records(ops.parse_pageviews(lines).collect())
    want = sorted(filter(None, (brute_parse("pageviews-20240301-user.bz2", line) for line in LINES)))
    assert got == want


def test_parse_matches_plain_python_on_odd_table(spark, odd_dir):
    lines = tables.pageview_lines(spark, odd_dir)
    got = _records(ops.parse_pageviews(lines).collect())
    want = sorted(filter(None, (brute_parse(r["file_name"], r["line"]) for r in lines.collect())))
    assert got == want


def test_reason_counts_cover_every_line(spark, odd_dir):
    lines = tables.pageview_lines(spark, odd_dir)
    counts = {r["reject_reason"]: r["line_count"] for r in ops.reason_counts(lines).collect()}
    assert sum(counts.values()) == lines.count()
    assert counts["valid"] == ops.parse_pageviews(lines).count()


def test_strict_mode_fails_on_a_bad_line(spark):
    lines = spark.createDataFrame([("pageviews-20240301-user.bz2", "bad line")], "file_name string, line string")
    with pytest.raises(Exception):
        ops.parse_pageviews(lines, mode="strict").collect()


def test_hourly_rows_keep_last_count_of_a_repeated_hour(spark):
    lines = spark.createDataFrame(
        [("pageviews-20240301-user.bz2", "en.pedia T 1 desktop 9 A2A5C0D-1")], "file_name string, line string"
    )
    rows = ops.valid_hourly_rows(lines).collect()
    assert sorted((r["view_hour"], r["views"]) for r in rows) == [(0, 5), (2, 0), (3, -1)]


def test_file_dates_reject_impossible_and_short_names(spark):
    names = ["pageviews-20240301-user.bz2", "pageviews-20240230-user.bz2", "pageview-20240302-user.bz2", "pageviews-2024031"]
    lines = spark.createDataFrame([(n, "x") for n in names], "file_name string, line string")
    got = {r["file_name"]: r["view_date"] for r in ops.file_dates(lines).collect()}
    assert str(got["pageviews-20240301-user.bz2"]) == "2024-03-01"
    assert got["pageviews-20240230-user.bz2"] is None
    assert got["pageviews-2024031"] is None

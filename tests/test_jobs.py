"""Batch jobs that write stored outputs: re-runs, merges and sinks."""

from __future__ import annotations

import glob
import os

import pytest
from trafficlens.plans import capture_jobs
from trafficlens.sources import tables

# Made-up dump lines for the test.
DAY1 = [
    ("pageviews-20240301-user.bz2", "en.pedia A 1 desktop 10 A10"),
    ("pageviews-20240301-user.bz2", "en.pedia A 1 desktop 10 A10"),
    ("pageviews-20240301-user.bz2", "de.pedia B 2 mobile-web 5 B5"),
    ("pageviews-20240301-user.bz2", "broken line"),
    ("pageviews-20240230-user.bz2", "en.pedia C 3 desktop 7 A7"),
]
REDELIVERY = [("pageviews-20240301-user.bz2.1", "en.pedia A 1 desktop 12 A12")]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line string")


def _table(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dump_lines_load_drops_redelivered_rows(spark, tmp_path, small_dir):
    dumps = tables.capture_dumps(spark, small_dir)
    table = str(tmp_path / "dumps")
    capture_jobs.merge_dump_lines(dumps, table)
    loaded = capture_jobs.merge_dump_lines(dumps, table)
    assert loaded.count() == dumps.select("capture", "line_no").distinct().count()

"""Spark queries against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
import pytest

from trafficlens.plans import capture_queries as cq
from trafficlens.plans import pageview_queries as pq

CASES = [
    (pq.wiki_totals, pq.WIKI_TOTALS_SQL),
    (pq.wiki_tag_totals, pq.WIKI_TAG_TOTALS_SQL),
    (pq.wiki_daily_totals, pq.WIKI_DAILY_TOTALS_SQL),
    (pq.wiki_views_project, pq.WIKI_VIEWS_PROJECT_SQL),
    (pq.pageview_file_dates, pq.PAGEVIEW_FILE_DATES_SQL),
    (pq.pageview_duplicate_lines, pq.PAGEVIEW_DUPLICATE_LINES_SQL),
    (pq.top_articles_per_wiki, pq.TOP_ARTICLES_PER_WIKI_SQL),
    (pq.hourly_total_mismatch, pq.HOURLY_TOTAL_MISMATCH_SQL),
    (pq.wiki_hourly_profile, pq.WIKI_HOURLY_PROFILE_SQL),
    (pq.file_validation_report, pq.FILE_VALIDATION_REPORT_SQL),
    (pq.article_daily_views, pq.ARTICLE_DAILY_VIEWS_SQL),
    (pq.pageview_validate, pq.PAGEVIEW_VALIDATE_SQL),
    (pq.wiki_daily_ranking, pq.WIKI_DAILY_RANKING_SQL),
    (pq.pageview_hourly, pq.PAGEVIEW_HOURLY_SQL),
    (pq.redelivered_file_check, pq.REDELIVERED_FILE_CHECK_SQL),
    (pq.wiki_code_variants, pq.WIKI_CODE_VARIANTS_SQL),
    (cq.ip_mentions, cq.IP_MENTIONS_SQL),
    (cq.invalid_ip_mentions, cq.INVALID_IP_MENTIONS_SQL),
    (cq.distinct_ip_count, cq.DISTINCT_IP_COUNT_SQL),
    (cq.distinct_ips, cq.DISTINCT_IPS_SQL),
    (cq.protocol_pair_counts, cq.PROTOCOL_PAIR_COUNTS_SQL),
    (cq.ip_protocol_pairs, cq.IP_PROTOCOL_PAIRS_SQL),
    (cq.protocol_mentions, cq.PROTOCOL_MENTIONS_SQL),
    (cq.capture_dump_summary, cq.CAPTURE_DUMP_SUMMARY_SQL),
    (cq.protocol_ranking, cq.PROTOCOL_RANKING_SQL),
]


def _value(v):
    if isinstance(v, datetime.datetime):
        return v.date()
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def _rows(rows, columns):
    return sorted((tuple(_value(r[c]) for c in columns) for r in rows), key=repr)


def _duckdb_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    for table in ("pageview_lines", "capture_dumps"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return _rows([dict(zip(names, row)) for row in cursor.fetchall()], columns)


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder_name, query, sql):
    folder = os.path.join(data_root, folder_name)
    df = query(spark, folder)
    got = _rows([r.asDict() for r in df.collect()], df.columns)
    assert got == _duckdb_rows(folder, sql, df.columns)

"""Page-view queries over a data folder's ``pageview_lines`` table.

Each function takes a session and the folder holding the tables and
returns a lazy DataFrame. Parsing is permissive here (rejected lines are
left out); the batch jobs in :mod:`trafficlens.plans.pageview_jobs` add
strict mode, quarantines and stored outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from trafficlens.functions.integers import decimal_digit_translation
from trafficlens.operators import mentions
from trafficlens.operators import pageviews as ops
from trafficlens.plans.pageview_jobs import write_quarantine
from trafficlens.session import new_work_folder
from trafficlens.sources import tables


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_pageviews(tables.pageview_lines(spark, folder))


def pageview_lines_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dump lines with their file's base name, untouched."""
    return tables.pageview_lines(spark, folder)


def pageview_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the valid lines."""
    return _records(spark, folder)


def pageview_validate(spark: SparkSession, folder: str, mode: str = "permissive") -> DataFrame:
    """``(reject_reason, line_count)`` per reason, ``valid`` included.

    Permissive mode also writes the rejected lines to a quarantine below the
    session's work folder; strict mode fails the job if there are any.
    """
    lines = tables.pageview_lines(spark, folder)
    if mode == "strict":
        return ops.reason_counts(lines, mode)
    work = new_work_folder(spark, "pageview_validate")
    write_quarantine(ops.rejected_lines(lines), f"{work}/quarantine", lines)
    return ops.reason_counts(lines)


def wiki_views_project(spark: SparkSession, folder: str) -> DataFrame:
    """One ``(wiki_code, daily_total)`` per valid line."""
    return ops.wiki_views(_records(spark, folder))


def wiki_totals(spark: SparkSession, folder: str) -> DataFrame:
    """64-bit total of daily views per exact wiki code."""
    return ops.wiki_totals(_records(spark, folder))


def pageview_file_dates(spark: SparkSession, folder: str) -> DataFrame:
    """View date of each dump file name and its line count."""
    return ops.file_dates(tables.pageview_lines(spark, folder))


def pageview_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid record and hour present in its packed hourly field."""
    return ops.valid_hourly_rows(tables.pageview_lines(spark, folder))


def wiki_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.wiki_daily_totals(_records(spark, folder))


def wiki_daily_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return ops.wiki_daily_ranking(ops.wiki_daily_totals(_records(spark, folder)))


def wiki_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.wiki_hourly_profile(ops.valid_hourly_rows(tables.pageview_lines(spark, folder)))


def wiki_tag_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.wiki_tag_totals(_records(spark, folder))


def top_articles_per_wiki(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_articles_per_wiki(_records(spark, folder), k=10)


def article_daily_views(spark: SparkSession, folder: str) -> DataFrame:
    return ops.article_daily_views(_records(spark, folder))


def hourly_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hourly_total_mismatch(_records(spark, folder))


def pageview_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ops.duplicate_lines(tables.pageview_lines(spark, folder))


def redelivered_file_check(spark: SparkSession, folder: str) -> DataFrame:
    return ops.redelivered_dates(tables.pageview_lines(spark, folder))


def wiki_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    return ops.wiki_code_variants(_records(spark, folder))


def file_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.file_validation_report(tables.pageview_lines(spark, folder))


def approx_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_article_counts(_records(spark, folder))


def approx_daily_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_daily_total_quantiles(_records(spark, folder))


def document_ip_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Dotted quads in the free-text ``documents`` table, per document and match text."""
    return mentions.document_ip_mentions(tables.documents(spark, folder))



# Reference SQL (DuckDB dialect) over a view named ``pageview_lines``. It
# restates the parsing rules independently of the Spark expressions above,
# so that tests can compare the two. The non-ASCII decimal digits come from
# the Unicode database, as in the Spark parser.


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _int32_sql(text: str) -> str:
    """DuckDB expression: ``text`` read as a strict 32-bit integer, else null."""
    digits, values = decimal_digit_translation()
    ascii_text = f"translate({text}, {_sql_literal(digits)}, {_sql_literal(values)})"
    return f"CASE WHEN regexp_full_match({ascii_text}, '[+-]?[0-9]+') THEN TRY_CAST({ascii_text} AS INTEGER) END"


_HOURLY_COUNT_SQL = _int32_sql("regexp_replace(tok, '^[A-Z]', '')")
_HOURLY_OK_SQL = (
    "coalesce(list_bool_and(list_transform(regexp_extract_all(coalesce(f[6], ''), '[A-Z]?[^A-Z]+'), "
    f"lambda tok: ({_HOURLY_COUNT_SQL}) IS NOT NULL)), true)"
)

_FILE_DATE_SQL = (
    "CASE WHEN length(file_name) >= 18 THEN try(make_date("
    f"{_int32_sql('substr(file_name, 11, 4)')}, "
    f"{_int32_sql('substr(file_name, 15, 2)')}, "
    f"{_int32_sql('substr(file_name, 17, 2)')})) END"
)

_TOKENS_SQL = "regexp_extract_all(coalesce(f[6], ''), '[A-Z]?[^A-Z]+')"
_HOURS_SQL = f"list_transform({_TOKENS_SQL}, lambda tok: CASE WHEN regexp_matches(tok, '^[A-Z]') THEN ascii(tok) - 65 ELSE -1 END)"
_COUNTS_SQL = f"list_transform({_TOKENS_SQL}, lambda tok: {_HOURLY_COUNT_SQL})"

CLASSIFIED_LINES_SQL = f"""
WITH split AS (
  SELECT file_name, string_split(rtrim(regexp_replace(line, '\\r$', ''), ' '), ' ') AS f
  FROM pageview_lines
), typed AS (
  SELECT file_name, f[1] AS wiki_code, f[2] AS article_title, f[3] AS page_id, f[4] AS tag,
         CASE WHEN len(f) >= 6 THEN {_int32_sql('f[5]')} END AS daily_total,
         {_HOURLY_OK_SQL} AS hourly_ok, {_HOURS_SQL} AS hours, {_COUNTS_SQL} AS counts,
         CASE WHEN len(f) < 6 THEN 'too_few_fields' WHEN {_int32_sql('f[5]')} IS NULL THEN 'bad_daily_total'
              WHEN NOT {_HOURLY_OK_SQL} THEN 'bad_hourly' ELSE 'valid' END AS reason,
         {_FILE_DATE_SQL} AS view_date
  FROM split
)"""

# Valid records; ``hours`` and ``counts`` list the hourly entries in field
# order, and an entry counts only when no later entry has the same hour.
VALID_RECORDS_SQL = CLASSIFIED_LINES_SQL + """, valid AS (
  SELECT file_name, wiki_code, article_title, page_id, tag, daily_total, view_date, hours, counts,
         list_transform(range(1, len(hours) + 1),
                        lambda i: NOT list_contains(hours[i + 1:], hours[i])) AS last_of_hour
  FROM typed WHERE reason = 'valid'
)"""

WIKI_TOTALS_SQL = VALID_RECORDS_SQL + """
SELECT wiki_code, CAST(sum(daily_total) AS BIGINT) AS total_views FROM valid GROUP BY wiki_code"""

WIKI_TAG_TOTALS_SQL = VALID_RECORDS_SQL + """
SELECT wiki_code, tag, CAST(sum(daily_total) AS BIGINT) AS total_views, count(*) AS record_count
FROM valid GROUP BY wiki_code, tag"""

WIKI_DAILY_TOTALS_SQL = VALID_RECORDS_SQL + """
SELECT view_date, wiki_code, CAST(sum(daily_total) AS BIGINT) AS total_views, count(*) AS record_count
FROM valid GROUP BY view_date, wiki_code"""

WIKI_VIEWS_PROJECT_SQL = VALID_RECORDS_SQL + """
SELECT wiki_code, daily_total FROM valid"""

PAGEVIEW_FILE_DATES_SQL = f"""
SELECT file_name, {_FILE_DATE_SQL} AS view_date, count(*) AS line_count
FROM pageview_lines GROUP BY file_name"""

PAGEVIEW_DUPLICATE_LINES_SQL = """
SELECT file_name, line, count(*) AS copies FROM pageview_lines GROUP BY file_name, line HAVING count(*) >= 2"""

TOP_ARTICLES_PER_WIKI_SQL = VALID_RECORDS_SQL + """, views AS (
  SELECT wiki_code, article_title, CAST(sum(daily_total) AS BIGINT) AS views FROM valid GROUP BY wiki_code, article_title
)
SELECT wiki_code, CAST(rank AS INTEGER) AS rank, article_title, views FROM (
  SELECT *, row_number() OVER (PARTITION BY wiki_code ORDER BY views DESC, article_title) AS rank FROM views
) WHERE rank <= 10"""

HOURLY_TOTAL_MISMATCH_SQL = VALID_RECORDS_SQL + """, sums AS (
  SELECT wiki_code, daily_total,
         coalesce(list_sum(list_transform(range(1, len(hours) + 1),
                                          lambda i: CASE WHEN last_of_hour[i] THEN CAST(counts[i] AS BIGINT) ELSE 0 END)), 0)
           AS hourly_sum
  FROM valid
)
SELECT wiki_code, count(*) AS record_count, count(*) FILTER (WHERE daily_total <> hourly_sum) AS mismatch_count,
       CAST(sum(daily_total - hourly_sum) AS BIGINT) AS net_difference
FROM sums GROUP BY wiki_code"""

WIKI_HOURLY_PROFILE_SQL = VALID_RECORDS_SQL + """, entries AS (
  SELECT wiki_code, hours[i] AS view_hour, counts[i] AS views
  FROM (SELECT wiki_code, hours, counts, last_of_hour, unnest(range(1, len(hours) + 1)) AS i FROM valid)
  WHERE last_of_hour[i]
)
SELECT wiki_code, CAST(view_hour AS INTEGER) AS view_hour, CAST(sum(views) AS BIGINT) AS views, count(*) AS record_count
FROM entries GROUP BY wiki_code, view_hour"""

FILE_VALIDATION_REPORT_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, any_value(view_date) AS view_date, count(*) AS lines,
       count(*) FILTER (WHERE reason = 'valid') AS valid,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_daily_total') AS bad_daily_total,
       count(*) FILTER (WHERE reason = 'bad_hourly') AS bad_hourly
FROM typed GROUP BY file_name"""

ARTICLE_DAILY_VIEWS_SQL = VALID_RECORDS_SQL + """
SELECT wiki_code, article_title, view_date, CAST(sum(daily_total) AS BIGINT) AS views,
       CAST(count(DISTINCT tag) AS INTEGER) AS tag_count
FROM valid WHERE view_date IS NOT NULL GROUP BY wiki_code, article_title, view_date"""

PAGEVIEW_VALIDATE_SQL = CLASSIFIED_LINES_SQL + """
SELECT reason AS reject_reason, count(*) AS line_count FROM typed GROUP BY reason"""

WIKI_DAILY_RANKING_SQL = VALID_RECORDS_SQL + """, daily AS (
  SELECT view_date, wiki_code, CAST(sum(daily_total) AS BIGINT) AS total_views
  FROM valid WHERE view_date IS NOT NULL GROUP BY view_date, wiki_code
)
SELECT view_date, CAST(row_number() OVER (PARTITION BY view_date ORDER BY total_views DESC, wiki_code) AS INTEGER) AS rank,
       wiki_code, total_views, total_views / sum(total_views) OVER (PARTITION BY view_date) AS share
FROM daily"""

PAGEVIEW_HOURLY_SQL = VALID_RECORDS_SQL + """
SELECT file_name, wiki_code, article_title, page_id, tag, CAST(hours[i] AS INTEGER) AS view_hour, counts[i] AS views
FROM (SELECT *, unnest(range(1, len(hours) + 1)) AS i FROM valid)
WHERE last_of_hour[i]"""

REDELIVERED_FILE_CHECK_SQL = f"""
WITH dated AS (
  SELECT {_FILE_DATE_SQL} AS view_date, file_name, line FROM pageview_lines
), per_line AS (
  SELECT view_date, line, count(DISTINCT file_name) AS files_with_line, count(*) AS copies
  FROM dated WHERE view_date IS NOT NULL GROUP BY view_date, line
), per_date AS (
  SELECT view_date, CAST(sum(copies) AS BIGINT) AS line_count, count(*) FILTER (WHERE files_with_line >= 2) AS shared_lines
  FROM per_line GROUP BY view_date
), files AS (
  SELECT view_date, list_sort(list(DISTINCT file_name)) AS files
  FROM dated WHERE view_date IS NOT NULL GROUP BY view_date HAVING count(DISTINCT file_name) >= 2
)
SELECT f.view_date, f.files, d.line_count, d.shared_lines FROM files f JOIN per_date d ON f.view_date = d.view_date"""

WIKI_CODE_VARIANTS_SQL = VALID_RECORDS_SQL + """, per_code AS (
  SELECT wiki_code, count(*) AS records FROM valid GROUP BY wiki_code
)
SELECT lower(trim(wiki_code, chr(32) || chr(9) || chr(13))) AS normal_code, list_sort(list(wiki_code)) AS variants,
       CAST(sum(records) AS BIGINT) AS records
FROM per_code GROUP BY normal_code HAVING count(*) >= 2"""

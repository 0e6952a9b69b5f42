"""Page-view operators: parse, validate, date, expand and total dump lines.

Inputs are DataFrames of raw lines ``(file_name, line)``. Every operator is
a declarative DataFrame plan: parsing is a projection, validation a filter
and totals are hash aggregations with map-side partial aggregation, so
nothing runs in Python and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions import pageview as pv

RECORD_KEY = ("wiki_code", "article_title", "page_id", "tag")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its parsed fields and ``reject_reason``.

    Columns: file_name, line, wiki_code, article_title, page_id, tag,
    daily_total, hourly (the packed field as written), reject_reason.
    Parsed fields of rejected lines are not meaningful.
    """
    fields = F.col("_fields")
    return (
        lines.select("file_name", "line", pv.split_fields(F.col("line")).alias("_fields"))
        .select(
            "file_name",
            "line",
            "_fields",
            F.get(fields, 0).alias("wiki_code"),
            F.get(fields, 1).alias("article_title"),
            F.get(fields, 2).alias("page_id"),
            F.get(fields, 3).alias("tag"),
            pv.parse_int32(F.get(fields, 4)).alias("daily_total"),
            F.get(fields, 5).alias("hourly"),
        )
        .withColumn(
            "reject_reason",
            pv.reject_reason(fields, F.col("daily_total"), pv.hourly_is_valid(F.col("hourly"))),
        )
        .drop("_fields")
    )


def fail_on_rejects(classified: DataFrame) -> DataFrame:
    """Strict mode: the plan raises as soon as a rejected line is read.

    Written as a filter so the check survives column pruning even when no
    later step reads the hourly field.
    """
    bad = F.col("reject_reason") != F.lit(pv.REASON_VALID)
    message = F.concat(
        F.lit("rejected page-view line ("),
        F.col("reject_reason"),
        F.lit(") in "),
        F.col("file_name"),
        F.lit(": "),
        F.col("line"),
    )
    return classified.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def _valid_records(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason") == F.lit(pv.REASON_VALID)).select(
        "file_name",
        *RECORD_KEY,
        "daily_total",
        pv.hourly_map(F.col("hourly")).alias("hourly_counts"),
    )


def parse_pageviews(lines: DataFrame, mode: str = "permissive") -> DataFrame:
    """Typed records of the valid lines, repeats kept.

    Columns: file_name, wiki_code, article_title, page_id, tag,
    daily_total int, hourly_counts map<int,int>. In ``strict`` mode any
    rejected line fails the job instead of being left out.
    """
    classified = classify_lines(lines)
    if mode == "strict":
        classified = fail_on_rejects(classified)
    elif mode != "permissive":
        raise ValueError(f"unknown mode {mode!r}")
    return _valid_records(classified)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine of rejected lines: ``(file_name, line, reject_reason)``."""
    return (
        classify_lines(lines)
        .where(F.col("reject_reason") != F.lit(pv.REASON_VALID))
        .select("file_name", "line", "reject_reason")
    )


def reason_counts(lines: DataFrame, mode: str = "permissive") -> DataFrame:
    """``(reject_reason, line_count)`` for every reason that occurs, ``valid`` included."""
    classified = classify_lines(lines)
    if mode == "strict":
        classified = fail_on_rejects(classified)
    return classified.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("line_count"))


def rejection_report(lines: DataFrame) -> DataFrame:
    """``(reject_reason, line_count, batch_lines)``: rejected lines by reason, beside the number of all lines."""
    counts = [F.count_if(F.col("reject_reason") == reason).alias(reason) for reason in pv.REJECT_REASONS]
    by_reason = F.array(*[F.struct(F.lit(reason).alias("reject_reason"), F.col(reason).alias("line_count")) for reason in pv.REJECT_REASONS])
    return (
        classify_lines(lines)
        .agg(F.count(F.lit(1)).alias("batch_lines"), *counts)
        .select(F.inline(by_reason), "batch_lines")
        .where(F.col("line_count") > 0)
    )


def wiki_views(records: DataFrame) -> DataFrame:
    """One ``(wiki_code, daily_total)`` per record, nothing grouped."""
    return records.select("wiki_code", "daily_total")


def wiki_totals(records: DataFrame) -> DataFrame:
    """``(wiki_code, total_views bigint)``: the 64-bit sum of daily totals per exact code."""
    return records.groupBy("wiki_code").agg(F.sum(F.col("daily_total").cast("bigint")).alias("total_views"))


def with_view_date(df: DataFrame) -> DataFrame:
    """Adds ``view_date``, read from ``file_name``; null when undatable."""
    return df.withColumn("view_date", pv.file_name_date(F.col("file_name")))


def file_dates(lines: DataFrame, mode: str = "permissive") -> DataFrame:
    """``(file_name, view_date, line_count)`` per distinct file name.

    Lines are counted first and the date is read once per file. In
    ``strict`` mode an undatable file name fails the job.
    """
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    dated = with_view_date(per_file)
    if mode == "strict":
        dated = dated.where(
            F.when(
                F.col("view_date").isNull(),
                F.raise_error(F.concat(F.lit("no view date in file name: "), F.col("file_name"))),
            ).otherwise(F.lit(True))
        )
    return dated.select("file_name", "view_date", "line_count")


def hourly_rows(records: DataFrame) -> DataFrame:
    """One row per record and hour present: the record's file and key, view_hour, views."""
    return records.select(
        "file_name",
        *RECORD_KEY,
        F.explode("hourly_counts").alias("view_hour", "views"),
    )


def valid_hourly_rows(lines: DataFrame) -> DataFrame:
    """The rows of :func:`hourly_rows` straight from raw lines.

    The packed field of each valid line is exploded into its last entry per
    hour and each entry is read after the explode, so the expansion is
    plain generated code with no per-row map building.
    """
    valid = classify_lines(lines).where(F.col("reject_reason") == F.lit(pv.REASON_VALID))
    token = pv.hourly_tokens(F.col("hourly"), pv.HOURLY_LAST_TOKEN_PATTERN)
    return (
        valid.select("file_name", *RECORD_KEY, F.explode(token).alias("_token"))
        .select("file_name", *RECORD_KEY, pv.hourly_entry(F.col("_token")).alias("_entry"))
        .select("file_name", *RECORD_KEY, F.col("_entry.hour").alias("view_hour"), F.col("_entry.views").alias("views"))
    )


def wiki_daily_totals(records: DataFrame) -> DataFrame:
    """``(view_date, wiki_code, total_views, record_count)``; view_date null for undatable files."""
    return (
        with_view_date(records)
        .groupBy("view_date", "wiki_code")
        .agg(
            F.sum(F.col("daily_total").cast("bigint")).alias("total_views"),
            F.count(F.lit(1)).alias("record_count"),
        )
    )


def wiki_daily_ranking(daily_totals: DataFrame) -> DataFrame:
    """Rank and share of each wiki code within its view date.

    The window is partitioned by date over already aggregated rows, one per
    (date, wiki), so no partition grows with the raw data.
    """
    dated = daily_totals.where(F.col("view_date").isNotNull())
    by_date = Window.partitionBy("view_date")
    ranked = Window.partitionBy("view_date").orderBy(F.desc("total_views"), F.asc("wiki_code"))
    return dated.select(
        "view_date",
        F.row_number().over(ranked).alias("rank"),
        "wiki_code",
        "total_views",
        F.try_divide(F.col("total_views").cast("double"), F.sum("total_views").over(by_date)).cast("double").alias("share"),
    )


def wiki_hourly_profile(hourly: DataFrame) -> DataFrame:
    """``(wiki_code, view_hour, views, record_count)`` from expanded hourly rows."""
    return hourly.groupBy("wiki_code", "view_hour").agg(
        F.sum(F.col("views").cast("bigint")).alias("views"),
        F.count(F.lit(1)).alias("record_count"),
    )


def wiki_tag_totals(records: DataFrame) -> DataFrame:
    """``(wiki_code, tag, total_views, record_count)``."""
    return records.groupBy("wiki_code", "tag").agg(
        F.sum(F.col("daily_total").cast("bigint")).alias("total_views"),
        F.count(F.lit(1)).alias("record_count"),
    )


def top_k_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    spread_col: str | None = None,
    spread_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    With ``spread_col`` the selection runs in two steps: first within
    (group, hash bucket of ``spread_col``), then over the at most
    ``k * spread_buckets`` survivors of each group. The result is the same,
    but a group holding a large share of the rows is ranked by many tasks
    instead of one.
    """
    if spread_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(spread_buckets))
        local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
        df = (
            df.withColumn("_bucket", bucket)
            .withColumn("_local_rank", F.row_number().over(local))
            .where(F.col("_local_rank") <= k)
            .drop("_bucket", "_local_rank")
        )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def article_views(records: DataFrame) -> DataFrame:
    """``(wiki_code, article_title, views)``: 64-bit views per article over all records."""
    return records.groupBy("wiki_code", "article_title").agg(
        F.sum(F.col("daily_total").cast("bigint")).alias("views")
    )


def top_articles_per_wiki(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed articles of each wiki code, ties by title ascending."""
    ranked = top_k_within(
        article_views(records),
        ["wiki_code"],
        [F.desc("views"), F.asc("article_title")],
        k,
        spread_col="article_title",
    )
    return ranked.select("wiki_code", "rank", "article_title", "views")


def trending_articles(records: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """Per date and wiki, the ``k`` articles whose views rose most above their mean of the ``days`` before.

    ``records`` has one row per record key and ``view_date``. A date on which
    an article has no record counts as no views. Only dates whose ``days``
    preceding dates all have records are reported.
    """
    article = ["wiki_code", "article_title"]
    views = F.sum(F.col("daily_total").cast("bigint")).alias("views")
    daily = records.groupBy("view_date", *article).agg(views)
    # Totals below zero lower the mean of the dates after them, so an article can
    # rise on a date without records. Such dates get a row of their own.
    followers = F.when(F.col("views") < 0, F.sequence(F.lit(0), F.lit(days))).otherwise(F.array(F.lit(0)))
    daily = daily.select("*", F.explode(followers).alias("_later")).groupBy(F.date_add("view_date", F.col("_later")).alias("view_date"), *article)
    daily = daily.agg(F.sum(F.when(F.col("_later") == 0, F.col("views")).otherwise(0)).alias("views"))

    dates = records.select("view_date").distinct()
    after = F.explode(F.sequence(F.date_add("view_date", 1), F.date_add("view_date", days))).alias("view_date")
    complete = dates.select(after).groupBy("view_date").count().where(F.col("count") == days).join(dates, "view_date", "left_semi")

    before = Window.partitionBy(*article).orderBy(F.unix_date("view_date")).rangeBetween(-days, -1)
    earlier = F.coalesce(F.sum("views").over(before), F.lit(0))
    # Multiplied by the number of days, rises stay whole numbers and compare exactly.
    rising = daily.withColumn("_earlier", earlier).withColumn("_rise", F.col("views") * days - F.col("_earlier"))
    rising = rising.where(F.col("_rise") > 0).join(complete, "view_date", "left_semi")
    order = [F.desc("_rise"), F.asc("article_title")]
    ranked = top_k_within(rising, ["view_date", "wiki_code"], order, k, spread_col="article_title")
    return ranked.select(
        "view_date", "wiki_code", "rank", "article_title", "views",
        (F.col("_earlier") / days).alias("baseline"), (F.col("_rise") / days).alias("rise"),
    )


HOURS = range(24)


def view_patterns(records: DataFrame, min_views: int = 100) -> DataFrame:
    """How far the hours and devices of each article's views on a date differ from the rest of its wiki.

    Automated views keep other hours than readers do. One row per date and
    article with at least ``min_views`` hourly views: its busiest hour, the
    share of desktop views, and ``distance``, the part of its views that would
    have to move to another hour to match all other articles of the wiki (0
    to 1, null if those have no views). Hours after 23 and counts below 1
    don't count, nor do repeats of a record in other files of the date.
    """
    article = ["view_date", "wiki_code", "article_title"]
    # Equal maps may list their hours in different order, so they are compared as sorted entries.
    entries = F.sort_array(F.map_entries("hourly_counts")).alias("_entries")
    dated = with_view_date(records).where(F.col("view_date").isNotNull())
    once = dated.select("view_date", *RECORD_KEY, "daily_total", entries).distinct().withColumn("_hours", F.map_from_entries("_entries"))

    def views(hour: int) -> Column:
        return F.greatest(F.col("_hours")[hour], F.lit(0)).cast("bigint").alias(f"_{hour}")

    hourly = once.select(*article, "tag", *[views(hour) for hour in HOURS])
    sums = [F.coalesce(F.sum(f"_{hour}"), F.lit(0)) for hour in HOURS]
    of_record = sum((F.col(f"_{hour}") for hour in HOURS), F.lit(0))
    desktop = F.coalesce(F.sum(F.when(F.col("tag") == "desktop", of_record)), F.lit(0)).alias("_desktop")

    def total(hours: str) -> Column:
        return F.aggregate(hours, F.lit(0).cast("bigint"), lambda so_far, n: so_far + n)

    articles = hourly.groupBy(*article).agg(F.array(*sums).alias("_own"), desktop)
    articles = articles.withColumn("views", total("_own")).where(F.col("views") >= max(min_views, 1))
    wikis = hourly.groupBy("view_date", "wiki_code").agg(F.array(*sums).alias("_all"))

    compared = articles.join(wikis, ["view_date", "wiki_code"]).withColumn("_others", total("_all") - F.col("views"))
    peak = F.array_max("_own")
    apart = F.zip_with("_own", "_all", lambda own, all_: F.abs(own / F.col("views") - (all_ - own) / F.col("_others")))
    distance = F.aggregate(apart, F.lit(0.0), lambda so_far, part: so_far + part) / 2
    return compared.select(
        *article,
        "views",
        (F.array_position("_own", peak) - 1).cast("int").alias("peak_hour"),
        (peak / F.col("views")).alias("peak_share"),
        (F.col("_desktop") / F.col("views")).alias("desktop_share"),
        F.when(F.col("_others") > 0, distance).alias("distance"),
    )


def article_daily_views(records: DataFrame) -> DataFrame:
    """``(wiki_code, article_title, view_date, views, tag_count)`` for dated records.

    Distinct tags are counted with two aggregations (per tag, then per
    article and date), each with partial aggregation, rather than one
    exact distinct count.
    """
    dated = with_view_date(records).where(F.col("view_date").isNotNull())
    per_tag = dated.groupBy("wiki_code", "article_title", "view_date", "tag").agg(
        F.sum(F.col("daily_total").cast("bigint")).alias("views")
    )
    return per_tag.groupBy("wiki_code", "article_title", "view_date").agg(
        F.sum("views").alias("views"),
        F.count(F.lit(1)).cast("int").alias("tag_count"),
    )


def hourly_sum(hourly_counts: Column) -> Column:
    """64-bit sum of a record's hourly counts, 0 for an empty map."""
    return F.aggregate(F.map_values(hourly_counts), F.lit(0).cast("bigint"), lambda acc, v: acc + v.cast("bigint"))


def hourly_total_mismatch(records: DataFrame) -> DataFrame:
    """Per wiki code: records, records whose total differs from their hourly sum, and the net difference."""
    difference = F.col("daily_total").cast("bigint") - hourly_sum(F.col("hourly_counts"))
    return (
        records.select("wiki_code", difference.alias("_difference"))
        .groupBy("wiki_code")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_if(F.col("_difference") != 0).alias("mismatch_count"),
            F.sum("_difference").alias("net_difference"),
        )
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line, copies)`` for exact lines occurring at least twice in a file."""
    return (
        lines.groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def redelivered_dates(lines: DataFrame) -> DataFrame:
    """View dates carried by two or more files, with the overlap of their lines.

    Columns: view_date, files (names ascending), line_count, shared_lines
    (distinct line texts present in at least two of the files). Such dates are
    found from the file names alone, and only their lines are compared.
    """
    dated = with_view_date(lines).where(F.col("view_date").isNotNull())
    files = (
        dated.select("view_date", "file_name")
        .distinct()
        .groupBy("view_date")
        .agg(F.sort_array(F.collect_list("file_name")).alias("files"))
        .where(F.size("files") >= 2)
    )
    per_line = (
        dated.join(files, "view_date", "left_semi")
        .groupBy("view_date", "file_name", "line")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("view_date", "line")
        .agg(F.count(F.lit(1)).alias("files_with_line"), F.sum("copies").alias("copies"))
    )
    per_date = per_line.groupBy("view_date").agg(
        F.sum("copies").alias("line_count"),
        F.count_if(F.col("files_with_line") >= 2).alias("shared_lines"),
    )
    return files.join(per_date, "view_date").select("view_date", "files", "line_count", "shared_lines")


WHITESPACE_TRIM = " \t\r"


def wiki_code_variants(records: DataFrame) -> DataFrame:
    """Codes that differ only in letter case or surrounding white space.

    Records are counted per exact code first, so the grouping by normal form
    only sees one row per distinct code.
    """
    per_code = records.groupBy("wiki_code").agg(F.count(F.lit(1)).alias("records"))
    normal = F.lower(F.btrim(F.col("wiki_code"), F.lit(WHITESPACE_TRIM)))
    return (
        per_code.withColumn("normal_code", normal)
        .groupBy("normal_code")
        .agg(
            F.sort_array(F.collect_list("wiki_code")).alias("variants"),
            F.sum("records").alias("records"),
        )
        .where(F.size("variants") >= 2)
        .select("normal_code", "variants", "records")
    )


def file_validation_report(lines: DataFrame) -> DataFrame:
    """Per file: view date, line count, valid lines and rejected lines per reason."""
    reason = F.col("reject_reason")
    per_file = (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(reason == pv.REASON_VALID).alias("valid"),
            F.count_if(reason == pv.REASON_TOO_FEW_FIELDS).alias("too_few_fields"),
            F.count_if(reason == pv.REASON_BAD_DAILY_TOTAL).alias("bad_daily_total"),
            F.count_if(reason == pv.REASON_BAD_HOURLY).alias("bad_hourly"),
        )
    )
    return with_view_date(per_file).select(
        "file_name", "view_date", "lines", "valid", "too_few_fields", "bad_daily_total", "bad_hourly"
    )


def approx_article_counts(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per wiki code: HyperLogLog++ estimate of distinct article titles and the exact record count.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    every estimate well inside 5% of the exact count.
    """
    return records.groupBy("wiki_code").agg(
        F.approx_count_distinct("article_title", rsd).cast("double").alias("articles_estimate"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_daily_total_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per wiki code: record count and approximate median and 99th percentile of daily totals.

    The rank error of each quantile is at most ``records / accuracy``.
    """
    quantiles = F.percentile_approx("daily_total", [0.5, 0.99], accuracy)
    return (
        records.groupBy("wiki_code")
        .agg(F.count(F.lit(1)).alias("records"), quantiles.alias("_q"))
        .select(
            "wiki_code",
            "records",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p99"),
        )
    )

"""Column expressions that read one page-view dump line.

A dump line holds six space-separated fields::

    wiki_code article_title page_id tag daily_total hourly

The line is split at every single space. Empty fields between two spaces
are kept, trailing empty fields are dropped and fields after the sixth are
ignored; one trailing carriage return is dropped first. The hourly field
packs per-hour counts: a letter ``A``..``Z`` opens hour 0..25 and the
characters up to the next letter are its count, so ``A1C3`` is one view at
hour 0 and three at hour 2. Characters before the first letter count for
hour -1, a letter without a count is skipped, and a repeated hour keeps its
last count.

Everything here is a plain Spark expression, so parsing stays inside the
JVM and is code-generated together with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.functions.integers import decimal_digit_translation, parse_int32

FIELD_COUNT = 6

# One hour entry of the packed field: an optional hour letter, then its count.
HOURLY_TOKEN_PATTERN = r"[A-Z]?[^A-Z]+"

# The same entries, keeping only the last one of each hour letter: an entry
# is dropped when the same letter occurs later with a count after it.
HOURLY_LAST_TOKEN_PATTERN = r"^[^A-Z]+|([A-Z])[^A-Z]+(?!.*\1[^A-Z])"

# Shape of a packed field whose every count is a sign and ASCII digits:
# an optional leading count, then letter runs each followed by a count,
# then optional letters without a count.
_COUNT = r"[+-]?[0-9]+"
HOURLY_SHAPE_PATTERN = rf"^(?:{_COUNT})?(?:[A-Z]+{_COUNT})*[A-Z]*\z"

REASON_VALID = "valid"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_DAILY_TOTAL = "bad_daily_total"
REASON_BAD_HOURLY = "bad_hourly"
REJECT_REASONS = (REASON_TOO_FEW_FIELDS, REASON_BAD_DAILY_TOTAL, REASON_BAD_HOURLY)


def split_fields(line: Column) -> Column:
    """The fields of a dump line as an array of strings."""
    without_cr = F.regexp_replace(line, r"\r\z", "")
    return F.split(F.rtrim(without_cr), " ", -1)


def hourly_entries(hourly: Column, pattern: str = HOURLY_TOKEN_PATTERN) -> Column:
    """Array of ``struct(hour int, views int)``, one per non-empty count, in field order.

    ``views`` is null where the count is not a valid 32-bit integer.
    """
    return F.transform(hourly_tokens(hourly, pattern), hourly_entry)


def hourly_tokens(hourly: Column, pattern: str = HOURLY_TOKEN_PATTERN) -> Column:
    """The entries of a packed field as strings, such as ``["A1", "C3"]``."""
    return F.regexp_extract_all(F.coalesce(hourly, F.lit("")), F.lit(pattern), 0)


def hourly_entry(token: Column) -> Column:
    """``struct(hour, views)`` of one entry string; ``views`` null for a bad count."""
    has_letter = F.substring(token, 1, 1).rlike("^[A-Z]$")
    count_text = F.when(has_letter, F.substring(token, 2, 1 << 30)).otherwise(token)
    return F.struct(
        F.when(has_letter, F.ascii(token) - F.lit(65)).otherwise(F.lit(-1)).alias("hour"),
        parse_int32(count_text).alias("views"),
    )


def hourly_is_valid(hourly: Column) -> Column:
    """True when every count of the packed field is a valid 32-bit integer.

    A field of the right shape whose counts all have at most nine digits is
    valid without looking at single counts; only the rare field with a
    longer count is checked count by count.
    """
    digits, values = decimal_digit_translation()
    text = F.translate(F.coalesce(hourly, F.lit("")), digits, values)
    short_counts = text.rlike(HOURLY_SHAPE_PATTERN) & ~text.rlike("[0-9]{10}")
    per_count = F.forall(hourly_entries(hourly), lambda e: e["views"].isNotNull())
    return F.when(short_counts, F.lit(True)).otherwise(per_count)


def hourly_map(hourly: Column) -> Column:
    """``map<int,int>`` of hour to count from a valid packed field, a repeated hour keeping its last count."""
    return F.map_from_entries(hourly_entries(hourly, HOURLY_LAST_TOKEN_PATTERN))


def reject_reason(fields: Column, daily_total: Column, hourly_ok: Column) -> Column:
    """The first rule a line breaks, or ``valid``."""
    return (
        F.when(F.size(fields) < FIELD_COUNT, F.lit(REASON_TOO_FEW_FIELDS))
        .when(daily_total.isNull(), F.lit(REASON_BAD_DAILY_TOTAL))
        .when(~hourly_ok, F.lit(REASON_BAD_HOURLY))
        .otherwise(F.lit(REASON_VALID))
    )


def file_name_date(file_name: Column) -> Column:
    """View date read from a dump file's base name, or null.

    Characters 11 to 18 (counting from 1) hold year, month and day, each
    read as an integer by the same rule as counts; the prefix before them is
    not checked. A short name, a non-numeric part or an impossible calendar
    date gives null.
    """
    year = parse_int32(F.substring(file_name, 11, 4))
    month = parse_int32(F.substring(file_name, 15, 2))
    day = parse_int32(F.substring(file_name, 17, 2))
    stamp = F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(F.length(file_name) >= 18, F.to_date(stamp))

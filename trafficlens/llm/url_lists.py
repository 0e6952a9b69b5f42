"""Filtering captured URLs by lists as they were when each page was fetched.

A list is a history of dated entries that put a domain or a path on it or take
it off. Entries become intervals of validity, every distinct address is looked
up once under all names that may be listed for it, and captures are joined with
the interval in which they fall. Everything is built from DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.storage import saved


def address(url: Column) -> Column:
    """Host in lower case and path of a URL, without scheme, user, port, query, fragment and closing slashes."""
    rest = F.regexp_replace(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    rest = F.regexp_replace(rest, r"[?#].*$", "")
    host = F.regexp_replace(F.regexp_replace(F.substring_index(rest, "/", 1), r"^.*@", ""), r"\.?(?::\d*)?$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/]*(/.*)$", 1), r"/+$", "")
    return F.concat(F.lower(host), path)


def listed_names(place: Column) -> Column:
    """All entries that would cover an address: its host, the domains above it, and its path at every slash.

    ``a.b.example/x/y`` gives ``a.b.example``, ``b.example``, ``a.b.example/x``
    and ``a.b.example/x/y``. A last label on its own, such as ``example``,
    names no domain unless it is the whole host.
    """
    labels = F.split(F.substring_index(place, "/", 1), r"\.")
    steps = F.split(place, "/")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    return F.array_union(domains, paths)


def intervals(entries: DataFrame) -> DataFrame:
    """``(name, valid_from, valid_to)`` from ``(entry, listed, since)``.

    An entry holds from ``since`` until the next one of the same name, or
    without end (null). ``listed`` tells whether it puts the name on the list
    or takes it off; if both happen at once, the name is on it.
    """
    dated = entries.select(address(F.col("entry")).alias("name"), "since", "listed").where("since is not null and listed is not null and name != ''")
    changes = dated.groupBy("name", "since").agg(F.max("listed").alias("listed"))
    following = F.lead("since").over(Window.partitionBy("name").orderBy("since"))
    return changes.select("name", "listed", F.col("since").alias("valid_from"), following.alias("valid_to")).where("listed").drop("listed")


def blocked_periods(addresses: DataFrame, listed: DataFrame) -> DataFrame:
    """``(address, blocked_from, blocked_to, entry)``: when names of an address were on the list, and which.

    Periods of an address don't overlap: a new one begins whenever one of its
    names is listed or removed. ``entry`` is the shortest name listed all through
    the period, the first in the alphabet if there are several.
    """
    endless = F.lit("9999-12-31").cast("timestamp")
    named = addresses.select("address", F.explode(listed_names(F.col("address"))).alias("name"))
    entry = F.struct(F.length("name").alias("size"), "name", "valid_from", F.coalesce("valid_to", endless).alias("valid_to"))
    # As many entries as an address has names, times how often each was listed.
    held = named.join(listed, "name").groupBy("address").agg(F.collect_list(entry).alias("held"))
    changes = held.withColumn("changes", F.array_sort(F.array_distinct(F.concat("held.valid_from", "held.valid_to"))))
    periods = F.arrays_zip(F.col("changes").alias("blocked_from"), F.slice("changes", F.lit(2), F.size("changes")).alias("blocked_to"))
    then = F.filter("held", lambda e: (e["valid_from"] <= F.col("blocked_from")) & (e["valid_to"] > F.col("blocked_from")))
    return (
        changes.select("address", "held", F.inline(periods))
        .select("address", "blocked_from", "blocked_to", F.array_min(then)["name"].alias("entry"))
        .where("entry is not null")
    )


def check_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows of ``captures`` with ``blocked`` and ``blocked_by``.

    ``captures`` has the columns ``url, fetched_at`` and any others;
    ``entries`` has ``entry`` (a domain, which covers those below it, or a host
    with a path, which covers what is below that), ``listed`` and ``since``. A
    capture is blocked if an entry that covers its URL was on the list at
    ``fetched_at``, from the moment of its listing up to that of its removal.
    ``blocked_by`` is the shortest such entry, null if there is none.

    Captures with a null or empty URL or without a time are not blocked.
    Repeated captures stay repeated. Entries that lack a name, date or
    direction are ignored. Empty tables are allowed on either side. Columns of
    ``captures`` may have any names but the two added ones.
    """
    whole = F.struct(*[F.col(f"`{name}`") for name in captures.columns]).alias("_capture")
    rows = captures.select(whole, address(F.col("url")).alias("address"), F.col("fetched_at").cast("timestamp").alias("_at"))
    addresses = rows.select("address").where("address != ''").distinct()
    dated = entries.withColumn("since", F.col("since").cast("timestamp"))
    periods = saved(blocked_periods(addresses, intervals(dated)), "blocked_periods")
    then = (F.col("c.address") == F.col("p.address")) & (F.col("_at") >= F.col("blocked_from")) & (F.col("_at") < F.col("blocked_to"))
    joined = rows.alias("c").join(periods.alias("p"), then, "left")
    return joined.select(
        *[F.col("_capture").getField(name).alias(name) for name in captures.columns], F.col("entry").isNotNull().alias("blocked"), F.col("entry").alias("blocked_by")
    )

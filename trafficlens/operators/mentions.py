"""The capture report: addresses and protocols per capture, their pairs and counts.

A capture's *address set* and *protocol set* come either from decoded text
(pattern matches in ``capture_dumps``) or from packet headers. Both routes
reduce to two distributed relations of distinct rows, ``(capture, ip)`` and
``(capture, protocol)``, and everything after that is shared:

* pairs are the per-capture product of the two sets, formed by an equi-join
  on ``capture``. The protocol side holds at most four rows per capture, so
  the join output is linear in the number of distinct addresses; a capture
  holding a large share of the addresses is split by adaptive skew-join
  handling instead of landing in one task;
* the protocol ranking counts pair rows per protocol, with partial
  aggregation before the shuffle.

Per-capture arrays are only built where the result itself is an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions import text as tx


def unique_lines(dumps: DataFrame) -> DataFrame:
    """Decoded lines with re-delivered copies of ``(capture, line_no)`` removed."""
    return dumps.dropDuplicates(["capture", "line_no"])


def ip_mentions(dumps: DataFrame, pattern: str = tx.IP_PATTERN) -> DataFrame:
    """``(capture, line_no, match_no, ip)``: every dotted-quad occurrence, one row each."""
    return unique_lines(dumps).select(
        "capture",
        "line_no",
        F.posexplode(tx.ip_matches(F.col("text"), pattern)).alias("_pos", "ip"),
    ).select("capture", "line_no", (F.col("_pos") + 1).cast("int").alias("match_no"), "ip")


def protocol_mentions(dumps: DataFrame) -> DataFrame:
    """``(capture, protocol, mention_count)`` for every protocol written in a capture's text."""
    return (
        unique_lines(dumps)
        .select("capture", F.explode(tx.protocol_matches(F.col("text"))).alias("protocol"))
        .groupBy("capture", "protocol")
        .agg(F.count(F.lit(1)).alias("mention_count"))
    )


def text_addresses(dumps: DataFrame) -> DataFrame:
    """Distinct ``(capture, ip)`` matched in decoded text.

    Sets do not change under repeated rows, so no line de-duplication is
    needed; the distinct runs with partial aggregation.
    """
    return dumps.select("capture", F.explode(tx.ip_matches(F.col("text"))).alias("ip")).distinct()


def text_protocols(dumps: DataFrame) -> DataFrame:
    """Distinct ``(capture, protocol)`` matched in decoded text."""
    return dumps.select("capture", F.explode(tx.protocol_matches(F.col("text"))).alias("protocol")).distinct()


def ip_protocol_pairs(addresses: DataFrame, protocols: DataFrame) -> DataFrame:
    """``(capture, ip, protocol)``: every address of a capture with every protocol of the same capture."""
    return addresses.join(protocols, "capture", "inner").select("capture", "ip", "protocol")


def value_sets(captures: DataFrame, addresses: DataFrame, protocols: DataFrame) -> DataFrame:
    """One row per capture: ``ips`` and ``protocols`` as ascending arrays, empty when none.

    ``captures`` lists every capture that must appear, matched or not.
    """
    ips = addresses.groupBy("capture").agg(F.sort_array(F.collect_list("ip")).alias("ips"))
    protos = protocols.groupBy("capture").agg(F.sort_array(F.collect_list("protocol")).alias("protocols"))
    empty = F.array().cast("array<string>")
    return (
        captures.select("capture")
        .distinct()
        .join(ips, "capture", "left")
        .join(protos, "capture", "left")
        .select(
            "capture",
            F.coalesce("ips", empty).alias("ips"),
            F.coalesce("protocols", empty).alias("protocols"),
        )
    )


def pair_arrays(captures: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per capture: its pairs as an ascending ``array<struct<ip,protocol>>`` and their count."""
    nested = pairs.groupBy("capture").agg(
        F.sort_array(F.collect_list(F.struct("ip", "protocol"))).alias("pairs")
    )
    empty = F.array().cast("array<struct<ip:string,protocol:string>>")
    return (
        captures.select("capture")
        .distinct()
        .join(nested, "capture", "left")
        .select("capture", F.coalesce("pairs", empty).alias("pairs"))
        .select("capture", F.size("pairs").cast("int").alias("pair_count"), "pairs")
    )


def flatten_pairs(arrays: DataFrame) -> DataFrame:
    """``(capture, ip, protocol)``: one row per element of each capture's pair array."""
    return arrays.select("capture", F.inline("pairs"))


def distinct_ips(pairs: DataFrame) -> DataFrame:
    return pairs.select("ip").distinct()


def distinct_ip_count(pairs: DataFrame) -> DataFrame:
    """Exactly one row: the exact number of distinct addresses, 0 for no pairs."""
    return distinct_ips(pairs).agg(F.count(F.lit(1)).alias("ip_count"))


def approx_distinct_ip_count(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exactly one row: a HyperLogLog++ estimate of the distinct address count."""
    return pairs.agg(F.approx_count_distinct("ip", rsd).cast("double").alias("ip_count_estimate"))


def protocol_pair_counts(pairs: DataFrame) -> DataFrame:
    """``(protocol, pair_count)``: pair rows per protocol over all captures."""
    return pairs.groupBy("protocol").agg(F.count("ip").alias("pair_count"))


def rank_protocols(counts: DataFrame) -> DataFrame:
    """Adds ``position``: 1 for the largest pair count, ties by protocol ascending.

    The input has one row per protocol name (at most four), so a single
    ordered window is cheap.
    """
    order = Window.orderBy(F.desc("pair_count"), F.asc("protocol"))
    return counts.select(F.row_number().over(order).alias("position"), "protocol", "pair_count")


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows under ``order_by``, planned as a distributed top-n."""
    return df.orderBy(*order_by).limit(n)


def show_uncut(df: DataFrame, n: int = 20) -> None:
    """Prints the first ``n`` rows with every cell in full."""
    df.show(n, truncate=False)


def invalid_ip_mentions(mentions: DataFrame) -> DataFrame:
    """Per capture: all dotted-quad matches, distinct match texts and matches that are not valid IPv4."""
    per_text = mentions.groupBy("capture", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("capture").agg(
        F.sum("n").alias("mentions"),
        F.count(F.lit(1)).alias("distinct_mentions"),
        F.sum(F.when(tx.is_valid_ipv4(F.col("ip")), F.lit(0)).otherwise(F.col("n"))).alias("invalid"),
    )


def dump_summary(dumps: DataFrame) -> DataFrame:
    """Per capture: rows, distinct lines, repeated rows, highest line number and truncated lines."""
    per_line = dumps.groupBy("capture", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("text").contains("[|").cast("int")).alias("truncated"),
    )
    return per_line.groupBy("capture").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.max("line_no").alias("max_line_no"),
        F.sum("truncated").cast("bigint").alias("truncated_lines"),
    )


def document_ip_mentions(documents: DataFrame) -> DataFrame:
    """``(doc_id, ip, occurrences)``: dotted quads in free text, digits of any script counting."""
    return (
        documents.select("doc_id", F.explode(tx.ip_matches(F.col("text"), tx.UNICODE_IP_PATTERN)).alias("ip"))
        .groupBy("doc_id", "ip")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )

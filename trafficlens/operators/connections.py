"""Who talks to whom by name, and whether connections come about.

Input is the packet table of :mod:`trafficlens.sources.pcap`, decoded with
the payloads of the DNS port for everything that needs names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions import packet as pk
from trafficlens.functions import payloads

SEQUENCE_NUMBERS = 2**32
MINUTE_US = 60_000_000


def dns_messages(packets: DataFrame) -> DataFrame:
    """Packets that hold a DNS message, with its parts in ``message``; UDP to or from the DNS port."""
    on_port = (F.col("src_port") == payloads.DNS_PORT) | (F.col("dst_port") == payloads.DNS_PORT)
    parsed = packets.where(on_port & F.col("payload").isNotNull()).withColumn("message", payloads.dns_message("payload"))
    return parsed.drop("payload").where(F.col("message").isNotNull())


def dns_answers(packets: DataFrame) -> DataFrame:
    """One row per IPv4 address in the answers of DNS responses.

    ``client_value`` is the IPv4 address that the response went to, and
    ``answer_no`` the record's place in the answer section.
    """
    responses = dns_messages(packets).where((F.col("src_port") == payloads.DNS_PORT) & F.col("message.response"))
    return responses.select(
        "capture", "packet_no", "ts_us", "ts", F.col("dst_ip_value").alias("client_value"),
        F.col("message.query_name").alias("query_name"), F.inline("message.addresses"),
    ).withColumn("ip", pk.dotted_quad(F.col("ip_value")))


def dns_lookups(packets: DataFrame) -> DataFrame:
    """Per domain name: lookups by outcome, and the median time until the first response.

    A lookup is a client's question to a server, however often it was sent.
    It is answered if any response says so, else the name is unknown if one
    says that, else it failed if there was any response.
    """

    def address(side: str) -> Column:
        return F.coalesce(F.hex(f"{side}_ip_value"), F.hex(f"{side}_ip6_bytes"))

    def end(of_client: str, of_server: str) -> Column:
        return F.when(F.col("message.response"), of_server).otherwise(of_client)

    known = dns_messages(packets).where(F.col("message.query_type").isNotNull())
    directed = F.when(F.col("message.response"), F.col("src_port")).otherwise(F.col("dst_port")) == payloads.DNS_PORT
    sent = known.where(directed).select(
        "capture",
        end(address("src"), address("dst")).alias("client"),
        end(F.col("src_port"), F.col("dst_port")).alias("client_port"),
        end(address("dst"), address("src")).alias("server"),
        "message.id", "message.query_name", "message.query_type", "message.response", "message.code", "ts_us",
    )
    asked = ~F.col("response")
    lookups = (
        sent.groupBy("capture", "client", "client_port", "server", "id", "query_name", "query_type")
        .agg(
            F.bool_or(asked).alias("asked"),
            F.bool_or("response").alias("any"),
            F.bool_or(F.col("response") & (F.col("code") == 0)).alias("good"),
            F.bool_or(F.col("response") & (F.col("code") == 3)).alias("no_name"),
            (F.min(F.when(F.col("response"), F.col("ts_us"))) - F.min(F.when(asked, F.col("ts_us")))).alias("_us"),
        )
        .where("asked")
    )
    return lookups.groupBy("query_name").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count_if("good").alias("answered"),
        F.count_if(~F.col("good") & F.col("no_name")).alias("no_such_name"),
        F.count_if(~F.col("good") & ~F.col("no_name") & F.col("any")).alias("failed"),
        F.count_if(~F.col("any")).alias("unanswered"),
        (F.median(F.when(F.col("_us") >= 0, F.col("_us"))) / 1000).alias("median_ms"),
    )


def domain_traffic(packets: DataFrame, answers: DataFrame, slot_us: int = MINUTE_US) -> DataFrame:
    """Packets and bytes per domain name, by the answer a client last got for the other address.

    ``answers`` comes from :func:`dns_answers`. Packets of one pair of
    addresses are looked at a slot of time after the other, so that a busy
    pair is spread over many tasks. The last answer before a slot is carried
    into it as if it had arrived at its start. DNS packets themselves and
    packets without a time are left out. Packets that no answer names are
    added up under a null ``domain``.
    """
    pair = ["capture", "low", "high"]

    def events(df: DataFrame, one: str, other: str, size: Column, name: Column) -> DataFrame:
        return df.where(F.col("ts_us").isNotNull() & F.col(one).isNotNull() & F.col(other).isNotNull()).select(
            "capture", F.least(one, other).alias("low"), F.greatest(one, other).alias("high"),
            (F.col("ts_us") - F.pmod("ts_us", F.lit(slot_us))).alias("slot"), "ts_us", "packet_no",
            size.cast("bigint").alias("bytes"), name.alias("name"),
        )

    dns = (F.col("ip_proto") == pk.PROTO_UDP) & ((F.col("src_port") == payloads.DNS_PORT) | (F.col("dst_port") == payloads.DNS_PORT))
    name = F.struct(F.col("query_name").alias("domain"), F.col("client_value").alias("client"), F.col("ip_value").alias("server"))
    traffic = events(packets.where(~F.coalesce(dns, F.lit(False))), "src_ip_value", "dst_ip_value", F.col("original_bytes"), F.lit(None))
    named = events(answers.where(F.col("query_name").isNotNull()), "client_value", "ip_value", F.lit(None), name)

    last = F.max_by("name", F.struct("ts_us", "packet_no")).alias("name")
    per_slot = named.groupBy(*pair, "slot").agg(last).unionByName(
        traffic.select(*pair, "slot").distinct(), allowMissingColumns=True
    )
    before = Window.partitionBy(*pair).orderBy("slot").rangeBetween(Window.unboundedPreceding, -1)
    carried = per_slot.withColumn("name", F.last("name", ignorenulls=True).over(before)).where(F.col("name").isNotNull()).distinct()
    carried = carried.select(
        *pair, "slot", F.col("slot").alias("ts_us"), F.lit(-1).cast("bigint").alias("packet_no"), F.lit(None).cast("bigint").alias("bytes"), "name"
    )

    in_time = Window.partitionBy(*pair, "slot").orderBy("ts_us", "packet_no")
    labelled = traffic.unionByName(named).unionByName(carried).withColumn("name", F.last("name", ignorenulls=True).over(in_time))
    return (
        labelled.where(F.col("bytes").isNotNull())
        .groupBy("name.domain", "name.client", "name.server")
        .agg(F.count(F.lit(1)).alias("packets"), F.sum("bytes").alias("bytes"))
        .groupBy("domain")
        .agg(
            F.sum("packets").alias("packets"),
            F.sum("bytes").alias("bytes"),
            F.when(F.col("domain").isNotNull(), F.count_distinct("client")).alias("clients"),
            F.when(F.col("domain").isNotNull(), F.count_distinct("server")).alias("servers"),
        )
    )


def connection_attempts(packets: DataFrame) -> DataFrame:
    """One row per TCP connection attempt over IPv4: who, where to, ``answered`` and ``completed``.

    The three packets of a handshake name the same first sequence number:
    the client sends it, the server confirms it plus one, and the client goes
    on from there, confirming the server's own number plus one. So all three
    meet in a group without a join, in any order. Numbers wrap at 2^32.
    """
    flags = F.col("tcp_flags")
    syn, ack, reset = (flags.bitwiseAND(bit) != 0 for bit in (pk.TCP_SYN, pk.TCP_ACK, pk.TCP_RST))
    asks, answers, confirms = syn & ~ack, syn & ack, ~syn & ack & ~reset

    def shifted(column: str, by: int) -> Column:
        return F.pmod(F.col(column) + by, F.lit(SEQUENCE_NUMBERS))

    def side(client: str, server: str) -> Column:
        return F.when(answers, F.col(server)).otherwise(F.col(client))

    tcp = packets.where(F.col("src_ip_value").isNotNull() & F.col("tcp_seq").isNotNull() & (asks | answers | confirms))
    steps = tcp.select(
        "capture",
        side("src_ip_value", "dst_ip_value").alias("client_value"),
        side("src_port", "dst_port").alias("client_port"),
        side("dst_ip_value", "src_ip_value").alias("server_value"),
        side("dst_port", "src_port").alias("server_port"),
        F.when(asks, F.col("tcp_seq")).when(answers, shifted("tcp_ack", -1)).otherwise(shifted("tcp_seq", -1)).alias("first_seq"),
        F.when(answers, shifted("tcp_seq", 1)).when(confirms, F.col("tcp_ack")).alias("server_seq"),
        asks.alias("asks"), answers.alias("answers"), confirms.alias("confirms"),
    )
    attempt = ["capture", "client_value", "client_port", "server_value", "server_port", "first_seq"]
    return (
        steps.groupBy(*attempt, "server_seq")
        .agg(*[F.bool_or(step).alias(step) for step in ("asks", "answers", "confirms")])
        .groupBy(*attempt)
        .agg(
            F.bool_or("asks").alias("attempted"),
            F.bool_or("answers").alias("answered"),
            F.bool_or(F.col("answers") & F.col("confirms")).alias("completed"),
        )
        .where("attempted")
        .drop("attempted")
    )


def unanswered_clients(packets: DataFrame, min_attempts: int = 20) -> DataFrame:
    """``(client_value)`` of clients with ``min_attempts`` or more connection attempts in one capture, most of them unanswered."""
    attempts, answered = F.count(F.lit(1)).alias("attempts"), F.count_if("answered").alias("answered")
    per_capture = connection_attempts(packets).groupBy("capture", "client_value").agg(attempts, answered)
    suspects = (F.col("attempts") >= min_attempts) & (2 * F.col("answered") < F.col("attempts"))
    return per_capture.where(suspects).select("client_value").distinct()


def tcp_handshakes(packets: DataFrame) -> DataFrame:
    """Connection attempts per server and port: how many were answered and completed, and by how many clients."""
    return (
        connection_attempts(packets)
        .groupBy("server_value", "server_port", "client_value")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if("answered").alias("answered"), F.count_if("completed").alias("completed"))
        .groupBy("server_value", "server_port")
        .agg(*[F.sum(c).alias(c) for c in ("attempts", "answered", "completed")], F.count(F.lit(1)).alias("clients"))
        .select(pk.dotted_quad(F.col("server_value")).alias("server_ip"), "server_port", "attempts", "answered", "completed", "clients")
    )

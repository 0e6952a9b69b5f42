"""Patterns that find addresses and protocol names in decoded capture text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dotted quad: four runs of one to three digits joined by dots, on word
# boundaries. There is no range check, so 999.1.1.1 matches, and a trailing
# ".port" is left out of the match.
IP_PATTERN = r"\b(?:\d{1,3}\.){3}\d{1,3}\b"

# The same pattern where digits and word characters of every script count.
UNICODE_IP_PATTERN = "(?U)" + IP_PATTERN

# Protocol names as the decoder prints them: exact upper case, also inside
# longer words (ICMPv6 gives ICMP, MPTCP gives TCP).
PROTOCOL_PATTERN = r"TCP|UDP|ICMP|QUIC"

# A syntactically valid IPv4 address: four parts 0..255, no leading zeros.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
VALID_IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def ip_matches(text: Column, pattern: str = IP_PATTERN) -> Column:
    """Array of the non-overlapping dotted-quad matches in ``text``, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def protocol_matches(text: Column) -> Column:
    """Array of the protocol names written in ``text``, left to right."""
    return F.regexp_extract_all(text, F.lit(PROTOCOL_PATTERN), 0)


def is_valid_ipv4(text: Column) -> Column:
    return text.rlike(VALID_IPV4_PATTERN)

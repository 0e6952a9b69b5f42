"""Strict 32-bit integer parsing as a Spark column expression.

Page-view dumps carry counts that the original producer reads with the
rules of a signed 32-bit decimal integer: an optional ``+`` or ``-``, then
one or more decimal digits, nothing else (no spaces, no fractions, no
exponent), and a value inside the 32-bit range. Decimal digits of any
script count, so the Arabic-Indic or full-width forms of ``4`` are read as 4.
Spark's own cast trims white space and only knows ASCII digits, so it is
wrapped here by a digit translation and a pattern guard.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def decimal_digit_translation() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII digit.

    The table is derived from the Unicode database rather than written out.
    """
    digits, values = [], []
    for code_point in range(128, sys.maxunicode + 1):
        char = chr(code_point)
        if unicodedata.category(char) == "Nd":
            digits.append(char)
            values.append(str(unicodedata.digit(char)))
    return "".join(digits), "".join(values)


def parse_int32(text: Column) -> Column:
    """The value of ``text`` as a 32-bit signed decimal integer, else null.

    Null is returned for an empty string, any character other than one
    leading sign and decimal digits, and values outside the 32-bit range.
    """
    digits, values = decimal_digit_translation()
    ascii_text = F.translate(text, digits, values)
    return F.when(ascii_text.rlike(r"^[+-]?[0-9]+\z"), ascii_text.try_cast("int"))

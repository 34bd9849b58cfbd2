"""Rendering of SNMP values and index arcs as label text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT = "�"


def utf8_text(b: Column) -> Column:
    """Bytes as UTF-8 text; each run of invalid bytes becomes one U+FFFD."""
    return F.regexp_replace(F.make_valid_utf8(b.cast("string")), REPLACEMENT + "+", REPLACEMENT)


def hex_upper(b: Column) -> Column:
    return F.upper(F.hex(b))


def octet_hex(b: Column) -> Column:
    """'0x' plus upper-case hex; empty bytes give ''."""
    h = hex_upper(b)
    return F.when(F.length(b) == 0, F.lit("")).otherwise(F.concat(F.lit("0x"), h))


def mac_text(b: Column) -> Column:
    """Upper-case hex pairs joined by ':'."""
    h = hex_upper(b)
    return F.regexp_replace(h, r"(..)(?!$)", "$1:")


def ipv4_text(b: Column) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)),
                                    lambda i: F.conv(F.hex(F.substring(b, i, 1)), 16, 10)), ".")


def ipv6_text(b: Column) -> Column:
    """Eight groups of four upper-case hex digits, never shortened."""
    h = hex_upper(b)
    return F.regexp_replace(h, r"(.{4})(?!$)", "$1:")


def oid_arcs(oid: Column) -> Column:
    """Dotted OID text to an array of bigint arcs (no leading dot)."""
    return F.split(F.regexp_replace(oid, r"^\.", ""), r"\.").try_cast("array<bigint>")


def float_text(x: Column) -> Column:
    """A double in plain decimal notation (no exponent), shortest form."""
    as_dec = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,10)").cast("string"), r"0+$", ""), r"\.$", "")
    return F.when(x.isNull(), F.lit(None)).when(F.isnan(x), F.lit("NaN")) \
        .when(x == float("inf"), F.lit("+Inf")).when(x == float("-inf"), F.lit("-Inf")) \
        .otherwise(F.coalesce(as_dec, x.cast("string")))


# strftime directives and their Spark datetime-pattern equivalents.
STRFTIME_TO_SPARK = {
    "%Y": "yyyy", "%y": "yy", "%m": "MM", "%d": "dd", "%e": "d", "%H": "HH", "%I": "hh",
    "%M": "mm", "%S": "ss", "%b": "MMM", "%h": "MMM", "%B": "MMMM", "%p": "a", "%j": "DDD",
    "%f": "SSSSSS", "%z": "Z", "%Z": "z", "%%": "%",
}
WEEKDAYS = r"\b(?:Mon|Tues?|Wed(?:nes)?|Thu(?:rs)?|Fri|Sat(?:ur)?|Sun)(?:day)?\b"


def strftime_to_spark(pattern: str) -> str:
    """Translate a strftime pattern to a Spark datetime pattern (literals quoted).

    A day that stands alone may have one digit.  Weekdays (%a, %A) have no
    part in the result; take them out of the text with ``WEEKDAYS``.
    """
    out = []
    for part in re.findall(r"%.|[^%]+|%$", re.sub("%[aA]", "", pattern)):
        text = STRFTIME_TO_SPARK.get(part)
        if text is None:
            text = "'" + part.replace("'", "''") + "'" if re.search("[A-Za-z]", part) else part.replace("'", "''")
        out.append(text)
    return re.sub(r"(?<![A-Za-z])dd(?![A-Za-z])", "d", "".join(out))

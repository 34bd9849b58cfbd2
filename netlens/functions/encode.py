"""Numeric encodings used as model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ipv4_to_int(ip: Column) -> Column:
    """Big-endian unsigned value of a dotted IPv4 text; 0 when null, empty or invalid.

    A group with a leading zero is octal (``010`` is 8); a group with a
    digit 8 or 9 after a leading zero, or a value above 255, is invalid.
    """
    parts = F.split(ip, r"\.")
    octets = F.transform(
        parts,
        lambda p: F.when(p.rlike(r"^0[0-7]*$"), F.conv(p, 8, 10).cast("bigint"))
        .when(p.rlike(r"^[1-9][0-9]{0,11}$"), p.cast("bigint"))
        .otherwise(F.lit(-1).cast("bigint")))
    valid = (F.size(parts) == 4) & F.forall(octets, lambda o: (o >= 0) & (o <= 255))
    value = F.aggregate(octets, F.lit(0).cast("bigint"), lambda acc, o: acc * 256 + o)
    return F.when(ip.isNotNull() & valid, value).otherwise(F.lit(0).cast("bigint"))


def md5_bucket(text: Column, buckets: int) -> Column:
    """First 8 hex digits of MD5 read as unsigned, modulo ``buckets``; null gives 0."""
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.when(text.isNull(), F.lit(0)).otherwise(F.pmod(head, F.lit(buckets)).cast("int"))

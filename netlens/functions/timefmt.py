"""Parsing of ISO-8601 texts into instants, independent of the session zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, T or space, time, optional fraction, optional Z or +hh:mm offset
ISO_T_OR_SPACE = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
# the same with a T separator only
ISO_T_ONLY = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def iso_instant(text: Column, pattern: str = ISO_T_OR_SPACE) -> Column:
    """Instant of an ISO-8601 text; a missing offset means UTC; else null.

    Invalid calendar dates (February 30th) give null.
    """
    date = F.regexp_extract(text, pattern, 1)
    clock = F.regexp_extract(text, pattern, 2)
    frac = F.regexp_extract(text, pattern, 3)
    zone = F.regexp_extract(text, pattern, 4)
    frac6 = F.when(frac == "", F.lit("")).otherwise(F.substring(frac, 1, 7))
    zone_norm = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    normal = F.concat(date, F.lit("T"), clock, frac6, zone_norm)
    return F.when(text.rlike(pattern), F.try_to_timestamp(normal))


def parse_utc(text: str) -> datetime:
    """Driver-side parameter parsing: ISO text to an aware UTC datetime."""
    dt = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def last_complete_local_hour(now: str, zone: str = "Asia/Dhaka"):
    """The last complete hour of ``zone`` ending by ``now``.

    Returns (start_utc, end_utc, local_day 'YYYY-MM-DD', 'HH-HH' label).
    """
    tz = ZoneInfo(zone)
    local_now = parse_utc(now).astimezone(tz)
    local_end = local_now.replace(minute=0, second=0, microsecond=0)
    local_start = local_end - timedelta(hours=1)
    label = f"{local_start.hour:02d}-{local_end.hour:02d}"
    return (local_start.astimezone(timezone.utc), local_end.astimezone(timezone.utc),
            local_start.strftime("%Y-%m-%d"), label)


def ts_literal(dt: datetime) -> Column:
    """Timestamp literal for an aware datetime (folded into pushed-down filters)."""
    return F.to_timestamp(F.lit(dt.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")))

"""Text signals taken from log messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event phrases in rule order; the first one contained in a message wins.
EVENT_PHRASES = ["Incorrectly Advertised", "Duplicate", "High Latency", "reset"]

# Keywords that flag a message as an error report (matched on lower case).
ERROR_KEYWORDS = ["error", "timeout", "failed", "unreachable"]

# Syslog severity names for codes 0 to 7.
SEVERITY_NAMES = ["emergency", "alert", "critical", "error", "warning", "notice",
                  "informational", "debug"]

# Older level-name scores.
LEVEL_SCORES = {"INFO": 1, "WARN": 2, "ERROR": 3}

# A dotted quad of 1-3 digit groups, no range check.
DOTTED_QUAD = r"(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})"


def classify_event(msg: Column, phrases=EVENT_PHRASES) -> Column:
    """First phrase (in rule order) contained in ``msg`` ignoring case, else null."""
    low = F.lower(msg)
    expr = None
    for phrase in phrases:
        cond = low.contains(phrase.lower())
        expr = F.when(cond, F.lit(phrase)) if expr is None else expr.when(cond, F.lit(phrase))
    return expr


def leftmost_phrase(msg: Column, phrases=EVENT_PHRASES) -> Column:
    """Leftmost case-sensitive occurrence of any phrase, '' when none."""
    alternation = "|".join(p.replace(" ", r"\ ") for p in phrases)
    return F.regexp_extract(msg, f"({alternation})", 1)


def extract_peer_ip(msg: Column) -> Column:
    """First dotted quad in the text; '' when none; null stays null."""
    return F.regexp_extract(msg, DOTTED_QUAD, 1)


def has_error_keyword(msg: Column) -> Column:
    return F.lower(msg).rlike("|".join(ERROR_KEYWORDS))


def severity_name(code: Column) -> Column:
    names = F.array(*[F.lit(n) for n in SEVERITY_NAMES])
    return F.when((code >= 0) & (code <= 7), F.element_at(names, (code + 1).cast("int")))


def level_score(level: Column, scores=LEVEL_SCORES) -> Column:
    expr = None
    for name, score in scores.items():
        cond = level == name
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(0))


def number_text(text: Column) -> Column:
    """Double of a trimmed decimal / exponent / NaN / Infinity text, else null."""
    t = F.trim(text)
    ok = t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$") | \
        F.lower(t).isin("nan", "+nan", "-nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")
    return F.when(ok, t.try_cast("double"))

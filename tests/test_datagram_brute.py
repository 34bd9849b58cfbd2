"""Datagram normalisation, replay repair and cursor audit against plain Python, row by row."""

import json
import os
import re
from datetime import datetime, timezone
from decimal import Decimal, InvalidOperation

import pytest

from netlens.operators import ingest as I
from netlens.operators import logs as L
from netlens.plans.logs import replay_records
from netlens.sources.ingest import read_cursor_updates
from netlens.sources.logs import read_log_datagrams

NAMES = ["emergency", "alert", "critical", "error", "warning", "notice", "informational", "debug"]
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def _obj(text):
    t = text.strip()
    if not (t.startswith("{") and t.endswith("}")):
        return None
    try:
        o = json.loads(t)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _instant(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    frac = (m.group(3) or "")[:7]
    zone = m.group(4) or "+00:00"
    zone = "+00:00" if zone == "Z" else zone
    try:
        dt = datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{frac}{zone}")
    except ValueError:
        return None
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return None if isinstance(v, (dict, list)) else str(v)


def _severity(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    s = str(v).strip() if isinstance(v, (str, float)) else None
    if s is None or not re.match(r"^[+-]?(\d+\.?\d*|\.\d+)$", s):
        return None
    try:
        return int(Decimal(s))
    except (InvalidOperation, ValueError):
        return None


def brute_normalize(r):
    obj = _obj(r["message"]) if r["type"] == "cisco_logs" and re.search(r"\{.*\}", r["message"], re.S) else None
    if obj is None:
        return (r["arrival_ts"], None, None, r["message"] if r["type"] != "cisco_logs" else None, None, None)
    n = _severity(obj.get("severity_num"))
    level = NAMES[n] if n is not None and 0 <= n <= 7 else "unknown"
    return (_instant(obj.get("timestamp")) or r["arrival_ts"], _text(obj.get("hostname")), _text(obj.get("app_name")),
            _text(obj.get("msg")), level, -1 if n is None else n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_normalize_matches_python(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = read_log_datagrams(spark, d)
    got = {r["log_id"]: r for r in L.normalize_datagrams(raw).collect()}
    for r in raw.collect():
        g = got[r["log_id"]]
        assert (g["event_ts"], g["host_name"], g["observer_product"], g["message"], g["level"], g["level_num"]) \
            == brute_normalize(r), r["log_id"]


def brute_replay(r, now):
    obj = _obj(r["message"])
    if obj is None:
        return None
    ts = obj.get("timestamp")
    out = now
    m = ISO.match(ts) if isinstance(ts, str) else None
    if m and _instant(ts) is not None:
        digits = ((m.group(3) or ".")[1:7]).ljust(6, "0")
        frac = "" if digits == "000000" else "." + digits
        zone = m.group(4) or ""
        zone = "+00:00" if zone == "Z" else zone
        out = f"{m.group(1)}T{m.group(2)}{frac}{zone}"
    sev = obj.get("severity_num")
    name = NAMES[int(sev)] if isinstance(sev, (int, float)) and not isinstance(sev, bool) and sev == int(sev) \
        and 0 <= sev <= 7 else "informational"
    return (out, name, _text(obj.get("msg")))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_python(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = read_log_datagrams(spark, d)
    now = "2026-02-05T00:00:00"
    got = {r["log_id"]: (r["timestamp"], r["severity"], r["msg"]) for r in replay_records(raw, now).collect()}
    want = {r["log_id"]: brute_replay(r, now) for r in raw.collect()}
    assert got == {k: v for k, v in want.items() if v is not None}


def test_cursor_audit_matches_python(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = read_cursor_updates(spark, d).collect()
    iso_t = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
    want = {}
    for r in sorted(rows, key=lambda x: x["seq"]):
        st = want.setdefault(r["stream"], {"updates": 0, "invalid": 0, "back": 0, "latest": None})
        st["updates"] += 1
        v = r["last_ingested_iso"]
        inst = _instant(v) if iso_t.match(v) else None
        if inst is None:
            st["invalid"] += 1
            continue
        if st["latest"] is not None and inst < st["latest"]:
            st["back"] += 1
        st["latest"] = inst
    got = {r["stream"]: r for r in I.cursor_audit(read_cursor_updates(spark, d)).collect()}
    for s, st in want.items():
        g = got[s]
        assert (g["updates"], g["invalid_values"], g["backward_moves"], g["latest_instant"]) == \
            (st["updates"], st["invalid"], st["back"], st["latest"]), s

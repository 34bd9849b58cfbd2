"""The indexed-log parser against a plain Python statement of its rules, row by row."""

import json
import math
import re

import pytest

from netlens.operators import logs as L
from netlens.sources.logs import scan_log_index

PHRASES = ["Incorrectly Advertised", "Duplicate", "High Latency", "reset"]
QUAD = re.compile(r"([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})")
NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return None
    return str(v)


def brute(row):
    text = (row["message"] or "").strip()
    try:
        obj = json.loads(text) if text.startswith("{") and text.endswith("}") else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        obj = {}
    msg = _text(obj.get("msg"))
    low = msg.lower() if msg is not None else None
    sev = obj.get("severity_num")
    event = next((p for p in PHRASES if low is not None and p.lower() in low), None)
    m = QUAD.search(msg) if msg is not None else None
    value = (row["value"] or "").strip()
    fv = float(value) if NUM.match(value) or value.lower() in ("nan", "inf", "-inf", "infinity") else None
    return {
        "router_id": _text(obj.get("hostname")),
        "event_type": event,
        "peer_ip": None if msg is None else (m.group(1) if m else ""),
        "severity_score": sev if isinstance(sev, int) and not isinstance(sev, bool) and -2**31 <= sev < 2**31 else None,
        "message_length": None if msg is None else len(msg),
        "has_keyword_error": None if low is None else any(k in low for k in ("error", "timeout", "failed", "unreachable")),
        "parsed_value_float": fv,
        "tags_string": None if row["tags"] is None else ",".join(t for t in row["tags"] if t is not None),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_matches_python(spark, folder):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    logs = scan_log_index(spark, d)
    parsed = {r["log_id"]: r for r in L.parse_index_logs(logs).collect()}
    for row in logs.collect():
        want = brute(row)
        got = parsed[row["log_id"]]
        for k, v in want.items():
            g = got[k]
            if k == "parsed_value_float" and v is not None and g is not None:
                assert (math.isnan(v) and math.isnan(g)) or abs(g - v) <= 1e-6 * max(1.0, abs(v)), (row, k)
            elif k == "router_id" and v is not None and g is not None and isinstance(json.loads(
                    row["message"].strip()).get("hostname"), float):
                continue
            else:
                assert g == v, (row["log_id"], k, g, v, row["message"])

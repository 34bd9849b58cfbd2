"""Series evaluation over the sample table against plain Python, tick by tick."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

from netlens.plans import alerts as jobs

START = datetime(2026, 2, 2, 9, 0)
TICKS = [START + timedelta(seconds=30 * k) for k in range(241)]


def _series(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = spark.read.parquet(f"{d}/samples.parquet").collect()
    seen = set()
    series = defaultdict(list)
    for r in raw:
        labels = ",".join(f"{l['name']}={l['value']}" for l in sorted(r["labels"], key=lambda l: l["name"])
                          if l["value"])
        key = (r["metric"], labels, r["ts"], r["value"])
        if key in seen:
            continue
        seen.add(key)
        series[(r["metric"], labels)].append((r["ts"], r["value"]))
    return d, series


def test_instant_changes_and_rates(spark):
    d, series = _series(spark, "sf0.001")
    want_iv, want_ch, want_rate = {}, {}, {}
    for (metric, labels), pts in series.items():
        for t in TICKS:
            inside = [(ts, v) for ts, v in pts if t - timedelta(minutes=5) < ts <= t]
            if inside:
                last = max(ts for ts, _ in inside)
                live = [v for ts, v in inside if ts == last and v is not None]
                if live:
                    want_iv[(t, metric, labels)] = max(live)
            if metric == "ifOperStatus":
                vals = sorted((ts, v) for ts, v in pts if v is not None and t - timedelta(minutes=2) < ts <= t)
                if vals:
                    want_ch[(t, labels)] = float(sum(1 for a, b in zip(vals, vals[1:]) if a[1] != b[1]))
            if metric.startswith("unifiVap"):
                by_ts = {}
                for ts, v in pts:
                    if v is not None and t - timedelta(minutes=5) < ts <= t:
                        by_ts[ts] = max(by_ts.get(ts, v), v)
                if len(by_ts) >= 2:
                    (t1, v1), (t2, v2) = sorted(by_ts.items())[-2:]
                    inc = v2 if v2 < v1 else v2 - v1
                    want_rate[(t, metric, labels)] = inc / (t2 - t1).total_seconds()
    got_iv = {(r["eval_ts"], r["metric"], r["labels"]): r["value"] for r in jobs.instant_vector(spark, d).collect()}
    assert got_iv == want_iv
    got_ch = {(r["eval_ts"], r["labels"]): r["value"] for r in jobs.range_changes(spark, d).collect()}
    assert got_ch == want_ch
    got_rate = {(r["eval_ts"], r["metric"], r["labels"]): r["value"] for r in jobs.instant_rate(spark, d).collect()}
    assert got_rate.keys() == want_rate.keys()
    assert all(abs(got_rate[k] - v) <= 1e-9 * max(1.0, abs(v)) for k, v in want_rate.items())


def test_series_quality(spark):
    d, series = _series(spark, "odd")
    raw = spark.read.parquet(f"{d}/samples.parquet").collect()
    rows = defaultdict(int)
    kinds = {}
    for r in raw:
        labels = ",".join(f"{l['name']}={l['value']}" for l in sorted(r["labels"], key=lambda l: l["name"])
                          if l["value"])
        rows[(r["metric"], labels)] += 1
        kinds[(r["metric"], labels)] = kinds.get((r["metric"], labels)) or r["kind"] == "counter"
    got = {(r["metric"], r["labels"]): r for r in jobs.series_quality_report(spark, d).collect()}
    for key, pts in series.items():
        g = got[key]
        live = sorted((ts, v) for ts, v in pts if v is not None)
        gaps = sum(1 for a, b in zip(live, live[1:]) if (b[0] - a[0]).total_seconds() > 300)
        resets = sum(1 for a, b in zip(live, live[1:]) if b[1] < a[1]) if kinds[key] else 0
        assert (g["rows"], g["samples"], g["stale"], g["gaps"], g["resets"]) == \
            (rows[key], len(pts), sum(1 for _, v in pts if v is None), gaps, resets), key

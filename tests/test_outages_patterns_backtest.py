"""Outages, new message patterns and replayed alert rules against plain statements of their rules."""

import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from netlens.operators import alerts as A
from netlens.operators import logs as L
from netlens.plans import alerts, logs
from netlens.sources.logs import scan_log_index


@pytest.fixture(params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def plain_outages(rows, within_s=120):
    """Links every pair of fault logs in turn."""
    part = list(range(len(rows)))

    def find(i):
        while part[i] != i:
            i = part[i]
        return i

    for key in ("router_id", "peer_ip"):
        by_key = defaultdict(list)
        for i, r in enumerate(rows):
            if r[key]:
                by_key[r[key]].append(i)
        for members in by_key.values():
            for i in members:
                for j in members:
                    if i < j and abs((rows[i]["event_time"] - rows[j]["event_time"]).total_seconds()) <= within_s:
                        part[find(i)] = find(j)
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[find(i)].append(r)
    out = []
    for g in groups.values():
        root = min(g, key=lambda r: (r["event_time"], r["log_id"]))
        names = lambda c: sorted({r[c] for r in g if r[c] is not None})
        out.append((root["log_id"], root["router_id"], root["event_time"], max(r["event_time"] for r in g), len(g),
                    names("router_id"), names("event_type"), len([p for p in names("peer_ip") if p])))
    return sorted(out)


def test_outages(spark, data):
    parsed = L.parse_index_logs(scan_log_index(spark, data)).collect()
    want = plain_outages([r for r in parsed if r["event_type"] is not None or r["has_keyword_error"]])
    assert sorted(map(tuple, logs.correlated_outages(spark, data).collect())) == want != []


def test_outages_spread_over_routers_and_slots(spark):
    """Made-up faults: a chain over routers and peers, its gap of one microsecond too much, and logs that link nothing."""
    rows = [(1, 0.0, "a", "p"), (2, 120.0, "a", "q"), (3, 240.0, "b", "q"), (4, 360.000001, "b", None), (5, 360.0, "c", "q"),
            (6, 10.0, None, None), (7, 10.0, "", ""), (8, 10.0, None, "p"), (9, 480.0, "c", "")]
    faults = spark.createDataFrame(rows, "log_id long, at double, router_id string, peer_ip string").select(
        "log_id", F.timestamp_micros((F.col("at") * 1e6).cast("long")).alias("event_time"), "router_id", "peer_ip", F.lit("x").alias("event_type"))
    got = sorted(map(tuple, logs.outages(faults).collect()))
    assert got == plain_outages(faults.collect()) and [(r[0], r[4]) for r in got] == [(1, 6), (4, 1), (6, 1), (7, 1)]


def test_novel_patterns(spark, data):
    since = "2026-02-02T12:00:00Z"
    seen, count = {}, Counter()
    for r in L.parse_index_logs(scan_log_index(spark, data)).collect():
        if r["msg"] is not None:
            words = [w for w in re.split("[ \t\r\n]+", r["msg"].lower()) if w]
            key = r["router_id"], " ".join("#" if re.search("[0-9]", w) else w for w in words)
            count[key] += 1
            seen[key] = min(seen.get(key, (r["event_time"], r["log_id"], r["msg"])), (r["event_time"], r["log_id"], r["msg"]))
    start = spark.sql(f"select timestamp'{since}'").first()[0]
    want = {(router, pattern, log_id, at, msg, count[router, pattern],
             any(p == pattern and other != router and first[0] < at for (other, p), first in seen.items()))
            for (router, pattern), (at, log_id, msg) in seen.items() if at >= start}
    got = logs.novel_log_patterns(spark, data, since).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_backtest_equals_evaluated_rules(spark, sf001):
    found = {(r["alertname"], r["factor"], r["hold_seconds"]): r for r in alerts.alert_threshold_backtest(spark, sf001).collect()}
    assert len(found) == 7 * 5 * 4
    for (name, factor, hold), r in found.items():
        for easier in ((name, f, h) for f in (0.5, 0.75, 1.0, 1.5, 2.0) if f <= factor for h in (0, 120, 300, 600) if h <= hold):
            assert r["firing_ticks"] <= found[easier]["firing_ticks"]
    # The rules themselves, as they are and with other settings.
    strict = {"DroppedPacketsHigh": A.dropped_packets(0.005), "CPUUtilizationHigh": A.cpu_high(45.0), "InterfaceFlapping": A.flapping(2.5),
              "InterfaceUtilizationHigh": A.utilization(0.45), "SNMPUbiquitiTxErrorRate": A.wifi_errors("Tx", 0.025)}
    names = {name for name, _, _ in found}
    own = [r for r in A.RULES if r.alertname in names]
    changed = [replace(r, hold_s=120, condition=strict[r.alertname]) for r in own if r.alertname in strict]
    source = alerts._rule_source(spark, sf001)
    for factor, rules in ((1.0, own), (0.5, changed)):
        states = A.rule_states(source, rules).where("state = 'firing'").groupBy("alertname").agg(
            F.count("*"), F.countDistinct("labels", "active_at"), F.min("eval_ts"))
        firing = {r[0]: tuple(r)[1:] for r in states.collect()}
        assert firing
        for rule in rules:
            r = found[rule.alertname, factor, rule.hold_s]
            assert (r["firing_ticks"], r["incidents"], r["first_firing"]) == firing.get(rule.alertname, (0, 0, None))


def test_rollups_are_written_by_day(spark, sf001, scratch):
    total = alerts.metric_rollups(spark, sf001, path=scratch + "/history").count()
    alerts.metric_rollups(spark, sf001, path=scratch + "/history")
    assert spark.read.parquet(scratch + "/history").count() == total > 0

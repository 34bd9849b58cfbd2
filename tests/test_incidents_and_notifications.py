"""Incidents, notification times, cursor lag and alert labels against plain Python."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from netlens.operators import alerts as A
from netlens.operators import incidents as I
from netlens.operators import timeseries as TS
from netlens.operators.logs import parse_index_logs
from netlens.plans import alerts as jobs
from netlens.plans import ingest
from netlens.sources.logs import scan_log_index
from tests.test_datagram_brute import _instant

START = datetime(2026, 2, 2, 9)


def at(tick):
    return START + timedelta(seconds=30 * tick)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_incidents_match_python(spark, data):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    alerts = jobs.evaluate_alert_rules(spark, folder).collect()
    hosts = {r["target"]: r["hostname"] for r in spark.read.parquet(f"{folder}/snmp_targets.parquet").collect()}
    logs = defaultdict(list)
    for r in parse_index_logs(scan_log_index(spark, folder)).select("router_id", "event_time", "event_type", "has_keyword_error").collect():
        logs[r["router_id"]].append(r)
    groups = defaultdict(list)
    for r in alerts:
        groups[r["alertname"], r["labels"], r["active_at"]].append(r)
    want, last = {}, datetime(2026, 2, 2, 11)
    for key, rows in groups.items():
        fired = [r["eval_ts"] for r in rows if r["state"] == "firing"]
        if not fired:
            continue
        resolved = next((r["resolved_at"] for r in rows if r["state"] == "resolved"), None)
        host = hosts.get(dict(pair.split("=", 1) for pair in key[1].split(",")).get("instance"))
        own = [r for r in logs.get(host, []) if host and r["event_time"] and key[2] <= r["event_time"]
               and (r["event_time"] < resolved if resolved else r["event_time"] <= last)]
        want[key] = (min(fired), resolved, rows[0]["severity"], max(r["value"] for r in rows if r["value"] is not None), host, len(own),
                     sum(bool(r["has_keyword_error"]) for r in own), sorted({r["event_type"] for r in own} - {None}))
    got = jobs.alert_incidents(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want) > 0


def test_log_activity_of_overlapping_incidents(spark):
    """A host with most logs, incidents that overlap, and logs exactly on their edges."""
    ticks = TS.Ticks("2026-02-02T09:00:00Z", "2026-02-02T09:10:00Z")
    spans = [("a", 0, 10), ("b", 5, 20), ("c", 5, None), ("d", 20, None), ("e", 3, 4)]
    found = spark.createDataFrame([(n, "l", at(a), at(a), b and at(b), "s", 1.0, None if n == "e" else "hot") for n, a, b in spans],
                                  "alertname string, labels string, active_at timestamp, fired_at timestamp, resolved_at timestamp, severity string, peak_value double, hostname string")
    rows = [("hot", at(0) + timedelta(seconds=7 * i), ["x", "y", None][i % 3], i % 2 == 0) for i in range(-20, 120)] + [("hot", at(20), "z", None), ("other", at(6), "q", True)]
    logs = spark.createDataFrame(rows, "router_id string, event_time timestamp, event_type string, has_keyword_error boolean")
    got = {r["alertname"]: (r["logs"], r["keyword_errors"], r["event_types"]) for r in I.with_log_activity(found, logs, ticks).collect()}
    for name, a, b in spans[:-1]:
        own = [r for r in rows if r[0] == "hot" and at(a) <= r[1] and (r[1] < at(b) if b else r[1] <= at(20))]
        assert got[name] == (len(own), sum(bool(r[3]) for r in own), sorted({r[2] for r in own} - {None}))
    assert got["e"] == (0, 0, [])


def plain_reports(states, ticks, step=30):
    """Reports of one group; ``states`` maps a tick to its (firing, resolved) members."""
    last = ticks - 1
    if states.get(last, ((), ()))[0]:
        firing = states[last][0]
        states = {**states, **{last + i: (firing, ()) for i in range(1, 10)}, last + 10: ((), firing)}
    reports, sent = [], None
    for tick in range(ticks + 10):
        firing, resolved = states.get(tick, ((), ()))
        before = states.get(tick - 1, ((), ()))[0]
        reason = ("new" if firing and not before else "changed" if set(firing) - set(before) or resolved
                  else "repeat" if firing and tick * step - sent >= 3600 else None)
        if reason:
            sent = tick * step
            reports.append((at(tick) + timedelta(seconds=10), reason, sorted(firing), sorted(resolved)))
    return reports


def test_notification_times(spark):
    """A group that changes, pauses, repeats twice and still fires at the end; and one that ends earlier."""
    ticks = TS.Ticks("2026-02-02T09:00:00Z", "2026-02-02T12:00:00Z")
    long = {t: (("m", "n") if 20 <= t < 40 else ("m",), ("n",) if t == 40 else ()) for t in range(5, 60)}
    long |= {60: ((), ("m",))} | {t: (("k",), ()) for t in range(70, 361)}
    short = {t: (("x",), ()) for t in range(100, 221)} | {221: ((), ("x",))}
    rows = [(at(t), "r", name, [*f], [*r], len(f), len(r)) for name, states in (("long", long), ("short", short)) for t, (f, r) in states.items()]
    groups = spark.createDataFrame(rows, "eval_ts timestamp, receiver string, alertname string, firing array<string>, resolved array<string>, n_firing int, n_resolved int")
    got = A.notification_times(groups, ticks).collect()
    for name, states in (("long", long), ("short", short)):
        own = sorted((r["sent_at"], r["reason"], r["firing"], r["resolved"]) for r in got if r["alertname"] == name)
        assert own == plain_reports(states, ticks.count)
    assert {r["reason"] for r in got} == {"new", "changed", "repeat"}


def test_outbox_matches_groups_and_is_written_per_receiver(spark, sf001, scratch):
    groups = defaultdict(dict)
    for r in jobs.group_alerts(spark, sf001).collect():
        groups[r["receiver"], r["alertname"]][(r["eval_ts"] - START) // timedelta(seconds=30)] = (tuple(r["firing"]), tuple(r["resolved"]))
    got = jobs.notification_outbox_timing(spark, sf001, scratch + "/outbox").collect()
    for (receiver, name), states in groups.items():
        own = sorted((r["sent_at"], r["reason"], r["firing"], r["resolved"]) for r in got if (r["receiver"], r["alertname"]) == (receiver, name))
        assert own == plain_reports(states, 241)
    written = spark.read.json(scratch + "/outbox").groupBy("receiver").count().collect()
    assert sum(r["count"] for r in written) == len(got) > 0


def test_commas_in_label_values(spark):
    # Made-up device name.
    labels = [{"name": "instance", "value": "rack 1, slot=2"}, {"name": "job", "value": "snmp"}]
    rows = spark.createDataFrame([(at(2 * t), "up", "gauge", labels, 0.0) for t in range(60)], "ts timestamp, metric string, kind string, labels array<struct<name:string,value:string>>, value double")
    src = A.SampleSource(TS.normalize_samples(rows), TS.Ticks())
    row = A.evaluate_rule(A.RULES_BY_NAME["SNMPDown"], src).where("state = 'firing'").first()
    assert row["labels"] == "alertname=SNMPDown,instance=rack 1, slot=2,job=snmp,severity=critical"
    assert row["description"] == "SNMP device rack 1, slot=2 from job snmp is down."


def test_scrape_alerts_evaluate_decoded_samples(spark, sf001):
    from netlens.plans import snmp

    pairs = lambda text: [{"name": n, "value": v} for n, v in (p.split("=", 1) for p in text.split(",") if p)]
    decoded = snmp.decoded_samples(spark, sf001).where(F.col("metric").isin(A.metrics_of(A.RULES)))
    samples = [(r["scrape_ts"], r["metric"], r["kind"], pairs(r["labels"]), r["value"]) for r in decoded.collect()]
    targets = {r["target"]: r for r in spark.read.parquet(f"{sf001}/snmp_targets.parquet").collect()}
    for r in spark.read.parquet(f"{sf001}/scrapes.parquet").distinct().collect():
        own = {"module": r["module"], "instance": r["target"]}
        if r["target"] in targets:
            own |= {"job": targets[r["target"]]["job"]} | {x["name"]: x["value"] for x in targets[r["target"]]["labels"]}
        samples.append((r["scrape_ts"], "up", "gauge", [{"name": n, "value": v} for n, v in own.items()], float(r["ok"])))
    table = spark.createDataFrame(samples, "ts timestamp, metric string, kind string, labels array<struct<name:string,value:string>>, value double")
    ticks = TS.Ticks("2026-02-02T08:00:00Z", "2026-02-02T16:00:00Z")
    want = A.evaluate_rules(A.SampleSource(TS.normalize_samples(table), ticks)).collect()
    assert sorted(map(str, jobs.scrape_alerts(spark, sf001).collect())) == sorted(map(str, want))


def test_cursor_lag_matches_python(spark, sf001):
    import json

    instant = lambda text: _instant(text) if isinstance(text, str) and "T" in text else None
    times, cursors = defaultdict(list), {}
    for r in ingest.landed_documents(spark, sf001).collect():
        times[r["_index"]].append(instant(json.loads(r["line"])["_source"].get("@timestamp")))
    for r in ingest.stream_cursors(spark, sf001).collect():
        cursors[r["stream"]] = instant(r["last_ingested_iso"])
    got = {r["name"]: r for r in ingest.ingest_cursor_lag(spark, sf001).collect()}
    assert got.keys() == times.keys() | cursors.keys()
    for name, r in got.items():
        dated, cursor = [t for t in times[name] if t], cursors.get(name)
        latest = max(dated, default=None)
        assert (r["documents"], r["undated"]) == (len(times[name]), len(times[name]) - len(dated))
        assert r["after_cursor"] == sum(cursor is None or t > cursor for t in dated)
        assert (r["cursor"], r["latest_document"]) == (cursor, latest)
        assert r["lag_seconds"] == (None if cursor is None or latest is None else pytest.approx((latest - cursor).total_seconds()))


def test_landing_folders(spark, sf001, scratch):
    ingest.ingest_documents(spark, sf001, scratch + "/raw")
    want = defaultdict(list)
    for r in ingest.landed_documents(spark, sf001).collect():
        want[r["location"]].append(r["line"])
    found = defaultdict(list)
    for folder, _, names in os.walk(scratch + "/raw"):
        for name in names:
            if name.endswith(".txt"):
                with open(f"{folder}/{name}", encoding="utf-8", newline="\n") as file:
                    found[os.path.relpath(folder, scratch + "/raw")] += file.read().removesuffix("\n").split("\n")
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}

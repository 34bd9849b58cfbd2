"""Tick evaluation, range functions and hold states on small series."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from netlens.operators import alerts as A
from netlens.operators import timeseries as TS

T0 = datetime(2026, 2, 2, 9, 0)
TICKS = TS.Ticks("2026-02-02T09:00:00Z", "2026-02-02T09:20:00Z", 30)
SCHEMA = "ts timestamp, metric string, kind string, labels array<struct<name:string,value:string>>, value double"


def _samples(spark, rows):
    return TS.normalize_samples(spark.createDataFrame(rows, SCHEMA))


def _labels(**kw):
    return [{"name": k, "value": v} for k, v in kw.items()]


def brute_instant(points, tick, lookback=300):
    """Latest (largest value on ties) sample in (t - lookback, t]; None when absent or stale."""
    inside = [(ts, v) for ts, v in points if tick - timedelta(seconds=lookback) < ts <= tick]
    if not inside:
        return None
    last = max(ts for ts, _ in inside)
    vals = [v for ts, v in inside if ts == last]
    live = [v for v in vals if v is not None]
    return max(live) if live else None


def test_instant_vector_matches_brute_force(spark):
    # made-up gauge: irregular times, a repeat, a stale marker, a silence over five minutes
    pts = [(T0 + timedelta(seconds=s), v) for s, v in
           [(5, 1.0), (20, 2.0), (20, 2.0), (47, 3.0), (100, None), (130, 4.0), (131, 5.0), (600, 6.0), (900, 7.0)]]
    rows = [(ts, "g", "gauge", _labels(job="snmp", instance="a", empty=""), v) for ts, v in pts]
    rows.append((T0 + timedelta(seconds=60), "g", "gauge", _labels(instance="a", job="snmp"), 9.0))
    pts.append((T0 + timedelta(seconds=60), 9.0))
    got = {r["eval_ts"]: r["value"] for r in TS.instant_vector(_samples(spark, rows), TICKS).collect()}
    for k in range(TICKS.count):
        t = T0 + timedelta(seconds=30 * k)
        assert got.get(t) == brute_instant(pts, t), t
    labels = TS.instant_vector(_samples(spark, rows), TICKS).select("labels").distinct().collect()
    assert [r[0] for r in labels] == ["instance=a,job=snmp"]


def test_range_changes_and_rate(spark):
    status = [(T0 + timedelta(seconds=15 * i), "ifOperStatus", "gauge", _labels(ifIndex="1"), float(1 + i % 2))
              for i in range(12)]
    ch = {r["eval_ts"]: r["value"] for r in TS.range_changes(_samples(spark, status), TICKS).collect()}
    assert ch[T0] == 0.0
    assert ch[T0 + timedelta(seconds=120)] == 7.0
    counter = [(T0 + timedelta(seconds=s), "c", "counter", _labels(i="1"), v)
               for s, v in [(0, 100.0), (10, 200.0), (40, 50.0), (400, 60.0)]]
    rate = {r["eval_ts"]: r["value"] for r in TS.instant_rate(_samples(spark, counter), TICKS).collect()}
    assert rate[T0 + timedelta(seconds=30)] == 10.0
    assert rate[T0 + timedelta(seconds=60)] == 50.0 / 30.0
    assert T0 + timedelta(seconds=420) not in rate


def test_hold_for_pending_then_firing_then_resolved(spark):
    cond = spark.createDataFrame([(T0 + timedelta(seconds=30 * k), "x=1", 1.0) for k in range(15)],
                                 "eval_ts timestamp, labels string, value double")
    states = {r["eval_ts"]: (r["state"], r["active_at"], r["resolved_at"])
              for r in TS.hold_for(cond, 300, TICKS).collect()}
    assert [states[T0 + timedelta(seconds=30 * k)][0] for k in range(10)] == ["pending"] * 10
    assert states[T0 + timedelta(seconds=300)][0] == "firing"
    end = T0 + timedelta(seconds=450)
    assert states[end] == ("resolved", T0, end)


def test_hold_carry_equals_single_pass(spark):
    cond = spark.createDataFrame([(T0 + timedelta(seconds=30 * k), "x=1", 1.0) for k in list(range(3, 20)) + [25]],
                                 "eval_ts timestamp, labels string, value double")
    whole = {(r["eval_ts"], r["state"], r["active_at"]) for r in TS.hold_for(cond, 300, TICKS).collect()}
    first = TS.Ticks("2026-02-02T09:00:00Z", "2026-02-02T09:05:00Z")
    second = TS.Ticks("2026-02-02T09:05:30Z", "2026-02-02T09:20:00Z")
    s1 = TS.hold_for(cond.where(F.col("eval_ts") <= T0 + timedelta(seconds=300)), 300, first)
    carry = TS.open_runs(s1, first)
    s2 = TS.hold_for(cond.where(F.col("eval_ts") > T0 + timedelta(seconds=300)), 300, second, carry=carry)
    split = {(r["eval_ts"], r["state"], r["active_at"]) for r in s1.unionByName(s2).collect()}
    assert split == whole


def test_vector_division_and_nan_guard(spark):
    l = spark.createDataFrame([(T0, "a", 1.0), (T0, "b", 0.0), (T0, "c", -1.0)], "eval_ts timestamp, labels string, value double")
    r = spark.createDataFrame([(T0, "a", 0.0), (T0, "b", 0.0), (T0, "c", 0.0)], "eval_ts timestamp, labels string, value double")
    out = {x["labels"]: x["value"] for x in TS.binary(l, r, "/").collect()}
    assert out["a"] == float("inf") and out["c"] == float("-inf") and out["b"] != out["b"]
    kept = TS.binary(l, r, "/").where(TS.passes(F.col("value"), ">", 0.9)).collect()
    assert [x["labels"] for x in kept] == ["a"]


def test_rules_fire_and_route(spark):
    rows = []
    for k in range(40):
        t = T0 + timedelta(seconds=30 * k)
        rows.append((t, "hrProcessorLoad", "gauge", _labels(instance="h", job="snmp"), 95.0 if k < 30 else 10.0))
        rows.append((t, "up", "gauge", _labels(instance="h", job="snmp_access"), 0.0 if k < 20 else 1.0))
    src = A.SampleSource(_samples(spark, rows), TICKS)
    alerts = A.evaluate_rules(src, [A.RULES_BY_NAME["CPUUtilizationHigh"], A.RULES_BY_NAME["SNMPDown"]])
    got = {(r["alertname"], r["state"]) for r in alerts.collect()}
    assert ("CPUUtilizationHigh", "firing") in got and ("CPUUtilizationHigh", "resolved") in got
    assert ("SNMPDown", "firing") in got and ("SNMPDown", "resolved") in got
    desc = alerts.where(F.col("alertname") == "SNMPDown").select("description").first()[0]
    assert desc == "SNMP device h from job snmp_access is down."
    routed = {r["alertname"]: r["receiver"] for r in A.route(alerts).collect()}
    assert routed == {"CPUUtilizationHigh": "prometheus-agent", "SNMPDown": "orchestrator-agent"}
    groups = A.group(A.route(alerts)).collect()
    assert all(g["n_firing"] == len(g["firing"]) for g in groups)


def test_or_and_sum_by(spark):
    a = spark.createDataFrame([(T0, "i=1", 1.0)], "eval_ts timestamp, labels string, value double")
    b = spark.createDataFrame([(T0, "i=1", 9.0), (T0, "i=2", 2.0)], "eval_ts timestamp, labels string, value double")
    got = {r["labels"]: r["value"] for r in TS.vector_or(a, b).collect()}
    assert got == {"i=1": 1.0, "i=2": 2.0}
    v = spark.createDataFrame([(T0, "instance=a,job=x", 1.0), (T0, "instance=a,job=y", 2.0), (T0, "job=z", 4.0)],
                              "eval_ts timestamp, labels string, value double")
    sums = {r["labels"]: r["value"] for r in TS.sum_by(v, "instance").collect()}
    assert sums == {"instance=a": 3.0, "": 4.0}


def test_select_series(spark):
    rows = [(T0, "up", "gauge", _labels(instance="a", job="snmp"), 1.0),
            (T0, "up", "gauge", _labels(instance="b", job="snmp_wifi"), 0.0),
            (T0, "up", "gauge", _labels(instance="c", job="netdev"), 0.0)]
    s = _samples(spark, rows)
    assert sorted(r["labels"] for r in TS.select_series(s, "up", matches={"job": "snmp.*"}).collect()) == \
        ["instance=a,job=snmp", "instance=b,job=snmp_wifi"]
    assert [r["labels"] for r in TS.select_series(s, "up", equal={"job": "snmp"}).collect()] == ["instance=a,job=snmp"]


def test_alert_group_that_comes_back_is_new(spark):
    from datetime import datetime, timedelta

    from netlens.operators import alerts
    start = datetime(2026, 2, 2, 8, 0)
    # made-up ticks of one group: fires, gains a member, resolves, fires again
    ticks = [(0, ["a"], []), (30, ["a", "b"], []), (60, [], ["a", "b"]), (3600, ["a"], [])]
    rows = [(start + timedelta(seconds=s), "r", "x", f, r, len(f), len(r)) for s, f, r in ticks]
    groups = spark.createDataFrame(rows, "eval_ts timestamp, receiver string, alertname string, firing array<string>, resolved array<string>, n_firing int, n_resolved int")
    got = [(int((r["notify_ts"] - start).total_seconds()), r["reason"]) for r in alerts.notifications(groups).orderBy("notify_ts").collect()]
    assert got == [(10, "new"), (60, "changed"), (90, "resolved"), (3610, "new")]

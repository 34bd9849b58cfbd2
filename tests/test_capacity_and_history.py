"""Link forecasts and device histories against plain Python."""

from collections import defaultdict

import numpy as np
import pytest

from netlens.plans import snmp


@pytest.fixture(params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def near(a, b):
    return a is b is None or (a is not None and b is not None and abs(a - b) <= 1e-6 * (1 + abs(b)))


def test_forecast(spark, data):
    loads, speeds = defaultdict(list), {}
    for r in snmp.interface_traffic_rates(spark, data).collect():
        rate = max(v for v in (r["in_bytes_per_s"], r["out_bytes_per_s"]) if v is not None)
        loads[r["target"], r["if_index"]].append((r["scrape_ts"].timestamp() / 86400, 8 * rate))
    numeric = snmp.numeric_samples(spark, data).where("metric = 'ifSpeed' and value > 0")
    for r in sorted(numeric.collect(), key=lambda r: (r["scrape_ts"], r["value"])):
        speeds[r["target"], int(r["oid"].split(".")[-1])] = r["value"]
    got = {(r["target"], r["if_index"]): r for r in snmp.interface_capacity_forecast(spark, data).collect()}
    assert got.keys() == loads.keys() and got
    for link, points in loads.items():
        r, speed, values = got[link], speeds.get(link), sorted(v for _, v in points)
        assert r["intervals"] == len(points) and r["speed_bits_per_s"] == speed
        p95 = values[-(-95 * len(values) // 100) - 1]
        assert near(r["p95_bits_per_s"], p95) and near(r["peak_bits_per_s"], values[-1])
        assert near(r["p95_utilization"], speed and p95 / speed)
        if len(points) < 2:
            assert r["trend_bits_per_s_per_day"] is None and r["days_to_limit"] is None
            continue
        x, y = np.array(points).T
        away = x - x.mean()
        slope = (away * (y - y.mean())).sum() / (away ** 2).sum()
        assert abs(r["trend_bits_per_s_per_day"] - slope) <= 1e-5 * (1 + abs(slope))
        if speed is None:
            assert r["days_to_limit"] is None
            continue
        now = y.mean() + slope * (x.max() - x.mean())
        left = 0.0 if now >= 0.9 * speed else (0.9 * speed - now) / slope if slope > 0 else None
        assert left is r["days_to_limit"] is None or abs(left - r["days_to_limit"]) <= 1e-4 * (1 + left)


def test_history(spark, data):
    w = snmp.Walks(spark, data)
    enums = {(c["module"], c["name"]): {e["code"]: e["text"] for e in reversed(c["enum_values"] or [])} for c in w.catalog}
    seen, values, texts = defaultdict(set), defaultdict(dict), set()
    for r in snmp.select_module_oids(spark, data).collect():
        seen[r["target"], r["module"]].add(r["scrape_ts"])
    for job in (snmp.string_samples, snmp.resolve_typed_values):
        for r in job(spark, data).collect():
            values[r["target"], r["module"], r["oid"]][r["scrape_ts"]] = (r["metric"], r["label_value"])
            texts.add((r["module"], r["metric"]))
    for r in w.matched().collect():
        names = enums[r["module"], r["metric"]]
        if names and r["metric_type"] != "Bits" and (r["module"], r["metric"]) not in texts:
            number = r["int_value"]
            values[r["target"], r["module"], r["oid"]][r["scrape_ts"]] = (r["metric"], "" if number is None else names.get(number, str(number)))
    want = set()
    for (target, module, oid), by_time in values.items():
        start, times = None, sorted(seen[target, module])
        for i, at in enumerate([*times, None]):
            now = by_time.get(at)
            if start is not None and now != by_time[times[start]]:
                want.add((target, module, oid, times[start], at, *by_time[times[start]], i - start))
                start = None
            if start is None and now is not None:
                start = i
    got = snmp.device_change_history(spark, data).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0

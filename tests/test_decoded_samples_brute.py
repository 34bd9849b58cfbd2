"""Decoded samples and the effect of overrides against a plain-Python decoder of whole tables."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from netlens.plans import snmp as jobs
from tests.test_index_labels_brute import render

BYTES = {"Bits", "DateAndTime", "NTPTimeStamp", "ParseDateAndTime"}
ERRORS = {"NoSuchObject", "NoSuchInstance", "EndOfMibView"}
NUMBER = re.compile(r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|inf(inity)?|nan)", re.I)


def under(oid, column):
    return oid.startswith(column + ".")


def utf8(data):
    return re.sub("�+", "�", bytes(data).decode("utf-8", errors="replace"))


def pairs(data):
    return ":".join(f"{b:02X}" for b in data)


def as_hex(data):
    return "0x" + bytes(data).hex().upper() if data else ""


def bytes_text(kind, data):
    if kind == "DisplayString":
        return utf8(data)
    if kind == "PhysAddress48":
        return pairs(data)
    if kind == "InetAddressIPv4":
        return ".".join(map(str, data[:4]))
    if kind == "InetAddressIPv6":
        return ":".join(bytes(data[i:i + 2]).hex().upper() for i in range(0, 16, 2))
    return as_hex(data)


def value_text(row, kind):
    if row["bytes_value"] is not None:
        return bytes_text(kind, bytes(row["bytes_value"]))
    if row["text_value"] is not None:
        return row["text_value"].removeprefix(".")
    return "" if row["int_value"] is None else str(row["int_value"])


def resolved(kind, column, oid, rows):
    """The type of a port id or address by the code in the column before it."""
    if kind not in ("LldpPortId", "InetAddress"):
        return kind
    table, arc = column.rsplit(".", 1)
    sibling = rows.get(f"{table}.{int(arc) - 1}{oid[len(column):]}")
    code = sibling and sibling["int_value"]
    if kind == "LldpPortId":
        return "PhysAddress48" if code == 3 else "DisplayString" if code in (1, 2, 5, 7) else "OctetString"
    return {1: "InetAddressIPv4", 2: "InetAddressIPv6"}.get(code, "OctetString")


def select(varbinds, modules):
    scrapes = defaultdict(dict)
    for row in varbinds:
        module = modules.get(row["module"])
        if row["wire_type"] in ERRORS or not module:
            continue
        if row["oid"] in (module["get"] or []) or any(row["oid"] == w or under(row["oid"], w) for w in module["walk"] or []):
            rows = scrapes[row["target"], row["module"], row["scrape_ts"]]
            if row["oid"] not in rows or rows[row["oid"]]["seq"] < row["seq"]:
                rows[row["oid"]] = row
    return scrapes


def allowed(rows, module, catalog):
    """The rows of one scrape that pass every filter that covers them."""
    dropped = set()
    for f in module["filters"] or []:
        targets = f["targets"] or []
        if f["kind"] == "static":
            users = [c["oid"] for c in catalog if any(l["labels"] and l["oid"] in targets for l in c["lookups"] or [])]
            dropped |= {oid for oid in rows for t in {*targets, *users} if under(oid, t) and oid[len(t) + 1:] not in (f["indices"] or [])}
        else:
            column = {oid.rsplit(".", 1)[1]: utf8(r["bytes_value"] or b"") for oid, r in rows.items() if under(oid, f["oid"])}
            hits = {i for i, text in column.items() if any(re.search(p, text) for p in f["values"] or [])}
            if column:
                dropped |= {oid for oid in rows for t in targets if under(oid, t) and oid[len(t) + 1:] not in hits}
    return {oid: r for oid, r in rows.items() if oid not in dropped}


def labels_of(metric, arcs, rows):
    labels, raw = {}, {}
    for spec in metric["indexes"] or []:
        labels[spec["labelname"]], rest = render(arcs, spec)
        raw[spec["labelname"]], arcs = arcs[:len(arcs) - len(rest)], rest
    for lookup in metric["lookups"] or []:
        if not lookup["labels"]:
            labels.pop(lookup["labelname"], None)
            continue
        oid = ".".join([lookup["oid"], *(str(a) for name in lookup["labels"] for a in raw.get(name, []))])
        found = rows.get(oid)
        labels[lookup["labelname"]] = value_text(found, resolved(lookup["type"], lookup["oid"], oid, rows)) if found else ""
        if found and found["int_value"] is not None:
            raw[lookup["labelname"]] = [int(found["int_value"])]
    return labels


def samples_of(metric, row, rows):
    """(name suffix, value, text for the label named as the metric or None) of one varbind."""
    kind, data, number = metric["type"], row["bytes_value"], row["int_value"]
    names = {e["code"]: e["text"] for e in metric["enum_values"] or []}

    def scaled(x):
        return x * (metric["scale"] or 1) + (metric["offset"] or 0)

    if kind in ("counter", "gauge", "Float", "Double"):
        if number is not None:
            number = number % 2 ** 53 if row["wire_type"] == "Counter64" else number
        x = row["float_value"] if number is None else float(number)
        return [] if x is None else [("", scaled(x), None)]
    if kind == "EnumAsInfo":
        return [("_info", 1.0, "" if number is None else names.get(number, str(number)))]
    # A reply of another wire type than its metric expects has no sample.
    if number is None if kind == "EnumAsStateSet" else data is None and (metric["regex_extracts"] or kind in BYTES):
        return []
    if kind == "EnumAsStateSet":
        states = [("", float(code == number), text) for code, text in names.items()]
        return states + ([] if number in names else [("", 1.0, str(number))])
    if kind == "Bits":
        return [("", float(bit // 8 < len(data) and data[bit // 8] >> (7 - bit % 8) & 1), text) for bit, text in names.items()]
    if kind == "DateAndTime":
        if len(data) not in (8, 11):
            return []
        moment = dt.datetime(data[0] * 256 + data[1], data[2], data[3], data[4], data[5], data[6], tzinfo=dt.UTC).timestamp()
        shift = (data[9] * 3600 + data[10] * 60) * (-1 if data[8:9] == b"-" else 1) if len(data) == 11 else 0
        return [("", scaled(moment - shift), None)]
    if kind == "NTPTimeStamp":
        return [("", scaled(int.from_bytes(data[:4], "big") - 2208988800.0), None)] if len(data) >= 4 else []
    if kind == "ParseDateAndTime":
        try:
            return [("", scaled(dt.datetime.strptime(utf8(data), metric["datetime_pattern"]).replace(tzinfo=dt.UTC).timestamp()), None)]
        except ValueError:
            return []
    if metric["regex_extracts"]:
        found = {}
        for e in metric["regex_extracts"]:
            hit = re.fullmatch(e["regex"], utf8(data))
            text = hit and re.sub(r"\$(\d)", lambda m: hit[int(m[1])] or "", e["value"] or "$1")
            if hit and NUMBER.fullmatch(text):
                found.setdefault(e["suffix"], float(text))
        return [(suffix, x, None) for suffix, x in found.items()]
    return [("", 1.0, value_text(row, resolved(kind, metric["oid"], row["oid"], rows)))]


def decode(tables, catalog):
    """(catalogue name, sample) for every sample; ``shown_as`` renames a metric."""
    targets = {t["target"]: t for t in tables["snmp_targets"]}
    modules = {m["module"]: m for m in tables["snmp_modules"]}
    out = []
    for (target, module, ts), rows in select(tables["varbinds"], modules).items():
        rows = allowed(rows, modules[module], [c for c in tables["metric_catalog"] if c["module"] == module])
        own = sorted((c for c in catalog if c["module"] == module), key=lambda c: (c["oid"].count("."), c.get("shown_as", c["name"])))
        for oid, row in rows.items():
            metric = next((c for c in own if oid == c["oid"] or under(oid, c["oid"])), None)
            if metric is None:
                continue
            name = metric.get("shown_as", metric["name"])
            labels = labels_of(metric, [int(a) for a in oid[len(metric["oid"]) + 1:].split(".") if a], rows)
            for suffix, value, text in samples_of(metric, row, rows):
                full = {**labels, **({} if text is None or name in labels else {name: text}), "instance": target}
                if target in targets:
                    full |= {"job": targets[target]["job"]} | {l["name"]: l["value"] for l in targets[target]["labels"] if l["value"]}
                shown = ",".join(f"{n}={v}" for n, v in sorted(full.items()) if v)
                kind = "counter" if metric["type"] == "counter" else "gauge"
                out.append(((module, metric["name"]), (target, module, ts, oid, name + suffix, shown, kind, round(value, 6))))
    return out


def read(spark, folder):
    names = ("varbinds", "snmp_targets", "snmp_modules", "metric_catalog")
    tables = {n: [r.asDict(recursive=True) for r in spark.read.parquet(f"{folder}/{n}.parquet").collect()] for n in names}
    tables["metric_catalog"] = [*{(c["module"], c["name"]): c for c in tables["metric_catalog"]}.values()]
    return tables


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_decoded_samples_match_python(spark, data):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    got = Counter((*tuple(r)[:7], round(r["value"], 6)) for r in jobs.decoded_samples(spark, folder).collect())
    tables = read(spark, folder)
    want = Counter(sample for _, sample in decode(tables, tables["metric_catalog"]))
    assert not got - want and not want - got


def test_override_impact_matches_two_decodes(spark, sf001):
    tables = read(spark, sf001)
    changes = {"ifOperStatus": {"type": "EnumAsInfo"}, "sysUpTime": {"shown_as": "sys_up_time"},
               "envInletTemp": {"type": "gauge", "scale": 0.01, "offset": -1.0}, "envFirmwareDate": {"datetime_pattern": "%d %b %Y"},
               "envTemperature": {"regex_extracts": [{"suffix": s, "regex": f"([0-9.]+) ?{u}", "value": "$1"} for s, u in (("_celsius", "C"), ("_fahrenheit", "F"))]}}
    after = [{**c, **changes.get(c["name"], {})} for c in tables["metric_catalog"] if c["name"] != "ifPhysAddress"]
    old, new = Counter(decode(tables, tables["metric_catalog"])), Counter(decode(tables, after))
    want = {(c["module"], c["name"]): [0, 0, 0] for c in tables["metric_catalog"]}
    for i, side in enumerate((old, new, old & new)):
        for (metric, _), n in side.items():
            want[metric][i] += n
    got = jobs.override_impact(spark, sf001).collect()
    assert {(r["module"], r["name"]): [r["before"], r["after"], r["unchanged"]] for r in got} == want and len(got) == len(want)
    named = {r["name"]: (r["new_name"], r["new_type"], r["new_help"]) for r in got}
    assert named["ifPhysAddress"] == (None, None, None) and named["sysUpTime"][0] == "sys_up_time" and named["sysName"][2] == "Device name"


def test_filter_on_a_lookup_column_covers_its_metrics(spark):
    from netlens.operators import snmp as N

    lookup = {"labels": ["i"], "labelname": "name", "oid": "1.2", "type": "DisplayString"}
    catalog = [{"module": "m", "name": n, "oid": o, "lookups": l} for n, o, l in (("a", "1.3", [lookup]), ("b", "1.4", None), ("c", "1.5", [{**lookup, "oid": "1.3"}]))]
    modules = {"m": {"walk": ["1"], "get": [], "filters": [{"kind": "static", "oid": None, "targets": ["1.2"], "indices": ["7"], "values": None}]}}
    rows = spark.createDataFrame([("m", f"1.{c}.{i}") for c in (2, 3, 4, 5) for i in (7, 8)], "module string, oid string")
    kept = N.static_filter(rows, N.spread_filters(modules, catalog))
    assert sorted(r["oid"] for r in kept.collect()) == ["1.2.7", "1.3.7", "1.4.7", "1.4.8", "1.5.7", "1.5.8"]

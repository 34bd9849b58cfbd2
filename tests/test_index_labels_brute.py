"""Index labels of every matched varbind against a Python statement of the layout rules."""

import os

from netlens.plans import snmp as jobs


def _take(arcs, n):
    got = arcs[:n]
    return got + [0] * (n - len(got)), arcs[n:]


def _hex(arcs):
    return "".join(f"{a:02X}" for a in arcs)


def _text(arcs):
    return bytes(a & 0xFF for a in arcs).decode("utf-8", errors="replace")


def _ipv6(arcs):
    return ":".join(f"{arcs[i] * 256 + arcs[i + 1]:04X}" for i in range(0, 16, 2))


def render(arcs, spec):
    t = spec["type"]
    if t in ("gauge", "counter", "Integer", "Integer32"):
        used, rest = _take(arcs, 1)
        return str(used[0]), rest
    if t == "EnumAsInfo":
        used, rest = _take(arcs, 1)
        names = {e["code"]: e["text"] for e in spec.get("enum_values") or []}
        return names.get(used[0], str(used[0])), rest
    if t == "PhysAddress48":
        used, rest = _take(arcs, 6)
        return ":".join(f"{a:02X}" for a in used), rest
    if t == "InetAddressIPv4":
        used, rest = _take(arcs, 4)
        return ".".join(str(a) for a in used), rest
    if t == "InetAddressIPv6":
        used, rest = _take(arcs, 16)
        return _ipv6(used), rest
    if t in ("OctetString", "DisplayString"):
        if spec.get("implied"):
            content, rest = arcs, []
        elif spec.get("fixed_size"):
            content, rest = _take(arcs, spec["fixed_size"])
        else:
            head, rest = _take(arcs, 1)
            content, rest = _take(rest, head[0])
        if t == "OctetString":
            return ("0x" + _hex(content)) if content else "", rest
        return _text(content), rest
    if t == "InetAddress":
        head, rest = _take(arcs, 2)
        if head[0] == 1:
            used, rest = _take(rest, 4)
            return ".".join(str(a) for a in used), rest
        if head[0] == 2:
            used, rest = _take(rest, 16)
            return _ipv6(used), rest
        used, rest = _take(rest, head[1])
        return "0x" + _hex(head + used), rest
    raise AssertionError(t)


def test_index_labels_match_python(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    w = jobs.Walks(spark, d)
    specs = {(c["module"], c["name"]): c.get("indexes") or [] for c in w.catalog}
    matched = {(r["target"], r["module"], r["scrape_ts"], r["oid"]): (r["metric"], list(r["index_arcs"]))
               for r in jobs.match_metrics(spark, d).collect()}
    got = {(r["target"], r["module"], r["scrape_ts"], r["oid"]): r["labels"]
           for r in jobs.index_labels(spark, d).collect()}
    assert got.keys() == matched.keys()
    layouts = set()
    for key, (metric, arcs) in matched.items():
        pairs, rest = [], arcs
        for spec in specs[(key[1], metric)]:
            value, rest = render(rest, spec)
            pairs.append((spec["labelname"], value))
            layouts.add(spec["type"])
        want = ",".join(f"{n}={v}" for n, v in sorted(pairs))
        assert got[key] == want, (key, metric, arcs)
    assert {"gauge", "InetAddressIPv4", "OctetString", "DisplayString", "InetAddress"} <= layouts

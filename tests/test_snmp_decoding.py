"""SNMP decoding rules against known answers."""

import os
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from netlens.functions import snmp as S
from netlens.operators import snmp as N
from netlens.plans import snmp


def _labels(spark, arcs, *specs):
    """Index labels of made-up arcs under the given layouts, one per spec."""
    empty = {"fixed_size": None, "implied": None, "enum_values": None}
    rows = [(arcs, [{**empty, "labelname": f"l{i}", **spec} for i, spec in enumerate(specs)], False)]
    df = spark.createDataFrame(rows, f"index_arcs array<bigint>, indexes {N.SPEC_TYPE}, simple_index boolean")
    return [label["value"] for label in N.index_labels(df).first()["label_list"]]


def test_index_layouts(spark):
    number = {"type": "gauge"}
    assert _labels(spark, [170, 187, 0, 1, 2, 3, 77], {"type": "PhysAddress48"}, number) == ["AA:BB:00:01:02:03", "77"]
    assert _labels(spark, [2, 222, 173, 9], {"type": "OctetString"}, number) == ["0xDEAD", "9"]
    assert _labels(spark, [1, 4, 10, 20, 30, 40, 6], {"type": "InetAddress"}, number) == ["10.20.30.40", "6"]
    assert _labels(spark, [8], {"type": "EnumAsInfo", "enum_values": [{"code": 8, "text": "eight"}]}, number) == ["eight", "0"]
    assert _labels(spark, [111, 107], {"type": "DisplayString", "implied": True}) == ["ok"]
    assert _labels(spark, [3, 6, 1, 2, 3, 4, 5, 6, 9], {"type": "LldpPortId"}, number) == ["01:02:03:04:05:06", "9"]
    assert _labels(spark, [5, 3, 103, 101, 49, 9], {"type": "LldpPortId"}, number) == ["ge1", "9"]


def test_counter_wrap_and_scale(spark):
    df = spark.createDataFrame([("Counter64", Decimal(19007199254740992), None)],
                               "wire_type string, int_value decimal(20,0), float_value double")
    assert df.select(N.numeric_value()).first()[0] == 992800745259008.0
    s = spark.createDataFrame([(420.0, 0.1, None), (2.0, -1.0, 2.0), (5.0, 0.0, 0.0)], "v double, s double, o double")
    got = [round(r[0], 9) for r in s.select(N.apply_scale(F.col("v"), F.col("s"), F.col("o"))).collect()]
    assert got == [42.0, 0.0, 5.0]


def test_invalid_utf8_run_is_one_replacement(spark):
    df = spark.createDataFrame([(b"sane\xfd\xbe\xd6",)], "b binary")
    assert df.select(S.utf8_text(F.col("b"))).first()[0] == "sane�"


def test_date_and_time_and_ntp(spark):
    df = spark.createDataFrame([(bytes([7, 226, 8, 15, 8, 1, 15, 0]),),
                                (bytes([7, 226, 8, 15, 8, 1, 15, 0, 43, 2, 0]),),
                                (bytes([1, 2, 3]),)], "b binary")
    got = [r[0] for r in df.select(N.date_and_time_seconds(F.col("b"))).collect()]
    assert got == [1534320075, 1534312875, None]
    n = spark.createDataFrame([(bytes([235, 6, 119, 246, 48, 209, 11, 59]),), (bytes([1, 2]),)], "b binary")
    assert [r[0] for r in n.select(N.ntp_seconds(F.col("b"))).collect()] == [1734080886, None]


def test_strftime_pattern(spark):
    pat = S.strftime_to_spark("%b %d %Y")
    df = spark.createDataFrame([("Apr 01 2025",), ("ABC",)], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(F.try_to_timestamp(F.col("t"), F.lit(pat)))).collect()]
    assert got == [1743465600, None]


def test_dates_with_weekdays_and_one_digit_days(spark):
    cases = [("%a %b %d %H:%M:%S %Y", "Tue Apr 1 00:01:00 2025", 1743465660), ("%b %d %Y", "Apr 1 2025", 1743465600),
             ("%Y%m%d", "20250401", 1743465600), ("%A, %d. %B %Y", "Tuesday, 1. April 2025", 1743465600)]
    for pattern, text, seconds in cases:
        df = spark.createDataFrame([(text.encode(), S.strftime_to_spark(pattern))], "bytes_value binary, spark_pattern string")
        assert df.select(snmp.pattern_seconds()).first()[0] == seconds, pattern


def test_selection_filters_and_lookups(spark):
    ts = datetime(2026, 2, 2, 8, 0)
    # made-up walk of one device: four interfaces with descriptions, one error reply, one superseded reply
    rows = []
    for i, (descr, inerr) in enumerate([("Gig0/1", 5), ("Fa0/2", 6), ("uplink-3", 7), ("Gig0/4", 8)], start=1):
        rows.append(("d", "if", ts, 10 + i, f"1.3.6.1.2.1.2.2.1.2.{i}", "OctetString", None, None, None,
                     descr.encode()))
        rows.append(("d", "if", ts, 20 + i, f"1.3.6.1.2.1.2.2.1.14.{i}", "Counter32", Decimal(inerr), None, None, None))
    rows.append(("d", "if", ts, 30, "1.3.6.1.2.1.2.2.1.14.2", "Counter32", Decimal(60), None, None, None))
    rows.append(("d", "if", ts, 31, "1.3.6.1.2.1.2.2.1.14.9", "NoSuchInstance", None, None, None, None))
    rows.append(("d", "if", ts, 32, "1.3.6.1.2.1.2.2.1.140.1", "Counter32", Decimal(1), None, None, None))
    vb = spark.createDataFrame(rows, "target string, module string, scrape_ts timestamp, seq long, oid string, "
                                     "wire_type string, int_value decimal(20,0), float_value double, "
                                     "text_value string, bytes_value binary")
    modules = {"if": {"walk": ["1.3.6.1.2.1.2.2.1.2", "1.3.6.1.2.1.2.2.1.14"], "get": [],
                      "filters": [{"kind": "dynamic", "oid": "1.3.6.1.2.1.2.2.1.2",
                                   "targets": ["1.3.6.1.2.1.2.2.1.14"], "values": ["^Gig", "uplink"]}]}}
    sel = N.select_module_oids(vb, modules)
    got = {r["oid"]: r["int_value"] for r in sel.collect()}
    assert "1.3.6.1.2.1.2.2.1.140.1" not in got and "1.3.6.1.2.1.2.2.1.14.9" not in got
    assert got["1.3.6.1.2.1.2.2.1.14.2"] == Decimal(60)
    kept = {r["oid"] for r in N.dynamic_filter(sel, modules).collect()}
    assert {o for o in kept if ".14." in o} == {"1.3.6.1.2.1.2.2.1.14.1", "1.3.6.1.2.1.2.2.1.14.3",
                                                "1.3.6.1.2.1.2.2.1.14.4"}
    catalog = [{"module": "if", "name": "ifInErrors", "oid": "1.3.6.1.2.1.2.2.1.14", "type": "counter",
                "indexes": [{"labelname": "ifIndex", "type": "gauge"}],
                "lookups": [{"labels": ["ifIndex"], "labelname": "ifDescr", "oid": "1.3.6.1.2.1.2.2.1.2",
                             "type": "DisplayString"}]}]
    matched = N.with_catalog(N.match_metrics(sel, catalog), N.catalog_table(spark, catalog))
    labelled = N.lookup_labels(N.index_labels(matched), sel, catalog)
    labels = {r["oid"]: r["l"] for r in labelled.select("oid", N.labels_text(F.col("label_list")).alias("l")).collect()}
    assert labels["1.3.6.1.2.1.2.2.1.14.3"] == "ifDescr=uplink-3,ifIndex=3"


def test_static_filter_keeps_listed_indexes(spark):
    ts = datetime(2026, 2, 2, 8, 0)
    rows = [("d", "m", ts, i, f"1.2.3.4.{idx}", "Counter32", Decimal(1), None, None, None)
            for i, idx in enumerate(["4.99.111.114.101", "1.1", "7"])]
    sel = spark.createDataFrame(rows, "target string, module string, scrape_ts timestamp, seq long, oid string, "
                                      "wire_type string, int_value decimal(20,0), float_value double, "
                                      "text_value string, bytes_value binary")
    modules = {"m": {"walk": ["1.2.3"], "get": [],
                     "filters": [{"kind": "static", "targets": ["1.2.3.4"], "indices": ["4.99.111.114.101", "7"]}]}}
    kept = sorted(r["oid"] for r in N.static_filter(sel, modules).collect())
    assert kept == ["1.2.3.4.4.99.111.114.101", "1.2.3.4.7"]


VARBINDS = ("target string, module string, scrape_ts timestamp, seq long, oid string, wire_type string, "
            "int_value decimal(20,0), float_value double, text_value string, bytes_value binary")
AT = datetime(2026, 2, 2, 8, 0)


def _replies(spark, values):
    """Made-up replies of one scrape: OID to a number or bytes."""
    rows = [("d", "m", AT, i, oid, "Integer" if isinstance(v, int) else "OctetString", Decimal(v) if isinstance(v, int) else None,
             None, None, v if isinstance(v, bytes) else None) for i, (oid, v) in enumerate(values.items())]
    return spark.createDataFrame(rows, VARBINDS)


def test_every_dynamic_filter_applies(spark):
    replies = _replies(spark, {"1.1.1": b"core up", "1.1.2": b"core", "1.1.3": b"edge up", "1.2.1": 1, "1.2.2": 2, "1.2.3": 3,
                               "1.3.1": 1, "1.3.2": 2, "1.3.3": 3, "1.4.1": 4})
    one = {"kind": "dynamic", "oid": "1.1", "targets": ["1.2"], "values": ["^core"]}
    two = {"kind": "dynamic", "oid": "1.1", "targets": ["1.2", "1.3"], "values": ["up$"]}
    absent = {"kind": "dynamic", "oid": "1.9", "targets": ["1.4"], "values": ["x"]}
    kept = {r["oid"] for r in N.dynamic_filter(replies, {"m": {"filters": [one, two, absent]}}).collect()}
    assert kept == {"1.1.1", "1.1.2", "1.1.3", "1.2.1", "1.3.1", "1.3.3", "1.4.1"}


def test_metrics_that_share_an_oid(spark):
    catalog = [{"module": "m", "name": name, "oid": "1.2", "type": "gauge"} for name in ("b", "a")]
    assert [r["metric"] for r in N.match_metrics(_replies(spark, {"1.2.7": 1}), catalog).collect()] == ["a"]


def test_decode_walks_row_by_row(spark, scratch):
    """One made-up scrape with a metric of each kind, decoded with its labels."""
    index = [{"labelname": "port", "type": "gauge", "fixed_size": None, "implied": None, "enum_values": None}]
    names = [{"code": 1, "text": "up"}, {"code": 2, "text": "down"}]

    def metric(name, oid, kind, **more):
        row = {"help": "", "indexes": index, "lookups": [], "enum_values": None, "regex_extracts": None, "datetime_pattern": None, "scale": None, "offset": None}
        return {"module": "m", "name": name, "oid": oid, "type": kind, **row, **more}

    catalog = [
        metric("speed", "1.2", "gauge", scale=0.5, lookups=[{"labels": ["port"], "labelname": "peer", "oid": "1.4", "type": "LldpPortId"}]),
        metric("kind", "1.3", "gauge"), metric("portId", "1.4", "LldpPortId"), metric("addr", "1.6", "InetAddress"),
        metric("state", "1.7", "EnumAsStateSet", enum_values=names), metric("mode", "1.8", "EnumAsInfo", enum_values=names),
        metric("flags", "1.9", "Bits", enum_values=names), metric("descr", "1.10", "DisplayString"),
        metric("temp", "1.11", "DisplayString", regex_extracts=[{"suffix": "Celsius", "regex": "([0-9.]+) C", "value": "$1"}]),
    ]
    tables = {
        "varbinds": _replies(spark, {"1.2.5": 8, "1.3.5": 3, "1.4.5": bytes([1, 2, 3, 4, 5, 250]), "1.5.5": 1, "1.6.5": bytes([10, 0, 0, 7]),
                                     "1.7.5": 2, "1.8.5": 9, "1.9.5": b"\x40", "1.10.5": b"uplink", "1.11.5": b"21.5 C"}),
        "metric_catalog": spark.createDataFrame(catalog, f"module string, name string, oid string, type string, help string, indexes {N.SPEC_TYPE}, "
                                                f"lookups {N.LOOKUP_TYPE}, enum_values {N.ENUM_TYPE}, regex_extracts {N.REGEX_TYPE}, "
                                                "datetime_pattern string, scale double, offset double"),
        "snmp_modules": spark.createDataFrame([("m", ["1"], [], [])], "module string, walk array<string>, get array<string>, filters array<struct<"
                                              "kind:string,oid:string,targets:array<string>,indices:array<string>,values:array<string>>>"),
        "snmp_targets": spark.createDataFrame([("d", "snmp", "h", [("site", "x"), ("job", "own")])],
                                              "target string, job string, hostname string, labels array<struct<name:string,value:string>>"),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    got = sorted((r["metric"], r["labels"], r["value"]) for r in snmp.decode_walks(spark, scratch).collect())
    mac = "01:02:03:04:05:FA"
    want = [("speed", f"peer={mac},", 4.0), ("kind", "", 3.0), ("portId", f"portId={mac},", 1.0), ("addr", "addr=10.0.0.7,", 1.0),
            ("state", "state=up,", 0.0), ("state", "state=down,", 1.0), ("mode_info", "mode=9,", 1.0), ("flags", "flags=up,", 1.0),
            ("flags", "flags=down,", 0.0), ("descr", "descr=uplink,", 1.0), ("tempCelsius", "", 21.5)]

    def labels(own):
        return ",".join(sorted([*filter(None, own.split(",")), "instance=d", "job=own", "port=5", "site=x"]))
    assert got == sorted((m, labels(own), v) for m, own, v in want)

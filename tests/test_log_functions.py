"""Log parsing rules on small hand-made rows."""

from pyspark.sql import functions as F

from netlens.functions.encode import ipv4_to_int, md5_bucket
from netlens.functions.logtext import classify_event, extract_peer_ip, leftmost_phrase, number_text
from netlens.functions.timefmt import iso_instant, last_complete_local_hour
from netlens.operators import logs as L


def test_last_complete_local_hour_at_local_midnight():
    start, end, day, label = last_complete_local_hour("2024-01-01T18:30:00Z")
    assert start.isoformat() == "2024-01-01T17:00:00+00:00"
    assert end.isoformat() == "2024-01-01T18:00:00+00:00"
    assert (day, label) == ("2024-01-01", "23-00")


def test_ipv4_encoding_with_octal_and_invalid(spark):
    df = spark.createDataFrame([("192.168.1.1",), ("010.1.1.1",), ("999.1.1.1",), ("",), (None,), ("08.1.1.1",)],
                               "ip string")
    got = [r[0] for r in df.select(ipv4_to_int(F.col("ip"))).collect()]
    assert got == [3232235777, 134283521, 0, 0, 0, 0]


def test_md5_bucket_matches_python(spark):
    import hashlib
    df = spark.createDataFrame([("rtr-00-001",), (None,)], "r string")
    got = [r[0] for r in df.select(md5_bucket(F.col("r"), 100000)).collect()]
    want = int(hashlib.md5(b"rtr-00-001").hexdigest()[:8], 16) % 100000
    assert got == [want, 0]


def test_event_rules_first_rule_and_leftmost(spark):
    df = spark.createDataFrame([("reset after Duplicate",), ("HIGH latency seen",), ("nothing",), (None,)], "m string")
    rows = df.select(classify_event(F.col("m")), leftmost_phrase(F.col("m"))).collect()
    assert [tuple(r) for r in rows] == [("Duplicate", "reset"), ("High Latency", ""), (None, ""), (None, None)]


def test_peer_ip_no_range_check(spark):
    df = spark.createDataFrame([("peer 999.1.2.3 and 1.2.3.4",), ("none",), (None,)], "m string")
    assert [r[0] for r in df.select(extract_peer_ip(F.col("m"))).collect()] == ["999.1.2.3", "", None]


def test_number_text(spark):
    df = spark.createDataFrame([(" 1.5e3 ",), ("NaN",), ("n/a",), ("1d",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(number_text(F.col("v"))).collect()]
    assert got[0] == 1500.0 and got[1] != got[1] and got[2:] == [None, None, None, None]


def test_iso_instant_forms(spark):
    df = spark.createDataFrame([("2026-02-02T10:15:05+06:00",), ("2026-02-02 10:15:05.5",), ("2026-02-30T01:00:00",),
                                ("02/02/2026 10:00",)], "t string")
    got = [r[0] for r in df.select(F.date_format(iso_instant(F.col("t")), "yyyy-MM-dd HH:mm:ss.S")).collect()]
    assert got == ["2026-02-02 04:15:05.0", "2026-02-02 10:15:05.5", None, None]


def test_severity_levels(spark):
    # made-up datagrams covering each severity form
    rows = [(1, "cisco_logs", '{"hostname":"r1","severity_num":0,"msg":"a"}'),
            (2, "cisco_logs", '{"hostname":"r1","severity_num":"4","msg":"b"}'),
            (3, "cisco_logs", '{"hostname":"r1","severity_num":9,"msg":"c"}'),
            (4, "cisco_logs", '{"hostname":"r1","severity_num":"x","msg":"d"}'),
            (5, "cisco_logs", '{"hostname":"r1","msg":"e"}'),
            (6, "cisco_logs", '{"hostname":"r1","severity_num":4.7,"msg":"f"}'),
            (7, "cisco_logs", "plain text"),
            (8, "syslog", "fw drop")]
    df = spark.createDataFrame(rows, "log_id long, type string, message string") \
        .withColumn("arrival_ts", F.to_timestamp(F.lit("2026-02-02T00:00:00Z"))).withColumn("host_ip", F.lit(None))
    got = {r["log_id"]: (r["level"], r["level_num"], r["message"])
           for r in L.normalize_datagrams(df).collect()}
    assert got[1][:2] == ("emergency", 0)
    assert got[2][:2] == ("warning", 4)
    assert got[3][:2] == ("unknown", 9)
    assert got[4][:2] == ("unknown", -1)
    assert got[5][:2] == ("unknown", -1)
    assert got[6][:2] == ("warning", 4)
    assert got[7] == (None, None, None)
    assert got[8] == (None, None, "fw drop")


def test_repair_host(spark):
    df = spark.createDataFrame([(1, "{10.0.0.1, null}"), (2, '{"ip_address":"1.2.3.4","x":1}'), (3, '{"ip":"1"}'),
                                (4, "{fe80::1, null}"), (5, None)], "log_id long, host string")
    got = {r["log_id"]: r["host_json"] for r in L.repair_host(df).collect()}
    assert got == {1: '{"ip_address":"10.0.0.1"}', 2: '{"ip_address":"1.2.3.4"}', 3: "{}", 4: None, 5: None}


def test_drop_incomplete(spark):
    df = spark.createDataFrame([(1, "r", "e", "", 1, 2, True), (2, None, "e", "", 1, 2, True)],
                               "log_id long, router_id string, event_type string, peer_ip string, "
                               "severity_score int, message_length int, has_keyword_error boolean")
    assert [r["log_id"] for r in L.drop_incomplete(df).collect()] == [1]


def test_ecs_flatten(spark):
    import json
    # made-up log records: one complete, one with missing fields and an unmapped severity
    df = spark.createDataFrame([('{"hostname":"r1","app_name":"bgpd","msg":"up","severity_num":2,'
                                 '"timestamp":"2026-02-02T10:00:00","host_ip":"10.0.0.9"}',),
                                ('{"severity_num":9,"extra":[1,2]}',), ("not json",)], "message string")
    rows = L.ecs_flatten(df, default_host_ip="0.0.0.0").collect()
    assert len(rows) == 2
    a, b = sorted(rows, key=lambda r: r["host.name"])
    assert (a["host.name"], a["log.level"], a["log.level_num"], a["host.ip"]) == ("r1", "critical", 2, "10.0.0.9")
    assert (b["host.name"], b["log.level"], b["log.level_num"], b["message"], b["host.ip"]) == \
        ("unknown", "informational", 9, "unknown", "0.0.0.0")
    full = json.loads(b["full_log.json"])
    assert full["extra"] == [1, 2] and full["log.level"] == "informational" and "host.ip" not in full


def test_ecs_flatten_string_severity(spark):
    df = spark.createDataFrame([('{"hostname":"r1","severity_num":"4"}',)], "message string")
    r = L.ecs_flatten(df).first()
    assert (r["log.level"], r["log.level_num"]) == ("informational", 4)


def test_ndjson_numbers_as_written(spark):
    from netlens.sources.logs import parse_ndjson_lines
    # made-up lines: numbers in text fields, a repeated key, text with a backslash
    lines = ['{"msg": 1.50, "hostname": 5.0, "timestamp": 12, "severity_num": 3}', '  {"msg": "a", "msg": 2e3}  ', '{"msg": "x\\\\y", "app_name": null}']
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "log_id long, line string")
    got = [(r["msg"], r["hostname"], r["timestamp"], r["error"]) for r in parse_ndjson_lines(df).orderBy("log_id").collect()]
    assert got == [("1.50", "5.0", "12", None), ("2e3", None, None, None), ("x\\y", None, None, None)]

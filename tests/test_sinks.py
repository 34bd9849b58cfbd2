"""Sinks write to a fresh folder and read back."""

import os

from pyspark.sql import functions as F

from netlens.plans.logs import parsed_hour
from netlens.sinks import files
from netlens.sources.logs import read_json_array_logs, read_ndjson_logs, scan_log_index
from netlens.sources.snmp import read_snmp_walks


def test_hourly_write_replaces_only_that_hour(spark, sf001, scratch):
    logs = scan_log_index(spark, sf001)
    a = parsed_hour(logs, "2026-02-02T18:30:00Z")
    b = parsed_hour(logs, "2026-02-02T19:30:00Z")
    out = os.path.join(scratch, "parsed")
    files.write_hourly_logs(a, out)
    files.write_hourly_logs(b, out)
    files.write_hourly_logs(a, out)
    back = spark.read.json(out)
    assert back.count() == a.count() + b.count()
    files.write_hourly_logs(parsed_hour(logs, "2030-01-01T00:30:00Z"), out)
    assert spark.read.json(out).count() == a.count() + b.count()


def test_snapshot_and_text_sinks(spark, scratch):
    df = spark.createDataFrame([(1, "a\nb"), (2, None)], "log_id long, msg string")
    target = files.export_snapshot(df, scratch, "2026-02-02T10:00:00Z")
    assert target.endswith("20260202_100000") and spark.read.json(target).count() == 2
    files.write_message_text(df, os.path.join(scratch, "msgs"))
    files.write_message_text(df, os.path.join(scratch, "msgs"))
    assert spark.read.text(os.path.join(scratch, "msgs")).count() == 4


def test_file_readers(spark, scratch):
    nd = os.path.join(scratch, "nd")
    os.makedirs(nd)
    with open(os.path.join(nd, "a.ndjson"), "w") as fh:
        # made-up log lines, one of them broken on purpose
        fh.write('{"hostname":"r1","severity_num":"3","msg":"x"}\n  {"hostname": 5, "facility": 23}  \n{"broken\n')
    rows = read_ndjson_logs(spark, nd).orderBy("hostname").collect()
    assert [(r["hostname"], r["severity_num"], r["error"]) for r in rows] == [(None, None, "decode"), ("5", None, None),
                                                                             ("r1", 3, None)]
    ar = os.path.join(scratch, "arr")
    os.makedirs(ar)
    with open(os.path.join(ar, "a.json"), "w") as fh:
        fh.write('[{"hostname":"r1","severity_num":4},{"hostname":"r2","severity_num":"4"}]')
    with open(os.path.join(ar, "b.json"), "w") as fh:
        fh.write('[{"hostname":')
    got = sorted((r["position"], r["hostname"], r["severity_num"]) for r in read_json_array_logs(spark, ar).collect())
    assert got == [(0, "r1", 4), (1, "r2", None)]
    wk = os.path.join(scratch, "walk")
    os.makedirs(wk)
    with open(os.path.join(wk, "dev.snmprec"), "w") as fh:
        fh.write("# system\n1.3.6.1.2.1.1.3.0|67|123 # uptime\n\n1.3.6.1.2.1.1.5.0|4x|72314e\n"
                 "1.3.6.1.2.1.1.2.0|6|1.3.6.1.4.1.9\n1.3.6.1.2.1.1.1.0|4|plain\n")
    w = {r["line_no"]: r for r in read_snmp_walks(spark, wk).collect()}
    assert w[2]["int_value"] == 123 and w[2]["wire_type"] == "TimeTicks"
    assert bytes(w[4]["bytes_value"]) == b"r1N" and w[5]["text_value"] == "1.3.6.1.4.1.9"
    assert bytes(w[6]["bytes_value"]) == b"plain" and 3 not in w


def test_landing_by_hour(spark, scratch):
    df = spark.createDataFrame([(1, 1, "ix", "a", '{"x":1}', "2026/02/02/10")],
                               "batch_id long, line_no int, _index string, _id string, line string, location string")
    files.write_raw_batches(df, os.path.join(scratch, "land"))
    back = spark.read.text(os.path.join(scratch, "land"))
    assert back.where(F.col("hour") == 10).count() == 1


def test_csv_sink_and_line_reader(spark, scratch):
    # made-up flat log rows, one message with an embedded newline
    rows = spark.createDataFrame([("2026-02-02T10:00:00Z", "r1", "line one\nline two")],
                                 "`@timestamp` string, `host.name` string, message string")
    out = os.path.join(scratch, "csv")
    files.write_ecs_csv(rows, out)
    back = spark.read.option("header", True).csv(out).collect()
    assert back[0]["message"] == "line one line two"
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    with open(os.path.join(raw, "a.log"), "w") as fh:
        fh.write('{"hostname":"r1"}\nplain\n')
    from netlens.sources.logs import read_log_lines
    got = read_log_lines(spark, raw, "cisco_logs").collect()
    assert sorted(r["message"] for r in got) == ["plain", '{"hostname":"r1"}'] and {r["type"] for r in got} == {"cisco_logs"}

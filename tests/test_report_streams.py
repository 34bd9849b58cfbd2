"""The anomaly report and the notification outbox as streams: shuffled files, late rows and restarts."""

import os

from pyspark.sql import functions as F

from netlens.operators import logs as L
from netlens.plans import alerts, anomaly
from netlens.streaming import jobs
from netlens.streaming.anomaly_report import HourlyReportStream
from tests.test_streams import _rows, _split, _stage


def test_report_stream_equals_the_batch_report(spark, sf001, scratch):
    # Files that mix all hours: each brings late logs for hours reported before.
    files = _split(spark, sf001, "log_index", os.path.join(scratch, "src"), 3, [F.xxhash64("log_id")])
    data, root = os.path.join(scratch, "data"), os.path.join(scratch, "run")
    for upto in (1, 3):
        _stage(files, os.path.join(data, "log_index.parquet"), upto)
        got = jobs.stream_hourly_anomalies_report(spark, data, root=root, max_files_per_trigger=1)
    latest = spark.read.parquet(f"{sf001}/log_index.parquet").agg(
        F.max(F.date_trunc("hour", L.index_event_time(F.col("doc_timestamp"))))).first()[0]
    want = anomaly.hourly_anomaly_report(spark, sf001).where(F.col("hour_start") != F.lit(latest))
    cols = ["log_id", "hour_start", "cluster", "peer_ip", "router_id", "event_type", "timestamp", "message", "host"]
    assert [str(r) for r in _rows(got, cols)] == [str(r) for r in _rows(want, cols)] != []


def test_late_logs_can_empty_a_report(spark, scratch):
    """Made-up logs: one peer between two groups stands out, until late logs make it common."""
    job = HourlyReportStream(spark, os.path.join(scratch, "run"))
    schema = "log_id long, doc_timestamp string, doc_version string, host string, message string, level string, value string, tags array<string>"

    def logs(first, count, hour, peer):
        text = '{"msg": "BGP neighbor 10.0.0.%d went down", "hostname": "r1"}' % peer
        return [(first + i, f"2026-02-02T{hour:02d}:10:00Z", "1", "h", text, "info", None, None) for i in range(count)]

    early = logs(0, 40, 9, 100) + logs(100, 40, 9, 150) + logs(200, 40, 9, 200) + logs(300, 1, 9, 160)
    job.process(spark.createDataFrame(early, schema), 0)
    assert job.report().count() == 0  # the hour is open
    job.process(spark.createDataFrame(logs(400, 1, 11, 100), schema), 1)
    assert [r["log_id"] for r in job.report().collect()] == [300]
    for _ in range(2):  # the same micro-batch again, as after a crash
        job.process(spark.createDataFrame(logs(500, 40, 9, 160), schema), 2)
        assert job.report().count() == 0


def test_outbox_stream_equals_the_batch_outbox(spark, sf001, scratch):
    files = _split(spark, sf001, "samples", os.path.join(scratch, "src"), 3, ["ts"])
    data, root = os.path.join(scratch, "data"), os.path.join(scratch, "run")
    _stage(files, os.path.join(data, "samples.parquet"), 2)
    cols = ["sent_at", "receiver", "alertname", "reason", "firing", "resolved"]
    early = _rows(jobs.stream_notifications(spark, data, root=root, max_files_per_trigger=1, end=False), cols)
    _stage(files, os.path.join(data, "samples.parquet"), 3)
    got = _rows(jobs.stream_notifications(spark, data, root=root, max_files_per_trigger=1), cols)
    want = _rows(alerts.notification_outbox_timing(spark, sf001), cols)
    assert got == want != []
    assert 0 < len(early) < len(got) and all(row in got for row in early)
    # An ended stream stays as it is.
    assert _rows(jobs.stream_notifications(spark, data, root=root), cols) == got

"""Streams equal their batch form over several micro-batches and a restart."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from netlens.plans import alerts as alert_jobs
from netlens.plans import ingest as ingest_jobs
from netlens.plans import logs as log_jobs
from netlens.streaming import jobs


def _split(spark, src_dir, name, dest, parts, order):
    """Copy a table as ``parts`` files ordered by ``order``; returns the file batches."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(*order)))
    out = []
    for p in range(1, parts + 1):
        path = os.path.join(dest, f"part{p}")
        ranked.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        out.append([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")])
    return out


def _stage(files, table_dir, upto):
    os.makedirs(table_dir, exist_ok=True)
    for i, group in enumerate(files[:upto]):
        for j, f in enumerate(group):
            target = os.path.join(table_dir, f"part-{i:03d}-{j}.parquet")
            if not os.path.exists(target):
                os.link(f, target)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_normalize_stream_restart(spark, sf001, scratch):
    files = _split(spark, sf001, "log_datagrams", os.path.join(scratch, "src"), 4, ["log_id"])
    data = os.path.join(scratch, "data")
    table = os.path.join(data, "log_datagrams.parquet")
    root = os.path.join(scratch, "run")
    _stage(files, table, 2)
    jobs.stream_normalize_logs(spark, data, root=root, max_files_per_trigger=1)
    _stage(files, table, 4)
    got = jobs.stream_normalize_logs(spark, data, root=root, max_files_per_trigger=1)
    want = log_jobs.normalize_syslog(spark, sf001)
    cols = log_jobs.NORMALIZED_COLUMNS
    assert _rows(got, cols) == _rows(want, cols)


def test_ingest_stream_restart(spark, sf001, scratch):
    # files that interleave in time: earlier batches arrive after later ones
    files = _split(spark, sf001, "ingest_batches", os.path.join(scratch, "src"), 3, [F.xxhash64("batch_id")])
    data = os.path.join(scratch, "data")
    table = os.path.join(data, "ingest_batches.parquet")
    root = os.path.join(scratch, "run")
    _stage(files, table, 1)
    jobs.stream_ingest(spark, data, root=root, max_files_per_trigger=1)
    _stage(files, table, 3)
    got = jobs.stream_ingest(spark, data, root=root, max_files_per_trigger=1)
    want = ingest_jobs.ingest_documents(spark, sf001)
    cols = jobs.RECEIPT_COLUMNS
    assert sorted(map(str, _rows(got, cols))) == sorted(map(str, _rows(want, cols)))
    landed = spark.read.text(os.path.join(root, "landing")).where("value <> ''")
    assert sorted(r["value"] for r in landed.collect()) == sorted(r["line"] for r in ingest_jobs.landed_documents(spark, sf001).collect())


def test_alert_stream_restart(spark, sf001, scratch):
    files = _split(spark, sf001, "samples", os.path.join(scratch, "src"), 3, ["ts"])
    data = os.path.join(scratch, "data")
    table = os.path.join(data, "samples.parquet")
    root = os.path.join(scratch, "run")
    _stage(files, table, 2)
    jobs.stream_alerts(spark, data, root=root, max_files_per_trigger=1)
    _stage(files, table, 3)
    got = jobs.stream_alerts(spark, data, root=root, max_files_per_trigger=1)
    want = alert_jobs.evaluate_alert_rules(spark, sf001)
    cols = ["eval_ts", "alertname", "labels", "state", "active_at", "resolved_at"]
    assert _rows(got, cols) == _rows(want, cols)


def test_hourly_anomaly_stream_reruns_late_hours(spark, sf001, scratch):
    from netlens.plans import anomaly as anomaly_jobs
    # split by log_id, not time: the second file carries late rows for hours already closed
    files = _split(spark, sf001, "log_index", os.path.join(scratch, "src"), 2, ["log_id"])
    data = os.path.join(scratch, "data")
    table = os.path.join(data, "log_index.parquet")
    root = os.path.join(scratch, "run")
    _stage(files, table, 1)
    jobs.stream_hourly_anomalies(spark, data, root=root, max_files_per_trigger=1)
    _stage(files, table, 2)
    got = jobs.stream_hourly_anomalies(spark, data, root=root, max_files_per_trigger=1)
    want = anomaly_jobs.hourly_anomalies(spark, sf001)
    cols = ["log_id", "hour_start", "cluster"]
    assert _rows(got, cols) == _rows(want, cols)


def test_rerun_hour_without_anomalies_has_an_empty_report(spark, scratch):
    """A made-up report of one hour, then a second run of it that finds nothing."""
    from netlens.streaming.anomalies import LOG_SCHEMA, REPORT_SCHEMA, HourlyAnomalyStream
    job = HourlyAnomalyStream(spark, os.path.join(scratch, "run"))
    schema = "log_id long, doc_timestamp string, doc_version string, host string, message string, level string, value string, tags array<string>"
    assert [f.split()[0] for f in schema.split(", ")] == LOG_SCHEMA.names[:-1]
    job.process(spark.createDataFrame([], schema), 0)
    assert job.anomalies().count() == 0 and "cluster" in job.anomalies().columns
    hour = spark.createDataFrame([(1,)], "hour_start int").select(F.timestamp_seconds(F.lit(1770019200)).alias("hour_start"))
    report = hour.select(*[F.col("hour_start") if f.name == "hour_start" else F.lit(None).cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA])
    job.state.write("runs", hour, 1)
    job.state.write("reports", report, 1)
    assert job.anomalies(include_open=False).count() == 1
    job.state.write("runs", hour, 2)
    job.state.write("reports", report.where("false"), 2)
    assert job.anomalies(include_open=False).count() == 0

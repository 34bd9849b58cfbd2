"""Hourly anomaly detection on the log stream.

An hour is run once its one-hour event-time window has closed (newest event
time minus ``grace`` is past its end) and again whenever late rows for it
arrive.  Each run of an hour is noted and has its own report, which may be
empty; the report of the last run counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.operators import logs as L
from netlens.plans.anomaly import detect_hourly_anomalies
from netlens.session import apply_job_settings
from netlens.sources.logs import LOG_INDEX_COLUMNS
from netlens.streaming.common import EpochTables

LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("doc_timestamp", T.StringType()),
    T.StructField("doc_version", T.StringType()), T.StructField("host", T.StringType()),
    T.StructField("message", T.StringType()), T.StructField("level", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("hour_start", T.TimestampType())])

REPORT_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("hour_start", T.TimestampType()),
    T.StructField("pca_x", T.DoubleType()), T.StructField("pca_y", T.DoubleType()),
    T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.DoubleType()),
    T.StructField("peer_ip", T.StringType()), T.StructField("router_id", T.StringType()),
    T.StructField("event_type", T.StringType()), T.StructField("timestamp", T.StringType()),
    T.StructField("message", T.StringType()), T.StructField("host", T.StringType())])

SCHEMAS = {"logs": LOG_SCHEMA, "reports": REPORT_SCHEMA,
           "runs": T.StructType([T.StructField("hour_start", T.TimestampType())]),
           "progress": T.StructType([T.StructField("max_event", T.TimestampType())])}


class HourlyAnomalyStream:
    def __init__(self, spark: SparkSession, root: str, grace_s: int = 600, k: int = 3, seed: int = 42):
        apply_job_settings(spark)
        self.spark = spark
        self.state = EpochTables(spark, root, SCHEMAS)
        self.grace_s = grace_s
        self.k = k
        self.seed = seed

    def process(self, batch: DataFrame, epoch: int) -> None:
        """foreachBatch body: land rows, run the hours that closed or that late rows changed."""
        event_time = L.index_event_time(F.col("doc_timestamp"))
        rows = batch.select(*LOG_INDEX_COLUMNS).withColumn("hour_start", F.date_trunc("hour", event_time))
        self.state.write("logs", rows, epoch)
        before = self.state.read("progress", epoch).agg(F.max("max_event")).first()[0]
        newest = max((t for t in (before, rows.agg(F.max(event_time)).first()[0]) if t is not None), default=None)
        self.state.write("progress", self.spark.createDataFrame([(newest,)], SCHEMAS["progress"]), epoch)

        end = F.unix_seconds("hour_start") + 3600 + self.grace_s
        landed = self.state.read("logs", epoch + 1).groupBy("hour_start").agg(F.max("epoch").alias("last"))
        done = self.state.read("runs", epoch).select("hour_start").distinct()
        closed = landed.where(end <= F.unix_seconds(F.lit(newest).cast("timestamp")))
        due = closed.where(F.col("last") == epoch).select("hour_start").union(
            closed.select("hour_start").join(done, "hour_start", "left_anti")).distinct()
        self.state.write("runs", due, epoch)
        due = self.state.read("runs", epoch + 1).where(F.col("epoch") == epoch)
        self.state.write("reports", self._report(due, epoch + 1), epoch)

    def _report(self, hours: DataFrame, before: int | None = None) -> DataFrame:
        """The report of ``hours`` from all rows landed for them."""
        if hours.isEmpty():
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        logs = self.state.read("logs", before).join(hours.select("hour_start"), "hour_start", "left_semi")
        return detect_hourly_anomalies(logs.select(*LOG_INDEX_COLUMNS), self.k, self.seed)

    def anomalies(self, include_open: bool = True) -> DataFrame:
        """The last report of each hour; with ``include_open``, hours that are still open count as closed."""
        last = self.state.read("runs").groupBy("hour_start").agg(F.max("epoch").alias("epoch"))
        reports = self.state.read("reports").join(last, ["hour_start", "epoch"], "left_semi").select(*REPORT_SCHEMA.names)
        if not include_open:
            return reports
        hours = self.state.read("logs").where("hour_start is not null").select("hour_start").distinct()
        return reports.union(self._report(hours.join(last, "hour_start", "left_anti")).select(*REPORT_SCHEMA.names))

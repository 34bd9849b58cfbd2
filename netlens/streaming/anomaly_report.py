"""The hourly anomaly report, kept current on the log stream.

An hour is open until a log of a later hour has been read. It is then reported,
and reported anew whenever late logs of it arrive. Logs are stored by hour, so a
run reads the logs of its hours only. Each run of an hour is noted; the report of
the last one counts, also if it is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.operators import logs as L
from netlens.plans.anomaly import report_anomalies
from netlens.session import apply_job_settings
from netlens.sources.logs import LOG_INDEX_COLUMNS
from netlens.streaming.anomalies import LOG_SCHEMA, REPORT_SCHEMA
from netlens.streaming.common import EpochTables

HOURS = T.StructType([T.StructField("hour_start", T.TimestampType())])
SCHEMAS = {"logs": LOG_SCHEMA, "reports": REPORT_SCHEMA, "runs": HOURS, "open": HOURS}


class HourlyReportStream:
    def __init__(self, spark: SparkSession, root: str):
        apply_job_settings(spark)
        self.spark = spark
        self.state = EpochTables(spark, root, SCHEMAS)

    def process(self, batch: DataFrame, epoch: int) -> None:
        """foreachBatch body: store the logs, report the hours that closed or that got late logs."""
        hour = F.date_trunc("hour", L.index_event_time(F.col("doc_timestamp")))
        rows = batch.select(*LOG_INDEX_COLUMNS, hour.alias("hour_start")).where("hour_start is not null")
        self.state.write("logs", rows.hint("rebalance", "hour_start"), epoch, by="hour_start")
        read = self.state.read("logs").where(F.col("epoch") == epoch).select("hour_start").distinct().collect()
        was_open = self.state.read("open", epoch).agg(F.max("hour_start")).first()[0]
        hours = {r["hour_start"] for r in read} | ({was_open} if was_open else set())
        still_open = {max(hours)} if hours else set()
        due = sorted(hours - still_open)
        self.state.write("reports", self._report(due, epoch), epoch)
        self.state.write("runs", self._hours(due), epoch)
        self.state.write("open", self._hours(still_open), epoch)

    def _hours(self, hours) -> DataFrame:
        return self.spark.createDataFrame([(hour,) for hour in hours], HOURS)

    def _report(self, hours: list, epoch: int) -> DataFrame:
        if not hours:
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        logs = self.state.read("logs", epoch + 1).where(F.col("hour_start").isin(hours))
        return report_anomalies(logs.select(*LOG_INDEX_COLUMNS))

    def report(self) -> DataFrame:
        """The last report of every closed hour."""
        last = self.state.read("runs").groupBy("hour_start").agg(F.max("epoch").alias("epoch"))
        return self.state.read("reports").join(last, ["hour_start", "epoch"], "left_semi").select(*REPORT_SCHEMA.names)

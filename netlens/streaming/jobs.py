"""Stream jobs runnable end to end on a table folder (available-now trigger).

Each job streams its input table into a fresh run folder under the shared
checkpoint folder, processes every micro-batch, and returns the sink's
final content.  ``max_files_per_trigger`` splits a multi-file table into
several micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netlens.operators.alerts import ALERT_COLUMNS
from netlens.operators.anomaly import ANOMALY_COLUMNS
from netlens.sources.logs import DATAGRAM_SCHEMA
from netlens.streaming import normalize
from netlens.streaming.alerts import AlertStream
from netlens.streaming.anomalies import HourlyAnomalyStream
from netlens.streaming.anomaly_report import HourlyReportStream
from netlens.streaming.common import stream_root, stream_table
from netlens.streaming.ingest import IngestStream
from netlens.streaming.notifications import NotificationStream

RECEIPT_COLUMNS = ["batch_id", "ok", "error", "error_line", "received", "written", "skipped", "location"]


def _run_foreach(source: DataFrame, fn, checkpoint: str) -> None:
    q = (source.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_normalize_logs(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw datagrams normalised continuously into a checkpointed Parquet log index."""
    root = root or stream_root(spark, "normalize")
    src = stream_table(spark, data_dir, "log_datagrams", DATAGRAM_SCHEMA, max_files_per_trigger)
    normalize.start(spark, src, f"{root}/log_index", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/log_index")


def stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """NDJSON batches ingested continuously; the final receipt of every batch."""
    root = root or stream_root(spark, "ingest")
    job = IngestStream(spark, root)
    _run_foreach(stream_table(spark, data_dir, "ingest_batches", None, max_files_per_trigger),
                 job.process, f"{root}/checkpoint")
    return job.receipts().select(*RECEIPT_COLUMNS)


def stream_hourly_anomalies(spark: SparkSession, data_dir: str, root: str | None = None,
                            grace_s: int = 600, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly anomaly reports produced as each event-time hour closes."""
    root = root or stream_root(spark, "anomalies")
    job = HourlyAnomalyStream(spark, root, grace_s)
    _run_foreach(stream_table(spark, data_dir, "log_index", None, max_files_per_trigger),
                 job.process, f"{root}/checkpoint")
    return job.anomalies().select(*ANOMALY_COLUMNS)


def stream_alerts(spark: SparkSession, data_dir: str, root: str | None = None, lateness_s: int = 600,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert rules evaluated continuously with carried hold state."""
    root = root or stream_root(spark, "alerts")
    job = AlertStream(spark, root, lateness_s=lateness_s)
    _run_foreach(stream_table(spark, data_dir, "samples", None, max_files_per_trigger),
                 job.process, f"{root}/checkpoint")
    return job.alerts().select(*ALERT_COLUMNS)


def stream_hourly_anomalies_report(spark: SparkSession, data_dir: str, root: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The hourly anomaly report kept current on the log stream; the latest hour is still open."""
    root = root or stream_root(spark, "anomaly-report")
    job = HourlyReportStream(spark, root)
    _run_foreach(stream_table(spark, data_dir, "log_index", None, max_files_per_trigger),
                 job.process, f"{root}/checkpoint")
    return job.report().select(*ANOMALY_COLUMNS)


def stream_notifications(spark: SparkSession, data_dir: str, root: str | None = None, lateness_s: int = 600,
                         max_files_per_trigger: int | None = None, end: bool = True) -> DataFrame:
    """The notification outbox kept current on the sample stream.

    With ``end`` the stream is over after the samples at hand; otherwise a later
    run with the same ``root`` goes on.
    """
    root = root or stream_root(spark, "notifications")
    job = NotificationStream(spark, root, lateness_s=lateness_s)
    _run_foreach(stream_table(spark, data_dir, "samples", None, max_files_per_trigger),
                 job.process, f"{root}/checkpoint")
    if end:
        job.end()
    return job.outbox()

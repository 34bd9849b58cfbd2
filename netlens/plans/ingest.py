"""NDJSON ingest jobs over the batch table, and stream-cursor reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.operators import ingest as I
from netlens.session import apply_job_settings
from netlens.sinks.files import land_batches
from netlens.sources.ingest import read_cursor_updates, read_ingest_batches
from netlens.sources.kept import keep


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return I.batch_lines(read_ingest_batches(spark, data_dir))


def _kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines written once, for jobs that judge whole batches by them."""
    return keep(_lines(spark, data_dir), "batch-lines")


def ingest_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Validate, de-duplicate and land every batch; one receipt per batch.

    With ``path`` the landed lines are also written there, under YYYY/MM/DD/HH.
    """
    lines = _kept_lines(spark, data_dir)
    written = I.written_documents(lines)
    if path:
        land_batches(written, path)
    return I.receipts(I.batch_verdicts(read_ingest_batches(spark, data_dir), lines), written)


def landed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document line the ingest lands, with batch, position and folder."""
    w = I.written_documents(_kept_lines(spark, data_dir))
    return w.select("batch_id", F.col("line_no").cast("int"), "_index", "_id", "line", "location")


def parse_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank body line, numbered, with its envelope fields and validity."""
    lines = _lines(spark, data_dir)
    return lines.select("batch_id", F.col("line_no").cast("int"), "valid", "_index", "_id",
                        "source_timestamp", "trace_id", "message", "line")


def duplicate_document_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document keys sent more than once in accepted batches."""
    return I.duplicate_report(_kept_lines(spark, data_dir))


def hourly_landed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed documents and contributing batches per hour folder and index."""
    w = I.written_documents(_kept_lines(spark, data_dir))
    return (w.groupBy("location", "_index")
            .agg(F.count(F.lit(1)).alias("documents"), F.countDistinct("batch_id").alias("batches")))


def ingest_into(spark: SparkSession, batches: DataFrame, state_root: str) -> DataFrame:
    """Ingest new batches against durable state kept under ``state_root``.

    Keys written by earlier runs stay seen, so a replayed or repeated
    document is skipped across runs; returns the receipts of this run.
    """
    from netlens.streaming.ingest import IngestStream

    job = IngestStream(spark, state_root)
    epoch = job.next_epoch()
    job.process(batches, epoch)
    return job.receipts().where(F.col("epoch") == epoch).drop("epoch")


def stream_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last written cursor value per stream name."""
    apply_job_settings(spark)
    return I.last_cursor(read_cursor_updates(spark, data_dir))


def cursor_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream: backward cursor moves, invalid values and the latest valid instant."""
    apply_job_settings(spark)
    return I.cursor_audit(read_cursor_updates(spark, data_dir))


def ingest_cursor_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document stream: landed documents, its cursor, and how far that lags behind them."""
    return I.cursor_lag(I.written_documents(_kept_lines(spark, data_dir)), read_cursor_updates(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names).
STREAM_CURSORS_SQL = """
SELECT stream, arg_max(last_ingested_iso, seq) AS last_ingested_iso, count(*) AS updates
FROM cursor_updates GROUP BY stream"""

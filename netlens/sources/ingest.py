"""Ingest inputs: NDJSON request bodies and cursor updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.sources.tables import read_table

BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])


def read_ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_batches", spread_rows=True).select(
        *[F.col(f.name).cast(f.dataType) for f in BATCH_SCHEMA.fields])


def read_cursor_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cursor_updates").select("seq", "stream", "last_ingested_iso")

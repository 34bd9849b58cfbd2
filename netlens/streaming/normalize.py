"""Continuous ECS normalisation of the raw datagram stream.

Stateless per row, so the stream is the batch projection on a streaming
source with a checkpointed file sink: the sink's commit log makes each
micro-batch land exactly once, across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from netlens.operators.logs import normalize_datagrams
from netlens.plans.logs import NORMALIZED_COLUMNS
from netlens.session import apply_job_settings
from netlens.sources.logs import DATAGRAM_SCHEMA


def normalized_stream(datagrams: DataFrame) -> DataFrame:
    return normalize_datagrams(datagrams).select(*NORMALIZED_COLUMNS)


def start(spark: SparkSession, source: DataFrame, sink_path: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Append normalised rows to a Parquet log index folder."""
    apply_job_settings(spark)
    writer = (normalized_stream(source).writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


SCHEMA = DATAGRAM_SCHEMA

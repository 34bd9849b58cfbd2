"""Rollups: series condensed to time buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.operators import timeseries as TS

SERIES = ["metric", "labels", "kind"]


def growth(value, previous):
    """What a counter gained since its previous value; after a reset, the value itself."""
    return F.when(value < previous, value).otherwise(value - previous)


def rollups(samples: DataFrame, bucket_s: int = 300) -> DataFrame:
    """One row per series and bucket: count, extremes, mean, last value and, for counters, the increase.

    The increase counts from the series' previous sample, also if that lies in an
    earlier bucket, so the increases of a series add up to its whole growth.
    Samples without a value are left out; of those at one time the largest counts.
    Samples are ordered within a bucket only. Across buckets, one row per bucket
    carries the last value on, so a long series never meets in one task.
    """
    if 3600 % bucket_s:
        raise ValueError("bucket_s must divide an hour")
    us = F.unix_micros("ts")
    bucket = F.timestamp_micros(us - F.pmod(us, F.lit(bucket_s * 1_000_000)))
    live = samples.where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        "metric", TS.canonical_labels(F.col("labels")).alias("labels"), "kind", "ts", "value", bucket.alias("bucket_start"))
    # Partitioned as the window below needs it, so one shuffle serves both.
    single = live.repartition(*SERIES, "bucket_start").groupBy(*SERIES, "bucket_start", "ts").agg(F.max("value").alias("value"))
    inside = Window.partitionBy(*SERIES, "bucket_start").orderBy("ts")
    buckets = single.withColumn("gain", growth(F.col("value"), F.lag("value").over(inside))).groupBy(*SERIES, "bucket_start").agg(
        F.count("*").alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"), F.max_by("value", "ts").alias("last_value"),
        F.min_by("value", "ts").alias("first_value"), F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain"))
    before = F.lag("last_value").over(Window.partitionBy(*SERIES).orderBy("bucket_start"))
    gain = F.col("gain") + F.coalesce(growth(F.col("first_value"), before), F.lit(0.0))
    return buckets.select("bucket_start", "metric", TS.plain_labels(F.col("labels")).alias("labels"), "kind", "samples", "min_value",
                          "max_value", "avg_value", "last_value", F.when(F.col("kind") == "counter", gain).alias("increase"))

"""Parquet table access by name inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a coarsely split input over the cluster's cores.

    A table stored as one or a few row groups scans as that many tasks, so
    CPU-heavy per-row parsing would run on one core.  When the scan yields
    fewer splits than the default parallelism, the rows are spread; large
    inputs already have more splits than cores and are left alone.
    Filters and column pruning still reach the scan below the spread.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if spread_rows else df

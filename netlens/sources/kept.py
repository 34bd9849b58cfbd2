"""Intermediate tables in the folder that all executors share.

A table that several steps of a job read is written once. Otherwise each step
would compute it anew, and a lost executor would take its cached part along.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from netlens.session import checkpoint_dir


def run_folder(spark: SparkSession, group: str, name: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder.

    A local session without one gets a new local folder; on a cluster, where
    executors would each write to their own disk, it must be set.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="netlens-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{group}/{name}-{uuid.uuid4().hex}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once; later steps read it from there."""
    path = run_folder(df.sparkSession, "netlens-tables", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Run a Python function over Arrow batches of a DataFrame, and keep results that are used again."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text bytes that one step of a batch function looks at together.
SLICE_BYTES = 1 << 20
#: Bytes that Spark hands to a Python worker at once.
BATCH_BYTES = 8 << 20


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """`function` over every Arrow batch of `df`; executors import this package by the driver's path."""
    environment = df.sparkSession.sparkContext.environment
    home = str(Path(__file__).resolve().parents[2])
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, home]))

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield function(part)

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about SLICE_BYTES, so that memory follows the longest row, not the batch."""
    if not batch.num_rows:
        return
    rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The names, with as many leading underscores as keep them apart from the columns of `df`."""
    prefix, taken = "_", {column.lower() for column in df.columns}
    while any(prefix + name in taken for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def join_by_id(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `texts` whose doc_id is in `ids`, with its other columns; both sides are shuffled, so either may be large."""
    return texts.join(ids.hint("shuffle_hash"), "doc_id")


class Scratch:
    """Tables written once and read several times, in the folder that all executors share.

    A table that is used by several later steps would otherwise be computed
    anew for each, and a lost executor would take its cached part with it.
    `drop` removes a table that this object wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="netlens-")
            spark.sparkContext.setCheckpointDir(root)
        self.folder = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self.tables: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{len(self.tables)}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.tables[id(kept)] = path
        self._alive = getattr(self, "_alive", [])
        self._alive.append(kept)
        return kept

    def drop(self, *kept: DataFrame) -> None:
        jvm = self.spark.sparkContext._jvm
        for df in kept:
            path = jvm.org.apache.hadoop.fs.Path(self.tables[id(df)])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

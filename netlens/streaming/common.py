"""Shared pieces of the streaming jobs.

State that must survive restarts lives in folders under a run root inside
the cluster's shared checkpoint folder (``spark.checkpoint.dir``).  Each
``foreachBatch`` writes its outputs into ``<table>/epoch=<id>`` folders
with overwrite, and reads prior state only from lower epochs, so a replayed
micro-batch rewrites exactly what it wrote before: no loss, no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.sources.kept import run_folder
from netlens.sources.tables import table_path


def stream_root(spark: SparkSession, name: str) -> str:
    """A fresh run folder for a stream job under the shared checkpoint folder."""
    return run_folder(spark, "netlens-streams", name)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (one file or a folder of files) read as a stream."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("basePath", data_dir).parquet(path[:-1] + f"[{path[-1]}]")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class EpochTables:
    """Append-only state tables keyed by micro-batch epoch."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root
        self.schemas = schemas

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, before: int | None = None) -> DataFrame:
        schema = T.StructType(self.schemas[name].fields + [T.StructField("epoch", T.LongType())])
        if not exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if before is None else df.where(F.col("epoch") < before)

    def write(self, name: str, df: DataFrame, epoch: int, by: str | None = None) -> None:
        """Write the rows of one micro-batch; with ``by``, in one folder for each value of that column."""
        cols = [f.name for f in self.schemas[name].fields]
        writer = df.select(*cols).write.mode("overwrite")
        if by:
            writer = writer.partitionBy(by)
        writer.parquet(f"{self.path(name)}/epoch={epoch}")

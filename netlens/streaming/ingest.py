"""Continuous NDJSON ingest with de-duplication that survives restarts.

Each micro-batch notes the verdict of its request batches and the first
line that they hold of every document key.  The first line over all
micro-batches, in (arrival_ts, batch_id, line) order, is the one written, so
receipts and landed lines do not depend on how the input was split.  State
is epoch-keyed (see ``netlens.streaming.common``), so replays are idempotent,
and keys never expire.

Written lines land as NDJSON text under ``landing/year=/month=/day=/hour=``
of the UTC arrival time.  A micro-batch rewrites the hours whose lines it
changes; an hour that loses its last line to an earlier batch keeps one
blank line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.operators import ingest as I
from netlens.session import apply_job_settings
from netlens.sinks.files import write_raw_batches
from netlens.sources.kept import keep
from netlens.streaming.common import EpochTables

SCHEMAS = {
    "verdicts": T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("location", T.StringType()),
        T.StructField("received", T.IntegerType()), T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()), T.StructField("error_line", T.IntegerType())]),
    "firsts": T.StructType([
        T.StructField("_index", T.StringType()), T.StructField("_id", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()), T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()), T.StructField("location", T.StringType()),
        T.StructField("line", T.StringType())]),
}
KEY = ["_index", "_id"]
ORDER = ["arrival_ts", "batch_id", "line_no"]


def first_of_each(firsts: DataFrame, *carried: str) -> DataFrame:
    """The first row of each document key."""
    columns = [*ORDER, *carried]
    return firsts.groupBy(*KEY).agg(F.min(F.struct(*columns)).alias("x")).select(*KEY, "x.*")


class IngestStream:
    def __init__(self, spark: SparkSession, root: str):
        apply_job_settings(spark)
        self.spark = spark
        self.state = EpochTables(spark, root, SCHEMAS)

    def process(self, batch: DataFrame, epoch: int) -> None:
        """foreachBatch body: judge new request batches, note their keys, land what changed."""
        known = self.state.read("verdicts", epoch).select("batch_id")
        fresh = batch.select("batch_id", "arrival_ts", "body").dropDuplicates(["batch_id"]).join(known, "batch_id", "left_anti")
        lines = keep(I.batch_lines(fresh), "batch-lines")
        self.state.write("firsts", I.written_documents(lines), epoch)
        self.state.write("verdicts", I.batch_verdicts(fresh, lines), epoch)
        self._land(epoch)

    def _land(self, epoch: int) -> None:
        """Rewrite the landing hours in which this micro-batch adds or replaces lines."""
        new = self.state.read("firsts", epoch + 1).where(F.col("epoch") == epoch)
        old = first_of_each(self.state.read("firsts", epoch).join(new.select(*KEY), KEY, "left_semi"), "location")
        both = new.alias("n").join(old.alias("o"), KEY, "left")
        earlier = F.struct(*[F.col(f"n.{c}") for c in ORDER]) < F.struct(*[F.col(f"o.{c}") for c in ORDER])
        changed = both.where(F.col("o.batch_id").isNull() | earlier)
        hours = changed.select(F.explode(F.array("n.location", "o.location")).alias("location")).where("location is not null").distinct()
        written = first_of_each(self.state.read("firsts", epoch + 1), "location", "line")
        write_raw_batches(hours.join(written, "location", "left"), f"{self.state.root}/landing", mode="overwrite")

    def next_epoch(self) -> int:
        last = self.state.read("verdicts").agg(F.max("epoch")).first()[0]
        return 0 if last is None else int(last) + 1

    def receipts(self) -> DataFrame:
        """One receipt per request batch received so far, with its epoch."""
        verdicts = self.state.read("verdicts")
        return I.receipts(verdicts, self.landed()).join(verdicts.select("batch_id", "epoch"), "batch_id")

    def landed(self) -> DataFrame:
        """The written line of every document key."""
        return first_of_each(self.state.read("firsts"), "location", "line")

"""Continuous alert evaluation over the sample stream.

Each micro-batch ignores samples more than ``lateness`` behind the newest
timestamp seen before it, stores the rest, and evaluates every rule for
the ticks that can no longer change (older than newest - lateness).  The
hold state of runs still open at the last evaluated tick is carried in a
state table, so the emitted rows equal a batch evaluation over the
accepted samples, however the input is split into micro-batches.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.operators import alerts as A
from netlens.operators import timeseries as TS
from netlens.session import apply_job_settings
from netlens.streaming.common import EpochTables

SCHEMAS = {
    "samples": T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("metric", T.StringType()),
                             T.StructField("kind", T.StringType()), T.StructField("labels", T.StringType()),
                             T.StructField("value", T.DoubleType())]),
    "alerts": T.StructType([T.StructField("eval_ts", T.TimestampType()), T.StructField("alertname", T.StringType()),
                            T.StructField("labels", T.StringType()), T.StructField("value", T.DoubleType()),
                            T.StructField("state", T.StringType()), T.StructField("active_at", T.TimestampType()),
                            T.StructField("resolved_at", T.TimestampType()), T.StructField("severity", T.StringType()),
                            T.StructField("summary", T.StringType()), T.StructField("description", T.StringType())]),
    "runs": T.StructType([T.StructField("alertname", T.StringType()), T.StructField("labels", T.StringType()),
                          T.StructField("active_at", T.TimestampType()), T.StructField("hold_s", T.IntegerType())]),
    "progress": T.StructType([T.StructField("max_ts", T.TimestampType()), T.StructField("final_k", T.LongType())]),
}

class AlertStream:
    def __init__(self, spark: SparkSession, root: str, ticks: TS.Ticks = TS.Ticks(),
                 lateness_s: int = 600, rules=A.RULES):
        apply_job_settings(spark)
        self.spark = spark
        self.state = EpochTables(spark, root, SCHEMAS)
        self.ticks = ticks
        self.lateness_s = lateness_s
        self.rules = rules

    def _progress(self, before: int | None):
        p = self.state.read("progress", before).orderBy(F.col("epoch").desc()).limit(1).collect()
        if not p:
            return None, -1, None
        return p[0]["max_ts"], p[0]["final_k"], p[0]["epoch"]

    def _final_index(self, newest) -> int:
        if newest is None:
            return -1
        bound_us = int(newest.timestamp() * 1_000_000) - self.lateness_s * 1_000_000
        k = (bound_us - 1 - self.ticks.start_us) // self.ticks.step_us
        return min(k, self.ticks.count - 1)

    def evaluate(self, lo: int, hi: int, carry: DataFrame, upto_epoch: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Alert rows for ticks lo..hi and the runs open at hi."""
        sub = TS.Ticks(_iso(self.ticks.start_us + lo * self.ticks.step_us),
                       _iso(self.ticks.start_us + hi * self.ticks.step_us), self.ticks.step_s)
        samples = self.state.read("samples")
        if upto_epoch is not None:
            samples = samples.where(F.col("epoch") <= upto_epoch)
        samples = (TS.within_reach(samples, sub, A.reach_s(self.rules), A.metrics_of(self.rules)).drop("epoch")
                   .dropDuplicates(["metric", "labels", "ts", "value"]))
        src = A.SampleSource(samples, sub)
        states = A.rule_states(src, self.rules, carry).persist()
        rows = A.annotate(states, self.rules).select(*A.ALERT_COLUMNS)
        runs = TS.open_runs(states, sub, A.RULE_KEYS)
        self._held = (src, states)
        return rows, runs

    def _release(self) -> None:
        held = getattr(self, "_held", None)
        if held:
            src, states = held
            states.unpersist()
            src.release()
            self._held = None

    def process(self, batch: DataFrame, epoch: int) -> None:
        """foreachBatch body: drop late samples, store the rest, emit final ticks."""
        max_before, final_before, _ = self._progress(epoch)
        raw = batch.select("ts", "metric", "kind", "labels", "value")
        accepted = raw if max_before is None else raw.where(
            F.col("ts") >= F.lit(max_before) - F.make_dt_interval(secs=F.lit(self.lateness_s)))
        self.state.write("samples", TS.normalize_samples(accepted), epoch)
        batch_max = raw.agg(F.max("ts")).first()[0]
        newest = max([t for t in (max_before, batch_max) if t is not None], default=None)
        final_k = max(self._final_index(newest), final_before)
        carry = self.state.read("runs", epoch)
        if final_before >= 0:
            carry = carry.where(F.col("epoch") == self._progress(epoch)[2])
        carry = carry.drop("epoch")
        if final_k > final_before:
            rows, runs = self.evaluate(final_before + 1, final_k, carry, epoch)
        else:
            rows, runs = self.spark.createDataFrame([], SCHEMAS["alerts"]), carry
        self.state.write("alerts", rows, epoch)
        self.state.write("runs", runs, epoch)
        self._release()
        self.state.write("progress", self.spark.createDataFrame([(newest, final_k)], SCHEMAS["progress"]), epoch)

    def alerts(self, include_open: bool = True) -> DataFrame:
        """Emitted rows; with ``include_open`` the remaining ticks are evaluated as if input had ended."""
        done = self.state.read("alerts").drop("epoch")
        if not include_open:
            return done
        _, final_k, last_epoch = self._progress(None)
        if final_k >= self.ticks.count - 1:
            return done
        carry = self.state.read("runs")
        carry = (carry.where(F.col("epoch") == last_epoch) if last_epoch is not None else carry).drop("epoch")
        rows, _ = self.evaluate(final_k + 1, self.ticks.count - 1, carry)
        return done.unionByName(rows)


def _iso(us: int) -> str:
    return datetime.fromtimestamp(us / 1_000_000, tz=timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")

"""The notification outbox, kept current on the sample stream.

Each micro-batch evaluates the ticks that can no longer change, and reports the
alert groups at these ticks. What a group needs later (its firing members and
the time of its last report) is carried in a state table. So notifications are
only ever appended, and a restart neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.operators import alerts as A
from netlens.operators import timeseries as TS
from netlens.streaming import alerts
from netlens.streaming.common import EpochTables

TEXTS = T.ArrayType(T.StringType())
SCHEMAS = alerts.SCHEMAS | {
    "outbox": T.StructType([T.StructField("sent_at", T.TimestampType()), T.StructField("receiver", T.StringType()),
                            T.StructField("alertname", T.StringType()), T.StructField("reason", T.StringType()),
                            T.StructField("firing", TEXTS), T.StructField("resolved", TEXTS)]),
    "groups": T.StructType([T.StructField("eval_ts", T.TimestampType()), T.StructField("receiver", T.StringType()),
                            T.StructField("alertname", T.StringType()), T.StructField("firing", TEXTS),
                            T.StructField("changed_at", T.LongType())]),
}
SAMPLES = "ts timestamp, metric string, kind string, labels array<struct<name: string, value: string>>, value double"
# Comes after every micro-batch: the step that ends the stream.
END = 2 ** 62


class NotificationStream(alerts.AlertStream):
    def __init__(self, spark: SparkSession, root: str, ticks: TS.Ticks = TS.Ticks(), lateness_s: int = 600, rules=A.RULES):
        super().__init__(spark, root, ticks, lateness_s, rules)
        self.state = EpochTables(spark, root, SCHEMAS)
        self.ending = False

    def _final_index(self, newest) -> int:
        return self.ticks.count - 1 if self.ending else super()._final_index(newest)

    def process(self, batch: DataFrame, epoch: int) -> None:
        """foreachBatch body: evaluate the ticks that are final, append their notifications."""
        if epoch < END and self._progress(None)[2] == END:
            return  # All ticks were reported when the stream ended.
        _, before, latest = self._progress(epoch)
        super().process(batch, epoch)
        final = self._progress(epoch + 1)[1]
        carry = self.state.read("groups", epoch).where(F.col("epoch") == F.lit(latest)).drop("epoch")
        if final == before:
            self.state.write("groups", carry, epoch)
            return
        groups = A.group(A.route(self.state.read("alerts").where(F.col("epoch") == epoch)))
        if final == self.ticks.count - 1:
            ends = A.last_members_end(groups, self.ticks)
            groups = groups.select(*ends.columns).unionByName(ends)
        reports = A.group_reports(groups, self.ticks.step_s, carry).persist()
        self.state.write("outbox", A.sent_reports(reports), epoch, by="receiver")
        firing = reports.where((F.col("eval_ts") == self.ticks.ts(F.lit(final))) & (F.size("firing") > 0))
        self.state.write("groups", firing, epoch)
        reports.unpersist()

    def end(self) -> None:
        """Evaluate the ticks that are left: no more samples come, and what still fires resolves in time."""
        self.ending = True
        if self._progress(None)[2] != END:
            self.process(self.spark.createDataFrame([], SAMPLES), END)

    def outbox(self) -> DataFrame:
        return self.state.read("outbox").select(*SCHEMAS["outbox"].names)

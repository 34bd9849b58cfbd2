"""Alert rules replayed under other thresholds and hold times.

Each rule's measured value is computed once. A setting only decides which ticks
exceed its threshold, and a hold time only how much of each run of such ticks
fires, so no setting evaluates the samples anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.operators import alerts as A
from netlens.operators import timeseries as TS

ANY = float("-inf")


def drop_ratio(src: A.SampleSource) -> DataFrame:
    """The larger share of dropped packets of both directions."""
    def ratio(dropped: str, octets: str):
        share = TS.ieee_divide(F.col(dropped), F.col(octets))
        return F.when(TS.passes(F.col(octets), ">", 0) & ~F.isnan(share), share)

    frame = src.frame(["ifInDiscards", "ifHCInOctets", "ifOutDiscards", "ifHCOutOctets"])
    worst = F.greatest(ratio("ifInDiscards", "ifHCInOctets"), ratio("ifOutDiscards", "ifHCOutOctets"))
    return frame.select("eval_ts", "labels", worst.alias("value")).where("value is not null")


# Rules that fire above a threshold: its default, and the value that is compared with it.
MEASURES = {
    "InterfaceUtilizationHigh": (0.9, A.utilization(ANY)),
    "PacketErrorsHigh": (0.02, A.packet_errors(ANY)),
    "CPUUtilizationHigh": (90.0, A.cpu_high(ANY)),
    "InterfaceFlapping": (5.0, A.flapping(ANY)),
    "DroppedPacketsHigh": (0.01, drop_ratio),
    "SNMPUbiquitiRxErrorRate": (0.2, A.wifi_errors("Rx", ANY)),
    "SNMPUbiquitiTxErrorRate": (0.05, A.wifi_errors("Tx", ANY)),
}


def threshold_backtest(src: A.SampleSource, factors, holds_s) -> DataFrame:
    """How often each rule fires with its threshold times each factor and each hold time, also if never."""
    spark, ticks = src.samples.sparkSession, src.ticks
    limits = spark.createDataFrame([(name, float(f), f * default) for name, (default, _) in MEASURES.items() for f in factors],
                                   "alertname string, factor double, threshold double")
    values = None
    for name, (_, measure) in MEASURES.items():
        one = measure(src).select(F.lit(name).alias("alertname"), "eval_ts", "labels", "value")
        values = one if values is None else values.unionByName(one)
    tick = ((F.unix_micros("eval_ts") - ticks.start_us) / ticks.step_us).cast("long")
    above = values.join(F.broadcast(limits), "alertname").where("value > threshold").withColumn("tick", tick)
    series = ["alertname", "factor", "labels"]
    # Consecutive ticks have the same distance to their row number.
    run = F.col("tick") - F.row_number().over(Window.partitionBy(*series).orderBy("tick"))
    runs = above.withColumn("run", run).groupBy(*series, "run").agg(F.min("tick").alias("first"), F.max("tick").alias("last"))
    hold = F.explode(F.array(*(F.lit(int(h)) for h in holds_s)))
    fires_at = F.col("first") + F.ceil(F.col("hold_seconds") / ticks.step_s)
    fired = runs.withColumn("hold_seconds", hold).withColumn("fires_at", fires_at).where("fires_at <= last")
    instance = TS.label_value(F.col("labels"), "instance")
    counts = fired.groupBy("alertname", "factor", "hold_seconds").agg(
        F.sum(F.col("last") - F.col("fires_at") + 1).alias("firing_ticks"), F.count("*").alias("incidents"),
        F.countDistinct(F.when(instance != "", instance)).alias("instances"), ticks.ts(F.min("fires_at")).alias("first_firing"))
    settings = limits.withColumn("hold_seconds", hold)
    return settings.join(counts, ["alertname", "factor", "hold_seconds"], "left").fillna(0, ["firing_ticks", "incidents", "instances"]).select(
        "alertname", "factor", "hold_seconds", "threshold", "firing_ticks", "incidents", "instances", "first_firing")

"""Capacity of links: usual load, trend, and when a link is full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.operators.hourly_model import weighted_quantile
from netlens.sources.kept import keep

LINK = ["target", "if_index"]


def forecast(rates: DataFrame, speeds: DataFrame, full_at: float = 0.9) -> DataFrame:
    """One row per link of ``rates``; ``speeds`` (target, if_index, speed_bits_per_s) may lack some.

    The load is the busier direction in bits per second. Its trend is the
    least-squares line through all loads; ``days_to_limit`` counts from the latest
    load until that line reaches ``full_at`` of the speed.
    """
    day = F.unix_micros("scrape_ts") / 86_400_000_000
    loads = keep(rates.select(F.struct(*LINK).alias("link"), day.alias("day"),
                              (8 * F.greatest("in_bytes_per_s", "out_bytes_per_s")).alias("load")), "loads")
    usual = weighted_quantile(loads.select("link", "load", F.lit(1).alias("n")), 95, by="link", value="load")
    trends = loads.groupBy("link").agg(
        F.count("*").alias("intervals"), F.max("load").alias("peak_bits_per_s"), F.regr_slope("load", "day").alias("slope"),
        F.avg("load").alias("mean"), (F.max("day") - F.avg("day")).alias("ahead"))
    limit = full_at * F.col("speed_bits_per_s")
    now = F.col("mean") + F.col("slope") * F.col("ahead")
    days = F.when(now >= limit, 0.0).when(F.col("slope") > 0, (limit - now) / F.col("slope"))
    # Interfaces without an index are links too, so keys are compared with nulls equal.
    speed = speeds.select(F.struct(*LINK).alias("of"), "speed_bits_per_s")
    whole = trends.join(usual, "link").join(speed, F.col("link").eqNullSafe(F.col("of")), "left")
    return whole.select("link.*", "intervals", F.col("cut").alias("p95_bits_per_s"), "peak_bits_per_s", "speed_bits_per_s",
                        (F.col("cut") / F.col("speed_bits_per_s")).alias("p95_utilization"),
                        F.col("slope").alias("trend_bits_per_s_per_day"), days.alias("days_to_limit"))

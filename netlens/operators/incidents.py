"""Incidents: fired alerts as a whole, with what the affected device logged meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.operators import timeseries as TS

INCIDENT = ["alertname", "labels", "active_at"]


def incidents(alerts: DataFrame) -> DataFrame:
    """One row per alert that fired: when it became active, fired and resolved, and its largest value.

    ``resolved_at`` is null for alerts that still fire at the last tick.
    """
    fired = F.min(F.when(F.col("state") == "firing", F.col("eval_ts")))
    return alerts.groupBy(*INCIDENT).agg(
        fired.alias("fired_at"), F.max("resolved_at").alias("resolved_at"), F.max("severity").alias("severity"),
        F.max("value").alias("peak_value"), F.max("instance").alias("instance")).where("fired_at is not null")


def with_log_activity(found: DataFrame, logs: DataFrame, ticks: TS.Ticks) -> DataFrame:
    """Add the logs, keyword errors and event types of each incident's ``hostname`` from active_at to its end.

    Incidents begin and end at ticks. So logs are first counted per host, event
    type and step between ticks, and what lies within an incident is the
    difference of two running totals. No log is paired with an incident, however
    many incidents overlap, and a busy host is a few rows per step. The last
    tick itself belongs to incidents that are still open there.
    """
    step = lambda us: F.floor((us - F.lit(ticks.start_us)) / ticks.step_us).cast("bigint")
    us, last = F.unix_micros("event_time"), ticks.start_us + (ticks.count - 1) * ticks.step_us
    steps = (logs.where(us.between(ticks.start_us, last) & F.col("router_id").isNotNull())
             .groupBy(F.col("router_id").alias("hostname"), "event_type", step(us).alias("step"))
             .agg(F.count("*").alias("logs"), F.count_if("has_keyword_error").alias("keyword_errors")))
    end = F.when(F.col("resolved_at").isNotNull(), step(F.unix_micros("resolved_at"))).otherwise(ticks.count)
    edge = lambda at, sign: F.struct(at.cast("bigint").alias("step"), F.lit(sign).alias("sign"))
    edges = (found.where("hostname is not null").join(steps.select("hostname", "event_type").distinct(), "hostname")
             .select(*INCIDENT, "hostname", "event_type", F.explode(F.array(edge(step(F.unix_micros("active_at")), -1), edge(end, 1))).alias("edge"))
             .select(*INCIDENT, "hostname", "event_type", "edge.*"))
    rows = steps.unionByName(edges, allowMissingColumns=True)
    # An edge comes before the logs of its own step.
    before = Window.partitionBy("hostname", "event_type").orderBy("step", F.col("sign").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0)) * F.col("sign")
    within = rows.withColumns({name: total(name) for name in ("logs", "keyword_errors")}).where("sign is not null")
    by_type = within.groupBy(*INCIDENT, "event_type").agg(F.sum("logs").alias("logs"), F.sum("keyword_errors").alias("keyword_errors"))
    activity = by_type.groupBy(*INCIDENT).agg(
        F.sum("logs").alias("logs"), F.sum("keyword_errors").alias("keyword_errors"),
        F.sort_array(F.collect_set(F.when(F.col("logs") > 0, F.col("event_type")))).alias("event_types"))
    out = found.join(activity, INCIDENT, "left").fillna(0, ["logs", "keyword_errors"])
    return out.withColumn("event_types", F.coalesce("event_types", F.array().cast("array<string>"))).select(
        *INCIDENT, "fired_at", "resolved_at", "severity", "peak_value", "hostname", "logs", "keyword_errors", "event_types")

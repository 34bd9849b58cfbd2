"""Metric alerting jobs over the sample table: vectors, rules, routing, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.operators import alerts as A
from netlens.operators import backtest
from netlens.operators import incidents as I
from netlens.operators import rollups
from netlens.operators import timeseries as TS
from netlens.operators.logs import parse_index_logs
from netlens.plans import snmp
from netlens.plans.logs import between
from netlens.session import apply_job_settings
from netlens.sinks.files import write_notifications, write_rollups
from netlens.sources.logs import scan_log_index
from netlens.sources.tables import read_table

OUT = A.ALERT_COLUMNS


def read_samples(spark: SparkSession, data_dir: str, ticks: TS.Ticks, metrics: list[str] | None = None,
                 reach_s: int = TS.LOOKBACK_S) -> DataFrame:
    """Samples that matter at the ticks, with canonical series labels; exact repeats collapse."""
    apply_job_settings(spark)
    return TS.normalize_samples(TS.within_reach(read_table(spark, data_dir, "samples"), ticks, reach_s, metrics))


def source(spark: SparkSession, data_dir: str, start: str = TS.DEFAULT_START,
           end: str = TS.DEFAULT_END, step_s: int = 30, metrics: list[str] | None = None,
           reach_s: int = TS.LOOKBACK_S) -> A.SampleSource:
    ticks = TS.Ticks(start, end, step_s)
    return A.SampleSource(read_samples(spark, data_dir, ticks, metrics, reach_s), ticks)


def instant_vector(spark: SparkSession, data_dir: str, start: str = TS.DEFAULT_START,
                   end: str = TS.DEFAULT_END) -> DataFrame:
    """Every series at every 30 s tick: its latest sample of the previous five minutes."""
    return TS.instant_vector(read_samples(spark, data_dir, TS.Ticks(start, end)), TS.Ticks(start, end)) \
        .select("eval_ts", "metric", TS.plain_labels(F.col("labels")).alias("labels"), "value")


def range_changes(spark: SparkSession, data_dir: str, metric: str = "ifOperStatus") -> DataFrame:
    """Changes of each interface status series over the two minutes before each tick."""
    s = read_samples(spark, data_dir, TS.Ticks(), [metric])
    return TS.range_changes(s, TS.Ticks()).select("eval_ts", TS.plain_labels(F.col("labels")).alias("labels"), "value")


def instant_rate(spark: SparkSession, data_dir: str, prefix: str = "unifiVap") -> DataFrame:
    """Per-second rate of each wireless counter at each tick from its last two samples."""
    s = read_samples(spark, data_dir, TS.Ticks()).where(F.col("metric").startswith(prefix))
    return TS.instant_rate(s, TS.Ticks()).select("eval_ts", "metric", TS.plain_labels(F.col("labels")).alias("labels"), "value")


def hold_for(spark: SparkSession, data_dir: str, metric: str = "hrProcessorLoad",
             threshold: float = 90.0, hold_s: int = 300) -> DataFrame:
    """Pending, firing and resolved states of 'metric > threshold' with a hold time."""
    src = source(spark, data_dir, metrics=[metric])
    cond = src.instant(metric).where(TS.passes(F.col("value"), ">", threshold))
    return TS.hold_for(cond, hold_s, src.ticks).withColumn("labels", TS.plain_labels(F.col("labels")))


def _rule(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        rule = A.RULES_BY_NAME[name]
        samples = source(spark, data_dir, metrics=A.metrics_of([rule]), reach_s=A.reach_s([rule]))
        return A.evaluate_rule(rule, samples).select(*OUT)
    run.__name__ = name
    run.__doc__ = f"Alert states of the rule {name}."
    return run


def alert_interface_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed raw octet counters above 90% of positive nominal speed, held 5 minutes."""
    return _rule("InterfaceUtilizationHigh")(spark, data_dir)


def alert_packet_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interface error counters above 2% of total octet counters, held 5 minutes."""
    return _rule("PacketErrorsHigh")(spark, data_dir)


def alert_cpu_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processor load above 90 percent, held 10 minutes."""
    return _rule("CPUUtilizationHigh")(spark, data_dir)


def alert_interface_flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """More than five status changes within two minutes, held 2 minutes."""
    return _rule("InterfaceFlapping")(spark, data_dir)


def alert_dropped_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound or outbound discards above 1% of the matching octets, held 5 minutes."""
    return _rule("DroppedPacketsHigh")(spark, data_dir)


def alert_device_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices of job 'snmp' reporting up = 0, held 10 minutes."""
    return _rule("SNMPDeviceDown")(spark, data_dir)


def alert_snmp_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices of jobs matching snmp.* reporting up other than 1, held 5 minutes."""
    return _rule("SNMPDown")(spark, data_dir)


def alert_wifi_rx_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-point receive drop and error rate above 20% of packet rate, held 5 minutes."""
    return _rule("SNMPUbiquitiRxErrorRate")(spark, data_dir)


def alert_wifi_tx_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-point transmit drop and error rate above 5% of packet rate, held 5 minutes."""
    return _rule("SNMPUbiquitiTxErrorRate")(spark, data_dir)


def evaluate_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine rules in one alert-state table.

    ``netlens.sinks.files.write_alerts`` stores it partitioned by alertname.
    """
    return A.evaluate_rules(_rule_source(spark, data_dir)).select(*OUT)


def _rule_source(spark: SparkSession, data_dir: str) -> A.SampleSource:
    return source(spark, data_dir, metrics=A.metrics_of(A.RULES), reach_s=A.reach_s(A.RULES))


def scrape_alerts(spark: SparkSession, data_dir: str, start: str = "2026-02-02T08:00:00Z",
                  end: str = "2026-02-02T16:00:00Z", step_s: int = 30) -> DataFrame:
    """Alert states straight from recorded scrapes: decoded walks and whether each device answered."""
    ticks = TS.Ticks(start, end, step_s)
    reach = A.reach_s(A.RULES)
    samples = snmp.scrape_samples(spark, data_dir, A.metrics_of(A.RULES),
                                  lambda rows: TS.within_reach(rows, ticks, reach, ts="scrape_ts"))
    return A.evaluate_rules(A.SampleSource(TS.normalize_samples(samples), ticks)).select(*OUT)


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fired alert: its times and peak, and what its device logged meanwhile."""
    src = _rule_source(spark, data_dir)
    alerts = A.annotate(A.rule_states(src))
    hosts = read_table(spark, data_dir, "snmp_targets").select(F.col("target").alias("instance"), "hostname")
    logs = parse_index_logs(between(scan_log_index(spark, data_dir), src.ticks.start, src.ticks.end))
    return I.with_log_activity(I.incidents(alerts).join(hosts, "instance", "left").drop("instance"), logs, src.ticks)


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firing and resolved alerts with their receiver chosen by severity."""
    routed = A.route(evaluate_alert_rules(spark, data_dir))
    return routed.select("eval_ts", "alertname", "labels", "state", "severity", "receiver")


def group_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed alerts bundled per tick, receiver and alert name."""
    return A.group(A.route(evaluate_alert_rules(spark, data_dir)))


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notification outbox: first reports, changes, resolutions and hourly repeats."""
    return A.notifications(A.group(A.route(evaluate_alert_rules(spark, data_dir))))


def notification_outbox_timing(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every notification with its exact time: first report, report on change, hourly repeat, resolution.

    With ``path`` the outbox is also written there, separately for each receiver.
    """
    src = _rule_source(spark, data_dir)
    outbox = A.notification_times(A.group(A.route(A.evaluate_rules(src))), src.ticks)
    if path:
        write_notifications(outbox, path)
    return outbox


def alert_threshold_backtest(spark: SparkSession, data_dir: str, factors=(0.5, 0.75, 1.0, 1.5, 2.0),
                             holds_s=(0, 120, 300, 600)) -> DataFrame:
    """How often the threshold rules would have fired under other thresholds and hold times."""
    return backtest.threshold_backtest(_rule_source(spark, data_dir), factors, holds_s)


def metric_rollups(spark: SparkSession, data_dir: str, bucket_s: int = 300, path: str | None = None) -> DataFrame:
    """Every series condensed to five-minute values, for a longer history than raw samples have.

    With ``path`` the rollups are also written to the history table there; days
    that they cover are replaced, others stay.
    """
    apply_job_settings(spark)
    condensed = rollups.rollups(read_table(spark, data_dir, "samples"), bucket_s)
    if path:
        write_rollups(condensed, path)
    return condensed


def series_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, distinct samples, repeats, stale markers, long gaps, counter resets."""
    apply_job_settings(spark)
    raw = read_table(spark, data_dir, "samples").select(
        "ts", "metric", "kind", TS.plain_labels(TS.canonical_labels(F.col("labels"))).alias("labels"), "value")
    totals = raw.groupBy("metric", "labels").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max(F.col("kind") == "counter").alias("_counter"))
    distinct = raw.select("metric", "labels", "ts", "value").distinct()
    live = distinct.where(F.col("value").isNotNull())
    w = Window.partitionBy("metric", "labels").orderBy("ts", "value")
    live = (live.withColumn("_gap", (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))) > 300_000_000)
            .withColumn("_drop", F.col("value") < F.lag("value").over(w)))
    per = distinct.groupBy("metric", "labels").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("value").isNull()).alias("stale"))
    shape = live.groupBy("metric", "labels").agg(
        F.count_if(F.coalesce(F.col("_gap"), F.lit(False))).alias("gaps"),
        F.count_if(F.coalesce(F.col("_drop"), F.lit(False))).alias("_resets"))
    j = totals.join(per, ["metric", "labels"]).join(shape, ["metric", "labels"], "left")
    return j.select("metric", "labels", "rows", "samples", (F.col("rows") - F.col("samples")).alias("duplicates"),
                    "stale", "first_ts", "last_ts", F.coalesce(F.col("gaps"), F.lit(0)).cast("bigint").alias("gaps"),
                    F.when(F.col("_counter"), F.coalesce(F.col("_resets"), F.lit(0))).otherwise(F.lit(0))
                    .cast("bigint").alias("resets"))


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (instance, job) of all up samples: ticks up, down and unseen.

    A tick counts once, as up if any up series of the pair is 1. A pair
    without a sample in the evaluated time is unseen at every tick.
    """
    src = source(spark, data_dir, metrics=["up"])
    pair = [TS.label_value(F.col("labels"), name).alias(name) for name in ("instance", "job")]
    known = (read_table(spark, data_dir, "samples").where("metric = 'up'")
             .select(TS.canonical_labels(F.col("labels")).alias("labels")).distinct().select(*pair).distinct())
    seen = (src.instant("up").select("eval_ts", "value", *pair).groupBy("instance", "job", "eval_ts")
            .agg(F.max(F.col("value") == 1).alias("up")).groupBy("instance", "job")
            .agg(F.count_if("up").alias("up_ticks"), F.count_if(~F.col("up")).alias("down_ticks")))
    agg = known.join(seen, ["instance", "job"], "left").fillna(0, ["up_ticks", "down_ticks"])
    return agg.select("instance", "job", "up_ticks", "down_ticks",
                      (F.lit(src.ticks.count) - F.col("up_ticks") - F.col("down_ticks")).alias("absent_ticks"),
                      F.when(F.col("up_ticks") + F.col("down_ticks") > 0,
                             F.col("up_ticks") / (F.col("up_ticks") + F.col("down_ticks"))).alias("availability"))


def scrape_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile walk time of successful scrapes per module."""
    apply_job_settings(spark)
    s = (read_table(spark, data_dir, "scrapes").distinct()
         .where(F.col("ok") & F.col("walk_seconds").isNotNull()))
    q = s.groupBy("module").agg(F.count(F.lit(1)).alias("scrapes"),
                                F.percentile_approx("walk_seconds", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return q.select("module", "scrapes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))


# Reference SQL (DuckDB, tables as views under their names).
SERIES_QUALITY_REPORT_SQL = """
WITH s AS (
  SELECT ts, metric, kind, value,
    replace(array_to_string(list_sort(list_transform(
      list_filter(labels, lambda l: coalesce(l.value, '') <> ''),
      lambda l: l.name || chr(0) || l.value)), ','), chr(0), '=') AS labels
  FROM samples),
tot AS (SELECT metric, labels, count(*) AS "rows", min(ts) AS first_ts, max(ts) AS last_ts,
               bool_or(kind = 'counter') AS is_counter
        FROM s GROUP BY metric, labels),
d AS (SELECT DISTINCT metric, labels, ts, value FROM s),
per AS (SELECT metric, labels, count(*) AS samples, count(*) FILTER (WHERE value IS NULL) AS stale
        FROM d GROUP BY metric, labels),
live AS (SELECT metric, labels, ts, value, lag(ts) OVER w AS pts, lag(value) OVER w AS pv
         FROM d WHERE value IS NOT NULL
         WINDOW w AS (PARTITION BY metric, labels ORDER BY ts, value)),
shape AS (SELECT metric, labels,
                 count(*) FILTER (WHERE ts - pts > INTERVAL 300 SECOND) AS gaps,
                 count(*) FILTER (WHERE value < pv) AS resets
          FROM live GROUP BY metric, labels)
SELECT tot.metric, tot.labels, "rows", samples, "rows" - samples AS duplicates, stale, first_ts, last_ts,
       coalesce(gaps, 0) AS gaps, CASE WHEN is_counter THEN coalesce(resets, 0) ELSE 0 END AS resets
FROM tot JOIN per USING (metric, labels) LEFT JOIN shape USING (metric, labels)"""


METRIC_ROLLUPS_SQL = """
WITH s AS (
  SELECT metric, kind, ts, value,
    replace(array_to_string(list_sort(list_transform(
      list_filter(labels, lambda l: coalesce(l.value, '') <> ''),
      lambda l: l.name || chr(0) || l.value)), ','), chr(0), '=') AS labels
  FROM samples WHERE value IS NOT NULL AND NOT isnan(value)),
d AS (SELECT metric, labels, kind, ts, max(value) AS value FROM s GROUP BY ALL),
g AS (SELECT *, lag(value) OVER (PARTITION BY metric, labels, kind ORDER BY ts) AS previous FROM d)
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, metric, labels, kind, count(*) AS samples,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value, arg_max(value, ts) AS last_value,
       CASE WHEN kind = 'counter' THEN sum(CASE WHEN previous IS NULL THEN 0 WHEN value < previous THEN value
                                                ELSE value - previous END) END AS increase
FROM g GROUP BY bucket_start, metric, labels, kind"""

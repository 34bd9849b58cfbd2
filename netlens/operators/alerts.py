"""Alert rules, routing, grouping and the notification outbox.

A rule is data: a condition built from instant vectors, a hold time, a
severity and annotation templates.  ``evaluate_rule`` runs the condition,
tracks pending / firing / resolved states and annotates the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.operators import timeseries as TS

ALERT_COLUMNS = ["eval_ts", "alertname", "labels", "value", "state", "active_at", "resolved_at",
                 "severity", "summary", "description"]


class SampleSource:
    """Per-metric access to instant vectors, range changes and rates of samples.

    Samples are hash-partitioned once by series labels; the per-series
    windows, the per-tick pivots that combine metrics of one label set, and
    the hold-state windows all cluster on labels, so a rule runs without
    further exchanges.  Each derived vector is built once for all series and
    persisted, and the rules that share it only filter it.
    """

    def __init__(self, samples: DataFrame, ticks: TS.Ticks = TS.Ticks()):
        self.samples = samples.repartition("labels")
        self.ticks = ticks
        self._cache: dict = {}

    def metric(self, name: str) -> DataFrame:
        return self.samples.where(F.col("metric") == name)

    def _shared(self, key, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build().persist(StorageLevel.MEMORY_AND_DISK)
        return self._cache[key]

    def vectors(self) -> DataFrame:
        return self._shared("instant", lambda: TS.instant_vector(self.samples, self.ticks))

    def instant(self, name: str) -> DataFrame:
        return self.vectors().where(F.col("metric") == name).select("eval_ts", "labels", "value")

    def frame(self, names: list[str]) -> DataFrame:
        """One row per (tick, label set) with a column per metric (null when absent)."""
        return pivot(self.vectors().where(F.col("metric").isin(names)), names)

    def changes(self, name: str, range_s: int) -> DataFrame:
        return TS.range_changes(self.metric(name), self.ticks, range_s).select("eval_ts", "labels", "value")

    def rates(self, names: list[str], range_s: int) -> DataFrame:
        return self._shared(("rate", *sorted(names), range_s), lambda: TS.instant_rate(
            self.samples.where(F.col("metric").isin(names)), self.ticks, range_s))

    def rate(self, name: str, range_s: int) -> DataFrame:
        return self.rates([name], range_s).select("eval_ts", "labels", "value")

    def release(self) -> None:
        for df in self._cache.values():
            df.unpersist()
        self._cache.clear()


def pivot(vec: DataFrame, names: list[str], keys=("eval_ts", "labels")) -> DataFrame:
    """Metrics of the same label set side by side: vector matching without joins."""
    return vec.groupBy(*keys).agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names])


@dataclass(frozen=True)
class Rule:
    alertname: str
    severity: str
    hold_s: int
    summary: str
    description: str
    condition: Callable[[SampleSource], DataFrame]
    # Metrics that the condition reads (none named: any), and how many seconds before a tick.
    metrics: tuple[str, ...] = ()
    range_s: int = TS.LOOKBACK_S


def _where(vec: DataFrame, op: str, x: float) -> DataFrame:
    return vec.where(TS.passes(F.col("value"), op, x))


def _job_matches(vec: DataFrame, pattern: str) -> DataFrame:
    return vec.where(TS.label_value(F.col("labels"), "job").rlike(f"^(?:{pattern})$"))


def _present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _vector(frame: DataFrame, value: Column, cond: Column) -> DataFrame:
    return frame.where(cond).select("eval_ts", "labels", value.alias("value"))


def utilization(threshold: float = 0.9):
    def cond(src: SampleSource) -> DataFrame:
        f = src.frame(["ifHCInOctets", "ifHCOutOctets", "ifSpeed"])
        v = TS.ieee_divide(F.col("ifHCInOctets") + F.col("ifHCOutOctets"), F.col("ifSpeed"))
        ok = _present("ifHCInOctets", "ifHCOutOctets") & TS.passes(F.col("ifSpeed"), ">", 0)
        return _where(_vector(f, v, ok), ">", threshold)
    return cond


def packet_errors(threshold: float = 0.02):
    def cond(src: SampleSource) -> DataFrame:
        f = src.frame(["ifInErrors", "ifOutErrors", "ifHCInOctets", "ifHCOutOctets"])
        den = F.col("ifHCInOctets") + F.col("ifHCOutOctets")
        v = TS.ieee_divide(F.col("ifInErrors") + F.col("ifOutErrors"), den)
        ok = _present("ifInErrors", "ifOutErrors") & TS.passes(den, ">", 0)
        return _where(_vector(f, v, ok), ">", threshold)
    return cond


def cpu_high(threshold: float = 90.0):
    return lambda src: _where(src.instant("hrProcessorLoad"), ">", threshold)


def flapping(threshold: float = 5.0, range_s: int = 120):
    return lambda src: _where(src.changes("ifOperStatus", range_s), ">", threshold)


def dropped_packets(threshold: float = 0.01):
    def cond(src: SampleSource) -> DataFrame:
        f = src.frame(["ifInDiscards", "ifHCInOctets", "ifOutDiscards", "ifHCOutOctets"])
        a = TS.ieee_divide(F.col("ifInDiscards"), F.col("ifHCInOctets"))
        b = TS.ieee_divide(F.col("ifOutDiscards"), F.col("ifHCOutOctets"))
        a_ok = _present("ifInDiscards") & TS.passes(F.col("ifHCInOctets"), ">", 0) & TS.passes(a, ">", threshold)
        b_ok = _present("ifOutDiscards") & TS.passes(F.col("ifHCOutOctets"), ">", 0) & TS.passes(b, ">", threshold)
        return _vector(f, F.when(a_ok, a).otherwise(b), a_ok | b_ok)
    return cond


def device_down(job: str = "snmp"):
    def cond(src: SampleSource) -> DataFrame:
        up = src.instant("up")
        return _where(up.where(TS.label_value(F.col("labels"), "job") == job), "==", 0)
    return cond


def snmp_down(job_pattern: str = "snmp.*"):
    return lambda src: _where(_job_matches(src.instant("up"), job_pattern), "!=", 1)


def wifi_errors(direction: str, threshold: float, job_pattern: str = "snmp.*", range_s: int = 300):
    def cond(src: SampleSource) -> DataFrame:
        names = [f"unifiVap{direction}Dropped", f"unifiVap{direction}Errors", f"unifiVap{direction}Packets"]
        r = _job_matches(src.rates(names, range_s), job_pattern).withColumn("_i", TS.label_value(F.col("labels"), "instance"))
        s = r.groupBy("eval_ts", "_i").agg(
            *[F.sum(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names])
        labels = TS.label_pair("instance", F.col("_i"))
        v = TS.ieee_divide(F.col(names[0]) + F.col(names[1]), F.col(names[2]))
        vec = s.where(_present(*names)).select("eval_ts", labels.alias("labels"), v.alias("value"))
        return _where(vec, ">", threshold)
    return cond


# The nine rules with their default thresholds, holds, severities and texts.
RULES = [
    Rule("InterfaceUtilizationHigh", "pending_ai", 300, "High Interface Utilization",
         "Interface utilization exceeds 90% on {{instance}} for more than 5 minutes", utilization(),
         ("ifHCInOctets", "ifHCOutOctets", "ifSpeed")),
    Rule("PacketErrorsHigh", "pending_ai", 300, "High Packet Errors",
         "Packet errors exceed 2% on {{instance}} for more than 5 minutes", packet_errors(),
         ("ifInErrors", "ifOutErrors", "ifHCInOctets", "ifHCOutOctets")),
    Rule("CPUUtilizationHigh", "pending_ai", 600, "High CPU Utilization",
         "CPU utilization exceeds 90% on {{instance}} for more than 10 minutes", cpu_high(), ("hrProcessorLoad",)),
    Rule("InterfaceFlapping", "pending_ai", 120, "Interface Flapping Detected",
         "Interface is flapping (more than 5 state changes within 2 minutes) on {{instance}}", flapping(), ("ifOperStatus",)),
    Rule("DroppedPacketsHigh", "pending_ai", 300, "High Dropped Packets",
         "Dropped packets exceed 1% of total traffic on {{instance}}", dropped_packets(),
         ("ifInDiscards", "ifHCInOctets", "ifOutDiscards", "ifHCOutOctets")),
    Rule("SNMPDeviceDown", "pending_ai", 600, "SNMP Device {{instance}} is Down",
         "No SNMP response for more than 10 minutes.", device_down(), ("up",)),
    Rule("SNMPDown", "critical", 300, "SNMP device down.",
         "SNMP device {{instance}} from job {{job}} is down.", snmp_down(), ("up",)),
    Rule("SNMPUbiquitiRxErrorRate", "warning", 300, "High input error rate.",
         "Access point {{instance}} from job {{job}} has input error rate > 20%.", wifi_errors("Rx", 0.2),
         ("unifiVapRxDropped", "unifiVapRxErrors", "unifiVapRxPackets")),
    Rule("SNMPUbiquitiTxErrorRate", "warning", 300, "High output error rate.",
         "Access point {{instance}} from job {{job}} has output error rate > 5%.", wifi_errors("Tx", 0.05),
         ("unifiVapTxDropped", "unifiVapTxErrors", "unifiVapTxPackets")),
]

RULES_BY_NAME = {r.alertname: r for r in RULES}


def metrics_of(rules) -> list[str] | None:
    """Metrics that the rules read; None if one of them may read any."""
    return sorted({m for r in rules for m in r.metrics}) if all(r.metrics for r in rules) else None


def reach_s(rules) -> int:
    """Seconds before a tick that the rules read: the longest range, at least the lookback of a vector."""
    return max([TS.LOOKBACK_S, *(r.range_s for r in rules)])


RULE_KEYS = ["alertname", "labels"]


def conditions(src: SampleSource, rules=RULES) -> DataFrame:
    """Every rule's condition vector, tagged with its alert name and hold seconds."""
    out = None
    for rule in rules:
        c = rule.condition(src).select("eval_ts", F.lit(rule.alertname).alias("alertname"), "labels", "value",
                                       F.lit(rule.hold_s).alias("hold_s"))
        out = c if out is None else out.unionByName(c)
    return out


def rule_states(src: SampleSource, rules=RULES, carry: DataFrame | None = None) -> DataFrame:
    """Hold states of all rules in one window pass keyed by (alertname, labels)."""
    return TS.hold_for(conditions(src, rules), "hold_s", src.ticks, RULE_KEYS, carry)


def rules_table(spark, rules=RULES) -> DataFrame:
    return spark.createDataFrame([(r.alertname, r.severity, r.summary, r.description) for r in rules],
                                 "alertname string, severity string, summary_t string, description_t string")


def _placeholders(rules) -> list[str]:
    names = set()
    for r in rules:
        for text in (r.summary, r.description):
            rest = text
            while "{{" in rest:
                _, _, after = rest.partition("{{")
                name, _, rest = after.partition("}}")
                names.add(name.strip())
    return sorted(names)


def annotate(states: DataFrame, rules=RULES) -> DataFrame:
    """Alert labels (condition labels + alertname + severity), rendered texts and the instance.

    Rule texts come from a small rules table joined by alert name;
    {{name}} placeholders take the condition's label value ('' if absent).
    """
    spark = states.sparkSession
    j = states.join(F.broadcast(rules_table(spark, rules)), "alertname")
    summary, description = F.col("summary_t"), F.col("description_t")
    for name in _placeholders(rules):
        value = TS.label_value(F.col("labels"), name)
        summary = F.replace(summary, F.lit("{{" + name + "}}"), value)
        description = F.replace(description, F.lit("{{" + name + "}}"), value)
    pairs = F.filter(F.split(F.col("labels"), ","), lambda p: p != "")
    extra = F.array(F.concat(F.lit("alertname\u0000"), F.col("alertname")),
                    F.concat(F.lit("severity\u0000"), F.col("severity")))
    kept = F.filter(F.transform(pairs, lambda p: F.regexp_replace(p, "^([^=]*)=", "$1\u0000")),
                    lambda p: ~(p.startswith("alertname\u0000") | p.startswith("severity\u0000")))
    labels = F.replace(F.array_join(F.array_sort(F.concat(kept, extra)), ","), F.lit("\u0000"), F.lit("="))
    return j.select("eval_ts", "alertname", TS.plain_labels(labels).alias("labels"), "value", "state", "active_at", "resolved_at",
                    "severity", summary.alias("summary"), description.alias("description"),
                    TS.label_value(F.col("labels"), "instance").alias("instance"))


def evaluate_rule(rule: Rule, src: SampleSource) -> DataFrame:
    """Condition, hold states and annotations for one rule."""
    return evaluate_rules(src, [rule])


def evaluate_rules(src: SampleSource, rules=RULES) -> DataFrame:
    return annotate(rule_states(src, rules), rules).select(*ALERT_COLUMNS)


# ---------------------------------------------------------------- routing

# Receivers by severity, first match wins; anything else goes to the default.
ROUTES = [("pending_ai", "prometheus-agent"), ("ai_processed", "ai-reviewed-handler"),
          ("critical", "orchestrator-agent"), ("auto_remediate", "ansible-agent")]
DEFAULT_RECEIVER = "prometheus-agent"


def route(alerts: DataFrame, routes=ROUTES, default=DEFAULT_RECEIVER) -> DataFrame:
    expr = None
    for sev, rcv in routes:
        cond = F.col("severity") == sev
        expr = F.when(cond, F.lit(rcv)) if expr is None else expr.when(cond, F.lit(rcv))
    return (alerts.where(F.col("state").isin("firing", "resolved"))
            .withColumn("receiver", expr.otherwise(F.lit(default))))


def group(routed: DataFrame) -> DataFrame:
    """Firing and resolved members per tick, receiver and alert name."""
    g = routed.groupBy("eval_ts", "receiver", "alertname").agg(
        F.array_sort(F.collect_set(F.when(F.col("state") == "firing", F.col("labels")))).alias("firing"),
        F.array_sort(F.collect_set(F.when(F.col("state") == "resolved", F.col("labels")))).alias("resolved"))
    return g.select("eval_ts", "receiver", "alertname", "firing", "resolved",
                    F.size("firing").alias("n_firing"), F.size("resolved").alias("n_resolved"))


def notifications(groups: DataFrame, group_wait_s: int = 10, group_interval_s: int = 30,
                  repeat_s: int = 3600) -> DataFrame:
    """The notification outbox for alert groups.

    A group is first reported ``group_wait`` after it appears (at the next
    evaluation), re-reported at the next interval when its firing set
    changes or members resolve, and repeated every ``repeat`` while
    unchanged.  A group ends when nothing fires; if it comes back, it is new.
    Ordered state per group is a window over its ticks.
    """
    w = Window.partitionBy("receiver", "alertname").orderBy("eval_ts")
    prev_firing = F.lag("firing").over(w)
    first = prev_firing.isNull() | ((F.size(prev_firing) == 0) & (F.col("n_firing") > 0))
    changed = first | (F.col("firing") != prev_firing) | (F.col("n_resolved") > 0)
    g = groups.withColumn("_changed", changed).withColumn("_first", first)
    g = g.withColumn("_seg", F.sum(F.col("_changed").cast("int")).over(w))
    seg_w = Window.partitionBy("receiver", "alertname", "_seg")
    g = (g.withColumn("_seg_start", F.min("eval_ts").over(seg_w))
         .withColumn("_seg_end", F.max("eval_ts").over(seg_w)))
    delay = F.when(F.col("_first"), F.lit(group_wait_s)).otherwise(F.lit(group_interval_s))
    heads = g.where(F.col("_changed")).select(
        "receiver", "alertname", "firing", "resolved",
        (F.col("eval_ts") + F.make_dt_interval(secs=delay)).alias("notify_ts"),
        F.when(F.col("_first"), F.lit("new")).when(F.col("n_resolved") > 0, F.lit("resolved"))
         .otherwise(F.lit("changed")).alias("reason"), "_seg_start", "_seg_end")
    repeats = heads.select(
        "receiver", "alertname", "firing", "resolved",
        F.explode(F.sequence(F.lit(1), F.floor((F.unix_seconds("_seg_end") - F.unix_seconds("_seg_start"))
                                               / repeat_s).cast("int") + 1)).alias("_n"), "_seg_start", "_seg_end")
    repeats = repeats.where(F.col("_n") * repeat_s <= F.unix_seconds("_seg_end") - F.unix_seconds("_seg_start")) \
        .select("receiver", "alertname", "firing", F.array().cast("array<string>").alias("resolved"),
                (F.col("_seg_start") + F.make_dt_interval(secs=F.col("_n") * repeat_s)).alias("notify_ts"),
                F.lit("repeat").alias("reason"))
    cols = ["notify_ts", "receiver", "alertname", "reason", "firing", "resolved"]
    return heads.select(*cols).unionByName(repeats.select(*cols)).where(
        (F.size("firing") > 0) | (F.size("resolved") > 0))


def last_members_end(groups: DataFrame, ticks: TS.Ticks, end_s: int = 300) -> DataFrame:
    """The ticks after the last one for members firing at it: they get no more updates, fire on and resolve ``end_s`` later."""
    none = F.array().cast("array<string>")
    more = end_s // ticks.step_s
    ends = groups.where((F.col("eval_ts") == ticks.ts(F.lit(ticks.count - 1))) & (F.size("firing") > 0)).select(
        "eval_ts", "receiver", "alertname", "firing", F.explode(F.sequence(F.lit(1), F.lit(more))).alias("n"))
    return ends.select((F.col("eval_ts") + F.make_dt_interval(secs=F.col("n") * ticks.step_s)).alias("eval_ts"), "receiver", "alertname",
                       F.when(F.col("n") < more, F.col("firing")).otherwise(none).alias("firing"),
                       F.when(F.col("n") == more, F.col("firing")).otherwise(none).alias("resolved"))


def group_reports(groups: DataFrame, step_s: int, carry: DataFrame | None = None, repeat_s: int = 3600) -> DataFrame:
    """Alert groups (see ``group``) with the ``reason`` for which each is reported at a tick; null if it isn't.

    A group is reported when it starts to fire, when another member fires or one
    resolves, and again whenever it has fired for ``repeat_s`` since its last
    report. ``changed_at`` is the second of its last report that wasn't a repeat.
    ``carry`` (eval_ts, receiver, alertname, firing, changed_at) holds groups that
    fire at the tick before the first one, so that reports go on across calls.
    """
    none = F.array().cast("array<string>")
    members = ["eval_ts", "receiver", "alertname", "firing", "resolved"]
    g = groups.select(*members, F.lit(None).cast("long").alias("_carried"))
    if carry is not None:
        g = g.unionByName(carry.select(*members[:4], none.alias("resolved"), F.col("changed_at").alias("_carried")))
    w = Window.partitionBy("receiver", "alertname").orderBy("eval_ts")
    tick = F.unix_seconds("eval_ts")
    previous = F.when(F.lag(tick).over(w) == tick - step_s, F.lag("firing").over(w))
    g = g.withColumn("_before", F.coalesce(previous, none))
    fires = F.size("firing") > 0
    reason = (F.when(F.col("_carried").isNotNull(), None)
              .when(fires & (F.size("_before") == 0), "new")
              .when((F.size(F.array_except("firing", "_before")) > 0) | (F.size("resolved") > 0), "changed"))
    g = g.withColumn("reason", reason)
    changed = F.coalesce("_carried", F.when(F.col("reason").isNotNull(), tick))
    g = g.withColumn("changed_at", F.last(changed, ignorenulls=True).over(w)).where("_carried is null")
    # Between two changes a group fires at every tick, so repeats are whole periods after the first.
    period = -(-repeat_s // step_s) * step_s
    repeats = fires & ((tick - F.col("changed_at")) % period == 0)
    return g.select(*members, F.coalesce("reason", F.when(repeats, "repeat")).alias("reason"), "changed_at")


def sent_reports(reports: DataFrame, wait_s: int = 10) -> DataFrame:
    """The notifications of ``group_reports``: each tick is checked ``wait_s`` later."""
    return reports.where("reason is not null").select(
        (F.col("eval_ts") + F.make_dt_interval(secs=F.lit(wait_s))).alias("sent_at"), "receiver", "alertname", "reason", "firing", "resolved")


def notification_times(groups: DataFrame, ticks: TS.Ticks) -> DataFrame:
    """Every report of an alert group (see ``group``) with the time it is sent."""
    ends = last_members_end(groups, ticks)
    return sent_reports(group_reports(groups.select(*ends.columns).unionByName(ends), ticks.step_s))

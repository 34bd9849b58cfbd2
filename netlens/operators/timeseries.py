"""Time-series evaluation over scraped samples.

A series is a metric plus its label set (order and empty values ignored);
``labels`` is the canonical text ``name=value,...`` sorted by name.  All
per-series work is a window partitioned by series (bounded by the time
span) and every tick expansion is bounded by lookback / step rows per
sample, so nothing is ever gathered per tick or globally.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.timefmt import parse_utc

SERIES = ["metric", "labels"]
DEFAULT_START = "2026-02-02T09:00:00Z"
DEFAULT_END = "2026-02-02T11:00:00Z"
# Seconds for which a sample stands for its series.
LOOKBACK_S = 300


@dataclass(frozen=True)
class Ticks:
    """Evaluation ticks start + k * step up to end (inclusive), in microseconds."""
    start: str = DEFAULT_START
    end: str = DEFAULT_END
    step_s: int = 30

    @property
    def start_us(self) -> int:
        return int(parse_utc(self.start).timestamp() * 1_000_000)

    @property
    def step_us(self) -> int:
        return self.step_s * 1_000_000

    @property
    def count(self) -> int:
        span = int(parse_utc(self.end).timestamp() * 1_000_000) - self.start_us
        return span // self.step_us + 1

    def index_at_or_after(self, us: Column) -> Column:
        """Index of the first tick >= us."""
        d = us - F.lit(self.start_us)
        return F.when(d <= 0, F.lit(0)).otherwise(F.floor((d + F.lit(self.step_us - 1)) / self.step_us)).cast("long")

    def index_before(self, us: Column) -> Column:
        """Index of the last tick < us."""
        d = us - F.lit(self.start_us) - 1
        return F.floor(d / self.step_us).cast("long")

    def ts(self, idx: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + idx.cast("long") * F.lit(self.step_us))

    def explode(self, first_us: Column, end_us: Column) -> Column:
        """Tick indexes t with first_us <= t < end_us, clipped to the range."""
        lo = F.greatest(self.index_at_or_after(first_us), F.lit(0).cast("long"))
        hi = F.least(self.index_before(end_us), F.lit(self.count - 1).cast("long"))
        return F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>")))


def within_reach(samples: DataFrame, ticks: Ticks, reach_s: int = LOOKBACK_S, metrics: list[str] | None = None,
                 ts: str = "ts") -> DataFrame:
    """Samples that can matter at the ticks. The bounds are literals, so the filters reach the scan."""
    first, last = ticks.start_us - reach_s * 1_000_000, ticks.start_us + (ticks.count - 1) * ticks.step_us
    at = lambda us: F.lit(datetime.fromtimestamp(us // 1_000_000, UTC) + timedelta(microseconds=us % 1_000_000))
    out = samples.where((F.col(ts) > at(first)) & (F.col(ts) <= at(last)))
    return out if metrics is None else out.where(F.col("metric").isin(metrics))


# Stands for a comma inside a label value, so that pairs can still be told apart.
COMMA = "\u0001"


def plain_labels(labels_text: Column) -> Column:
    """Label set text as it is shown, with the commas that values hold."""
    return F.translate(labels_text, COMMA, ",")


def label_pair(name: str, value: Column) -> Column:
    """Label set text of a single label; '' without a value."""
    return F.when(value == "", F.lit("")).otherwise(F.concat(F.lit(f"{name}="), F.translate(value, ",", COMMA)))


def canonical_labels(labels: Column) -> Column:
    """Label set text: non-empty pairs sorted by name as name=value joined by ','.

    Commas inside values are replaced until ``plain_labels`` shows the text.
    One pass over the pairs: empty values become null (skipped by the join)
    and pairs sort as name + NUL + value, which orders names exactly.
    """
    pairs = F.transform(labels, lambda l: F.when(F.coalesce(l["value"], F.lit("")) != "",
                                                 F.concat(l["name"], F.lit("\u0000"), F.translate(l["value"], ",", COMMA))))
    return F.replace(F.array_join(F.array_sort(pairs), ","), F.lit("\u0000"), F.lit("="))


def label_value(labels_text: Column, name: str) -> Column:
    """Value of one label in canonical text; '' when absent."""
    return plain_labels(F.coalesce(F.regexp_extract(F.concat(F.lit(","), labels_text),
                                                    f",{name}=([^,]*)", 1), F.lit("")))


def normalize_samples(samples: DataFrame) -> DataFrame:
    """Canonical series labels; exact repeated samples collapse to one."""
    return (samples.select("ts", "metric", "kind", canonical_labels(F.col("labels")).alias("labels"), "value")
            .dropDuplicates(["metric", "labels", "ts", "value"]))


def select_series(samples: DataFrame, metric: str, equal: dict | None = None,
                  matches: dict | None = None) -> DataFrame:
    """Series of one metric whose labels equal given values or fully match regexes."""
    out = samples.where(F.col("metric") == metric)
    for name, value in (equal or {}).items():
        out = out.where(label_value(F.col("labels"), name) == value)
    for name, pattern in (matches or {}).items():
        out = out.where(label_value(F.col("labels"), name).rlike(f"^(?:{pattern})$"))
    return out


def _one_per_ts(samples: DataFrame) -> DataFrame:
    """Samples sharing a timestamp in one series collapse to the largest value."""
    return samples.groupBy("metric", "labels", "ts").agg(F.max("value").alias("value"))


def instant_vector(samples: DataFrame, ticks: Ticks = Ticks(), lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Each series at each tick: its latest sample in (t - lookback, t]; stale ends it.

    An as-of join without a join: each sample is valid until the next one
    (``lead``) or the lookback, and is expanded to the ticks it covers.
    """
    s = _one_per_ts(samples)
    w = Window.partitionBy(*SERIES).orderBy("ts")
    us = F.unix_micros("ts")
    nxt = F.unix_micros(F.lead("ts").over(w))
    until = F.least(F.coalesce(nxt, us + F.lit(lookback_s * 1_000_000)), us + F.lit(lookback_s * 1_000_000))
    covered = (s.withColumn("_until", until)
               .select(*SERIES, "value", ticks.explode(us, F.col("_until")).alias("k")))
    return (covered.where(F.col("value").isNotNull())
            .select(ticks.ts(F.col("k")).alias("eval_ts"), *SERIES, "value"))


def range_changes(samples: DataFrame, ticks: Ticks = Ticks(), range_s: int = 120) -> DataFrame:
    """Per series and tick, value changes between consecutive samples in (t - range, t]."""
    s = samples.where(F.col("value").isNotNull())
    w = Window.partitionBy(*SERIES).orderBy("ts", "value")
    us = F.unix_micros("ts")
    prev_us = F.unix_micros(F.lag("ts").over(w))
    changed = F.coalesce(F.col("value") != F.lag("value").over(w), F.lit(False))
    r = F.lit(range_s * 1_000_000)
    e = (s.withColumn("_prev", prev_us).withColumn("_chg", changed)
         .select(*SERIES, "_prev", "_chg", us.alias("_us"), ticks.explode(us, us + r).alias("k")))
    k_us = F.lit(ticks.start_us) + F.col("k") * F.lit(ticks.step_us)
    counts = F.col("_chg") & F.col("_prev").isNotNull() & (F.col("_prev") + r > k_us)
    return (e.groupBy(*SERIES, "k").agg(F.count_if(counts).cast("double").alias("value"))
            .select(ticks.ts(F.col("k")).alias("eval_ts"), *SERIES, "value"))


def instant_rate(samples: DataFrame, ticks: Ticks = Ticks(), range_s: int = 300) -> DataFrame:
    """Per-second rate from the last two non-stale samples in (t - range, t].

    After a counter reset the increase is the last value itself.
    """
    s = _one_per_ts(samples.where(F.col("value").isNotNull()))
    w = Window.partitionBy(*SERIES).orderBy("ts")
    us = F.unix_micros("ts")
    prev_us = F.unix_micros(F.lag("ts").over(w))
    prev_v = F.lag("value").over(w)
    nxt = F.unix_micros(F.lead("ts").over(w))
    r = F.lit(range_s * 1_000_000)
    inc = F.when(F.col("value") < prev_v, F.col("value")).otherwise(F.col("value") - prev_v)
    rate = ieee_divide(inc, (us - prev_us) / F.lit(1e6))
    until = F.least(F.coalesce(nxt, prev_us + r), prev_us + r)
    e = (s.withColumn("_rate", rate).withColumn("_until", until).withColumn("_has_prev", prev_us.isNotNull())
         .where(F.col("_has_prev"))
         .select(*SERIES, "_rate", ticks.explode(us, F.col("_until")).alias("k")))
    return e.select(ticks.ts(F.col("k")).alias("eval_ts"), *SERIES, F.col("_rate").alias("value"))


def hold_for(cond: DataFrame, hold_s, ticks: Ticks = Ticks(), key="labels",
             carry: DataFrame | None = None) -> DataFrame:
    """Pending / firing / resolved states of condition series over ticks.

    Gaps and islands: a run is a stretch of consecutive ticks (tick index
    minus row number is constant); firing once t - active_at >= hold; the
    first tick after a fired run is 'resolved'.  ``key`` is one column or a
    list (for example alert name and labels); ``hold_s`` is seconds, or the
    name of a column holding them.  ``carry`` (keys, active_at) holds runs
    still open at the tick before ``ticks.start``, so evaluation continues
    across calls (micro-batches) with the same result.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hold_col = isinstance(hold_s, str)
    hold_us = (F.col(hold_s).cast("long") if hold_col else F.lit(int(hold_s))) * F.lit(1_000_000)
    extra = [hold_s] if hold_col else []
    runs = _runs(cond, ticks, keys, carry)
    k_us = F.lit(ticks.start_us) + F.col("_k") * F.lit(ticks.step_us)
    elapsed = k_us - F.col("_active_us")
    active = runs.withColumns({
        "active_at": F.timestamp_micros("_active_us"),
        "state": F.when(elapsed >= hold_us, F.lit("firing")).otherwise(F.lit("pending")),
        "resolved_at": F.lit(None).cast("timestamp")})
    last_us = F.lit(ticks.start_us) + F.col("_last") * F.lit(ticks.step_us)
    fired = last_us - F.col("_active_us") >= hold_us
    nxt = ticks.ts(F.col("_last") + 1)
    ends = (runs.where((F.col("_k") == F.col("_last")) & fired & (F.col("_last") + 1 < ticks.count))
            .select(*keys, *extra, nxt.alias("eval_ts"), F.lit(None).cast("double").alias("value"),
                    F.lit("resolved").alias("state"), F.timestamp_micros("_active_us").alias("active_at"),
                    nxt.alias("resolved_at")))
    cols = ["eval_ts", *keys, "value", "state", "active_at", "resolved_at", *extra]
    out = active.select(*cols).unionByName(ends.select(*cols))
    if carry is not None:
        prev_us = F.lit(ticks.start_us - ticks.step_us)
        first = ticks.ts(F.lit(0))
        c = carry.withColumn("_active_us", F.unix_micros("active_at"))
        broken = c.join(cond.where(F.col("eval_ts") == first).select(*keys), keys, "left_anti")
        broken = broken.where(prev_us - F.col("_active_us") >= hold_us).select(
            *keys, *extra, first.alias("eval_ts"), F.lit(None).cast("double").alias("value"),
            F.lit("resolved").alias("state"), F.timestamp_micros("_active_us").alias("active_at"),
            first.alias("resolved_at"))
        out = out.unionByName(broken.select(*cols))
    return out


def _runs(cond: DataFrame, ticks: Ticks, keys: list[str], carry: DataFrame | None) -> DataFrame:
    k = ((F.unix_micros("eval_ts") - F.lit(ticks.start_us)) / F.lit(ticks.step_us)).cast("long")
    c = cond.withColumn("_k", k)
    w = Window.partitionBy(*keys).orderBy("_k")
    c = c.withColumn("_run", F.col("_k") - F.row_number().over(w))
    wr = Window.partitionBy(*keys, "_run")
    c = c.withColumns({"_first": F.min("_k").over(wr), "_last": F.max("_k").over(wr)})
    first_us = F.lit(ticks.start_us) + F.col("_first") * F.lit(ticks.step_us)
    if carry is None:
        return c.withColumn("_active_us", first_us)
    cc = carry.select(*keys, F.unix_micros("active_at").alias("_carry_us"), F.lit(0).cast("long").alias("_first"))
    j = c.join(cc, keys + ["_first"], "left")
    return j.withColumn("_active_us", F.coalesce(F.col("_carry_us"), first_us)).drop("_carry_us")


def open_runs(states: DataFrame, ticks: Ticks, key="labels") -> DataFrame:
    """Runs still active at the last tick: the carry for the next range."""
    keys = [key] if isinstance(key, str) else list(key)
    last = ticks.ts(F.lit(ticks.count - 1))
    rest = [c for c in states.columns if c not in ("eval_ts", "value", "state", "active_at", "resolved_at", *keys)]
    return states.where((F.col("eval_ts") == last) & F.col("state").isin("pending", "firing")) \
        .select(*keys, "active_at", *rest)


def ieee_divide(a: Column, b: Column) -> Column:
    """a / b with x/0 = +-Inf and 0/0 = NaN (as in the rule language)."""
    return (F.when(b == 0, F.when(a > 0, F.lit(float("inf"))).when(a < 0, F.lit(float("-inf")))
                   .otherwise(F.lit(float("nan"))))
            .otherwise(a / b))


def passes(value: Column, op: str, threshold: float) -> Column:
    """Comparison used as a filter; NaN never passes."""
    cmp = {">": value > threshold, "==": value == threshold, "!=": value != threshold,
           "<": value < threshold, ">=": value >= threshold, "<=": value <= threshold}[op]
    return cmp & ~F.isnan(value)


def binary(left: DataFrame, right: DataFrame, op: str) -> DataFrame:
    """Vector arithmetic between series with identical label sets (metric ignored)."""
    l = left.select("eval_ts", "labels", F.col("value").alias("_a"))
    r = right.select("eval_ts", "labels", F.col("value").alias("_b"))
    j = l.join(r, ["eval_ts", "labels"])
    val = {"+": F.col("_a") + F.col("_b"), "-": F.col("_a") - F.col("_b"),
           "*": F.col("_a") * F.col("_b"), "/": ieee_divide(F.col("_a"), F.col("_b"))}[op]
    return j.select("eval_ts", "labels", val.alias("value"))


def vector_or(left: DataFrame, right: DataFrame) -> DataFrame:
    """All left series plus right series whose label set is absent on the left."""
    return left.unionByName(right.join(left.select("eval_ts", "labels"), ["eval_ts", "labels"], "left_anti"))


def sum_by(vec: DataFrame, label: str) -> DataFrame:
    """Sum per tick and one label; other labels are dropped."""
    v = vec.withColumn("_g", label_value(F.col("labels"), label))
    s = v.groupBy("eval_ts", "_g").agg(F.sum("value").alias("value"))
    return s.select("eval_ts", label_pair(label, F.col("_g")).alias("labels"), "value")

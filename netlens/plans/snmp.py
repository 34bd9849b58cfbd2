"""SNMP jobs: selection, filters, matching, labels and value decoders over varbinds."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.functions import snmp as S
from netlens.functions import snmp_sql as Q
from netlens.operators import snmp as N
from netlens.operators import timeseries as TS
from netlens.operators.capacity import forecast
from netlens.operators.periods import value_periods
from netlens.session import apply_job_settings
from netlens.sources import snmp as src
from netlens.sources.kept import keep

OUT_KEY = ["target", "module", "scrape_ts", "oid"]


class Walks:
    """The inputs of one decode run; module definitions and catalogue read once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_job_settings(spark)
        self.spark = spark
        self.varbinds = src.read_varbinds(spark, data_dir)
        self.modules = N.module_config(src.read_modules(spark, data_dir))
        self.catalog = N.catalog_config(src.read_catalog(spark, data_dir))
        self.catalog_df = N.catalog_table(spark, self.catalog)
        self.data_dir = data_dir

    def selected(self) -> DataFrame:
        return N.select_module_oids(self.varbinds, self.modules)

    def filtered(self) -> DataFrame:
        """Selected varbinds that pass every filter which covers them.

        Matching, typed values and each lookup read this table, so it is written once.
        """
        modules = N.spread_filters(self.modules, self.catalog)
        selected = N.static_filter(self.selected(), modules)
        if any(f.get("kind") == "dynamic" for config in modules.values() for f in config["filters"]):
            selected = N.dynamic_filter(keep(selected, "selected-varbinds"), modules)
        return keep(selected, "filtered-varbinds")

    def matched(self, types: list[str] | None = None, selected: DataFrame | None = None) -> DataFrame:
        """Matched varbinds with their catalogue columns (broadcast join on module, metric)."""
        m = N.match_metrics(self.selected() if selected is None else selected, self.catalog)
        m = m if types is None else m.where(F.col("metric_type").isin(types))
        return N.with_catalog(m, self.catalog_df)

    def numeric(self, selected: DataFrame | None = None) -> DataFrame:
        m = self.matched(["counter", "gauge", "Float", "Double"], selected)
        v = N.numeric_value()
        return (m.withColumn("value", N.apply_scale(v, F.col("scale"), F.col("offset")))
                .where(v.isNotNull()))

    def labelled(self, matched: DataFrame, selected: DataFrame) -> DataFrame:
        return N.lookup_labels(N.index_labels(matched), selected, self.catalog)

    def typed(self, matched: DataFrame, selected: DataFrame) -> DataFrame:
        """Add ``effective_type``: the type of LLDP port ids and typed addresses by their sibling, of others their own."""
        columns = [c["oid"] for c in self.catalog if c["type"] in N.TYPED]
        df = N.with_sibling_code(matched, selected, columns)
        return df.withColumn("effective_type", N.effective_type(F.col("metric_type"), F.col("sibling_code"))).drop("sibling_code")


def select_module_oids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape, the varbinds its module walks or gets (latest reply per OID)."""
    return Walks(spark, data_dir).selected().select(*OUT_KEY, "seq", "wire_type")


def static_index_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected varbinds with filtered columns limited to listed row indexes."""
    w = Walks(spark, data_dir)
    return N.static_filter(w.selected(), w.modules).select(*OUT_KEY, "seq")


def dynamic_index_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected varbinds with target columns limited to rows whose filter text matches."""
    w = Walks(spark, data_dir)
    return N.dynamic_filter(w.selected(), w.modules).select(*OUT_KEY, "seq")


def match_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each selected varbind's catalogue metric (shortest OID prefix) and index arcs."""
    w = Walks(spark, data_dir)
    return N.match_metrics(w.selected(), w.catalog).select(*OUT_KEY, "metric", "metric_type", "index_arcs")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched varbinds with their index labels rendered by layout."""
    df = N.index_labels(Walks(spark, data_dir).matched())
    return df.select(*OUT_KEY, "metric", N.labels_text(F.col("label_list")).alias("labels"))


def lookup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched varbinds with index labels plus lookup labels from the same scrape."""
    w = Walks(spark, data_dir)
    sel = w.selected()
    df = w.labelled(w.matched(selected=sel), sel)
    return df.select(*OUT_KEY, "metric", N.labels_text(F.col("label_list")).alias("labels"))


def numeric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters, gauges and floats as doubles (Counter64 wrapped at 2^53), scaled."""
    return Walks(spark, data_dir).numeric().select(*OUT_KEY, "metric", "value")


def string_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text, byte and OID values as info samples of 1 carrying the rendered text."""
    w = Walks(spark, data_dir)
    m = w.matched(["DisplayString", "OctetString", "PhysAddress48"])
    m = m.where(F.coalesce(F.size("regex_extracts"), F.lit(0)) <= 0)
    return m.select(*OUT_KEY, "metric", N.string_label_value(F.col("metric_type")).alias("label_value"),
                    F.lit(1.0).alias("value"))


def resolve_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """LLDP port ids and typed addresses rendered by the sibling column's type code."""
    w = Walks(spark, data_dir)
    m = w.typed(w.matched(N.TYPED), w.selected())
    return m.select(*OUT_KEY, "metric", "effective_type", N.string_label_value(F.col("effective_type")).alias("label_value"))


NUMBER = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])$"


def _regex_rows() -> Column:
    """Per suffix (in first-listed order): the first entry that matches and parses."""
    return F.expr(Q.regex_rows("_text", "_numre", "_zend"))


def with_regex_inputs(m: DataFrame) -> DataFrame:
    """Columns the regex extraction reads: the value as text, the number pattern, the end anchor."""
    return m.withColumns({"_text": S.utf8_text(F.col("bytes_value")), "_numre": F.lit(NUMBER),
                          "_zend": F.lit("\\z")})


def regex_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric gauges extracted from text metrics by anchored regular expressions."""
    w = Walks(spark, data_dir)
    m = with_regex_inputs(w.matched().where(F.coalesce(F.size("regex_extracts"), F.lit(0)) > 0))
    return (m.withColumn("_x", _regex_rows())
            .select(*OUT_KEY, F.explode("_x").alias("x"))
            .where(F.col("x.v").isNotNull())
            .select(*OUT_KEY, F.col("x.m").alias("metric"), F.col("x.v").alias("value")))


def _enum_text() -> Column:
    """Enum text of int_value from the metric's enum list, else the number."""
    return F.expr(Q.enum_text())


def enum_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumerated metrics as <name>_info = 1 labelled with the state name."""
    w = Walks(spark, data_dir)
    m = w.matched(["EnumAsInfo"])
    return m.select(*OUT_KEY, F.concat(F.col("metric"), F.lit("_info")).alias("metric"),
                    _enum_text().alias("label_value"),
                    F.lit(1.0).alias("value"))


def _state_rows() -> Column:
    """One 0/1 row per named state, plus the current code when it has no name."""
    return F.expr(Q.state_rows())


def enum_state_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumerated metrics as one 0/1 sample per named state (plus an unknown code)."""
    w = Walks(spark, data_dir)
    m = w.matched(["EnumAsStateSet"]).where(F.col("int_value").isNotNull())
    return (m.select(*OUT_KEY, "metric", F.explode(_state_rows()).alias("x"))
            .select(*OUT_KEY, F.col("x.s").alias("state"), "metric", F.col("x.v").alias("value")))


def _bit_rows() -> Column:
    """One 0/1 row per named bit; bit 0 is the top bit of byte 0, bits past the end are 0."""
    return F.expr(Q.bit_rows())


def bit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """BITS metrics as one 0/1 sample per named bit (bit 0 = top bit of byte 0)."""
    w = Walks(spark, data_dir)
    m = w.matched(["Bits"]).where(F.col("bytes_value").isNotNull())
    return (m.select(*OUT_KEY, "metric", F.explode(_bit_rows()).alias("x"))
            .select(*OUT_KEY, F.col("x.f").alias("flag"), "metric", F.col("x.v").alias("value")))


def _scaled_time(w: Walks, types: list[str], seconds) -> DataFrame:
    m = w.matched(types)
    v = seconds(m)
    return (m.withColumn("_s", v.cast("double")).where(F.col("_s").isNotNull())
            .select(*OUT_KEY, "metric", N.apply_scale(F.col("_s"), F.col("scale"), F.col("offset")).alias("value")))


def date_and_time_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """DateAndTime values (8 or 11 bytes) as epoch seconds."""
    return _scaled_time(Walks(spark, data_dir), ["DateAndTime"],
                        lambda m: N.date_and_time_seconds(F.col("bytes_value")))


def pattern_seconds() -> Column:
    """Text parsed with the metric's date pattern (strftime translated per metric)."""
    text = F.regexp_replace(S.utf8_text(F.col("bytes_value")), S.WEEKDAYS, "")
    return F.unix_seconds(F.try_to_timestamp(text, F.col("spark_pattern")))


def pattern_time_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text dates parsed with the metric's strftime pattern, as epoch seconds."""
    return _scaled_time(Walks(spark, data_dir), ["ParseDateAndTime"], lambda m: pattern_seconds())


def ntp_time_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """NTP timestamps as Unix epoch seconds (fraction dropped)."""
    return _scaled_time(Walks(spark, data_dir), ["NTPTimeStamp"],
                        lambda m: N.ntp_seconds(F.col("bytes_value")))


def target_labels(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Add instance, job and the target list's labels; of a repeated name, the last label wins."""
    t = targets.select(F.col("target").alias("_t"), F.col("job").alias("_job"), F.col("labels").alias("_tl"))
    j = df.join(t, df["target"] == t["_t"], "left")
    extra = F.concat(
        F.array(F.struct(F.lit("instance").alias("name"), F.col("target").alias("value"))),
        F.when(F.col("_t").isNotNull(), F.array(F.struct(F.lit("job").alias("name"), F.col("_job").alias("value"))))
         .otherwise(F.array().cast("array<struct<name:string,value:string>>")),
        F.coalesce(F.transform(F.col("_tl"), lambda l: F.struct(l["name"].alias("name"), l["value"].alias("value"))),
                   F.array().cast("array<struct<name:string,value:string>>")))
    extra = F.filter(extra, lambda l: F.coalesce(l["value"], F.lit("")) != "")
    extra = F.filter(extra, lambda l, i: ~F.exists(F.slice(extra, i + 2, F.size(extra)), lambda later: later["name"] == l["name"]))
    names = F.transform(extra, lambda l: l["name"])
    base = F.transform(F.filter(F.col("label_list"), lambda l: ~F.array_contains(names, l["name"])),
                       lambda l: F.struct(l["name"].alias("name"), l["value"].alias("value")))
    merged = F.concat(base, F.transform(extra, lambda l: F.struct(l["name"].alias("name"), l["value"].alias("value"))))
    return j.withColumn("label_list", merged).drop("_t", "_job", "_tl")


def label_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric samples with index, lookup and target identity labels."""
    w = Walks(spark, data_dir)
    sel = w.selected()
    num = w.labelled(w.numeric(sel), sel)
    out = target_labels(num, src.read_targets(spark, data_dir))
    return out.select(*OUT_KEY, "metric", N.labels_text(F.col("label_list")).alias("labels"), "value")


def interface_traffic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-interface in/out byte rates between consecutive scrapes (resets restart)."""
    return _traffic_rates(_interface_values(Walks(spark, data_dir), ["ifHCInOctets", "ifHCOutOctets"]))


def _interface_values(w: Walks, metrics: list[str]) -> DataFrame:
    return w.numeric().where(F.col("metric").isin(metrics)).withColumn("if_index", F.get(F.col("index_arcs"), 0))


def _traffic_rates(n: DataFrame) -> DataFrame:
    win = Window.partitionBy("target", "if_index", "metric").orderBy("scrape_ts")
    prev_v = F.lag("value").over(win)
    prev_t = F.lag("scrape_ts").over(win)
    inc = F.when(F.col("value") < prev_v, F.col("value")).otherwise(F.col("value") - prev_v)
    secs = (F.unix_micros("scrape_ts") - F.unix_micros(prev_t)) / F.lit(1e6)
    r = n.withColumn("rate", TS.ieee_divide(inc, secs)).where(F.col("rate").isNotNull())
    return (r.groupBy("target", "if_index", "scrape_ts")
            .agg(F.max(F.when(F.col("metric") == "ifHCInOctets", F.col("rate"))).alias("in_bytes_per_s"),
                 F.max(F.when(F.col("metric") == "ifHCOutOctets", F.col("rate"))).alias("out_bytes_per_s")))


def interface_capacity_forecast(spark: SparkSession, data_dir: str, full_at: float = 0.9) -> DataFrame:
    """Per interface: usual and peak load, share of the line speed, trend, and days until ``full_at`` of the speed."""
    octets = ["ifHCInOctets", "ifHCOutOctets"]
    values = keep(_interface_values(Walks(spark, data_dir), [*octets, "ifSpeed"])
                  .select("target", "if_index", "scrape_ts", "metric", "value"), "interface-values")
    speeds = values.where("metric = 'ifSpeed' and value > 0").groupBy("target", "if_index").agg(
        F.max_by("value", F.struct("scrape_ts", "value")).alias("speed_bits_per_s"))
    return forecast(_traffic_rates(values.where(F.col("metric").isin(octets))), speeds, full_at)


def scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape: answered or not, varbinds returned, timings and the target's job."""
    apply_job_settings(spark)
    scrapes = src.read_scrapes(spark, data_dir).dropDuplicates(["target", "module", "scrape_ts"])
    counts = src.read_varbinds(spark, data_dir).groupBy("target", "module", "scrape_ts") \
        .agg(F.count(F.lit(1)).alias("varbinds"))
    jobs = src.read_targets(spark, data_dir).select("target", "job")
    return (scrapes.join(counts, ["target", "module", "scrape_ts"], "left")
            .join(jobs, "target", "left")
            .select("target", "module", "scrape_ts", "job",
                    F.when(F.col("ok"), 1).otherwise(0).cast("int").alias("up"),
                    F.coalesce(F.col("varbinds"), F.lit(0)).cast("bigint").alias("varbinds"),
                    "walk_seconds", "total_seconds", "packets", "retries"))


def device_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, versions, addresses and states of every device, as periods with a start and an end."""
    w = Walks(spark, data_dir)
    selected = keep(w.selected(), "selected-varbinds")
    kind = F.col("metric_type")
    text = kind.isin("DisplayString", "OctetString", "PhysAddress48") & (F.coalesce(F.size("regex_extracts"), F.lit(0)) <= 0)
    text = text | kind.isin(N.TYPED)
    named = (F.coalesce(F.size("enum_values"), F.lit(0)) > 0) & (kind != "Bits")
    watched = w.typed(w.matched(selected=selected).withColumn("is_text", text).where(F.col("is_text") | named), selected)
    value = F.when(F.col("is_text"), N.string_label_value(F.col("effective_type"))).otherwise(_enum_text())
    scrapes = selected.select("target", "module", "scrape_ts").distinct()
    return value_periods(watched.select(*OUT_KEY, "metric", F.coalesce(value, F.lit("")).alias("value")), scrapes)


# Metric overrides applied by default: drop, rename, retype and rescale.
DEFAULT_OVERRIDES = [
    {"name": "ifPhysAddress", "drop": True},
    {"name": "sysUpTime", "rename": "sys-up.time"},
    {"name": "envInletTemp", "type": "gauge", "scale": 0.01, "offset": -1.0},
    {"name": "ifOperStatus", "type": "EnumAsInfo"},
]


def apply_overrides(catalog: DataFrame, overrides=DEFAULT_OVERRIDES) -> DataFrame:
    """Drop, rename, retype and rescale catalogue metrics; sanitise names."""
    spark = catalog.sparkSession
    rows = [(o["name"], bool(o.get("drop", False)), o.get("rename"), o.get("type"),
             o.get("scale"), o.get("offset")) for o in overrides]
    ov = spark.createDataFrame(rows, "o_name string, o_drop boolean, o_rename string, o_type string, "
                                     "o_scale double, o_offset double")
    j = catalog.join(F.broadcast(ov), catalog["name"] == ov["o_name"], "left")
    return (j.where(~F.coalesce(F.col("o_drop"), F.lit(False)))
            .select("module",
                    F.regexp_replace(F.coalesce(F.col("o_rename"), F.col("name")), "[^a-zA-Z0-9_]", "_").alias("name"),
                    "oid",
                    F.coalesce(F.col("o_type"), F.col("type")).alias("type"),
                    "help",
                    F.coalesce(F.col("o_scale"), F.col("scale")).alias("scale"),
                    F.coalesce(F.col("o_offset"), F.col("offset")).alias("offset")))


def override_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with metric overrides applied."""
    apply_job_settings(spark)
    return apply_overrides(src.read_catalog(spark, data_dir))


SAMPLE_TYPE = "array<struct<metric:string,value:double,lname:string,lvalue:string>>"


def _sample(metric: Column, value: Column, lname=None, lvalue=None) -> Column:
    return F.struct(metric.alias("metric"), value.cast("double").alias("value"),
                    (F.lit(None).cast("string") if lname is None else lname).alias("lname"),
                    (F.lit(None).cast("string") if lvalue is None else lvalue).alias("lvalue"))


def _one(sample: Column, when: Column | None = None) -> Column:
    arr = F.array(sample).cast(SAMPLE_TYPE)
    return arr if when is None else F.when(when, arr).otherwise(F.array().cast(SAMPLE_TYPE))


def decode_samples(labelled: DataFrame) -> DataFrame:
    """Dispatch every matched, labelled varbind to the samples of its metric type; types without numbers are text.

    A text, state or flag becomes a label named as the metric, unless there is one of that name.
    """
    name = F.col("metric")
    t = F.col("metric_type")

    def scaled(v):
        return N.apply_scale(v, F.col("scale"), F.col("offset"))
    num = N.numeric_value()
    has_label = F.exists(F.col("label_list"), lambda l: l["name"] == name)
    info_name = F.when(has_label, F.lit(None).cast("string")).otherwise(name)
    dt = N.date_and_time_seconds(F.col("bytes_value"))
    ntp = N.ntp_seconds(F.col("bytes_value"))
    pat = pattern_seconds()
    has_regex = F.coalesce(F.size("regex_extracts"), F.lit(0)) > 0
    empty = F.array().cast(SAMPLE_TYPE)
    rx = F.transform(F.filter(_regex_rows(), lambda x: x["v"].isNotNull()), lambda x: _sample(x["m"], x["v"]))
    st = F.transform(_state_rows(), lambda x: _sample(name, x["v"], info_name, x["s"]))
    bt = F.transform(_bit_rows(), lambda x: _sample(name, x["v"], info_name, x["f"]))
    out = (F.when(t.isin("counter", "gauge", "Float", "Double"), _one(_sample(name, scaled(num)), num.isNotNull()))
           .when(t == "EnumAsInfo", _one(_sample(F.concat(name, F.lit("_info")), F.lit(1.0), info_name, _enum_text())))
           .when(t == "EnumAsStateSet", F.when(F.col("int_value").isNotNull(), st).otherwise(empty))
           .when(t == "Bits", F.when(F.col("bytes_value").isNotNull(), bt).otherwise(empty))
           .when(t == "DateAndTime", _one(_sample(name, scaled(dt)), dt.isNotNull()))
           .when(t == "NTPTimeStamp", _one(_sample(name, scaled(ntp)), ntp.isNotNull()))
           .when(t == "ParseDateAndTime", _one(_sample(name, scaled(pat)), pat.isNotNull()))
           .when(has_regex, rx)
           .otherwise(_one(_sample(name, F.lit(1.0), info_name, N.string_label_value(F.col("effective_type"))))))
    rest = [c for c in ("catalog_name", "metric_type") if c in labelled.columns]
    e = with_regex_inputs(labelled).select(*OUT_KEY, *rest, "label_list", F.explode(out).alias("s"))
    add = N.set_label(F.col("label_list"), F.col("s.lname"), F.col("s.lvalue"), F.array().cast("array<bigint>"))
    return e.select(*OUT_KEY, *rest, F.col("s.metric").alias("metric"), F.col("s.value").alias("value"),
                    F.when(F.col("s.lname").isNotNull(), add).otherwise(F.col("label_list")).alias("label_list"))


SAMPLE = [*OUT_KEY, "metric", "labels", "kind", "value"]


def labelled_samples(w: Walks, varbinds: DataFrame, replies: DataFrame, catalog: list[dict],
                     metrics: list[str] | None = None) -> DataFrame:
    """Samples of ``varbinds`` under a catalogue, with the catalogue's own name of their metric.

    Lookups and type codes are read from ``replies``, all filtered varbinds.
    ``metrics`` limits the result to those names.
    """
    matched = N.match_metrics(varbinds, catalog)
    if metrics is not None:
        # A sample is named as its metric, or has a suffix.
        matched = matched.where(F.col("metric").isin([c["name"] for c in catalog if any(m.startswith(c.get("shown_as") or c["name"]) for m in metrics)]))
    matched = N.with_catalog(matched, N.catalog_table(w.spark, catalog))
    typed = N.with_sibling_code(matched, replies, [c["oid"] for c in catalog if c["type"] in N.TYPED])
    typed = typed.withColumn("effective_type", N.effective_type(F.col("metric_type"), F.col("sibling_code")))
    labelled = N.lookup_labels(N.index_labels(typed), replies, catalog)
    named = labelled.withColumns({"catalog_name": F.col("metric"), "metric": F.col("shown_as")})
    out = target_labels(decode_samples(named), src.read_targets(w.spark, w.data_dir))
    labels = N.labels_text(F.filter("label_list", lambda l: F.coalesce(l["value"], F.lit("")) != ""))
    kind = F.when(F.col("metric_type") == "counter", "counter").otherwise("gauge")
    out = out if metrics is None else out.where(F.col("metric").isin(metrics))
    return out.select("catalog_name", *OUT_KEY, "metric", labels.alias("labels"), kind.alias("kind"), "value", "label_list")


def decoded_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scrape's varbinds as metric samples with index, lookup and target labels.

    Selection, static and dynamic index filters, metric matching, labels and
    type-specific values. Labels without a value are left out.
    """
    w = Walks(spark, data_dir)
    filtered = w.filtered()
    return labelled_samples(w, filtered, filtered, w.catalog).select(*SAMPLE)


def scrape_samples(spark: SparkSession, data_dir: str, metrics: list[str], within: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Samples (ts, metric, kind, labels array, value) of some metrics, and one of 'up' for each scrape.

    ``within`` limits the scrapes by their time.
    """
    w = Walks(spark, data_dir)
    w.varbinds = within(w.varbinds)
    filtered = w.filtered()
    decoded = labelled_samples(w, filtered, filtered, w.catalog, metrics)
    scrapes = within(src.read_scrapes(spark, data_dir)).select("target", "module", "scrape_ts", "ok").distinct()
    module = F.array(F.struct(F.lit("module").alias("name"), F.col("module").alias("value")))
    up = target_labels(scrapes.withColumn("label_list", module), src.read_targets(spark, data_dir)) \
        .select("scrape_ts", F.lit("up").alias("metric"), F.lit("gauge").alias("kind"), "label_list", F.col("ok").cast("int").cast("double").alias("value"))
    return decoded.select(*up.columns).unionByName(up).withColumnsRenamed({"scrape_ts": "ts", "label_list": "labels"})


def decode_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded samples without their kind, as a metric store takes them."""
    return decoded_samples(spark, data_dir).drop("kind")


# Overrides whose effect is previewed by default, besides those applied by default.
PREVIEW_OVERRIDES = [
    *DEFAULT_OVERRIDES,
    {"name": "envTemperature", "regex_extracts": [{"suffix": "_celsius", "regex": "([0-9.]+) ?C", "value": "$1"},
                                                  {"suffix": "_fahrenheit", "regex": "([0-9.]+) ?F", "value": "$1"}]},
    {"name": "envFirmwareDate", "datetime_pattern": "%d %b %Y"},
    {"name": "sysName", "help": "Device name"},
]


def overridden_catalog(catalog: list[dict], overrides: list[dict]) -> list[dict]:
    """The catalogue after overrides; ``shown_as`` holds the new, cleaned name of each metric that is left."""
    by_name = {o["name"]: o for o in overrides}
    out = []
    for metric in catalog:
        override = by_name.get(metric["name"], {})
        if override.get("drop"):
            continue
        changed = {k: v for k, v in override.items() if k not in ("name", "drop", "rename")}
        name = re.sub("[^a-zA-Z0-9_]", "_", override.get("rename") or metric["name"])
        out.append({**metric, **changed, "shown_as": name})
    return out


def override_impact(spark: SparkSession, data_dir: str, overrides: list[dict] | None = None) -> DataFrame:
    """Samples of each catalogue metric before and after a set of overrides, and how many stay the same.

    Both decodes read the same filtered varbinds. Varbinds whose metric keeps
    its definition are decoded once and count as unchanged.
    """
    w = Walks(spark, data_dir)
    after = overridden_catalog(w.catalog, PREVIEW_OVERRIDES if overrides is None else overrides)
    new = {(c["module"], c["name"]): c for c in after}
    same = {key for key, c in new.items() if c in [{**old, "shown_as": old["name"]} for old in w.catalog]}
    filtered = w.filtered()
    owner = lambda catalog, name: N.match_metrics(filtered, catalog).select(*N.KEY, F.col("metric").alias(name))
    owners = keep(owner(w.catalog, "old").join(owner(after, "new"), N.KEY, "full"), "metric-owners")
    stays = F.concat_ws("|", "module", "old").isin([f"{m}|{n}" for m, n in same]) & (F.col("old") == F.col("new"))
    part = lambda condition: filtered.join(owners.where(condition).select(*N.KEY), N.KEY, "left_semi")
    changing = part(~F.coalesce(stays, F.lit(False)))
    once = labelled_samples(w, part(stays), filtered, w.catalog).groupBy("module", "catalog_name").agg(F.count("*").alias("before"))
    once = once.withColumns({"after": F.col("before"), "unchanged": F.col("before")})
    sides = [labelled_samples(w, changing, filtered, catalog).withColumns({"before": F.lit(a), "after": F.lit(b)})
             for catalog, a, b in ((w.catalog, 1, 0), (after, 0, 1))]
    # Equal samples meet in one group, also where a sample occurs several times.
    equal = sides[0].unionByName(sides[1]).groupBy("catalog_name", *SAMPLE).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    twice = equal.groupBy("module", "catalog_name").agg(F.sum("before").alias("before"), F.sum("after").alias("after"), F.sum(F.least("before", "after")).alias("unchanged"))
    counts = once.unionByName(twice).groupBy("module", "catalog_name").agg(*(F.sum(c).alias(c) for c in ("before", "after", "unchanged")))
    rows = [(c["module"], c["name"], *(new[c["module"], c["name"]][k] if (c["module"], c["name"]) in new else None for k in ("shown_as", "type", "help"))) for c in w.catalog]
    metrics = spark.createDataFrame(rows, "module string, name string, new_name string, new_type string, new_help string")
    joined = metrics.join(counts.withColumnRenamed("catalog_name", "name"), ["module", "name"], "left")
    return joined.fillna(0, ["before", "after", "unchanged"])


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
_SELECTED_CTE = """
WITH m AS (
  SELECT module, unnest(walk) AS p, 'walk' AS kind FROM snmp_modules
  UNION ALL SELECT module, unnest("get") AS p, 'get' AS kind FROM snmp_modules),
v AS (SELECT * FROM varbinds WHERE wire_type NOT IN ('NoSuchObject', 'NoSuchInstance', 'EndOfMibView')),
hit AS (
  SELECT DISTINCT v.* FROM v JOIN m ON v.module = m.module
   AND (v.oid = m.p OR (m.kind = 'walk' AND starts_with(v.oid, m.p || '.')))),
sel AS (
  SELECT * FROM hit
  QUALIFY row_number() OVER (PARTITION BY target, module, scrape_ts, oid ORDER BY seq DESC) = 1)"""

SELECT_MODULE_OIDS_SQL = _SELECTED_CTE + """
SELECT target, module, scrape_ts, oid, seq, wire_type FROM sel"""

_MATCHED_CTE = _SELECTED_CTE + """,
cat AS (SELECT DISTINCT ON (module, name) module, name, oid AS coid, type, scale, "offset" FROM metric_catalog),
mm AS (
  SELECT sel.*, cat.name AS metric, cat.type AS metric_type, cat.coid, cat.scale, cat."offset" AS off
  FROM sel JOIN cat ON sel.module = cat.module AND (sel.oid = cat.coid OR starts_with(sel.oid, cat.coid || '.'))
  QUALIFY row_number() OVER (PARTITION BY sel.target, sel.module, sel.scrape_ts, sel.oid
                             ORDER BY len(string_split(cat.coid, '.')), cat.name) = 1)"""

MATCH_METRICS_SQL = _MATCHED_CTE + """
SELECT target, module, scrape_ts, oid, metric, metric_type,
  CASE WHEN oid = coid THEN []::BIGINT[]
       ELSE CAST(string_split(substr(oid, length(coid) + 2), '.') AS BIGINT[]) END AS index_arcs
FROM mm"""

NUMERIC_SAMPLES_SQL = _MATCHED_CTE + """,
num AS (
  SELECT *, coalesce(CAST(CASE WHEN wire_type = 'Counter64' THEN int_value % 9007199254740992 ELSE int_value END
                          AS DOUBLE), float_value) AS v0
  FROM mm WHERE metric_type IN ('counter', 'gauge', 'Float', 'Double'))
SELECT target, module, scrape_ts, oid, metric,
  CASE WHEN off IS NOT NULL AND off <> 0
       THEN (CASE WHEN scale IS NOT NULL AND scale <> 0 THEN v0 * scale ELSE v0 END) + off
       ELSE (CASE WHEN scale IS NOT NULL AND scale <> 0 THEN v0 * scale ELSE v0 END) END AS value
FROM num WHERE v0 IS NOT NULL"""

SCRAPE_HEALTH_SQL = """
WITH s AS (SELECT DISTINCT ON (target, module, scrape_ts) * FROM scrapes),
n AS (SELECT target, module, scrape_ts, count(*) AS c FROM varbinds GROUP BY target, module, scrape_ts)
SELECT s.target, s.module, s.scrape_ts, t.job, CASE WHEN s.ok THEN 1 ELSE 0 END AS up,
       coalesce(n.c, 0) AS varbinds, s.walk_seconds, s.total_seconds, s.packets, s.retries
FROM s LEFT JOIN n USING (target, module, scrape_ts) LEFT JOIN snmp_targets t ON t.target = s.target"""

OVERRIDE_METRICS_SQL = """
WITH c AS (SELECT DISTINCT ON (module, name) * FROM metric_catalog)
SELECT module,
  regexp_replace(CASE WHEN name = 'sysUpTime' THEN 'sys-up.time' ELSE name END, '[^a-zA-Z0-9_]', '_', 'g') AS name,
  oid,
  CASE WHEN name = 'envInletTemp' THEN 'gauge' WHEN name = 'ifOperStatus' THEN 'EnumAsInfo' ELSE type END AS type,
  help,
  CASE WHEN name = 'envInletTemp' THEN 0.01 ELSE scale END AS scale,
  CASE WHEN name = 'envInletTemp' THEN -1.0 ELSE "offset" END AS "offset"
FROM c WHERE name <> 'ifPhysAddress'"""

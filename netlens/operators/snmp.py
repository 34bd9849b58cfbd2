"""SNMP walk decoding: varbinds of whole fleets to labelled metric samples.

A *scrape* is (target, module, scrape_ts); every join below includes it.
Module definitions and the metric catalogue are configuration: a few
dozen rows, read once on the driver and compiled into row-local filter and
match expressions (no join, no shuffle).  Varbinds themselves are only
ever shuffled by scrape and OID, for de-duplication and lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions import snmp as S
from netlens.functions import snmp_sql as Q

SCRAPE = ["target", "module", "scrape_ts"]
KEY = SCRAPE + ["oid"]
VALUE_COLS = ["seq", "wire_type", "int_value", "float_value", "text_value", "bytes_value"]
ERROR_TYPES = ["NoSuchObject", "NoSuchInstance", "EndOfMibView"]
TWO_53 = 9007199254740992


# ---------------------------------------------------------------- configuration

def module_config(modules: DataFrame) -> dict:
    """Module name -> {'walk': [...], 'get': [...], 'filters': [...]} (config is small)."""
    out = {}
    for r in modules.collect():
        d = r.asDict(recursive=True)
        cur = out.setdefault(d["module"], {"walk": [], "get": [], "filters": []})
        cur["walk"] += [w for w in (d["walk"] or []) if w not in cur["walk"]]
        cur["get"] += [g for g in (d["get"] or []) if g not in cur["get"]]
        cur["filters"] += [f for f in (d["filters"] or [])]
    return out


def catalog_config(catalog: DataFrame) -> list[dict]:
    """Catalogue rows as dicts, one per (module, name); repeated rows are copies."""
    return [r.asDict(recursive=True) for r in catalog.dropDuplicates(["module", "name"]).collect()]


def spread_filters(modules: dict, catalog: list[dict]) -> dict:
    """Modules whose static filters also cover the metrics that read a filtered column as a lookup.

    Such a metric shares its row indexes with the column, so its other rows
    would only carry empty labels.
    """
    out = {}
    for module, config in modules.items():
        filters = []
        for f in config["filters"]:
            targets = list(f.get("targets") or [])
            if f.get("kind") == "static":
                targets += [c["oid"] for c in catalog if c["module"] == module and c["oid"] not in targets
                            and any(l["oid"] in targets for l in c.get("lookups") or [] if l.get("labels"))]
            filters.append({**f, "targets": targets})
        out[module] = {**config, "filters": filters}
    return out


def _by_module(cases: dict[str, Column], default: Column) -> Column:
    expr = None
    for module, cond in cases.items():
        expr = F.when(F.col("module") == module, cond) if expr is None else \
            expr.when(F.col("module") == module, cond)
    return default if expr is None else expr.otherwise(default)


# ---------------------------------------------------------------- selection

def latest_replies(varbinds: DataFrame) -> DataFrame:
    """Drop error replies; the largest seq wins for an OID repeated in a scrape.

    ``max`` over (seq, values) is combined map-side; exact repeats collapse.
    """
    v = varbinds.where(~F.col("wire_type").isin(ERROR_TYPES))
    return (v.groupBy(*KEY).agg(F.max(F.struct(*VALUE_COLS)).alias("_r"))
            .select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in VALUE_COLS]))


def in_module_tree(modules: dict) -> Column:
    """True when the OID is walked (subtree) or fetched (exact) by the scrape's module.

    Walk prefixes and get OIDs become literal key sets probed with the
    OID's prefixes at the configured arc lengths.
    """
    walks = sorted({f"{m}|{w}" for m, cfg in modules.items() for w in cfg["walk"]})
    gets = sorted({f"{m}|{g}" for m, cfg in modules.items() for g in cfg["get"]})
    lengths = sorted({len(w.split(".")) for cfg in modules.values() for w in cfg["walk"]})
    nargs = arc_count(F.col("oid"))
    cond = F.lit(False)
    if gets:
        cond = cond | F.array_contains(F.array(*[F.lit(g) for g in gets]),
                                       F.concat_ws("|", F.col("module"), F.col("oid")))
    if walks:
        walk_set = F.array(*[F.lit(w) for w in walks])
        for n in lengths:
            key = F.concat_ws("|", F.col("module"), _prefix(F.col("oid"), n))
            cond = cond | ((nargs >= n) & F.array_contains(walk_set, key))
    return cond


def select_module_oids(varbinds: DataFrame, modules: dict) -> DataFrame:
    """Varbinds each scrape's module walks or gets, latest reply per OID."""
    return latest_replies(varbinds.where(in_module_tree(modules)))


def _suffix(oid: Column, prefix: str) -> Column:
    return F.substr(oid, F.lit(len(prefix) + 2))


def static_filter(selected: DataFrame, modules: dict) -> DataFrame:
    """Keep filtered columns only at the row indexes listed by static filters."""
    cases = {}
    for m, cfg in modules.items():
        drop = F.lit(False)
        for f in cfg["filters"]:
            if f.get("kind") != "static":
                continue
            indices = list(f.get("indices") or [])
            for t in f.get("targets") or []:
                under = F.col("oid").startswith(t + ".")
                drop = drop | (under & ~_suffix(F.col("oid"), t).isin(indices or ["\u0000"]))
        cases[m] = drop
    return selected.where(~_by_module(cases, F.lit(False)))


def dynamic_filter(selected: DataFrame, modules: dict) -> DataFrame:
    """Keep target columns only at indexes whose filter-column text matches a pattern.

    A varbind under the targets of several filters must pass each of them.  A
    scrape without rows of a filter's column keeps that filter's targets.
    """
    text = S.utf8_text(F.col("bytes_value"))
    last_arc = F.element_at(F.split(F.col("oid"), r"\."), -1)
    columns, targets = [], []
    for module, config in modules.items():
        for f in config["filters"]:
            if f.get("kind") != "dynamic" or not f.get("oid"):
                continue
            number, here = F.lit(len(columns)), F.col("module") == module
            pattern = "|".join(f"(?:{p})" for p in f.get("values") or [])
            hit = F.coalesce(text.rlike(pattern), F.lit(False)) if pattern else F.lit(False)
            columns.append(F.when(here & F.col("oid").startswith(f["oid"] + "."),
                                  F.struct(number.alias("filter"), last_arc.alias("index"), hit.alias("hit"))))
            targets += [F.when(here & F.col("oid").startswith(t + "."),
                               F.struct(number.alias("filter"), _suffix(F.col("oid"), t).alias("index")))
                        for t in f.get("targets") or []]
    if not targets:
        return selected

    def each(cases: list[Column]) -> DataFrame:
        return selected.select(*KEY, F.explode(F.array_compact(F.array(*cases))).alias("x")).select(*KEY, "x.*")

    indexes = each(columns).groupBy(*SCRAPE, "filter", "index").agg(F.max("hit").alias("hit"))
    applied = indexes.select(*SCRAPE, "filter").distinct()
    failed = (each(targets).join(applied, SCRAPE + ["filter"], "left_semi")
              .join(indexes.where("hit"), SCRAPE + ["filter", "index"], "left_anti"))
    return selected.join(failed.select(*KEY), KEY, "left_anti")


# ---------------------------------------------------------------- catalogue table

SPEC_TYPE = ("array<struct<labelname:string,type:string,fixed_size:int,implied:boolean,"
             "enum_values:array<struct<code:int,text:string>>>>")
LOOKUP_TYPE = "array<struct<labels:array<string>,labelname:string,oid:string,type:string>>"
ENUM_TYPE = "array<struct<code:int,text:string>>"
REGEX_TYPE = "array<struct<suffix:string,regex:string,value:string>>"
CATALOG_SCHEMA = (f"module string, metric string, shown_as string, metric_type string, cat_oid string, indexes {SPEC_TYPE}, "
                  f"lookups {LOOKUP_TYPE}, enum_values {ENUM_TYPE}, regex_extracts {REGEX_TYPE}, "
                  "spark_pattern string, scale double, offset double, simple_index boolean")

INT_INDEX_TYPES = ("gauge", "counter", "Integer", "Integer32")


def catalog_table(spark, catalog: list[dict]) -> DataFrame:
    """The catalogue as a small table keyed by (module, metric), ready to broadcast."""
    rows = []
    for c in catalog:
        pattern = S.strftime_to_spark(c["datetime_pattern"]) if c.get("datetime_pattern") else None
        rows.append((c["module"], c["name"], c.get("shown_as") or c["name"], c["type"], c["oid"],
                     [dict(labelname=i["labelname"], type=i["type"], fixed_size=i.get("fixed_size"),
                           implied=i.get("implied"), enum_values=i.get("enum_values")) for i in c.get("indexes") or []],
                     [dict(labels=l.get("labels") or [], labelname=l["labelname"], oid=l["oid"], type=l["type"])
                      for l in c.get("lookups") or []],
                     c.get("enum_values"), c.get("regex_extracts"), pattern, c.get("scale"), c.get("offset"),
                     all(i["type"] in INT_INDEX_TYPES for i in c.get("indexes") or [])))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


# ---------------------------------------------------------------- matching

def _prefix(oid: Column, n: int) -> Column:
    """The first n arcs of a dotted OID."""
    return F.substring_index(oid, ".", n)


def arc_count(oid: Column) -> Column:
    return F.length(oid) - F.length(F.translate(oid, ".", "")) + 1


def match_metrics(selected: DataFrame, catalog: list[dict]) -> DataFrame:
    """Shortest catalogue OID of the same module that equals or prefixes each OID.

    The catalogue becomes one literal map keyed by module and OID; each
    varbind probes it with its prefixes at the catalogue's arc lengths,
    shortest first.  Of metrics that share an OID, the first by name has it.
    Adds metric, metric_type and index_arcs (remaining arcs as bigints);
    unmatched varbinds are dropped.
    """
    owners = {}
    for c in sorted(catalog, key=lambda c: c.get("shown_as") or c["name"]):
        owners.setdefault((c["module"], c["oid"]), c)
    entries = []
    for c in owners.values():
        entries += [F.lit(f"{c['module']}|{c['oid']}"),
                    F.struct(F.lit(c["name"]).alias("m"), F.lit(c["type"]).alias("t"),
                             F.lit(len(c["oid"].split("."))).alias("n"))]
    if not entries:
        return selected.withColumns({"metric": F.lit(None).cast("string"), "metric_type": F.lit(None).cast("string"),
                                     "index_arcs": F.lit(None).cast("array<bigint>")}).where("false")
    lookup = F.create_map(*entries)
    lengths = sorted({len(c["oid"].split(".")) for c in catalog})
    nargs = arc_count(F.col("oid"))
    hit = None
    for n in lengths:
        probe = F.when(nargs >= n, F.try_element_at(lookup, F.concat_ws("|", F.col("module"), _prefix(F.col("oid"), n))))
        hit = probe if hit is None else F.coalesce(hit, probe)
    all_arcs = S.oid_arcs(F.col("oid"))
    return (selected.withColumn("_hit", hit).where(F.col("_hit").isNotNull())
            .withColumn("metric", F.col("_hit.m")).withColumn("metric_type", F.col("_hit.t"))
            .withColumn("index_arcs", F.slice(all_arcs, F.col("_hit.n") + 1, F.size(all_arcs)))
            .drop("_hit"))


def with_catalog(matched: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Attach each metric's layouts, lookups, enums and scaling (broadcast config join)."""
    return matched.join(F.broadcast(catalog_df.drop("metric_type")), ["module", "metric"], "left")


# ---------------------------------------------------------------- index labels

LABEL_TYPE = "array<struct<name:string,value:string,arcs:array<bigint>>>"


def index_labels(matched: DataFrame) -> DataFrame:
    """Add ``label_list`` (name, value, raw arcs): the index layouts consume arcs left to right."""
    return matched.withColumn("label_list", F.expr(Q.index_labels()))


def set_label(labels: Column, name: Column, value: Column, arcs: Column) -> Column:
    kept = F.filter(labels, lambda l: l["name"] != name)
    return F.concat(kept, F.array(F.struct(name.alias("name"), value.alias("value"),
                                           arcs.alias("arcs"))).cast(LABEL_TYPE))


def under_any(oid: Column, columns: list[str]) -> Column:
    """True when the OID is one of ``columns`` or lies under one."""
    found = F.lit(False)
    for c in columns:
        found = found | (oid == c) | oid.startswith(c + ".")
    return found


def previous_column(column: str) -> str:
    """The OID of the table column before ``column``."""
    *table, arc = column.split(".")
    return ".".join([*table, str(int(arc) - 1)])


def with_sibling_code(rows: DataFrame, selected: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``sibling_code``: for OIDs under ``columns``, the integer in the preceding column of the same table row."""
    columns = sorted(set(columns))
    if not columns:
        return rows.withColumn("sibling_code", F.lit(None).cast("decimal(20,0)"))
    sibling = F.coalesce(*[F.when(under_any(F.col("oid"), [c]), F.concat(
        F.lit(previous_column(c)), F.substr("oid", F.lit(len(c) + 1)))) for c in columns])
    codes = selected.where(under_any(F.col("oid"), [previous_column(c) for c in columns])) \
        .select(*SCRAPE, F.col("oid").alias("_sibling"), F.col("int_value").alias("sibling_code"))
    return rows.withColumn("_sibling", sibling).join(codes, SCRAPE + ["_sibling"], "left").drop("_sibling")


TYPED = ["LldpPortId", "InetAddress"]


def effective_type(kind: Column, code: Column) -> Column:
    """The type that a typed value has by its sibling's code; other types stay as they are."""
    port = (F.when(code == 3, "PhysAddress48").when(code.isin(1, 2, 5, 7), "DisplayString").otherwise("OctetString"))
    address = F.when(code == 1, "InetAddressIPv4").when(code == 2, "InetAddressIPv6").otherwise("OctetString")
    return F.when(kind == "LldpPortId", port).when(kind == "InetAddress", address).otherwise(kind)


def bytes_text(kind: Column, b: Column) -> Column:
    """Bytes rendered by type; types without a rendering of their own as '0x' hex."""
    return (F.when(kind == "DisplayString", S.utf8_text(b)).when(kind == "PhysAddress48", S.mac_text(b))
            .when(kind == "InetAddressIPv4", S.ipv4_text(b)).when(kind == "InetAddressIPv6", S.ipv6_text(b))
            .otherwise(S.octet_hex(b)))


def lookup_labels(labelled: DataFrame, selected: DataFrame, catalog: list[dict]) -> DataFrame:
    """Apply each metric's lookups in order, one equi-join per lookup position.

    The key is the lookup OID followed by the raw arcs of its source labels;
    the reply comes from the same scrape, and only replies under lookup OIDs
    are joined.  A miss sets ''.  A lookup without source labels deletes its
    label.  LLDP port ids and typed addresses are rendered by the code in the
    column before theirs.
    """
    lookups = [l for c in catalog for l in c.get("lookups") or []]
    found = selected.where(under_any(F.col("oid"), sorted({l["oid"] for l in lookups if l.get("labels")})))
    found = with_sibling_code(found, selected, [l["oid"] for l in lookups if l["type"] in TYPED])
    replies = found.select(*SCRAPE, F.col("oid").alias("_loid"), F.col("int_value").alias("_li"),
                           F.col("bytes_value").alias("_lb"), value_text().alias("_lt"),
                           F.col("sibling_code").alias("_lcode"), F.lit(True).alias("_lfound"))
    df = labelled
    for step in range(lookup_depth(catalog)):
        df = df.withColumns({k: F.expr(v) for k, v in Q.lookup_fields(step).items()})
        kind = effective_type(F.col("_ltype"), F.col("_lcode"))
        text = F.when(F.col("_lb").isNotNull(), bytes_text(kind, F.col("_lb"))).otherwise(F.col("_lt"))
        df = df.join(replies, SCRAPE + ["_loid"], "left").withColumn("_ltext", text) \
            .withColumn("label_list", F.expr(Q.lookup_apply())) \
            .drop("_lname", "_ltype", "_ldel", "_loid", "_li", "_lb", "_lt", "_lcode", "_ltext", "_lfound")
    return df


def lookup_depth(catalog: list[dict]) -> int:
    return max([len(c.get("lookups") or []) for c in catalog] + [0])


def labels_text(labels: Column) -> Column:
    """name=value pairs sorted by name, joined by ','.

    Pairs are sorted as name + NUL + value, so the name order is exact (NUL
    sorts below every name character), then NUL becomes '='.
    """
    pairs = F.transform(labels, lambda l: F.concat(l["name"], F.lit("\u0000"), F.coalesce(l["value"], F.lit(""))))
    return F.replace(F.array_join(F.array_sort(pairs), ","), F.lit("\u0000"), F.lit("="))


# ---------------------------------------------------------------- value decoding

def apply_scale(value: Column, scale: Column, offset: Column) -> Column:
    v = F.when(scale.isNotNull() & (scale != 0), value * scale).otherwise(value)
    return F.when(offset.isNotNull() & (offset != 0), v + offset).otherwise(v)


def numeric_value(wrap_counters: bool = True) -> Column:
    """int_value (Counter64 modulo 2^53 unless wrapping is off) or float_value, as double."""
    iv = F.col("int_value")
    wrapped = F.when((F.col("wire_type") == "Counter64") & F.lit(wrap_counters),
                     F.pmod(iv, F.lit(TWO_53).cast("decimal(20,0)"))).otherwise(iv)
    return F.coalesce(wrapped.cast("double"), F.col("float_value"))


def value_text() -> Column:
    """A reply rendered as text by its own kind (bytes hex, OID without dot, number)."""
    return (F.when(F.col("bytes_value").isNotNull(), S.octet_hex(F.col("bytes_value")))
            .when(F.col("text_value").isNotNull(), F.regexp_replace(F.col("text_value"), r"^\.", ""))
            .when(F.col("int_value").isNotNull(), F.col("int_value").cast("string"))
            .when(F.col("float_value").isNotNull(), S.float_text(F.col("float_value")))
            .otherwise(F.lit("")))


def string_label_value(metric_type: Column) -> Column:
    b = F.col("bytes_value")
    return F.when(b.isNotNull(), bytes_text(metric_type, b)).otherwise(value_text())


def date_and_time_seconds(b: Column) -> Column:
    """DateAndTime bytes (8 UTC or 11 with offset) to whole epoch seconds; else null."""
    def byte(i):
        return F.conv(F.hex(F.substring(b, i, 1)), 16, 10).cast("bigint")
    year = byte(1) * 256 + byte(2)
    month0 = byte(3) - 1
    y2 = year + F.floor(month0 / 12)
    m2 = F.pmod(month0, F.lit(12)) + 1
    first = F.make_date(y2.cast("int"), m2.cast("int"), F.lit(1))
    local = (F.unix_date(first).cast("bigint") * 86400 + (byte(4) - 1) * 86400 + byte(5) * 3600
             + byte(6) * 60 + byte(7))
    sign = F.when(byte(9) == 45, F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (byte(10) * 3600 + byte(11) * 60)
    n = F.length(b)
    return F.when(n == 8, local).when(n == 11, local - offset)


def ntp_seconds(b: Column) -> Column:
    return F.when(F.length(b) >= 4,
                  F.conv(F.hex(F.substring(b, 1, 4)), 16, 10).cast("bigint") - F.lit(2208988800))

"""Log parsing, normalisation and profiling operators.

Indexed log documents carry a JSON payload in ``message`` (hostname,
app_name, msg, severity_num, facility, timestamp).  ``parse_index_logs``
turns them into the model-input columns; ``fill_missing`` applies the
null-filling step; ``normalize_datagrams`` is the ECS normalisation of raw
syslog datagrams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions import json as J
from netlens.functions import logtext as T
from netlens.functions.timefmt import iso_instant

MODEL_INPUTS = ["router_id", "event_type", "peer_ip", "severity_score",
                "message_length", "has_keyword_error", "tags_string"]


def index_event_time(doc_timestamp: Column) -> Column:
    """Instant of the index's ``@timestamp`` text."""
    return iso_instant(doc_timestamp)


def parse_index_logs(logs: DataFrame) -> DataFrame:
    """Parse payloads of indexed logs into model inputs, before null filling.

    Adds payload fields, ``event_time``, ``hour_start`` (UTC hour),
    ``router_id``, ``event_type``, ``peer_ip``, ``severity_score`` (JSON
    integer or null), ``message_length`` and ``has_keyword_error`` (null
    when msg is null), ``parsed_value_float`` and ``tags_string`` (null when
    tags is null).
    """
    v = J.json_object(F.col("message"))
    parsed = logs.withColumn("_v", v)
    msg = J.jstr(F.col("_v"), "msg")
    event_time = index_event_time(F.col("doc_timestamp"))
    return (parsed
            .withColumn("hostname", J.jstr(F.col("_v"), "hostname"))
            .withColumn("app_name", J.jstr(F.col("_v"), "app_name"))
            .withColumn("msg", msg)
            .withColumn("severity_num", J.jint(F.col("_v"), "severity_num"))
            .withColumn("facility", J.jint(F.col("_v"), "facility"))
            .withColumn("payload_timestamp", J.jstr(F.col("_v"), "timestamp"))
            .drop("_v")
            .withColumn("event_time", event_time)
            .withColumn("hour_start", F.date_trunc("hour", event_time))
            .withColumn("router_id", F.col("hostname"))
            .withColumn("event_type", T.classify_event(F.col("msg")))
            .withColumn("peer_ip", T.extract_peer_ip(F.col("msg")))
            .withColumn("severity_score", F.col("severity_num"))
            .withColumn("message_length", F.length(F.col("msg")).cast("int"))
            .withColumn("has_keyword_error", T.has_error_keyword(F.col("msg")))
            .withColumn("parsed_value_float", T.number_text(F.col("value")).cast("float"))
            .withColumn("tags_string", F.when(F.col("tags").isNotNull(),
                                              F.array_join(F.col("tags"), ","))))


def fill_missing(parsed: DataFrame) -> DataFrame:
    """Null filling before modelling: scores and lengths 0, flag false, tags ''."""
    return parsed.fillna({"severity_score": 0, "message_length": 0,
                          "has_keyword_error": False, "tags_string": ""})


def drop_incomplete(parsed: DataFrame, columns=("router_id", "event_type", "peer_ip",
                                                 "severity_score", "message_length",
                                                 "has_keyword_error")) -> DataFrame:
    """The older strategy: drop rows with a null in any listed column."""
    return parsed.dropna(subset=list(columns))


def null_profile(parsed: DataFrame, by: str = "hour_start", columns=MODEL_INPUTS) -> DataFrame:
    """Null counts per group and column in one aggregation, then unpivoted."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    wide = parsed.groupBy(by).agg(F.count(F.lit(1)).alias("total"), *aggs)
    long = wide.unpivot([by, "total"], list(columns), "column_name", "nulls")
    return long.select(by, "column_name", F.col("nulls").cast("bigint"),
                       F.col("total").cast("bigint"))


# ---------------------------------------------------------------- datagrams

def severity_level(sev_text: Column) -> tuple[Column, Column]:
    """(level, level_num) from a severity value read as text.

    An integer, a decimal (truncated) or a string holding one maps 0-7 to
    its name; another integer is 'unknown' with its number; anything else
    is 'unknown', -1.
    """
    t = F.trim(sev_text)
    numeric = t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")
    num = F.when(numeric, t.try_cast("decimal(38,6)").try_cast("int"))
    level_num = F.coalesce(num, F.lit(-1))
    level = F.coalesce(T.severity_name(num), F.lit("unknown"))
    return level, level_num


def normalize_datagrams(datagrams: DataFrame) -> DataFrame:
    """ECS normalisation of raw syslog datagrams.

    'cisco_logs' messages that are one JSON object give host name, product,
    message, level and event time; other rows keep the arrival time and,
    for other types, the original text as message.
    """
    v = F.when((F.col("type") == "cisco_logs") & F.col("message").rlike(r"(?s)\{.*\}"),
               J.json_object(F.col("message")))
    d = datagrams.withColumn("_v", v)
    parsed = F.col("_v").isNotNull()
    level, level_num = severity_level(J.jstr(F.col("_v"), "severity_num"))
    payload_ts = iso_instant(J.jstr_strict(F.col("_v"), "timestamp"))
    return d.select(
        "log_id",
        F.when(parsed, F.coalesce(payload_ts, F.col("arrival_ts")))
         .otherwise(F.col("arrival_ts")).alias("event_ts"),
        "type",
        "host_ip",
        F.when(parsed, J.jstr(F.col("_v"), "hostname")).alias("host_name"),
        F.when(parsed, J.jstr(F.col("_v"), "app_name")).alias("observer_product"),
        F.when(parsed, J.jstr(F.col("_v"), "msg"))
         .when(F.col("type") != "cisco_logs", F.col("message")).alias("message"),
        F.when(parsed, level).alias("level"),
        F.when(parsed, level_num).cast("int").alias("level_num"),
        F.col("message").alias("raw_message"),
        "arrival_ts",
    )


def plain_message_parse(normalized: DataFrame) -> DataFrame:
    """Older parse of normalised plain-text messages; rows without text are dropped."""
    m = F.col("message")
    return (normalized.where(m.isNotNull())
            .select("log_id",
                    F.regexp_extract(m, r"^(Router\d+)", 1).alias("router_id"),
                    T.leftmost_phrase(m).alias("event_type"),
                    T.extract_peer_ip(m).alias("peer_ip"),
                    T.level_score(F.col("level")).cast("int").alias("severity_score"),
                    F.length(m).cast("int").alias("message_length"),
                    T.has_error_keyword(m).alias("has_keyword_error")))


# ---------------------------------------------------------------- host text

HOST_PAIR = r"^\{(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}), null\}$"


def repair_host(logs: DataFrame) -> DataFrame:
    """Rewrite '{<ipv4>, null}' host text as a JSON object with ip_address.

    Host text that already is a JSON object keeps only its string fields
    ip_address and other_value; anything else gives null.
    """
    h = F.col("host")
    v = J.json_object(h)
    fixed = F.to_json(F.struct(F.regexp_extract(h, HOST_PAIR, 1).alias("ip_address")))
    kept = F.to_json(F.struct(J.jstr_strict(v, "ip_address").alias("ip_address"),
                              J.jstr_strict(v, "other_value").alias("other_value")))
    return logs.select("log_id", "host",
                       F.when(h.rlike(HOST_PAIR), fixed)
                        .when(v.isNotNull(), kept).alias("host_json"))


# ---------------------------------------------------------------- flat ECS rows

ECS_COLUMNS = ["@timestamp", "host.ip", "host.name", "log.level", "log.level_num", "observer.product",
               "message", "full_log.json"]


def _as_variant(col: Column) -> Column:
    return F.try_variant_get(F.parse_json(F.to_json(F.struct(col.alias("v")))), "$.v", "variant")


def ecs_flatten(records: DataFrame, default_host_ip: str = "unknown", timestamp: Column | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Flat ECS rows from JSON log records (one object per ``message``).

    A missing severity is 6; only integer codes 0-7 have names, anything
    else is named informational and keeps its number where it has one;
    missing host name, product and message are 'unknown'; a missing
    host_ip takes ``default_host_ip``.  ``full_log.json`` is the record with
    the ECS fields added (host.ip excluded).  ``@timestamp`` is the
    record's own timestamp unless a column is given.
    """
    v = J.json_object(F.col("message"))
    d = records.withColumn("_v", v).where(F.col("_v").isNotNull())
    code = F.when(J.is_json_int(F.col("_v"), "severity_num"),
                  F.try_variant_get(F.col("_v"), "$['severity_num']", "int"))
    present = J.jtype(F.col("_v"), "severity_num").isNotNull()
    sev = F.when(~present, F.lit(6)).otherwise(F.coalesce(code, J.jstr(F.col("_v"), "severity_num").try_cast("int")))
    ts = timestamp if timestamp is not None else J.jstr(F.col("_v"), "timestamp")
    fields = {
        "@timestamp": ts,
        "host.name": F.coalesce(J.jstr(F.col("_v"), "hostname"), F.lit("unknown")),
        "log.level": F.coalesce(T.severity_name(F.when(~present, F.lit(6)).otherwise(code)), F.lit("informational")),
        "log.level_num": sev,
        "observer.product": F.coalesce(J.jstr(F.col("_v"), "app_name"), F.lit("unknown")),
        "message": F.coalesce(J.jstr(F.col("_v"), "msg"), F.lit("unknown")),
    }
    original = F.map_filter(F.try_variant_get(F.col("_v"), "$", "map<string,variant>"),
                            lambda k, _: ~k.isin(list(fields)))
    added = F.create_map(*[x for k, c in fields.items() for x in (F.lit(k), _as_variant(c))])
    full = F.to_json(F.map_concat(original, added))
    keep = list(keep or [])
    out = d.select(*keep, *[c.alias(k) for k, c in fields.items()],
                   F.coalesce(J.jstr(F.col("_v"), "host_ip"), F.lit(default_host_ip)).alias("host.ip"),
                   full.alias("full_log.json"))
    return out.select(*keep, *[F.col(f"`{c}`") for c in ECS_COLUMNS])

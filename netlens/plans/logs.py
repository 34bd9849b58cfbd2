"""Log jobs over the log index and the raw datagram table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions import json as J
from netlens.functions import logtext as T
from netlens.functions.timefmt import ISO_T_OR_SPACE, last_complete_local_hour, parse_utc, ts_literal
from netlens.operators import logs as L
from netlens.operators.outages import outages
from netlens.operators.patterns import first_seen_patterns
from netlens.session import apply_job_settings
from netlens.sources.logs import scan_log_index, read_log_datagrams

DEFAULT_NOW = "2026-02-02T18:30:00Z"
DEFAULT_EXPORT_NOW = "2026-02-02T10:00:00Z"
DEFAULT_REPLAY_NOW = "2026-02-05T00:00:00"
LOCAL_ZONE = "Asia/Dhaka"
# ISO-8601 offsets lie within +-14 hours.
OFFSET_MARGIN = timedelta(hours=15)

PARSED_COLUMNS = ["log_id", "event_time", "router_id", "event_type", "peer_ip",
                  "severity_score", "message_length", "has_keyword_error", "level",
                  "parsed_value_float", "tags_string"]


def _time_slice(logs: DataFrame, start, end) -> DataFrame:
    """Rows whose @timestamp instant is in [start, end).

    A text range on the ISO column reaches the Parquet scan as a pushed
    filter: whole days, widened by the largest ISO offset, so a timestamp
    written in any zone is kept.  The exact instant test follows.
    """
    lo = (start - OFFSET_MARGIN).strftime("%Y-%m-%d")
    hi = (end + OFFSET_MARGIN + timedelta(days=1)).strftime("%Y-%m-%d")
    t = L.index_event_time(F.col("doc_timestamp"))
    return (logs.where((F.col("doc_timestamp") >= lo) & (F.col("doc_timestamp") < hi))
            .where((t >= ts_literal(start)) & (t < ts_literal(end))))


def between(logs: DataFrame, start: str, end: str) -> DataFrame:
    """Indexed logs from ``start`` to ``end``, both ISO instants included."""
    return _time_slice(logs, parse_utc(start), parse_utc(end) + timedelta(microseconds=1))


def previous_hour_slice(logs: DataFrame, now: str = DEFAULT_NOW, zone: str = LOCAL_ZONE) -> DataFrame:
    """Indexed logs of the last complete ``zone`` hour ending by ``now``, labelled with
    the hour's local day and 'HH-HH' window."""
    start, end, day, label = last_complete_local_hour(now, zone)
    return (_time_slice(logs, start, end).withColumn("day", F.lit(day))
            .withColumn("hour_window", F.lit(label)))


def trailing_slice(logs: DataFrame, now: str, span_seconds: int = 60) -> DataFrame:
    """Indexed logs of [now - span, now)."""
    end = parse_utc(now)
    return _time_slice(logs, end - timedelta(seconds=span_seconds), end)


def parsed_hour(logs: DataFrame, now: str = DEFAULT_NOW, zone: str = LOCAL_ZONE) -> DataFrame:
    parsed = L.fill_missing(L.parse_index_logs(previous_hour_slice(logs, now, zone)))
    return parsed.select(*PARSED_COLUMNS, "day", "hour_window")


def hourly_parsed_logs(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """The last complete local hour of indexed logs, parsed into model inputs.

    Write it with ``netlens.sinks.files.write_hourly_logs``, which replaces
    only that hour's folder.
    """
    apply_job_settings(spark)
    return parsed_hour(scan_log_index(spark, data_dir), now)


def preview_logs(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, n: int = 20) -> DataFrame:
    """First ``n`` parsed logs of the last complete local hour, in time order."""
    apply_job_settings(spark)
    hour = parsed_hour(scan_log_index(spark, data_dir), now)
    return (hour.orderBy("event_time", "log_id").limit(n)
            .select("log_id", "event_time", "router_id", "event_type", "peer_ip",
                    "severity_score", "message_length", "has_keyword_error"))


def _parsed_all(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return L.parse_index_logs(scan_log_index(spark, data_dir))


def log_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour, nulls in each model input before filling, with the hour's rows."""
    return L.null_profile(_parsed_all(spark, data_dir))


def event_type_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified router events per UTC hour, router and event type."""
    p = _parsed_all(spark, data_dir)
    peer = F.when(F.col("peer_ip") != "", F.col("peer_ip"))
    return (p.groupBy("hour_start", "router_id", "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.coalesce(F.col("has_keyword_error"), F.lit(False))).alias("keyword_errors"),
                 F.countDistinct(peer).alias("distinct_peers")))


def peer_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per peer address and reporting router: counts and first/last sighting."""
    p = _parsed_all(spark, data_dir).where(F.col("peer_ip") != "")
    return (p.groupBy("peer_ip", "router_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type").isNotNull()).alias("classified"),
                 F.count_if(F.col("event_type") == "reset").alias("resets"),
                 F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen")))


def approx_distinct_peers_hourly(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: HyperLogLog estimates of distinct peers and routers, exact rows."""
    p = _parsed_all(spark, data_dir)
    peer = F.when(F.col("peer_ip") != "", F.col("peer_ip"))
    return (p.groupBy("hour_start")
            .agg(F.approx_count_distinct(peer, rsd).alias("peers"),
                 F.approx_count_distinct("router_id", rsd).alias("routers"),
                 F.count(F.lit(1)).alias("rows")))


def export_recent_logs(spark: SparkSession, data_dir: str, now: str = DEFAULT_EXPORT_NOW,
                       span_seconds: int = 60) -> DataFrame:
    """Indexed logs of [now - span, now), every column unchanged.

    ``netlens.sinks.files.export_snapshot`` writes them to a folder named
    with ``now`` as yyyyMMdd_HHmmss.
    """
    apply_job_settings(spark)
    logs = scan_log_index(spark, data_dir)
    return trailing_slice(logs, now, span_seconds).select(*logs.columns)


def repair_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index's host text rewritten as a JSON object with the host address."""
    apply_job_settings(spark)
    return L.repair_host(scan_log_index(spark, data_dir))


# ---------------------------------------------------------------- datagrams

NORMALIZED_COLUMNS = ["log_id", "event_ts", "type", "host_ip", "host_name", "observer_product",
                      "message", "level", "level_num", "raw_message"]


def normalized_datagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return L.normalize_datagrams(read_log_datagrams(spark, data_dir))


def normalize_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw datagrams normalised into ECS-style records.

    ``netlens.sinks.files.write_log_index`` appends them to a log index folder.
    """
    return normalized_datagrams(spark, data_dir).select(*NORMALIZED_COLUMNS)


def router_severity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised 'cisco_logs' records per reporting host and severity level."""
    n = normalized_datagrams(spark, data_dir).where(F.col("type") == "cisco_logs")
    return (n.groupBy("host_name", "level", "level_num")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("event_ts").alias("first_event"),
                 F.max("event_ts").alias("last_event")))


def late_datagram_report(spark: SparkSession, data_dir: str, lag_seconds: int = 3600) -> DataFrame:
    """Per event hour, datagrams that arrived more than ``lag`` after their event time."""
    n = normalized_datagrams(spark, data_dir)
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / F.lit(1e6)
    return (n.withColumn("hour_start", F.date_trunc("hour", "event_ts"))
            .withColumn("delay", delay)
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("delay") > lag_seconds).alias("late"),
                 F.max("delay").cast("double").alias("max_delay_seconds")))


def plain_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older plain-text parse of normalised logs (RouterN, leftmost phrase, level score)."""
    return L.plain_message_parse(normalized_datagrams(spark, data_dir))


# ---------------------------------------------------------------- replay

def _iso_rerender(text, now_text: str):
    """Re-render an ISO-8601 text as YYYY-MM-DDTHH:MM:SS[.ffffff][+hh:mm]; else ``now``."""
    p = ISO_T_OR_SPACE
    date = F.regexp_extract(text, p, 1)
    clock = F.regexp_extract(text, p, 2)
    frac = F.regexp_extract(text, p, 3)
    zone = F.regexp_extract(text, p, 4)
    digits = F.rpad(F.substring(frac, 2, 6), 6, "0")
    frac_out = F.when((frac == "") | (digits == "000000"), F.lit("")).otherwise(F.concat(F.lit("."), digits))
    zone_out = F.when(zone == "Z", F.lit("+00:00")).otherwise(zone)
    valid_clock = F.try_to_timestamp(F.concat(date, F.lit(" "), clock), F.lit("yyyy-MM-dd HH:mm:ss"))
    valid_zone = (zone == "") | (zone == "Z") | zone.rlike(r"^[+-]([01]\d|2[0-3]):[0-5]\d$")
    ok = text.rlike(p) & valid_clock.isNotNull() & valid_zone
    return F.when(ok, F.concat(date, F.lit("T"), clock, frac_out, zone_out)).otherwise(F.lit(now_text))


def replay_records(datagrams: DataFrame, now: str = DEFAULT_REPLAY_NOW) -> DataFrame:
    """Repair JSON log records for replay: ISO timestamp, severity name, msg."""
    d = datagrams.withColumn("_v", J.json_object(F.col("message"))).where(F.col("_v").isNotNull())
    sev_type = J.jtype(F.col("_v"), "severity_num")
    sev = F.try_variant_get(F.col("_v"), "$['severity_num']", "double")
    is_number = sev_type.isin(*J.INTEGER_TYPES, "DOUBLE", "FLOAT") | sev_type.startswith("DECIMAL")
    sev_int = F.when(is_number & (sev == F.floor(sev)) & (sev >= 0) & (sev <= 7), sev.cast("int"))
    return d.select(
        "log_id",
        _iso_rerender(J.jstr_strict(F.col("_v"), "timestamp"), now).alias("timestamp"),
        F.coalesce(T.severity_name(sev_int), F.lit("informational")).alias("severity"),
        J.jstr(F.col("_v"), "msg").alias("msg"))


def replay_log_records(spark: SparkSession, data_dir: str, now: str = DEFAULT_REPLAY_NOW) -> DataFrame:
    """Datagram JSON records repaired for replay.

    ``netlens.sinks.files.write_message_text`` appends each msg as one text line.
    """
    apply_job_settings(spark)
    return replay_records(read_log_datagrams(spark, data_dir), now)


def ecs_flat_rows(spark: SparkSession, data_dir: str, default_host_ip: str = "unknown") -> DataFrame:
    """Flat ECS rows (the eight CSV columns) of every JSON datagram record.

    ``netlens.sinks.files.write_ecs_csv`` writes them with a header and all
    fields quoted.  Each row keeps its datagram's log_id for reference.
    """
    apply_job_settings(spark)
    d = read_log_datagrams(spark, data_dir)
    return L.ecs_flatten(d.select("log_id", "message"), default_host_ip, keep=["log_id"])


def correlated_outages(spark: SparkSession, data_dir: str, within_s: int = 120) -> DataFrame:
    """Network outages: fault logs that share a router or peer within two minutes, and where each began."""
    apply_job_settings(spark)
    parsed = L.parse_index_logs(scan_log_index(spark, data_dir))
    return outages(parsed.where("event_type is not null or has_keyword_error"), within_s)


def novel_log_patterns(spark: SparkSession, data_dir: str, since: str = "2026-02-03T00:00:00Z") -> DataFrame:
    """Kinds of log messages that a router sent for the first time since an instant."""
    apply_job_settings(spark)
    found = first_seen_patterns(L.parse_index_logs(scan_log_index(spark, data_dir)))
    return found.where(F.col("first_seen") >= ts_literal(parse_utc(since)))

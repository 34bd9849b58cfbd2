"""NDJSON document ingest: validation, de-duplication, receipts and cursors.

Batches are processed in (arrival_ts, batch_id) order.  A body is
stripped and split into numbered lines; blank lines are skipped but keep
their number.  A valid line is one JSON object with string ``_index``,
string ``_id`` and object ``_source``; one invalid line rejects the whole
batch.  In accepted batches the first line of each (_index, _id) in
processing order is written and later ones are skipped.

Lines become rows first, so that each is parsed once, by compiled code.  The
parsed lines of a run are read several times; jobs write them once and hand
them to the steps below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions import json as J
from netlens.functions.timefmt import ISO_T_ONLY, iso_instant


def batch_lines(batches: DataFrame) -> DataFrame:
    """Every non-blank line of every batch: numbered, parsed, judged and with its envelope fields.

    ``location`` is the folder YYYY/MM/DD/HH of the UTC arrival hour.
    """
    place = F.date_format("arrival_ts", "yyyy/MM/dd/HH").alias("location")
    lines = (batches.select("batch_id", "arrival_ts", place, F.posexplode(F.split(J.strip_ws(F.col("body")), "\n")).alias("at", "raw"))
             .select("batch_id", "arrival_ts", "location", (F.col("at") + 1).cast("int").alias("line_no"), J.strip_ws(F.col("raw")).alias("line"))
             .where("line != ''").withColumn("_v", J.json_object(F.col("line"))))
    v = F.col("_v")
    texts = (J.jtype(v, "_index") == "STRING") & (J.jtype(v, "_id") == "STRING")
    fields = {
        "_index": J.jstr(v, "_index"),
        "_id": J.jstr(v, "_id"),
        "source_timestamp": J.jstr(v, "_source", "@timestamp"),
        "trace_id": J.jstr(v, "_source", "trace_id"),
        "message": J.jstr(v, "_source", "message"),
    }
    lines = lines.withColumn("valid", F.coalesce(v.isNotNull() & texts & J.is_json_object(v, "_source"), F.lit(False)))
    return lines.select("batch_id", "arrival_ts", "location", "line_no", "line", "valid",
                        *[F.when(F.col("valid"), c).alias(k) for k, c in fields.items()])


def batch_verdicts(batches: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """One row per batch: received, ok, error ('empty' or 'invalid'), error_line, location."""
    lines = batch_lines(batches) if lines is None else lines
    counts = lines.groupBy("batch_id").agg(F.count("*").cast("int").alias("received"), F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("error_line"))
    judged = (batches.select("batch_id", F.date_format("arrival_ts", "yyyy/MM/dd/HH").alias("location"))
              .join(counts, "batch_id", "left").fillna(0, ["received"]))
    error = F.when(F.col("received") == 0, F.lit("empty")).when(F.col("error_line").isNotNull(), F.lit("invalid"))
    return judged.select("batch_id", "location", "received", error.isNull().alias("ok"), error.alias("error"), "error_line")


def accepted_documents(lines: DataFrame) -> DataFrame:
    """The lines of batches without an invalid line."""
    rejected = lines.where(~F.col("valid")).select("batch_id").distinct()
    return lines.where("valid").join(rejected, "batch_id", "left_anti")


def written_documents(lines: DataFrame) -> DataFrame:
    """The first line of each (_index, _id) among accepted batches: the lines landed.

    ``min`` over (arrival_ts, batch_id, line_no, ...) is combined map-side,
    so a key repeated a million times costs one partial row per task.
    """
    docs = accepted_documents(lines)
    order = F.struct("arrival_ts", "batch_id", "line_no", "line", "location", "source_timestamp")
    return (docs.groupBy("_index", "_id").agg(F.min(order).alias("w"))
            .select("w.batch_id", "w.line_no", "_index", "_id", "w.line", "w.location", "w.arrival_ts", "w.source_timestamp"))


def receipts(verdicts: DataFrame, written: DataFrame) -> DataFrame:
    """One receipt per batch: ok, error, counts and landing folder."""
    per_batch = written.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_w"))
    r = verdicts.join(per_batch, "batch_id", "left")
    written_n = F.when(F.col("ok"), F.coalesce(F.col("_w"), F.lit(0))).otherwise(F.lit(0))
    return r.select(
        "batch_id", "ok", "error", "error_line",
        F.col("received").cast("int"),
        written_n.cast("int").alias("written"),
        F.when(F.col("ok"), F.col("received") - written_n).otherwise(F.lit(0)).cast("int").alias("skipped"),
        F.when(written_n > 0, F.col("location")).alias("location"))


def duplicate_report(lines: DataFrame) -> DataFrame:
    """Keys sent on more than one valid line of accepted batches."""
    docs = accepted_documents(lines)
    order = F.struct("arrival_ts", "batch_id", "line_no")
    return (docs.groupBy("_index", "_id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.min(order)["batch_id"].alias("first_batch_id"),
                 F.max(order)["batch_id"].alias("last_batch_id"),
                 F.countDistinct("line").alias("distinct_contents"))
            .where(F.col("occurrences") > 1))


# ---------------------------------------------------------------- cursors

def last_cursor(updates: DataFrame) -> DataFrame:
    """The value of each stream's last write (largest seq), unvalidated."""
    return (updates.groupBy("stream")
            .agg(F.max_by("last_ingested_iso", "seq").alias("last_ingested_iso"),
                 F.count(F.lit(1)).alias("updates")))


def cursor_audit(updates: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Backward moves and invalid values per stream, in seq order.

    A valid update moves backward if its instant is earlier than that of the
    valid update before it. That one is found by a blocked scan: a window over
    the last instants of (stream, seq block) plus a window inside each block,
    so one busy stream never lands whole in one task.
    """
    u = (updates.withColumn("inst", iso_instant(F.col("last_ingested_iso"), ISO_T_ONLY))
         .withColumn("blk", F.floor(F.col("seq") / block)))
    last_valid = F.max_by("inst", F.when(F.col("inst").isNotNull(), F.col("seq")))
    blocks = (u.groupBy("stream", "blk").agg(last_valid.alias("ends_at"))
              .withColumn("before", F.last("ends_at", ignorenulls=True).over(_w_prefix(["stream"], "blk"))))
    inner = F.last("inst", ignorenulls=True).over(_w_prefix(["stream", "blk"], "seq"))
    scanned = (u.withColumn("inner_before", inner)
               .join(blocks.select("stream", "blk", "before"), ["stream", "blk"]))
    previous = F.coalesce("inner_before", "before")
    return (scanned.groupBy("stream")
            .agg(F.count(F.lit(1)).alias("updates"),
                 F.count_if(F.col("inst").isNull()).alias("invalid_values"),
                 F.count_if(F.col("inst") < previous).alias("backward_moves"),
                 last_valid.alias("latest_instant")))


def cursor_lag(written: DataFrame, updates: DataFrame) -> DataFrame:
    """Per document stream, how far its cursor is behind the landed documents.

    ``after_cursor`` counts the documents that a reader which resumes at the
    cursor still has to fetch: all dated ones if the last written cursor isn't a
    valid time. A cursor ahead of all documents has a negative lag.
    """
    cursors = last_cursor(updates).select(F.col("stream").alias("name"), iso_instant(F.col("last_ingested_iso"), ISO_T_ONLY).alias("cursor"))
    # Counted per instant first, so that a busy stream is small when it meets its cursor.
    times = (written.select(F.col("_index").alias("name"), iso_instant(F.col("source_timestamp"), ISO_T_ONLY).alias("time"))
             .groupBy("name", "time").agg(F.count("*").alias("n")))
    joined = cursors.join(times, "name", "full")
    later = F.col("time").isNotNull() & (F.col("cursor").isNull() | (F.col("time") > F.col("cursor")))
    some = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    counts = joined.groupBy("name").agg(
        some(F.lit(True)).alias("documents"), some(F.col("time").isNull()).alias("undated"), some(later).alias("after_cursor"),
        F.max("cursor").alias("cursor"), F.max("time").alias("latest_document"))
    return counts.withColumn("lag_seconds", (F.unix_micros("latest_document") - F.unix_micros("cursor")) / F.lit(1e6))


def _w_prefix(keys, order):
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

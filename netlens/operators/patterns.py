"""Kinds of log messages: texts that differ in nothing but words with digits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def message_pattern(msg: Column) -> Column:
    """The message in lower case, '#' for each word with a digit, words parted by one space."""
    words = F.trim(F.regexp_replace(F.lower(msg), r"[ \t\r\n]+", " "))
    return F.regexp_replace(words, "[^ ]*[0-9][^ ]*", "#")


def first_seen_patterns(parsed: DataFrame) -> DataFrame:
    """Each router's message patterns with its first log of each, and whether another router sent it before."""
    named = parsed.where("msg is not null").select("router_id", message_pattern(F.col("msg")).alias("pattern"), "event_time", "log_id", "msg")
    log = F.when(F.col("event_time").isNotNull(), F.struct("event_time", "log_id", "msg"))
    firsts = named.groupBy("router_id", "pattern").agg(F.min(log).alias("first"), F.count("*").alias("logs"))
    # One row per router by now. Only another router can be earlier than a router's own first log.
    earliest = F.min("first.event_time").over(Window.partitionBy("pattern"))
    return firsts.select("router_id", "pattern", F.col("first.log_id").alias("first_log_id"), F.col("first.event_time").alias("first_seen"),
                         F.col("first.msg").alias("message"), "logs", (earliest < F.col("first.event_time")).alias("known_elsewhere"))

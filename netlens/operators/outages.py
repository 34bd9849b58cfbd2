"""Outages: fault logs connected by a shared router or peer within a short time.

Logs are first counted by router, peer and time slot. All logs of a slot are close
enough to be linked, so slots, not logs, are chained and connected. A router with a
third of all logs adds one row per slot and peer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.sources.kept import keep


def connected(links: DataFrame) -> DataFrame:
    """(node, part) for every node of ``links`` (a, b); nodes that links connect have the same part.

    In each round every part joins the smallest part it is linked with, until no
    link leads to another part. Rounds are written, so a lost executor costs one.
    """
    parts = keep(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("part", F.col("node")), "parts")
    links = keep(links.where("a <> b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joins = keep(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).select(F.col("a").alias("part"), "to"), "joins")
        parts = keep(parts.join(joins, "part", "left").select("node", F.coalesce("to", "part").alias("part")), "parts")
        a, b = (joins.select(F.col("part").alias(end), F.col("to").alias(f"{end}_to")) for end in "ab")
        links = keep(links.join(a, "a").join(b, "b").where("a_to <> b_to")
                     .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "links")
    return parts


def chains(slots: DataFrame, key: str, within_s: int) -> DataFrame:
    """(key, slot, <key>_chain): slots of a key whose logs follow each other within ``within_s``, under one name."""
    times = slots.where(F.col(key).isNotNull()).groupBy(key, "slot").agg(F.min("first.at").alias("from"), F.max("ended_at").alias("to"))
    w = Window.partitionBy(key).orderBy("slot")
    gap = F.unix_micros("from") - F.unix_micros(F.lag("to").over(w))
    start = F.when(gap.isNull() | (gap > within_s * 1_000_000), F.col("slot"))
    times = times.withColumn("start", start).withColumn("start", F.last("start", ignorenulls=True).over(w))
    return times.select(key, "slot", F.concat_ws(" ", F.lit(key), "start", key).alias(f"{key}_chain"))


def outages(faults: DataFrame, within_s: int = 120) -> DataFrame:
    """One row per outage: where and when it began, how long it lasted, and what it touched.

    Logs without a router and a peer, or without a time, are outages of their own.
    """
    filled = lambda c: F.when((F.col(c) != "") & F.col("event_time").isNotNull(), F.col(c))
    slot = F.floor(F.unix_micros("event_time") / (within_s * 1_000_000))
    rows = faults.withColumns({"router": filled("router_id"), "peer": filled("peer_ip"), "slot": slot})
    rows = rows.withColumn("alone", F.when(F.col("router").isNull() & F.col("peer").isNull(), F.col("log_id")))
    slots = keep(rows.groupBy("router_id", "peer_ip", "router", "peer", "slot", "alone").agg(
        F.min(F.struct(F.col("event_time").alias("at"), "log_id", "router_id")).alias("first"), F.max("event_time").alias("ended_at"),
        F.count("*").alias("logs"), F.collect_set("event_type").alias("types")), "fault-slots")
    placed = slots.join(chains(slots, "router", within_s), ["router", "slot"], "left").join(chains(slots, "peer", within_s), ["peer", "slot"], "left")
    placed = keep(placed.withColumn("node", F.coalesce("router_chain", "peer_chain", F.concat(F.lit("log "), "alone"))), "placed-slots")
    parts = connected(placed.where("router_chain is not null and peer_chain is not null").select(F.col("router_chain").alias("a"), F.col("peer_chain").alias("b")))
    whole = placed.join(parts, "node", "left").groupBy(F.coalesce("part", "node").alias("part")).agg(
        F.min("first").alias("first"), F.max("ended_at").alias("ended_at"), F.sum("logs").alias("logs"),
        F.array_sort(F.collect_set("router_id")).alias("routers"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("event_types"),
        F.countDistinct(F.when(F.col("peer_ip") != "", F.col("peer_ip"))).alias("peers"))
    return whole.select(F.col("first.log_id").alias("root_log_id"), F.col("first.router_id").alias("root_router"), F.col("first.at").alias("started_at"),
                        "ended_at", "logs", "routers", "event_types", "peers")

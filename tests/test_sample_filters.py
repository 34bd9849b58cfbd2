"""Time and metric filters of alert jobs: what reaches the scan, and that no rule loses samples to them."""

import os
from dataclasses import replace

from netlens.operators import alerts as A
from netlens.operators import timeseries as TS
from netlens.plans import alerts
from netlens.streaming.alerts import AlertStream

TICKS = TS.Ticks("2026-02-02T09:20:00Z", "2026-02-02T09:40:00Z", 60)


def test_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    samples = alerts.read_samples(spark, sf001, TS.Ticks(), A.metrics_of([A.RULES_BY_NAME["CPUUtilizationHigh"]]))
    plan = samples._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters:")[1].split("]")[0]
    assert "GreaterThan(ts" in pushed and "LessThanOrEqual(ts" in pushed and "hrProcessorLoad" in pushed


def test_rate_of_any_metric(spark, sf001):
    assert alerts.source(spark, sf001).rate("ifHCInOctets", 300).where("value > 0").count() > 0


def test_streamed_rule_with_a_long_range_equals_batch(spark, sf001, scratch):
    rule = replace(A.RULES_BY_NAME["InterfaceFlapping"], condition=A.flapping(0, 600), hold_s=60, range_s=600)
    raw = spark.read.parquet(os.path.join(sf001, "samples.parquet")).where("metric = 'ifOperStatus'")
    stream = AlertStream(spark, scratch, TICKS, 60, [rule])
    for epoch, (low, high) in enumerate([("09:00", "09:30"), ("09:30", "12:00")]):
        stream.process(raw.where(f"ts >= '2026-02-02 {low}:00' and ts < '2026-02-02 {high}:00'"), epoch)
    got = stream.state.read("alerts").select("eval_ts", "labels", "value", "state")
    want = A.evaluate_rules(A.SampleSource(TS.normalize_samples(raw), TICKS), [rule]).select("eval_ts", "labels", "value", "state")
    assert want.count() > 0 and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_availability_lists_devices_without_recent_samples(spark, sf001, scratch):
    up = spark.read.parquet(os.path.join(sf001, "samples.parquet")).where("metric = 'up'")
    # A made-up device that was last seen a day earlier.
    old = up.limit(1).selectExpr("ts - interval 1 day as ts", "metric", "kind", "array(named_struct('name', 'instance', 'value', 'gone'), named_struct('name', 'job', 'value', 'snmp')) as labels", "value")
    up.unionByName(old).write.parquet(os.path.join(scratch, "samples.parquet"))
    row = alerts.device_availability(spark, scratch).where("instance = 'gone'").first()
    assert (row["up_ticks"], row["down_ticks"], row["absent_ticks"], row["availability"]) == (0, 0, 241, None)

"""The hourly anomaly report against NumPy, its exact cut, and the files it writes."""

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from netlens.operators.hourly_model import weighted_clusters, weighted_quantile
from netlens.plans import anomaly as jobs
from netlens.sinks.files import write_anomalies
from netlens.sources.logs import scan_log_index


def numpy_report(features):
    """(hour, log_id) -> (cluster, distance) of the outliers of every hour."""
    hours = defaultdict(list)
    for r in features:
        hours[r["hour_start"]].append(r)
    found = {}
    for hour, rows in hours.items():
        x = np.array([[float(r[c]) for c in jobs.A.FEATURES] for r in rows])
        if len({tuple(v) for v in x}) < 2:
            continue
        x = x - x.mean(0)
        axes = np.linalg.eigh(x.T @ x / len(x))[1][:, :-3:-1]
        points = x @ (axes * np.sign(axes[np.abs(axes).argmax(0), [0, 1]]))
        a, b = points[:, 0].min(), points[:, 0].max()
        centres = np.array([[a, 0], [(a + b) / 2, 0], [b, 0]])
        away = lambda: np.sqrt(((points[:, None] - centres) ** 2).sum(2))
        for _ in range(20):
            near, old = away().argmin(1), centres.copy()
            for c in set(near):
                centres[c] = points[near == c].mean(0)
            if np.sqrt(((centres - old) ** 2).sum(1)).max() <= 1e-4:
                break
        distance = away().min(1)
        cut = np.sort(distance)[-(-95 * len(rows) // 100) - 1]
        # Rounding must not split logs with equal features.
        for r, c, d in zip(rows, away().argmin(1), distance):
            if d > cut + 1e-5:
                found[hour, r["log_id"]] = (c, d)
    return found


def check(spark, folder):
    features = jobs.log_features(scan_log_index(spark, folder)).collect()
    want, rows = numpy_report(features), {r["log_id"]: r for r in features}
    groups = defaultdict(list)
    for hour, log_id in want:
        r = rows[log_id]
        groups[hour, r["peer_ip"], r["router_id"], r["event_type"], r["message"]].append((r["event_time"], log_id))
    first = {min(group)[1] for group in groups.values()}
    got = jobs.hourly_anomaly_report(spark, folder).collect()
    assert {r["log_id"] for r in got} == first and len(got) == len(first) > 0
    for r in got:
        cluster, distance = want[r["hour_start"], r["log_id"]]
        assert r["cluster"] == cluster and abs(r["distance"] - distance) < 1e-5 * (1 + distance)


def test_report_equals_numpy_on_every_hour(spark):
    check(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_report_of_odd_logs(spark, odd):
    check(spark, odd)


def test_cut_is_exact_over_many_parts(spark):
    values = [(g, float(v % 500), 1 + v % 7) for g in ("a", "b") for v in range(3000)] + [("c", 1.0, 1), ("d", 2.0, 95), ("d", 3.0, 5)]
    found = weighted_quantile(spark.createDataFrame(values, "hour_start string, distance double, n bigint").repartition(9), 95)
    want = {}
    for g in "abcd":
        rows = sorted(v for group, v, n in values if group == g for _ in range(n))
        want[g] = rows[-(-95 * len(rows) // 100) - 1]
    assert {r["hour_start"]: r["cut"] for r in found.collect()} == want


def test_centre_without_points_stays(spark):
    points = spark.createDataFrame([(0.0, 0.0, 3), (10.0, 0.0, 1)], "pca_x double, pca_y double, n bigint").withColumn("hour_start", F.timestamp_seconds(F.lit(0)))
    (centres,) = weighted_clusters(points).values()
    assert centres == [(0.0, 0.0), (5.0, 0.0), (10.0, 0.0)]


def test_hour_that_becomes_quiet_is_emptied(spark, scratch):
    hour = lambda h: F.timestamp_seconds(F.lit(h * 3600))
    rows = spark.range(2).select("id", hour(1).alias("hour_start")).union(spark.range(1).select("id", hour(2))).union(spark.range(3).select("id", hour(5)))
    write_anomalies(rows, scratch + "/report")
    count = lambda: {r["hour"]: r["count"] for r in spark.read.schema("id bigint, hour string").json(scratch + "/report").groupBy("hour").count().collect()}
    assert count() == {"1970-01-01-01": 2, "1970-01-01-02": 1, "1970-01-01-05": 3}
    covered = spark.range(1, 3).select(F.timestamp_seconds(F.col("id") * 3600).alias("hour_start"))
    write_anomalies(rows.where(F.hour("hour_start") == 2), scratch + "/report", covered)
    assert count() == {"1970-01-01-02": 1, "1970-01-01-05": 3}

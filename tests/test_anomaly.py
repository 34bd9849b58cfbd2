"""Per-hour PCA, k-means and the quantile cut against NumPy and brute force."""

import numpy as np
from pyspark.sql import functions as F

from netlens.operators import anomaly as A
from netlens.plans.anomaly import log_features
from netlens.sources.logs import scan_log_index


def test_pca_matches_numpy(spark, sf001):
    feats = log_features(scan_log_index(spark, sf001)).select("log_id", "hour_start", *A.FEATURES)
    got = A.hourly_pca(feats).select("log_id", "hour_start", "pca_x", "pca_y").toPandas()
    pdf = feats.toPandas()
    hour = got["hour_start"].value_counts().index[0]
    part = pdf[pdf["hour_start"] == hour].sort_values("log_id")
    x = part[A.FEATURES].astype(float).to_numpy()
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False, bias=True))
    order = np.argsort(vals)[::-1]
    for c, col in enumerate(["pca_x", "pca_y"]):
        v = vecs[:, order[c]]
        v = v if v[np.argmax(np.abs(v))] >= 0 else -v
        want = xc @ v
        have = got[got["hour_start"] == hour].sort_values("log_id")[col].to_numpy()
        assert np.allclose(have, want, rtol=1e-6, atol=1e-3 * max(1.0, np.abs(want).max()) * 1e-6)


def test_single_row_hour_gives_no_vector(spark):
    df = spark.createDataFrame([(1, "2026-02-02T10:00:00Z", 5, 5, 5, 5, 5, 5), (2, "2026-02-02T10:00:00Z", 5, 5, 5, 5, 5, 5)],
                               "log_id long, h string, ip_int long, router_id_hash int, event_type_hash int, "
                               "severity_score int, message_length int, keyword_flag int") \
        .withColumn("hour_start", F.to_timestamp("h"))
    assert A.hourly_pca(df).count() == 0


def test_kmeans_separates_clusters(spark):
    rows = [(i, 0.0 + (i % 3) * 0.1, 0.0) for i in range(30)] + [(100 + i, 50.0 + (i % 2) * 0.1, 50.0) for i in range(30)] \
        + [(200 + i, -40.0, 60.0 + (i % 4) * 0.1) for i in range(30)]
    pts = spark.createDataFrame(rows, "log_id long, pca_x double, pca_y double").withColumn(
        "hour_start", F.to_timestamp(F.lit("2026-02-02T10:00:00Z")))
    assigned, centres = A.hourly_kmeans(pts, 3, 42)
    groups = assigned.groupBy("cluster").agg(F.min("log_id").alias("lo"), F.max("log_id").alias("hi")).collect()
    spans = sorted((g["lo"], g["hi"]) for g in groups)
    assert spans == [(0, 29), (100, 129), (200, 229)]
    assert assigned.agg(F.max("distance")).first()[0] < 1.0


def test_quantile_cut_and_dedupe(spark):
    rows = [(i, float(i), "p", "r", "e", "m") for i in range(100)] + [(200, 500.0, "p", "r", "e", "m"),
                                                                     (201, 500.0, "q", "r", "e", "m")]
    df = spark.createDataFrame(rows, "log_id long, distance double, peer_ip string, router_id string, "
                                     "event_type string, message string") \
        .withColumn("hour_start", F.to_timestamp(F.lit("2026-02-02T10:00:00Z"))) \
        .withColumn("event_time", F.col("hour_start")).withColumn("doc_timestamp", F.lit("t")) \
        .withColumn("host", F.lit(None).cast("string")).withColumn("pca_x", F.lit(0.0)) \
        .withColumn("pca_y", F.lit(0.0)).withColumn("cluster", F.lit(0))
    out = A.quantile_outliers(df)
    assert out.count() in (5, 6, 7)
    ded = {(r["peer_ip"], r["log_id"]) for r in A.dedupe_anomalies(out).collect()}
    assert ("q", 201) in ded and sum(1 for p, _ in ded if p == "p") == 1
    same = df.withColumn("distance", F.lit(3.0))
    assert A.quantile_outliers(same).count() == 0


def test_scored_points_are_not_parsed_or_gathered_again(spark):
    from netlens.operators import logs as L
    from netlens.plans.anomaly import score_fixed_centres

    # Made-up logs of one hour; the last message is far longer than the others.
    rows = [(i, "2026-02-02T10:00:00Z", '{"hostname":"r1","severity_num":2,"msg":"' + "m" * (500 if i == 99 else 50) + '"}') for i in range(100)]
    logs = spark.createDataFrame(rows, "log_id long, doc_timestamp string, message string").selectExpr(
        "*", "string(null) as host", "string(null) as value", "array('t') as tags")
    points = L.fill_missing(L.parse_index_logs(logs)).withColumn("pca_x", F.col("message_length") / 10.0) \
        .withColumn("pca_y", F.col("severity_score").cast("double"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = score_fixed_centres(points)
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert [(r["log_id"], r["cluster"], r["distance"]) for r in out.collect()] == [(99, 2, (30.0**2 + 4.0**2) ** 0.5)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan and "parseJson" not in plan

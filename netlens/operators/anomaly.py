"""Hourly anomaly detection: features, per-hour PCA, k-means and quantile cut.

Every step is a distributed aggregation keyed by hour.  Only model
parameters (per-hour means, 6x6 covariances and k-means centres, a few rows
per hour) are small enough to be solved per group or to reach the driver;
the log rows themselves never leave the executors.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netlens.functions.encode import ipv4_to_int, md5_bucket

FEATURES = ["ip_int", "router_id_hash", "event_type_hash", "severity_score",
            "message_length", "keyword_flag"]


def feature_matrix(parsed: DataFrame, standardize: bool = False) -> DataFrame:
    """The six numeric model inputs of filled, parsed logs (no scaling)."""
    return (parsed
            .withColumn("ip_int", ipv4_to_int(F.col("peer_ip")))
            .withColumn("router_id_hash", md5_bucket(F.col("router_id"), 100000))
            .withColumn("event_type_hash", md5_bucket(F.col("event_type"), 100))
            .withColumn("keyword_flag", F.col("has_keyword_error").cast("int")))


# ---------------------------------------------------------------- PCA

def _pairs(n):
    return [(i, j) for i in range(n) for j in range(i, n)]


def hourly_covariance(features: DataFrame, by: str = "hour_start", cols=FEATURES) -> DataFrame:
    """One row per group: row count, means, pairwise population covariances.

    ``covar_pop`` merges partial co-moments, so this is one numerically
    stable pass with map-side partial aggregation.  ``varies`` is true when
    the group holds at least two distinct feature rows.
    """
    d = [F.col(c).cast("double") for c in cols]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(d[i]).alias(f"m{i}") for i in range(len(cols))]
    aggs += [F.covar_pop(d[i], d[j]).alias(f"c{i}_{j}") for i, j in _pairs(len(cols))]
    aggs += [(F.min(d[i]) != F.max(d[i])).alias(f"v{i}") for i in range(len(cols))]
    cov = features.groupBy(by).agg(*aggs)
    varies = None
    for i in range(len(cols)):
        varies = F.col(f"v{i}") if varies is None else (varies | F.col(f"v{i}"))
    return cov.withColumn("varies", varies).drop(*[f"v{i}" for i in range(len(cols))])


def _unit_axes(cov: np.ndarray, k: int) -> list[list[float]]:
    """Top-k unit eigenvectors of a symmetric matrix, largest loading positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    axes = []
    for c in range(k):
        vec = vecs[:, order[c]]
        vec = vec if vec[np.argmax(np.abs(vec))] >= 0 else -vec
        axes.append([float(x) for x in vec])
    return axes


def principal_axes(cov: DataFrame, by: str = "hour_start", n_features: int = len(FEATURES)) -> DataFrame:
    """First two unit eigenvectors and the means, one row per group.

    ``cov`` holds only model parameters (means and 21 covariances per
    group), so it is solved on the driver with numpy and handed back as a
    small DataFrame; the log rows stay distributed.
    """
    spark = cov.sparkSession
    pairs = _pairs(n_features)
    rows = []
    for r in cov.where(F.col("varies")).collect():
        m = np.zeros((n_features, n_features))
        for i, j in pairs:
            m[i, j] = m[j, i] = r[f"c{i}_{j}"]
        pc1, pc2 = _unit_axes(m, 2)
        rows.append([r[by], pc1, pc2] + [float(r[f"m{i}"]) for i in range(n_features)])
    schema = T.StructType([T.StructField("hour_key", cov.schema[by].dataType),
                           T.StructField("pc1", T.ArrayType(T.DoubleType())),
                           T.StructField("pc2", T.ArrayType(T.DoubleType()))] +
                          [T.StructField(f"m{i}", T.DoubleType()) for i in range(n_features)])
    return spark.createDataFrame(rows, schema)


def project(features: DataFrame, axes: DataFrame, by: str = "hour_start", cols=FEATURES) -> DataFrame:
    """Centre each row on its group's mean and project onto the two axes."""
    j = features.join(axes, features[by] == axes["hour_key"], "inner").drop("hour_key")
    x = None
    y = None
    for i, c in enumerate(cols):
        centred = F.col(c).cast("double") - F.col(f"m{i}")
        tx = centred * F.col("pc1")[i]
        ty = centred * F.col("pc2")[i]
        x = tx if x is None else x + tx
        y = ty if y is None else y + ty
    return (j.withColumn("pca_x", x).withColumn("pca_y", y)
            .drop("pc1", "pc2", *[f"m{i}" for i in range(len(cols))]))


def hourly_pca(features: DataFrame, by: str = "hour_start") -> DataFrame:
    """Per-group 2-D PCA projection; groups with one distinct row give nothing."""
    axes = principal_axes(hourly_covariance(features, by), by)
    return project(features, axes, by)


# ---------------------------------------------------------------- k-means

def _sqdist(x, y, cx, cy):
    return (x - cx) * (x - cx) + (y - cy) * (y - cy)


def assign_nearest(df: DataFrame, k: int) -> DataFrame:
    """Nearest of the centres held in columns cx0, cy0, ... (ties to the lower number).

    Adds ``cluster`` and ``distance`` (Euclidean) and drops the centre columns.
    """
    d = F.array(*[_sqdist(F.col("pca_x"), F.col("pca_y"), F.col(f"cx{c}"), F.col(f"cy{c}")) for c in range(k)])
    out = (df.withColumn("_d", d)
           .withColumn("_best", F.array_min("_d"))
           .withColumn("cluster", (F.array_position(F.col("_d"), F.col("_best")) - 1).cast("int"))
           .withColumn("distance", F.sqrt("_best")))
    return out.drop("_d", "_best", *[f"cx{c}" for c in range(k)], *[f"cy{c}" for c in range(k)])


def nearest_centre(points: DataFrame, centres: DataFrame, k: int, by: str = "hour_start") -> DataFrame:
    """Join each point to its group's centres (one small row per group) and assign."""
    return assign_nearest(points.join(centres, by, "inner"), k)


def fixed_centres(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """Score points against the same fixed centres, numbered in list order."""
    cols = {}
    for c, (x, y) in enumerate(centres):
        cols[f"cx{c}"] = F.lit(float(x))
        cols[f"cy{c}"] = F.lit(float(y))
    return assign_nearest(points.withColumns(cols), len(centres))


def _initial_centres(points: DataFrame, k: int, seed: int, by: str) -> DataFrame:
    """Seeded farthest-first start: a hash-chosen first point, then the farthest.

    Each step's centres (one row per group) are brought back as model
    parameters before the next step, so no step re-derives the previous ones.
    """
    spark = points.sparkSession
    pt = F.struct(F.col("pca_x").alias("x"), F.col("pca_y").alias("y"))
    rank = F.xxhash64(F.col("log_id"), F.lit(seed))
    key_type = points.schema[by].dataType
    first = points.groupBy(by).agg(F.min_by(pt, rank).alias("p0")) \
        .select(by, F.col("p0.x").alias("cx0"), F.col("p0.y").alias("cy0"))
    cents = first
    for c in range(1, k):
        rows = [tuple(r) for r in cents.collect()]
        fields = [T.StructField(by, key_type)] + [T.StructField(f"c{a}{i}", T.DoubleType())
                                                  for i in range(c) for a in "xy"]
        known = spark.createDataFrame(rows, T.StructType(fields))
        j = points.join(known, by)
        mind = None
        for i in range(c):
            d = _sqdist(F.col("pca_x"), F.col("pca_y"), F.col(f"cx{i}"), F.col(f"cy{i}"))
            mind = d if mind is None else F.least(mind, d)
        far = j.groupBy(by).agg(F.max_by(pt, F.struct(mind, -rank)).alias("p"))
        cents = known.join(far.select(by, F.col("p.x").alias(f"cx{c}"), F.col("p.y").alias(f"cy{c}")), by)
    return cents


def hourly_kmeans(points: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 20,
                  tol: float = 1e-4, by: str = "hour_start") -> tuple[DataFrame, DataFrame]:
    """Lloyd's k-means fitted separately for every group, all groups at once.

    Each iteration is one pass over the (cached) points: assign, then a
    partial-aggregated average per (group, cluster).  The new centres, k
    rows per group, come back to the driver as model parameters, which
    keeps the lineage short.  A group stops once no centre of it moves more
    than ``tol`` relative to its coordinates' magnitude, and only groups
    still moving are iterated, so each group's result does not depend on
    which other groups run with it.  Returns (assigned points, centres).
    """
    spark = points.sparkSession
    pts = points.select("log_id", by, "pca_x", "pca_y").persist()
    centres_df = _initial_centres(pts, k, seed, by)
    centres = {r[by]: [(r[f"cx{c}"], r[f"cy{c}"]) for c in range(k)] for r in centres_df.collect()}
    key_type = points.schema[by].dataType
    schema = T.StructType([T.StructField(by, key_type)] +
                          [T.StructField(f"c{a}{c}", T.DoubleType()) for c in range(k) for a in "xy"])

    def to_df(cdict):
        rows = []
        for key, cs in cdict.items():
            row = [key]
            for (x, y) in cs:
                row += [x, y]
            rows.append(row)
        cols = [by] + [f"c{a}{c}" for c in range(k) for a in "xy"]
        return spark.createDataFrame(rows, schema).select(*cols)

    active = set(centres)
    for _ in range(max_iter):
        if not active:
            break
        moving = {key: cs for key, cs in centres.items() if key in active}
        assigned = nearest_centre(pts, to_df(moving), k, by)
        means = (assigned.groupBy(by, "cluster")
                 .agg(F.avg("pca_x").alias("mx"), F.avg("pca_y").alias("my")).collect())
        new = {key: list(cs) for key, cs in moving.items()}
        for r in means:
            new[r[by]][r["cluster"]] = (r["mx"], r["my"])
        for key, cs in new.items():
            shift, scale = 0.0, 1.0
            for (a, b), (c, d) in zip(cs, centres[key]):
                shift = max(shift, math.hypot(a - c, b - d))
                scale = max(scale, abs(a), abs(b))
            centres[key] = cs
            if shift <= tol * scale:
                active.discard(key)
    pts.unpersist()
    final = to_df(centres)
    return nearest_centre(points, final, k, by), final


# ---------------------------------------------------------------- outliers

def quantile_outliers(scored: DataFrame, q: float = 0.95, accuracy: int = 10000,
                      by: str = "hour_start") -> DataFrame:
    """Rows strictly above their group's q-quantile of distance.

    ``percentile_approx`` is a mergeable sketch, so the cut is one
    partial-aggregated pass; all-equal distances keep nothing.  The cuts, one
    row per group, go to the rows: a large group is not gathered in one task.
    """
    cut = scored.groupBy(by).agg(F.percentile_approx("distance", q, accuracy).alias("_q"))
    return scored.join(F.broadcast(cut), by).where(F.col("distance") > F.col("_q")).drop("_q")


ANOMALY_COLUMNS = ["log_id", "hour_start", "pca_x", "pca_y", "cluster", "distance", "peer_ip",
                   "router_id", "event_type", "timestamp", "message", "host"]


def dedupe_anomalies(outliers: DataFrame, by: str = "hour_start") -> DataFrame:
    """First outlier per group and (peer_ip, router_id, event_type, message).

    Earliest event time, then smallest log_id, wins; null keys are equal.
    ``min`` over a struct is a partial aggregation, so a hot key is combined
    map-side instead of landing whole in one task.
    """
    payload = F.struct(F.col("event_time"), F.col("log_id"), F.col("pca_x"), F.col("pca_y"),
                       F.col("cluster"), F.col("distance"), F.col("doc_timestamp").alias("timestamp"),
                       F.col("host"))
    first = (outliers.groupBy(by, "peer_ip", "router_id", "event_type", "message")
             .agg(F.min(payload).alias("_w")))
    return first.select(F.col("_w.log_id").alias("log_id"), by, "_w.pca_x", "_w.pca_y", "_w.cluster",
                        "_w.distance", "peer_ip", "router_id", "event_type", "_w.timestamp",
                        "message", "_w.host")

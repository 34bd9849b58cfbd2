"""Hourly anomaly jobs over the log index: vectors, clusters and outliers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.operators import anomaly as A
from netlens.operators import logs as L
from netlens.operators.hourly_model import outliers
from netlens.session import apply_job_settings
from netlens.sinks.files import write_anomalies
from netlens.sources.kept import keep
from netlens.sources.logs import scan_log_index

CONTEXT = ["event_time", "doc_timestamp", "message", "host", "peer_ip", "router_id", "event_type"]


def log_features(logs: DataFrame) -> DataFrame:
    """Parsed, null-filled logs with the six model features."""
    return A.feature_matrix(L.fill_missing(L.parse_index_logs(logs)))


def vectors_with_context(logs: DataFrame) -> DataFrame:
    """Per-hour 2-D PCA vectors carrying log_id and the report context.

    The parsed features feed two passes (covariances, then projection), so
    they are persisted once rather than parsing every payload twice.
    """
    feats = log_features(logs).select("log_id", "hour_start", *A.FEATURES, *CONTEXT)
    return A.hourly_pca(feats.persist(StorageLevel.MEMORY_AND_DISK))


def hourly_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indexed log's features projected onto its hour's two principal axes.

    ``netlens.sinks.files.write_vectors`` stores them partitioned by hour.
    """
    apply_job_settings(spark)
    v = vectors_with_context(scan_log_index(spark, data_dir))
    return v.select("log_id", "hour_start", "ip_int", "router_id_hash", "event_type_hash",
                    "pca_x", "pca_y")


def kmeans_hourly_clusters(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Each hour's 2-D vectors clustered by seeded k-means, with centre distance."""
    apply_job_settings(spark)
    v = vectors_with_context(scan_log_index(spark, data_dir))
    assigned, _ = A.hourly_kmeans(v.select("log_id", "hour_start", "pca_x", "pca_y"), k, seed)
    return assigned.select("log_id", "hour_start", "pca_x", "pca_y", "cluster", "distance")


def anomalies_from_scored(scored: DataFrame, q: float = 0.95) -> DataFrame:
    """Quantile cut per hour, then one report row per repeated event."""
    return A.dedupe_anomalies(A.quantile_outliers(scored, q)).select(*A.ANOMALY_COLUMNS)


def detect_hourly_anomalies(logs: DataFrame, k: int = 3, seed: int = 42, q: float = 0.95) -> DataFrame:
    """The whole hourly job on a log DataFrame (batch or one closed window)."""
    v = vectors_with_context(logs).persist()
    assigned, _ = A.hourly_kmeans(v.select("log_id", "hour_start", "pca_x", "pca_y"), k, seed)
    scored = assigned.select("log_id", "cluster", "distance").join(v, "log_id")
    return anomalies_from_scored(scored, q)


def hourly_anomalies(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42,
                     q: float = 0.95) -> DataFrame:
    """Per hour: PCA, k-means, 95th-percentile distance cut, de-duplicated report.

    ``netlens.sinks.files.write_anomalies`` stores the report as JSON lines.
    """
    apply_job_settings(spark)
    return detect_hourly_anomalies(scan_log_index(spark, data_dir), k, seed, q)


def hourly_anomaly_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Each hour's logs beyond the 95th-percentile distance from their centre, one row per repeated event.

    With ``path`` the report is also written there, as JSON per hour.
    """
    apply_job_settings(spark)
    report = report_anomalies(scan_log_index(spark, data_dir))
    if path:
        report = keep(report, "anomaly-report")
        hours = scan_log_index(spark, data_dir).select(F.date_trunc("hour", L.index_event_time(F.col("doc_timestamp"))).alias("hour_start")).distinct()
        write_anomalies(report, path, hours)
    return report


def report_anomalies(logs: DataFrame) -> DataFrame:
    """The anomaly report of all hours in ``logs``."""
    features = log_features(logs).select("log_id", "hour_start", *A.FEATURES, *CONTEXT)
    return A.dedupe_anomalies(outliers(features)).select(*A.ANOMALY_COLUMNS)


# Centres used when scoring coordinates against a fixed model.
DEFAULT_CENTRES = [(5.0, 2.0), (10.0, 4.0), (20.0, 6.0)]


def score_fixed_centres(points: DataFrame, centres=DEFAULT_CENTRES, q: float = 0.95) -> DataFrame:
    """Score 2-D points (with hour and context) against fixed centres and report outliers.

    The scored points are written once: the cut and the report both read them,
    and neither parses the logs again.
    """
    scored = A.fixed_centres(points, centres).select("log_id", "hour_start", "pca_x", "pca_y", "cluster", "distance", *CONTEXT)
    return anomalies_from_scored(keep(scored, "scored-points"), q)

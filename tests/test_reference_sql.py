"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from netlens.plans import alerts, ingest, snmp

TABLES = ["varbinds", "snmp_modules", "metric_catalog", "scrapes", "snmp_targets", "cursor_updates", "samples"]

CASES = [
    (snmp.select_module_oids, snmp.SELECT_MODULE_OIDS_SQL),
    (snmp.match_metrics, snmp.MATCH_METRICS_SQL),
    (snmp.numeric_samples, snmp.NUMERIC_SAMPLES_SQL),
    (snmp.scrape_health, snmp.SCRAPE_HEALTH_SQL),
    (snmp.override_metrics, snmp.OVERRIDE_METRICS_SQL),
    (ingest.stream_cursors, ingest.STREAM_CURSORS_SQL),
    (alerts.series_quality_report, alerts.SERIES_QUALITY_REPORT_SQL),
    (alerts.metric_rollups, alerts.METRIC_ROLLUPS_SQL),
]


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "is_integer") or type(v).__name__ == "Decimal":
        return float(v)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    ref = con.execute(sql)
    cols = [c[0] for c in ref.description]
    want = sorted((tuple(_norm(x) for x in r) for r in ref.fetchall()), key=repr)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in job(spark, d).collect()), key=repr)
    assert got == want

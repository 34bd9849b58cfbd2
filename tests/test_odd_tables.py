"""Every job runs over the small tables with nulls, repeated rows and repeated keys."""

import pytest

from netlens.plans import alerts, anomaly, ingest, logs, snmp
from netlens.streaming import jobs as streams

JOBS = [
    logs.hourly_parsed_logs, logs.preview_logs, logs.log_null_profile, logs.event_type_hourly_counts,
    logs.peer_event_summary, logs.approx_distinct_peers_hourly, logs.export_recent_logs, logs.repair_host,
    logs.normalize_syslog, logs.router_severity_profile, logs.late_datagram_report, logs.plain_message_parse,
    logs.replay_log_records, logs.ecs_flat_rows, anomaly.hourly_vectors, anomaly.kmeans_hourly_clusters, anomaly.hourly_anomalies,
    ingest.ingest_documents, ingest.landed_documents, ingest.parse_ingest_lines, ingest.duplicate_document_report,
    ingest.hourly_landed_counts, ingest.stream_cursors, ingest.cursor_regressions,
    snmp.select_module_oids, snmp.static_index_filter, snmp.dynamic_index_filter, snmp.match_metrics,
    snmp.index_labels, snmp.lookup_labels, snmp.numeric_samples, snmp.string_samples, snmp.resolve_typed_values,
    snmp.regex_samples, snmp.enum_info, snmp.enum_state_set, snmp.bit_flags, snmp.date_and_time_samples,
    snmp.pattern_time_samples, snmp.ntp_time_samples, snmp.override_metrics, snmp.label_targets,
    snmp.interface_traffic_rates, snmp.scrape_health, snmp.decode_walks,
    alerts.instant_vector, alerts.range_changes, alerts.instant_rate, alerts.hold_for,
    alerts.evaluate_alert_rules, alerts.route_alerts, alerts.group_alerts, alerts.alert_notifications,
    alerts.series_quality_report, alerts.device_availability, alerts.scrape_duration_quantiles,
    alerts.metric_rollups, alerts.alert_threshold_backtest, logs.correlated_outages, logs.novel_log_patterns,
    snmp.interface_capacity_forecast, snmp.device_change_history,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_runs_on_odd_tables(spark, odd, job):
    df = job(spark, odd)
    df.collect()
    assert len(set(df.columns)) == len(df.columns)


def test_keys_unique_on_odd_tables(spark, odd):
    receipts = ingest.ingest_documents(spark, odd)
    assert receipts.count() == receipts.select("batch_id").distinct().count()
    landed = ingest.landed_documents(spark, odd)
    assert landed.count() == landed.select("_index", "_id").distinct().count()
    parsed = logs.normalize_syslog(spark, odd)
    assert parsed.count() == spark.read.parquet(f"{odd}/log_datagrams.parquet").count()


def test_empty_tables(spark, odd, scratch):
    for name in ("log_index", "samples", "varbinds"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for name in ("snmp_modules", "metric_catalog"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    for job in (alerts.metric_rollups, logs.correlated_outages, logs.novel_log_patterns, snmp.interface_capacity_forecast,
                snmp.device_change_history, streams.stream_hourly_anomalies_report, streams.stream_notifications):
        assert job(spark, scratch).count() == 0, job.__name__
    replayed = alerts.alert_threshold_backtest(spark, scratch).collect()
    assert len(replayed) == 140 and not any(r["firing_ticks"] for r in replayed)

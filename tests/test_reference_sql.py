"""Every job that reference SQL can state is compared with it, row for row, on DuckDB."""

from __future__ import annotations

import pytest

from compare import diff, duck
from pointstream.plans import anomalies, anomalies_sql, audit, audit_sql, dashboard, dashboard_sql, fleet, fleet_sql, ingest_jobs, ingest_sql
from pointstream.plans import publish_jobs, store_jobs, store_sql

CASES = {
    "status_now": (dashboard.status_now, dashboard_sql.STATUS_NOW_SQL),
    "status_board": (dashboard.status_board, dashboard_sql.STATUS_BOARD_SQL),
    "status_temperature": (dashboard.status_temperature, dashboard_sql.STATUS_TEMPERATURE_SQL),
    "status_humidity": (dashboard.status_humidity, dashboard_sql.STATUS_HUMIDITY_SQL),
    "status_air_quality": (dashboard.status_air_quality, dashboard_sql.STATUS_AIR_QUALITY_SQL),
    "status_co2": (dashboard.status_co2, dashboard_sql.STATUS_CO2_SQL),
    "status_motion": (dashboard.status_motion, dashboard_sql.STATUS_MOTION_SQL),
    "trend_temperature_humidity": (dashboard.trend_temperature_humidity, dashboard_sql.TREND_TEMPERATURE_HUMIDITY_SQL),
    "trend_all_sensors": (dashboard.trend_all_sensors, dashboard_sql.TREND_ALL_SENSORS_SQL),
    "dashboard_refresh": (dashboard.dashboard_refresh, dashboard_sql.DASHBOARD_REFRESH_SQL),
    "bucket_mean": (dashboard.bucket_mean, dashboard_sql.BUCKET_MEAN_SQL),
    "fill_null_buckets": (dashboard.fill_null_buckets, dashboard_sql.FILL_NULL_BUCKETS_SQL),
    "last_not_null": (dashboard.last_not_null, dashboard_sql.LAST_NOT_NULL_SQL),
    "classify_thresholds": (dashboard.classify_thresholds, dashboard_sql.CLASSIFY_THRESHOLDS_SQL),
    "map_value_labels": (dashboard.map_value_labels, dashboard_sql.MAP_VALUE_LABELS_SQL),
    "multi_series": (store_jobs.multi_series, store_sql.MULTI_SERIES_SQL),
    "downsample": (store_jobs.downsample, store_sql.DOWNSAMPLE_SQL),
    "write_points": (store_jobs.write_points, store_sql.WRITE_POINTS_SQL),
    "scan_measurement": (store_jobs.scan_measurement, store_sql.SCAN_MEASUREMENT_SQL),
    "filter_time_range": (store_jobs.filter_time_range, store_sql.FILTER_TIME_RANGE_SQL),
    "compact_points": (ingest_jobs.compact_points, store_sql.COMPACT_POINTS_SQL),
    "device_last_seen": (fleet.device_last_seen, fleet_sql.DEVICE_LAST_SEEN_SQL),
    "device_gaps": (fleet.device_gaps, fleet_sql.DEVICE_GAPS_SQL),
    "device_battery_latest": (fleet.device_battery_latest, fleet_sql.DEVICE_BATTERY_LATEST_SQL),
    "device_bucket_mean": (fleet.device_bucket_mean, fleet_sql.DEVICE_BUCKET_MEAN_SQL),
    "location_bucket_mean": (fleet.location_bucket_mean, fleet_sql.LOCATION_BUCKET_MEAN_SQL),
    "device_status": (fleet.device_status, fleet_sql.DEVICE_STATUS_SQL),
    "location_status": (fleet.location_status, fleet_sql.LOCATION_STATUS_SQL),
    "threshold_alerts": (fleet.threshold_alerts, fleet_sql.THRESHOLD_ALERTS_SQL),
    "device_hourly_rollup": (fleet.device_hourly_rollup, fleet_sql.DEVICE_HOURLY_ROLLUP_SQL),
    "out_of_range_readings": (fleet.out_of_range_readings, fleet_sql.OUT_OF_RANGE_READINGS_SQL),
    "read_messages": (ingest_jobs.read_messages_job, ingest_sql.READ_MESSAGES_SQL),
    "decode_envelope": (ingest_jobs.decode_envelope, ingest_sql.DECODE_ENVELOPE_SQL),
    "replayed_records": (ingest_jobs.replayed_records, ingest_sql.REPLAYED_RECORDS_SQL),
    "lost_offsets": (audit.lost_offsets, audit_sql.LOST_OFFSETS_SQL),
    "ingest_latency": (audit.ingest_latency, audit_sql.INGEST_LATENCY_SQL),
    "motion_sessions": (fleet.motion_sessions, audit_sql.MOTION_SESSIONS_SQL),
    "sensor_anomalies": (anomalies.sensor_anomalies, anomalies_sql.SENSOR_ANOMALIES_SQL),
    "relay_topic": (publish_jobs.relay_topic, ingest_sql.RELAY_TOPIC_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    tables = f"{data_dir}/{folder}"
    only_spark, only_sql = diff(job(spark, tables), duck(tables), sql)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])


def test_no_job_relies_on_interpreted_evaluation(spark, data_dir):
    """Spark's generated code must compile; by default it would silently fall back to slower evaluation."""
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        for job in (anomalies.sensor_anomalies, fleet.device_status, audit.tag_spellings, ingest_jobs.merge_points):
            job(spark, f"{data_dir}/odd").collect()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")

"""Command-line runner for the named jobs.

    python -m pointstream list
    python -m pointstream run status_board --tables /data/landing
    python -m pointstream run compact_points --tables /data/landing --out /data/compacted.parquet
    python -m pointstream run trend_all_sensors --tables /data/landing \
        --param start=2025-11-01T00:00:00 --param end=2025-11-02T00:00:00 --param every="5 minutes"

``run`` shows the result, or writes it as Parquet with ``--out``. The Spark
session comes from the environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pointstream.plans import anomalies, audit, dashboard, fleet, ingest_jobs, publish_jobs, sensors, store_jobs, stream_jobs

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (dashboard, ("status_temperature", "status_humidity", "status_air_quality", "status_co2", "status_motion",
                     "status_board", "status_now", "trend_temperature_humidity", "trend_all_sensors",
                     "dashboard_refresh", "bucket_mean", "fill_null_buckets", "last_not_null",
                     "classify_thresholds", "map_value_labels")),
        (store_jobs, ("write_points", "scan_measurement", "filter_time_range", "multi_series", "downsample",
                      "export_line_protocol", "upsert_points", "point_store_versions",
                      "repair_tag_spellings")),
        (ingest_jobs, ("batch_ingest", "decode_envelope", "flatten_readings", "coerce_fields", "default_tags",
                       "resolve_event_time", "drop_empty_points", "to_points", "prune_null_fields",
                       "stamp_processing_time", "ingest_counts", "reject_messages", "late_arrivals",
                       "replayed_records", "merge_points", "compact_points",
                       "ingest_all_sources", "mqtt_relay_ingest", "messages_to_status")),
        (fleet, ("device_last_seen", "device_gaps", "device_battery_latest", "active_devices_approx",
                 "metric_quantiles_approx", "device_bucket_mean", "location_bucket_mean", "device_status",
                 "location_status", "threshold_alerts", "device_hourly_rollup", "out_of_range_readings",
                 "battery_drain", "motion_sessions")),
        (anomalies, ("sensor_anomalies",)),
        (sensors, ("peak_keeping_trend", "conditions_at_motion", "sensor_drift", "presence_estimate")),
        (audit, ("reconcile_store", "lost_offsets", "ingest_latency", "tag_spellings")),
        (publish_jobs, ("publish_readings", "publish_unkeyed_json", "relay_topic")),
        (stream_jobs, ("stream_ingest", "stream_ingest_counts", "stream_reject_messages", "stream_bucket_mean",
                       "stream_status_board", "stream_trend_all_sensors", "stream_device_last_seen",
                       "stream_upsert_points", "stream_rollup_levels",
                       "stream_silent_devices", "tap_stream")),
    )
    for name in names
}
JOBS["read_messages"] = ingest_jobs.read_messages_job


def _param(text: str) -> tuple[str, object]:
    """``name=value``; whole numbers become ints, everything else stays text."""
    name, sep, value = text.partition("=")
    if not sep or not name:
        raise SystemExit(f"--param needs NAME=VALUE, got {text!r}")
    return name, int(value) if value.lstrip("-").isdigit() else value


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pointstream", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one named job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--rows", type=int, default=50, help="rows to show when not writing")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="keyword argument of the job, e.g. start=..., end=..., every=..., field=...")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pointstream-{args.job}").getOrCreate()
    params = dict(_param(p) for p in args.param)
    writes = "out" in inspect.signature(JOBS[args.job]).parameters
    if args.out and writes:
        params["out"] = args.out
    result = JOBS[args.job](spark, args.tables, **params)
    if args.out and writes:
        print(f"written to {args.out}")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Default parameters of the scheduled jobs, and where their tables live.

The dashboard jobs report over a two-day window in 15-minute buckets; the
fleet jobs look at the four weeks of stored history. Every job takes these
as keyword arguments, so a caller can point it at any range.
"""

from __future__ import annotations

# Two-day dashboard window, deliberately not aligned to the bucket grid.
REPORT_START = "2025-10-20 00:07:00"
REPORT_END = "2025-10-22 00:07:00"
REPORT_EVERY = "15 minutes"

# Window over freshly ingested messages, for end-to-end and live checks.
INGEST_REPORT_START = "2025-11-17 00:07:00"
INGEST_REPORT_END = "2025-11-19 00:07:00"

# The stored history, for fleet-wide hourly views and alerts.
HISTORY_START = "2025-10-06 00:00:00"
HISTORY_END = "2025-11-03 00:00:00"
HOURLY = "1 hour"

# "Now" of the default status view and of the device register.
AS_OF = "2025-11-03 00:00:00"
NOW_LOOKBACK = "15 minutes"
NOW_EVERY = "1 minute"

# Point budget of the automatic bucket width.
MAX_POINTS = 1000

# Lateness tolerated by the live aggregates and by the late-arrival report.
LATENESS = "15 minutes"

# Longest pause between two motion readings of one period of activity.
MOTION_PAUSE = "15 minutes"


def table(tables: str, name: str) -> str:
    """Path of one table, stored as ``<name>.parquet`` in the tables folder."""
    return f"{tables.rstrip('/')}/{name}.parquet"

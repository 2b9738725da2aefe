"""The payload rules of the ingest, written out in plain Python to check the Spark jobs against.

Only the standard library's JSON reader is used: a record gives a point when
its value is UTF-8 text holding one JSON object with at least one sensor
field present as a finite number (motion: an integer).
"""

from __future__ import annotations

import datetime as dt
import json
import math

FIELDS = ("temperature", "humidity", "pressure", "air_quality", "light", "sound_level", "co2", "motion", "battery_level")
UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def parse_object(value: bytes | None):
    """The decoded JSON object, or None when the value is unreadable."""
    if value is None:
        return None
    try:
        doc = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def field_value(doc: dict, name: str):
    v = doc.get(name)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if name == "motion":
        return v if isinstance(v, int) and -(2**31) <= v < 2**31 else None
    return float(v) if math.isfinite(float(v)) else None


def event_time(doc: dict, arrival: dt.datetime) -> dt.datetime:
    """Payload time (ISO text or epoch seconds) within years 1 to 9999, else the arrival time."""
    v = doc.get("timestamp")
    if isinstance(v, bool) or v is None:
        return arrival
    if isinstance(v, (int, float)):
        if not math.isfinite(float(v)):
            return arrival
        try:
            return EPOCH + dt.timedelta(microseconds=round(v * 1_000_000))
        except OverflowError:
            return arrival
    if isinstance(v, str):
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return arrival
        return (t.replace(tzinfo=UTC) if t.tzinfo is None else t).astimezone(UTC)
    return arrival


def tag(v) -> str:
    if v is None:
        return "unknown"
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def point_of(value: bytes | None, arrival: dt.datetime, seq: int):
    """(time, device_id, location, nine fields..., seq) of a record, or None."""
    doc = parse_object(value)
    if doc is None:
        return None
    fields = [field_value(doc, f) for f in FIELDS]
    if all(v is None for v in fields):
        return None
    t = event_time(doc, arrival).astimezone(UTC).replace(tzinfo=None)
    return (t, tag(doc.get("device_id")), tag(doc.get("location")), *fields, seq)


def reject_reason(value: bytes | None) -> str:
    return "no_fields" if parse_object(value) is not None else "unreadable"


def payload_time(doc: dict | None):
    """The payload's own time (UTC, naive), or None when missing or unparseable."""
    if doc is None:
        return None
    sentinel = dt.datetime(1, 1, 1, tzinfo=UTC)
    t = event_time(doc, sentinel)
    return None if t is sentinel else t.astimezone(UTC).replace(tzinfo=None)


def reading_of(value: bytes | None):
    """(device_id, payload time, nine fields, location) of any record, point or not."""
    doc = parse_object(value)
    if doc is None:
        return ("unknown", None, *[None] * len(FIELDS), "unknown")
    fields = [field_value(doc, f) for f in FIELDS]
    return (tag(doc.get("device_id")), payload_time(doc), *fields, tag(doc.get("location")))

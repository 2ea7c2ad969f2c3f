"""Small hand-made inputs shared by the tests."""

from __future__ import annotations

import datetime as dt

from gaugeflow.rules import ENVELOPE_SCHEMA, READING_SCHEMA

UTC = dt.timezone.utc
FIXED = dt.datetime(2026, 12, 1, tzinfo=UTC)


def readings(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


def envelopes(spark, bodies, keys=None):
    """One topic record per body (text or bytes), at offsets 0, 1, 2, ... of partition 0."""
    rows = []
    for i, body in enumerate(bodies):
        key = (keys[i] if keys is not None else b"sensor-001")
        value = body.encode("utf-8") if isinstance(body, str) else body
        rows.append((key, value, "sensor_readings", 0, i, dt.datetime(2026, 9, 1, tzinfo=UTC) + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def valid(ts="2025-01-12T08:18:00Z", device="sensor-001", building="B", floor=1, kind="co2", value=800.0, unit="ppm"):
    return (ts, device, building, floor, kind, value, unit)

"""Histories across tables, and the repair of gaps in Silver."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import reports
from gaugeflow.operators.messages import clean_messages
from tests.rows import UTC

T0 = dt.datetime(2026, 9, 1, tzinfo=UTC)
READING = "device_id string, building string, floor int, type string, value double, unit string, event_time timestamp, ingest_time timestamp"


def _row(device="d", building="B", floor=1, value=1.0, hour=0):
    return (device, building, floor, "co2", value, None, T0, T0 + dt.timedelta(hours=hour))


def test_latest_keeps_rows_without_a_time_when_few_have_one(spark):
    rows = spark.createDataFrame([(1, T0), (2, None), (3, None)], "id int, ingest_time timestamp")
    assert [r.id for r in reports.latest(rows, 3, ties=[F.col("id")], narrow=["ingest_time", "id"]).collect()] == [1, 2, 3]

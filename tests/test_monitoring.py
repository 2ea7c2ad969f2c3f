"""Floor climate and unusual readings on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from gaugeflow.operators import monitoring
from tests.rows import UTC

T0 = dt.datetime(2026, 9, 1, tzinfo=UTC)
SILVER = (
    "topic string, partition int, offset long, device_id string, building string, floor int, type string, value double, "
    "event_time timestamp, kafka_timestamp timestamp, ingest_time timestamp"
)


def silver(spark, readings):
    """Rows from (building, floor, type, value, minutes after T0); offsets count up."""
    rows = [("t", 0, i, "d", b, f, kind, v, T0, T0 + dt.timedelta(minutes=m), T0) for i, (b, f, kind, v, m) in enumerate(readings)]
    return spark.createDataFrame(rows, SILVER)


def test_climate_is_the_last_one_sent_from_the_floor(spark):
    rows = silver(spark, [
        ("B", 1, "co2", 500.0, 0),  # same time as the two temperatures: the later position counts
        ("B", 1, "temperature", 20.0, 0),
        ("B", 1, "temperature", 21.0, 0),
        ("B", 1, "humidity", 40.0, 5),
        ("B", 1, "co2", 510.0, 300),  # hours later, with nothing since
        ("B", 2, "co2", 520.0, 300),
        ("B", None, "temperature", 30.0, 1),
        ("B", None, "co2", 530.0, 300),
    ])
    got = {r.offset: (r.temperature, r.humidity) for r in monitoring.floor_climate(rows.union(rows)).collect()}
    assert got == {0: (21.0, None), 4: (21.0, 40.0), 5: (None, None), 7: (None, None)}


def test_unusual_readings_lie_far_from_the_median(spark):
    usual = [("B", 1, "co2", 500.0 + i % 3, i) for i in range(20)]
    odd = [("B", 1, "co2", v, 30) for v in (511.0, 512.0, float("inf"), float("nan"))]
    few = [("B", 1, "noise", v, 30) for v in (1.0, 1.0, 900.0)]
    got = monitoring.unusual_readings(silver(spark, usual + odd + few)).collect()
    assert sorted(r.value for r in got) == [512.0, float("inf")]
    assert {(r.median_value, r.spread) for r in got} == {(501.0, 1.0)}
    assert monitoring.unusual_readings(silver(spark, usual[:19])).count() == 0

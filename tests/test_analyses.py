"""Positions, gaps, profiles and reports against brute-force versions on built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import positions, profile, reports, timeseries
from gaugeflow.rules import ENVELOPE_SCHEMA, SILVER_COLUMNS
from tests.rows import UTC

T0 = dt.datetime(2026, 9, 1, tzinfo=UTC)


def _messages(spark, rows):
    """rows: (topic, partition, offset, key)"""
    return spark.createDataFrame([(k, b"{}", t, p, o, T0, 0) for t, p, o, k in rows], ENVELOPE_SCHEMA)


def _brute_gaps(offsets_by_part):
    out = set()
    for part, offs in offsets_by_part.items():
        s = sorted(set(offs))
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                out.add((part[0], part[1], a + 1, b - 1, b - a - 1))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_offset_gaps_match_brute_force_across_bucket_edges(spark, seed):
    rnd = random.Random(seed)
    parts = {("t", p): [o for o in range(rnd.randint(0, 5), 200) if rnd.random() < 0.7] for p in range(4)}
    parts[("u", 0)] = [5, 5, 5, 9]  # repeated offsets are one present offset
    rows = [(t, p, o, b"k") for (t, p), offs in parts.items() for o in offs]
    got = {tuple(r) for r in positions.offset_gaps(_messages(spark, rows), bucket=8).collect()}
    assert got == _brute_gaps(parts)


def test_first_copies_keeps_the_earliest_and_is_idempotent(spark):
    cols = SILVER_COLUMNS
    base = dict(device_id="d", building="b", floor=1, type="co2", value=1.0, unit="ppm", event_time=T0,
                topic="t", partition=0, kafka_timestamp=T0, kafka_key="d", raw_json="{}")
    rows = []
    for off, ingests in [(1, [3, 1, 2]), (2, [5]), (3, [7, 4])]:
        for h in ingests:
            rows.append(tuple({**base, "offset": off, "ingest_time": T0 + dt.timedelta(hours=h)}[c] for c in cols))
    df = spark.createDataFrame(rows, "device_id string, building string, floor int, type string, value double, unit string, "
                               "event_time timestamp, ingest_time timestamp, topic string, partition int, offset bigint, "
                               "kafka_timestamp timestamp, kafka_key string, raw_json string")
    once = positions.first_copies(df)
    got = {(r.offset, r.ingest_time.astimezone(UTC)) for r in once.collect()}
    assert got == {(1, T0 + dt.timedelta(hours=1)), (2, T0 + dt.timedelta(hours=5)), (3, T0 + dt.timedelta(hours=4))}
    assert Counter(map(tuple, positions.first_copies(once).collect())) == Counter(map(tuple, once.collect()))
    replayed = {(r.offset, r.copies) for r in positions.replayed_positions(df).collect()}
    assert replayed == {(1, 3), (3, 2)}


@pytest.mark.parametrize("seed", [4, 5])
def test_silent_periods_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    gap = dt.timedelta(hours=6)
    rows = []
    for dev in ("a", "b", "c"):
        t = T0
        for _ in range(60):
            t += dt.timedelta(minutes=rnd.choice([1, 30, 300, 359, 360, 361, 720, 3000]))
            rows.append((dev, t))
            if rnd.random() < 0.2:
                rows.append((dev, t))  # the same send time twice counts once
    rows.append(("d", T0))
    df = spark.createDataFrame(rows, "device_id string, kafka_timestamp timestamp")
    got = {(r.device_id, r.last_seen.astimezone(UTC), r.next_seen.astimezone(UTC), r.silent_seconds)
           for r in timeseries.silent_periods(df, gap=gap).collect()}
    want = set()
    for dev in ("a", "b", "c", "d"):
        s = sorted({t for d, t in rows if d == dev})
        for a, b in zip(s, s[1:]):
            if b - a > gap:
                want.add((dev, a, b, (b - a).total_seconds()))
    assert got == want


def test_partition_load_top_key_ties_and_null_keys(spark):
    rows = [("t", 0, 0, b"\xff"), ("t", 0, 1, b"\x01"), ("t", 0, 2, None), ("t", 1, 0, None), ("t", 1, 1, None),
            ("t", 2, 0, b"a"), ("t", 2, 1, b"a"), ("t", 2, 2, b"b")]
    got = {r.partition: r for r in profile.partition_load(_messages(spark, rows)).collect()}
    assert (got[0].messages, got[0].null_keys, got[0].distinct_keys, bytes(got[0].top_key), got[0].top_key_messages) == (3, 1, 2, b"\x01", 1)
    assert (got[1].top_key, got[1].top_key_messages, got[1].top_key_share, got[1].distinct_keys) == (None, 0, 0.0, 0)
    assert (bytes(got[2].top_key), got[2].top_key_messages) == (b"a", 2)


def test_unexpected_fields_examine_only_single_objects(spark):
    bodies = [b'{"device_id":"a","fw":"1","rssi":-5}', b'{"value": NaN, "fw": 2}', b'{"fw":1,"fw":2}', b'[{"fw":1}]',
              b'{"fw":', b'', None, b'{"Device_ID":"x"}', b'{"fw": "\xff"}']
    df = spark.createDataFrame([(b"k", v, "t", 0, i, T0, 0) for i, v in enumerate(bodies)], ENVELOPE_SCHEMA)
    got = {r.field_name: (r.messages, r.share) for r in profile.unexpected_payload_fields(df).collect()}
    assert got == {"fw": (3, 3 / 4), "rssi": (1, 1 / 4), "Device_ID": (1, 1 / 4)}


def test_looks_ruled_spellings(spark):
    rows = [(t, "d") for t in ["Temperature", " co2 ", "temp", "HUMI", "hum", "co2x", "voc", "co2"]]
    df = spark.createDataFrame(rows, "type string, device_id string")
    got = {r.type: r.looks_ruled for r in profile.unruled_type_counts(df).collect()}
    assert got == {"Temperature": True, " co2 ": True, "temp": True, "HUMI": True, "hum": False, "co2x": False, "voc": False}


def test_building_estimates_stay_within_tolerance(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_readings.parquet")
    est = {r.building: (r.readings, r.devices) for r in profile.building_device_counts(bronze).collect()}
    exact = {r.building: (r.n, r.d) for r in bronze.groupBy("building").agg(F.count("*").alias("n"), F.countDistinct("device_id").alias("d")).collect()}
    assert est.keys() == exact.keys()
    for b, (n, d) in exact.items():
        assert est[b][0] == n
        assert abs(est[b][1] - d) <= max(2, 0.05 * d)


def test_lag_quantiles_are_observed_lags_within_rank_error(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/silver_readings.parquet")
    got = {r.type: r for r in timeseries.ingest_lag_quantiles(silver).collect()}
    once = positions.first_copies(silver, ["type", "event_time", "ingest_time"])
    lags = once.select("type", ((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / 1e6).alias("lag")).collect()
    by_type: dict[str, list[float]] = {}
    for r in lags:
        by_type.setdefault(r.type, []).append(r.lag)
    for kind, values in by_type.items():
        row = got[kind]
        assert row.readings == len(values)
        n = len(values)
        for q, v in ((0.5, row.lag_p50_s), (0.9, row.lag_p90_s), (0.99, row.lag_p99_s)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def test_latest_rows_are_deterministic_under_ties(spark):
    same = T0
    rows = [(f"d{i % 7}", "B", i % 3, "co2", float(i % 5), "ppm", T0 - dt.timedelta(seconds=i % 4), same) for i in range(25)]
    df = spark.createDataFrame(rows, "device_id string, building string, floor int, type string, value double, unit string, "
                               "event_time timestamp, ingest_time timestamp")
    first = [tuple(r) for r in reports.latest_bronze(df.repartition(5), 20).collect()]
    second = [tuple(r) for r in reports.latest_bronze(df.repartition(3), 20).collect()]
    assert first == second and len(first) == 20
    assert "TakeOrderedAndProject" in reports.latest_bronze(df, 20)._jdf.queryExecution().executedPlan().toString()


def test_listing_sorts_by_utf8_bytes(spark):
    rows = [(d, "t") for d in ["é", "a", "B", "", " a", "a"]]
    df = spark.createDataFrame(rows, "device_id string, type string")
    assert [r.device_id for r in reports.listing(df).collect()] == ["", " a", "B", "a", "a", "é"]


def test_preview_returns_at_most_n_table_rows(spark):
    df = spark.range(3).withColumnRenamed("id", "x")
    assert reports.preview(df, 5).count() == 3
    assert reports.preview(spark.range(100), 5).count() == 5


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_duplicate_files_exact_content_and_original_choice(spark, broadcast_rows):
    from gaugeflow.operators.lines import duplicate_file_deliveries

    t1, t2 = T0, T0 + dt.timedelta(hours=1)
    files = {
        "b/orig.jsonl": (t1, ["x", "y", "z"]),
        "a/tie.jsonl": (t1, ["x", "y", "z"]),  # same time as orig: the smaller path is the original
        "c/copy-redelivered.jsonl": (t2, ["x", "y", "z"]),
        "d/reordered.jsonl": (t2, ["y", "x", "z"]),
        "e/prefix.jsonl": (t2, ["x", "y"]),
        "f/single.jsonl": (t2, ["q"]),
    }
    rows = [(p, i + 1, line, t) for p, (t, lines) in files.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, line_number int, line string, file_modified timestamp")
    got = {(r.file_path, r.original_path, r.lines) for r in duplicate_file_deliveries(df, broadcast_rows).collect()}
    assert got == {("b/orig.jsonl", "a/tie.jsonl", 3), ("c/copy-redelivered.jsonl", "a/tie.jsonl", 3)}


def test_latest_rows_reads_a_stored_table(spark, sf001):
    from gaugeflow.operators.reports import latest_rows

    rows = latest_rows(spark, f"{sf001}/silver_readings.parquet", 20, "parquet").collect()
    assert len(rows) == 20
    keys = [(r.ingest_time, r.topic, r.partition, r.offset) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_two_phase_latest_equals_one_phase(spark, tables):
    silver = spark.read.parquet(f"{tables}/silver_readings.parquet")
    one_phase = reports.latest(silver, 20, "ingest_time", reports.silver_tie_order())
    two_phase = reports.latest_silver(silver, 20)
    assert [tuple(r) for r in two_phase.collect()] == [tuple(r) for r in one_phase.collect()]
    assert [tuple(r) for r in reports.latest_silver(silver, 0).collect()] == []

"""Validation of raw readings: required fields, range rules, rejects."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.operators.cleaning import clean_readings, rejected_readings, require, self_check, within_ranges
from gaugeflow.rules import BRONZE_COLUMNS, DEFAULT_RULES
from tests.rows import FIXED, readings, valid


def test_only_complete_readings_in_range_are_kept(spark):
    rows = [valid(device="d1", kind="co2", value=0.0), valid(device="d2", kind="co2", value=-1.0), valid(device=None), valid(device="d4", kind="noise", value=-1.0)]
    out = clean_readings(readings(spark, rows))
    assert tuple(out.columns) == BRONZE_COLUMNS
    assert sorted(r.device_id for r in out.collect()) == ["d1", "d4"]


@pytest.mark.parametrize(
    "kind,low,high",
    [("temperature", -40.0, 120.0), ("humidity", 0.0, 100.0), ("co2", 0.0, 10000.0)],
)
def test_bounds_are_inclusive(spark, kind, low, high):
    rows = [valid(kind=kind, value=v) for v in (low, high, low - 0.01, high + 0.01, float("nan"), float("inf"), float("-inf"))]
    got = sorted(r.value for r in clean_readings(readings(spark, rows)).collect())
    assert got == [low, high]


def test_unruled_and_misspelled_types_pass_any_value(spark):
    rows = [valid(kind=k, value=v) for k in ("pressure", "Temperature", "CO2", "co2 ") for v in (float("nan"), 1e9, -1e9)]
    assert clean_readings(readings(spark, rows)).count() == len(rows)


def test_null_type_passes_the_range_rule_but_not_required(spark):
    df = readings(spark, [valid(kind=None, value=float("nan"))])
    assert within_ranges(df).count() == 1
    assert clean_readings(df).count() == 0


@pytest.mark.parametrize("field", ["timestamp", "device_id", "building", "type", "value"])
def test_each_required_field_null_drops(spark, field):
    row = dict(zip(["timestamp", "device_id", "building", "floor", "type", "value", "unit"], valid()))
    row[field] = None
    assert clean_readings(readings(spark, [tuple(row.values())])).count() == 0


def test_required_means_not_null_only(spark):
    rows = [valid(device=""), valid(building=" "), valid(floor=None), valid(unit=None), valid(kind="pressure", value=float("nan"))]
    df = readings(spark, rows).withColumn("event_time", F.lit(FIXED))
    assert require(df).count() == 5
    assert clean_readings(readings(spark, rows)).count() == 5


def test_far_past_and_future_event_times_are_kept(spark):
    rows = [valid(ts="2000-01-01T00:00:00Z"), valid(ts="2099-12-31T23:59:59Z")]
    assert clean_readings(readings(spark, rows)).count() == 2


def test_a_reading_sent_twice_is_stored_twice(spark):
    assert clean_readings(readings(spark, [valid(), valid()])).count() == 2


def test_fixed_clock_sets_ingest_time(spark):
    out = clean_readings(readings(spark, [valid()]), clock=FIXED).collect()
    assert out[0].ingest_time.timestamp() == FIXED.timestamp()


def test_reject_reasons_follow_check_order(spark):
    rows = [
        valid(ts="BAD", device=None, value=1e9),
        valid(device=None, value=1e9),
        valid(value=1e9),
        valid(value=float("nan")),
        valid(),
    ]
    got = [r.reason for r in rejected_readings(readings(spark, rows)).collect()]
    assert Counter(got) == Counter(["bad_timestamp", "missing_field", "out_of_range", "out_of_range"])


def test_plan_is_narrow_and_jvm_only(spark, sf001):
    plan = clean_readings(spark.read.parquet(f"{sf001}/raw_readings.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(device_id)" in plan or "IsNotNull(device_id)" in plan


text = st.one_of(st.none(), st.sampled_from(["", " ", "a", "B", "sensor-001"]))
reading = st.tuples(
    st.one_of(st.none(), st.sampled_from(["2025-01-12T08:18:00Z", "2025-01-12T08:18:00+0530", "bad", "2025-02-30T00:00:00Z"])),
    text,
    text,
    st.one_of(st.none(), st.integers(-1, 12)),
    st.one_of(st.none(), st.sampled_from(["temperature", "humidity", "co2", "pressure", "Temperature"])),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=32).map(float)),
    text,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(reading, max_size=12))
def test_kept_and_rejected_make_up_the_input(spark, rows):
    df = readings(spark, rows)
    kept = clean_readings(df, clock=FIXED).count()
    rejected = rejected_readings(df).count()
    assert kept + rejected == len(rows)
    assert kept <= len(rows)


def test_rules_are_parameters(spark):
    strict = DEFAULT_RULES.with_ranges({"co2": (0.0, 1000.0)})
    rows = [valid(kind="co2", value=1500.0), valid(kind="temperature", value=500.0)]
    assert clean_readings(readings(spark, rows), strict).count() == 1


def test_self_check_passes_and_catches_broken_rules(spark):
    self_check(spark)
    with pytest.raises(RuntimeError):
        self_check(spark, DEFAULT_RULES.with_ranges({}))

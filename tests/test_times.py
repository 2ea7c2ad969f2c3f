"""Event-time parsing, ingest clocks and UTC text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.times import event_time, ingest_clock, iso_utc
from gaugeflow.rules import TimeForm

UTC = dt.timezone.utc


def _micros(spark, texts, extra=()):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(F.unix_micros(event_time("t", extra)).alias("u")).collect()
    return [r.u for r in rows]


def _us(*args):
    return int((dt.datetime(*args, tzinfo=UTC) - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1_000_000)


def test_accepted_forms_apply_their_offset(spark):
    got = _micros(spark, ["2024-03-01T10:00:00Z", "2024-03-01T10:00:00+02", "2024-03-01T10:00:00+0530", "2024-03-01T10:00:00-0800"])
    assert got == [_us(2024, 3, 1, 10), _us(2024, 3, 1, 8), _us(2024, 3, 1, 4, 30), _us(2024, 3, 1, 18)]


@pytest.mark.parametrize(
    "text",
    [
        "2024-03-01T10:00:00+05:30",
        "2024-03-01T10:00:00.250Z",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00Z",
        "2024-02-30T10:00:00Z",
        "2024-13-01T10:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T10:00:00z",
        "+12024-03-01T10:00:00Z",
        " 2024-03-01T10:00:00Z",
        "2024-03-01T10:00:00Z ",
        "2024-03-01T10:00:00+2",
        "",
        "not-a-time",
        None,
    ],
)
def test_rejected_forms_give_null(spark, text):
    assert _micros(spark, [text]) == [None]


def test_no_error_under_ansi_or_strict_parser_policy(spark):
    texts = ["2024-03-01T10:00:00+05:30", "BAD_TS", "2024-02-30T10:00:00Z"]
    old = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "EXCEPTION")
    try:
        assert spark.conf.get("spark.sql.ansi.enabled") == "true"
        assert _micros(spark, texts) == [None, None, None]
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", old)


def test_extra_patterns_are_tried_after_the_default(spark):
    got = _micros(spark, ["2024-03-01T10:00:00+05:30", "2024-03-01T10:00:00Z"], [TimeForm("^.*[+-][0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")])
    assert got == [_us(2024, 3, 1, 4, 30), _us(2024, 3, 1, 10)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata", "Australia/Lord_Howe"])
def test_parsing_and_formatting_ignore_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Instants on both sides of the 2024 daylight-saving changes.
        # 02:30 on 10 March does not exist on New York's clocks.
        texts = ["2024-03-10T02:30:00Z", "2024-03-10T06:30:00Z", "2024-03-10T07:30:00Z", "2024-11-03T05:30:00Z", "2024-11-03T06:30:00Z", "1969-12-31T23:59:59Z"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        back = [r.s for r in df.select(iso_utc(event_time("t")).alias("s")).collect()]
        assert back == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_utc_text_drops_subseconds_and_pads(spark):
    rows = [
        (dt.datetime(2026, 9, 1, 0, 0, 5, 999999, tzinfo=UTC),),
        (dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),),
        (dt.datetime(987, 1, 2, 3, 4, 5, tzinfo=UTC),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r.s for r in df.select(iso_utc("t").alias("s")).collect()]
    assert got == ["2026-09-01T00:00:05Z", "1969-12-31T23:59:59Z", "0987-01-02T03:04:05Z", None]


def test_iso_text_parses_back_to_the_truncated_instant(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_readings.parquet")
    check = bronze.select(
        (F.unix_micros(event_time(iso_utc("event_time"))) == F.floor(F.unix_micros("event_time") / 1_000_000) * 1_000_000).alias("ok")
    )
    assert check.where(~F.col("ok")).count() == 0


def test_ingest_clock_choices(spark):
    df = spark.range(3)
    fixed = dt.datetime(2026, 12, 1, tzinfo=UTC)
    assert {r.c for r in df.select(F.unix_micros(ingest_clock(fixed)).alias("c")).collect()} == {_us(2026, 12, 1)}
    now = df.select(ingest_clock().alias("c")).distinct().count()
    assert now == 1
    col = df.withColumn("clk", F.timestamp_seconds(F.col("id"))).select(F.unix_seconds(ingest_clock("clk")).alias("c"))
    assert [r.c for r in col.orderBy("c").collect()] == [0, 1, 2]
    with pytest.raises(ValueError):
        ingest_clock(dt.datetime(2026, 12, 1))

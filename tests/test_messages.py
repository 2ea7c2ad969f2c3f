"""Topic messages: decoding, parsing once, cleaning, quarantine and encoding."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from gaugeflow.operators.messages import (
    bronze_to_readings,
    clean_messages,
    decode_envelope,
    encode_messages,
    funnel_counts,
    parsed_readings,
    payload_columns,
    rejected_messages,
)
from gaugeflow.operators.cleaning import clean_readings
from gaugeflow.functions.payload import parse_payload
from gaugeflow.rules import READING_FIELDS, READING_SCHEMA, SILVER_COLUMNS
from tests.rows import FIXED, envelopes

GOOD = '{"timestamp":"2026-09-01T00:00:00Z","device_id":"sensor-001","building":"A","floor":2,"type":"co2","value":800,"unit":"ppm"}'


def _body(**changes):
    import json

    obj = json.loads(GOOD)
    for k, v in changes.items():
        if v is ...:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj)


def test_parse_table(spark):
    bodies = [
        GOOD,
        GOOD[:10],
        "",
        None,
        _body(floor="1"),
        _body(floor=1.5),
        _body(floor=3000000000),
        _body(value="2.5"),
        _body(device_id=7),
        _body(extra="x"),
        GOOD.replace('"device_id"', '"Device_ID"'),
        "[" + GOOD + "," + GOOD + "]",
        GOOD.replace("800", "NaN"),
    ]
    rows = {r.offset: r for r in payload_columns(envelopes(spark, bodies)).collect()}
    assert rows[0].device_id == "sensor-001" and rows[0].value == 800.0
    assert all(getattr(rows[1], f) is None for f in READING_FIELDS)
    assert all(getattr(rows[2], f) is None for f in READING_FIELDS) and rows[2].raw_json == ""
    assert all(getattr(rows[3], f) is None for f in READING_FIELDS) and rows[3].raw_json is None
    assert [rows[i].floor for i in (4, 5, 6)] == [None, None, None] and rows[4].device_id == "sensor-001"
    assert rows[7].value is None and rows[7].device_id == "sensor-001"
    assert rows[8].device_id == "7"
    assert rows[9].device_id == "sensor-001"
    assert rows[10].device_id is None and rows[10].building == "A"
    assert all(getattr(rows[11], f) is None for f in READING_FIELDS)
    assert rows[12].value != rows[12].value
    kept = {r.offset for r in clean_messages(envelopes(spark, bodies)).collect()}
    # NaN fails the co2 range rule, so body 12 is dropped.
    assert kept == {0, 4, 5, 6, 8, 9}


def test_null_and_empty_bodies_parse_to_a_null_reading(spark):
    rows = {r.offset: r.reading for r in parsed_readings(envelopes(spark, [None, "", GOOD[:5]])).collect()}
    assert rows[0] is None and rows[1] is None
    assert rows[2] is not None and all(v is None for v in rows[2])


def test_text_around_the_object_spoils_the_whole_body(spark):
    bodies = [GOOD + "]", GOOD + "," + GOOD, GOOD + " x", GOOD + "]]", "[" + GOOD, GOOD + "}", GOOD + ",", "7", "null", " " + GOOD + "\n"]
    rows = {r.offset: r.reading for r in parsed_readings(envelopes(spark, bodies)).collect()}
    assert [i for i, r in rows.items() if r and r.device_id] == [9]
    assert all(r is not None for r in rows.values())


def test_lineage_is_passed_through_unchecked(spark):
    env = envelopes(spark, [GOOD, GOOD, None], keys=[None, b"gw-001", b"sensor-001"])
    out = clean_messages(env).orderBy("offset").collect()
    assert [r.kafka_key for r in out] == [None, "gw-001"]
    assert out[0].raw_json == GOOD
    assert tuple(clean_messages(env).columns) == SILVER_COLUMNS


def test_invalid_utf8_never_fails_decoding(spark):
    env = envelopes(spark, [b'{"device_id":"sen\xc3(sor"}'], keys=[b"\xff\xfe"])
    assert decode_envelope(env).count() == 1


def test_degree_sign_raw_and_escaped_give_the_same_unit(spark):
    raw = GOOD.replace('"ppm"', '"°C"').replace('"co2"', '"temperature"').replace("800", "20")
    escaped = raw.replace("°", "\\u00b0")
    out = clean_messages(envelopes(spark, [raw, escaped])).orderBy("offset").collect()
    assert out[0].unit == out[1].unit == "°C"
    assert out[0].raw_json != out[1].raw_json


def test_one_parse_no_shuffle_no_python(spark, sf001):
    env = spark.read.parquet(f"{sf001}/sensor_messages.parquet")
    plan = clean_messages(env)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    physical = clean_messages(env)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in physical and "EvalPython" not in physical


def test_rejects_and_silver_cover_every_message_disjointly(spark, sf001):
    env = spark.read.parquet(f"{sf001}/sensor_messages.parquet")
    kept = clean_messages(env, clock=FIXED).select("topic", "partition", "offset")
    rejected = rejected_messages(env).select("topic", "partition", "offset")
    assert kept.intersect(rejected).count() == 0
    assert kept.count() + rejected.count() == env.count()
    counts = funnel_counts(env).first()
    assert counts.kept == kept.count() and counts.messages == env.count()
    assert counts.readable >= counts.timestamp_ok >= counts.required_ok >= counts.kept


def test_encoding_round_trips_every_raw_reading(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_readings.parquet")
    frames = encode_messages(raw)
    back = frames.select(F.col("key").cast("string").alias("k"), parse_payload(F.col("value").cast("string"), READING_SCHEMA).alias("r"))
    got = Counter(tuple(_nan(v) for v in r.r) for r in back.collect())
    want = Counter(tuple(_nan(v) for v in r) for r in raw.collect())
    assert got == want
    assert back.where(~F.col("k").eqNullSafe(F.col("r.device_id"))).count() == 0


def _nan(v):
    return "NaN" if isinstance(v, float) and v != v else v


def test_encode_then_clean_equals_clean(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_readings.parquet")
    frames = encode_messages(raw).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.lit(FIXED).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    via_topic = clean_messages(frames, clock=FIXED).select(*clean_readings(raw).columns)
    direct = clean_readings(raw, clock=FIXED)
    assert Counter(map(lambda r: tuple(map(_nan, r)), via_topic.collect())) == Counter(map(lambda r: tuple(map(_nan, r)), direct.collect()))


def test_republished_bronze_rows_clean_back_to_themselves(spark, sf001):
    from gaugeflow.operators.cleaning import valid_reading

    bronze = spark.read.parquet(f"{sf001}/bronze_readings.parquet")
    msgs = encode_messages(bronze_to_readings(bronze)).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.lit(FIXED).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    cleaned = clean_messages(msgs, clock=FIXED).select(*clean_readings(bronze_to_readings(bronze)).columns).drop("ingest_time")
    truncated = bronze.withColumn("event_time", F.timestamp_seconds(F.unix_seconds("event_time")))
    expected = truncated.where(valid_reading()).drop("ingest_time")
    assert Counter(map(lambda r: tuple(map(_nan, r)), cleaned.collect())) == Counter(map(lambda r: tuple(map(_nan, r)), expected.collect()))
    assert cleaned.count() > 0


def test_text_after_the_object_makes_a_body_unreadable(spark):
    """The bodies are made up for the test."""
    from gaugeflow.functions.payload import parse_payload

    good = '{"device_id":"d","value":1.5}'
    bodies = [good, f" {good}\n", f"{good} x", f"{good}{good}", f"{good},{good}", f"[{good}]", good[:-3], "null", "7", "", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r.i: r.r for r in df.select("i", parse_payload("body").alias("r")).collect()}
    assert [got[i].device_id for i in (0, 1)] == ["d", "d"]
    assert all(set(got[i].asDict().values()) == {None} for i in range(2, 9))
    assert got[9] is None and got[10] is None


def test_non_finite_values_are_written_as_numbers(spark):
    from gaugeflow.functions.payload import encode_body, parse_payload
    from tests.rows import readings, valid

    frames = readings(spark, [valid(device='"value":"NaN"', value=float(v)) for v in ("nan", "inf", "-inf")]).select(encode_body().alias("body"))
    texts = [bytes(r.body).decode() for r in frames.collect()]
    assert [t.split('"value":')[-1].split(",")[0] for t in texts] == ["NaN", "Infinity", "-Infinity"]
    back = frames.select(parse_payload(frames.body.cast("string")).alias("r")).collect()
    assert [str(r.r.value) for r in back] == ["nan", "inf", "-inf"] and {r.r.device_id for r in back} == {'"value":"NaN"'}

"""Topic messages: decoding envelopes, parsing bodies once, cleaning, encoding.

A body is parsed exactly once. Flattening ``from_json(...).*`` directly lets
Catalyst copy the parser into every later reference once filters are pushed
below the projection; wrapping the struct in a one-element array and
``inline``-ing it makes the parse a generator, which filters cannot cross.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.functions.payload import encode_body, encode_key, parse_payload
from gaugeflow.functions.times import ClockLike, iso_utc
from gaugeflow.operators.cleaning import (
    BAD_TIMESTAMP,
    MISSING_FIELD,
    OUT_OF_RANGE,
    all_present,
    in_range,
    project,
    stamp,
    valid_rows,
    with_event_time,
)
from gaugeflow.rules import (
    DEFAULT_RULES,
    DEFAULT_TOPIC,
    DEVICE_FIELDS,
    POSITION_COLUMNS,
    READING_FIELDS,
    SILVER_COLUMNS,
    SensorRules,
)

UNREADABLE = "unreadable"
ENVELOPE_LINEAGE = ("kafka_key", "raw_json", "topic", "partition", "offset", "kafka_timestamp")


def decode_envelope(df: DataFrame) -> DataFrame:
    """Key and body bytes to text, the record time renamed; nothing parsed or dropped.

    ``cast`` is used rather than ``decode`` because it never fails on invalid
    UTF-8. Projecting first keeps the envelope's ``timestamp`` and ``value``
    from clashing with the body's fields of the same names.
    """
    return df.select(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("raw_json"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("kafka_timestamp"),
    )


def parsed_readings(df: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """Envelopes to their position plus a ``reading`` struct (null for null or empty bodies)."""
    return df.select(
        *[F.col(c) for c in POSITION_COLUMNS],
        parse_payload(F.col("value").cast("string"), rules.schema).alias("reading"),
    )


def flatten(decoded: DataFrame, rules: SensorRules = DEFAULT_RULES, text: str = "raw_json") -> DataFrame:
    """Parse the body once and lift the reading fields beside the lineage columns.

    A null body yields a row of null fields, so no message is lost.
    """
    parsed = F.inline(F.array(parse_payload(F.col(text), rules.schema)))
    return decoded.select(*[F.col(c) for c in decoded.columns], parsed)


def payload_columns(df: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """Envelopes to the six lineage columns followed by the parsed reading fields."""
    return flatten(decode_envelope(df), rules)


def messages_to_silver_rows(df: DataFrame, rules: SensorRules = DEFAULT_RULES, clock: ClockLike = None) -> DataFrame:
    """Envelopes to Silver's fourteen columns with both times derived, filtering nothing."""
    return project(stamp(with_event_time(payload_columns(df, rules), rules), clock), SILVER_COLUMNS)


def clean_messages(df: DataFrame, rules: SensorRules = DEFAULT_RULES, clock: ClockLike = None) -> DataFrame:
    """Envelopes to Silver rows: decode, parse once, derive times, drop invalid readings.

    Further fields in ``rules.schema`` follow Silver's usual columns.
    """
    return valid_rows(parsed_messages(df, rules), rules.silver_columns, rules, clock)


def with_body_fields(silver: DataFrame, fields: StructType = DEVICE_FIELDS) -> DataFrame:
    """Silver rows followed by further fields of the message body stored with them; the other columns stay as they are.

    Names match exactly, at the body's top level. A missing field, one that does
    not fit its type, and a body that is not one JSON object give null. Columns that
    are there already are derived anew, so a second run changes nothing.
    """
    stored = [c for c in silver.columns if c not in fields.names]
    return silver.select(*stored, F.inline(F.array(parse_payload("raw_json", fields))))


def parsed_messages(df: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """Envelopes to lineage, parsed reading fields and event time."""
    return with_event_time(payload_columns(df, rules), rules)


def _any_field_present(fields: tuple[str, ...] = READING_FIELDS) -> Column:
    return reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in fields])


def message_checks(parsed: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """Each parsed message's lineage with its stage flags: readable, timestamp_ok, required_ok, in_range."""
    others = [c for c in rules.required if c != "event_time"]
    return parsed.select(
        *[F.col(c) for c in ENVELOPE_LINEAGE],
        _any_field_present().alias("readable"),
        F.col("event_time").isNotNull().alias("timestamp_ok"),
        all_present(others).alias("required_ok"),
        in_range(rules.ranges).alias("in_range"),
    )


def rejected_messages(df: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """Messages that ``clean_messages`` drops, each with the first check it failed.

    The reasons, in order: unreadable (no field parsed), bad_timestamp,
    missing_field, out_of_range. With Silver's positions these cover every
    message, disjointly.
    """
    return invalid_messages(parsed_messages(df, rules), rules).drop("kafka_timestamp")


def invalid_messages(parsed: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """Like ``rejected_messages``, from parsed messages and with their send time, so that they can still become Silver rows."""
    checks = message_checks(parsed, rules)
    reason = (
        F.when(~F.col("readable"), F.lit(UNREADABLE))
        .when(~F.col("timestamp_ok"), F.lit(BAD_TIMESTAMP))
        .when(~F.col("required_ok"), F.lit(MISSING_FIELD))
        .when(~F.col("in_range"), F.lit(OUT_OF_RANGE))
    )
    return (
        checks.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "kafka_key", "raw_json", "reason", "kafka_timestamp")
    )


def funnel_counts(df: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """One row counting messages that survive each validation stage, in one pass."""
    checks = message_checks(parsed_messages(df, rules), rules)
    readable = F.col("readable")
    ts_ok = readable & F.col("timestamp_ok")
    req_ok = ts_ok & F.col("required_ok")
    kept = req_ok & F.col("in_range")
    return checks.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(readable).alias("readable"),
        F.count_if(ts_ok).alias("timestamp_ok"),
        F.count_if(req_ok).alias("required_ok"),
        F.count_if(kept).alias("kept"),
    )


def encode_messages(df: DataFrame, key: str = "device_id") -> DataFrame:
    """Rows with the seven reading fields to message frames ``(key, value)``."""
    return df.select(encode_key(key).alias("key"), encode_body().alias("value"))


def bronze_to_readings(df: DataFrame) -> DataFrame:
    """Bronze rows back to the seven reading fields, event time as UTC text."""
    return df.select(
        iso_utc("event_time").alias("timestamp"),
        *[F.col(c) for c in READING_FIELDS if c != "timestamp"],
    )


def message_frame(df: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """``(key, value)`` frames with the target topic, as the Kafka sink takes them."""
    return df.select("key", "value", F.lit(topic).alias("topic"))

"""Schemas, column orders and the validation rules shared by every job."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One reading as a device or gateway sends it. Every field is nullable;
# "required" is enforced by a filter, never by the schema.
READING_SCHEMA = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("device_id", StringType()),
        StructField("building", StringType()),
        StructField("floor", IntegerType()),
        StructField("type", StringType()),
        StructField("value", DoubleType()),
        StructField("unit", StringType()),
    ]
)
READING_FIELDS = tuple(f.name for f in READING_SCHEMA.fields)

# A topic record as the Kafka source delivers it.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
ENVELOPE_FIELDS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)

# Column order of the Bronze table (cleaned file readings).
BRONZE_COLUMNS = (
    "device_id",
    "building",
    "floor",
    "type",
    "value",
    "unit",
    "event_time",
    "ingest_time",
)
# Lineage kept for every message in the Silver table, after Bronze's columns.
LINEAGE_COLUMNS = ("topic", "partition", "offset", "kafka_timestamp", "kafka_key", "raw_json")
SILVER_COLUMNS = BRONZE_COLUMNS + LINEAGE_COLUMNS
# A message's position in the topic.
POSITION_COLUMNS = ("topic", "partition", "offset")

# Accepted event-time text: whole seconds, zone Z, +HH or +HHMM (no colon).
DEFAULT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"
# The same form as a regular expression, so that near misses the pattern
# parser would tolerate (lower-case z, five-digit years) are rejected too.
DEFAULT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)$"



class TimeForm(NamedTuple):
    """A form of timestamp text: a regular expression for its shape, and the pattern that parses it."""

    shape: str
    pattern: str


# The accepted form with a colon in the zone, as in +02:00, which the default rejects.
COLON_OFFSET = TimeForm(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ssXXX")

# Inclusive value bounds per reading type; types are matched exactly and any
# other type passes whatever its value.
DEFAULT_RANGES = MappingProxyType(
    {
        "temperature": (-40.0, 120.0),
        "humidity": (0.0, 100.0),
        "co2": (0.0, 10000.0),
    }
)

# Fields that must be present (not null) for a reading to be kept.
REQUIRED_COLUMNS = ("device_id", "building", "type", "value", "event_time")

# Default publishing target and producer delivery settings.
DEFAULT_TOPIC = "sensor_readings"
PRODUCER_OPTIONS = MappingProxyType({"kafka.acks": "all", "kafka.retries": "5", "kafka.linger.ms": "20"})


@dataclass(frozen=True)
class SensorRules:
    """Everything that decides whether a reading is valid.

    Text that does not have the default form of a time may have one of
    ``extra_time_forms``. ``ranges`` maps a type name to inclusive
    (low, high) bounds.
    """

    schema: StructType = READING_SCHEMA
    extra_time_forms: tuple[TimeForm, ...] = ()
    required: tuple[str, ...] = REQUIRED_COLUMNS
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=lambda: DEFAULT_RANGES)

    def with_ranges(self, ranges: Mapping[str, tuple[float, float]]) -> SensorRules:
        return replace(self, ranges=MappingProxyType(dict(ranges)))

    def with_fields(self, fields: StructType) -> SensorRules:
        """These rules with further fields read from each message body, which Silver then keeps as columns of its own."""
        return replace(self, schema=StructType([*self.schema.fields, *fields.fields]))

    @property
    def silver_columns(self) -> tuple[str, ...]:
        """Silver's columns: the usual ones, then those of further body fields."""
        return (*SILVER_COLUMNS, *(name for name in self.schema.names if name not in READING_FIELDS))


DEFAULT_RULES = SensorRules()
# What newer devices report about themselves in each message body.
DEVICE_FIELDS = StructType([StructField("fw", StringType()), StructField("rssi", IntegerType()), StructField("battery_pct", IntegerType())])

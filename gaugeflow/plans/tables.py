"""Queries over the stored sensor tables, one function per report or job.

Tables read: ``sensor_messages`` (topic records), ``landed_lines`` (lines of
landed JSON files), ``raw_readings`` (typed readings), ``bronze_readings`` and
``silver_readings`` (the two ingest tables). Queries whose output carries an
ingest time take a fixed clock where stated, so their result is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.times import event_time, iso_utc
from gaugeflow.operators import alerts, cleaning, history, lines, messages, monitoring, positions, profile, registry, reports, timeseries, ventilation
from gaugeflow.rules import DEFAULT_TOPIC, POSITION_COLUMNS
from gaugeflow.sources.tables import read_named, read_table, write_keyed, write_new_table
from gaugeflow.streaming.workspace import fresh_location

# The fixed ingest clock of the projection reports, which makes their output reproducible.
FIXED_CLOCK = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
# Readings from this time on decide where a device stands in the registry.
REGISTRY_SINCE = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_named(spark, folder, name)


# Message decoding and parsing ------------------------------------------------


def envelope_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records with key and body as text and the record time as kafka_timestamp."""
    return messages.decode_envelope(_t(spark, folder, "sensor_messages"))


def json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's position and its body parsed into a reading struct."""
    return messages.parsed_readings(_t(spark, folder, "sensor_messages"))


def payload_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded lineage columns followed by the seven parsed reading fields, one parse per body."""
    return messages.payload_columns(_t(spark, folder, "sensor_messages"))


def silver_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as Silver's fourteen columns (fixed ingest clock), nothing filtered."""
    return messages.messages_to_silver_rows(_t(spark, folder, "sensor_messages"), clock=FIXED_CLOCK)


def clean_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records to valid Silver rows, stamped with the run's current time."""
    return messages.clean_messages(_t(spark, folder, "sensor_messages"))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the records that Silver validation drops to a quarantine table, each with the first check it failed."""
    target = fresh_location(spark, "quarantined-messages")
    write_new_table(messages.rejected_messages(_t(spark, folder, "sensor_messages")), target, "parquet")
    return read_table(spark, target, "parquet")


def cleaning_funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many records survive each validation stage."""
    return messages.funnel_counts(_t(spark, folder, "sensor_messages"))


def silver_backfill_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rebuilt in one batch from every retained record, into a fresh table.

    Here the retained records are the stored copy of the topic; against a
    broker use ``sources.topic.topic_batch`` (earliest to latest offsets).
    All rows share the run's single ingest time.
    """
    target = fresh_location(spark, "silver-backfill")
    write_new_table(messages.clean_messages(_t(spark, folder, "sensor_messages")), target, "parquet")
    return read_table(spark, target, "parquet")


# Readings across tables ---------------------------------------------------


def unified_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write one history table of Bronze and Silver that holds each reading once, and read it back."""
    target = fresh_location(spark, "unified-readings")
    write_new_table(history.unified_readings(_t(spark, folder, "bronze_readings"), _t(spark, folder, "silver_readings")), target, "parquet")
    return read_table(spark, target, "parquet")


def device_registry_join(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with their device's registry entry, flagged where building or floor disagree."""
    return history.with_registry(_t(spark, folder, "silver_readings"), _t(spark, folder, "device_registry"))


# Reading validation -------------------------------------------------------


def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw reading's timestamp text and the instant it denotes, or null."""
    raw = _t(spark, folder, "raw_readings")
    return raw.select("timestamp", event_time("timestamp").alias("event_time"))


def required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with every required field present, plus their event time."""
    return cleaning.require(cleaning.with_event_time(_t(spark, folder, "raw_readings")))


def range_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings that pass their type's range rule."""
    return cleaning.within_ranges(_t(spark, folder, "raw_readings"))


def ingest_time_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings stamped with the run's current time as ingest_time."""
    return cleaning.stamp(_t(spark, folder, "raw_readings"))


def bronze_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw reading as Bronze's eight columns (fixed ingest clock), nothing filtered."""
    return cleaning.readings_to_bronze_rows(_t(spark, folder, "raw_readings"), clock=FIXED_CLOCK)


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings to valid Bronze rows, stamped with the run's current time."""
    return cleaning.clean_readings(_t(spark, folder, "raw_readings"))


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw readings that Bronze validation drops to a quarantine table, each with the first check it failed."""
    target = fresh_location(spark, "quarantined-readings")
    write_new_table(cleaning.rejected_readings(_t(spark, folder, "raw_readings")), target, "parquet")
    return read_table(spark, target, "parquet")


def bad_timestamp_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with an unparseable timestamp, counted by the form of the text."""
    return cleaning.bad_timestamp_forms(_t(spark, folder, "raw_readings"))


def iso_utc_format(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze event times rendered as whole-second UTC text."""
    bronze = _t(spark, folder, "bronze_readings")
    return bronze.select("event_time", iso_utc("event_time").alias("timestamp_text"))


# Publishing -----------------------------------------------------------------


def message_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings as message frames: device id key, JSON body."""
    return messages.encode_messages(_t(spark, folder, "raw_readings"))


def readings_publish(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The frames ``sources.topic.publish`` sends for every raw reading."""
    return messages.message_frame(messages.encode_messages(_t(spark, folder, "raw_readings")), topic)


def bronze_republish(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Bronze rows as reading messages, event time as UTC text, ready for ``publish``."""
    readings = messages.bronze_to_readings(_t(spark, folder, "bronze_readings"))
    return messages.message_frame(messages.encode_messages(readings), topic)


def topic_publish(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Stored records' key and value bytes as frames for ``publish``, unchanged."""
    return messages.message_frame(_t(spark, folder, "sensor_messages"), topic)


# Reports over the stored tables ---------------------------------------------


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The Silver table's latest committed contents."""
    return read_table(spark, f"{folder.rstrip('/')}/silver_readings.parquet", "parquet")


def bronze_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any five Bronze rows."""
    return reports.preview(_t(spark, folder, "bronze_readings"), 5)


def latest_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most recently ingested Bronze rows in a fixed order."""
    return reports.latest_bronze(_t(spark, folder, "bronze_readings"), 20)


def silver_latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most recently ingested Silver rows, ties by position."""
    return reports.latest_silver(_t(spark, folder, "silver_readings"), 20)


def device_type_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every Bronze row's (device_id, type), sorted, duplicates kept."""
    return reports.listing(_t(spark, folder, "bronze_readings"), ("device_id", "type"))


def key_device_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows whose message key is missing or differs from the device id."""
    return positions.key_device_mismatches(_t(spark, folder, "silver_readings"))


def silver_replayed_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Message positions stored more than once in Silver."""
    return positions.replayed_positions(_t(spark, folder, "silver_readings"))


def silver_dedup_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Write Silver as a table keyed by message position, each with its earliest-ingested copy, and read it back."""
    target = fresh_location(spark, "silver-by-position")
    write_keyed(positions.without_replays(_t(spark, folder, "silver_readings")), target, POSITION_COLUMNS, "parquet")
    return read_table(spark, target, "parquet")


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    return positions.offset_gaps(_t(spark, folder, "sensor_messages"))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Message load and key skew per topic partition."""
    return profile.partition_load(_t(spark, folder, "sensor_messages"))


def unexpected_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level body fields outside the reading schema, by message count and share."""
    return profile.unexpected_payload_fields(_t(spark, folder, "sensor_messages"))


def bronze_repeated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stored more than once in Bronze."""
    return profile.repeated_readings(_t(spark, folder, "bronze_readings"))


def unruled_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze readings per type that no range rule checks."""
    return profile.unruled_type_counts(_t(spark, folder, "bronze_readings"))


def type_unit_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze readings per (type, unit)."""
    return profile.type_unit_combinations(_t(spark, folder, "bronze_readings"))


def building_device_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and estimated distinct devices per building."""
    return profile.building_device_counts(_t(spark, folder, "bronze_readings"))


def hourly_device_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, type and UTC hour: count, min, max and mean value, replays counted once."""
    return timeseries.hourly_device_stats(_t(spark, folder, "silver_readings"))


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per type, percentiles of the delay from event time to ingest time."""
    return timeseries.ingest_lag_quantiles(_t(spark, folder, "silver_readings"))


def device_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose event times stray more than a day from their send times."""
    return timeseries.device_clock_skew(_t(spark, folder, "silver_readings"))


def device_offline_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of more than six hours without a message, per device."""
    return timeseries.silent_periods(_t(spark, folder, "silver_readings"))


def device_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's latest reading per type over the whole Silver table."""
    return timeseries.latest_state(_t(spark, folder, "silver_readings"))


def co2_floor_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Each CO2 reading with its floor's last reported temperature and humidity, as input for ventilation control."""
    return monitoring.floor_climate(_t(spark, folder, "silver_readings"))


def unusual_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far outside what their own device normally reports, which range rules let through."""
    return monitoring.unusual_readings(_t(spark, folder, "silver_readings"))


def sensor_peer_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """How far each sensor reads above or below its peers in the same building and month, to find those that need calibration."""
    return monitoring.peer_offsets(_t(spark, folder, "silver_readings"))


def floor_co2_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of measured and of high CO2 per floor and day, as evidence of sufficient ventilation."""
    return ventilation.floor_co2_hours(_t(spark, folder, "silver_readings"))


def standard_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Silver readings with one spelling per building, type and unit, written as a table for reports."""
    return _written(spark, "standard-readings", registry.standard_readings(_t(spark, folder, "silver_readings")))


def registry_update(spark: SparkSession, folder: str) -> DataFrame:
    """The device registry with new, moved and silent devices brought up to date, written as the new registry."""
    updated = registry.updated_registry(_t(spark, folder, "silver_readings"), _t(spark, folder, "device_registry"), REGISTRY_SINCE)
    return _written(spark, "device-registry", updated)


def silver_new_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Silver with firmware, signal strength and battery level as columns, filled from the stored message bodies."""
    source = f"{folder.rstrip('/')}/silver_readings.parquet"
    extended = history.add_silver_fields(spark, source, target=fresh_location(spark, "extended-silver"), fmt="parquet")
    return read_table(spark, extended, "parquet").drop("batch_id")


def _written(spark: SparkSession, label: str, df: DataFrame) -> DataFrame:
    target = fresh_location(spark, label)
    write_new_table(df, target, "parquet")
    return read_table(spark, target, "parquet")


# Landed files --------------------------------------------------------------


def file_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, readings read and readings kept."""
    return lines.file_ingest_counts(_t(spark, folder, "landed_lines"))


def gateway_reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per gateway and landing day: files, lines, readings, kept and the rejected share."""
    return lines.gateway_reject_rates(_t(spark, folder, "landed_lines"))


def duplicate_file_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files repeating an earlier file's content under another name."""
    return lines.duplicate_file_deliveries(_t(spark, folder, "landed_lines"))


def landed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw readings the landed lines yield, with their file, line and landing time.

    Traces any Bronze row back to the file and line it came from.
    """
    return lines.line_readings(_t(spark, folder, "landed_lines"))


def rejection_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected topic records per partition and first failed check."""
    rejected = messages.rejected_messages(_t(spark, folder, "sensor_messages"))
    return rejected.groupBy("topic", "partition", "reason").count().withColumnRenamed("count", "messages")


def ingest_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per table (bronze, silver) and ingest hour: batches, rows, newest event time and freshness."""
    return timeseries.ingest_freshness(
        {"bronze": _t(spark, folder, "bronze_readings"), "silver": _t(spark, folder, "silver_readings")}
    )


def device_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per device and UTC day of send time in Silver, replays counted once."""
    return timeseries.daily_volume(_t(spark, folder, "silver_readings"))


def co2_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """When each device's CO2 stayed above 1000 in Silver, with the peak and the reading that ended it."""
    return alerts.alerts(_t(spark, folder, "silver_readings"))

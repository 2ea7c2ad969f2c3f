"""Each batch query against its reference SQL over the stored tables, and the same results with ANSI mode off."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from gaugeflow.operators import cleaning, messages
from gaugeflow.plans import tables as plans
from gaugeflow.plans.tables import FIXED_CLOCK
from gaugeflow.sources.tables import read_named
from tests.oracle import assert_same_rows

# (query, reference SQL) pairs over the stored tables as they are.
EXACT = [
    (plans.event_time_parse, "event_time_parse"),
    (plans.required_fields, "required_fields"),
    (plans.range_by_type, "range_by_type"),
    (plans.bronze_projection, "bronze_projection"),
    (plans.rejected_readings, "rejected_readings"),
    (plans.iso_utc_format, "iso_utc_format"),
    (plans.device_type_listing, "device_type_listing"),
    (plans.latest_ingested, "latest_ingested"),
    (plans.bronze_repeated_readings, "bronze_repeated_readings"),
    (plans.unruled_type_counts, "unruled_type_counts"),
    (plans.type_unit_combinations, "type_unit_combinations"),
    (plans.silver_latest_report, "silver_latest_report"),
    (plans.table_scan, "table_scan"),
    (plans.key_device_mismatches, "key_device_mismatches"),
    (plans.silver_replayed_positions, "silver_replayed_positions"),
    (plans.silver_dedup_by_position, "silver_dedup_by_position"),
    (plans.hourly_device_stats, "hourly_device_stats"),
    (plans.device_clock_skew, "device_clock_skew"),
    (plans.device_offline_periods, "device_offline_periods"),
    (plans.device_latest_state, "device_latest_reading"),
    (plans.topic_offset_gaps, "topic_offset_gaps"),
    (plans.partition_load, "partition_load"),
    (plans.topic_publish, "topic_publish"),
    (plans.unexpected_payload_fields, "unexpected_payload_fields"),
    (plans.duplicate_file_deliveries, "duplicate_file_deliveries"),
    (plans.file_ingest_counts, "file_ingest_counts"),
    (plans.landed_readings, "landed_readings"),
    (plans.device_daily_volume, "device_daily_volume"),
    (plans.gateway_reject_rates, "gateway_reject_rates"),
    (plans.ingest_freshness, "ingest_freshness"),
    (plans.bad_timestamp_forms, "bad_timestamp_forms"),
    (plans.unified_readings, "unified_readings"),
    (plans.device_registry_join, "device_registry_join"),
    (plans.co2_floor_climate, "co2_floor_climate"),
    (plans.unusual_readings, "unusual_readings"),
    (plans.co2_alerts, "co2_alerts"),
    (plans.sensor_peer_offsets, "sensor_peer_offsets"),
    (plans.floor_co2_hours, "floor_co2_hours"),
    (plans.standard_readings, "standard_readings"),
    (plans.registry_update, "registry_update"),
]


def test_clean_readings_with_fixed_clock(spark, tables):
    raw = read_named(spark, tables, "raw_readings")
    assert_same_rows(cleaning.clean_readings(raw, clock=FIXED_CLOCK), "clean_readings_fixed_clock", tables)


def test_landed_readings_match_file_source_rules(spark, tables):
    df = plans.landed_readings(spark, tables).drop("file_path", "line_number", "file_modified")
    assert_same_rows(df, "json_file_stream", tables)


@pytest.fixture(scope="module")
def utf8_messages(tmp_path_factory, tables) -> str:
    """A copy of the topic table without records whose key or body is invalid UTF-8.

    What invalid bytes decode to is left open, so the exact comparison runs
    on the records whose text is fully determined.
    """
    folder = str(tmp_path_factory.mktemp("utf8"))
    src = os.path.join(tables, "sensor_messages.parquet")
    con = duckdb.connect()
    con.execute(
        f"COPY (SELECT * FROM read_parquet('{src}') WHERE (key IS NULL OR try(decode(key)) IS NOT NULL)"
        f" AND (value IS NULL OR try(decode(value)) IS NOT NULL)) TO '{folder}/sensor_messages.parquet' (FORMAT parquet)"
    )
    return folder


MESSAGE_QUERIES = [
    (plans.envelope_decode, "envelope_decode"),
    (plans.payload_flatten, "payload_flatten"),
    (plans.silver_projection, "silver_projection"),
    (plans.rejected_messages, "rejected_messages"),
    (plans.cleaning_funnel_counts, "cleaning_funnel_counts"),
    (plans.rejection_reason_counts, "rejection_reason_counts"),
]


def test_clean_messages_with_fixed_clock(spark, utf8_messages):
    env = read_named(spark, utf8_messages, "sensor_messages")
    assert_same_rows(messages.clean_messages(env, clock=FIXED_CLOCK), "clean_messages_fixed_clock", utf8_messages)


@pytest.mark.parametrize(
    "query",
    [plans.rejected_readings, plans.silver_projection, plans.file_ingest_counts, plans.partition_load, plans.iso_utc_format],
    ids=lambda q: q.__name__,
)
def test_results_do_not_depend_on_ansi_mode(spark, sf001, query):
    from tests.oracle import _norm, spark_rows

    def rows():
        return Counter(tuple(map(_norm, r)) for r in spark_rows(query(spark, sf001))[1])

    with_ansi = rows()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        without_ansi = rows()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert with_ansi == without_ansi

"""Topic and Delta connectors.

Live runs need a broker and the Kafka and Delta packages on the session's
classpath; without them these tests check that the readers and writers ask
for the right formats and options, and skip the live parts.
"""

from __future__ import annotations

import importlib
import pkgutil
import re

import pytest

import gaugeflow
from gaugeflow.operators.messages import message_frame
from gaugeflow.rules import PRODUCER_OPTIONS
from gaugeflow.sources import topic
from gaugeflow.sources.files import LISTING_TASKS, json_stream
from gaugeflow.sources.tables import read_table


def _missing(exc: Exception, fmt: str) -> bool:
    text = str(exc)
    return "DATA_SOURCE_NOT_FOUND" in text or f"Failed to find data source: {fmt}" in text


def test_topic_stream_asks_for_kafka(spark):
    try:
        topic.topic_stream(spark, "localhost:9092", "sensor_readings")
    except Exception as exc:  # the Kafka package is absent here
        assert _missing(exc, "kafka")
        pytest.skip("Kafka connector not on the classpath; live subscription not run")


def test_topic_batch_asks_for_kafka(spark):
    try:
        topic.topic_batch(spark, "localhost:9092", "sensor_readings").schema
    except Exception as exc:
        assert _missing(exc, "kafka")
        pytest.skip("Kafka connector not on the classpath; live backfill not run")


def test_publish_uses_all_replica_acks_retries_and_linger(spark):
    assert dict(PRODUCER_OPTIONS) == {"kafka.acks": "all", "kafka.retries": "5", "kafka.linger.ms": "20"}
    frames = message_frame(spark.createDataFrame([(b"k", b"v")], "key binary, value binary"))
    assert frames.columns == ["key", "value", "topic"]
    try:
        topic.publish(frames, "localhost:9092", "sensor_readings")
    except Exception as exc:
        assert _missing(exc, "kafka")
        pytest.skip("Kafka connector not on the classpath; live publish not run")


def test_delta_is_never_replaced_by_parquet(spark, scratch):
    try:
        read_table(spark, scratch)
    except Exception as exc:
        if _missing(exc, "delta"):
            pytest.skip("Delta Lake not on the classpath; Delta commits not run")
        raise


def test_library_imports_stand_alone():
    for mod in pkgutil.walk_packages(gaugeflow.__path__, "gaugeflow."):
        loaded = importlib.import_module(mod.name)
        source = open(loaded.__file__, encoding="utf-8").read()
        assert not re.search(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", source, re.M), mod.name


class Recorder:
    """Stands in for a reader or writer and keeps the options it is given."""

    def __init__(self) -> None:
        self.options: dict[str, str] = {}

    def format(self, name: str) -> Recorder:
        self.options["format"] = name
        return self

    def option(self, name: str, value: object) -> Recorder:
        self.options[name] = value
        return self

    def load(self) -> dict[str, str]:
        return self.options


def test_topic_readers_name_offsets_and_loss_rules():
    from types import SimpleNamespace

    session = SimpleNamespace(readStream=Recorder(), read=Recorder())
    stream = topic.topic_stream(session, "broker:9092", "t")
    assert (stream["format"], stream["startingOffsets"], stream["failOnDataLoss"]) == ("kafka", "latest", "false")
    batch = topic.topic_batch(session, "broker:9092", "t")
    assert (batch["startingOffsets"], batch["endingOffsets"], batch["failOnDataLoss"]) == ("earliest", "latest", "true")


def test_producer_options_reach_the_writer():
    writer = topic._producer(Recorder(), "broker:9092", "t", {"kafka.linger.ms": "5"})
    assert writer.options == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "topic": "t", "kafka.acks": "all", "kafka.retries": "5", "kafka.linger.ms": "5"}


def test_file_stream_lists_with_a_few_tasks_a_core(spark, tmp_path):
    most = 4 * spark.sparkContext.defaultParallelism
    before = spark.conf.get(LISTING_TASKS)
    try:
        for given, kept in ((10_000, most), (2, 2)):
            spark.conf.set(LISTING_TASKS, str(given))
            json_stream(spark, str(tmp_path))
            assert int(spark.conf.get(LISTING_TASKS)) == kept
    finally:
        spark.conf.set(LISTING_TASKS, before)

"""The topic archive holds each message once, and a Silver table gains fields without losing rows."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from gaugeflow.operators.messages import clean_messages, with_body_fields
from gaugeflow.rules import  ENVELOPE_FIELDS
from gaugeflow.sources.topic import envelope_stream
from gaugeflow.streaming.archive import archive_messages, read_archive
from gaugeflow.streaming.jobs import BOUNDED, run_to_end
from tests.rows import FIXED, envelopes

FMT = "parquet"


def _rows(df) -> Counter:
    return Counter(tuple("NaN" if v != v else bytes(v) if isinstance(v, bytearray) else v for v in row) for row in df.collect())


def test_archive_keeps_every_message_once(spark, sf0001, scratch):
    topic = spark.read.parquet(f"{sf0001}/sensor_messages.parquet").select(*ENVELOPE_FIELDS)
    odd = envelopes(spark, [None, "", "{cut", b"\xff\xfe"], [None, b"", b"\xff", b"k"]).withColumn("topic", F.lit("other"))
    folder, archive = os.path.join(scratch, "topic"), os.path.join(scratch, "archive")

    def run(checkpoint):
        run_to_end(archive_messages(envelope_stream(spark, folder), archive, os.path.join(scratch, checkpoint), FMT, BOUNDED))

    topic.where("offset % 2 = 0").write.parquet(folder)
    run("a")
    topic.where("offset % 2 = 1").unionByName(odd).write.mode("append").parquet(folder)
    run("a")
    run("a")
    run("lost")  # a new checkpoint reads the topic from its start
    kept = read_archive(spark, archive, FMT)
    everything = topic.unionByName(odd)
    assert _rows(kept.select(*ENVELOPE_FIELDS)) == _rows(everything)
    date = F.to_date(F.to_utc_timestamp("timestamp", spark.conf.get("spark.sql.session.timeZone")))
    assert kept.where(~F.col("send_date").eqNullSafe(date)).count() == 0
    assert _rows(clean_messages(kept, clock=FIXED)) == _rows(clean_messages(everything, clock=FIXED))


def test_archive_of_an_empty_topic(spark, scratch):
    folder, archive = os.path.join(scratch, "topic"), os.path.join(scratch, "archive")
    envelopes(spark, ["{}"]).limit(0).write.parquet(folder)
    run_to_end(archive_messages(envelope_stream(spark, folder), archive, os.path.join(scratch, "a"), FMT, BOUNDED))
    assert read_archive(spark, archive, FMT).count() == 0


@pytest.mark.parametrize(
    "body,expected",
    [
        ('{"fw": "3.1", "rssi": -70, "battery_pct": 80}', ("3.1", -70, 80)),
        ('{"fw": 3.10, "rssi": "-70", "battery_pct": 80.0}', ("3.10", None, None)),
        ('{"fw": 7, "rssi": 2147483648, "battery_pct": -2147483648}', ("7", None, -2147483648)),
        ('{"FW": "3.1", "in": {"rssi": 1}, "value": NaN, "battery_pct": 5}', (None, None, 5)),
        ('{"fw": null, "rssi": 1.5e1, "value": -Infinity}', (None, None, None)),
        ('{"fw": "3.1"} {"fw": "3.2"}', (None, None, None)),
        ('[{"fw": "3.1"}]', (None, None, None)),
        ('{"fw": "3.1", "rssi": 4', (None, None, None)),
        ("", (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_new_fields_come_from_the_body(spark, body, expected):
    rows = spark.createDataFrame([(1, body)], "id int, raw_json string")
    once = with_body_fields(rows)
    assert [tuple(r) for r in once.collect()] == [(1, body, *expected)]
    assert with_body_fields(once).collect() == once.collect()

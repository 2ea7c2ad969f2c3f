"""File streams, sinks, restarts and stateful jobs on small folders the tests build."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators.cleaning import clean_readings
from gaugeflow.operators.lines import file_ingest_counts, line_readings
from gaugeflow.operators.timeseries import latest_state
from gaugeflow.rules import READING_SCHEMA
from gaugeflow.sources.files import json_batch, json_stream
from gaugeflow.sources.tables import append_to_table, compact_table, read_table
from gaugeflow.streaming.jobs import BOUNDED, ingest_files, ingest_readings, maintain_latest_state, run_to_end
from tests.rows import FIXED, readings, valid

FMT = "parquet"


def _reading(i, **kw):
    r = dict(timestamp=f"2026-09-01T00:00:{i % 60:02d}Z", device_id=f"sensor-{i:03d}", building="A", floor=1,
             type="co2", value=400.0 + i, unit="ppm")
    r.update(kw)
    return json.dumps(r)


def _land(folder, name, lines, newline="\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(newline.join(lines))
    return path


def _rows(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_each_file_once_across_restarts(spark, scratch):
    land, table, ck = (os.path.join(scratch, d) for d in ("landing", "bronze", "ck"))
    _land(land, "date=2026-09-01/gw-001/a.jsonl", [_reading(i) for i in range(5)])
    _land(land, "date=2026-09-01/gw-002/b.jsonl", [_reading(i) for i in range(5, 8)])
    run_to_end(ingest_files(spark, land, table, ck, fmt=FMT, trigger=BOUNDED))
    assert read_table(spark, table, FMT).count() == 8
    run_to_end(ingest_files(spark, land, table, ck, fmt=FMT, trigger=BOUNDED))
    assert read_table(spark, table, FMT).count() == 8
    _land(land, "date=2026-09-02/gw-001/c.jsonl", [_reading(i) for i in range(8, 10)])
    _land(land, "date=2026-09-01/gw-001/a.jsonl", [_reading(i) for i in range(50, 60)])  # rewritten under a read name
    run_to_end(ingest_files(spark, land, table, ck, fmt=FMT, trigger=BOUNDED))
    out = read_table(spark, table, FMT)
    assert out.count() == 10
    assert out.columns == ["device_id", "building", "floor", "type", "value", "unit", "event_time", "ingest_time"]


def test_lost_commit_marker_does_not_write_a_batch_twice(spark, scratch):
    land, table, ck = (os.path.join(scratch, d) for d in ("landing", "bronze", "ck"))
    _land(land, "a.jsonl", [_reading(i) for i in range(4)])
    run_to_end(ingest_files(spark, land, table, ck, fmt=FMT, trigger=BOUNDED))
    commits = os.path.join(ck, "commits")
    for marker in os.listdir(commits):  # the marker and its hidden checksum file
        os.remove(os.path.join(commits, marker))
    run_to_end(ingest_files(spark, land, table, ck, fmt=FMT, trigger=BOUNDED))
    assert read_table(spark, table, FMT).count() == 4


def test_line_rules_equal_the_file_source(spark, scratch):
    land = os.path.join(scratch, "landing")
    # Made-up lines covering each way a landed line can be malformed.
    lines = [_reading(1), "", "   ", "\t", "[" + _reading(2) + "," + _reading(3) + "]", "{", '"device_id": "x",', "}",
             "123", "[]", "[1, 2]", _reading(4).replace('"floor": 1', '"floor": 8.5'), '"text"', "null",
             _reading(5).replace("405.0", "NaN"), _reading(6)]
    _land(land, "f1.jsonl", lines)
    _land(land, "f2.jsonl", [_reading(7), _reading(7)], newline="\r\n")
    from_files = json_batch(spark, land).withColumn("file", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1))
    table = spark.createDataFrame(
        [("f1.jsonl", i + 1, l, FIXED) for i, l in enumerate(lines)] + [("f2.jsonl", i + 1, _reading(7), FIXED) for i in range(2)],
        "file_path string, line_number int, line string, file_modified timestamp",
    )
    from_lines = line_readings(table).withColumnRenamed("file_path", "file").drop("line_number", "file_modified")
    assert _rows(from_files.select("file", *READING_SCHEMA.fieldNames())) == _rows(from_lines.select("file", *READING_SCHEMA.fieldNames()))
    counts = {r.file_path: (r.lines, r.readings, r.kept) for r in file_ingest_counts(table).collect()}
    assert counts["f1.jsonl"] == (len(lines), from_files.where("file = 'f1.jsonl'").count(), 5)
    assert counts["f2.jsonl"] == (2, 2, 2)


def test_any_batching_gives_the_same_rows(spark, scratch, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_readings.parquet")
    staged = os.path.join(scratch, "raw")
    raw.write.option("maxRecordsPerFile", 400).parquet(staged)
    results = []
    for per_trigger in (1, 3):
        table, ck = os.path.join(scratch, f"t{per_trigger}"), os.path.join(scratch, f"c{per_trigger}")
        stream = spark.readStream.schema(READING_SCHEMA).option("maxFilesPerTrigger", str(per_trigger)).parquet(staged)
        run_to_end(ingest_readings(stream, table, ck, fmt=FMT, trigger=BOUNDED))
        results.append(read_table(spark, table, FMT))
    batch = clean_readings(raw).drop("ingest_time")
    assert _rows(results[0].drop("ingest_time")) == _rows(results[1].drop("ingest_time")) == _rows(batch)
    per_batch = results[0].groupBy("ingest_time").count().count()
    assert per_batch >= 2


def test_ingest_time_is_one_value_per_batch_and_never_decreases(spark, scratch):
    land, table, ck = (os.path.join(scratch, d) for d in ("landing", "bronze", "ck"))
    for b in range(3):
        _land(land, f"f{b}.jsonl", [_reading(i) for i in range(b * 10, b * 10 + 10)])
        os.utime(os.path.join(land, f"f{b}.jsonl"), (1_700_000_000 + b, 1_700_000_000 + b))
    run_to_end(ingest_files(spark, land, table, ck, fmt=FMT, trigger=BOUNDED, max_files_per_trigger=1))
    out = read_table(spark, table, FMT)
    groups = out.groupBy("ingest_time").agg(F.min("value").alias("lo")).orderBy("ingest_time").collect()
    assert len(groups) == 3
    assert [g.lo for g in groups] == sorted(g.lo for g in groups)


def test_quarantine_sink_splits_each_batch_once(spark, scratch):
    land, table, rej, ck = (os.path.join(scratch, d) for d in ("landing", "bronze", "rejected", "ck"))
    lines = [_reading(1), _reading(2, device_id=None), _reading(3, timestamp="bad"), _reading(4, value=1e6), "junk"]
    _land(land, "a.jsonl", lines)
    run_to_end(ingest_files(spark, land, table, ck, fmt=FMT, trigger=BOUNDED, quarantine=rej))
    run_to_end(ingest_files(spark, land, table, ck, fmt=FMT, trigger=BOUNDED, quarantine=rej))
    kept = spark.read.parquet(table)
    rejected = spark.read.parquet(rej)
    assert kept.count() == 1
    assert Counter(r.reason for r in rejected.collect()) == Counter(["missing_field", "bad_timestamp", "out_of_range", "bad_timestamp"])


def test_latest_state_survives_a_restart_and_equals_the_batch_rule(spark, scratch, sf001):
    silver = spark.read.parquet(f"{sf001}/silver_readings.parquet")
    staged, table, ck = (os.path.join(scratch, d) for d in ("arrivals", "state", "ck"))
    half = silver.agg(F.percentile_approx(F.unix_micros("ingest_time"), 0.5).alias("m")).first().m
    silver.where(F.unix_micros("ingest_time") <= half).write.parquet(os.path.join(staged, "step=1"))

    def stream():
        return spark.readStream.schema(silver.schema).option("recursiveFileLookup", "true").parquet(staged)

    run_to_end(maintain_latest_state(stream(), table, ck, FMT, BOUNDED))
    silver.where(F.unix_micros("ingest_time") > half).write.parquet(os.path.join(staged, "step=2"))
    run_to_end(maintain_latest_state(stream(), table, ck, FMT, BOUNDED))
    run_to_end(maintain_latest_state(stream(), table, ck, FMT, BOUNDED))
    assert _rows(read_table(spark, table, FMT)) == _rows(latest_state(silver))


def test_compaction_keeps_rows_and_reduces_files(spark, scratch, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_readings.parquet")
    small, ck, target = (os.path.join(scratch, d) for d in ("small", "ck", "compacted"))
    staged = os.path.join(scratch, "staged")
    bronze.write.option("maxRecordsPerFile", 200).parquet(staged)
    stream = spark.readStream.schema(bronze.schema).option("maxFilesPerTrigger", "4").parquet(staged)
    run_to_end(append_to_table(stream, small, ck, FMT, BOUNDED))
    before = len(glob.glob(os.path.join(small, "*.parquet")))
    compact_table(spark, small, target, FMT)
    after = len(glob.glob(os.path.join(target, "*.parquet")))
    assert after < before and after >= 1
    out = read_table(spark, target, FMT)
    assert out.columns == bronze.columns
    assert _rows(out) == _rows(bronze)


def test_stream_sources_have_fixed_schemas(spark, scratch):
    land = os.path.join(scratch, "landing")
    _land(land, "date=2026-09-01/gw-001/a.jsonl", [_reading(1)])
    assert json_stream(spark, land).schema == READING_SCHEMA
    assert readings(spark, [valid()]).schema == READING_SCHEMA


def test_deduplicated_silver_rewrite_is_idempotent(spark, scratch, sf001):
    from gaugeflow.operators.positions import first_copies
    from gaugeflow.rules import POSITION_COLUMNS
    from gaugeflow.sources.tables import write_keyed

    silver = spark.read.parquet(f"{sf001}/silver_readings.parquet")
    target = os.path.join(scratch, "silver-dedup")
    write_keyed(first_copies(silver), target, POSITION_COLUMNS, FMT)
    write_keyed(first_copies(silver), target, POSITION_COLUMNS, FMT)
    out = read_table(spark, target, FMT)
    assert out.count() == silver.select(*POSITION_COLUMNS).distinct().count()
    assert out.groupBy(*POSITION_COLUMNS).count().where("count > 1").count() == 0


def test_archived_landing_folder_keeps_only_unread_files(spark, scratch):
    land, archive, table, ck = (os.path.join(scratch, d) for d in ("landing", "archive", "bronze", "ck"))
    for i in range(3):
        _land(land, f"gw-001/f{i}.jsonl", [_reading(i)])
    run_to_end(ingest_files(spark, land, table, ck, fmt=FMT, trigger=BOUNDED, archive_dir=archive))
    _land(land, "gw-001/f9.jsonl", [_reading(9)])
    run_to_end(ingest_files(spark, land, table, ck, fmt=FMT, trigger=BOUNDED, archive_dir=archive))
    assert sorted(os.listdir(os.path.join(land, "gw-001"))) == ["f9.jsonl"]
    assert read_table(spark, table, FMT).count() == 4


def _drop_last_commit(ck):
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))


def test_quarantine_sink_replayed_batch_is_written_once(spark, scratch):
    land, table, rej, ck = (os.path.join(scratch, d) for d in ("landing", "bronze", "rejected", "ck"))
    _land(land, "a.jsonl", [_reading(1), _reading(2), _reading(3, device_id=None), "junk"])
    run_to_end(ingest_files(spark, land, table, ck, fmt=FMT, trigger=BOUNDED, quarantine=rej))
    _drop_last_commit(ck)
    run_to_end(ingest_files(spark, land, table, ck, fmt=FMT, trigger=BOUNDED, quarantine=rej))
    assert spark.read.parquet(table).count() == 2
    assert spark.read.parquet(rej).count() == 2


def test_quarantine_sink_with_a_new_checkpoint_replaces_no_earlier_batch(spark, scratch):
    land, table, rej = (os.path.join(scratch, d) for d in ("landing", "bronze", "rejected"))
    _land(land, "a.jsonl", [_reading(1), _reading(2), _reading(3, device_id=None)])
    for checkpoint in ("first", "second"):
        run_to_end(ingest_files(spark, land, table, os.path.join(scratch, checkpoint), fmt=FMT, trigger=BOUNDED, quarantine=rej))
    assert spark.read.parquet(table).count() == 4
    assert spark.read.parquet(rej).count() == 2


def test_latest_state_replayed_batch_changes_nothing(spark, scratch, sf001):
    silver = spark.read.parquet(f"{sf001}/silver_readings.parquet")
    staged, table, ck = (os.path.join(scratch, d) for d in ("arrivals", "state", "ck"))
    silver.write.option("maxRecordsPerFile", 1000).parquet(staged)

    def run():
        stream = spark.readStream.schema(silver.schema).option("maxFilesPerTrigger", "1").parquet(staged)
        run_to_end(maintain_latest_state(stream, table, ck, FMT, BOUNDED))

    run()
    _drop_last_commit(ck)
    run()
    assert _rows(read_table(spark, table, FMT)) == _rows(latest_state(silver))


def test_stream_plans_are_narrow(spark, scratch, sf001):
    import contextlib
    import io

    from gaugeflow.sources.topic import envelope_stream
    from gaugeflow.streaming.jobs import ingest_messages

    staged, table, ck = (os.path.join(scratch, d) for d in ("topic", "silver", "ck"))
    spark.read.parquet(f"{sf001}/sensor_messages.parquet").write.parquet(staged)
    query = ingest_messages(envelope_stream(spark, staged), table, ck, fmt=FMT, trigger=BOUNDED)
    run_to_end(query)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query.explain()
    plan = out.getvalue()
    assert "Exchange" not in plan and "EvalPython" not in plan
    assert plan.count("from_json") == 1


def test_file_stream_plan_is_narrow_with_pushed_filters(spark, scratch):
    import contextlib
    import io

    land, table, ck = (os.path.join(scratch, d) for d in ("landing", "bronze", "ck"))
    _land(land, "a.jsonl", [_reading(i) for i in range(5)])
    query = ingest_files(spark, land, table, ck, fmt=FMT, trigger=BOUNDED)
    run_to_end(query)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query.explain()
    plan = out.getvalue()
    assert "Exchange" not in plan and "EvalPython" not in plan
    assert "IsNotNull(device_id)" in plan


def test_old_files_landing_late_are_read_and_custom_ranges_start(spark, scratch):
    """A file dated ten days back that lands after the first run reaches Bronze; readings are made up for the test."""
    import os
    import time

    from gaugeflow.rules import DEFAULT_RULES
    from gaugeflow.streaming.jobs import BOUNDED, ingest_files, run_to_end

    line = '{"timestamp":"2026-09-01T00:00:00Z","device_id":"%s","building":"A","type":"co2","value":500}\n'
    rules = DEFAULT_RULES.with_ranges({"co2": (400.0, 800.0)})
    os.makedirs(f"{scratch}/in")
    for name, age in (("new", 0), ("old", 10 * 86400)):
        path = f"{scratch}/in/{name}.jsonl"
        with open(path, "w") as out:
            out.write(line % name)
        os.utime(path, (time.time() - age,) * 2)
        run_to_end(ingest_files(spark, f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/state", rules, fmt="parquet", trigger=BOUNDED))
    assert sorted(r.device_id for r in spark.read.parquet(f"{scratch}/bronze").collect()) == ["new", "old"]

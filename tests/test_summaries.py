"""Statistics and alerts kept by a stream: any order of arrival, repeats and restarts give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from gaugeflow.operators.alerts import alerts
from gaugeflow.operators.timeseries import hourly_device_stats
from gaugeflow.streaming import summaries
from gaugeflow.streaming.jobs import BOUNDED, run_to_end
from tests.oracle import _norm, spark_rows
from tests.rows import UTC

FMT = "parquet"
SCHEMA = (
    "topic string, partition int, offset bigint, device_id string, building string, floor int, type string, value double,"
    " event_time timestamp, kafka_timestamp timestamp, ingest_time timestamp"
)
T0 = dt.datetime(2026, 9, 1, tzinfo=UTC)


def _silver(count: int = 400) -> list[tuple]:
    """Made-up readings of three devices over nine hours: long and short runs, equal send times, NaN, other types."""
    draw = random.Random(4)
    rows = []
    for offset in range(count):
        device = draw.choice(["a", "a", "b", "B"])
        sent = T0 + dt.timedelta(minutes=draw.randrange(540))
        high = draw.random() < (1 if sent.hour in (2, 3, 4) else 0.4)
        value = float("nan") if draw.random() < 0.05 else float("inf") if draw.random() < 0.02 else 1000.0 + (draw.randrange(1, 50) if high else -draw.randrange(50))
        rows.append(("t", offset % 3, offset, device, "B", draw.choice([None, 1, 2]), draw.choice(["co2"] * 5 + ["CO2", "humidity"]), value, sent, sent, T0 + dt.timedelta(days=1)))
    return rows


def _plain_alerts(rows: list[tuple], limit: float = 1000.0) -> Counter:
    of_device = defaultdict(list)
    for r in rows:
        if r[6] == "co2" and r[7] == r[7]:
            of_device[r[3]].append(r)
    out = Counter()
    for readings in of_device.values():
        readings.sort(key=lambda r: (r[9], *r[:3]))
        run = []
        for r in [*readings, None]:
            if r is not None and r[7] > limit:
                run.append(r)
            elif run:
                first = run[0]
                out[(*first[:6], first[9], r and r[9], len(run), max(x[7] for x in run))] += 1
                run = []
    return out


def _found(df) -> Counter:
    return Counter(tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in row) for row in df.collect())


def _same(a, b) -> None:
    assert Counter(tuple(map(_norm, r)) for r in spark_rows(a)[1]) == Counter(tuple(map(_norm, r)) for r in spark_rows(b)[1])


def test_alerts_equal_a_plain_loop(spark):
    rows = _silver()
    want = _plain_alerts(rows)
    # Runs over whole hours, and one still open, are among them.
    assert any(key[7] is None for key in want) and any(key[7] and key[7] - key[6] > dt.timedelta(hours=2) for key in want)
    assert _found(alerts(spark.createDataFrame(rows, SCHEMA))) == want
    assert alerts(spark.createDataFrame([], SCHEMA)).count() == 0


def _drop_last_commit(checkpoint: str) -> None:
    """As if the query had stopped after writing its last batch, before noting that it did."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))


@pytest.fixture()
def arrivals(spark, scratch):
    """Readings in random order over several batches, some of them delivered twice."""
    rows = _silver()
    draw = random.Random(8)
    again = [(*r[:10], r[10] + dt.timedelta(days=2)) for r in draw.sample(rows, 60)]
    order = draw.sample(rows, len(rows)) + again
    staged = os.path.join(scratch, "arrivals")

    def add(low: int, high: int):
        for at in range(low, high, 80):
            spark.createDataFrame(order[at : min(at + 80, high)], SCHEMA).coalesce(1).write.mode("append").parquet(staged)

    def stream():
        return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(staged)

    return rows, add, stream


@pytest.mark.parametrize("range_filter_limit", [256, 0])
def test_alert_table_takes_late_readings_and_restarts(spark, scratch, arrivals, monkeypatch, range_filter_limit):
    monkeypatch.setattr(summaries, "RANGE_FILTER_LIMIT", range_filter_limit)
    rows, add, stream = arrivals
    readings, table, checkpoint, fresh = (os.path.join(scratch, d) for d in ("readings", "alerts", "ck", "ck2"))
    run = lambda ck: run_to_end(summaries.maintain_alerts(stream(), readings, table, ck, fmt=FMT, trigger=BOUNDED))
    add(0, 240)
    run(checkpoint)
    _drop_last_commit(checkpoint)
    add(240, 460)
    run(checkpoint)
    assert _found(summaries.read_alerts(spark, table, FMT)) == _plain_alerts(rows)
    run(fresh)  # a lost checkpoint: everything is read again
    assert _found(summaries.read_alerts(spark, table, FMT)) == _plain_alerts(rows)


def test_hourly_stats_add_partial_sums_and_survive_restarts(spark, scratch, arrivals):
    rows, add, stream = arrivals
    positions, table, checkpoint, fresh = (os.path.join(scratch, d) for d in ("positions", "hourly", "ck", "ck2"))
    run = lambda ck: run_to_end(summaries.maintain_hourly_stats(stream(), positions, table, ck, FMT, BOUNDED))
    add(0, 240)
    run(checkpoint)
    _drop_last_commit(checkpoint)
    add(240, 460)
    run(checkpoint)
    run(fresh)
    _same(summaries.read_hourly_stats(spark, positions, table, FMT), hourly_device_stats(spark.createDataFrame(rows, SCHEMA)))
    # A batch that stopped between its two writes has sums but no positions.
    spark.read.parquet(table).drop("batch").write.parquet(f"{table}/batch=stopped-7")
    _same(summaries.read_hourly_stats(spark, positions, table, FMT), hourly_device_stats(spark.createDataFrame(rows, SCHEMA)))


def test_no_batch_reads_positions_outside_its_ranges(spark, scratch):
    path = os.path.join(scratch, "positions")
    spark.range(1000).selectExpr("'t' as topic", "0 as partition", "id as offset").write.parquet(f"{path}/batch=old-0")
    new = spark.createDataFrame([("t", 0, 990), ("t", 0, 1005)], "topic string, partition int, offset bigint")
    rest = summaries._unrecorded(new, path, FMT, "now-1")
    assert [r.offset for r in rest.collect()] == [1005]
    plan = rest._jdf.queryExecution().executedPlan().toString()
    assert ">= 990" in plan and "EqualTo(partition,0" in plan

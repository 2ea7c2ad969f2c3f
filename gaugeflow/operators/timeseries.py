"""Time-based analyses of Silver: hourly statistics, ingest lag, clock skew,
silent periods and each device's latest reading.

Where replayed copies must count once, rows are first reduced to one per
message position with ``first_copies``. Every grouping is an aggregate with a
map-side phase; nothing collects a device's readings into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.positions import first_copies, floor_div

READING_STATE = ("building", "floor", "value", "unit")


def _seconds_between(later: str, earlier: str) -> Column:
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def _not_nan(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


HOURLY_COLUMNS = ("device_id", "type", "event_time", "value")
HOURLY_KEYS = ("device_id", "type", "window_start")


def hourly_partials(rows: DataFrame) -> DataFrame:
    """Mergeable hourly aggregates of rows that are already one per position.

    Besides count, min and max it keeps the sum and the number of non-NaN
    values, so two partials of one window combine into the partial of their
    union; ``hourly_from_partials`` turns them into the reported columns.
    """
    return (
        rows.groupBy("device_id", "type", F.window("event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min(_not_nan("value")).alias("min_value"),
            F.max(_not_nan("value")).alias("max_value"),
            F.sum(_not_nan("value")).alias("value_sum"),
            F.count(_not_nan("value")).alias("values"),
        )
        .select(
            "device_id",
            "type",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "readings",
            "min_value",
            "max_value",
            "value_sum",
            "values",
        )
    )


def merged_partials(partials: DataFrame) -> DataFrame:
    """Partials of different readings, several for one window, as one for each window."""
    sums = [F.sum(c).alias(c) for c in ("readings", "value_sum", "values")]
    return partials.groupBy(*HOURLY_KEYS, "window_end").agg(*sums, F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    avg = F.when(F.col("values") > 0, F.col("value_sum") / F.col("values"))
    return partials.select(*HOURLY_KEYS, "window_end", "readings", "min_value", "max_value", avg.alias("avg_value"))


def hourly_device_stats(silver: DataFrame) -> DataFrame:
    """Count, min, max and mean value per device, type and UTC hour of event time.

    Replayed copies count once. Hours are aligned to the epoch, so they do
    not depend on the session time zone. NaN values are counted but left out
    of min, max and mean.
    """
    return hourly_from_partials(hourly_partials(first_copies(silver, list(HOURLY_COLUMNS))))


def ingest_lag_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per type, the exact reading count and the 50th, 90th and 99th percentile of ingest lag.

    Lag is ingest time minus event time in seconds. Percentiles come from
    ``percentile_approx``, whose mergeable summaries keep rank error below
    ``1 / accuracy`` and always return an observed lag.
    """
    rows = first_copies(silver, ["type", "event_time", "ingest_time"])
    lag = _seconds_between("ingest_time", "event_time")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("type")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "type",
            "readings",
            F.col("_q")[0].alias("lag_p50_s"),
            F.col("_q")[1].alias("lag_p90_s"),
            F.col("_q")[2].alias("lag_p99_s"),
        )
    )


def device_clock_skew(silver: DataFrame, limit_s: float = 86400.0) -> DataFrame:
    """Devices with at least one reading whose event time is more than ``limit_s`` from its send time."""
    rows = first_copies(silver, ["device_id", "event_time", "kafka_timestamp"])
    skew = _seconds_between("event_time", "kafka_timestamp")
    return (
        rows.select("device_id", skew.alias("skew"))
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.abs(F.col("skew")) > F.lit(limit_s)).alias("skewed"),
            F.min("skew").alias("min_skew_s"),
            F.max("skew").alias("max_skew_s"),
        )
        .where(F.col("skewed") > 0)
    )


def silent_periods(
    df: DataFrame,
    key: str = "device_id",
    time: str = "kafka_timestamp",
    gap: dt.timedelta = dt.timedelta(hours=6),
) -> DataFrame:
    """Pairs of consecutive distinct times of a key that lie more than ``gap`` apart.

    Times are cut into buckets ``gap`` wide. Two times in one bucket are less
    than ``gap`` apart, so a silent period always runs from the last time of
    one non-empty bucket to the first time of the next. Only the per-bucket
    minimum and maximum are kept (a map-side aggregate), and the window that
    pairs neighbours sees one row per non-empty bucket, never the raw times.
    """
    width = int(gap / dt.timedelta(microseconds=1))
    spans = (
        df.where(F.col(time).isNotNull())
        .withColumn("_us", F.unix_micros(F.col(time)))
        .groupBy(F.col(key), floor_div("_us", width).alias("_b"))
        .agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    )
    nxt = Window.partitionBy(key).orderBy("_b")
    return (
        spans.withColumn("next_seen", F.lead("_lo").over(nxt))
        .where(F.col("next_seen").isNotNull())
        .select(F.col(key), F.col("_hi").alias("last_seen"), "next_seen")
        .withColumn("silent_seconds", _seconds_between("next_seen", "last_seen"))
        .where(F.col("silent_seconds") > F.lit(gap.total_seconds()))
    )


def daily_volume(silver: DataFrame) -> DataFrame:
    """Messages and reading types per device and UTC day of send time, one row per position.

    Shows which devices carry the load and how it moves from day to day; the
    day is cut from epoch seconds, so it does not depend on the session zone.
    """
    rows = first_copies(silver, ["device_id", "type", "kafka_timestamp"])
    day = F.timestamp_seconds(floor_div("_s", 86400) * 86400)
    return (
        rows.withColumn("_s", F.unix_seconds("kafka_timestamp"))
        .groupBy("device_id", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("type").alias("types"))
    )


def ingest_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Per stored table and UTC hour of ingest: batches, rows, newest event time and freshness.

    ``freshness_s`` is the newest ingest time of the hour minus the newest
    event time ingested in it, in seconds: it grows when an ingest stalls and
    a catch-up batch brings old readings. Event times later than their row's
    ingest time come from wrong device clocks and are ignored. Every table is one partial
    aggregate; only the per-hour rows are combined.
    """
    parts = []
    for name, df in tables.items():
        parts.append(
            df.groupBy(F.window("ingest_time", "1 hour").getField("start").alias("ingest_hour"))
            .agg(
                F.count_distinct("ingest_time").alias("batches"),
                F.count(F.lit(1)).alias("rows"),
                F.max("ingest_time").alias("_newest_ingest"),
                F.max(F.when(F.col("event_time") <= F.col("ingest_time"), F.col("event_time"))).alias("newest_event_time"),
            )
            .select(
                F.lit(name).alias("table"),
                "ingest_hour",
                "batches",
                "rows",
                "newest_event_time",
                _seconds_between("_newest_ingest", "newest_event_time").alias("freshness_s"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LATEST_ORDER = ("event_time", "kafka_timestamp", "partition", "offset")


def latest_state(silver: DataFrame) -> DataFrame:
    """Each (device_id, type)'s latest reading: greatest event time, then send time, partition, offset.

    ``max`` over a struct led by the ordering columns is an ordinary
    aggregate, so it also runs as a streaming aggregation whose state holds
    one row per key, and re-applying a reading never changes the result.
    """
    best = F.max(F.struct(*[F.col(c) for c in LATEST_ORDER + READING_STATE])).alias("_best")
    return latest_state_columns(silver.groupBy("device_id", "type").agg(best))


def latest_state_columns(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "device_id",
        "type",
        *[F.col(f"_best.{c}").alias(c) for c in READING_STATE],
        F.col("_best.event_time").alias("event_time"),
        F.col("_best.kafka_timestamp").alias("kafka_timestamp"),
    )

"""Alerts: runs of readings above a limit, from summaries of single device hours.

Readings of one device and hour are summarised on their own, so a device that
sends very much is spread over its hours. Summaries keep what is needed to join
runs across hours: how an hour begins and ends. When a late reading arrives, only
its hour is summarised again; it may split an alert, join two or begin one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.positions import first_copies
from gaugeflow.rules import POSITION_COLUMNS

#: Readings of a device are ordered by send time, then by position.
ORDER = ("kafka_timestamp", *POSITION_COLUMNS)
ALERT_READING = (*POSITION_COLUMNS, "device_id", "building", "floor", "kafka_timestamp", "value")
_OF_HOUR = ("device_id", "hour")


def alert_readings(silver: DataFrame, kind: str = "co2") -> DataFrame:
    """The readings that alerts on ``kind`` look at, one for each message position, with their ``hour`` since 1970."""
    rows = first_copies(silver.where((F.col("type") == kind) & ~F.isnan("value")), list(ALERT_READING))
    return rows.withColumn("hour", F.expr("unix_seconds(kafka_timestamp) div 3600"))


def summarise_hours(readings: DataFrame, limit: float) -> DataFrame:
    """One row for each run above ``limit`` within a device's hour, or one without a run for an hour that has none.

    Every row tells how many ``readings_seen`` the hour has, when it began, and
    whether its first and its last reading are ``high``.
    """
    in_order = Window.partitionBy(*_OF_HOUR).orderBy(*ORDER)
    begins = F.col("high") & ~F.coalesce(F.lag("high").over(in_order), F.lit(False))
    place = F.struct(*ORDER)
    rows = (
        readings.withColumn("high", F.col("value") > limit)
        .withColumn("at", F.row_number().over(in_order))
        .withColumn("next_at", F.lead("kafka_timestamp").over(in_order))
        .withColumn("run_no", F.sum(begins.cast("long")).over(in_order))
    )
    hours = rows.groupBy(*_OF_HOUR).agg(
        F.count("*").alias("readings_seen"), F.min("kafka_timestamp").alias("hour_began"), F.min_by("high", place).alias("first_high"), F.max_by("high", place).alias("last_high")
    )
    first = F.min(F.struct(*ORDER, "building", "floor", "at"))
    runs = (
        rows.where("high")
        .groupBy(*_OF_HOUR, "run_no")
        .agg(first.alias("first"), F.max_by("next_at", place).alias("ended_at"), F.count("*").alias("readings"), F.max("value").alias("peak_value"))
        .select(*_OF_HOUR, F.struct("first", "ended_at", "readings", "peak_value").alias("run"))
    )
    return hours.join(runs, list(_OF_HOUR), "left")


def alerts_from_hours(hours: DataFrame) -> DataFrame:
    """One row per alert, from the summaries of all hours; runs that meet at the turn of an hour are one alert.

    Only the runs at an hour's edges are joined device by device. An alert is
    open, with a null ``ended_at``, while its device has sent no lower reading.
    """
    of_device = Window.partitionBy("device_id").orderBy("hour")
    edges = (
        hours.groupBy(*_OF_HOUR).agg(*[F.first(c).alias(c) for c in ("hour_began", "first_high", "last_high")])
        .select(
            *_OF_HOUR,
            F.coalesce(F.lag("last_high").over(of_device), F.lit(False)).alias("high_before"),
            F.coalesce(F.lead("first_high").over(of_device), F.lit(False)).alias("high_after"),
            F.lead("hour_began").over(of_device).alias("next_began"),
        )
    )
    to_end = F.col("run.ended_at").isNull()
    runs = hours.where("run is not null").join(edges, list(_OF_HOUR)).select(
        "device_id", "run.first", "run.readings", "run.peak_value",
        F.when(to_end, F.col("next_began")).otherwise(F.col("run.ended_at")).alias("ended_at"),
        ((F.col("run.first.at") == 1) & F.col("high_before")).alias("goes_on"),
        (to_end & F.col("high_after")).alias("continued"),
    )
    chained = F.col("goes_on") | F.col("continued")
    chain = F.sum((~F.col("goes_on")).cast("long")).over(Window.partitionBy("device_id").orderBy("first"))
    joined = runs.where(chained).withColumn("chain", chain).groupBy("device_id", "chain").agg(
        F.min("first").alias("first"), F.sum("readings").alias("readings"), F.max("peak_value").alias("peak_value"), F.max_by("ended_at", "first").alias("ended_at")
    )
    return (
        runs.where(~chained).select("device_id", "first", "readings", "peak_value", "ended_at").unionByName(joined.drop("chain"))
        .select(
            *[F.col(f"first.{c}") for c in POSITION_COLUMNS], "device_id", "first.building", "first.floor",
            F.col("first.kafka_timestamp").alias("started_at"), "ended_at", "readings", "peak_value",
        )
    )


def alerts(silver: DataFrame, limit: float = 1000.0, kind: str = "co2") -> DataFrame:
    """Longest runs of a device's consecutive ``kind`` readings above ``limit``, in order of send time.

    Replayed copies count once and NaN values are left out. ``ended_at`` is the
    send time of the device's next reading.
    """
    return alerts_from_hours(summarise_hours(alert_readings(silver, kind), limit))

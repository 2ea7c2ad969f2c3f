"""How long each floor's CO2 was measured, and how long it was too high."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.positions import first_copies, floor_div
from gaugeflow.rules import POSITION_COLUMNS

HOUR = 3_600_000_000  # in microseconds


def floor_co2_hours(silver: DataFrame, limit: float = 1000.0) -> DataFrame:
    """Per floor and UTC day, the hours in which a CO2 reading was in force, and those in which one above ``limit`` was.

    A reading is in force until its device's next one, whatever floor that names,
    but for an hour at most. Of a device's readings with one send time, the last by
    position is. Overlapping times of a floor's devices count once. Replayed copies
    count once, and NaN values and readings without a floor or send time not at all.

    Nothing in force lasts longer than an hour, so devices and floors are looked at
    hour by hour: one that reports very often is spread over its hours.
    """
    columns = [*POSITION_COLUMNS, "device_id", "building", "floor", "type", "value", "kafka_timestamp"]
    rows = first_copies(silver, columns).where("type = 'co2' and not isnan(value) and kafka_timestamp is not null")
    at_once = F.max(F.struct(*POSITION_COLUMNS, "building", "floor", (F.col("value") > limit).alias("high"))).alias("reading")
    readings = rows.groupBy("device_id", F.unix_micros("kafka_timestamp").alias("start")).agg(at_once).withColumn("hour", floor_div("start", HOUR))

    # The first reading of an hour also ends what the hour before has left open.
    firsts = readings.groupBy("device_id", (F.col("hour") - 1).alias("hour")).agg(F.min("start").alias("start"))
    following = F.lead("start").over(Window.partitionBy("device_id", "hour").orderBy("start"))
    held = (
        readings.unionByName(firsts, allowMissingColumns=True)
        .withColumn("end", F.least(following, F.col("start") + HOUR))
        .where("reading.floor is not null")
        .select("reading.building", "reading.floor", "reading.high", "hour", "start", "end")
    )

    # Cut at full hours: each time in force touches two at most.
    next_hour = (F.col("hour") + 1) * HOUR
    rest = held.where(F.col("end") > next_hour).withColumns({"start": next_hour, "hour": F.col("hour") + 1})
    pieces = held.withColumn("end", F.least("end", next_hour)).unionByName(rest)

    floor_hour = ["building", "floor", "hour"]
    earlier = Window.partitionBy(*floor_hour).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)

    def added(counts: Column) -> Column:
        """What a piece adds to the time that the pieces before it have covered."""
        covered = F.max(F.when(counts, F.col("end"))).over(earlier)
        return F.when(counts, F.greatest(F.lit(0), F.col("end") - F.greatest(F.col("start"), covered))).otherwise(0)

    covered = pieces.withColumns({"measured": added(F.lit(True)), "above": added(F.coalesce("high", F.lit(False)))})
    day = F.date_add(F.lit("1970-01-01").cast("date"), floor_div("hour", 24).cast("int")).alias("day")
    return covered.groupBy("building", "floor", day).agg(
        (F.sum("measured") / HOUR).alias("measured_hours"), (F.sum("above") / HOUR).alias("high_hours")
    )

"""Silver readings beside their context: a floor's last reported climate, what a device normally reports, and what its peers report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.times import utc_month
from gaugeflow.operators.positions import first_copies
from gaugeflow.rules import POSITION_COLUMNS

CLIMATE = ("temperature", "humidity")
# Slices that a group's values are cut into to find its median.
SLICES = 64


def floor_climate(silver: DataFrame) -> DataFrame:
    """Each CO2 reading with the temperature and humidity last reported on its floor by then.

    Replayed copies count once, and readings sent at the same time as the CO2
    reading count as known. Readings are ordered within one floor and hour of
    send time; what was last known when an hour began is carried into it, so a
    floor with very many readings is spread over its hours.
    """
    columns = [*POSITION_COLUMNS, "device_id", "building", "floor", "kafka_timestamp", "type", "value"]
    rows = first_copies(silver, columns).where(F.col("type").isin("co2", *CLIMATE)).withColumn("hour", F.date_trunc("hour", "kafka_timestamp"))
    placed = F.col("building").isNotNull() & F.col("floor").isNotNull() & F.col("kafka_timestamp").isNotNull()
    known, of_floor = rows.where(placed), ["building", "floor"]

    order = ["kafka_timestamp", *POSITION_COLUMNS]
    last = [F.max(F.when(F.col("type") == kind, F.struct(*order, "value"))).alias(kind) for kind in CLIMATE]
    before = Window.partitionBy(*of_floor).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = known.groupBy(*of_floor, "hour").agg(*last)
    carried = hours.select(*of_floor, "hour", *[F.last(kind, ignorenulls=True).over(before).alias(kind) for kind in CLIMATE])
    entries = F.explode(F.array(*[F.struct(F.lit(kind).alias("type"), F.col(kind).alias("at")) for kind in CLIMATE]))
    carried = carried.select(*of_floor, "hour", entries.alias("e")).where("e.at is not null").select(*of_floor, "hour", "e.type", "e.at.*")

    so_far = (
        Window.partitionBy(*of_floor, "hour")
        .orderBy("kafka_timestamp", F.col("type") == "co2", *POSITION_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seen = known.unionByName(carried, allowMissingColumns=True)
    for kind in CLIMATE:
        seen = seen.withColumn(kind, F.last(F.when(F.col("type") == kind, F.struct("value", "kafka_timestamp")), ignorenulls=True).over(so_far))
    return (
        seen.unionByName(rows.where(~placed), allowMissingColumns=True)
        .where(F.col("type") == "co2")
        .select(
            *POSITION_COLUMNS, "device_id", "building", "floor", "kafka_timestamp", F.col("value").alias("co2"),
            *[F.col(kind)[field].alias(name) for kind in CLIMATE for field, name in (("value", kind), ("kafka_timestamp", f"{kind}_at"))],
        )
    )


def medians(rows: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Exact median and number of values per group, however many values one group has.

    Equal values are counted first. A group's distinct values are then cut into
    slices at estimated quantiles, and the slices' counts tell which of them hold
    the middle: only those are put in order. A poor estimate makes slices uneven,
    never the median wrong. Null keys form groups of their own.
    """
    counts = rows.groupBy(F.struct(*keys).alias("key"), F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    cuts = F.percentile_approx("v", [i / SLICES for i in range(1, SLICES)], 20 * SLICES)
    groups = counts.groupBy("key").agg(F.sum("c").alias("n"), cuts.alias("cuts"))
    sliced = counts.join(groups, "key").select("key", "v", "c", "n", F.size(F.filter("cuts", lambda cut: cut < F.col("v"))).alias("slice"))

    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("key", "slice").agg(F.sum("c").alias("inside"), F.first("n").alias("n"))
    slices = slices.withColumn("before", F.coalesce(F.sum("inside").over(earlier), F.lit(0)))
    middle = slices.where("2 * before <= n and 2 * (before + inside) >= n").select("key", "slice", "before")

    so_far = Window.partitionBy("key", "slice").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = sliced.join(middle, ["key", "slice"]).withColumn("upto", F.col("before") + F.sum("c").over(so_far))
    low, high = F.min(F.when(F.expr("2 * upto >= n"), F.col("v"))), F.min(F.when(F.expr("2 * upto > n"), F.col("v")))
    return ranked.groupBy("key").agg(F.first("n").alias("n"), ((low + high) / 2).alias("median")).select("key.*", "n", "median")


def unusual_readings(silver: DataFrame, factor: float = 10.0, min_readings: int = 20) -> DataFrame:
    """Readings more than ``factor`` times the usual distance away from their device's median.

    The usual distance (``spread``) is the median distance of the device's
    finite values of that type from their median. Replayed copies count once,
    NaN values are left out, infinite ones are always unusual, and devices with
    fewer than ``min_readings`` finite values of a type are not judged.
    """
    keys = ["device_id", "type"]
    rows = first_copies(silver, [*POSITION_COLUMNS, *keys, "value", "event_time"]).where(~F.isnan("value"))
    finite = rows.where(F.abs("value") < float("inf"))
    middle = medians(finite, "value", keys).where(F.col("n") >= min_readings).select(*keys, F.col("median").alias("median_value"))
    away = finite.join(middle, keys).withColumn("away", F.abs(F.col("value") - F.col("median_value")))
    usual = middle.join(medians(away, "away", keys).select(*keys, F.col("median").alias("spread")), keys)
    return (
        rows.join(usual, keys)
        .where(F.abs(F.col("value") - F.col("median_value")) > F.lit(factor) * F.col("spread"))
        .select(*POSITION_COLUMNS, *keys, "value", "event_time", "median_value", "spread")
    )


def peer_offsets(silver: DataFrame, min_readings: int = 3, min_peers: int = 2) -> DataFrame:
    """How far each device's monthly level lies from that of its peers, to find sensors that need calibration.

    A level is the exact median of a device's finite values of one type in one
    building and UTC month of send time, given at least ``min_readings`` of them.
    Its peers are the other devices' levels there; each counts once, however much
    the device sends. Replayed copies count once. Levels with fewer than
    ``min_peers`` peers are left out.
    """
    place = ["type", "building", "month"]
    rows = first_copies(silver, [*POSITION_COLUMNS, "device_id", "type", "building", "value", "kafka_timestamp"])
    finite = rows.where(~F.isnan("value") & (F.abs("value") < float("inf"))).withColumn("month", utc_month("kafka_timestamp"))
    levels = medians(finite, "value", ["device_id", *place]).where(F.col("n") >= min_readings).withColumnsRenamed({"n": "readings", "median": "level"})

    # Without one level, the middle of the others is among the levels ranked around the middle of all.
    ranked = levels.withColumn("rank", F.row_number().over(Window.partitionBy(*place).orderBy("level", "device_id")))
    ranked = ranked.withColumn("peers", F.count(F.lit(1)).over(Window.partitionBy(*place)) - 1)
    everyone = Window.partitionBy(*place)
    for name, position in (("low", F.expr("(peers + 1) div 2")), ("high", F.expr("peers div 2 + 1"))):
        at = lambda rank: F.max(F.when(F.col("rank") == rank, F.col("level"))).over(everyone)
        ranked = ranked.withColumn(name, F.when(F.col("rank") > position, at(position)).otherwise(at(position + 1)))
    return (
        ranked.where(F.col("peers") >= min_peers)
        .withColumn("peer_level", (F.col("low") + F.col("high")) / 2)
        .select("device_id", *place, "readings", "level", "peers", "peer_level", (F.col("level") - F.col("peer_level")).alias("level_offset"))
    )

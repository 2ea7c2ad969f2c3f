"""One spelling for the names in stored readings, and a device registry that follows them."""

from __future__ import annotations

import datetime as dt
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.text import name_key
from gaugeflow.operators.cleaning import within_ranges
from gaugeflow.operators.positions import first_copies
from gaugeflow.rules import DEFAULT_RULES, POSITION_COLUMNS, SensorRules

# Short type names and unit spellings that devices send, with the standard ones.
TYPE_NAMES = MappingProxyType({"temp": "temperature", "humi": "humidity", "pres": "pressure", "nois": "noise"})
UNIT_NAMES = MappingProxyType({"degC": "°C", "%RH": "%", "PPM": "ppm", "mbar": "hPa"})
STANDARD_COLUMNS = (*POSITION_COLUMNS, "device_id", "building", "floor", "type", "value", "unit", "event_time", "kafka_timestamp")


def _renamed(name: Column, names: MappingProxyType[str, str]) -> Column:
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.coalesce(F.try_element_at(known, name), name)


def standard_readings(silver: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """Silver readings with one spelling per building, type and unit, without values out of their type's range.

    Replayed copies count once. Building names that differ only in case, outer
    spaces or Unicode composition become the one most readings use, or the first in
    byte order of several. Range rules apply by the standard type, so a reading that
    a misspelt type had let through is dropped. Values never change.
    """
    rows = first_copies(silver, STANDARD_COLUMNS)
    spelt = first_copies(silver, [*POSITION_COLUMNS, "building"]).groupBy("building").count().where("building is not null")
    spelt = spelt.withColumn("key", name_key("building"))
    most_used = spelt.groupBy("key").agg(F.min(F.struct(-F.col("count"), "building")).building.alias("standard"))
    standard = spelt.join(most_used, "key").select("building", "standard")

    kind = _renamed(F.lower(F.trim("type")), TYPE_NAMES)
    renamed = rows.join(standard, "building", "left").withColumns({"building": F.col("standard"), "type": kind, "unit": _renamed(F.col("unit"), UNIT_NAMES)})
    return within_ranges(renamed, rules.ranges).select(*STANDARD_COLUMNS)


def updated_registry(silver: DataFrame, registry: DataFrame, since: dt.datetime) -> DataFrame:
    """The device registry brought up to date with the readings sent from ``since`` on.

    A device's place is the building and floor it names most often; a pair without
    a floor counts only if there is no other, and of equally frequent ones the pair
    reported last. ``change`` says what became of each device: ``added`` when it was
    not registered, ``silent`` when it sent nothing, ``moved`` when its place is not
    the registered one, else ``kept``. Spelling alone does not make a building
    another one, and kept or silent devices stay as registered.
    """
    columns = [*POSITION_COLUMNS, "device_id", "building", "floor", "type", "kafka_timestamp"]
    counted = first_copies(silver.where((F.col("kafka_timestamp") >= F.lit(since)) & (F.col("device_id") != "")), columns)
    # Readings are counted once, before anything is brought together by device.
    last = F.max(F.struct("kafka_timestamp", *POSITION_COLUMNS)).alias("last")
    pairs = counted.groupBy("device_id", "building", "floor", "type").agg(F.count(F.lit(1)).alias("n"), last)

    def most_frequent(columns: list[str], first: list[Column], name: str) -> DataFrame:
        summed = pairs.groupBy("device_id", *columns).agg(F.sum("n").alias("n"), F.max("last").alias("last"))
        return summed.groupBy("device_id").agg(F.max(F.struct(*first, "n", "last", *columns)).alias(name))

    places = most_frequent(["building", "floor"], [F.col("floor").isNotNull().alias("has_floor")], "place")
    reported = places.join(most_frequent(["type"], [], "kind"), "device_id")
    known = registry.select("device_id", F.struct("building", "floor", "type", "installed_at").alias("known"))
    both = reported.join(known, "device_id", "full").withColumns({"here": name_key("place.building"), "there": name_key("known.building")})

    other_floor = F.col("place.floor").isNotNull() & ~F.col("place.floor").eqNullSafe(F.col("known.floor"))
    other_building = F.col("there").isNull() | ~F.col("here").eqNullSafe(F.col("there"))
    change = (
        F.when(F.col("known").isNull(), "added").when(F.col("place").isNull(), "silent").when(other_building | other_floor, "moved").otherwise("kept")
    )
    both = both.withColumn("change", change)
    source = lambda field: F.when(F.col("change").isin("added", "moved"), F.col("place")[field]).otherwise(F.col("known")[field]).alias(field)
    kind = F.when(F.col("change") == "added", F.col("kind.type")).otherwise(F.col("known.type")).alias("type")
    return both.select("device_id", source("building"), source("floor"), kind, F.col("known.installed_at").alias("installed_at"), "change")

"""Profiles of stored readings and topic records: counts by type, unit,
building and partition, repeated readings, and unexpected payload fields.

All of them are aggregations that Spark runs in two phases (a partial
aggregate in every task, then a merge after the shuffle), so a hot device or
a hot partition is reduced before it moves. Distinct counts are planned as an
extra grouping level, which is combined map-side as well.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from gaugeflow.functions.payload import sole_element
from gaugeflow.rules import DEFAULT_RANGES, READING_FIELDS
from gaugeflow.streaming.workspace import fresh_location


def _not_nan(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def type_unit_combinations(bronze: DataFrame) -> DataFrame:
    """Readings, devices and the non-NaN value span per exact (type, unit); a null unit is its own group."""
    return bronze.groupBy("type", "unit").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("device_id").alias("devices"),
        F.min(_not_nan("value")).alias("min_value"),
        F.max(_not_nan("value")).alias("max_value"),
    )


def look_alike_names(ruled: Iterable[str]) -> list[str]:
    """Spellings that suggest a ruled type: each ruled name and its four-letter prefix."""
    names = list(ruled)
    return sorted(set(names) | {n[:4] for n in names if len(n) >= 4})


def unruled_type_counts(bronze: DataFrame, ruled: Iterable[str] = DEFAULT_RANGES.keys()) -> DataFrame:
    """Readings and devices per type text that no range rule matches exactly.

    ``looks_ruled`` marks types that, lower-cased and stripped of surrounding
    white space, equal a ruled name or its four-letter prefix (``Temperature``,
    ``co2 ``, ``temp``): readings that were meant to be checked but were not.
    """
    names = list(ruled)
    normalised = F.lower(F.regexp_replace(F.col("type"), r"^\s+|\s+$", ""))
    return (
        bronze.where(~F.col("type").isin(*names))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("device_id").alias("devices"))
        .withColumn("looks_ruled", normalised.isin(*look_alike_names(names)))
    )


def building_device_counts(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact readings and an estimated distinct device count per exact building text.

    The estimate is HyperLogLog++ (``approx_count_distinct``), whose sketches
    merge across tasks in fixed memory; ``rsd`` is its relative standard error.
    """
    return bronze.groupBy("building").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("device_id", rsd).alias("devices"),
    )


def repeated_readings(bronze: DataFrame) -> DataFrame:
    """Readings stored two or more times, with the copy count and the number of batches holding them.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    fields = [c for c in READING_FIELDS if c != "timestamp"] + ["event_time"]
    return (
        bronze.groupBy(*fields)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("ingest_time").alias("batches"))
        .where(F.col("copies") >= 2)
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, null keys, distinct keys and the most frequent key.

    Counting first by (partition, key) folds a hot key into one row per task
    before anything is shuffled. Ties for the top key go to the smallest key
    in unsigned byte order.
    """
    keys = ["topic", "partition"]
    per_key = messages.groupBy(*keys, "key").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("key").alias("key"))))
    summary = per_key.groupBy(*keys).agg(
        F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        top.alias("_top"),
    )
    top_n = F.coalesce(-F.col("_top.neg_n"), F.lit(0))
    return summary.select(
        *keys,
        "messages",
        F.col("null_keys").cast("bigint").alias("null_keys"),
        "distinct_keys",
        F.col("_top.key").alias("top_key"),
        top_n.cast("bigint").alias("top_key_messages"),
        (top_n / F.col("messages")).alias("top_key_share"),
    )


def unexpected_payload_fields(messages: DataFrame, expected: Iterable[str] = READING_FIELDS) -> DataFrame:
    """Top-level field names outside the reading schema, with how many objects carry each.

    Only bodies that are valid UTF-8 and parse as one JSON object are
    examined (NaN and Infinity tokens allowed). Each examined object also
    yields one null-named marker row, so a single aggregation counts both the
    names and the objects. The counts are written to the checkpoint folder, from
    which the share's denominator is read back.
    """
    text = F.col("value").cast("string")
    fields = sole_element(text, MapType(StringType(), StringType()))
    # A body that is not one object gives null and explodes to no rows, so no
    # separate null test (which Catalyst would turn into a second parse).
    one_object = F.is_valid_utf8(text) & text.rlike(r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$")
    objects = messages.where(one_object).select(fields.alias("fields"))
    unexpected = F.filter(F.array_distinct(F.map_keys("fields")), lambda k: ~k.isin(*list(expected)))
    marked = objects.select(F.explode(F.concat(F.array(F.lit(None).cast("string")), unexpected)).alias("field_name"))
    # Names are as many as producers make up, so they stay spread over tasks.
    path = fresh_location(messages.sparkSession, "field-counts")
    marked.groupBy("field_name").agg(F.count(F.lit(1)).alias("messages")).write.parquet(path)
    counts = messages.sparkSession.read.schema("field_name string, messages long").parquet(path)
    examined = counts.where(F.col("field_name").isNull()).agg(F.max("messages")).first()[0]
    return (
        counts.withColumn("share", F.col("messages") / F.lit(examined))
        .where(F.col("field_name").isNotNull())
        .select("field_name", "messages", "share")
    )

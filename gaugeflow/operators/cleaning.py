"""Validation of readings: required fields, range rules, projections, rejects.

Every function here is narrow (no shuffle) and works on batch and streaming
DataFrames alike. Filters are written as plain conjunctions so Catalyst can
merge them and push the not-null tests into a Parquet or JSON scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.times import ClockLike, event_time, ingest_clock
from gaugeflow.rules import BRONZE_COLUMNS, DEFAULT_RULES, DEFAULT_TIME_SHAPE, READING_FIELDS, READING_SCHEMA, SensorRules

# Quarantine reasons, in the order the checks are applied.
BAD_TIMESTAMP = "bad_timestamp"
MISSING_FIELD = "missing_field"
OUT_OF_RANGE = "out_of_range"


def all_present(columns: Sequence[str]) -> Column:
    """True when every named column is not null (empty text and NaN count as present)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def in_range(ranges: Mapping[str, tuple[float, float]], kind: str = "type", value: str = "value") -> Column:
    """True when the value lies inside its type's inclusive bounds, or the type has no rule.

    Type names match exactly. For a ruled type, null, NaN and infinite values
    fail; an unruled (or null) type passes whatever its value.
    """
    v = F.col(value)
    expr = None
    for name, (low, high) in ranges.items():
        ok = v.isNotNull() & ~F.isnan(v) & (v >= F.lit(float(low))) & (v <= F.lit(float(high)))
        expr = F.when(F.col(kind) == F.lit(name), ok) if expr is None else expr.when(F.col(kind) == F.lit(name), ok)
    if expr is None:
        return F.lit(True)
    return expr.otherwise(F.lit(True))


def require(df: DataFrame, columns: Sequence[str] = DEFAULT_RULES.required) -> DataFrame:
    """Keep rows whose named columns are all not null."""
    return df.where(all_present(columns))


def within_ranges(
    df: DataFrame,
    ranges: Mapping[str, tuple[float, float]] = DEFAULT_RULES.ranges,
    kind: str = "type",
    value: str = "value",
) -> DataFrame:
    """Keep rows that pass their type's range rule (see ``in_range``)."""
    return df.where(in_range(ranges, kind, value))


def with_event_time(df: DataFrame, rules: SensorRules = DEFAULT_RULES, text: str = "timestamp") -> DataFrame:
    """Add ``event_time`` parsed from the timestamp text."""
    return df.withColumn("event_time", event_time(text, rules.extra_time_forms))


def stamp(df: DataFrame, clock: ClockLike = None) -> DataFrame:
    """Add ``ingest_time``: the batch's current time unless a clock is given."""
    return df.withColumn("ingest_time", ingest_clock(clock))


def project(df: DataFrame, columns: Sequence[str] = BRONZE_COLUMNS) -> DataFrame:
    """Select exactly these columns in this order (drops the timestamp text)."""
    return df.select(*[F.col(c) for c in columns])


def readings_to_bronze_rows(df: DataFrame, rules: SensorRules = DEFAULT_RULES, clock: ClockLike = None) -> DataFrame:
    """Derive both times and project to Bronze's eight columns, filtering nothing."""
    return project(stamp(with_event_time(df, rules), clock), BRONZE_COLUMNS)


def valid_reading(rules: SensorRules = DEFAULT_RULES) -> Column:
    """The whole validity test over a frame that already has ``event_time``."""
    return all_present(rules.required) & in_range(rules.ranges)


def clean_readings(df: DataFrame, rules: SensorRules = DEFAULT_RULES, clock: ClockLike = None) -> DataFrame:
    """Raw readings to Bronze rows: parse event time, stamp, drop invalid rows, project.

    Never adds rows, and the result of a stream split into micro-batches is
    the union of the per-batch results, because no step looks across rows.
    """
    return valid_rows(with_event_time(df, rules), BRONZE_COLUMNS, rules, clock)


def valid_rows(timed: DataFrame, columns: Sequence[str], rules: SensorRules = DEFAULT_RULES, clock: ClockLike = None) -> DataFrame:
    """The valid rows of a frame that already has ``event_time``, stamped, with these columns."""
    kept = timed.where(all_present(rules.required)).where(in_range(rules.ranges))
    return project(stamp(kept, clock), columns)


def rejection_reason(rules: SensorRules = DEFAULT_RULES) -> Column:
    """The first failing check of a row with ``event_time``, or null when valid."""
    others = [c for c in rules.required if c != "event_time"]
    return (
        F.when(F.col("event_time").isNull(), F.lit(BAD_TIMESTAMP))
        .when(~all_present(others), F.lit(MISSING_FIELD))
        .when(~in_range(rules.ranges), F.lit(OUT_OF_RANGE))
    )


def rejected_readings(df: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """The raw readings that ``clean_readings`` drops, unchanged, with the first failed check.

    Together with the Bronze rows they make up the input exactly.
    """
    return invalid_rows(with_event_time(df, rules), rules)


def invalid_rows(timed: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """The readings of a frame that already has ``event_time`` which are not valid, with the first failed check."""
    return (
        timed.withColumn("reason", rejection_reason(rules))
        .where(F.col("reason").isNotNull())
        .select(*[F.col(c) for c in READING_FIELDS], "reason")
    )


# Shapes of rejected timestamp text, tested in this order; the first match names the form.
_DATE_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
BAD_TIMESTAMP_FORMS = (
    ("colon_offset", f"^{_DATE_TIME}([.][0-9]+)?[+-][0-9]{{2}}:[0-9]{{2}}$"),
    ("fractional_seconds", f"^{_DATE_TIME}[.][0-9]+(Z|[+-][0-9]{{2}}([0-9]{{2}})?)$"),
    ("no_zone", f"^{_DATE_TIME}([.][0-9]+)?$"),
    ("space_separator", "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"),
)


def bad_timestamp_forms(df: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """Readings whose timestamp does not parse, counted by the form of the text.

    Shows what a wider time pattern would let through: colon offsets,
    fractional seconds, a missing zone or a space separator; text of the
    accepted shape that still fails names an impossible date. One example
    text (the smallest) is kept per form.
    """
    text = F.col("timestamp")
    form = F.when(text.isNull(), F.lit("null")).when(F.trim(text) == "", F.lit("empty"))
    for name, pattern in BAD_TIMESTAMP_FORMS:
        form = form.when(text.rlike(pattern), F.lit(name))
    form = form.when(text.rlike(DEFAULT_TIME_SHAPE), F.lit("impossible_date")).otherwise(F.lit("other"))
    return (
        with_event_time(df, rules)
        .where(F.col("event_time").isNull())
        .groupBy(form.alias("form"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("device_id").alias("devices"),
            F.min("timestamp").alias("example"),
        )
    )


# Made-up readings: two good ones, one with no device, one too humid, one whose day does not exist.
SELF_CHECK_READINGS = (
    ("2026-03-01T00:00:00+01", "probe-a", "North", None, "humidity", 100.0, "%"),
    ("2026-03-01T00:00:00Z", None, "North", 0, "humidity", 40.0, "%"),
    ("2026-03-01T00:00:00Z", "probe-c", "North", 0, "humidity", 100.5, "%"),
    ("2026-02-30T00:00:00Z", "probe-d", "North", 0, "co2", 500.0, "ppm"),
    ("2026-03-01T00:00:00Z", "probe-e", "North", 0, "light", -1.0, "lx"),
)
SELF_CHECK_KEPT = [("probe-a", "humidity"), ("probe-e", "light")]


def self_check(spark: SparkSession, rules: SensorRules = DEFAULT_RULES) -> None:
    """Run the check readings through ``clean_readings``; raise unless exactly the valid ones remain.

    Catches a session or rule set that would silently keep bad readings or
    fail on them (for instance a strict time parser) before a job starts.
    """
    out = clean_readings(spark.createDataFrame(list(SELF_CHECK_READINGS), READING_SCHEMA), rules)
    kept = [(r.device_id, r.type) for r in out.select("device_id", "type").orderBy("device_id", "type").collect()]
    if kept != SELF_CHECK_KEPT or "event_time" not in out.columns or "ingest_time" not in out.columns:
        raise RuntimeError(f"reading rules self-check failed: kept {kept}, expected {SELF_CHECK_KEPT}")

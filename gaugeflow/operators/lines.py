"""Landed files seen line by line: the readings each line yields, per-file
counts, and files delivered twice under different names.

A landed line yields readings exactly as the JSON file source reads it: one
object gives one reading, an array of objects one per element, a blank or
whitespace-only line none, and anything else one reading with every field
null. Working from the lines keeps the file and line of every reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from gaugeflow.functions.payload import is_blank_line, parse_readings_array
from gaugeflow.operators.cleaning import valid_reading, with_event_time
from gaugeflow.rules import DEFAULT_RULES, READING_FIELDS, SensorRules

LINE_COLUMNS = ("file_path", "line_number", "file_modified")


def _line_readings(line: Column, parsed: Column, rules: SensorRules) -> Column:
    """Per line, an array of readings each tagged ``_present``; blank lines get one untagged placeholder."""
    tagged = StructType([StructField("_present", BooleanType())] + list(rules.schema.fields))
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in rules.schema.fields]
    as_tagged = F.transform(
        parsed, lambda r: F.struct(F.lit(True).alias("_present"), *[r[f.name].alias(f.name) for f in rules.schema.fields])
    )
    return (
        F.when(is_blank_line(line), F.array(F.struct(F.lit(False).alias("_present"), *nulls)))
        .when(parsed.isNull(), F.array(F.struct(F.lit(True).alias("_present"), *nulls)))
        .when(F.size(parsed) == 0, F.array(F.struct(F.lit(False).alias("_present"), *nulls)))
        .otherwise(as_tagged)
        .cast(ArrayType(tagged))
    )


def _exploded(lines: DataFrame, rules: SensorRules) -> DataFrame:
    # The parse gets its own projection so it runs once per line; Catalyst does
    # not inline an expensive expression that the next projection uses often.
    # Every line then yields at least one row (pos 0), so lines stay countable
    # after the explode; _present marks the rows that are real readings.
    parsed = lines.select(
        *[F.col(c) for c in LINE_COLUMNS], "line", parse_readings_array(F.col("line"), rules.schema).alias("_parsed")
    )
    return parsed.select(
        *[F.col(c) for c in LINE_COLUMNS],
        F.posexplode(_line_readings(F.col("line"), F.col("_parsed"), rules)).alias("_pos", "_r"),
    ).select(*[F.col(c) for c in LINE_COLUMNS], "_pos", "_r.*")


def line_readings(lines: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """The raw readings the landed lines yield, each with its file and line."""
    return _exploded(lines, rules).where(F.col("_present")).select(*LINE_COLUMNS, *READING_FIELDS)


def file_ingest_counts(lines: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """Per landed file: its line count, the readings read from it and the valid ones."""
    rows = with_event_time(_exploded(lines, rules), rules)
    return rows.groupBy("file_path").agg(
        F.max("file_modified").alias("file_modified"),
        F.count_if(F.col("_pos") == 0).alias("lines"),
        F.count_if(F.col("_present")).alias("readings"),
        F.count_if(F.col("_present") & valid_reading(rules)).alias("kept"),
    )


def gateway_reject_rates(lines: DataFrame, rules: SensorRules = DEFAULT_RULES) -> DataFrame:
    """Per gateway and landing day (both read from the file path): files, lines, readings, kept and the rejected share.

    Paths look like ``.../date=YYYY-MM-DD/gw-NNN/<file>``; a path without
    either part reports it as null. Rolls up ``file_ingest_counts``, so the
    lines are parsed and shuffled once and the second aggregate sees one row
    per file.
    """
    files = file_ingest_counts(lines, rules)
    day = F.regexp_extract(F.col("file_path"), r"(^|/)date=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 2)
    gateway = F.regexp_extract(F.col("file_path"), r"(^|/)(gw-[^/]+)/", 2)
    return (
        files.select(
            F.when(gateway != "", gateway).alias("gateway"),
            F.when(day != "", day).cast("date").alias("landing_date"),
            "lines",
            "readings",
            "kept",
        )
        .groupBy("gateway", "landing_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("lines").alias("lines"),
            F.sum("readings").alias("readings"),
            F.sum("kept").alias("kept"),
        )
        .withColumn("rejected_share", F.when(F.col("readings") > 0, 1 - F.col("kept") / F.col("readings")))
    )


def _fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count, total length and two independent order-sensitive 64-bit digests.

    Each digest XORs a hash of (line number, text); line numbers are unique
    within a file, so nothing cancels, and moving a line changes the digest.
    """
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.length("line").cast("bigint")).alias("_chars"),
        F.bit_xor(F.xxhash64("line_number", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64("line", "line_number", F.lit("\u0001"))).alias("_h2"),
        F.max("file_modified").alias("file_modified"),
    )


def duplicate_file_deliveries(lines: DataFrame, broadcast_rows: int = 100_000) -> DataFrame:
    """Files whose lines equal, byte for byte, those of an earlier file under another name.

    Files are grouped by content fingerprint (one aggregate, combined per task
    before the shuffle); the original of a group is the earliest landed, ties
    by path. Every candidate is then checked line by line against its
    original, so a fingerprint collision can never report a false copy.

    Only candidate files' lines take part in that check. The candidate pairs
    are written to the session's checkpoint folder and counted; up to
    ``broadcast_rows`` pairs they are broadcast, so the lines are filtered
    where they are read, and beyond that the filter is a shuffle join.
    """
    group = ["lines", "_chars", "_h1", "_h2"]
    prints = _fingerprints(lines)
    originals = (
        prints.groupBy(*group)
        .agg(
            F.min(F.struct("file_modified", "file_path")).getField("file_path").alias("original_path"),
            F.count(F.lit(1)).alias("_members"),
        )
        .where(F.col("_members") > 1)
    )
    candidates = (
        prints.join(originals, group)
        .where(F.col("file_path") != F.col("original_path"))
        .select("file_path", "original_path", "lines", "file_modified")
        .checkpoint()
    )
    small = candidates.count() <= broadcast_rows
    pairs = candidates.select("file_path", "original_path")
    origs = pairs.select(F.col("original_path").alias("file_path")).distinct()
    if small:
        pairs, origs = F.broadcast(pairs), F.broadcast(origs)
    copy_lines = lines.select("file_path", "line_number", F.col("line").alias("_copy_line")).join(pairs, "file_path")
    orig_lines = lines.join(origs, "file_path").select(
        F.col("file_path").alias("original_path"), "line_number", F.col("line").alias("_orig_line")
    )
    differing = (
        copy_lines.join(orig_lines, ["original_path", "line_number"], "left")
        .where(~F.col("_copy_line").eqNullSafe(F.col("_orig_line")))
        .select("file_path")
        .distinct()
    )
    return candidates.join(differing, "file_path", "left_anti")

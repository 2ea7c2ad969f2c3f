"""Message positions: replayed copies, key mismatches and offset gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.rules import POSITION_COLUMNS, SILVER_COLUMNS
from gaugeflow.sources.tables import read_table, write_new_table
from gaugeflow.streaming.workspace import fresh_location

# Offsets per bucket when looking for gaps. Each window task sorts at most
# this many distinct offsets, however many rows a hot partition holds.
OFFSET_BUCKET = 1 << 20


def floor_div(column: str, width: int) -> Column:
    """Exact integer floor of ``column / width`` for a long column (no rounding through doubles)."""
    return F.expr(f"(`{column}` - pmod(`{column}`, {int(width)})) div {int(width)}")


def first_copies(silver: DataFrame, columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """One row per message position: the copy with the smallest ingest time.

    A replayed batch repeats its rows with a later ingest time, and copies at
    one position never share an ingest time. The choice is an aggregate
    (``min`` over a struct led by ingest time), so copies are reduced on the
    map side before the shuffle and a heavily replayed position never lands
    whole in one task. Only ``columns`` (plus the position) are carried, which
    lets the scan read just those.
    """
    carried = ["ingest_time"] + [c for c in columns if c not in (*POSITION_COLUMNS, "ingest_time")]
    chosen = F.min(F.struct(*[F.col(c) for c in carried])).alias("_first")
    picked = silver.groupBy(*POSITION_COLUMNS).agg(chosen)
    return picked.select(*[(F.col(c) if c in POSITION_COLUMNS else F.col(f"_first.{c}")).alias(c) for c in columns])


def replayed_positions(silver: DataFrame) -> DataFrame:
    """Positions held by two or more rows, with the copy count and the ingest-time span."""
    return (
        silver.groupBy(*POSITION_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingest_time").alias("first_ingest_time"),
            F.max("ingest_time").alias("last_ingest_time"),
        )
        .where(F.col("copies") >= 2)
    )


def without_replays(silver: DataFrame) -> DataFrame:
    """Silver with one row per message position, the earliest-ingested copy.

    Repeated positions are found over the position columns alone and written to
    the shared folder. Only their rows are reduced; all others pass through
    unsorted, and unshuffled while few enough positions repeat to broadcast them.
    """
    path, keys = fresh_location(silver.sparkSession, "repeated-positions"), list(POSITION_COLUMNS)
    write_new_table(replayed_positions(silver).select(*keys), path, "parquet")
    repeated = read_table(silver.sparkSession, path, "parquet")
    once = silver.join(repeated, keys, "left_anti").select(*SILVER_COLUMNS)
    return once.unionByName(first_copies(silver.join(repeated, keys, "left_semi")))


def key_device_mismatches(silver: DataFrame) -> DataFrame:
    """Rows whose message key is null or not exactly the reading's device id."""
    # Exact comparison: case, spaces and Unicode all count.
    mismatch = F.col("kafka_key").isNull() | ~F.col("kafka_key").eqNullSafe(F.col("device_id"))
    return silver.where(mismatch).select("topic", "partition", "offset", "ingest_time", "kafka_key", "device_id")


def offset_gaps(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of absent offsets between the lowest and highest present offset of each partition.

    The present offsets are made distinct (map-side), then split into
    fixed-width offset buckets. Gaps inside a bucket come from a window over
    that bucket alone; gaps across buckets come from a second window over one
    summary row per non-empty bucket. No task ever sorts a whole partition.
    """
    keys = ["topic", "partition"]
    present = (
        messages.select(*keys, "offset")
        .distinct()
        .withColumn("_bucket", floor_div("offset", bucket))
    )
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("offset")
    inner = (
        present.withColumn("_next", F.lead("offset").over(in_bucket))
        .where(F.col("_next") > F.col("offset") + 1)
        .select(*keys, (F.col("offset") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    spans = present.groupBy(*keys, "_bucket").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across_w = Window.partitionBy(*keys).orderBy("_bucket")
    across = (
        spans.withColumn("_next_lo", F.lead("_lo").over(across_w))
        .where(F.col("_next_lo") > F.col("_hi") + 1)
        .select(*keys, (F.col("_hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(across).withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)

"""Read-back reports: a preview, the most recent rows, a sorted listing.

Sorting followed by a limit is planned as ``TakeOrderedAndProject``: each task
keeps its own top n and only those reach the final merge, so no full sort or
shuffle of the table happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the table, in no defined order."""
    return df.limit(n)


def latest(
    df: DataFrame,
    n: int = 20,
    by: str = "ingest_time",
    ties: Sequence[Column] = (),
    narrow: Sequence[str] | None = None,
) -> DataFrame:
    """The ``n`` rows with the greatest ``by``, newest first; ``ties`` orders equal times.

    With ``narrow`` (the columns ``by`` and ``ties`` use), the top ``n`` is
    first found over those columns alone, and only rows at or after its
    oldest ``by`` are read in full. That bound is a plain filter pushed into
    the scan, so on an append-only table, stored roughly in ``by`` order,
    almost every file and row group is skipped. The result is the same.
    """
    order = [F.col(by).desc(), *ties]
    if narrow:
        # Instants travel as epoch microseconds: a collected timestamp is a
        # naive local time, which is ambiguous around daylight-saving changes.
        instant = isinstance(df.schema[by].dataType, TimestampType)
        bound = F.unix_micros(F.min(by)) if instant else F.min(by)
        oldest = df.select(*narrow).orderBy(*order).limit(n).agg(bound.alias("m"), F.count(by).alias("timed")).first()
        # Rows of null ``by`` come last, and belong to the result when too few others exist.
        if oldest is not None and oldest["timed"] == n:
            floor = F.timestamp_micros(F.lit(oldest["m"])) if instant else F.lit(oldest["m"])
            df = df.where(F.col(by) >= floor)
    return df.orderBy(*order).limit(n)


# Total order for Bronze rows after ingest time: every column takes part, so
# only identical rows remain tied. Text sorts by UTF-8 bytes, nulls first;
# NaN sorts after every number.
def bronze_tie_order() -> tuple[Column, ...]:
    return (
        F.col("event_time").desc(),
        F.col("device_id").asc_nulls_first(),
        F.col("type").asc_nulls_first(),
        F.col("building").asc_nulls_first(),
        F.col("unit").asc_nulls_first(),
        F.col("floor").asc_nulls_first(),
        F.col("value").asc_nulls_first(),
    )

# Rows of one micro-batch share their ingest time; the message position
# orders them, newest position first.
def silver_tie_order() -> tuple[Column, ...]:
    return (F.col("topic").desc(), F.col("partition").desc(), F.col("offset").desc())


def latest_bronze(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently ingested Bronze rows in a fully determined order."""
    return latest(df, n, "ingest_time", bronze_tie_order())


def latest_silver(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently ingested Silver rows, ties broken by position, descending.

    The order needs four of the fourteen columns, so the top ``n`` is found
    over those before the wide rows (raw bodies included) are read.
    """
    return latest(df, n, "ingest_time", silver_tie_order(), narrow=("ingest_time", "topic", "partition", "offset"))


def listing(df: DataFrame, columns: Sequence[str] = ("device_id", "type"), spread_by: str = "event_time") -> DataFrame:
    """The named columns of every row, sorted ascending by each in turn, duplicates kept.

    A global sort: Spark samples the keys, range-partitions the rows and sorts
    each range. Rows equal in the listed columns are interchangeable, so a
    hash of ``spread_by`` (where the table has it) is added as a last sort key; the range partitioner
    can then split a hot key's rows over many tasks instead of one.
    """
    spread = (F.xxhash64(spread_by) if spread_by in df.columns else F.lit(0)).alias("_spread")
    ordered = df.select(*columns, spread).orderBy(*[F.col(c).asc() for c in columns], F.col("_spread"))
    return ordered.drop("_spread")


def latest_rows(spark: SparkSession, path: str, n: int = 20, fmt: str = "delta") -> DataFrame:
    """The ``n`` most recently ingested rows of the Silver table stored at ``path``."""
    from gaugeflow.sources.tables import read_table

    return latest_silver(read_table(spark, path, fmt), n)

"""Tables of statistics and alerts that stay current as Silver rows stream in.

No watermark drops a reading: a late one updates what it belongs to, however
old. Replayed copies count once: a micro-batch is reduced to message positions
that no earlier batch has recorded. Each batch only adds to the tables, under a
name of its own (query and batch id), so a batch that runs again after a failure
replaces what it had written. Readers merge the parts of all batches.

A batch reads back what it needs and no more: recorded positions within its own
offset ranges and, for alerts, the readings of the hours it touches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.operators.alerts import alert_readings, alerts_from_hours, summarise_hours
from gaugeflow.operators.positions import first_copies
from gaugeflow.operators.timeseries import HOURLY_COLUMNS, hourly_from_partials, hourly_partials, merged_partials
from gaugeflow.rules import POSITION_COLUMNS
from gaugeflow.sources.tables import DEFAULT_FORMAT, read_table, trigger_kwargs

# Up to this many topic partitions per batch, the offset ranges read back are
# one filter pushed into the scan; beyond it they are a broadcast join (one row
# per topic partition).
RANGE_FILTER_LIMIT = 256


def maintain_hourly_stats(
    silver: DataFrame, positions: str, table: str, checkpoint: str, fmt: str = DEFAULT_FORMAT, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Keep per-device, per-type hourly statistics: each batch adds the partial sums of its new readings.

    ``read_hourly_stats`` merges them. ``positions`` records which messages have been counted.
    """

    def add(new: DataFrame, name: str) -> None:
        _add_part(hourly_partials(new), table, fmt, name)
        _add_part(new.select(*POSITION_COLUMNS), positions, fmt, name)

    return _each_batch(silver, lambda rows: first_copies(rows, [*POSITION_COLUMNS, *HOURLY_COLUMNS]), positions, add, checkpoint, fmt, trigger)


def read_hourly_stats(spark: SparkSession, positions: str, table: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The statistics of all readings so far. A batch that stopped before it recorded its positions does not count."""
    recorded = read_table(spark, positions, fmt).select("batch").distinct()
    return hourly_from_partials(merged_partials(read_table(spark, table, fmt).join(recorded, "batch", "left_semi")))


def maintain_alerts(
    silver: DataFrame, readings: str, table: str, checkpoint: str, limit: float = 1000.0, kind: str = "co2",
    fmt: str = DEFAULT_FORMAT, trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Keep alerts on readings above ``limit``: each batch summarises anew the device hours that it adds readings to.

    ``read_alerts`` joins the summaries. ``readings`` holds the readings seen so
    far; a table belongs to one limit and kind.
    """

    def add(new: DataFrame, name: str) -> None:
        span = new.agg(F.min("hour").alias("low"), F.max("hour").alias("high")).first()
        known = _parts_of_others(new.sparkSession, readings, fmt, name)
        rows = new
        if known is not None and span.low is not None:
            touched = new.select("device_id", "hour").distinct()
            near = known.where(F.col("hour").between(span.low, span.high)).join(touched, ["device_id", "hour"], "left_semi")
            rows = new.unionByName(near.select(*new.columns))
        _add_part(summarise_hours(rows, limit), table, fmt, name)
        _add_part(new, readings, fmt, name)

    return _each_batch(silver, lambda rows: alert_readings(rows, kind), readings, add, checkpoint, fmt, trigger)


def read_alerts(spark: SparkSession, table: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """All alerts so far, open ones included, from the latest summary of each device hour: the one that saw most readings."""
    version = F.struct("readings_seen", "batch")
    hours = read_table(spark, table, fmt).withColumn("_latest", F.max(version).over(Window.partitionBy("device_id", "hour")))
    return alerts_from_hours(hours.where(version == F.col("_latest")).drop("_latest", "batch"))


def _each_batch(
    silver: DataFrame, prepare: Callable[[DataFrame], DataFrame], record: str, add: Callable[[DataFrame, str], None],
    checkpoint: str, fmt: str, trigger: Mapping[str, object] | None,
) -> StreamingQuery:
    """Call ``add`` with each batch's rows whose positions no other batch has in the table ``record``, and the batch's name."""

    def step(batch: DataFrame, batch_id: int) -> None:
        # The query's id lives in its checkpoint: a new checkpoint, which counts batches from 0 again, replaces nothing.
        name = f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        rows = prepare(batch).persist()
        new = _unrecorded(rows, record, fmt, name).persist()
        try:
            add(new, name)
        finally:
            new.unpersist()
            rows.unpersist()

    writer = silver.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    kwargs = trigger_kwargs(trigger)
    return (writer.trigger(**kwargs) if kwargs else writer).start()


def _unrecorded(rows: DataFrame, record: str, fmt: str, name: str) -> DataFrame:
    ranges = rows.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    earlier = _parts_of_others(rows.sparkSession, record, fmt, name)
    bounds = ranges.collect() if earlier is not None else []  # one row per topic partition in this batch
    if not bounds:
        return rows
    if len(bounds) <= RANGE_FILTER_LIMIT:
        near = F.lit(False)
        for b in bounds:
            near = near | ((F.col("topic") == b.topic) & (F.col("partition") == b.partition) & F.col("offset").between(b.low, b.high))
        earlier = earlier.where(near)
    else:
        of_batch = F.broadcast(ranges.withColumnsRenamed({"topic": "_topic", "partition": "_partition"}))
        earlier = earlier.join(of_batch, F.expr("topic = _topic and partition = _partition and offset between low and high"), "left_semi")
    return rows.join(earlier.select(*POSITION_COLUMNS), list(POSITION_COLUMNS), "left_anti")


def _parts_of_others(spark: SparkSession, path: str, fmt: str, name: str) -> DataFrame | None:
    """What other batches have written to a table; None before it exists."""
    try:
        return read_table(spark, path, fmt).where(F.col("batch") != name)
    except AnalysisException:
        return None


def _add_part(df: DataFrame, path: str, fmt: str, name: str) -> None:
    """Write a batch's part of a table; the same batch replaces its own."""
    if fmt == "delta":
        named = df.withColumn("batch", F.lit(name))
        named.write.format(fmt).mode("overwrite").partitionBy("batch").option("replaceWhere", f"batch = '{name}'").save(path)
    else:
        df.write.format(fmt).mode("overwrite").save(f"{path}/batch={name}")

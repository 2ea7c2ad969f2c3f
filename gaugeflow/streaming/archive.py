"""An archive of the topic: every message as it was sent, kept after the topic has expired it.

The archive is laid out by UTC send date. What it holds decides what is still to
be added, not the checkpoint: a batch that is written again, after a restart or
from the topic's start, adds only positions that are not there yet. A message's
send date never changes, so a batch is compared with its own dates' positions only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from gaugeflow.functions.times import utc_date
from gaugeflow.rules import ENVELOPE_FIELDS, ENVELOPE_SCHEMA, POSITION_COLUMNS
from gaugeflow.sources.tables import DEFAULT_FORMAT, trigger_kwargs

ARCHIVE_SCHEMA = StructType([*ENVELOPE_SCHEMA.fields, StructField("send_date", DateType())])


def archive_messages(
    envelopes: DataFrame, archive: str, checkpoint: str, fmt: str = DEFAULT_FORMAT, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Append every message of the stream to the table at ``archive``, unchanged, each position once.

    ``envelopes`` has the Kafka source's columns, each position once as Kafka
    delivers them; read the topic from ``earliest``, so that a lost checkpoint skips
    nothing. Nothing is parsed or dropped. One query at a time may write an archive.
    """
    spark = envelopes.sparkSession
    _append(spark.createDataFrame([], ARCHIVE_SCHEMA), archive, fmt)

    def add(batch: DataFrame, _: int) -> None:
        dated = batch.select(*ENVELOPE_FIELDS, utc_date("timestamp").alias("send_date")).persist()
        try:
            _append(_not_archived(dated, read_archive(batch.sparkSession, archive, fmt)), archive, fmt)
        finally:
            dated.unpersist()

    writer = envelopes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    kwargs = trigger_kwargs(trigger)
    if kwargs:
        writer = writer.trigger(**kwargs)
    return writer.start()


def read_archive(spark: SparkSession, archive: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The archived messages with their send date; without the date, they are what the topic held."""
    reader = spark.read.format(fmt)
    return (reader if fmt == "delta" else reader.schema(ARCHIVE_SCHEMA)).load(archive)


def _not_archived(dated: DataFrame, archived: DataFrame) -> DataFrame:
    """The messages whose position the archive lacks, looked up among the batch's own dates and offsets."""
    span = dated.agg(*[f(c).alias(f"{name}_{c}") for c in ("send_date", "offset") for name, f in (("first", F.min), ("last", F.max))]).first()
    if span.first_offset is None:
        return dated
    near = archived.where(F.col("offset").between(span.first_offset, span.last_offset))
    near = near.where(F.col("send_date").isNull() | F.col("send_date").between(span.first_send_date, span.last_send_date))
    return dated.join(near.select(*POSITION_COLUMNS), list(POSITION_COLUMNS), "left_anti")


def _append(rows: DataFrame, archive: str, fmt: str) -> None:
    rows.write.format(fmt).mode("append").partitionBy("send_date").save(archive)

"""Topic sources and sinks.

On a cluster the topic is Kafka (``format("kafka")``, which needs the
spark-sql-kafka package on the classpath). The envelope functions also accept
a stored copy of the topic, a table with the Kafka source's seven columns,
read as a stream or batch; that is how the jobs are exercised without a
broker.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gaugeflow.rules import DEFAULT_TOPIC, ENVELOPE_SCHEMA, PRODUCER_OPTIONS


def topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting: str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    extra_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a topic; records arrive with the seven envelope columns unchanged.

    ``starting`` applies only when the query has no checkpoint; afterwards the
    checkpoint's offsets rule. With ``fail_on_data_loss`` off, expired or
    missing offsets are skipped instead of failing the query. A partition
    overloaded by a hot key is one Kafka partition but need not be one task:
    ``min_partitions`` makes Spark split large offset ranges across tasks.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def topic_batch(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting: str = "earliest",
    ending: str = "latest",
    fail_on_data_loss: bool = True,
    min_partitions: int | None = None,
) -> DataFrame:
    """Every record the topic retains between explicit start and end offsets, as one batch.

    Fails when offsets in the range are gone, unless ``fail_on_data_loss`` is off.
    """
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def envelope_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored copy of a topic (a folder of envelope files) read as a stream."""
    reader = spark.readStream.format(fmt).schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _producer(writer, servers: str, topic: str, options: Mapping[str, str] | None):
    writer = writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in {**PRODUCER_OPTIONS, **(options or {})}.items():
        writer = writer.option(k, v)
    return writer


def publish(frames: DataFrame, servers: str, topic: str = DEFAULT_TOPIC, options: Mapping[str, str] | None = None) -> None:
    """Write ``(key, value)`` frames to an existing topic: all-replica acks, 5 retries, 20 ms linger.

    Delivery is at least once: a retried write may repeat a record, never
    lose one. A null value is written as a tombstone. The topic is not
    created here; brokers should run with topic auto-creation disabled.
    """
    _producer(frames.select("key", "value").write, servers, topic, options).save()


def publish_stream(
    frames: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str,
    options: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """The streaming form of ``publish``; call ``.start()`` on the result."""
    writer = frames.select("key", "value").writeStream.option("checkpointLocation", checkpoint)
    return _producer(writer, servers, topic, options)

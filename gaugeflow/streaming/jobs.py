"""The two ingest jobs and their variants.

``ingest_files`` streams landed JSON-lines files into Bronze; ``ingest_messages``
streams topic envelopes into Silver. Both are one Structured Streaming query
whose plan is a scan, narrow projections and filters, and an append sink: no
shuffle and no Python on the row path. Progress lives in the checkpoint, so a
restart resumes where the last committed batch ended.

When a quarantine path is given, each micro-batch is written twice, valid rows
to the table and rejected rows (with the first failed check) beside it. Both
writes are keyed by batch id, so a replayed batch replaces its own output
instead of adding to it. Delta tables take the batch id as a transaction
version; Parquet tables get one folder per batch, named for the query and the
batch, which readers see as a partition column ``batch_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.functions.times import ClockLike
from gaugeflow.operators.cleaning import clean_readings, invalid_rows, self_check, valid_rows, with_event_time
from gaugeflow.operators.messages import clean_messages, invalid_messages, parsed_messages
from gaugeflow.rules import BRONZE_COLUMNS, DEFAULT_RULES, SensorRules
from gaugeflow.sources.files import EVERY_AGE, json_stream
from gaugeflow.sources.tables import DEFAULT_FORMAT, append_to_table, trigger_kwargs, write_part

BOUNDED = {"availableNow": True}


def ingest_files(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    rules: SensorRules = DEFAULT_RULES,
    fmt: str = DEFAULT_FORMAT,
    trigger: Mapping[str, object] | None = None,
    max_files_per_trigger: int | None = None,
    clock: ClockLike = None,
    quarantine: str | None = None,
    archive_dir: str | None = None,
    max_file_age: str = EVERY_AGE,
) -> StreamingQuery:
    """Stream every landed file under ``source`` once into the Bronze table at ``table``.

    ``trigger=None`` runs until stopped; ``BOUNDED`` reads what is present and
    stops. Invalid readings are dropped, or written to ``quarantine``. With
    ``archive_dir``, read files are moved out of the landing folder after
    their batch commits (see ``sources.files.json_stream``). No file is
    skipped for its age unless ``max_file_age`` is shortened.
    """
    self_check(spark)
    raw = json_stream(spark, source, rules.schema, max_files_per_trigger=max_files_per_trigger, max_file_age=max_file_age, archive_dir=archive_dir)
    if quarantine is None:
        return append_to_table(clean_readings(raw, rules, clock), table, checkpoint, fmt, trigger)
    return _split_sink(
        with_event_time(raw, rules),
        lambda b: valid_rows(b, BRONZE_COLUMNS, rules, clock),
        lambda b: invalid_rows(b, rules),
        table,
        quarantine,
        checkpoint,
        fmt,
        trigger,
    )


def ingest_messages(
    envelopes: DataFrame,
    table: str,
    checkpoint: str,
    rules: SensorRules = DEFAULT_RULES,
    fmt: str = DEFAULT_FORMAT,
    trigger: Mapping[str, object] | None = None,
    clock: ClockLike = None,
    quarantine: str | None = None,
) -> StreamingQuery:
    """Stream topic envelopes into the Silver table, keeping each message's lineage.

    ``envelopes`` is a streaming frame with the Kafka source's columns (see
    ``sources.topic.topic_stream``).
    """
    self_check(envelopes.sparkSession)
    if quarantine is None:
        return append_to_table(clean_messages(envelopes, rules, clock), table, checkpoint, fmt, trigger)
    return _split_sink(
        parsed_messages(envelopes, rules),
        lambda b: valid_rows(b, rules.silver_columns, rules, clock),
        lambda b: invalid_messages(b, rules),
        table,
        quarantine,
        checkpoint,
        fmt,
        trigger,
    )


def ingest_readings(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    rules: SensorRules = DEFAULT_RULES,
    fmt: str = DEFAULT_FORMAT,
    trigger: Mapping[str, object] | None = None,
    clock: ClockLike = None,
) -> StreamingQuery:
    """Clean an already-typed stream of raw readings into Bronze, batch by batch.

    No watermark or lateness rule applies: late, old and future readings are
    appended like any other, so any batching gives the same rows.
    """
    return append_to_table(clean_readings(stream, rules, clock), table, checkpoint, fmt, trigger)


def _split_sink(
    stream: DataFrame,
    keep: Callable[[DataFrame], DataFrame],
    reject: Callable[[DataFrame], DataFrame],
    table: str,
    quarantine: str,
    checkpoint: str,
    fmt: str,
    trigger: Mapping[str, object] | None,
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one read and one parse of the batch.
        batch = batch.persist()
        try:
            # The query's id lives in its checkpoint: a new checkpoint, which counts batches from 0 again, replaces nothing.
            run = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            write_part(keep(batch), table, fmt, batch_id, run)
            write_part(reject(batch), quarantine, fmt, batch_id, run)
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    kwargs = trigger_kwargs(trigger)
    if kwargs:
        writer = writer.trigger(**kwargs)
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float = 600.0) -> None:
    """Wait for a bounded query to finish; raise its error, or a timeout."""
    done = query.awaitTermination(timeout_s)
    if not done:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def maintain_latest_state(
    silver: DataFrame,
    table: str,
    checkpoint: str,
    fmt: str = DEFAULT_FORMAT,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Keep a table of each (device_id, type)'s latest reading as Silver rows stream in.

    The stream is a ``max`` aggregation (see ``operators.timeseries.latest_state``)
    whose state store holds one row per key. On Delta each micro-batch's
    changed keys are merged in, replacing a row only with a later reading; a
    Parquet table cannot be updated in place, so it is rewritten from the full
    state each batch (its size is the number of keys, not of readings). Because
    ``max`` is idempotent, replaying a batch after a restart changes nothing.
    """
    from gaugeflow.operators.timeseries import LATEST_ORDER, READING_STATE, latest_state_columns

    best = F.max(F.struct(*[F.col(c) for c in LATEST_ORDER + READING_STATE])).alias("_best")
    grouped = silver.groupBy("device_id", "type").agg(best)

    if fmt == "delta":

        def upsert(batch: DataFrame, batch_id: int) -> None:
            from delta.tables import DeltaTable

            rows = latest_state_columns(batch)
            spark = batch.sparkSession
            if not DeltaTable.isDeltaTable(spark, table):
                rows.limit(0).write.format("delta").save(table)
            # The state store's row for a key only ever moves forward in the
            # full order; the table keeps event and send time, so a stored row
            # is replaced by one that is not earlier in those two.
            newer = "struct(s.event_time, s.kafka_timestamp) >= struct(t.event_time, t.kafka_timestamp)"
            (
                DeltaTable.forPath(spark, table)
                .alias("t")
                .merge(rows.alias("s"), "t.device_id = s.device_id AND t.type = s.type")
                .whenMatchedUpdateAll(condition=newer)
                .whenNotMatchedInsertAll()
                .execute()
            )

        mode = "update"
    else:

        def upsert(batch: DataFrame, batch_id: int) -> None:
            latest_state_columns(batch).write.format(fmt).mode("overwrite").save(table)

        mode = "complete"

    writer = grouped.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(upsert)
    kwargs = trigger_kwargs(trigger)
    if kwargs:
        writer = writer.trigger(**kwargs)
    return writer.start()

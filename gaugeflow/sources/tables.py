"""Stored tables: scans, streaming appends, fresh tables and compaction.

Tables are addressed by path and format. ``delta`` is the production format
and needs the Delta Lake package in the session; ``parquet`` tables written
by a streaming query keep Spark's own commit log (``_spark_metadata``), so a
batch read sees only committed files. The format is always explicit: nothing
falls back from one to the other.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_FORMAT = "delta"
DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The latest committed contents of the table at ``path``, every row, as stored."""
    return spark.read.format(fmt).load(path)


def read_named(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Table ``name`` in a folder of stored tables (``<folder>/<name>.parquet``)."""
    suffix = ".parquet" if fmt == "parquet" else ""
    return spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}{suffix}")


def trigger_kwargs(trigger: Mapping[str, object] | None) -> dict[str, object]:
    """``None`` keeps Spark's default trigger (next batch as soon as one ends)."""
    return dict(trigger or {})


def append_to_table(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = DEFAULT_FORMAT,
    trigger: Mapping[str, object] | None = None,
    query_name: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append each micro-batch to the table at ``path``, creating it on first write.

    The checkpoint records source progress and the sink commits by batch id,
    so a batch retried after a failure is written once. Table and checkpoint
    are a pair: a new checkpoint against an existing table is not a restart.
    """
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    kwargs = trigger_kwargs(trigger)
    if kwargs:
        writer = writer.trigger(**kwargs)
    return writer.start(path)


def committed_by_stream(spark: SparkSession, path: str) -> bool:
    """Whether a stream keeps this table's list of files, so that readers see nothing that a batch appends."""
    log = spark._jvm.org.apache.hadoop.fs.Path(path, "_spark_metadata")
    return log.getFileSystem(spark._jsc.hadoopConfiguration()).exists(log)


def write_new_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Write ``df`` as a new table; fails if something already exists at ``path``."""
    df.write.format(fmt).mode("errorifexists").save(path)


def write_part(df: DataFrame, path: str, fmt: str, part: int, writer: str) -> None:
    """Append ``df`` to the table at ``path`` as part number ``part`` of ``writer``; writing the same part again adds nothing.

    Delta skips a part that it has already committed. Other formats get one
    folder per part, which is replaced, and which readers see as the column
    ``batch_id``.
    """
    if fmt == "delta":
        df.write.format("delta").mode("append").option("txnAppId", writer).option("txnVersion", part).save(path)
    else:
        df.write.format(fmt).mode("overwrite").save(f"{path}/batch_id={writer}-{part}")


def table_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the table's data files, from file metadata only (contents are not read)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select("length")
    )
    total = files.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("n")).first()
    return int(total["n"]) if total else 0


def compact_table(
    spark: SparkSession,
    path: str,
    target: str | None = None,
    fmt: str = DEFAULT_FORMAT,
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
) -> str:
    """Rewrite a table's many small files into fewer large ones; rows are unchanged.

    Delta tables are compacted in place with ``OPTIMIZE``: readers see the old
    or the new snapshot, and appends that commit meanwhile are kept. A Parquet
    table has no transaction log that could swap files atomically, so its
    compacted copy is written to ``target`` and the caller switches readers to
    it. The number of files is the data size over the target size; ``coalesce``
    merges input splits without a shuffle.
    """
    if fmt == "delta":
        from delta.tables import DeltaTable

        DeltaTable.forPath(spark, path).optimize().executeCompaction()
        return path
    if target is None:
        raise ValueError("a Parquet table is compacted into a new path; pass target")
    files = max(1, math.ceil(table_bytes(spark, path) / target_file_bytes))
    read_table(spark, path, fmt).coalesce(files).write.format(fmt).mode("errorifexists").save(target)
    return target


def write_keyed(df: DataFrame, path: str, keys: tuple[str, ...], fmt: str = DEFAULT_FORMAT) -> None:
    """Write ``df`` as a table keyed by ``keys``; running it again adds no rows.

    On Delta, rows whose key is already present are left alone (``MERGE``
    inserting only unmatched keys), so reruns and overlapping inputs are
    idempotent. Other formats are replaced as a whole on every run.
    """
    if fmt == "delta":
        from delta.tables import DeltaTable

        spark = df.sparkSession
        if not DeltaTable.isDeltaTable(spark, path):
            df.limit(0).write.format("delta").save(path)
        cond = " AND ".join(f"t.`{k}` = s.`{k}`" for k in keys)
        DeltaTable.forPath(spark, path).alias("t").merge(df.alias("s"), cond).whenNotMatchedInsertAll().execute()
    else:
        df.write.format(fmt).mode("overwrite").save(path)

"""Landed JSON-lines files as a stream (or a batch) of raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeflow.rules import READING_SCHEMA


# Spark passes over files this much older than the newest one it has seen. A
# century keeps every file, however late it lands; the cost is one remembered
# path for each file read, held by Spark's driver and in the checkpoint.
EVERY_AGE = "36500d"

# Landing folders nest files under date=.../gw-.../; reading them
# recursively, without partition inference, keeps the schema fixed.
JSON_OPTIONS = {"mode": "PERMISSIVE", "recursiveFileLookup": "true"}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list files with four tasks a core at most.

    Spark's default is a task for each file of a batch, up to 10,000. Starting
    them takes longer than listing, and each sends its own metrics to the driver.
    """
    most = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > most:
        spark.conf.set(LISTING_TASKS, str(most))


def json_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = READING_SCHEMA,
    max_files_per_trigger: int | None = None,
    max_file_age: str = EVERY_AGE,
    archive_dir: str | None = None,
) -> DataFrame:
    """Read each JSON-lines file under ``path`` once, as a stream, with a fixed schema.

    Bad lines never fail the stream: a line that is not JSON gives one row of
    nulls, an array of objects gives one row per element and blank lines give
    none. Which files were read is recorded in the sink's checkpoint, so a
    restarted query reads only files it has not seen; a file rewritten under
    a name already read is not read again. Files are taken oldest first;
    a shorter ``max_file_age`` than the default skips files whose modification
    time lies further behind the newest one, and remembers fewer paths.

    With ``archive_dir``, files of committed batches are moved there (their
    relative paths kept), so the landing folder, which every micro-batch
    lists, holds only files still to read instead of all files ever landed.

    The session's number of file listing tasks is lowered to four a core.
    """
    _list_in_few_tasks(spark)
    reader = spark.readStream.schema(schema).options(**JSON_OPTIONS).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.json(path)


def json_batch(spark: SparkSession, path: str, schema: StructType = READING_SCHEMA) -> DataFrame:
    """The same reading rules as ``json_stream``, over what the folder holds now."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)

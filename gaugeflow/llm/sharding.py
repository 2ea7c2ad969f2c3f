"""A reproducible shuffle of a table into shards of equal row counts.

Rows are numbered 0 to n-1 by a key. A Feistel network permutes the numbers:
it is a bijection on the next power of four, and a number that lands at n or
above walks on along its cycle until it is below n. The permuted number p gives
shard ``p mod shards`` and slot ``p div shards``, so anyone who knows a row's
number, n and the seed can compute where the row lies, and back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.llm.words import mixed, saved

ROUNDS = 6


class FeistelPermutation:
    """A seeded bijection of 0..n-1 onto itself."""

    def __init__(self, n: int, seed: int = 0) -> None:
        self.n = n
        self.half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 32)) * np.uint64(ROUNDS + 1))

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys:
            left, right = right, left ^ (mixed(right + key) & self.mask)
        return (left << self.half) | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ (mixed(left + key) & self.mask), left
        return (left << self.half) | right

    def _walk(self, x: np.ndarray, step) -> np.ndarray:
        out = step(np.asarray(x, np.uint64))
        while (outside := np.flatnonzero(out >= np.uint64(self.n))).size:
            out[outside] = step(out[outside])
        return out

    def place(self, rows: np.ndarray) -> np.ndarray:
        return self._walk(rows, self._forward)

    def row(self, places: np.ndarray) -> np.ndarray:
        return self._walk(places, self._backward)


def numbered(df: DataFrame, key: str, number: str) -> tuple[DataFrame, int]:
    """Number the rows 0 to n-1 by ``key``, nulls first, and count them.

    A distributed sort gives each partition a range of keys; a partition's rows
    are numbered on from the rows of those before it. Rows of equal key are
    interchangeable: which of them comes first is open. The sorted rows are
    written to the shared folder, so the numbers stay the same if a task runs again.
    """
    position = F.monotonically_increasing_id()
    ordered = saved(df.orderBy(F.col(key).asc_nulls_first()).withColumn(number, position), "numbered")
    part = F.shiftright(F.col(number), 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    # One row for each partition of the sort.
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = {r["_part"]: r["_before"] for r in sizes.select("_part", before.alias("_before")).collect()}
    total = ordered.count()
    table = df.sparkSession.createDataFrame(list(starts.items()), "_part long, _before long") if starts else None
    if table is None:
        return ordered, 0
    joined = ordered.join(F.broadcast(table), part == F.col("_part"))
    return joined.withColumn(number, F.col("_before") + F.col(number).bitwiseAND(F.lit((1 << 33) - 1))).drop("_part", "_before"), total


def shuffle_into_shards(df: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard sizes differ by one row at most. The same keys, shard count and seed
    give the same places; an empty table stays empty. Columns of the input that
    are named ``shard`` or ``slot`` are replaced.
    """
    kept = df.drop("shard", "slot").select(F.struct("*").alias("row"), F.col(key).alias("key"))
    rows, total = numbered(kept, "key", "number")
    schema = StructType([kept.schema["row"]]).add("shard", "integer", False).add("slot", "long", False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutation = FeistelPermutation(total, seed)
        for batch in batches:
            place = permutation.place(batch.column("number").to_numpy().astype(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array((place % shards).astype(np.int32)), pa.array(place // shards)], names=schema.names)

    return rows.mapInArrow(run, schema).select("row.*", "shard", "slot")

"""Words, word hashes and n-gram hashes of Arrow text columns, computed with numpy.

Texts are handled as the UTF-8 bytes Arrow already holds, so a batch is split
and hashed in a few vector operations. Hashes are 64-bit and the same on every
machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.streaming.workspace import fresh_location

#: Text bytes hashed at a time; bounds the memory of one task whatever the batch holds.
BLOCK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_STEP = np.uint64(0xD6E8FEB86659FD93)
_WORD_STEP = np.uint64(0xA0761D6478BD642F)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(step: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    if n:
        out[0] = 1
        np.multiply.accumulate(out, out=out)
    return out


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and whether A-Z are read as a-z."""

    in_word: np.ndarray
    code: np.ndarray

    @staticmethod
    def of(breaks: list[tuple[int, int]], fold_case: bool) -> Alphabet:
        in_word = np.ones(256, bool)
        for low, high in breaks:
            in_word[low : high + 1] = False
        byte = np.arange(256)
        if fold_case:
            byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        return Alphabet(in_word, mixed((byte.astype(np.uint64) + np.uint64(1)) * _ODD))


_SPACES = [(0x09, 0x0D), (0x20, 0x20)]
#: Words between white space, as written.
SPACED = Alphabet.of(_SPACES, fold_case=False)
#: Words between white space, A-Z lower-cased.
SPACED_FOLDED = Alphabet.of(_SPACES, fold_case=True)
#: Runs of letters, digits and non-ASCII characters, A-Z lower-cased.
PLAIN = Alphabet.of([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)], fold_case=True)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts: byte ranges and hashes; each text's first word and first byte (one more entry than texts)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    text_at: np.ndarray


def split_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """All words of ``texts``; a null text has none. Words never span two texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[low:high]
    offsets = offsets - low
    inside = np.concatenate(([False], alphabet.in_word[data], [False]))
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    opens[cuts] = inside[1:][cuts]
    closes[cuts] = inside[:-1][cuts]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(data, start, end, _word_hashes(data, start, end, alphabet.code), np.searchsorted(start, offsets), offsets)


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK_BYTES, "right")))
        base, top = int(start[at]), int(end[to - 1])
        total = np.zeros(top - base + 1, np.uint64)
        np.cumsum(code[data[base:top]] * _powers(_BYTE_STEP, top - base), out=total[1:])
        from_, until = start[at:to] - base, end[at:to] - base
        out[at:to] = (total[until] - total[from_]) * _powers(_inverse(_BYTE_STEP), top - base + 1)[from_]
        at = to
    return mixed(out)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes; empty when there are fewer."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_WORD_STEP, len(words)), out=total[1:])
    return mixed((total[n:] - total[:-n]) * _powers(_inverse(_WORD_STEP), len(words) - n + 1))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about BLOCK_BYTES of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        sizes = pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def set_apart(df: DataFrame, text: str) -> DataFrame:
    """Columns ``whole``, the text, and ``row``, all others: names that an operator adds can't clash with them."""
    others = [F.col(c) for c in df.columns if c != text]
    return df.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(text).alias("whole"))


def put_back(df: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The ``columns`` of a table set apart before, in their order."""
    return df.select(*[F.col("whole").alias(c) if c == text else F.col("row")[c].alias(c) for c in columns])


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back, so a lost executor repeats no earlier stage."""
    spark: SparkSession = df.sparkSession
    path = fresh_location(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

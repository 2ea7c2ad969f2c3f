"""Find and remove benchmark passages from training texts with an FM-index.

Texts are indexed shard by shard, as sequences of words numbered by the
benchmark's own vocabulary. Runs of benchmark words too short to hold any test
phrase cannot match, so only longer runs enter the index. Test phrases are
searched backwards through the ranks of a wavelet tree, all phrases at once;
their places come from suffix positions sampled at regular steps. Overlapping
places merge into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.llm.words import PLAIN, Words, blocks, put_back, set_apart, split_words

#: Words of a test phrase; a shorter item is one phrase.
PHRASE_WORDS = 10
#: Items searched in one pass over the texts, which bounds what every task holds.
ITEMS_A_PASS = 20_000
#: Every so many text positions one is stored.
SAMPLE = 8


class WaveletTree:
    """Rank and access over a sequence of small numbers, level by level from the highest bit."""

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self.bits, self.ones, self.zeros = bits, [], []
        for level in range(bits - 1, -1, -1):
            bit = (values >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))))
            self.zeros.append(len(bit) - int(bit.sum()))
            values = np.concatenate((values[bit == 0], values[bit == 1]))

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value occurs before ``end``."""
        start = np.zeros_like(end)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            up = (value >> (self.bits - 1 - level)) & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start

    def at(self, index: np.ndarray) -> np.ndarray:
        value = np.zeros_like(index)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[index + 1] - ones[index]
            value = value * 2 + bit
            index = np.where(bit == 1, zeros + ones[index], index - ones[index])
        return value


class FMIndex:
    """Full-text index of a sequence of symbols 1 to ``symbols``; 1 separates texts."""

    def __init__(self, text: np.ndarray, symbols: int) -> None:
        text = np.append(text, 0)
        suffixes = _suffix_order(text)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols + 1))))
        self.tree = WaveletTree(text[suffixes - 1], max(1, int(symbols).bit_length()))
        sampled = suffixes % SAMPLE == 0
        self.count = np.concatenate(([0], np.cumsum(sampled)))
        self.places = suffixes[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each phrase (rows of symbols, filled up with -1 in front)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.before[-1])
        for symbol in phrases.T[::-1]:
            live = np.flatnonzero((symbol >= 0) & (low < high))
            of = symbol[live]
            low[live] = self.before[of] + self.tree.rank(of, low[live])
            high[live] = self.before[of] + self.tree.rank(of, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back through the text to the nearest stored position."""
        place, steps, open_ = np.zeros_like(rows), 0, np.arange(len(rows))
        while len(open_):
            known = self.count[rows + 1] > self.count[rows]
            place[open_[known]] = self.places[self.count[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            symbol = self.tree.at(rows)
            rows = self.before[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return place


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length until all differ."""
    rank = text.astype(np.int64)
    length, n = 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[:-length] = rank[length:] + 1
        distinct, rank = np.unique(rank * (n + int(rank.max()) + 2) + after, return_inverse=True)
        if len(distinct) == n:
            return np.argsort(rank)
        length *= 2


class Phrases:
    """The test phrases of a group of benchmark items, over the vocabulary of these items."""

    def __init__(self, items: list[tuple[str, str]], size: int) -> None:
        words = split_words(pa.array([text for _, text in items], pa.string()), PLAIN)
        self.vocabulary, numbers = np.unique(words.hash, return_inverse=True)
        rows, owners = [], []
        for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
            for at in range(low, max(high - size, low) + 1 if high > low else low):
                phrase = numbers[at : min(at + size, high)] + 2
                rows.append(np.concatenate((np.full(size - len(phrase), -1), phrase)))
                owners.append(i)
        self.rows = np.array(rows, np.int64).reshape(-1, size)
        self.owner = np.array(owners, np.int64)
        self.lengths = (self.rows >= 0).sum(1)
        self.ids = np.array([key for key, _ in items], object)

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, end word and item of every place where a phrase occurs."""
        none = np.empty(0, np.int64)
        if not len(self.rows) or not len(words.hash):
            return none, none, none
        at = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hash
        if not known.any():
            return none, none, none
        opens = known.copy()
        opens[1:] &= ~known[:-1]
        cuts = words.first[(words.first > 0) & (words.first < len(known))]
        opens[cuts] = known[cuts]
        # Runs of known words within one text, and those long enough for a phrase.
        run = np.cumsum(opens) - 1
        lengths = np.bincount(run[known], minlength=int(run[-1]) + 1)
        kept = np.flatnonzero(known & (lengths[run] >= self.lengths.min()))
        if not len(kept):
            return none, none, none
        first = np.concatenate(([True], run[kept][1:] != run[kept][:-1]))
        to = np.arange(len(kept)) + np.cumsum(first)
        text, word = np.ones(to[-1] + 1, np.int64), np.zeros(to[-1] + 1, np.int64)
        text[to], word[to] = at[kept] + 2, kept
        index = FMIndex(text, len(self.vocabulary) + 1)
        low, high = index.search(self.rows)
        times = high - low
        phrase = np.repeat(np.arange(len(low)), times)
        rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + low[phrase]
        start = word[index.locate(rows)]
        return start, start + self.lengths[phrase], self.owner[phrase]


def _merged(start: np.ndarray, end: np.ndarray, words: Words, row: int) -> list[dict]:
    """Spans that cover the given places of one text, touching places joined."""
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(end[order])
    opens = np.concatenate(([True], start[1:] > reach[:-1]))
    closes = np.concatenate((opens[1:], [True]))
    first, last = start[opens], reach[closes]
    base, byte = words.first[row], words.text_at[row]
    columns = (first - base, last - base, words.start[first] - byte, words.end[last - 1] - byte)
    return [dict(zip(("first", "end", "from_byte", "to_byte"), map(int, values))) for values in zip(*columns)]


def without_spans(text: str | None, spans: list[dict]) -> str | None:
    """The text with the spans' bytes cut out."""
    if text is None or not spans:
        return text
    data, at, out = text.encode(), 0, []
    for span in sorted(spans, key=lambda s: s["from_byte"]):
        out.append(data[at : max(at, span["from_byte"])])
        at = max(at, span["to_byte"])
    return b"".join([*out, data[at:]]).decode()


def remove_benchmark_text(df: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The texts without their benchmark passages; texts with nothing else in them go, all others stay."""
    rest = _searched(set_apart(df, text), benchmark, "whole", "item_id", PHRASE_WORDS, cut=True)
    some = F.col("whole").rlike("[^\\x00-\\x20]")
    return put_back(rest.where((F.size("spans") == 0) | some), df.columns, text)


def find_benchmark_text(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", size: int = PHRASE_WORDS) -> DataFrame:
    """Add ``n_words``, the ``spans`` of benchmark text and the ``items`` they belong to.

    A span has its first and end word and the byte range it covers in the text;
    spans of one pass are in order and do not overlap. ``benchmark`` has the
    columns ``item`` and ``text``; items without words match nothing, and a null
    text has no words. Columns already named like the results are replaced.
    """
    return _searched(df, benchmark, text, item, size, cut=False)


def _searched(df: DataFrame, benchmark: DataFrame, text: str, item: str, size: int, cut: bool) -> DataFrame:
    """Add what ``find_benchmark_text`` finds; with ``cut``, the step that has read the texts also cuts it out of them."""
    kept = df.drop("n_words", "spans", "items")
    names = kept.columns
    added = "n_words long, spans array<struct<first:long,end:long,from_byte:long,to_byte:long>>, items array<string>"
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(added).fields])
    span = pa.struct([(n, pa.int64()) for n in ("first", "end", "from_byte", "to_byte")])

    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("id"), F.col("text")).where("text is not null")
    passes = max(1, -(-items.count() // ITEMS_A_PASS))
    out = kept.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(schema["spans"].dataType).alias("spans"), F.array().cast("array<string>").alias("items"))
    for part in range(passes):
        phrases = Phrases([tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == part).collect()], size)

        def run(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases, last: bool = part == passes - 1) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, text):
                words = split_words(batch.column(text), PLAIN)
                counts = np.diff(words.first)
                spans, found = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                start, end, owner = phrases.occurrences(words)
                row = np.searchsorted(words.first, start, "right") - 1
                for r in np.unique(row):
                    mine = row == r
                    spans[r] = spans[r] + _merged(start[mine], end[mine], words, r)
                    found[r] = sorted({*found[r], *phrases.ids[owner[mine]]})
                columns = [batch.column(name) for name in names]
                if cut and last and any(spans):
                    columns[names.index(text)] = pa.array(map(without_spans, batch.column(text).to_pylist(), spans), pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.astype(np.int64)), pa.array(spans, pa.list_(span)), pa.array(found, pa.list_(pa.string()))], names=schema.names)

        out = out.mapInArrow(run, schema)
    return out

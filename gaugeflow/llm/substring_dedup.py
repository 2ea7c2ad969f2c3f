"""Find and remove passages that stand more than once in a corpus, with suffix automata.

Whole texts are never compared with the whole corpus. A passage of 35 words or
more has, in every place where it stands, the same anchor: its 16-word run of
the smallest hash. Only text around anchors that occur more than once can
repeat, and it is brought together by one place of its anchor, the same for all. There it
forms reference shards of bounded size. Each shard is compiled into a suffix
automaton that knows how often every run of words occurs. The same texts are
then streamed through it for their matching statistics: at each word, the length
of the longest run ending there that occurs again. Runs of 35 words or more are
the spans to remove.

An anchor that very many texts share would fill one shard. Its windows of 35
words are counted by their hashes instead, which needs no text in one place and
gives the same spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.words import SPACED, blocks, ngram_hashes, put_back, saved, set_apart, split_words

#: Words of an anchor.
ANCHOR_WORDS = 16
#: Words of a reference shard, on average, and places of an anchor beyond which its windows are counted by hash.
SHARD_WORDS = 100_000
COMMON = 500
#: Keys with more than this share of all rows are broadcast to the rows; there are fewer of them than one over the share.
FREQUENT_SHARE = 1e-4


def anchors(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window of ``size`` words, as (hash, first window) for each place that is one."""
    grams = ngram_hashes(words, ANCHOR_WORDS)
    width = size - ANCHOR_WORDS + 1
    if len(grams) < width:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    least = np.arange(len(grams))  # place of the leftmost smallest hash in each window, by doubling
    span = 1
    while span < width:
        step = min(span, width - span)
        near, far = least[:-step], least[step:]
        least = np.where(grams[near] <= grams[far], near, far)
        span += step
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return grams[least[first]].view(np.int64), first.astype(np.int32)


class SuffixAutomaton:
    """All runs of words of the added texts, with the number of places where each occurs."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, after: dict[str, int], link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.link) - 1

    def add(self, words: list[str], times: int) -> None:
        """Add a text that stands in the shard ``times`` times."""
        follow, link, length = self.next, self.link, self.length
        last = 0
        for word in words:
            at, new = last, -1
            if word not in follow[last]:
                new = self._state({}, 0, length[last] + 1)
                while at >= 0 and word not in follow[at]:
                    follow[at][word] = new
                    at = link[at]
            if at >= 0:
                old = follow[at][word]
                if length[old] != length[at] + 1:
                    copy = self._state(follow[old].copy(), link[old], length[at] + 1)
                    while at >= 0 and follow[at].get(word) == old:
                        follow[at][word] = copy
                        at = link[at]
                    link[old] = copy
                    old = copy
                if new < 0:
                    new = old
                else:
                    link[new] = old
            last = new
            self.count[last] += times

    def finish(self) -> None:
        """Carry the counts over to all shorter runs."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def repeated(self, words: list[str], size: int) -> list[tuple[int, int]]:
        """Spans of the text made of runs of ``size`` words or more that occur more than once."""
        follow, link, length, count = self.next, self.link, self.length, self.count
        spans: list[tuple[int, int]] = []
        state = matched = 0
        for end, word in enumerate(words, 1):
            to = follow[state].get(word, 0)
            while state and (not to or count[to] < 2):
                state = link[state]
                matched = length[state]
                to = follow[state].get(word, 0)
            if to and count[to] > 1:
                state, matched = to, matched + 1
            if matched >= size:
                first = end - matched
                if spans and spans[-1][1] >= first:
                    spans[-1] = (min(first, spans[-1][0]), end)
                else:
                    spans.append((first, end))
        return spans


def repeated_spans(df: DataFrame, size: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each text with repeated passages, ``key`` and the word ranges ``spans`` (first, end) to remove.

    A word is in a span when a window of ``size`` words around it stands
    anywhere else in the table, the same text included. Words are split at white
    space and compared as written; a null text has none. Spans may touch or
    overlap. ``key`` is a whole number and names one row; rows of null key are
    not compared.
    """
    source = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null and text is not null")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"), SPACED)
            found = [anchors(words.hash[a:b], size) for a, b in zip(words.first[:-1], words.first[1:])]
            count = [len(first) for _, first in found]
            last = [np.append(first[1:] - 1, max(b - a - size, 0))[: len(first)] for (_, first), a, b in zip(found, words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_pydict({
                "id": np.repeat(batch.column("id").to_numpy(), count), "anchor": np.concatenate([a for a, _ in found]),
                "first": np.concatenate([f for _, f in found]), "last": np.concatenate(last).astype(np.int32),
            })

    placed = saved(source.mapInArrow(find, "id long, anchor long, first int, last int"), "anchors")
    again = placed.groupBy("anchor").agg(F.count("*").alias("places"), F.min(F.xxhash64("id", F.shiftright("first", 11))).alias("home")).where("places > 1")
    shared = _beside(placed, saved(again, "shared-anchors"), "anchor", "places")
    shared = shared.select("id", F.struct("first", "last", "home", (F.col("places") > COMMON).alias("common")).alias("range"))
    ranges = shared.groupBy("id").agg(F.sort_array(F.collect_list("range")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"), SPACED)
            out: dict[str, list] = {"id": [], "first": [], "home": [], "words": [], "passage": [], "windows": []}
            for row, (id_, parts) in enumerate(zip(batch.column("id").to_pylist(), batch.column("ranges").to_pylist())):
                base = words.first[row]
                for first, last, home, common in _joined(parts):
                    a, b = base + first, base + last + size
                    out["id"].append(id_)
                    out["first"].append(first)
                    out["home"].append(home)
                    out["words"].append(int(b - a))
                    out["passage"].append(None if common else b" ".join(words.data[words.start[a] : words.end[b - 1]].tobytes().split()).decode())
                    out["windows"].append(ngram_hashes(words.hash[a:b], size).view(np.int64) if common else None)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("id", pa.int64()), ("first", pa.int32()), ("home", pa.int64()), ("words", pa.int64()), ("passage", pa.string()), ("windows", pa.list_(pa.int64()))]))

    passages = saved(source.join(ranges, "id").mapInArrow(cut, "id long, first int, home long, words long, passage string, windows array<long>"), "passages")

    alike = passages.where("passage is not null")
    shards = max(1, (alike.agg(F.sum("words")).first()[0] or 0) // SHARD_WORDS)

    def match(shard: pa.Table) -> pa.Table:
        texts = shard["passage"].combine_chunks().dictionary_encode()
        distinct = [t.split(" ") for t in texts.dictionary.to_pylist()]
        which = texts.indices.to_numpy()
        automaton = SuffixAutomaton()
        for words, times in zip(distinct, np.bincount(which).tolist()):
            automaton.add(words, times)
        automaton.finish()
        spans = [automaton.repeated(words, size) for words in distinct]
        rows = [(i, first + a, first + b) for i, first, t in zip(shard["id"].to_pylist(), shard["first"].to_pylist(), which) for a, b in spans[t]]
        return pa.table({name: pa.array([r[i] for r in rows], pa.int64()) for i, name in enumerate(("id", "first", "end"))})

    matched = alike.select("id", "first", "passage", F.pmod(F.xxhash64("home"), F.lit(shards)).alias("shard")).groupBy("shard").applyInArrow(match, "id long, first long, end long")

    # Most windows around a common anchor are alike in all its places: count each such run of windows once.
    places = passages.where("windows is not null").select("id", "first", "windows", F.xxhash64("windows").alias("run"))
    runs = places.groupBy("run").agg(F.count("*").alias("times"), F.first("windows").alias("windows"))
    windows = runs.select("run", "times", F.posexplode("windows").alias("at", "window"))
    twice = windows.groupBy("window").agg(F.sum("times").alias("found")).where("found > 1").select("window")
    # A run has fewer windows than a window has words, so those that repeat cover one span.
    again = windows.join(twice, "window").groupBy("run").agg(F.first("times").alias("times"), F.min("at").alias("low"), F.max("at").alias("high"))
    counted = _beside(places.select("id", "first", "run"), saved(again, "repeated-runs"), "run", "times").select("id", (F.col("first") + F.col("low")).cast("long").alias("first"), (F.col("first") + F.col("high") + size).cast("long").alias("end"))

    spans = matched.union(counted).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans"))
    return spans.withColumnRenamed("id", key)


def _beside(rows: DataFrame, known: DataFrame, key: str, count: str) -> DataFrame:
    """The rows whose ``key`` is in ``known``, beside what is known of it; no task gets all rows of a frequent key.

    ``known`` names each key once, with the number of its rows in ``count``.
    """
    frequent = F.col(count) > FREQUENT_SHARE * (known.agg(F.sum(count)).first()[0] or 0)
    few, others = F.broadcast(known.where(frequent)), known.where(~frequent)
    return rows.join(few, key).unionByName(rows.join(few, key, "left_anti").join(others, key))


def _joined(parts: list[dict]) -> Iterator[tuple[int, int, int, bool]]:
    """Ranges of windows, neighbours of the same home as one; those of common anchors stay apart."""
    now = None
    for part in parts:
        first, last, home, common = part["first"], part["last"], part["home"], part["common"]
        if now and now[1] + 1 == first and now[2:] == (home, False) and not common:
            now = (now[0], last, home, common)
        else:
            if now:
                yield now
            now = (first, last, home, common)
    if now:
        yield now


def kept_words(texts: list[str | None], spans: list) -> Iterator[tuple[int, int, bytes]]:
    """For each text its words, how many of them lie in a span, and the others joined by one space."""
    for text, cut in zip(texts, spans):
        words = (text or "").encode().split()
        removed = np.zeros(len(words) + 1, np.int64)
        for span in cut or ():
            removed[span["first"]] += 1
            removed[span["end"]] -= 1
        out = np.cumsum(removed)[:-1] > 0
        yield len(words), int(out.sum()), b" ".join([w for w, gone in zip(words, out) if not gone] if cut else words)


def remove_repeated_text(df: DataFrame, size: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The texts without repeated passages; texts with nothing else in them go, all others stay as they are."""
    spans = repeated_spans(df, size, key, text)
    rows = set_apart(df, text).withColumn(key, F.col("row")[key]).join(spans, key, "left")
    rows = rows.select("row", "whole", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "whole"):
            hit = np.flatnonzero(batch.column("spans").is_valid())
            texts = batch.column("whole")
            if len(hit):
                found = kept_words(texts.take(hit).to_pylist(), batch.column("spans").take(hit).to_pylist())
                mask = np.zeros(batch.num_rows, bool)
                mask[hit] = True
                texts = pa.compute.replace_with_mask(texts, mask, pa.array([kept.decode() for *_, kept in found], texts.type))
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts, batch.column("spans")], names=batch.schema.names)

    rest = rows.mapInArrow(cut, rows.schema)
    return put_back(rest.where("spans is null or whole != ''"), df.columns, text)

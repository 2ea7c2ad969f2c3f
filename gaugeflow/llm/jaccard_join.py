"""Jaccard self-join of texts over word n-grams, by vertical partitioning.

All n-grams have a global order (that of their hashes), which is cut into
fragments; each text's set falls apart into one segment for each fragment.

Two similar sets differ in few n-grams, and each of these makes at most one pair
of segments unequal. With more fragments than that, some segment is equal in
both, and it is among the rarest segments of either: only segments that the other
lacks can be rarer. So each text is linked with those that have one of its
rarest segments, as many as it may differ in and one more. Texts that only share
a passage or frequent n-grams have that many segments of their own, and are
linked with nothing. Those that hang together are then compared: every fragment
counts its own partial overlaps, and the sums per pair decide. No pair is missed.

Exact copies are one text throughout. A large family of near copies is compared
in tiles of bounded size: first everything against one block, which joins most
of the family; only what that leaves out meets all the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.words import SPACED_FOLDED, blocks, mixed, ngram_hashes, saved, split_words

#: Lists of keys a set can have: by segments and by n-grams, in each of eight classes of size.
LISTS = 16
#: Texts compared at a time, and the cells of one fragment's table of texts and n-grams.
BLOCK_TEXTS = 512
CELLS = 1 << 22


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct n-grams in the global order; a shorter text has its whole word sequence as one."""
    words = split_words(texts, SPACED_FOLDED)
    return [np.unique(ngram_hashes(words.hash[a:b], max(1, min(n, b - a)))) for a, b in zip(words.first[:-1], words.first[1:])]


def segment_keys(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set's segments, and for each list of keys how many of the most common can be left out.

    The number of fragments follows from the size of the larger set of a pair, in
    classes of doubling size; a set has a list of keys for each class in which it
    can have a partner. The remainder of a key by LISTS names its list. Sets that
    fill no more fragments than they may differ in could have only empty segments
    in common, so they are also keyed by their n-grams. A set that may differ in
    nothing is one segment.
    """
    size, out, spare = len(grams), [], np.zeros(LISTS, np.int32)
    most = 100 * size // percent
    for level in range(size.bit_length(), most.bit_length() + 1) if size else ():
        largest = (1 << level) - 1
        differ = (100 - percent) * (size + min(most, largest)) // (100 + percent)
        # A quarter more than can differ, so that texts with little in common have enough segments of their own.
        fragments = 5 * ((100 - percent) * 2 * largest // (100 + percent) + 1) // 4 + 1 if differ else 1
        # The top half of each hash says in which fragment it lies.
        fragment = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(fragment, prepend=np.uint64(fragments)))
        lists = [np.add.reduceat(mixed(grams), first) + mixed(fragment[first])]
        if len(first) <= differ:
            lists.append(grams)
        for kind, keys in enumerate(lists):
            name = (2 * level + kind) % LISTS
            spare[name] = max(0, len(keys) - differ - 1)
            out.append(mixed(keys + np.uint64(level)) // np.uint64(LISTS) * np.uint64(LISTS) + np.uint64(name))
    return np.concatenate(out).view(np.int64) if out else np.empty(0, np.int64), spare


def candidate_links(keys: DataFrame, spares: DataFrame) -> DataFrame:
    """Links (a, b) over which all similar sets hang together, from rows (id, segments) and (id, spare) without copies.

    Each set is linked with the first one that has one of its rarest segments.
    Segments take more room than the texts, so they are shuffled only once: they
    are counted where they meet, next to the texts that have them.
    """
    segment = keys.select("id", F.explode("segments").alias("segment"))
    shared = segment.withColumn("texts", F.count("*").over(Window.partitionBy("segment"))).where("texts > 1")
    listed = shared.groupBy("id", F.pmod("segment", F.lit(LISTS)).cast("int").alias("list"))
    common = listed.agg(F.sort_array(F.collect_list(F.struct("texts", "segment")), asc=False).alias("common"))
    spare = F.get("spare", F.col("list"))
    rarest = F.slice("common", spare + 1, F.greatest(F.size("common") - spare, F.lit(0)))
    rare = saved(common.join(spares, "id").select("id", F.explode(rarest).alias("key")).select("id", "key.segment"), "rare")
    least = rare.groupBy("segment").agg(F.min("id").alias("least"), F.count("*").alias("texts")).where("texts > 1")
    return rare.join(least, "segment").where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is linked with, directly or over others."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    grams, gram = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(gram, minlength=len(grams)) > 1
    column = np.cumsum(shared) - 1
    owner, gram = owner[shared[gram]], column[gram[shared[gram]]]
    by_gram = np.argsort(gram, kind="stable")
    owner, gram = owner[by_gram], gram[by_gram]
    overlap = np.zeros((n, n), np.float32)
    width = max(1, CELLS // n)
    for low in range(0, int(shared.sum()), width):
        here = slice(*np.searchsorted(gram, (low, low + width)))
        table = np.zeros((n, min(width, int(shared.sum()) - low)), np.float32)
        table[owner[here], gram[here] - low] = 1
        overlap += table @ table.T
    size = np.array([len(s) for s in sets], np.float64)
    links = 100 * overlap.astype(np.float64) >= percent * (size[:, None] + size[None, :] - overlap)
    group = np.full(n, -1)
    for i in range(n):
        if group[i] < 0:
            reached = np.zeros(n, bool)
            edge = np.array([i])
            while edge.size:
                reached[edge] = True
                edge = np.flatnonzero(links[edge].any(0) & ~reached)
            group[reached] = i
    return group


def _compared(tiles: DataFrame, n: int, percent: int) -> DataFrame:
    """Links found inside each tile, as (a, b) of a text and the first of its group."""

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        group = linked_groups(ngram_sets(tile["text"].combine_chunks(), n), percent)
        ids = tile["id"].to_numpy()
        hung = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": ids[hung], "b": ids[group[hung]]})

    return tiles.groupBy("group", "x", "y").applyInArrow(compare, "a long, b long")


def _block(count: Column) -> Column:
    return F.pmod(F.xxhash64("id"), count).cast("int")


def similar_texts(df: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its number of distinct word n-grams and the class of texts it is similar to.

    Two texts are linked when the Jaccard similarity of their n-gram sets is
    ``percent`` or more. Returns ``key``, ``n_shingles`` and ``component_id``, the
    smallest key that can be reached over links, the row's own included. Words
    are split at white space, A-Z lower-cased. A text with fewer than ``n`` words
    has them all as one n-gram; a null text or one without words is linked with
    nothing. ``key`` is a whole number; a null key stays alone.
    """
    source = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = ngram_sets(batch.column("text"), n)
            sums = np.array([[mixed(s).sum(dtype=np.uint64), mixed(~s).sum(dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)
            spares = np.concatenate([segment_keys(s, percent)[1] for s in sets])
            spare = pa.ListArray.from_arrays(pa.array(np.arange(0, LISTS * len(sets) + 1, LISTS, np.int32)), pa.array(spares))
            columns = [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), spare]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "s1", "s2", "spare"])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            keys = [segment_keys(s, percent)[0] for s in ngram_sets(batch.column("text"), n)]
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))], names=["id", "segments"])

    sets = saved(source.mapInArrow(measure, "id long, n long, s1 long, s2 long, spare array<int>"), "sets")
    filled = sets.where("n > 0 and id is not null")
    copies = filled.groupBy("n", "s1", "s2").agg(F.min("id").alias("first"))
    first = saved(filled.select("id", "n", "s1", "s2").join(copies, ["n", "s1", "s2"]).select("id", "first"), "copies")

    # One of each group of copies stands for all. Segments take as much room as the texts, so they are computed where needed and not stored.
    once = source.where("id is not null").join(first.where("id != first").select("id"), "id", "left_anti")
    candidates = candidate_links(once.mapInArrow(segments, "id long, segments array<long>"), filled.select("id", "spare"))
    groups = connected_components(candidates).withColumnRenamed("component", "group")

    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("parts"))
    # Similar texts grow with the table, so they are never broadcast to it.
    members = saved(source.join(groups.join(sizes, "group").hint("merge"), "id").withColumn("part", _block(F.col("parts"))), "members")
    # Block 0 meets every block, itself included.
    every = F.explode(F.when(F.col("part") == 0, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part")))
    links = saved(_compared(members.select("id", "text", "group", F.lit(0).alias("x"), every.alias("y")), n, percent), "links")

    # In families of several blocks: what is not in the largest class meets all blocks.
    large = members.where("parts > 1")
    if not large.isEmpty():
        so_far = connected_components(links)
        classed = large.select("id", "group", "parts").join(so_far, "id", "left").withColumn("component", F.coalesce("component", "id"))
        most = classed.groupBy("group", "component").count().groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
        rest = classed.join(most, "group").where("component != main").select("id", "group")
        parts = rest.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("rests"))
        everyone = large.join(parts, "group")
        column = everyone.select("id", "text", "group", F.explode(F.sequence(F.lit(0), F.col("rests") - 1)).alias("x"), F.col("part").alias("y"))
        row = everyone.join(rest.select("id"), "id", "left_semi").select("id", "text", "group", _block(F.col("rests")).alias("x"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("y"))
        links = links.union(_compared(column.union(row).distinct(), n, percent))

    classes = connected_components(links)
    named = first.join(classes.withColumnRenamed("id", "first"), "first", "left").select("id", F.coalesce("component", "first").alias("component_id"))
    result = sets.select("id", "n").join(named.distinct(), "id", "left")
    return result.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def one_of_each_class(df: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` without those similar to a row of smaller key."""
    classes = similar_texts(df.select(key, text), n, percent, key, text)
    repeats = classes.where(F.col("component_id") != F.col(key)).select(key)
    return df.join(repeats, key, "left_anti").select(df.columns)

"""Align the tokens that two tokenizers cut the same texts into.

Neither tokenizer has a token that goes on past the end of a word, and both begin
a new one at a space after a word. So a text is cut there, and texts are made of few
different pieces: each is encoded and aligned once and then looked up. Within a
piece, tokens fall into groups at every byte where tokens of both sides end, and
the two tokens that end there are linked.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.llm.words import blocks, saved

#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a piece that is remembered at most, and pieces remembered before a task begins anew.
REMEMBERED_CHARS, REMEMBERED = 64, 500_000
#: The space between two pieces: one after a character that is no white space, but not the text's last character.
_CUT = re.compile(r" (?<=\S )(?!\Z)")

_ADDED = "n_first long, n_second long, groups string, n_groups long, links array<long>, times array<int>"


class Vocabulary(NamedTuple):
    """``encode`` gives the ids of each text with a space before it; ``token_bytes`` has the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: list[bytes]


@lru_cache(maxsize=1)
def byte_ranks(path: str) -> Vocabulary:
    """A byte-level vocabulary given as lines of base64 token and rank, the rank being the id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], sorted(ranks, key=ranks.get))


@lru_cache(maxsize=1)
def sentence_pieces(path: str) -> Vocabulary:
    """A sentencepiece model that puts a space before each text itself and writes unknown characters as bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def spelled(token: int) -> bytes:
        piece = model.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(token) else piece.replace("▁", " ").encode()

    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), [spelled(token) for token in range(model.get_piece_size())])


class Piece(NamedTuple):
    """An aligned piece: its tokens on both sides, its groups as text, and the linked id pairs as 64-bit numbers in a row."""

    n_first: int
    n_second: int
    groups: str
    links: bytes


class Side(NamedTuple):
    """What aligning needs of a vocabulary: each id as text with a comma before it, and the number of its bytes."""

    names: list[str]
    sizes: list[int]


def align_piece(first: list[int], second: list[int], a: Side, b: Side) -> Piece:
    """Group the tokens of both sides, which spell the same bytes."""
    groups, links = [], array("q")
    rest = iter(second)
    left = right = ""
    ahead = 0
    for token in first:
        # How many bytes the first side is ahead; the second side catches up.
        ahead += a.sizes[token]
        left += a.names[token]
        while ahead > 0:
            other = next(rest)
            ahead -= b.sizes[other]
            right += b.names[other]
        if ahead == 0:
            groups.append(left[1:] + "|" + right[1:])
            links.append(token << 32 | other)
            left = right = ""
    return Piece(len(first), len(second), ";".join(groups), links.tobytes())


class Aligner:
    """Aligns whole texts and remembers their pieces."""

    def __init__(self, first: Vocabulary, second: Vocabulary) -> None:
        self.sides = first, second
        self.written = [Side([f",{i}" for i in range(len(v.token_bytes))], list(map(len, v.token_bytes))) for v in self.sides]
        self.known: dict[str, Piece | None] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Align new pieces; one that either side does not spell with a space before it is None."""
        for piece, *both in zip(pieces, *(v.encode(pieces) for v in self.sides)):
            spelled = b" " + piece.encode()
            same = all(b"".join(map(v.token_bytes.__getitem__, ids)) == spelled for v, ids in zip(self.sides, both))
            self.known[piece] = align_piece(*both, *self.written) if same else None

    def rows(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text the values of the added columns."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = [_CUT.split(text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        self._learn(new)
        for pieces in cut:
            found = list(map(self.known.__getitem__, pieces))
            if not found or None in found:
                yield 0, 0, None, 0, [], []
                continue
            n_first, n_second, groups, pairs = zip(*found)
            links = np.frombuffer(b"".join(pairs), np.int64)
            yield sum(n_first), sum(n_second), ";".join(groups), len(links), *np.unique(links, return_counts=True)
        for piece in new:
            if len(piece) > REMEMBERED_CHARS:
                del self.known[piece]


def align_tokens(df: DataFrame, first: Callable[[], Vocabulary], second: Callable[[], Vocabulary], text: str = "text") -> DataFrame:
    """Add how the tokens of two vocabularies, which each task loads, line up in every whole text.

    ``n_first`` and ``n_second`` count tokens and ``n_groups`` groups. ``groups`` lists
    them in order, as ``a1,a2|b1;a3|b2,b3``. ``links`` are the text's different linked id
    pairs, first id times 2^32 plus second id, and ``times`` how often each occurs.
    Texts that are null or empty, or that a vocabulary does not spell back, have no
    tokens: counts are 0 and ``groups`` is null. Columns of these names are replaced.
    """
    added = StructType.fromDDL(_ADDED)
    kept = df.drop(*added.names)
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first(), second())
        for batch in blocks(batches, text):
            columns = [pa.array(values, kind) for values, kind in zip(zip(*aligner.rows(batch.column(text).to_pylist())), kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added.names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))


def count_links(aligned: DataFrame) -> DataFrame:
    """Every linked id pair with its ``count`` over all texts, and whether no other first id is linked to its second id more often."""
    pairs = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("l"))
    counts = saved(pairs.groupBy(F.col("l.links").alias("link")).agg(F.sum("l.times").alias("count")), "link-counts")
    second = F.col("link").bitwiseAND(F.lit((1 << 32) - 1))
    best = counts.groupBy(second.alias("second")).agg(F.max("count").alias("most"))
    return saved(counts.join(best, second == F.col("second")).select("link", "count", (F.col("count") == F.col("most")).alias("best")), "links")


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` and ``times`` by ``n_links``, ``n_best`` (links whose pair is a best one) and ``count_sum`` (of the pairs' counts over all texts).

    The table is written once and read several times. Links meet the counted pairs in a
    join that Spark broadcasts only while the pairs are few. Columns already named
    like the results are replaced.
    """
    rows = saved(aligned.drop("n_links", "n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id()), "aligned")
    each = rows.select("_row", F.explode(F.arrays_zip("links", "times")).alias("l")).select("_row", F.col("l.links").alias("link"), "l.times")
    best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0))
    scores = each.join(count_links(rows), "link").groupBy("_row").agg(
        F.sum("times").alias("n_links"), best.alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    zero = {name: F.coalesce(name, F.lit(0)).cast("long") for name in ("n_links", "n_best", "count_sum")}
    return rows.drop("links", "times").join(scores, "_row", "left").drop("_row").withColumns(zero)

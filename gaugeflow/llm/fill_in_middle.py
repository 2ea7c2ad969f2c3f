"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into units, words of A-Z letters and single other characters,
and at two of its unit boundaries into prefix, middle and suffix. Marks tell the
parts apart in the new order: ``<P>`` prefix, ``<S>`` suffix, ``<M>`` middle. Some
texts stay plain, and so do those that hold a mark themselves.

Texts are assembled by a secondary sort. Each part is sent out as pieces of
whole units, keyed by their row and their position in the new order; sorting
the pieces within partitions puts every row's in sequence, and a text is then
read as a stream that holds one piece at a time. To restore a text, the marks in
that stream tell each piece's old position, and the pieces are sorted once more.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow.llm.words import BLOCK_BYTES, blocks

#: Bytes of text in a piece; a longer unit is one piece.
PIECE_BYTES = 1 << 18
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARK = re.compile(b"<[PSM]>")
#: A text's pieces by position, after a row without data that says what is known ``about`` it.
_PIECES = "id long, part int, place int, data binary, about {}"
_ABOUT = "struct<key: {}, n_units: long, form: string, prefix_chars: long, middle_chars: long, rearranged_sha256: string>"
_HEAD = -1
_NEW_ORDER = {PREFIX_FIRST: (PREFIX, SUFFIX, MIDDLE), SUFFIX_FIRST: (SUFFIX, PREFIX, MIDDLE)}
_OLD_ORDER = {None: 0, PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])

def unit_bounds(text: bytes) -> np.ndarray:
    """The byte at which each unit of a UTF-8 text starts, and the text's length."""
    data = np.frombuffer(text, np.uint8)
    letter = _LETTER[data]
    starts = (~letter | ~np.concatenate(([False], letter[:-1]))[: len(data)]) & (data & 0xC0 != 0x80)
    return np.append(np.flatnonzero(starts), len(data))


def rearranged(text: bytes, draws: list[int], plain_percent: int, suffix_first_percent: int) -> tuple[dict, Iterator[bytes]]:
    """What is known of a text, and its pieces in their new order.

    The first two ``draws`` choose the boundaries, the third whether the text
    stays plain, the fourth whether its suffix comes first.
    """
    bounds = unit_bounds(text)
    n = len(bounds) - 1
    if not n or _MARK.search(text) or draws[2] % 100 >= 100 - plain_percent:
        return {"n_units": n, "form": PLAIN}, _in_pieces(text, bounds, [(b"", 0, n)])
    form = SUFFIX_FIRST if draws[3] % 100 < suffix_first_percent else PREFIX_FIRST
    low, high = sorted(d % (n + 1) for d in draws[:2])
    spans = {PREFIX: (0, low), MIDDLE: (low, high), SUFFIX: (high, n)}
    before, between = (len(text[bounds[a] : bounds[b]].decode()) for a, b in (spans[PREFIX], spans[MIDDLE]))
    return {"n_units": n, "form": form, "prefix_chars": before, "middle_chars": between}, _in_pieces(text, bounds, [(mark, *spans[mark]) for mark in _NEW_ORDER[form]])


def _in_pieces(text: bytes, bounds: np.ndarray, parts: list[tuple[bytes, int, int]]) -> Iterator[bytes]:
    for mark, at, end in parts:
        while True:
            full = int(np.searchsorted(bounds, bounds[at] + PIECE_BYTES, "right")) - 1
            to = min(end, max(at + 1, full))
            yield mark + text[bounds[at] : bounds[to]]
            mark, at = b"", to
            if at == end:
                break


def old_places(form: str, pieces: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Take the marks out of a rearranged text and tell which part of the old text (0, 1, 2) each piece is of."""
    mark, rest = None, b""
    for piece in pieces:
        if form == PLAIN:
            yield 0, piece
            continue
        piece, at = rest + piece, 0
        for found in _MARK.finditer(piece):
            yield _OLD_ORDER[mark], piece[at : found.start()]
            mark, at = found.group(), found.end()
        # A mark may go on in the next piece.
        keep = max(at, len(piece) - 2)
        yield _OLD_ORDER[mark], piece[at:keep]
        rest = piece[keep:]
    yield _OLD_ORDER[mark], rest


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 256 + sum(len(value) for value in row if isinstance(value, bytes))
        if size > BLOCK_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict, Iterator[bytes]]]:
    """Each text of sorted pieces: its number, what is known about it, and its data as a stream."""
    rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("id", "data", "about"))))
    for number, pieces in groupby(rows, lambda row: row[0]):
        about = next(pieces)[2]
        yield number, about, (data for _, data, _ in pieces)


def rearrange(df: DataFrame, key: str, seed: Column, text: str = "text", plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """The rearranged texts as pieces, every text's in sequence within one partition.

    The SHA-256 of ``seed``, a text that should differ from row to row, decides
    how a text is cut and ordered. ``whole_texts`` joins the pieces, ``restore``
    brings back the old texts. A null text counts as empty, and an empty one
    stays plain. Rows of equal key stay apart; columns besides ``key`` and
    ``text`` are left out.
    """
    digest = F.sha2(seed.cast("binary"), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])
    kind = df.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            number = TaskContext.get().partitionId() << 33
            for batch in blocks(batches, "whole"):
                for value, old, drawn in zip(batch.column("key").to_pylist(), batch.column("whole"), batch.column("draws").to_pylist()):
                    about, pieces = rearranged(old.as_buffer().to_pybytes() if old.is_valid else b"", drawn, plain_percent, suffix_first_percent)
                    yield number, _HEAD, 0, b"", {"key": value, **about}
                    for place, piece in enumerate(pieces):
                        yield number, 0, place, piece, None
                    number += 1

        yield from _in_batches(rows(), arrow)

    given = df.select(F.col(key).alias("key"), F.col(text).alias("whole"), draws.alias("draws"))
    schema = StructType.fromDDL(_PIECES.format(_ABOUT.format(kind)))
    arrow = to_arrow_schema(schema)
    return given.mapInArrow(cut, schema).repartition("id").sortWithinPartitions("id", "part", "place")


def restore(pieces: DataFrame) -> DataFrame:
    """The old texts as pieces again, found from the marks alone, with the digest of the rearranged text in ``about``.

    The pieces of a text are together already: they are sorted once more where they are.
    """
    arrow = to_arrow_schema(pieces.schema)

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for number, about, data in _texts(batches):
                digest = hashlib.sha256()
                read = (digest.update(piece) or piece for piece in data)
                for place, (part, piece) in enumerate(old_places(about["form"], read)):
                    yield number, part, place, piece, None
                yield number, _HEAD, 0, b"", {**about, "rearranged_sha256": digest.hexdigest()}

        yield from _in_batches(rows(), arrow)

    return pieces.mapInArrow(back, pieces.schema).sortWithinPartitions("id", "part", "place")


def whole_texts(pieces: DataFrame) -> DataFrame:
    """One row per text: its key, its number of units, its form, the lengths of its parts, and the text."""
    return _joined(pieces, "text", "string", lambda data: b"".join(data).decode())


def text_digests(pieces: DataFrame) -> DataFrame:
    """Like ``whole_texts``, with the SHA-256 of each text instead; no text is held as a whole."""

    def digest(data: Iterator[bytes]) -> str:
        total = hashlib.sha256()
        for piece in data:
            total.update(piece)
        return total.hexdigest()

    return _joined(pieces, "sha256", "string", digest)


def _joined(pieces: DataFrame, name: str, kind: str, join: Callable[[Iterator[bytes]], object]) -> DataFrame:
    schema = StructType([pieces.schema["about"]]).add(name, kind)
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(((about, join(data)) for _, about, data in _texts(batches)), arrow)

    return pieces.mapInArrow(read, schema).select("about.*", name)

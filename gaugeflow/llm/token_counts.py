"""Token counts of whole texts, by a transducer whose arcs carry the number of tokens they emit.

A piece of the vocabulary never continues past the end of a word (a run of
spaces belongs to the word after it), so the tokenizer is a finite-state
machine that is back in its start state at every word boundary. Each arc out of
that state reads one word and emits a fixed number of tokens; arcs are compiled
by the tokenizer itself when a word is first met.

A long text is cut into chunks at any character. The effect of a chunk on the
machine is a small map: the unfinished word at its start, the tokens counted in
between, the unfinished word at its end. Maps compose associatively, so chunks
are counted on their own and composed pairwise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gaugeflow.llm.words import blocks

#: Characters of a chunk, and arcs kept before the compiled machine is begun anew.
CHUNK_CHARS = 1 << 16
MOST_ARCS = 1_000_000
_WORD = re.compile(r" ( *[^ ]*)")
_BOUNDARY = re.compile(r"(?<=[^ ]) ")
#: The tokenizer writes spaces as this character, so in a text it is a space too.
_SPACE_MARK = "▁"


class ChunkMap(NamedTuple):
    """What a chunk does to the machine; ``tail`` is None when no word ends inside the chunk."""

    head: str
    tokens: int
    tail: str | None


class TokenTransducer:
    """Counts the tokens of texts as the tokenizer of ``model_file`` gives them, without added tokens.

    The tokenizer puts a space before every text; words are kept here without
    the one space that begins them.
    """

    def __init__(self, model_file: str) -> None:
        self._encode = sentencepiece.SentencePieceProcessor(model_file=model_file).encode
        self._arcs: dict[str, int] = {}
        self._reset()

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        if not text:
            return 0
        text = " " + text.replace(_SPACE_MARK, " ")
        if len(text) <= chunk_chars:
            return self._tokens(text)
        maps = [self.chunk_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2 :]
        head, tokens, tail = maps[0]
        return self._tokens(head) + tokens + self._tokens(tail or "")

    def chunk_map(self, chunk: str) -> ChunkMap:
        """Cut at the first and the last place where a space follows another character."""
        first = _BOUNDARY.search(chunk)
        if not first:
            return ChunkMap(chunk, 0, None)
        bare = chunk.rstrip(" ")
        last = len(bare) if len(bare) < len(chunk) else len(chunk[: chunk.rindex(" ")].rstrip(" "))
        return ChunkMap(chunk[: first.start()], self._tokens(chunk[first.start() : last]), chunk[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two chunks in a row."""
        if a.tail is None or b.tail is None:
            whole = self.chunk_map((a.head if a.tail is None else a.tail) + b.head)
            if a.tail is not None:
                return self._after(ChunkMap(a.head, a.tokens, ""), whole)
            return self._after(whole, ChunkMap("", b.tokens, b.tail)) if b.tail is not None else whole
        return self._after(a, b)

    def _after(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self._tokens(a.tail + b.head) + b.tokens, b.tail)

    def _tokens(self, text: str) -> int:
        """Tokens of whole words; ``text`` is empty or begins with a space."""
        if not text:
            return 0
        words = _WORD.findall(text) if "  " in text or text[-1] == " " else text[1:].split(" ")
        try:
            return sum(map(self._arcs.__getitem__, words))
        except KeyError:
            self._compile(words)
            return sum(map(self._arcs.__getitem__, words))

    def _reset(self) -> None:
        """Only the arc of a single closing space, which no text without its own space shows."""
        self._arcs = {"": len(self._encode("a ")) - len(self._encode("a"))}

    def _compile(self, words: list[str]) -> None:
        if len(self._arcs) > MOST_ARCS:
            self._reset()
        new = list(set(words).difference(self._arcs))
        self._arcs.update(zip(new, map(len, self._encode(new, num_threads=1))))


def count_tokens(df: DataFrame, model_file: str, text: str = "text", tokens: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text; a null or empty text has 0.

    ``model_file`` is a sentencepiece model that every worker can open. A column
    already named like the result is replaced; all others stay as they are.
    """
    kept = df.drop(tokens)
    schema = StructType([*kept.schema.fields]).add(tokens, "long", False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = TokenTransducer(model_file)
        for batch in blocks(batches, text):
            counts = [machine.count(x) if x else 0 for x in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, tokens])

    return kept.mapInArrow(run, schema)

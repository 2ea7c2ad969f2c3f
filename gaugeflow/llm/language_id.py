"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters
(white space and everything else between words counts as one blank) is bound
into one vector by multiplying its letters' vectors, each rotated by its
position. The vectors of all runs of a text are added up; the same sum over all
labelled texts of a language is its prototype. A text gets the language whose
prototype is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.llm.words import blocks

DIMENSIONS = 1024
#: Letters share this many random vectors by code point; Latin letters have one each.
SLOTS = 1021
UNKNOWN = "und"


class LetterSpace:
    """The random letter vectors and the n-gram vectors bound from them."""

    def __init__(self) -> None:
        draw = np.random.Generator(np.random.PCG64(20240229))
        letters = draw.integers(0, 2, (SLOTS + 1, DIMENSIONS), dtype=np.int8) * np.int8(2) - np.int8(1)
        self._last, self._middle, self._first = letters, np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)
        self._slot = np.array([chr(c).isalpha() * (c % SLOTS + 1) for c in range(0x110000)], np.int16)

    def runs(self, text: str | None) -> np.ndarray:
        """The text's three-letter runs as numbers, in order; empty when it has no letter."""
        slots = self._slot[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        slots = np.concatenate((np.zeros(1, np.int64), slots, np.zeros(1, np.int64)))
        slots = slots[np.concatenate(([True], (slots[1:] != 0) | (slots[:-1] != 0)))]
        if len(slots) < 3:
            return np.empty(0, np.int64)
        return (slots[:-2] * (SLOTS + 1) + slots[1:-1]) * (SLOTS + 1) + slots[2:]

    def bundle(self, runs: np.ndarray) -> np.ndarray:
        """The sum of the runs' vectors."""
        total = np.zeros(DIMENSIONS)
        distinct, counts = np.unique(runs, return_counts=True)
        for i in range(0, len(distinct), 4096):
            run, n = distinct[i : i + 4096], counts[i : i + 4096].astype(np.float32)
            first, rest = np.divmod(run, (SLOTS + 1) ** 2)
            middle, last = np.divmod(rest, SLOTS + 1)
            total += n @ (self._first[first] * self._middle[middle] * self._last[last]).astype(np.float32)
        return total


def learn_prototypes(df: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One prototype for each language of ``df``, from all its labelled texts.

    Rows without a label or a letter teach nothing. The result is one vector of
    DIMENSIONS numbers for each language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, sums = LetterSpace(), {}
        for batch in blocks(batches, "text"):
            runs: dict[str, list[np.ndarray]] = {}
            for value, label in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                runs.setdefault(label, []).append(space.runs(value))
            for label, of in runs.items():
                sums[label] = sums.get(label, 0) + space.bundle(np.concatenate(of))
        for label, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [label] * DIMENSIONS, "at": np.arange(DIMENSIONS, dtype=np.int32), "value": vector})

    labelled = df.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sums = labelled.mapInArrow(run, "lang string, at int, value double").groupBy("lang", "at").agg(F.sum("value").alias("value"))
    prototypes: dict[str, np.ndarray] = {}
    for row in sums.collect():
        prototypes.setdefault(row.lang, np.zeros(DIMENSIONS))[row.at] = row.value
    return {label: vector for label, vector in sorted(prototypes.items()) if vector.any()}


def identify_language(df: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its cosine ``score`` (0 to 1) to every row.

    A null text, a text without a letter, and any text when no prototype was
    learned get ``und`` and 0. Ties go to the first language by name. Columns
    already named like the results are replaced.
    """
    kept = df.drop("lang_pred", "score")
    schema = StructType([*kept.schema.fields]).add("lang_pred", "string", False).add("score", "double", False)
    names = list(prototypes)
    matrix = np.array([v / np.linalg.norm(v) for v in prototypes.values()]).reshape(len(names), DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = LetterSpace()
        for batch in blocks(batches, text):
            found, scores = [], []
            for value in batch.column(text).to_pylist():
                vector = space.bundle(space.runs(value))
                size = np.linalg.norm(vector)
                cosines = matrix @ vector / size if size and names else np.zeros(0)
                best = int(cosines.argmax()) if len(cosines) else -1
                found.append(names[best] if best >= 0 else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(cosines[best]))) if best >= 0 else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return kept.mapInArrow(run, schema)


def fold(key: Column, folds: int = 3) -> Column:
    """The fold of a row by the CRC-32 of its key's text; stable across runs and tables."""
    return F.crc32(key.cast("string").cast("binary")) % folds

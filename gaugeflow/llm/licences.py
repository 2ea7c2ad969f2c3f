"""Find licence names and notices in texts by voting on diagonals.

All pairs of neighbouring words of the texts are joined to the places where the
same pair stands in a licence template. A pair at word p of the text and word t
of the template votes for the diagonal p - t: where the template would begin. A
name is present where every pair of it votes for one diagonal. A longer notice
may have words added or missing, which moves the rest of it to a neighbouring
diagonal, so near diagonals are merged. Each such place is then verified word
by word: only pairs that stand in the notice's own order count.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.words import PLAIN, blocks, ngram_hashes, split_words

#: Licence names, found only whole, with their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Common licence notices, found also when slightly changed.
NOTICES = {
    "gpl-notice": """this program is free software you can redistribute it and or modify it under the terms of the gnu general public
        license as published by the free software foundation either version 2 of the license or at your option any later version this
        program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of
        merchantability or fitness for a particular purpose see the gnu general public license for more details""",
    "apache-notice": """licensed under the apache license version 2 0 the license you may not use this file except in compliance with the
        license you may obtain a copy of the license at http www apache org licenses license 2 0 unless required by applicable law or
        agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of
        any kind either express or implied see the license for the specific language governing permissions and limitations under the license""",
    "mit-notice": """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the rights to use copy
        modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is
        furnished to do so subject to the following conditions the above copyright notice and this permission notice shall be included in
        all copies or substantial portions of the software""",
    "bsd-notice": """redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the
        following disclaimer redistributions in binary form must reproduce the above copyright notice this list of conditions and the
        following disclaimer in the documentation and or other materials provided with the distribution""",
    "cc-by-notice": "this work is licensed under a creative commons attribution 4 0 international license",
    "mpl-notice": """this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not
        distributed with this file you can obtain one at""",
}

#: Votes that a diagonal of a notice needs to count: fewer come from common word pairs anywhere.
LEAST_VOTES = 4
#: Diagonals this near are one place, and the share of a notice's word pairs that must stand there in order.
NEAR = 4
SHARE = 0.7


def _pairs(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number of words of each text, and the hashes of its neighbouring word pairs."""
    words = split_words(texts, PLAIN)
    counts = np.diff(words.first)
    pairs = [ngram_hashes(words.hash[a:b], 2).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:])]
    offsets = np.concatenate(([0], np.cumsum(np.maximum(counts - 1, 0)))).astype(np.int32)
    return counts, pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pairs) if pairs else np.empty(0, np.int64)))


def templates(spark) -> DataFrame:
    """The fixed table of template word pairs: (pair, label, named, at, pairs)."""
    rows = []
    for named, texts in ((True, NAMES.items()), (False, ((text, label) for label, text in NOTICES.items()))):
        for text, label in texts:
            pairs = _pairs(pa.array([text]))[1][0].as_py()
            rows += [(pair, label, named, at, len(pairs)) for at, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "pair long, label string, named boolean, at int, pairs int")


def pairs_in_order(votes: list[tuple[int, int]]) -> int:
    """The most votes (word, place in the notice) that follow each other in both the text and the notice."""
    last: list[int] = []  # the earliest place at which a run of each length can end
    for _, at in sorted(votes, key=lambda vote: (vote[0], -vote[1])):
        i = bisect_left(last, at)
        last[i : i + 1] = [at]
    return len(last)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = [[(v["word"], v["at"]) for v in row] for row in batch.column("votes").to_pylist()]
        share = [pairs_in_order(v) / of for v, of in zip(votes, batch.column("of").to_pylist())]
        columns = [batch.column("key"), batch.column("label"), batch.column("first").cast(pa.int32()), pa.array(share, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "label", "start", "share"])


def scan_licences(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each key: words, and every licence found.

    Returns ``key``, ``n_words``, ``names`` (array of the label and start word of
    each licence name) and ``notices`` (array of label, start word and covered
    share). Texts without a licence have empty arrays, a null text no words.
    Rows that repeat a key with the same text count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            counts, pairs = _pairs(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(counts.astype(np.int64)), pairs], names=["key", "n_words", "pairs"])

    source = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    key_type = source.schema["key"].dataType.simpleString()
    words = source.mapInArrow(run, f"key {key_type}, n_words long, pairs array<long>")

    votes = (
        words.select("key", F.posexplode("pairs").alias("word", "pair"))
        .join(F.broadcast(templates(df.sparkSession)), "pair")
        .groupBy("key", "label", "named", F.col("pairs").alias("of"), (F.col("word") - F.col("at")).alias("start"))
        .agg(F.collect_set("at").alias("at"))
    )
    names = votes.where("named and size(at) = of").select("key", "label", "start", F.lit(1.0).alias("share"), "named")
    by_start = Window.partitionBy("key", "label").orderBy("start")
    vote = F.transform("at", lambda at: F.struct((F.col("start") + at).alias("word"), at.alias("at")))
    places = (
        votes.where(f"not named and size(at) >= {LEAST_VOTES}")
        .withColumn("opens", (F.col("start") - F.lag("start").over(by_start) > NEAR).cast("int"))
        .withColumn("place", F.sum(F.coalesce("opens", F.lit(0))).over(by_start))
        .groupBy("key", "label", "of", "place")
        .agg(F.min("start").alias("first"), F.flatten(F.collect_list(vote)).alias("votes"))
        .where(F.size("votes") >= SHARE * F.col("of"))
    )
    notices = places.mapInArrow(_verified, f"key {key_type}, label string, start int, share double").where(F.col("share") >= SHARE).withColumn("named", F.lit(False))
    found = names.unionByName(notices).groupBy("key").agg(
        F.sort_array(F.collect_list(F.when(F.col("named"), F.struct("start", "label")))).alias("names"),
        F.sort_array(F.collect_list(F.when(~F.col("named"), F.struct("start", "label", "share")))).alias("notices"),
    )
    empty = {c: F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("names", "notices")}
    counts = words.select("key", "n_words")
    return counts.join(found.withColumnRenamed("key", "_key"), F.col("key").eqNullSafe(F.col("_key")), "left").select(F.col("key").alias(key), "n_words", *empty.values())

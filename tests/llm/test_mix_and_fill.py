"""Source mixing, fill-in-middle texts and token alignment on odd tables. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import partial

from pyspark.sql import functions as F

from gaugeflow.llm import fill_in_middle, queries, source_mix, token_alignment


def test_quotas_are_kept_and_shards_hold_equal_numbers_of_blocks(spark):
    quotas = {1: 100, 2: 1000, 3: 7, 4: 0, 5: 1}
    table = spark.createDataFrame(list(quotas.items()), "source_no int, quota long")
    for shards in (1, 2, 5, 16):
        found = source_mix.split_quotas(table, shards, seed=2).collect()
        sources, sizes = Counter(), Counter()
        for row in found:
            assert row.n > 0 and 0 <= row.shard < shards
            sources[row.source_no] += row.n
            sizes[row.shard] += row.n
        assert sources == Counter({s: n for s, n in quotas.items() if n}) and max(sizes.values()) - min(sizes.values()) <= 1
    # Of a source with 1000 of 1108 blocks, each of 16 shards of 69 blocks gets about 62.
    assert all(50 <= row.n <= 69 for row in found if row.source_no == 2)


def test_mix_of_odd_tables(spark):
    schema = "key long, source string, words long, target string, row int, draw int"
    weights = spark.createDataFrame([("a", 1.0), (None, 3.0), ("idle", 0.0)], "source string, weight double")
    empty = source_mix.mix_sources(spark.createDataFrame([], schema), weights, "key", "source", "words")
    assert empty.count() == 0 and empty.columns == ["key", "source", "words", "row", "draw", "source_size", "target", "places"]
    rows = [(i, "a", 10, "x", 1, 1) for i in range(90)] + [(5, None, 30, "x", 1, 1)] * 20 + [(None, "a", None, "x", 1, 1), (1, "idle", 9, "x", 1, 1), (2, "unknown", 9, "x", 1, 1)]
    mix = source_mix.mix_sources(spark.createDataFrame(rows, schema), weights, "key", "source", "words", budget=1.0, shards=4)
    taken = {r.source: (r.target, r.taken) for r in mix.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.expr("words * size(places)")).alias("taken")).collect()}
    # 1518 words: a source without a weight takes none, the others share them 1 to 3 within twice their size.
    assert taken == {"a": (379.5, 380), None: (1138.5, 1140), "idle": (0.0, 0), "unknown": (0.0, 0)}
    assert mix.count() == len(rows)


def test_laid_out_mix_holds_every_copy_in_its_shard(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}", 5 + i % 7, f"text {i}") for i in range(300)], "key long, source string, words long, text string")
    weights = spark.createDataFrame([("s0", 1), ("s1", 5), ("s2", 1)], "source string, weight int")
    mix = source_mix.mix_sources(docs.drop("text"), weights, "key", "source", "words", shards=3).cache()
    laid = source_mix.lay_out(docs, mix, "key")
    want = Counter((r.key, p.shard) for r in mix.collect() for p in r.places)
    assert Counter((r.key, r.shard) for r in laid.collect()) == want and set(laid.columns) == {*docs.columns, "shard"}


def test_long_texts_are_restored_from_short_pieces(monkeypatch):
    draw = random.Random(1)
    for size in (1, 2, 3, 7, 1000):
        monkeypatch.setattr(fill_in_middle, "PIECE_BYTES", size)
        for _ in range(200):
            text = "".join(draw.choice("ab<P>SM é漢") for _ in range(draw.randint(0, 30))).encode()
            about, pieces = fill_in_middle.rearranged(text, [draw.randrange(1 << 32) for _ in range(4)], 10, 50)
            pieces = list(pieces)
            found = sorted((part, i, piece) for i, (part, piece) in enumerate(fill_in_middle.old_places(about["form"], pieces)))
            assert b"".join(piece for *_, piece in found) == text
            assert about["form"] == "plain" or len(b"".join(pieces)) == len(text) + 9


def test_fill_in_middle_gives_whole_texts(spark):
    rows = [("k", "one two three " * 30000), ("k", None), (None, "x"), ("e", "")]
    table = spark.createDataFrame(rows, "key string, text string").withColumns({"id": F.lit(1), "part": F.lit("p")})
    pieces = fill_in_middle.rearrange(table, "key", F.lit("same"), plain_percent=0)
    new = {(r.key, r.text) for r in fill_in_middle.whole_texts(pieces).collect()}
    assert len(new) == 4 and all(sum(map(text.count, ("<P>", "<S>", "<M>"))) == (3 if text else 0) for _, text in new)
    old = fill_in_middle.whole_texts(fill_in_middle.restore(pieces)).collect()
    assert sorted(((r.key, r.text) for r in old), key=str) == sorted(((k, t or "") for k, t in rows), key=str)
    assert fill_in_middle.text_digests(fill_in_middle.rearrange(table.limit(0), "key", F.lit("same"))).count() == 0


def test_alignment_keeps_other_columns_and_takes_empty_tables(spark):
    ranks = partial(token_alignment.byte_ranks, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = partial(token_alignment.sentence_pieces, queries.tokenizer_file())
    table = spark.createDataFrame([(1, "Hello there", "x", 3), (1, "Hello there", "x", 3), (None, None, None, None)], "id int, text string, groups string, n_links int")
    found = token_alignment.score_links(token_alignment.align_tokens(table, ranks, pieces)).collect()
    # " Hello" and " there" each stand twice, linked once in each text.
    assert sorted((r.id or 0, r.n_groups, r.n_links, r.n_best, r.count_sum) for r in found) == [(0, 0, 0, 0, 0), (1, 2, 2, 2, 4), (1, 2, 2, 2, 4)]
    assert token_alignment.score_links(token_alignment.align_tokens(table.limit(0), ranks, pieces)).count() == 0


def test_alignment_encodes_each_different_piece_once():
    encoded = []
    plain = token_alignment.Vocabulary(lambda texts: [list(f" {t}".encode()) for t in texts], [bytes([i]) for i in range(256)])
    noted = plain._replace(encode=lambda texts: encoded.extend(texts) or plain.encode(texts))
    aligner = token_alignment.Aligner(plain, noted)
    texts = ["a b " * 50, "b  a\n a b", " a", None, "", " "]
    found = [*aligner.rows(texts), *aligner.rows(texts)]
    # Each byte is a token, so what is linked spells the text with a space before it.
    assert [row[0] for row in found[:6]] == [201, 10, 3, 0, 0, 2]
    assert [row[2] for row in found[:6]] == [";".join(f"{i}|{i}" for i in f" {t}".encode()) if t else None for t in texts]
    assert sorted(encoded) == [" ", " a", " a\n a", "a", "b", "b "]

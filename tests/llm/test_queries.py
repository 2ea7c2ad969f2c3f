"""Each corpus job's result columns against a plain version, over small tables that the tests write.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from gaugeflow.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LICENCE_NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text: str) -> str:
    """A-Z only: other letters keep their case."""
    return text.translate(str.maketrans(LETTERS, LETTERS.lower()))


def documents() -> list[tuple]:
    draw = random.Random(11)
    words = [*"the a Of is ÉTÉ naïve 漢字 don't x1 -- ß <P> ▁".split(), *(f"Word{i}" for i in range(200))]
    make = lambda n: [draw.choice(words[:-3] if draw.random() < 0.9 else words) for _ in range(n)]
    passage, question = make(50), [f"q{i}" for i in range(14)]
    texts = [make(draw.choice((2, 30, 200))) for _ in range(30)]
    texts += [t[:40] + ["New"] + t[40:] for t in texts[:10]] + texts[:4]
    texts += [make(9) + passage + make(7), passage + passage, make(5) + question + make(5), question[:10], question[:9]]
    texts = [draw.choice((" ", "\n", "  ")).join(t) for t in texts]
    texts += ["Released under the MIT License, GNU  General public LICENSE.", "cc-by cc by", "Apache\nLicense"]
    texts += ["", None, None, " \t\n", "one", "ONE", "é", "▁ mark", "a" * 3000, "<|endoftext|> </s> <M>", "two  spaces 　 wide", "é" * 5 + "\x00 tail "]
    sources = ["b", "a", None, "ä", "Z"]
    return [(i * 7 % 1009, text, "en", sources[i % 5 if i % 3 else 0], 1) for i, text in enumerate(texts)]


ROWS = documents()
TEXTS = {row[0]: row[1] or "" for row in ROWS}
ITEMS = [("i2", " ".join(f"Q{i}" for i in range(14))), ("i10", "x1 don't"), ("i3", None), ("i4", "..."), ("i5", "never seen words")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    draw = random.Random(3)
    spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars int").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    vectors = [(i * 50, [draw.uniform(-1, 1) for _ in range(8)]) for i in range(60)]
    vectors += [(7, vectors[4][1]), (9, None), (300_000, [float("nan")] * 8), (11, [None] * 8)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def rows(df, *names: str) -> list[tuple]:
    assert df.columns[: len(names)] == list(names)
    return sorted((tuple(row[: len(names)]) for row in df.collect()), key=str)


def same(df, names: str, want: list[tuple]) -> None:
    assert rows(df, *names.split()) == sorted(want, key=str)


def test_repeated_passages(spark, folder):
    words = {i: SPACED.findall(t) for i, t in TEXTS.items()}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = []
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        want.append((i, len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone))))
    assert any(row[2] for row in want)
    same(queries.repeated_passages(spark, folder), "doc_id n_words n_removed kept_sha256", want)


def test_benchmark_leaks(spark, folder):
    phrases = defaultdict(set)
    for item, text in ITEMS:
        w = PLAIN.findall(lowered(text or ""))
        for k in range(max(1, len(w) - 9) if w else 0):
            phrases[tuple(w[k : k + 10])].add(item)
    want = []
    for i, text in TEXTS.items():
        w, hit, items = PLAIN.findall(lowered(text)), set(), set()
        for phrase, of in phrases.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    items |= of
        want.append((i, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert any(row[5] for row in want)
    same(queries.benchmark_leaks(spark, folder), "doc_id n_words n_hit n_items items_sha256 contaminated", want)


def test_similar_documents(spark, folder):
    sets = {}
    for i, text in TEXTS.items():
        w = SPACED.findall(lowered(text))
        sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set()
    least = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    assert len(links) > 5
    same(queries.similar_documents(spark, folder), "doc_id n_shingles component_id", [(i, len(s), least[i]) for i, s in sets.items()])


def test_nearest_embeddings(spark, folder):
    whole = {}
    for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if row.embedding is not None and all(x is not None and x == x for x in row.embedding):
            whole[row.vec_id] = [int(1024 * x // 1) for x in row.embedding]
    want = []
    for q in (v for v in whole if v % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[v])), v) for v in whole if v != q)
        want += [(q, rank, v, -score) for rank, (score, v) in enumerate(scores[:10], 1)]
    same(queries.nearest_embeddings(spark, folder), "query_id rank vec_id score", want)


def test_document_tokens(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file())
    want = [(i, len(t.encode()), len(model.encode(t)), len(model.encode(t)) > 4096) for i, t in TEXTS.items()]
    same(queries.document_tokens(spark, folder), "doc_id n_bytes n_tokens over_limit", want)


def test_document_shards(spark, folder):
    names = "doc_id size text_crc32 law shard slot grown_shard"
    found = rows(queries.document_shards(spark, folder), *names.split())
    assert [row[:4] for row in found] == sorted(((i, len(t.encode()) + 1, zlib.crc32(t.encode()), "rows") for i, t in TEXTS.items()), key=str)
    slots = defaultdict(list)
    for row in found:
        slots[row[4]].append(row[5])
        assert row[6] is None
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_licence_names(spark, folder):
    found = {row.doc_id: row for row in queries.document_licences(spark, folder).collect()}
    for i, text in TEXTS.items():
        w = PLAIN.findall(lowered(text))
        places = [(k, label) for name, label in LICENCE_NAMES.items() for k in range(len(w)) if w[k : k + len(name.split())] == name.split()]
        starts, labels = [k for k, _ in places], {label for _, label in places}
        row = found.pop(i)
        assert (row.n_words, row.n_base, row.base_labels) == (len(w), len(places), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert not found


def test_document_languages(spark, folder):
    for row in queries.document_languages(spark, folder).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.lang_pred == ("en" if any(c.isalpha() for c in TEXTS[row.doc_id]) else "und") and 0 <= row.score <= 1


def test_packed_documents_hold_every_token(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file())
    packed = queries.packed_documents(spark, folder)
    assert packed.count() > 0 and "doc_id" in packed.columns
    assert {row.doc_id for row in packed.collect()} >= {i for i, t in TEXTS.items() if model.encode(t)}


def test_source_mixture(spark, folder):
    sizes = {i: len(SPACED.findall(t)) for i, t in TEXTS.items()}
    source = {row[0]: row[3] for row in ROWS}
    of = Counter()
    for i, n in sizes.items():
        of[source[i]] += n
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(of, key=lambda s: (s is None, s or "")))}
    target, left, open_ = {}, 1.5 * sum(of.values()), set(of)
    while open_:
        share = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if share * weight[s] > 2 * of[s]}
        for s in above or open_:
            target[s] = 2.0 * of[s] if above else share * weight[s]
            left -= target[s]
        open_ -= above or open_
    found = queries.source_mixture(spark, folder).collect()
    taken = Counter()
    for row in found:
        assert row.asDict() | {"taken": 0} == {"doc_id": row.doc_id, "size": sizes[row.doc_id], "source_size": of[source[row.doc_id]], "target": pytest.approx(target[source[row.doc_id]]), "taken": 0}
        assert row.taken % max(row.size, 1) == 0 and row.taken <= 2 * row.size
        taken[source[row.doc_id]] += row.taken
    assert len(found) == len(ROWS) and all(abs(taken[s] - target[s]) <= 0.1 * target[s] for s in target)
    assert sorted(found) == sorted(queries.source_mixture(spark, folder).collect())


def test_middle_filling(spark, folder):
    want = []
    for i, text in TEXTS.items():
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        n, digest = len(units), sha(f"1:{i}")
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want.append((i, n, "plain", None, None, sha(text), sha(text)))
        elif h[3] % 100 < 20:
            want.append((i, n, "spm", len(prefix), len(middle), sha(f"<S>{suffix}<P>{prefix}<M>{middle}"), sha(text)))
        else:
            want.append((i, n, "psm", len(prefix), len(middle), sha(f"<P>{prefix}<S>{suffix}<M>{middle}"), sha(text)))
    assert {row[2] for row in want} == {"plain", "spm", "psm"}
    same(queries.middle_filling(spark, folder), "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256", want)


def _byte_of() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else the next free one from U+0100."""
    printed = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b > 173]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printed)}


def test_aligned_tokens(spark, folder):
    first = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file())
    byte_of = _byte_of()
    spelled = lambda token: bytes([int(second.id_to_piece(token)[3:5], 16)]) if second.is_byte(token) else second.id_to_piece(token).replace("▁", " ").encode()
    aligned, counts = {}, Counter()
    for i, text in TEXTS.items():
        a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
        sides = [[bytes(byte_of[c] for c in token) for token in a.tokens], [spelled(token) for token in b]]
        if not text or any(b"".join(side) != (" " + text).encode() for side in sides):
            aligned[i] = None
            continue
        ends = [list(itertools.accumulate(map(len, side))) for side in sides]
        groups, at = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((a.ids[at[0] : to[0]], b[at[1] : to[1]]))
            at = to
        aligned[i] = len(a.ids), len(b), groups
        counts.update((x[-1], y[-1]) for x, y in groups)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    want = []
    for i, found in aligned.items():
        if found is None:
            want.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        groups = found[2]
        of = [counts[x[-1], y[-1]] for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        want.append((i, *found[:2], len(groups), len(groups), sum(n == most[y[-1]] for n, (_, y) in zip(of, groups)), sum(of), sha(text)))
    assert sum(row[1] == 0 for row in want) > 2
    same(queries.aligned_tokens(spark, folder), "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256", want)

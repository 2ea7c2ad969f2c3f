"""Corpus operators against brute-force versions, on small rows that the tests build.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import decontamination, html_text, jaccard_join, language_id, licences, packing, sharding, substring_dedup, token_counts, vector_search
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.jaccard_join import LISTS

SCHEMA = "doc_id long, text string, lang string, spans int, n_words int, score string, id int"


def table(spark, texts, langs=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, (langs or {}).get(i), i, None, None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random texts with copies, near copies, shared passages and odd rows."""
    draw = random.Random(5)
    words = ["a", "the", "Of", "it", *(f"w{i}é" for i in range(300))]
    make = lambda n: [draw.choice(words) for _ in range(n)]
    passage = make(60)
    out = [make(draw.choice((3, 50, 120, 300))) for _ in range(40)]
    out += [t[:5] + ["changed"] + t[5:] for t in out[:12]] + out[:6]
    out += [make(20) + passage + make(9) for _ in range(8)] + [["x"] * 90, passage[:34], make(6000)]
    return [" ".join(t) for t in out] + ["", None, " \n\t", "one", "one", "two  words "]


def test_repeated_spans_equal_brute_force(spark, texts, monkeypatch):
    words = [(t or "").encode().split() for t in texts]
    seen: dict[tuple, int] = {}
    for w in words:
        for i in range(len(w) - 34):
            seen[tuple(w[i : i + 35])] = seen.get(tuple(w[i : i + 35]), 0) + 1
    want = [{j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)} for w in words]
    for common in (500, 3):  # with and without anchors that count as common
        monkeypatch.setattr(substring_dedup, "COMMON", common)
        found = {r.doc_id: {j for s in r.spans for j in range(s.first, s.end)} for r in substring_dedup.repeated_spans(table(spark, texts)).collect()}
        assert [found.get(i, set()) for i in range(len(texts))] == want
    rest = substring_dedup.remove_repeated_text(table(spark, texts))
    assert rest.columns == table(spark, texts).columns
    left = {r.doc_id: r.text for r in rest.collect()}
    for i, w in enumerate(words):
        kept = b" ".join(x for j, x in enumerate(w) if j not in want[i]).decode()
        assert left.get(i, "") == (kept if want[i] else texts[i])


def test_similar_texts_equal_brute_force(spark, texts, monkeypatch):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    for size in (512, 2):  # families in one tile and in several
        monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", size)
        found = {r.doc_id: r for r in jaccard_join.similar_texts(table(spark, texts), n=3, percent=80).collect()}
        assert [found[i].component_id for i in range(len(sets))] == group
        assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]


def candidate_groups(spark, sets, percent):
    """The group of each set over candidate links; a set without a link is its own."""
    rows = [(i, *(x.tolist() for x in jaccard_join.segment_keys(s, percent))) for i, s in enumerate(sets)]
    keyed = spark.createDataFrame(rows, "id long, segments array<long>, spare array<int>")
    links = jaccard_join.candidate_links(keyed, keyed)
    found = {r.id: r.component for r in connected_components(links).collect()}
    return [found.get(i, i) for i in range(len(sets))]


def test_segments_are_computed_and_shuffled_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(i, [LISTS * i, LISTS * (i // 2 + 100)], [0] * LISTS) for i in range(10)], "id long, segments array<long>, spare array<int>")
    links = jaccard_join.candidate_links(rows.select("id", "segments").mapInArrow(counted, "id long, segments array<long>"), rows)
    assert sorted(map(tuple, links.collect())) == [(i + 1, i) for i in range(0, 10, 2)]
    assert computed.value == 10


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_at_the_threshold_are_candidates(spark, percent):
    draw = np.random.default_rng(7)
    sets = []
    for union in [1, 4, 5, 9, 10, 11, 19, 20, 21, 33, 64, 100, 129, 300, 1000]:
        for _ in range(40):
            grams = draw.integers(0, 1 << 64, union, dtype=np.uint64)
            common = -(-percent * union // 100)
            cut = int(draw.integers(common, union + 1))
            sets += [np.sort(grams[:cut]), np.sort(np.concatenate((grams[:common], grams[cut:])))]
    group = candidate_groups(spark, sets, percent)
    assert group[::2] == group[1::2]


def test_no_pair_of_middling_size_is_missed():
    draw = np.random.default_rng(8)
    for _ in range(3000):
        grams = draw.integers(0, 1 << 64, 121, dtype=np.uint64)
        a, b = np.sort(grams[:115]), np.sort(np.concatenate((grams[:109], grams[115:])))
        assert np.intersect1d(jaccard_join.segment_keys(a, 90)[0], jaccard_join.segment_keys(b, 90)[0]).size


def test_texts_that_share_a_passage_are_no_candidates(spark):
    draw = np.random.default_rng(7)
    passage = draw.integers(0, 1 << 64, 30, dtype=np.uint64)
    sets = [np.sort(np.concatenate((passage, draw.integers(0, 1 << 64, 90, dtype=np.uint64)))) for _ in range(300)]
    assert candidate_groups(spark, sets, 80) == list(range(300))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 199)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 199: 199, 200: 199}


def test_benchmark_text_equals_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    make = lambda n: " ".join(draw.choice(("red", "Blue", "green", "über", "x1")) for _ in range(n))
    items = [(1, make(15)), (2, make(12)), (2, "short Item"), (3, ""), (None, None), (4, make(15))]
    texts = [make(40), f"{make(3)} {items[0][1]}, {items[0][1].upper()}", "a short-item!", None, "", items[1][1] * 2, make(400)]
    low = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    monkeypatch.setattr(decontamination, "ITEMS_A_PASS", 2)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for row in decontamination.find_benchmark_text(table(spark, texts), benchmark).collect():
        words, hit, owners = low(texts[row.doc_id]), set(), set()
        for key, text in items:
            item = low(text)
            for i in range(max(1, len(item) - 9) if item else 0):
                phrase = item[i : i + 10]
                for at in range(len(words) - len(phrase) + 1):
                    if words[at : at + len(phrase)] == phrase:
                        hit.update(range(at, at + len(phrase)))
                        owners.add(str(key))
        assert {j for s in row.spans for j in range(s.first, s.end)} == hit
        assert (row.n_words, set(row["items"])) == (len(words), owners)
    left = decontamination.remove_benchmark_text(table(spark, ["a short-item!", "short item", None, "fine"]), benchmark)
    assert left.dtypes == table(spark, []).dtypes
    rest = {r.doc_id: r.text for r in left.collect()}
    assert rest == {0: "a !", 2: None, 3: "fine"}


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    parts = {"aa": ["tion", "the", "ing"], "bb": ["ción", "los", "ñe"], "cc": ["шла", "дом", "не"]}
    say = lambda lang: " ".join("".join(draw.choices(parts[lang], k=2)) for _ in range(12))
    langs = {i: list(parts)[i % 3] for i in range(60)}
    rows = table(spark, [say(x) for x in langs.values()], langs)
    prototypes = language_id.learn_prototypes(rows.where("doc_id < 30"))
    found = language_id.identify_language(rows.where("doc_id >= 30"), prototypes).collect()
    assert len(found) == 30 and all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in found)
    odd = language_id.identify_language(table(spark, [None, "", "12 !?"]), prototypes).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    assert language_id.learn_prototypes(rows.where("false")) == {}
    assert {r.lang_pred for r in language_id.identify_language(rows, {}).collect()} == {"und"}


def test_packing_covers_every_token_once(spark):
    draw = random.Random(2)
    lengths = [draw.randint(1, 900) for _ in range(300)] + [5000, 64, 64, 0, None]
    df = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n int")
    rows = packing.pack_sequences(df, "doc_id", "n", {128: 128.0, 512: 520.0, 1024: 1100.0}).toPandas()
    assert rows.groupby("doc_id").length.sum().to_dict() == {i: n for i, n in enumerate(lengths) if n}
    for _, bin_ in rows.groupby("sequence"):
        bin_ = bin_.sort_values("offset")
        assert list(bin_.offset) == [0, *bin_.length.cumsum()[:-1]]
        assert bin_.capacity.iloc[0] == min(c for c in (128, 512, 1024) if c >= bin_.length.sum())
    assert rows.groupby("sequence").capacity.first().sum() < 1.02 * rows.length.sum() + 1024
    assert packing.pack_sequences(df.where("false"), "doc_id", "n", {128: 1.0}).count() == 0


def test_sequences_are_as_long_as_their_pieces_need():
    lengths = [600] * 300
    bins, capacity = packing.best_fit(lengths, [1024, 2048], [1024.0, 2048 * 1.02])
    assert len(capacity) == 100 and sum(capacity) < 1.14 * sum(lengths)


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><script>x='</p>'</script></head><body><nav><ul><li><a href=/>Menu item</a></ul></nav>"
        '<div class="ad">Buy now, buy a lot of things</div><article><h1>One</h1><p>Fish &amp;\n chips<br>are <b>go</b>od<p>Next'
        '<div class="ad">again</div><p>Last.</p></article><section class="comments">I like this very much</section><footer>&copy; us and all of us</footer>'
    )
    plain = page.replace("<article>", '<div class="text">').replace("</article>", "</div>").replace("One", "A somewhat longer heading").replace("Last.", "Last words of a page that has no article.")
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x"), (5, plain, "x")], "page_id int, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.learn_weights(pages)).collect()}
    blocks = "Fish & chips are good\n\nNext\n\nLast."
    assert got == {1: f"One\n\n{blocks}", 2: "", 3: "", 4: "", 5: f"A somewhat longer heading\n\n{blocks} words of a page that has no article.".replace("Last. w", "Last w")}


def test_names_alone_do_not_lose_main_text(spark):
    text = "The main text of this page has a few more words than its menu does."
    share = '<div class="share">Share this</div>'
    bodies = [
        f'<body class="has-sidebar"><article><p>{text}</p>{share}</article><div class="sidebar">Other pages</div>',
        f'<body class="no-sidebar"><main class="search-results"><p>{text}</p></main>',
        f'<body><article><p>{text}</p><section id="related-work"><p>{text}</p></section></article>',
        f'<body><div class="with-sidebar"><article><p>{text}</p></article></div>',
        f'<body><main><article><p>{text}</p></article><section class="comments"><article><p>I say: {text}</p></article></section></main>',
        f'<body class="has-sidebar"><div class="text"><p>{text}</p></div><div class="sidebar">Other pages</div>',
    ]
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id int, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.learn_weights(pages)).collect()}
    assert got == {i: f"{text}\n\n{text}" if i == 2 else text for i in range(len(bodies))}


def test_markup_never_hides_or_joins_the_text(spark):
    text = "The main text of this page has a few more words than its menu does."
    bodies = [
        f'<svg-icon name="a"><p>{text}</p>',
        f"<select-menu></select-menu><button-group><button>Go</button></button-group><p>{text}</p>",
        f'<p><img alt="a > b" title=it\'s><svg viewBox="0 0 1 1"/>{text}</p>',
        f"<p>{text[:20]}<svg><title>x</title><text>drawn</text></svg>{text[20:]}</p><button>unclosed",
        f"<script type='a>b'>if (a < b) '<p>no</p>'</script><p>{text}</p><select><option>One<option>Two</select>",
    ]
    pages = spark.createDataFrame([(i, f"<body><article>{b}</article>") for i, b in enumerate(bodies)], "page_id int, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.learn_weights(pages)).collect()}
    assert got == dict.fromkeys(range(len(bodies)), text)


def test_a_page_reads_the_same_alone_and_among_many(monkeypatch, spark):
    text = "The main text of this page has a few more words than its menu does."
    page = f'<body><article><p>{text}</p><section id="related-work"><p>{text}</p></section></article>'
    monkeypatch.setattr(html_text, "MOST_FEATURES", 50)
    others = [f'<body><article><div class="kind{chr(97 + i % 26)}{chr(97 + i // 26)}"><p>{text}</p><p>{text}</p></div></article>' for i in range(300)]
    weights = [html_text.learn_weights(spark.createDataFrame([(p,) for p in pages], "html string")) for pages in ([page], [page, *others])]
    assert [html_text.main_text(page, w) for w in weights] == [f"{text}\n\n{text}"] * 2


def test_content_region_is_the_best_run():
    draw = random.Random(4)
    for _ in range(200):
        scores = [draw.randint(-5, 5) for _ in range(draw.randint(0, 12))]
        best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)
        a, b = html_text.content_region(scores)
        assert sum(scores[a:b]) == max(best, 0)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TREE_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    draw = np.random.default_rng(6)
    vectors = np.concatenate((draw.integers(-9, 9, (400, 5)), np.zeros((90, 5), int), np.full((80, 5), 3)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None)]
    df = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = vector_search.top_by_inner_product(df, F.col("vec_id") % 20 == 0, "vec_id", "v", 10).toPandas()
    assert got.query_id.nunique() == 29
    for query, mine in got.groupby("query_id"):
        score = vectors @ vectors[query]
        want = [i for i in np.lexsort((np.arange(len(vectors)), -score)) if i != query][:10]
        mine = mine.sort_values("rank")
        assert list(mine.vec_id) == want and list(mine.score) == list(score[want])
    assert vector_search.top_by_inner_product(df.where("false"), F.lit(True), "vec_id", "v", 3).count() == 0


def test_token_counts_equal_the_tokenizer(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece

    file = os.path.join(folder, "piece_bpe_32k.model")
    encode = sentencepiece.SentencePieceProcessor(model_file=file).encode
    draw = random.Random(8)
    texts = ["".join(draw.choice(("a", " ", "  ", "the", "▁", "\n", "12", "é", "中", "</s>", "😀")) for _ in range(draw.randint(0, 15))) for _ in range(2000)]
    machine = token_counts.TokenTransducer(file)
    assert [machine.count(t, chunk) for t in texts for chunk in (3, 1 << 16)] == [len(encode(t)) for t in texts for _ in range(2)]
    rows = token_counts.count_tokens(table(spark, ["a b", None, ""]), file).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {0: 2, 1: 0, 2: 0}


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation_and_its_inverse(n):
    permutation = sharding.FeistelPermutation(n, seed=3)
    places = permutation.place(np.arange(n))
    assert sorted(places) == list(range(n)) and (permutation.row(places) == np.arange(n)).all()


def test_shards_are_even_gapless_and_reproducible(spark):
    df = spark.createDataFrame([(i, "x") for i in [*range(100), 5, 5, None]], "doc_id int, slot string")
    rows = sharding.shuffle_into_shards(df.repartition(5), "doc_id", 8).toPandas()
    slots = rows.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(len(s))))
    assert len(rows) == 103 and slots.all() and set(rows.groupby("shard").size()) == {12, 13}
    again = sharding.shuffle_into_shards(df.repartition(2), "doc_id", 8).toPandas()
    key = ["shard", "slot"]
    assert rows.sort_values(key).doc_id.fillna(-1).tolist() == again.sort_values(key).doc_id.fillna(-1).tolist()
    assert sharding.shuffle_into_shards(df.where("false"), "doc_id", 8).count() == 0


def test_shards_take_any_column_name(spark):
    df = spark.range(9).selectExpr("id as _row", "id as _part", "'a' as number", "id as row", "id as key")
    placed = sharding.shuffle_into_shards(df, "key", shards=2)
    assert placed.columns == [*df.columns, "shard", "slot"]
    assert sorted((r.shard, r.slot) for r in placed.collect()) == [(i % 2, i // 2) for i in (0, 2, 4, 6, 8, 1, 3, 5, 7)]


def test_licences(spark):
    notice = licences.NOTICES
    mit = next(text for text, label in ((v, k) for k, v in notice.items()) if label == "mit-notice")
    changed = mit.replace("free of charge", "for no charge at all")
    draw, words = random.Random(2), mit.split()
    pairs = [" ".join(words[i : i + 2]) for i in range(len(words) - 1)]
    halves = " ".join(words[len(words) // 2 :] + words[: len(words) // 2])
    shuffled = [" ".join(draw.sample(pairs, len(pairs))) for _ in range(20)]
    texts = ["The MIT License, or CC-BY. MIT license", None, "", "license mit", f"x {changed} y", "GNU General Public License", halves, *shuffled]
    got = {r.doc_id: r for r in licences.scan_licences(table(spark, texts)).collect()}
    assert [(n.start, n.label) for n in got[0].names] == [(1, "mit"), (4, "cc-by"), (6, "mit")]
    assert [len(got[i].names) for i in range(1, 6)] == [0, 0, 0, 0, 1]
    # The notice's words in another order are no notice.
    assert all(not got[i].notices for i in range(6, len(texts)))
    assert [n.label for n in got[4].notices] == ["mit-notice"] and 0.7 <= got[4].notices[0].share < 1
    assert [got[i].n_words for i in (0, 1, 2)] == [8, 0, 0]

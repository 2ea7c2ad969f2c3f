"""The main text of web pages, as the best-scoring run of words and tags.

A page is read as a sequence of words and tags. Words score positive where they
stand in the kind of element that holds main text and negative elsewhere, tags
score negative; the weights come from labelled pages, which mark their main text
with an ``article`` or ``main`` element. One pass over the sequence finds the
contiguous run of the highest total, which is the page's content region.
Boilerplate inside the region (an advert between paragraphs, reader comments) is
left out, and the rest is returned block by block. A container whose name sounds
like boilerplate counts as such unless the labelled pages show main text in it.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.llm.words import blocks

#: Elements whose contents are no markup; they go on to their own end tag.
_RAW = "script|style|title|textarea|iframe"
#: Attributes up to the end of a tag; a quoted value may hold a ">".
_ATTRIBUTES = r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({_RAW})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|(</?[a-zA-Z]{_ATTRIBUTES}>?|<[!?/][^>]*>?)|[^<]+|<", re.S | re.I)
_NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9-]*)")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Numbers in names, as in id="comment-5817", tell one container from the next and not its kind.
_DIGITS = re.compile("[0-9]+")

#: Elements that nest and tell what their contents are.
_CONTAINERS = frozenset("html head body main article section div nav header footer aside form ul ol dl table figure blockquote dialog".split())
#: Elements that begin and end a block of text.
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr pre hr figcaption address caption".split())
#: Elements within a line of text whose contents are not part of it.
_HIDDEN = frozenset("noscript template select datalist button svg object".split())
_MAIN = frozenset(("article", "main"))
_BOILERPLATE_ELEMENTS = _HIDDEN | frozenset("head nav footer aside form dialog".split())
#: Elements that hold the page or its main text, whatever they are called: <body class="has-sidebar"> is no sidebar.
_NEVER_BOILERPLATE = _MAIN | {"html", "body"}
#: Words in a class, id or role that suggest menus, notices, adverts, forms and comments.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer form"
    " login masthead menu nav navbar navigation newsletter notice popup promo promotion related replies search share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar widget".split()
)

#: Distinct features kept of the labelled pages, the most frequent first. A page's own article still tells of the others.
MOST_FEATURES = 20_000
#: Bounds of a word's weight, and the least cost of a tag.
STRONGEST, LEAST_COST = 4.0, 0.02
#: How far a name that sounds like boilerplate lowers a container's log odds of holding main text,
#: and the words without a tag between them that count as running text there.
SUSPICION, RUNNING_WORDS = 2.0, 10


class Piece(NamedTuple):
    """A tag or a piece of text: what its weight hangs on, and where it stands."""

    feature: str
    text: str
    words: int
    block: int
    main: bool
    boilerplate: bool
    #: Containers around that sound like boilerplate, each with the depth at which it began.
    suspects: tuple[tuple[str, int], ...]
    #: 2 in an article, 1 only in a main element, 0 in neither.
    depth: int


class _Open(NamedTuple):
    name: str
    feature: str
    main: bool
    boilerplate: bool
    suspects: tuple[tuple[str, int], ...]
    depth: int


def pieces(page: str, weights: dict[str, float] | None = None) -> Iterator[Piece]:
    """Tags and texts of a page in order. Unclosed elements end with the container around them.

    With ``weights``, containers that sound like boilerplate are boilerplate where
    their weight is below zero or unknown; without, only elements decide.
    """
    stack = [_Open("", "page", False, False, (), 0)]
    block = 0
    for token in _TOKEN.finditer(page):
        tag = token[2]
        if tag is None:
            raw = token[0]
            if token[1] or raw.startswith("<!--"):
                continue
            text, top = html.unescape(raw), stack[-1]
            yield Piece(top.feature, text, len(text.split()), block, top.main, top.boilerplate, top.suspects, top.depth)
            continue
        found = _NAME.match(tag)
        if not found:
            continue
        name = found[1].lower()
        closing = tag[1] == "/"
        if name in _BLOCKS:
            block += 1
        if name in _CONTAINERS or name in _HIDDEN and not tag.endswith("/>"):
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
                del stack[depth or len(stack) :]
            else:
                labels = [w for m in _NAMED.findall(tag) for w in re.split(r"[\s_-]+", _DIGITS.sub("0", "".join(m).lower())) if w]
                above = stack[-1]
                main = above.main or name in _MAIN
                outside = name in _BOILERPLATE_ELEMENTS or name == "header" and not main
                suspects = above.suspects
                if name not in _NEVER_BOILERPLATE and any(w in _BOILERPLATE_WORDS for w in labels):
                    suspect = " ".join(["?", name, *labels])
                    suspects = (*suspects, (suspect, above.depth))
                    outside = outside or weights is not None and weights.get(suspect, -SUSPICION) < 0
                depth = max(above.depth, 2 if name == "article" else int(main))
                stack.append(_Open(name, ".".join([name, *labels[:1]]), main, above.boilerplate or outside, suspects, depth))
        yield Piece(f"<{name}>", " " if name == "br" or name in ("td", "th") else "", 0, block, stack[-1].main, stack[-1].boilerplate, stack[-1].suspects, stack[-1].depth)


def _count_suspects(read: list[Piece], inside: dict[str, int], total: dict[str, int]) -> None:
    """Count the words in containers that sound like boilerplate, and those that are running main text.

    Where a page has an article elsewhere, only what began inside an article can
    be main text: comments are often articles too, and stand in the main element.
    """
    least = max((p.depth for p in read if p.words and not p.suspects), default=0)
    for p in read:
        for suspect, depth in p.suspects if p.words else ():
            total[suspect] += p.words
            inside[suspect] += p.words * (p.words >= RUNNING_WORDS and p.main and not p.boilerplate and depth >= least)


def learn_weights(pages: DataFrame, column: str = "html") -> dict[str, float]:
    """Weights of words by the element around them, and costs of tags, from the labelled pages.

    A page is labelled when it has an ``article`` or ``main`` element. All
    labelled pages count; the MOST_FEATURES most frequent features are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "html"):
            inside: dict[str, int] = defaultdict(int)
            total: dict[str, int] = defaultdict(int)
            for page in batch.column("html").to_pylist():
                read = list(pieces(page))
                if any(p.main for p in read):
                    for p in read:
                        n = p.words or p.feature[0] == "<"
                        total[p.feature] += n
                        inside[p.feature] += n * (p.main and not p.boilerplate)
                    _count_suspects(read, inside, total)
            yield pa.RecordBatch.from_pydict({"feature": list(total), "inside": [inside[f] for f in total], "total": list(total.values())}, schema=pa.schema([("feature", pa.string()), ("inside", pa.int64()), ("total", pa.int64())]))

    counted = pages.select(F.col(column).alias("html")).where("html is not null").mapInArrow(run, "feature string, inside long, total long")
    sums = counted.groupBy("feature").agg(F.sum("inside").alias("inside"), F.sum("total").alias("total")).orderBy(F.desc("total"), "feature").limit(MOST_FEATURES)
    weights = {}
    for row in sums.collect():
        odds = _log_odds(row.inside, row.total)
        weights[row.feature] = min(odds, -LEAST_COST) if row.feature[0] == "<" else odds - SUSPICION * (row.feature[0] == "?")
    return weights


def _log_odds(inside: int, total: int) -> float:
    return max(-STRONGEST, min(STRONGEST, math.log((inside + 0.5) / (total - inside + 0.5))))


def _with_own_names(page: str, weights: dict[str, float]) -> dict[str, float]:
    """The weights, with those of the page's suspected containers that no weight is known of, by its own labelled text."""
    read = list(pieces(page))
    if not any(p.main for p in read) or all(suspect in weights for p in read for suspect, _ in p.suspects):
        return weights
    inside: dict[str, int] = defaultdict(int)
    total: dict[str, int] = defaultdict(int)
    _count_suspects(read, inside, total)
    return {suspect: _log_odds(inside[suspect], n) - SUSPICION for suspect, n in total.items()} | weights


def content_region(scores: list[float]) -> tuple[int, int]:
    """First and end index of the contiguous run of highest total; (0, 0) if none is above zero."""
    best, region, total, first = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, first = 0.0, i
        total += score
        if total > best:
            best, region = total, (first, i + 1)
    return region


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Blocks of the content region in page order, joined by an empty line; empty when there is none."""
    read = list(pieces(page or "", _with_own_names(page or "", weights)))
    # Words in elements that no labelled page has count as text. Where a page marks
    # its main text itself, boilerplate between the paragraphs doesn't divide it.
    scores = []
    for p in read:
        if p.feature[0] == "<":
            scores.append(-LEAST_COST if p.main else weights.get(p.feature, -1.0))
        elif p.boilerplate:
            scores.append(0.0 if p.main else -STRONGEST * p.words)
        else:
            scores.append((STRONGEST if p.main else weights.get(p.feature, 1.0)) * p.words)
    first, end = content_region(scores)
    texts: dict[int, list[str]] = {}
    for p in read[first:end]:
        if not p.boilerplate:
            texts.setdefault(p.block, []).append(p.text)
    return "\n\n".join(t for t in (" ".join("".join(parts).split()) for parts in texts.values()) if t)


def extract_text(pages: DataFrame, weights: dict[str, float], column: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every page; empty for a null or empty page and for one without text.

    A column already named like the result is replaced.
    """
    kept = pages.drop(text) if text != column else pages
    schema = StructType([*kept.schema.fields]).add(text, "string", False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, column):
            found = [main_text(page, weights) for page in batch.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=schema.names)

    return kept.mapInArrow(run, schema)

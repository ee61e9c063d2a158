"""Main text of web pages: every text block is labelled with the whole page in view.

A page becomes a sequence of leaf blocks, each with its text and the tags,
classes and ids above it.  Hashed vectors of that path and of the words go
through a bidirectional LSTM, which decides for every block whether it is
part of the article.

The network learns from pages that mark their article up (``article`` or
``main``), and from mixed pages: text blocks of the corpus set into layouts
that put articles, menus, notices, comments and the like under the names
that sites commonly give them.  So it also reads pages without such markup.

Scale: a map over the pages.  The network is fitted to a bounded sample.
"""

from __future__ import annotations

import random
import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quesito.llm.frames import free_name, hashed_sample
from quesito.llm.labeller import Labeller

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text no reader sees as text.
SILENT = frozenset("script style template noscript head title textarea select button svg iframe object canvas".split())
RAW = frozenset("script style textarea title".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr img br input".split())
#: Elements that stand in a line of text without being text.
PLACED = frozenset("svg math script style template noscript iframe object canvas picture video audio button select textarea".split())
#: What a head may hold; anything else begins the body.
HEAD = frozenset("title meta link script style base noscript template".split())
#: Elements of running text, where a site's own elements stand in the line too.
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th figcaption".split())
#: An opening tag of the first kind ends an open element of the second.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
PLACES, WORDS, NUMBERS = 256, 128, 4

#: Usual tags and names of the parts of a page; the first tuple holds the article's.
ARTICLE = (("article", "main", "div", "section"), ("content", "post", "entry", "story", "article", "text", "main", "body"))
PARTS = {
    "menu": (("nav", "div", "ul"), ("menu", "nav", "navbar", "navigation", "breadcrumb", "links", "toc")),
    "header": (("header", "div"), ("header", "masthead", "banner", "top", "logo", "branding")),
    "footer": (("footer", "div"), ("footer", "copyright", "bottom", "legal", "imprint")),
    "sidebar": (("aside", "div"), ("sidebar", "related", "widget", "recommended", "popular", "trending", "rail")),
    "notice": (("div", "section", "aside"), ("cookie", "consent", "notice", "alert", "newsletter", "popup", "gdpr", "subscribe", "modal")),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "sponsor", "sponsored", "promo", "advertisement")),
    "form": (("form", "div"), ("form", "search", "login", "signup", "contact")),
    "comments": (("section", "div", "ol"), ("comments", "comment", "replies", "reply", "discussion", "disqus", "responses")),
    "share": (("div", "ul"), ("share", "social", "tags", "meta", "byline", "pagination")),
}


@dataclass
class Block:
    """Text between two block-level tags, the tags and names above it, and how much of it is linked."""

    text: str
    path: tuple[str, ...]
    linked: float


def _named(tag: str, attributes: str) -> tuple[str, ...]:
    names = [w for m in NAMES.finditer(attributes) for w in re.findall(r"[a-z]+", m[1].lower())] if attributes else []
    return (f"<{tag}>", *dict.fromkeys(names))


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order; character references are decoded and white space is made single."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = silent = links = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                path = tuple(x for tag, names in stack if tag not in INLINE for x in names)
                found.append(Block(text, path, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def leave(depth: int) -> None:
        nonlocal silent, links
        for tag, _ in stack[depth:]:
            silent -= tag in SILENT
            links -= tag == "a"
        del stack[depth:]

    def in_line(tag: str) -> bool:
        if tag in INLINE or tag in PLACED:
            return True
        around = next((t for t, _ in reversed(stack) if t not in INLINE and "-" not in t), "") if "-" in tag else ""
        return around in RUNNING

    while at < len(html):
        m = TAG.search(html, at)
        text = html[at : m.start() if m else len(html)]
        if silent and stack[-1][0] == "head" and text.strip():  # text ends a head that was never closed
            leave(len(stack) - 1)
        if text and not silent:
            parts.append(text)
            linked += len(text) * bool(links)
        if not m:
            break
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if silent and stack[-1][0] == "head" and not (m[1] or m[4]) and tag not in HEAD:
            leave(len(stack) - 1)
        flows = in_line(tag)
        if tag == "br":
            parts.append(" ")
        if m[1] or m[4]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            # what lies inside an icon, say, doesn't end the line around it
            if not flows and not (silent and (depth is None or any(t in SILENT for t, _ in stack[:depth]))):
                close()
            if depth is not None:
                leave(depth)
            continue
        if not flows and not silent:
            close()
        if tag in EMPTY or tag in ("svg", "math") and (m[3] or m[6] or "").endswith("/"):
            continue
        ended = ENDS.get(tag, () if flows else ("p",))
        depth = next((i for i in range(len(stack) - 1, max(-1, len(stack) - 6), -1) if stack[i][0] not in INLINE), None)
        if depth is not None and stack[depth][0] in ended:
            leave(depth)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "body":  # a head that was never closed ends here
            leave(0)
        stack.append((tag, _named(tag, m[3] or m[6] or "")))
        silent += tag in SILENT
        links += tag == "a"
    close()
    return found


@lru_cache(maxsize=100_000)
def _slot(word: str, slots: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % slots


def vectors(page: list[Block]) -> np.ndarray:
    """One row per block: hashed path, hashed words, and a few numbers."""
    out = np.zeros((len(page), PLACES + WORDS + NUMBERS), np.float32)
    for row, b in zip(out, page, strict=True):
        for name in b.path:
            row[_slot(name, PLACES)] = 1
        words = b.text.lower().split()
        np.add.at(row[PLACES : PLACES + WORDS], [_slot(w, WORDS) for w in words], 0.5 / len(words))
        row[-NUMBERS:] = np.log1p(len(words)) / 5, b.linked, len(b.path) / 20, b.text[-1] in ".!?"
    return out


def _marked(page: list[Block]) -> np.ndarray | None:
    """Labels from the page's own article markup, or None if it has none."""
    outside = {"<nav>", "<aside>", "<footer>", "<form>", *PARTS["comments"][1], *PARTS["advert"][1], *PARTS["menu"][1], *PARTS["notice"][1]}
    inside = [not {"<article>", "<main>"}.isdisjoint(b.path) for b in page]
    return np.array([i and outside.isdisjoint(b.path) for i, b in zip(inside, page, strict=True)], np.float32) if any(inside) else None


def _mixed(texts: list[str], chosen: random.Random) -> tuple[list[Block], np.ndarray]:
    """A page with text blocks of the corpus in a layout drawn at random, and its labels."""
    page: list[Block] = []
    labels: list[int] = []

    def names(part, own: str = "") -> tuple[str, ...]:
        tag = chosen.choice(part[0])
        plain = tag in ("article", "main", "nav", "aside", "footer", "header", "form") and chosen.random() < 0.5
        return (f"<{tag}>", *(() if plain else chosen.sample(part[1], chosen.choice((1, 1, 2)))), *((own,) if own else ()))

    def add(path: tuple[str, ...], leaf: tuple[str, ...], count: int, label: int, short: bool) -> None:
        for _ in range(count):
            text = chosen.choice(texts)
            if short:
                text = " ".join(text.split()[: chosen.randint(1, 6)])
            page.append(Block(text, (*path, f"<{chosen.choice(leaf)}>"), float(short and chosen.random() < 0.7)))
            labels.append(label)

    top = ("<html>", "<body>", *(("<div>", chosen.choice(("page", "wrapper", "container", "site"))) if chosen.random() < 0.4 else ()))

    def part(name: str, above: tuple[str, ...]) -> None:
        short = name in ("menu", "header", "share", "form") or chosen.random() < 0.3
        leaf = ("li",) if name == "menu" else ("p", "div", "li", "span", "h3")
        add((*above, *names(PARTS[name])), leaf, chosen.randint(1, 7 if short else 4), 0, short)

    before, after = ("menu", "header", "notice", "advert", "form", "sidebar"), ("comments", "sidebar", "advert", "share", "footer", "form", "notice")
    for name in chosen.sample(before, chosen.randint(0, 4)):
        part(name, top)
    article = (*top, *names(ARTICLE))
    add(article, ("h1", "h1", "h2"), chosen.randint(0, 1), 1, chosen.random() < 0.5)
    for _ in range(chosen.randint(1, 3)):
        add(article, ("p", "p", "p", "li", "h2", "blockquote", "td", "div", "pre"), chosen.randint(1, 5), 1, chosen.random() < 0.15)
        if chosen.random() < 0.25:
            part(chosen.choice(("advert", "share", "sidebar", "comments", "notice", "form")), article)
    for name in chosen.sample(after, chosen.randint(0, 4)):
        part(name, top)
    return page, np.array(labels, np.float32)


def fit_labeller(pages: list[str], mixed: int = 1500, seed: int = 5) -> Labeller:
    """Learn from the marked-up ones of ``pages`` and from ``mixed`` pages made of their text."""
    chosen = random.Random(seed)
    parsed = [p for p in map(blocks, pages) if p]
    texts = [b.text for p in parsed for b in p] or ["text"]
    known = [(p, y) for p in parsed if (y := _marked(p)) is not None]
    known += [_mixed(texts, chosen) for _ in range(mixed)]
    model = Labeller(PLACES + WORDS + NUMBERS)
    model.fit([vectors(p) for p, _ in known], [y for _, y in known])
    return model


def main_text(model: Labeller, pages: list[str]) -> list[str]:
    """The article of each page, its blocks joined by line feeds."""
    parsed = [blocks(p) for p in pages]
    chances = model.chances([vectors(p) for p in parsed])
    return ["\n".join(b.text for b, c in zip(p, found, strict=True) if c >= 0.5) for p, found in zip(parsed, chances, strict=True)]


def extract_main_text(pages: DataFrame, *, key: str = "page_id", html: str = "html", result: str = "text", sample_pages: int = 500,
                      together: int = 200) -> DataFrame:
    """``pages`` with the main text in a new column ``result``; null, empty and textless pages get an empty text.

    The network learns from about ``sample_pages`` pages.  If ``pages`` has a
    column named ``result``, the new one gets a trailing underscore.
    """
    sample = hashed_sample(pages.select(F.col(key).alias("k"), F.col(html).alias("h")).where("h is not null"), F.col("k"), sample_pages)
    model = fit_labeller([r["h"] for r in sample.orderBy(F.xxhash64("k"), "h").toLocalIterator()])

    def run(column: pa.Array) -> pa.Array:
        found: list[str] = []
        for at in range(0, len(column), together):
            found += main_text(model, column[at : at + together].fill_null("").to_pylist())
        return pa.array(found, pa.string())

    return pages.withColumn(free_name(pages, result), F.arrow_udf(run, "string")(html))

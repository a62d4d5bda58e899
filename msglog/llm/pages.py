"""Main text of web pages by inference on the tree of their elements.

Every block element and every run of text of a page is a node that is either
content or not.  Features of a node (its tag, the words of its class and id, the
length and links of a text) speak for one or the other, and so does the state of
its parent.  Sum-product messages passed from the leaves to the root and back give
each text the exact probability of being content, given the whole page.  The
weights are trained on labelled pages: elements marked ``data-main="yes"`` or
``"no"``, which holds for what they contain.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.llm.common import whole_text
from msglog.tables import load

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>|</?[a-zA-Z][^>]*\Z""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|style|data-main)\b\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose text is never shown as text of the page.
_SILENT = frozenset("head script style template textarea noscript iframe object svg select title canvas audio video".split())
# Of these, an element that is not closed takes in the rest of the page.
_RAW = frozenset("script style textarea noscript iframe title".split())
# Elements that flow within a line of text and so don't end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr"
    " math mrow mi mn mo ms mtext msup msub msubsup mfrac msqrt mroot mover munder mstyle semantics".split())
_EMPTY = frozenset("area base col embed hr link meta param source track".split())
# A start tag closes open elements of these kinds.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


# How strongly training holds weights at zero.
PRIOR = 0.05

# Stands for names seen on fewer elements than this in training, and for none.
OTHER = "name ?"
FEWEST = 5


@dataclass
class Tree:
    """Nodes in page order: parent, depth, features and label; and the texts with the node of each."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    features: list[tuple[str, ...]] = field(default_factory=list)
    label: list[int] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)

    def add(self, parent: int, features: tuple[str, ...], label: int | None = None) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.features.append(features)
        self.label.append(label if label is not None else self.label[parent] if parent >= 0 else 0)
        return len(self.parent) - 1


def _element(tag: str, attributes: str) -> tuple[tuple[str, ...], int | None]:
    features, label = [f"tag {tag}"], None
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "data-main":
            label = int(value == "yes")
        elif name == "hidden" or (name == "style" and re.search(r"display\s*:\s*none", value)):
            features.append("hidden")
        elif name != "style":
            features += [f"name {w.lower().removesuffix('s')}" for w in _NAME.findall(value)]
    if len(features) == 1:
        features.append(OTHER)
    return tuple(dict.fromkeys(features)), label


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    share = linked / len(text)
    return ("text", f"length {min(6, len(text).bit_length() // 2)}", f"links {0 if not share else 1 if share < 0.5 else 2}", f"ends {text[-1] in '.!?:;…'}")


def parse(page: str) -> Tree:
    """The tree of a page; markup that is not closed or closed twice is read as browsers do, more or less."""
    tree = Tree()
    open_ = [("", tree.add(-1, ("root",)))]
    run: list[str] = []
    at, linked, in_link = 0, 0, False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            tree.texts.append((tree.add(open_[-1][1], _text_features(text, min(linked, len(text)))), text))
        run.clear()
        linked = 0

    while at < len(page):
        found = _TAG.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        if piece:
            run.append(piece)
            linked += len(piece) * in_link
        if not found:
            break
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        closing, attributes = found[1] or found[4], found[3] or found[6] or ""
        if not tag:
            continue
        if tag in _INLINE:
            in_link = not closing if tag == "a" else in_link
            if tag == "br":
                run.append(" ")
            continue
        if tag in _SILENT and not closing:
            if tag != "head" and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page) if tag in _RAW else at
                continue
        end_block()
        in_link = False
        if closing:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] == tag:
                    del open_[i:]
                    break
            continue
        if tag in _EMPTY:
            continue
        if open_[-1][0] == "p":
            open_.pop()
        while open_[-1][0] in _CLOSES.get(tag, ()):
            open_.pop()
        open_.append((tag, tree.add(open_[-1][1], *_element(tag, attributes))))
    end_block()
    return tree


@dataclass
class Model:
    """A weight per feature, and one per state of a parent and its child, for elements and for texts."""

    weights: dict[str, float]
    pairs: np.ndarray

    def score(self, features: tuple[str, ...]) -> float:
        """How far a node's features speak for content."""
        other = self.weights.get(OTHER, 0.0)
        return sum(self.weights.get(x, other if x.startswith("name ") else 0.0) for x in features)


class Forest:
    """The nodes of many pages, and message passing over all of them level by level."""

    def __init__(self, trees: list[Tree]):
        sizes = np.array([len(t.parent) for t in trees])
        shift = np.repeat(np.cumsum(sizes) - sizes, sizes)
        parent = np.concatenate([t.parent for t in trees])
        self.parent = np.where(parent < 0, -1, parent + shift)
        self.kind = np.array([f[0] == "text" for t in trees for f in t.features], int)
        depth = np.concatenate([t.depth for t in trees])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[1:]

    def marginals(self, unary: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of content per node, and of each pair of states per node and its parent."""
        own = np.stack((np.zeros_like(unary), unary), 1)
        sent = np.zeros_like(own)
        for level in reversed(self.levels):
            sent[level] = np.logaddexp.reduce(own[level][:, None, :] + pairs[self.kind[level]], axis=2)
            np.add.at(own, self.parent[level], sent[level])
        joint = np.zeros((len(own), 2, 2))
        for level in self.levels:
            above = own[self.parent[level]] - sent[level]
            both = above[:, :, None] + pairs[self.kind[level]]
            got = np.logaddexp.reduce(both, axis=1)
            joint[level] = both + own[level][:, None, :]
            own[level] += got
        own -= own.max(1, keepdims=True)
        state = np.exp(own) / np.exp(own).sum(1, keepdims=True)
        joint = np.exp(joint - joint.max((1, 2), keepdims=True))
        return state[:, 1], joint / joint.sum((1, 2), keepdims=True)


def train(trees: list[Tree], rounds: int = 160) -> Model:
    """Maximum likelihood: move expected features and pairs of states towards those of the labels."""
    forest, label = Forest(trees), np.concatenate([t.label for t in trees])
    often = Counter(x for t in trees for f in t.features for x in f)
    features = [[x if often[x] >= FEWEST or not x.startswith("name ") else OTHER for x in f] for t in trees for f in t.features]
    names = sorted({x for f in features for x in f})
    index = {x: i for i, x in enumerate(names)}
    ids = np.array([index[x] for f in features for x in f])
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    child = np.flatnonzero(forest.parent >= 0)
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (forest.kind[child], label[forest.parent[child]], label[child]), 1)
    params = [np.zeros(len(names)), np.zeros((2, 2, 2))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, rounds + 1):
        likely, joint = forest.marginals(np.bincount(owner, params[0][ids], len(features)), params[1])
        expected = np.zeros((2, 2, 2))
        np.add.at(expected, forest.kind[child], joint[child])
        gradients = [np.bincount(ids, (label - likely)[owner], len(names)) - PRIOR * params[0], seen - expected - PRIOR * params[1]]
        for p, g, (first, second) in zip(params, gradients, moments):
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            p += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Model(dict(zip(names, params[0].tolist())), params[1])


def main_texts(pages: list[str], model: Model) -> list[str]:
    """The content blocks of every page, one per line in page order."""
    trees = [parse(p) for p in pages]
    unary = np.array([model.score(f) for t in trees for f in t.features])
    likely, _ = Forest(trees).marginals(unary, model.pairs)
    texts, start = [], 0
    for tree in trees:
        texts.append("\n".join(text for node, text in tree.texts if likely[start + node] > 0.5))
        start += len(tree.parent)
    return texts


# What labelled pages are made of: elements that hold the article, and elements that hold something else,
# as tag and class or id.
_MAIN = ("article", "main", "article post", "main content", "div content", "div main-content", "div post-body", "div entry-content", "div article-body",
         "section article-text", "div story", "div text", "div page-content", "section post", "div blog-post", "div id-content", "td content")
_REST = ("nav", "nav main-nav", "ul menu", "div navbar", "div navigation", "div breadcrumbs", "div pagination", "header", "header site-header", "div header",
         "div masthead", "div top-bar", "footer", "footer site-footer", "div footer", "div copyright", "div bottom", "aside", "aside sidebar", "div sidebar", "div widget",
         "div related", "section related-posts", "div recommended", "div ad", "div ads", "div advert", "div advertisement", "aside ad-box", "div sponsored", "div promo",
         "div banner", "div cookie-notice", "div cookie-banner", "div notice", "div consent", "div gdpr", "div alert", "div popup", "div modal", "div newsletter",
         "div subscribe", "form", "form search", "form login", "div signup", "section comments", "div comments", "ol comment-list", "div comment", "div id-disqus",
         "div replies", "section reviews", "div share", "div social", "div tags", "div toolbar", "div legal", "div skip-link")


# What pages that name their elements otherwise, or not at all, hold their article in.
_UNNAMED_MAIN = ("div", "div", "section", "td", "main")

# The share of such pages, on which only tags, lengths and links tell the article.
UNNAMED = 0.5


def labelled_pages(count: int = 800, seed: int = 11) -> list[str]:
    """Pages put together from known parts, with the article and everything else marked as such."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(rng.randint(least, most)))

    def sentence(least: int = 1, most: int = 60) -> str:
        return words(least, max(least, rng.choice([most // 20, most // 5, most]))).capitalize() + rng.choice("...!?" if rng.random() < 0.9 else [""])

    def element(spec: str, inner: str, label: str = "") -> str:
        tag, _, name = spec.partition(" ")
        kind, name = ("id", name[3:]) if name.startswith("id-") else (rng.choice(["class", "class", "id"]), name)
        return f"<{tag}{f' {kind}=\"{name}\"' if name else ''}{label}>{inner}</{tag}>"

    def block() -> str:
        tag = rng.choice(["p"] * 8 + ["h2", "h3", "blockquote", "li", "div", "pre", "td", "figcaption"])
        text = words(1, 8) if tag in ("h2", "h3") else sentence()
        text = f'{text} <a href="/x">{words(1, 3)}</a> {sentence()}' if rng.random() < 0.15 else text
        return {"li": f"<ul><li>{text}</li><li>{sentence()}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(tag, f"<{tag}>{text}</{tag}>")

    def rest() -> str:
        spec, size = rng.choice(_REST), rng.randint(1, 4)
        links = "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(rng.randint(1, 7)))
        inner = rng.choice([f"<ul>{links}</ul>", sentence(), f"<p>{sentence()}</p>", f"<div>{sentence()}</div><p>{sentence()}</p>", f"<h{size}>{words(1, 4)}</h{size}><p>{sentence()}</p>", f"<h{size}>{words(1, 4)}</h{size}>"])
        return element(spec, inner, ' data-main="no"')

    def unnamed(tag: str) -> str:
        return f"{tag} {words(1, 2)}" if rng.random() < 0.5 else tag

    def unnamed_rest() -> str:
        """Lists of links and short lines, which look like what they are whatever their name."""
        links = [f'<a href="/x">{words(1, 3)}</a>' for _ in range(rng.randint(2, 8))]
        inner = rng.choice(["<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>", " | ".join(links), "".join(f"<p>{x}</p>" for x in links), words(1, 3)])
        return element(unnamed(rng.choice(["div", "div", "ul", "section"])), inner, ' data-main="no"')

    pages = []
    for _ in range(int(count * UNNAMED)):
        title = rng.choice([f"<h1>{words(2, 12)}</h1>", f"<h2>{words(2, 12)}</h2>", ""])
        inner = title + "".join(block() for _ in range(rng.randint(2, 12)))
        around = [unnamed_rest() for _ in range(rng.randint(0, 4))]
        around.insert(rng.randint(0, len(around)), element(unnamed(rng.choice(_UNNAMED_MAIN)), inner, ' data-main="yes"'))
        pages.append(f"<html><body>{''.join(around)}</body></html>")
    for _ in range(count - len(pages)):
        title = rng.choice([f"<h1>{words(2, 12)}</h1>", f"<header><h1>{words(2, 12)}</h1></header>", f"<h1>{sentence(2, 14)}</h1><p class=\"byline\">{words(2, 4)}</p>", ""])
        inner = [title, *(block() if rng.random() < 0.8 else rest() for _ in range(rng.randint(1, 12)))]
        main = element(rng.choice(_MAIN if rng.random() < 0.5 else _MAIN[:2]), "".join(inner), ' data-main="yes"')
        around = [rest() for _ in range(rng.randint(0, 7))]
        around.insert(rng.randint(0, len(around)), main)
        body = "".join(around)
        pages.append(f"<html><body>{element(rng.choice(['div', 'div wrapper', 'div container', 'div page', 'div row']), body) if rng.random() < 0.5 else body}</body></html>")
    return pages


@lru_cache(maxsize=1)
def default_model() -> Model:
    """A model of the labelled pages that this module makes."""
    return train([parse(p) for p in labelled_pages()])


def extract_main_text(pages: DataFrame, model: Model) -> DataFrame:
    """Per page its main text and the number of its code points.

    Character references are decoded, white space within a block becomes one space,
    and blocks stand in page order, one per line.  A page that is null, empty or has
    no content gives an empty text; repeated rows are read each.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = main_texts(part.column(2).to_pylist(), model)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names)

    names = ["page_id", "url", "text", "n_chars"]
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), whole_text("html").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main texts of a folder's ``pages``."""
    return extract_main_text(load(spark, folder, "pages"), default_model())

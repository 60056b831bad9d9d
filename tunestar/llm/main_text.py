"""Main text of web pages by gradient-boosted trees over their elements.

Each element of a page is described by its markup and its place: how dense the
text below it is, how much of it is links, what its tag, class and id hint at,
how deep it stands and how it compares with its siblings.  Boosted trees give
the probability that it is boilerplate.  The decision is then taken for the
whole tree at once: an element inside a dropped one can't be kept, and the
choice of dropped subtrees is the likeliest one that respects that.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that hold text, not elements, each with the tag that ends it.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I) for tag in "script style title textarea".split()}
UNSEEN = frozenset("head script style title textarea template noscript".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())

# What words in an element's tag, class, id or role hint at.
HINTS = (
    "nav navigation menu breadcrumb breadcrumbs pagination pager toc tabs",
    "header masthead banner topbar toolbar",
    "footer copyright colophon legal",
    "aside sidebar related widget recommended rail trending popular share social",
    "notice cookie cookies consent alert popup modal newsletter subscribe paywall gdpr",
    "ad ads advert adverts advertisement sponsor sponsored promo promotion",
    "comment comments disqus replies reply respond discussion",
    "form search login signup button input select fieldset",
    "article main content post entry story body text",
)
_GROUP = {word: i for i, words in enumerate(HINTS) for word in words.split()}
FEATURES = 8 + 2 * len(HINTS)


class Page:
    """Elements of a page in order, each with its parent, and the pieces of text between tags."""

    def __init__(self, source: str):
        self.tags, self.parents, self.hints, self.marked = ["document"], [-1], [frozenset()], [False]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.block, open_ = 0, [0]
        at = 0
        while m := TOKEN.match(source, at):
            at, closing, tag = m.end(), m[1], (m[2] or "").lower()
            if not tag:
                if m[0][:2] not in ("<!", "<?"):
                    self.texts.append((open_[-1], self.block, html.unescape(m[0])))
                continue
            if tag == "br":
                self.texts.append((open_[-1], self.block, " "))
                continue
            if tag not in INLINE:
                self.block += 1
            if closing:
                opened = next((i for i in range(len(open_) - 1, 0, -1) if self.tags[open_[i]] == tag), 0)
                if opened:
                    del open_[opened:]
                continue
            self._end_implied(tag, open_)
            self.tags.append(tag)
            self.parents.append(open_[-1])
            words = {tag}
            for _, value in ATTRIBUTE.findall(m[3]):
                words.update(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))
            self.hints.append(frozenset(_GROUP[w] for w in words if w in _GROUP))
            self.marked.append("data-drop" in m[3])
            if tag in VOID or m[3].endswith("/"):
                continue
            if tag in RAW:  # what looks like a tag in there is none
                end = RAW[tag].search(source, at)
                at = end.end() if end else len(source)
            else:
                open_.append(len(self.tags) - 1)

    def _end_implied(self, tag: str, open_: list[int]) -> None:
        """End a paragraph before a block, a list item before the next one, and the head before the body."""
        ends = {"li": "li", "dt": "dt", "dd": "dd", "tr": "tr", "td": "td", "option": "option", "body": "head"}.get(tag)
        for i in range(len(open_) - 1, 0, -1):
            open_tag = self.tags[open_[i]]
            if open_tag == ends or (open_tag == "p" and tag not in INLINE):
                del open_[i:]
                return
            if open_tag not in INLINE:
                return

    def features(self) -> np.ndarray:
        n = len(self.tags)
        parent = np.array(self.parents)
        chars, linked, below, depth = np.zeros(n), np.zeros(n), np.ones(n), np.zeros(n)
        own, above = np.zeros((n, len(HINTS))), np.zeros((n, len(HINTS)))
        in_link = [False] * n
        order, alike, children = np.zeros(n), np.zeros(n), [0] * n
        same: dict[tuple[int, str], int] = {}
        for i in range(1, n):
            p = self.parents[i]
            depth[i], in_link[i] = depth[p] + 1, in_link[p] or self.tags[i] == "a"
            own[i, list(self.hints[i])] = 1
            above[i] = np.maximum(above[p], own[p])
            order[i], children[p] = children[p], children[p] + 1
            same[p, self.tags[i]] = same.get((p, self.tags[i]), 0) + 1
        for element, _, text in self.texts:
            size = len(text.strip())
            chars[element] += size
            linked[element] += size * in_link[element]
        for i in range(n - 1, 0, -1):
            p = parent[i]
            chars[p] += chars[i]
            linked[p] += linked[i]
            below[p] += below[i]
            alike[i] = same[self.parents[i], self.tags[i]]
        held = np.array(children)[parent]
        return np.column_stack([depth, np.log1p(chars), np.log1p(below), chars / below, linked / np.maximum(chars, 1), alike,
                                order / np.maximum(held, 1), chars / np.maximum(chars[parent], 1), own, above])

    def text(self, boilerplate: np.ndarray) -> str:
        """Text of the kept elements, a line for each block."""
        dropped = likeliest_drops(self.parents, boilerplate)
        for i, tag in enumerate(self.tags):
            dropped[i] |= tag in UNSEEN or (i > 0 and dropped[self.parents[i]])
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.texts:
            if not dropped[element]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def likeliest_drops(parents: list[int], boilerplate: np.ndarray) -> list[bool]:
    """Which elements to drop so that all choices together are likeliest.

    ``boilerplate`` has each element's own probability; elements come after
    their parents.  Dropping one drops everything in it; the first is kept.
    """
    p = np.clip(boilerplate, 1e-6, 1 - 1e-6)
    drop, keep = np.log(p).tolist(), np.log(1 - p).tolist()
    for i in range(len(parents) - 1, 0, -1):
        drop[parents[i]] += drop[i]
        keep[parents[i]] += max(drop[i], keep[i])
    out = [False] * len(parents)
    for i in range(1, len(parents)):
        out[i] = out[parents[i]] or drop[i] > keep[i]
    return out


def sample_page(rng: random.Random) -> str:
    """A page of random layout whose boilerplate carries the attribute ``data-drop``.

    Words mean nothing; only the layout matters.
    """
    def words(low: int, high: int) -> str:
        return " ".join("w" * rng.randint(1, 9) for _ in range(rng.randint(low, high)))

    def links(n: int) -> str:
        return "<ul>" + "".join(f"<li><a href=x>{words(1, 3)}</a></li>" for _ in range(n)) + "</ul>"

    def boilerplate(group: int) -> str:
        word = rng.choice(HINTS[group].split())
        tag = {0: "nav", 1: "header", 2: "footer", 3: "aside", 7: "form"}.get(group, "section")
        name = f"{tag} data-drop" if rng.random() < 0.5 and tag != "section" else f'{rng.choice(["div", "section"])} data-drop {rng.choice(["class", "id"])}="{word}{rng.choice(["", "-box", " x1"])}"'
        inner = {0: lambda: links(rng.randint(2, 9)), 6: lambda: "".join(f"<div><b>{words(1, 2)}</b><p>{words(1, 60)}</p></div>" for _ in range(rng.randint(1, 6))),
                 7: lambda: f"<label>{words(1, 3)}</label><input><button>{words(1, 2)}</button>"}
        body = inner.get(group, lambda: rng.choice([words(1, 40), f"<p>{words(1, 40)}</p>", links(rng.randint(1, 5)), f"<h3>{words(1, 4)}</h3><p>{words(2, 30)}</p>"]))()
        return f"<{name}>{body}</{name.split()[0]}>"

    def block() -> str:
        kind = rng.random()
        if kind < 0.75:
            return f"<p>{rng.choice(['', '<b>'])}{words(1, rng.choice([3, 20, 200]))}{rng.choice(['', '<br>'])}</p>"
        if kind < 0.85:
            return f"<h2>{words(1, 8)}</h2>"
        if kind < 0.95:
            return "<ul>" + "".join(f"<li>{words(1, 20)}</li>" for _ in range(rng.randint(1, 6))) + "</ul>"
        return f"<blockquote><p>{words(3, 50)} <a href=x>{words(1, 3)}</a></p></blockquote>"

    parts = [block() for _ in range(rng.choice([1, 2, 5, 15]))]
    for group in (3, 4, 5, 6, 7):
        if rng.random() < 0.15:
            parts.insert(rng.randint(0, len(parts)), boilerplate(group))
    tag = rng.choice(["article", "article", "main", 'div class="content"', 'div id="post-body"'])
    main = f"<{tag}><h1>{words(1, 9)}</h1>{''.join(parts)}</{tag.split()[0]}>"
    before = [boilerplate(g) for g in (0, 1, 3, 4, 5, 7) if rng.random() < 0.5]
    after = [boilerplate(g) for g in (2, 3, 4, 5, 6) if rng.random() < 0.5]
    body = "".join([*before, main, *after])
    return f"<html><head><title>{words(1, 9)}</title></head><body>{body if rng.random() < 0.6 else f'<div>{body}</div>'}</body></html>"


def fit_trees(spark: SparkSession, pages: list[str], rounds: int = 20, depth: int = 5, seed: int = 7) -> list[tuple]:
    """Boosted trees learned from pages whose boilerplate is marked, as (weight, nodes).

    A node is (feature, threshold, left, right, value); leaves have feature -1.
    """
    rows = []
    for source in pages:
        page = Page(source)
        marked = page.marked
        for i, f in enumerate(page.features()):
            marked[i] = marked[i] or (i > 0 and marked[page.parents[i]])
            rows.append((float(marked[i]), f.tolist()))
    sample = spark.createDataFrame(rows, "label double, f array<double>").select("label", array_to_vector("f").alias("features"))
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=seed, stepSize=0.3).fit(sample.coalesce(1))
    return [(w, _nodes(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees, strict=True)]


def _nodes(root) -> list[tuple]:
    out, waiting = [], [(root, None, None)]
    while waiting:
        node, parent, side = waiting.pop()
        if parent is not None:
            out[parent][side] = len(out)
        if node.getClass().getSimpleName() == "LeafNode":
            out.append([-1, 0.0, 0, 0, node.prediction()])
        else:
            out.append([node.split().featureIndex(), node.split().threshold(), 0, 0, 0.0])
            waiting += [(node.leftChild(), len(out) - 1, 2), (node.rightChild(), len(out) - 1, 3)]
    return [tuple(n) for n in out]


def probabilities(trees: list[tuple], features: np.ndarray) -> np.ndarray:
    """Probability of boilerplate for each row of ``features``."""
    margin = np.zeros(len(features))
    for weight, nodes in trees:
        feature, threshold, left, right, value = (np.array(c) for c in zip(*nodes, strict=True))
        at = np.zeros(len(features), int)
        while (inner := np.flatnonzero(feature[at] >= 0)).size:
            here = at[inner]
            at[inner] = np.where(features[inner, feature[here]] <= threshold[here], left[here], right[here])
        margin += weight * value[at]
    return 1 / (1 + np.exp(-2 * margin))


def layout_trees(spark: SparkSession, pages: int = 1000, seed: int = 7) -> list[tuple]:
    """Trees learned from ``pages`` sample layouts (about 30 elements each), whatever the corpus."""
    rng = random.Random(seed)
    return fit_trees(spark, [sample_page(rng) for _ in range(pages)])


def main_text(source: Column, trees: list[tuple]) -> Column:
    """Main text of the page ``source``: one line per block, white space within a line made one space.

    Empty for a null or empty page and where nothing but boilerplate is found.
    A page without markup is text as a whole.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for at in range(0, len(batch), 64):
                pages = [Page(s or "") for s in batch.iloc[at:at + 64]]
                features = [p.features() for p in pages]
                found = np.split(probabilities(trees, np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
                out += [p.text(f) for p, f in zip(pages, found, strict=True)]
            yield pd.Series(out, dtype=object)

    return extract(source)

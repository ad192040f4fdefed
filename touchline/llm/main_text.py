"""The main text of web pages, by a tree-structured graphical model.

Each block of a page is a node that either belongs to the main text or not.  A node's
own evidence (tag, class names, length, share of link text) and its parent's state
both count: potentials on every parent-child edge let an article carry its short
paragraphs and a sidebar carry its long ones.  Messages passed up and then down the
tree give each node's exact marginal; text of nodes above one half is kept.

The weights are trained on labelled pages of many layouts, written by
``labelled_page``.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import by_batch, table

#: Elements without text of their own to show.
HIDDEN = {"script", "style", "head", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "canvas", "math"}
#: What may stand in a page's head; any other tag, and text, starts the body.
IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run inside a block and do not end it.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that say what their whole content is.
SECTIONS = {"article", "main", "nav", "header", "footer", "aside", "form"}
#: Starting one of these ends an open one of the same group.
ENDS = {t: {"p"} for t in ("p", "div", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "table", "blockquote", "pre", "section", "article",
                           "aside", "nav", "header", "footer", "form", "main", "figure", "hr", "dl", "address", "fieldset", "details")}
ENDS |= {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: An end tag or an implied end does not reach beyond these.
WALLS = {"li": {"ul", "ol"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}, "dd": {"dl"}, "dt": {"dl"}}
#: Evidence that settles a node's state, and the least chance of a page's only main block.
GIVEN, DOUBT = "given", 0.02
_WORDS = re.compile(r"[a-z]+")


class Node:
    """A block element: its parent's index, words in tag and attributes, and the text directly in it."""

    __slots__ = ("parent", "tag", "names", "pieces", "linked", "truth")

    def __init__(self, parent: int, tag: str, names: list[str], truth: bool | None = None):
        self.parent, self.tag, self.names, self.truth = parent, tag, names, truth
        self.pieces: list[tuple[int, str]] = []
        self.linked = 0


class PageReader(HTMLParser):
    """Reads a page, however broken, into blocks; each stretch of text keeps its place in the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "page", [])]
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.counts: Counter[str] = Counter()
        self.links = self.hidden = self.place = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden and (tag == "body" or tag not in IN_HEAD and self.open[-1][0] == "head"):
            self._end("head")
        if tag in VOID:
            if tag in ("br", "hr", "img"):
                self._text(" ")
            return
        if tag in ENDS:
            walls = WALLS.get(tag, ())
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in walls:
                    break
                if self.open[i][0] in ENDS[tag]:
                    self._cut(i)
                    break
                if self.open[i][0] not in INLINE:
                    break
        at = self.open[-1][1]
        if tag not in INLINE:
            known = dict(attrs)
            names = _WORDS.findall(" ".join(known.get(k) or "" for k in ("class", "id", "role", "itemprop")).lower())
            truth = known["data-main"] == "1" if "data-main" in known else self.nodes[at].truth
            self.nodes.append(Node(at, tag, names, truth))
            at = len(self.nodes) - 1
            self.place += 1
        self.open.append((tag, at))
        self.counts[tag] += 1
        self.links += tag == "a"
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end(tag)

    def _end(self, tag: str) -> None:
        if not self.counts[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._cut(i)
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def _cut(self, i: int) -> None:
        for tag, _ in self.open[i:]:
            self.counts[tag] -= 1
            self.links -= tag == "a"
            self.hidden -= tag in HIDDEN
            self.place += tag not in INLINE
        del self.open[i:]

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._end("head")
        if not self.hidden:
            self._text(data)

    def _text(self, data: str) -> None:
        node = self.nodes[self.open[-1][1]]
        node.pieces.append((self.place, data))
        if self.links:
            node.linked += len(data.strip())


def read_page(html: str) -> list[Node]:
    """The blocks of a page; a parent always comes before its children."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    return reader.nodes


def node_features(nodes: list[Node]) -> list[list[str]]:
    """Evidence of each node: its names, its section, text length, and its whole subtree's length, links and share of the page."""
    own = [sum(len(t.strip()) for _, t in n.pieces) for n in nodes]
    size, linked = own[:], [n.linked for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        size[nodes[i].parent] += size[i]
        linked[nodes[i].parent] += linked[i]
    marked = "beside an article: " if any(n.tag in ("article", "main") for n in nodes) else "no article: "
    out, section = [], []
    for i, n in enumerate(nodes):
        found = ["any", f"tag={n.tag}", f"own={min(own[i], 4095).bit_length() // 2}", f"size={min(size[i], 65535).bit_length() // 2}"]
        found.append(f"links={round(4 * linked[i] / size[i]) if size[i] else 'none'}")
        found.append(f"share={round(4 * size[i] / size[0]) if size[0] else 'none'}")
        found.append(f"{marked}{n.tag}")
        section.append(n.tag if n.tag in SECTIONS or not i else section[n.parent])
        found.append(f"within={section[i]}")
        found.extend(f"name={w}" for w in set(n.names))
        out.append(found)
    return out


class TreeModel:
    """Weights of node evidence and of the four parent-child states."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {GIVEN: 30.0}
        self.edge = np.zeros((2, 2))

    def marginals(self, nodes: list[Node], features: list[list[str]]) -> tuple[list[float], np.ndarray]:
        """Each node's probability of main text, and the expected number of each parent-child pair.

        Works with log-odds: a message is how much a child's subtree speaks for its parent.
        """
        (e00, e01), (e10, e11) = np.exp(self.edge).tolist()
        get = self.weights.get
        up = [max(-30.0, min(30.0, sum(get(f, 0.0) for f in fs))) for fs in features]
        sent = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            odds = math.exp(max(-60.0, min(60.0, up[i])))
            sent[i] = math.log((e10 + e11 * odds) / (e00 + e01 * odds))
            up[nodes[i].parent] += sent[i]
        full, pairs = up[:], np.zeros((2, 2))
        for i in range(1, len(nodes)):
            rest = math.exp(max(-60.0, min(60.0, full[nodes[i].parent] - sent[i])))
            full[i] = up[i] + math.log((e01 + e11 * rest) / (e00 + e10 * rest))
            odds = math.exp(max(-60.0, min(60.0, up[i])))
            joint = np.array(((e00, e01 * odds), (e10 * rest, e11 * rest * odds)))
            pairs += joint / joint.sum()
        return [1 / (1 + math.exp(-max(-60.0, min(60.0, x)))) for x in full], pairs

    def learn(self, nodes: list[Node], features: list[list[str]], rate: float) -> None:
        """One gradient step on the log-likelihood of a labelled page."""
        found, pairs = self.marginals(nodes, features)
        truth = [int(bool(n.truth)) for n in nodes]
        for fs, y, p in zip(features, truth, found):
            for f in fs:
                self.weights[f] = self.weights.get(f, 0.0) * (1 - 2e-4) + rate * (y - p)
        for i in range(1, len(nodes)):
            pairs[truth[nodes[i].parent], truth[i]] -= 1
        self.edge = np.clip(self.edge - rate * 0.2 * pairs, -6, 6)


def labelled_page(rng: random.Random) -> str:
    """An invented page in one of many layouts; ``data-main`` says which parts are its main text."""
    letters = "".join(rng.choices("aeioubcdfglmnprst     ", k=3000))
    known = letters.split()
    word = lambda: rng.choice(known)
    words = lambda a, b: " ".join(rng.choices(known, k=rng.randint(a, b)))
    text = lambda: ". ".join(words(1, 25).capitalize() for _ in range(rng.choice((1, 1, 2, 3, 5, 8, 40)))) + rng.choice((".", ".", "!", ",", "", ""))
    blurb = lambda: ". ".join(words(1, 20).capitalize() for _ in range(rng.randint(1, 3))) + rng.choice((".", "!", ""))
    links = lambda: "<ul>" + "".join(f'<li><a href="/{word()}">{words(1, 4)}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"
    few = lambda: " | ".join(f"<a href=/{word()}>{words(1, 2)}</a>" for _ in range(rng.randint(1, 5)))
    named = lambda *names: f' {rng.choice(("class", "id"))}="{rng.choice(names)}"'

    def prose() -> str:
        parts = []
        for _ in range(rng.randint(1, 7)):
            parts.append(rng.choice((
                f"<p>{text()}</p>", f"<p>{text()}</p>", f"<p><b>{text()}<br>", f"<p>{text()} <a href=x>{words(1, 3)}</a> {text()}</p>",
                f"<h2>{words(1, 6)}</h2><p>{text()}</p>", f"<blockquote><p>{text()}</p></blockquote>",
                f"<ul><li>{words(2, 9)}</li><li>{text()}</li></ul>", f"<div>{text()}</div>", f"<pre>{text()}</pre>",
                f"<table><tr><td>{words(1, 3)}<td>{words(1, 3)}</table>", f"<figure><img src=a><figcaption>{words(2, 9)}</figcaption></figure>",
            )))
        if rng.random() < 0.15:  # verse, lists of names and the like
            parts.extend(f"<p>{words(1, 3)}</p>" for _ in range(rng.randint(5, 60)))
        return "".join(parts)

    def beside() -> str:
        return rng.choice((
            lambda: f"<nav>{links()}</nav>", lambda: f"<nav>{few()}</nav>", lambda: f"<div{named('menu', 'nav', 'topbar')}>{few()}</div>", lambda: f"<div{named('menu', 'navbar', 'nav', 'breadcrumb', 'navigation')}>{links()}</div>",
            lambda: f"<div{named('ad', 'ads', 'advert', 'advertisement', 'sponsored', 'promo', 'banner')}>{rng.choice((blurb, lambda: words(3, 12)))()}</div>",
            lambda: f"<aside{rng.choice(('', named('sidebar', 'widget')))}><h3>{words(1, 4)}</h3>{rng.choice((links(), f'<p>{blurb()}</p>'))}</aside>",
            lambda: f"<div{named('sidebar', 'related', 'widget', 'recommended')}><h3>{words(1, 3)}</h3><p>{blurb()}</p>{links()}</div>",
            lambda: f"<div{named('cookie', 'cookie-notice', 'consent', 'notice', 'gdpr', 'popup', 'newsletter', 'alert')}><p>{blurb()}</p><button>{words(1, 2)}</button></div>",
            lambda: f"<form action=x><label>{words(1, 4)}</label><input name=q><p>{blurb()}</p><button>{words(1, 2)}</button></form>",
            lambda: f"<div{named('share', 'social', 'tags')}>{links()}</div>",
        ))()

    def comments() -> str:
        each = lambda: f"<div{named('comment', 'reply', 'comment-body')}><p>{text()}</p></div>"
        tag = rng.choice(("section", "div", "ol"))
        return f"<{tag}{named('comments', 'comment-list', 'responses', 'discussion')} data-main=0><h3>{words(1, 3)}</h3>{''.join(each() for _ in range(rng.randint(1, 6)))}</{tag}>"

    apart = lambda part: part.replace(">", " data-main=0>", 1)
    if rng.random() < 0.25:  # a note of a sentence or two
        inner = f"<h1>{words(1, 6)}</h1>" * (rng.random() < 0.4) + rng.choice((f"<p>{blurb()}</p>", f"<p>{blurb()}</p><p>{blurb()}</p>", blurb()))
    else:
        inner = f"<h1>{words(2, 14)}</h1>" * (rng.random() < 0.8) + prose()
        if rng.random() < 0.3:
            inner += apart(beside()) + prose()
        if rng.random() < 0.2:
            inner += comments()
    main = rng.choice((
        lambda: f"<article data-main=1>{inner}</article>", lambda: f"<article data-main=1>{inner}</article>", lambda: f"<main data-main=1>{inner}</main>",
        lambda: f"<main><article data-main=1>{inner}</article></main>",
        lambda: f"<div{named('content', 'post', 'entry', 'article', 'story', 'main', 'post-body', 'article-body', 'text')} data-main=1>{inner}</div>",
        lambda: f"<div><section data-main=1>{inner}</section></div>",
        lambda: f"<div{rng.choice(('', named('wrap', 'wrapper', 'page', 'container', 'outer', word())))} data-main=1>{inner}</div>",
    ))()
    head = f"<header><a href=/>{words(1, 3)}</a><p>{words(2, 9)}</p></header>" * (rng.random() < 0.5)
    foot = rng.choice((
        f"<footer>&copy; {words(1, 3)} &middot; {blurb()}</footer>", f"<footer>{rng.choice(('', '&copy; '))}{words(1, 3)}</footer>",
        f"<footer><p>{words(1, 9)}</p></footer>", f"<div{named('footer', 'copyright', 'legal')}>{blurb()}</div>", "",
    ))
    before, after = ("".join(beside() for _ in range(rng.choice((0, 0, 1, 1, 2, 3)))) for _ in range(2))
    said = comments() if rng.random() < 0.3 else ""
    body = f"{head}{before}{main}{said}{after}{foot}"
    kind = rng.random()
    if kind < 0.25:  # a page without its outer elements
        return body
    start = f"<!DOCTYPE html><html><head><title>{words(2, 9)}</title><style>p{{margin:0}}</style></head>"
    if kind < 0.4:  # one container, or the body itself, holds the text and all that stands around it
        around = [apart(part) if part else "" for part in (head, beside() if before else "", beside() if after else "", foot)]
        held = f"{around[0]}{around[1]}{inner}{said}{around[2]}{around[3]}"
        return f"{start}<body data-main=1>{held}</body></html>" if kind < 0.32 else f"{start}<body><div{named('wrap', 'page', 'container')} data-main=1>{held}</div></body></html>"
    return f"{start}<body>{body}</body></html>"


@lru_cache(maxsize=4)
def trained_model(pages: int = 500, rounds: int = 4, seed: int = 11) -> TreeModel:
    """A model fitted to ``pages`` invented labelled pages; the same arguments give the same model."""
    rng, model = random.Random(seed), TreeModel()
    data = [(nodes, node_features(nodes)) for nodes in (read_page(labelled_page(rng)) for _ in range(pages))]
    for turn in range(rounds):
        for nodes, features in data:
            model.learn(nodes, features, 0.1 / (1 + turn))
    return model


def main_nodes(nodes: list[Node], model: TreeModel, doubt: float = DOUBT) -> list[bool]:
    """Which nodes belong to the main text.

    Few pages have none, so where no text is more likely main than not, the likeliest
    block is taken as given, if its chance is above ``doubt``, and the others are judged anew.
    """
    features = node_features(nodes)
    found, _ = model.marginals(nodes, features)
    filled = [i for i, n in enumerate(nodes) if any(t.strip() for _, t in n.pieces)]
    if filled and max(found[i] for i in filled) <= 0.5:
        best = max(filled, key=found.__getitem__)
        if found[best] > doubt:
            features[best] = [*features[best], GIVEN]
            found, _ = model.marginals(nodes, features)
    return [p > 0.5 for p in found]


def main_text(html: str, model: TreeModel) -> str:
    """The page's main text: blocks in page order, joined by one space."""
    nodes = read_page(html)
    blocks: dict[int, list[str]] = {}
    for node, kept in zip(nodes, main_nodes(nodes, model)):
        if kept:
            for place, text in node.pieces:
                blocks.setdefault(place, []).append(text)
    return " ".join(filter(None, (" ".join("".join(b).split()) for _, b in sorted(blocks.items()))))


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id`` and ``text`` of every row; null and empty pages have an empty text.  Repeated rows are read each."""
    model = trained_model()
    narrow = pages.select(F.col(id_col).cast("long").alias("id"), F.col(html_col).cast("string").alias("html"), "url")
    of = lambda batch: {"id": batch["id"], "url": batch["url"], "text": [main_text(h.as_py() or "", model) for h in batch["html"]]}
    return by_batch(narrow, of, "id long, url string, text string")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's main text and its length in characters."""
    found = extract(table(spark, folder, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))

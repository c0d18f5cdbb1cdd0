"""The main text of web pages, found by a tree-structured graphical model.

Every block element of a page is a node that is either main text or not.  Its
tag, its names, and the length, links and punctuation of its own text speak for
one or the other, and so do its parent and children, as an article's parts
mostly belong together.  Messages passed from the leaves up and from the root
down (sum-product) give the exact probability of each node under all of these.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import partial
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled_pages import LABELLED_PAGES

BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is never text of the page; what a head holds besides them is text, as its tags may be left out.
HIDDEN = set("script style noscript template title svg math iframe object audio video canvas select button textarea datalist".split())
#: Of these, the ones that no end tag but their own can end.
SEALED = set("script style noscript template title iframe object select textarea".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ROW, _PARTS = {"caption", "tr", "td", "th"}, {"thead", "tbody", "tfoot"}
#: Elements that a start tag of the same group closes, within the container named.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"caption", "td", "th"}, {"tr", "table"}),
            "th": ({"caption", "td", "th"}, {"tr", "table"}), "tr": (_ROW, {"table", *_PARTS}), **dict.fromkeys(_PARTS, (_ROW | _PARTS, {"table"})),
            "rt": ({"rt", "rp"}, {"ruby"}), "rp": ({"rt", "rp"}, {"ruby"})}
#: Parts of class names and ids that tell what a container is for.
ASIDE_NAMES = re.compile(
    r"(^|[^a-z])(ads?|advert\w*|aside|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|form|header|login|masthead|menu|modal|nav\w*|newsletter|notices?|pager|"
    r"pagination|popup|promo\w*|recommend\w*|related|repl(y|ies)|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|tags|toolbar|topbar|widget)([^a-z]|$)")
MAIN_NAMES = re.compile(r"(^|[^a-z])(article|body|content|entry|main|post|story|text)([^a-z]|$)")


class Page(HTMLParser):
    """A page's block elements and their texts, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [{"tag": "page", "names": "", "parent": -1, "marks": ()}]
        self.texts: list[tuple[int, list[str], list[int]]] = []  # node, pieces, characters within links
        self.open: list[tuple[str, int | None]] = [("page", 0)]  # tag and node; no node: hidden
        self.links = 0
        self.feed(html)
        self.close()

    def end_implied(self, tag):
        """Close the elements whose end tags may be left out before ``tag``."""
        if tag in BLOCKS or tag == "hr":
            for depth in range(len(self.open) - 1, 0, -1):
                if (name := self.open[depth][0]) == "p":
                    del self.open[depth:]
                if name in BLOCKS or name in HIDDEN:
                    break
        if tag in SIBLINGS:
            (same, within), last = SIBLINGS[tag], None
            for depth in range(len(self.open) - 1, 0, -1):
                if (name := self.open[depth][0]) in same:
                    last = depth
                elif name in within or name in HIDDEN:
                    break
            if last:
                del self.open[last:]

    def handle_starttag(self, tag, attrs):
        if tag == "body" and not any(name in ("body", "template") for name, _ in self.open):
            del self.open[1:]  # what stands before it may have been left open
        self.end_implied(tag)
        if tag in VOID or tag in ("html", "head"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        names, node = dict(attrs), self.open[-1][1]
        if node is None or tag in HIDDEN or ("hidden" in names and tag != "body"):  # a hidden body waits for a script to show it
            self.open.append((tag, None))
        elif tag == "a":
            self.links = 1
        elif tag == "ruby":
            self.open.append((tag, node))
        elif tag in BLOCKS:
            self.links = 0
            self.nodes.append({"tag": tag, "names": f"{names.get('class') or ''} {names.get('id') or ''}".lower(), "parent": node,
                               "marks": [k for k in names if k.startswith("data-")]})
            self.open.append((tag, len(self.nodes) - 1))

    def handle_startendtag(self, tag, attrs):
        depth = len(self.open)
        self.handle_starttag(tag, attrs)
        if len(self.open) > depth and any(name in ("svg", "math") for name, _ in self.open):  # elsewhere the slash means nothing
            self.open.pop()

    def handle_endtag(self, tag):
        if tag == "head" and self.open[-1][0] == "title":
            self.open.pop()
        for depth in range(len(self.open) - 1, 0, -1):
            if (name := self.open[depth][0]) == tag:
                del self.open[depth:]
                return
            if name in SEALED:
                return
        if tag == "a":
            self.links = 0

    def handle_data(self, data):
        node = self.open[-1][1]
        if node is None:
            return
        if not self.texts or self.texts[-1][0] != node:
            self.texts.append((node, [], [0]))
        self.texts[-1][1].append(data)
        self.texts[-1][2][0] += len(data) * self.links

    def blocks(self) -> list[tuple[int, str, int]]:
        """Node, text with single spaces, and characters within links, for each stretch of text."""
        spaced = ((node, " ".join("".join(pieces).split()), links[0]) for node, pieces, links in self.texts)
        return [b for b in spaced if b[1]]


def features(page: Page, blocks: list[tuple[int, str, int]]) -> list[list[str]]:
    """What speaks for or against each node."""
    own = {}
    for node, text, links in blocks:
        length, linked, last = own.get(node, (0, 0, ""))
        own[node] = (length + len(text), linked + links, text[-1])
    found = []
    for i, node in enumerate(page.nodes):
        said = [f"tag {node['tag']}"]
        names = f"{node['tag']} {node['names']}"
        said += ["named aside"] if ASIDE_NAMES.search(names) else ["named main"] if MAIN_NAMES.search(node["names"]) else []
        if i in own:
            length, linked, last = own[i]
            said.append("linked" if 2 * linked > length else f"{'sentence' if last in '.!?…”»' else 'text'} {'long' if length > 150 else 'short'}")
        found.append(said)
    return found


def is_frame(node: dict) -> bool:
    """Whether an element only holds a page's parts together, and so says little about what they are."""
    return node["tag"] in ("page", "body", "div", "center") and not ASIDE_NAMES.search(node["names"])


class Model:
    """Log-odds of features, and of a node's state given its parent's, counted on labelled pages."""

    def __init__(self, pages: list[str], prior: float = 0.1):
        seen, totals, steps = (Counter(), Counter()), [0, 0], Counter()
        for html in pages:
            page = Page(html)
            state = []
            for node in page.nodes:
                inherited = state[node["parent"]] if node["parent"] >= 0 else 0
                state.append(1 if "data-main" in node["marks"] else 0 if "data-not" in node["marks"] else inherited)
                if node["parent"] >= 0:
                    steps[is_frame(page.nodes[node["parent"]]), inherited, state[-1]] += 1
            for said, s in zip(features(page, page.blocks()), state, strict=True):
                seen[s].update(said)
                totals[s] += 1
        self.weights = {f: math.log((seen[1][f] + prior) / (totals[1] + 2 * prior)) - math.log((seen[0][f] + prior) / (totals[0] + 2 * prior)) for f in seen[0] | seen[1]}
        #: By whether the parent is a frame: chances of (parent, child) to be (not, not), (not, main), (main, not), (main, main).
        self.steps = {frame: [(steps[frame, p, s] + prior) / (steps[frame, p, 0] + steps[frame, p, 1] + 2 * prior) for p in (0, 1) for s in (0, 1)]
                      for frame in (False, True)}

    def marginals(self, page: Page, said: list[list[str]]) -> list[float]:
        """Probability of each node to be main text (nodes stand after their parents)."""
        n = len(page.nodes)
        steps = [self.steps[is_frame(page.nodes[max(0, node["parent"])])] for node in page.nodes]
        odds = [math.exp(max(-30.0, min(30.0, sum(self.weights.get(f, 0.0) for f in fs)))) for fs in said]
        below, up = odds[:], [1.0] * n  # odds from the node and all below it; message to the parent
        for i in range(n - 1, 0, -1):
            stay0, enter, leave, stay1 = steps[i]
            up[i] = (leave + stay1 * below[i]) / (stay0 + enter * below[i])
            parent = page.nodes[i]["parent"]
            below[parent] = min(1e100, max(1e-100, below[parent] * up[i]))
        all_ = below[:]
        all_[0] = 0.0  # the page itself isn't main text
        for i in range(1, n):
            stay0, enter, leave, stay1 = steps[i]
            above = all_[page.nodes[i]["parent"]] / up[i]  # without what this node said
            all_[i] = below[i] * (enter + stay1 * above) / (stay0 + leave * above)
        return [x / (1 + x) for x in all_]


def main_text(model: Model, html: str) -> str:
    """The blocks that are more likely main text than not, joined by spaces."""
    page = Page(html)
    blocks = page.blocks()
    likely = model.marginals(page, features(page, blocks))
    return " ".join(text for node, text, _ in blocks if likely[node] > 0.5)


def _extract(batches, columns: list[str], labelled: list[str]):
    model = Model(labelled)
    for batch in batches:
        texts = [main_text(model, html.as_py() or "") for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.string())], names=[*columns, "text"])


def extract_main_text(pages: DataFrame, labelled: list[str] = LABELLED_PAGES) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page, one row per row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  ``labelled`` are the pages to train on, marked as in
    ``labelled_pages``.  The text is empty where html is null or holds none.
    """
    columns = ["page_id", "url"]
    schema = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in columns) + ", text string"
    return pages.select(*columns, F.col("html").cast("string").alias("html")).mapInArrow(partial(_extract, columns=columns, labelled=labelled), schema)


def pages_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length."""
    found = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))

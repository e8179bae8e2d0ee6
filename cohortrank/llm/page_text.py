"""Main text of web pages from a tree-structured graphical model.

Each block element of a page is a node that is either main text or not. What is seen of a
node (its tag, the words in its class and id, how much text it has and how much of it is
links) speaks for one or the other, and so do its parent and children. Messages pass from the
leaves to the root and back, which gives every node its exact probability. The potentials are
smoothed counts from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortrank.llm.labelled_pages import LONG, PAGES, SHORT, layouts
from cohortrank.plans.common import read_table

BLOCKS = frozenset(
    "address article aside blockquote body button dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header html label legend li main menu nav ol option p pre search section select summary table tbody td textarea tfoot th thead tr ul".split()
)
UNSEEN = frozenset("head iframe math noscript object script style svg template title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end when another of their kind begins beside them.
ENDED_BY_NEXT = {"p": BLOCKS - {"button", "label", "option"}, "li": {"li"}, "option": {"option"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
SMOOTHING = 0.5
#: How often each whole page is learnt from beside the many plain layouts.
PAGE_WEIGHT = 4


class Page(HTMLParser):
    """Block elements in page order, and the runs of text between block borders with their elements."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.labels = [-1], ["page"], [()], [0]
        self.text_length, self.link_length = [0], [0]
        self.runs: list[tuple[int, list[str]]] = []
        self.at, self.links, self.unseen = 0, 0, []
        self._border()
        self.feed(html)
        self.close()

    def _border(self) -> None:
        self.runs.append((self.at, []))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in UNSEEN:
            self.unseen.append(tag)
        elif tag in ("br", "hr"):
            self._border()
        elif tag == "body" or self.unseen == ["head"] and tag in BLOCKS:
            self.unseen.clear()
        if self.unseen or tag in VOID:
            return
        self.links += tag == "a"
        if tag not in BLOCKS:
            return
        if tag in ENDED_BY_NEXT.get(self.tags[self.at], ()):
            self.at = self.parents[self.at]
        values = dict(attrs)
        names = " ".join(values.get(k) or "" for k in ("class", "id", "role"))
        self.parents.append(self.at)
        self.tags.append(tag)
        self.names.append(tuple(set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))))
        self.labels.append(int(values.get("main") or self.labels[self.at]) if values.get("main") in (None, "0", "1") else 0)
        self.text_length.append(0)
        self.link_length.append(0)
        self.at = len(self.tags) - 1
        self.links = 0
        self._border()

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[self.unseen.index(tag) :]
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            node = self.at
            while node > 0 and self.tags[node] != tag:
                node = self.parents[node]
            if node > 0:
                self.at = self.parents[node]
                self._border()

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.runs[-1][1].append(data)
            length = len(data.strip())
            self.text_length[self.at] += length
            self.link_length[self.at] += length * (self.links > 0)

    def features(self, node: int) -> list[str]:
        length = self.text_length[node]
        linked = 2 * self.link_length[node] > length
        parent = self.parents[node]
        # Text right below the body or an element without a telling name has little else to speak for it.
        place = f"place {self.tags[parent]} {bool(self.names[node])} {length > 30} {linked}"
        names = [f"name {x}" for x in self.names[node]] + [f"below {x}" for x in self.names[parent]]
        return [f"tag {self.tags[node]}", f"length {sum(length > x for x in (0, 30, 100))} {linked}", place, *names]


def learn(pages: list[str]) -> tuple[dict[str, tuple[float, float]], list[list[float]]]:
    """Node potentials by feature, and the chance of each label of a child given its parent's."""
    seen, nodes, pairs = (Counter(), Counter()), Counter(), Counter()
    for html in pages:
        page = Page(html)
        for node in range(1, len(page.tags)):
            label = page.labels[node]
            nodes[label] += 1
            pairs[page.labels[page.parents[node]], label] += 1
            seen[label].update(page.features(node))
    known = seen[0].keys() | seen[1].keys()
    potentials = {f: tuple((seen[y][f] + SMOOTHING) / (nodes[y] + 2 * SMOOTHING) for y in (0, 1)) for f in known}
    step = [[(pairs[a, b] + SMOOTHING) / (pairs[a, 0] + pairs[a, 1] + 2 * SMOOTHING) for b in (0, 1)] for a in (0, 1)]
    return potentials, step


def marginals(parents: list[int], own: list[tuple[float, float]], step: list[list[float]]) -> list[float]:
    """For each node of a tree, parents first, the probability of label 1."""
    n = len(parents)
    below = [list(x) for x in own]
    message = [(1.0, 1.0)] * n
    for i in range(n - 1, 0, -1):
        b0, b1 = below[i]
        m0, m1 = step[0][0] * b0 + step[0][1] * b1, step[1][0] * b0 + step[1][1] * b1
        total = m0 + m1
        message[i] = (m0 / total, m1 / total)
        up = below[parents[i]]
        up[0] *= message[i][0]
        up[1] *= message[i][1]
        total = up[0] + up[1]
        up[0] /= total
        up[1] /= total
    belief = [tuple(below[0])] + [(0.0, 0.0)] * (n - 1)
    for i in range(1, n):
        p0, p1 = belief[parents[i]][0] / message[i][0], belief[parents[i]][1] / message[i][1]
        b0 = below[i][0] * (step[0][0] * p0 + step[1][0] * p1)
        b1 = below[i][1] * (step[0][1] * p0 + step[1][1] * p1)
        belief[i] = (b0 / (b0 + b1), b1 / (b0 + b1))
    return [b[1] for b in belief]


def main_text(html: str, model: tuple[dict[str, tuple[float, float]], list[list[float]]]) -> str:
    """The page's main text: blocks with single spaces inside, joined by one space."""
    potentials, step = model
    page = Page(html)
    own = [(1.0, 1e-6)]
    for node in range(1, len(page.tags)):
        a = b = 1.0
        for feature in page.features(node):
            x, y = potentials.get(feature, (1.0, 1.0))
            a, b = a * x, b * y
        own.append((a / (a + b), b / (a + b)))
    chance = marginals(page.parents, own, step)
    blocks = (" ".join("".join(text).split()) for node, text in page.runs if chance[node] > 0.5 and text)
    return " ".join(block for block in blocks if block)


def made_up_pages() -> list[str]:
    """The labelled pages that the model is learnt from if no others are given."""
    return [p.replace("~", SHORT).replace("¶", LONG) for p in [*PAGES * PAGE_WEIGHT, *layouts()]]


def extracted(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``row, text`` for every row of ``pages(row, html)``.

    A null or empty page, one that is not HTML, and one without main text have an empty text.
    """
    model = learn(labelled or made_up_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", model) for html in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    row = pages.schema["row"].dataType.simpleString()
    return pages.select("row", "html").mapInArrow(extract, f"row {row}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    pages = read_table(spark, data_dir, "pages").select(F.struct("page_id", "url").alias("row"), "html")
    return extracted(pages).select("row.page_id", "row.url", "text", F.length("text").cast("bigint").alias("n_chars"))

"""Main text of web pages: a minimum cut separates the article's blocks from the page's furniture."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.quality import logistic
from bourse.llm.storage import sampled_texts
from bourse.llm.text import bounded

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(/?)([a-zA-Z][^\s/<>]*)|<[!?]", re.S)
TAG_END = re.compile(r"[>\"']")
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "canvas", "object"}
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
BESIDE_OTHERS = {*CLOSES_ITSELF, "h1", "h2", "h3", "h4", "h5", "h6"}
FURNITURE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", *RAW}
FURNITURE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
                   "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu",
                   "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pagination", "popup", "promo",
                   "recommended", "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor",
                   "sponsored", "subscribe", "toolbar", "widget", "contentinfo", "complementary", "search"}
ARTICLE_TAGS = {"article", "main"}
ARTICLE_NAMES = {"article", "content", "entry", "main", "post", "story"}
BESIDE = {"has", "with", "no", "without", "hide", "show"}
REGION_COST = 4.0
NEIGHBOUR, SIBLING = 0.5, 1.0
LEAST = 1e-9
SAMPLE_PAGES = 500
SAMPLE_HTML_BYTES = 200_000


@dataclass
class Block:
    """Text between two block-level tags, its innermost block element, and what region of the page it lies in."""

    text: str
    linked: int
    parent: int
    region: int

    def features(self) -> list[float]:
        n = len(self.text)
        return [np.log1p(n), self.linked / max(1, n), min(3, sum(map(self.text.count, ".!?;,"))) / 3]


def region_of(tag: str, attributes: str, outer: int) -> int:
    """1 inside an article, -1 inside furniture, 0 elsewhere; the innermost sign counts.

    Only ``main`` and ``article`` leave furniture, the latter for no region, since
    teasers are articles too, and neither if its own names say furniture.  A name
    such as ``has-sidebar`` tells what lies beside or inside, not what the element is.
    """
    if tag in FURNITURE_TAGS or (tag == "header" and not outer) or (outer < 0 and tag not in ARTICLE_TAGS):
        return -1
    if tag in ("html", "body"):
        return outer
    words = [re.split(r"[^a-z]+", name) for m in NAMED.findall(attributes) for name in "".join(m).lower().split()]
    names = {w for name in words if name[0] not in BESIDE for w in name}
    if outer < 0:
        return -1 if names & FURNITURE_NAMES else int(tag == "main")
    if names & FURNITURE_NAMES and tag not in ARTICLE_TAGS and not (outer and "header" in names):
        return -1
    return 1 if tag in ARTICLE_TAGS or names & ARTICLE_NAMES else outer


def tag_ends(page: str) -> tuple[list[int], list[int]]:
    """Places of all ``>`` and quotes, and where a tag whose name ends before each of them closes.

    A quoted ``>`` closes nothing; -1 stands for a tag that never closes.  Worked out
    from the end of the page, so that many unclosed tags cost no more than others.
    """
    places = [m.start() for m in TAG_END.finditer(page)]
    ends, following = [-1] * (len(places) + 1), {}
    for i in range(len(places) - 1, -1, -1):
        sign = page[places[i]]
        ends[i] = places[i] if sign == ">" else ends[following.get(sign, len(places) - 1) + 1]
        following[sign] = i
    return places, ends


@dataclass
class Element:
    """An open element, the region it lies in, the innermost block-level element around its text, and that one's holder."""

    tag: str
    region: int
    block: int = 0
    holder: int = 0


def blocks_of(page: str) -> list[Block]:
    """The page's text blocks in order; unclosed and stray tags are taken as browsers do, roughly."""
    out: list[Block] = []
    stack, opened = [Element("", 0)], Counter[str]()
    parts: list[str] = []
    linked = at = text_from = serial = 0
    places, ends = tag_ends(page)
    last_end = page.rfind(">")

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, linked, stack[-1].holder, stack[-1].region))
        parts.clear()
        linked = 0

    def close() -> None:
        opened[stack.pop().tag] -= 1

    while m := MARKUP.search(page, at):
        at = m.end()
        if m[2] or at - m.start() == 2:
            end = ends[bisect_left(places, at)] if m[2] else page.find(">", at) if at <= last_end else -1
            if end < 0:
                continue
            attributes, at = page[at:end], end + 1
        parts.append(page[text_from: m.start()])
        linked += (m.start() - text_from) * (opened["a"] > 0)
        text_from = at
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            flush()
        if m[1]:
            while opened[tag]:
                last = stack[-1].tag
                close()
                if last == tag:
                    break
        elif tag not in VOID and not attributes.endswith("/"):
            if tag not in INLINE:
                while len(stack) > 1 and (stack[-1].tag in INLINE or stack[-1].tag == "p" or stack[-1].tag == tag in CLOSES_ITSELF):
                    close()
            serial += 1
            above = stack[-1]
            block = above.block if tag in INLINE else serial
            holder = above.holder if tag in INLINE else above.block if tag in BESIDE_OTHERS else serial
            stack.append(Element(tag, region_of(tag, attributes, above.region), block, holder))
            opened[tag] += 1
            if tag in RAW:
                end = RAW_END[tag].search(page, at)
                text_from = at = end.start() if end else len(page)
    parts.append(page[text_from:])
    flush()
    return out


def source_side(costs: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """The minimum cut by blocking flows: which nodes stay with the source.

    A positive cost is the capacity from the source to the node, a negative one
    that from the node to the sink; links carry their capacity both ways.  Each round
    fills all shortest paths at once, so long pages need few more rounds than short ones.
    """
    n = len(costs)
    spare, demand = [max(c, 0.0) for c in costs], [max(-c, 0.0) for c in costs]
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, c in links:
        room[a][b] = room[a].get(b, 0.0) + c
        room[b][a] = room[b].get(a, 0.0) + c
    while True:
        level = [0 if s > LEAST else -1 for s in spare]
        reached = [i for i in range(n) if not level[i]]
        depth, found = 0, any(demand[i] > LEAST for i in reached)
        layer = reached
        while layer and not found:
            depth, above, layer = depth + 1, layer, []
            for a in above:
                for b, c in room[a].items():
                    if c > LEAST and level[b] < 0:
                        level[b] = depth
                        layer.append(b)
                        found = found or demand[b] > LEAST
        if not found:
            return [k >= 0 for k in level]
        ways, tried = [list(r) for r in room], [0] * n
        for start in reached:
            path = [start]
            while path and spare[start] > LEAST:
                a = path[-1]
                if level[a] == depth and demand[a] > LEAST:
                    steps = list(zip(path, path[1:], strict=False))
                    flow = min(spare[start], demand[a], *[room[x][y] for x, y in steps])
                    spare[start] -= flow
                    demand[a] -= flow
                    for x, y in steps:
                        room[x][y] -= flow
                        room[y][x] += flow
                    full = next((k for k, (x, y) in enumerate(steps) if room[x][y] <= LEAST), len(steps))
                    del path[full + 1:]
                    continue
                if tried[a] == len(ways[a]) or level[a] == depth:
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                    continue
                b = ways[a][tried[a]]
                if level[b] == level[a] + 1 and room[a][b] > LEAST:
                    path.append(b)
                else:
                    tried[a] += 1


def main_text(page: str, weights: np.ndarray) -> str:
    """The blocks on the content side of the cut, joined by one space."""
    blocks = blocks_of(page)
    if not blocks:
        return ""
    scores = np.clip(np.array([b.features() for b in blocks]) @ weights[:-1] + weights[-1], -3, 3)
    costs = [REGION_COST * b.region + s for b, s in zip(blocks, scores.tolist(), strict=True)]
    links, last = [], {}
    for i, b in enumerate(blocks):
        if i:
            links.append((i - 1, i, NEIGHBOUR))
        if b.parent in last:
            links.append((last[b.parent], i, SIBLING))
        last[b.parent] = i
    if min(costs) > 0 or max(costs) <= 0:
        kept = [c > 0 for c in costs]
    else:
        kept = source_side(costs, links)
    return " ".join(b.text for b, k in zip(blocks, kept, strict=True) if k)


def fit_block_weights(pages: list[str]) -> np.ndarray:
    """Weights of a block's length, link share and punctuation, learnt from blocks whose region the markup names."""
    known = [b for p in pages for b in blocks_of(p) if b.region]
    labels = np.array([b.region > 0 for b in known], float)
    if len(set(labels.tolist())) < 2:
        return np.array([1.0, -4.0, 1.0, -3.0])
    x, weights = np.array([b.features() for b in known]), []
    for column in x.T:
        weights.append(logistic(column, labels))
    return np.array([w for w, _ in weights] + [sum(b for _, b in weights)]) / len(weights)


def extracted(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page's whole ``html``.

    Each text block pays to be called furniture or content: by the region that tags
    and class names put it in, which its neighbours can outweigh, and by a classifier of its length, links and
    punctuation, learnt from at most ``sample_pages`` pages of up to
    ``SAMPLE_HTML_BYTES`` bytes (smallest hashes first).  Neighbouring blocks and
    siblings pay to be told apart.  The cheapest labelling is a minimum cut.  NULL,
    empty and purely decorative pages give an empty text.
    """
    weights = fit_block_weights(sampled_texts(pages.where(F.octet_length("html") <= SAMPLE_HTML_BYTES), "html", sample_pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            texts = [main_text(p or "", weights) for p in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")

"""Main text of web pages by the density of text among tags.

The standard library's parser streams tags and text. Every block, as a browser
would draw it on a line of its own, gets a ratio of text to tags; the ratios are
smoothed along the page and split at a threshold into content and the rest. The
smallest section that holds all content and the headings before it is the article,
and its blocks are the text. An <article> or <main> element need only hold most of it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpulse.llm.words import portions

BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section "
                   "summary table tbody tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER = frozenset("aside button canvas datalist dialog footer form head iframe menu nav noscript object script select "
                  "style svg template textarea title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that a new one of the same set ends, unless the container stands between them.
ENDED_BY_NEXT = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
                 "th": ("tr", "table"), "option": ("select",)}
BESIDES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|sidebar|widget|comments?|respond|disqus\w*|cookies?|consent|"
    r"gdpr|notices?|popup|modal|overlay|newsletter|subscribe|signup|menu|nav|navbar|navigation|breadcrumbs?|footer|"
    r"share|sharing|social|related|recommended|pagination|pager|toolbar|skip)(?:$|[\s_-])", re.I)
HEAD_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead|banner|topbar)(?:$|[\s_-])", re.I)
BESIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: Elements that can be the article, and those that say so.
SECTIONS, MARKED = frozenset("html body main article section div center".split()), ("article", "main")
#: Width of the smoothing in blocks, and the share of the content that an element that says so must hold.
SIGMA, MOST = 1.0, 0.8


class PageParser(HTMLParser):
    """Collects blocks: text, its ratio to tags, container, whether it stands beside the article, and level if a heading."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, beside the article, container
        self.times_open: Counter[str] = Counter()
        self.parents, self.kinds = [0], [""]
        self.blocks: list[tuple[str, int, int, bool, int]] = []
        self.text: list[str] = []
        self.tags = self.linked = 0
        self.in_link, self.heading = False, 0

    def end_block(self) -> None:
        words = " ".join("".join(self.text).split()) if self.text else ""
        if words:
            _, beside, container = self.open[-1]
            self.blocks.append((words, max(len(words) - self.linked, 0) // (1 + self.tags), container, beside, self.heading))
        self.text.clear()
        self.tags = self.linked = 0

    def end_open(self, tag: str, *until: str) -> None:
        if not self.times_open[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.times_open.subtract(name for name, _, _ in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in until:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.end_open("p", *(BLOCKS - {"p"}))
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        if tag in ENDED_BY_NEXT:
            self.end_open(tag, *ENDED_BY_NEXT[tag])
        _, beside, container = self.open[-1]
        if not beside:
            beside = tag in NEVER or bool(attrs) and self.named_beside(tag, attrs) or tag == "header" and not self.in_article()
        if tag in BLOCKS and tag != "p":
            self.parents.append(container)
            self.kinds.append(tag)
            container = len(self.parents) - 1
        self.open.append((tag, beside, container))
        self.times_open[tag] += 1
        self.in_link |= tag == "a"
        if tag in HEADINGS:
            self.heading = int(tag[1])

    def in_article(self) -> bool:
        return bool(self.times_open["article"] or self.times_open["main"])

    def named_beside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", "main", "article"):
            return tag == "article" and any(k in ("class", "id") and BESIDES.search(v or "") for k, v in attrs)
        for name, value in attrs:
            value = value or ""
            if name in ("class", "id") and (BESIDES.search(value) or HEAD_NAMES.search(value) and not self.in_article()):
                return True
            if (name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and HIDDEN.search(value)
                    or name == "role" and value.lower() in BESIDE_ROLES):
                return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.end_open(tag)
        if tag == "a":
            self.in_link = False
        elif tag in HEADINGS:
            self.heading = 0

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)
            self.linked += len(data) * self.in_link


def dense(ratios: np.ndarray) -> np.ndarray:
    """Which smoothed ratios belong to the upper of two clusters."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-reach ** 2 / (2 * SIGMA ** 2))
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), mode="valid")
    threshold = smooth.mean()
    for _ in range(20):
        above = smooth >= threshold
        if above.all():
            break
        moved = (smooth[above].mean() + smooth[~above].mean()) / 2
        if abs(moved - threshold) < 1e-6:
            break
        threshold = moved
    return smooth >= threshold


def main_text(html: str | None) -> str:
    """Blocks of the article, joined by line ends; empty if there is none."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = [block for block in parser.blocks if not block[3]]
    if not blocks:
        return ""
    content = dense(np.array([block[1] for block in blocks], float))
    last = np.flatnonzero(content)[-1]
    held, headlines, headings = np.zeros((3, len(parser.parents)), int)
    for i, ((text, _, container, _, heading), is_content) in enumerate(zip(blocks, content)):
        held[container] += len(text) * is_content
        headlines[container] += heading == 1
        headings[container] += heading > 0 and i < last
    marked, most = np.zeros(len(held), bool), MOST * held.sum()
    for i in range(len(held) - 1, 0, -1):  # containers come after those around them
        marked[i] |= parser.kinds[i] in MARKED and held[i] >= most
        for sums in (held, headlines, headings, marked):
            sums[parser.parents[i]] += sums[i]
    article, inside = 0, {0}
    for i in range(1, len(held)):
        if (parser.parents[i] == article and parser.kinds[article] not in MARKED and parser.kinds[i] in SECTIONS
                and (marked[i] and headlines[i] == headlines[article]
                     or not marked[article] and held[i] == held[0] and headings[i] == headings[article])):
            article, inside = i, {i}
        elif parser.parents[i] in inside:
            inside.add(i)
    return "\n".join(text for text, _, container, _, _ in blocks if container in inside)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of `pages` (page_id, url, html).

    A null or empty page has an empty text. Other columns are ignored; repeated
    rows are extracted each time.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, f"page_id {kind}, url string, text string, n_chars long")

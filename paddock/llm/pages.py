"""The main text of web pages.

The standard library's parser streams over a page once and cuts it into blocks. Elements that
never hold the article (navigation, adverts and so on, by tag, role or class name) are left
out, unless it turns out that one of them is wrapped around the article. A page's only ``article`` element is its
article, however short. Other pages may still mix article and page furniture. Furniture has
little text for its tags, so each block gets its ratio of text to tags, a Gaussian window
smooths the ratios along the page, and a threshold splits off the dense regions. The
article is the innermost ``article`` or ``main`` that holds nearly all of the dense text; all
its blocks are returned, so short paragraphs and headings inside it stay. On pages without
such an element it is the innermost container with every dense block, and the headings and
short texts next to it belong to it, up to the first block of links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
UNREAD = frozenset(
    "applet audio button canvas datalist head iframe map noscript object script select style svg template textarea title video".split()
)
#: Elements around page furniture.
FURNITURE = frozenset("aside dialog footer form menu nav".split())
#: Values of ``role`` that mark such elements.
FURNITURE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
#: Words in ``class`` and ``id`` that mark such elements. Ids made from titles hold them by
#: chance, as in ``related-work``, so inside an article a longer name is only a hint.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments consent cookie "
    "cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget widgets".split()
)
#: Those of them that mark what readers wrote, which can be longer than the article.
COMMENT_NAMES = frozenset("comment commentlist comments disqus replies respond".split())
#: Elements that can be the article, if the page has no ``article`` or ``main`` around it.
CONTAINERS = frozenset("div section table td".split())
ROOTS = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An open element of the first kind ends where one of the second begins.
_ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

_NAME = re.compile(r"[a-z]+")
_CUT_TAG = re.compile(r"<(?:[A-Za-z/!?][^<>]*)?\Z")


def _furniture_words(attrs: dict[str, str | None], *names: str) -> set[str]:
    return FURNITURE_NAMES.intersection(word for name in names for word in _NAME.findall((attrs.get(name) or "").lower()))


class _Blocks(HTMLParser):
    """Collects ``(text, tags, path of open elements)`` for each block, and which are mostly links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.hidden = 0  # depth from which on nothing is read; 0 for none
        self.names = [""]  # by number, in the order in which elements open
        self.doubtful: set[int] = set()  # elements to leave out if they have little text for their tags
        self.furniture: dict[int, bool] = {}  # elements to leave out, and whether that is sure
        self.blocks: list[tuple[str, int, tuple[int, ...]]] = []
        self.links: list[bool] = []
        self.text: list[str] = []
        self.linked = 0  # characters of the text that are inside links
        self.tags = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.tags + 1, tuple(n for _, n in self.open)))
            self.links.append(2 * self.linked > len(text))
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and tag in _ENDED_BY.get(self.open[-1][0], ()):
            self.shut(len(self.open) - 1)
        elif tag in BLOCKS:
            # An unclosed inline element, such as <b>, doesn't keep its paragraph open.
            at = max((i for i, (name, _) in enumerate(self.open) if name in BLOCKS), default=-1)
            if at >= 0 and self.open[at][0] == "p":
                self.shut(at)
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        self.open.append((tag, len(self.names)))
        self.names.append(tag)
        if self.hidden:
            return
        sure = self.is_furniture(tag, dict(attrs))
        if tag in UNREAD:
            self.end_block()
            self.hidden = len(self.open)
        elif sure is not None:
            self.end_block()
            self.furniture[len(self.names) - 1] = sure
        elif tag in BLOCKS and tag not in HEADINGS and tag not in ROOTS and _furniture_words(dict(attrs), "class", "id"):
            self.doubtful.add(len(self.names) - 1)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.shut(at)
                return

    def shut(self, at: int) -> None:
        if any(name in BLOCKS or number in self.furniture for name, number in self.open[at:]):
            self.end_block()
        del self.open[at:]
        if self.hidden > len(self.open):
            self.hidden, self.text, self.linked = 0, [], 0

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if any(name == "a" for name, _ in self.open):
                self.linked += len(data.strip())

    def is_furniture(self, tag: str, attrs: dict[str, str | None]) -> bool | None:
        """None for an element that can be part of the article, else whether it is surely not around it."""
        if tag in ROOTS:
            return None
        in_article = any(name in ("main", "article") for name, _ in self.open)
        whole = (attrs.get("class") or "").lower().split()
        if tag not in HEADINGS and not (in_article and tag == "section"):
            whole.append((attrs.get("id") or "").lower())
        if (
            (tag in FURNITURE and tag != "form")
            or (tag == "header" and not in_article)
            or "hidden" in attrs
            or (attrs.get("role") or "").lower() in FURNITURE_ROLES
            or any(name in FURNITURE_NAMES for name in whole)
        ):
            return True
        words = set() if in_article or tag in HEADINGS else _furniture_words(attrs, "class", *(["id"] if tag != "section" else []))
        if words or tag == "form":
            return not COMMENT_NAMES.isdisjoint(words)
        return None

    def drop_furniture(self) -> None:
        """Leave out furniture, but not what is wrapped around the article.

        A form, or an element with a longer name such as ``no-sidebar``, can hold the whole page. It is no furniture if it
        has an ``article`` or ``main``, or else most of the text, and no such element is left outside.
        """
        total = sum(len(text) for text, _, _ in self.blocks)
        while True:
            inside: dict[int, int] = {}
            for text, _, path in self.blocks:
                outermost = next((e for e in path if e in self.furniture), None)
                marked = any(self.names[e] in ("main", "article") for e in path)
                if outermost is None and marked:
                    inside = {}
                    break
                if outermost is not None and not self.furniture[outermost]:
                    inside[outermost] = inside.get(outermost, 0) + (total if marked else len(text))
            around = [e for e, length in inside.items() if 2 * length > total]
            if not around:
                break
            for element in around:
                del self.furniture[element]
        blocks, links, tags = [], [], 0
        for (text, own, path), link in zip(self.blocks, self.links):
            if self.furniture.keys().isdisjoint(path):
                blocks.append((text, own + tags, path))
                links.append(link)
                tags = 0
            else:
                tags += own - 1  # furniture's tags count for the text after it
        self.blocks, self.links = blocks, links

    def drop_doubtful(self) -> None:
        """Leave out doubtful elements with less text for their tags than half the page's mean."""
        sizes: dict[int, list[int]] = {}
        for text, tags, path in self.blocks:
            for element in self.doubtful.intersection(path):
                size = sizes.setdefault(element, [0, 0])
                size[0] += len(text)
                size[1] += tags
        if not sizes:
            return
        level = 0.5 * sum(len(text) / tags for text, tags, _ in self.blocks) / len(self.blocks)
        dropped = {element for element, (length, tags) in sizes.items() if length / tags < level}
        kept = [i for i, (_, _, path) in enumerate(self.blocks) if dropped.isdisjoint(path)]
        self.blocks, self.links = [self.blocks[i] for i in kept], [self.links[i] for i in kept]


def main_text(html: str | None, spread: float = 2.0, threshold: float = 0.5, share: float = 0.9) -> str:
    """The article of one page, a line for each block; empty if there is none.

    ``spread`` is the standard deviation, in blocks, of the Gaussian that smooths the ratios
    of text to tags. Blocks above ``threshold`` times the mean of the smoothed ratios are
    dense. The article is the page's only ``article``, or the innermost ``article`` or ``main`` with ``share`` of the dense
    text, or else what :func:`_unmarked` finds. White space inside a block becomes one space;
    character references are decoded. A tag cut off by the end of the page is dropped.
    """
    parser = _Blocks()
    parser.feed(_CUT_TAG.sub("", html or ""))
    parser.close()
    parser.end_block()
    parser.drop_furniture()
    parser.drop_doubtful()
    blocks = parser.blocks
    if not blocks:
        return ""
    articles = {next((e for e in path if parser.names[e] == "article"), None) for _, _, path in blocks} - {None}
    if len(articles) == 1:
        return "\n".join(text for text, _, path in blocks if not articles.isdisjoint(path))
    ratios = np.array([len(text) / tags for text, tags, _ in blocks])
    reach = min(int(3 * spread), len(ratios) - 1)
    window = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    smooth = np.convolve(ratios, window, "full")[reach : reach + len(ratios)]
    smooth /= np.convolve(np.ones(len(ratios)), window, "full")[reach : reach + len(ratios)]
    weights: dict[int, int] = {}
    dense = 0
    for (text, _, path), ratio in zip(blocks, smooth):
        if ratio >= threshold * smooth.mean():
            dense += len(text)
            for element in path:
                weights[element] = weights.get(element, 0) + len(text)
    # Elements are numbered as they open: of nested ones the innermost has the highest number.
    marked = [e for e, weight in weights.items() if weight >= share * dense and parser.names[e] in ("article", "main")]
    if marked:
        return "\n".join(text for text, _, path in blocks if max(marked) in path)
    # Smoothing also lifts menu entries beside the article, so a block must be dense by itself too.
    level = threshold * smooth.mean()
    first, last = _unmarked(parser, np.flatnonzero((smooth >= level) & (ratios >= level)))
    return "\n".join(text for text, _, _ in blocks[first : last + 1])


def _unmarked(parser: _Blocks, dense: np.ndarray) -> tuple[int, int]:
    """The first and last block of an article that no element marks.

    It is the innermost container with all ``dense`` blocks. The whole page is no such
    container: there the article goes from the first dense block to the last. Either way it
    goes on, in both directions, over headings and texts that aren't mostly links.
    """
    paths = [path for _, _, path in parser.blocks]
    if not len(dense):
        return 0, len(paths) - 1
    first, last = int(dense[0]), int(dense[-1])
    around = set(paths[first]).intersection(*(paths[i] for i in dense))
    holder = max((e for e in around if parser.names[e] in CONTAINERS), default=None)
    if holder is not None:
        inside = [i for i, path in enumerate(paths) if holder in path]
        first, last = inside[0], inside[-1]

    def belongs(i: int) -> bool:
        return not parser.links[i] or any(parser.names[e] in HEADINGS for e in paths[i])

    while first > 0 and belongs(first - 1):
        first -= 1
    while last < len(paths) - 1 and belongs(last + 1):
        last += 1
    return first, last


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; see :func:`main_text`. Null and empty
    pages have an empty text. Repeated pages each get their row.
    """
    schema = pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    return pages.select("page_id", "url", "html").mapInArrow(_extract, schema)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        lengths = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), lengths], names=["page_id", "url", "text", "n_chars"])

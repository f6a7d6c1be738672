"""Main text of web pages by composite text density.

A page is read into a tree of blocks. Every block has a density: its characters outside links
for each tag below it. A block's density sum adds up its children's densities; it peaks at the block
that directly holds the article's paragraphs. The lowest density on the way from this block up to the body
is the page's threshold: other parts of the body at least that dense hold content too, and of each the block
with the largest sum is taken.

Parts whose element, role or class says that they are not the article - menus, headers and footers of the page,
sidebars, notices, adverts, forms, scripts, comments of readers - are left out before densities are taken. Such a
part stays if it holds most of the page's text, or an ``article`` or ``main`` element while none lies outside such parts.
An ``article`` or ``main`` element is never cut into: if the chosen block lies in one, all of it counts.

Rows and columns: a NULL or empty page, or one without text, gives the empty text. Repeated rows and NULL ids pass
through. Only the named columns are read. An empty table gives an empty result. Markup that is cut off or
nested wrongly is read as browsers do in the common cases: open elements end with their parent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.llm.batches import slices, texts

# Elements that run within a line: they neither end a block nor count as tags of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the article's text, and those that hold it only when they wrap the page.
DROPPED = frozenset("script style noscript template head title button select textarea option iframe object svg canvas audio video map".split())
MARKED = frozenset("nav footer aside form dialog menu".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Class names and ids that mark parts around an article. A name may join several, and say where the part is: "left-sidebar".
DROPPED_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsored sponsor promo banner nav navbar navigation menu "
                          "breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice notices notification alert popup modal "
                          "overlay newsletter subscribe subscription signup login share sharing social related recommended comment "
                          "comments commentlist disqus respond reply replies pagination pager widget toolbar skip".split())
PLACES = frozenset("site page main global top bottom left right primary secondary header wrapper wrap container content inner outer box block bar "
                   "area section list item items links buttons form post posts".split())
# An opening tag that ends an open element of the same kind, and where the search for that element stops.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
                   "p pre section table ul".split())
BORDERS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
_WORD = re.compile(r"[a-z]+")


class Block:
    __slots__ = ("tag", "parts", "parent", "chars", "link_chars", "tags", "density", "sum", "marked")

    def __init__(self, tag: str, parent: Block | None, marked: bool = False):
        self.tag, self.parent, self.parts = tag, parent, []  # parts: texts and blocks in page order
        self.chars = self.link_chars = self.tags = 0
        self.density = self.sum = 0.0
        self.marked = marked  # seems to lie around the article


class PageTree(HTMLParser):
    """Reads a page into blocks, without elements that never hold text, and marks those that seem to lie around the article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.body = self.block = Block("body", None)
        self.open: list[tuple[str, Block | None, bool]] = []  # tag, the block it opened, whether it is dropped
        self.counts = Counter()  # open elements by tag
        self.links = self.dropped = 0
        self.blocks = [self.body]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            self._end({"head"}, set())
            return
        if tag in ENDS_P:
            self._end({"p"}, {"table", "td", "th", "button"})
        if tag in ENDS and tag != "p":
            self._end(ENDS[tag], BORDERS.get(tag, set()))
        if tag in VOID:
            if tag not in INLINE and not self.dropped:
                self.block.parts.append(" ")
            return
        drop = tag in DROPPED
        marked = not drop and self._is_marked(tag, dict(attrs))
        own = None
        if (marked or tag not in INLINE) and not drop and not self.dropped:
            own = Block(tag, self.block, marked)
            self.block.parts.append(own)
            self.blocks.append(own)
            self.block = own
        self.open.append((tag, own, drop))
        self.counts[tag] += 1
        self.dropped += drop
        if tag == "a":
            self.links += 1
            self.block.tags += not self.dropped

    def _is_marked(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in ("article", "main"):
            return False
        if tag in MARKED or "hidden" in attrs or (attrs.get("role") or "").lower() in DROPPED_ROLES:
            return True
        if tag == "header":
            return not (self.counts["article"] or self.counts["main"])
        names = [set(_WORD.findall(name)) for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()]
        return any(name & DROPPED_NAMES and name <= DROPPED_NAMES | PLACES for name in names)

    def _end(self, tags: set[str], borders: set[str]) -> None:
        """End the innermost open element of one of these tags, with all inside it, unless a border comes first."""
        if not any(map(self.counts.__getitem__, tags)):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                while len(self.open) > i:
                    tag, own, drop = self.open.pop()
                    self.counts[tag] -= 1
                    self.dropped -= drop
                    self.links -= tag == "a"
                    if own:
                        self.block = own.parent
                return
            if self.open[i][0] in borders:
                return

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, set() if tag not in INLINE else {"article", "main", "section", "div", "td"})

    def handle_data(self, data: str) -> None:
        if not self.dropped and data:
            self.block.parts.append(data)
            size = len(data) - data.count(" ") if data.isspace() else len(data.strip())
            self.block.chars += size
            self.block.link_chars += size if self.links else 0


def without_surroundings(blocks: list[Block]) -> list[Block]:
    """Take marked blocks out of the page unless they hold the article; ``blocks`` come in page order, the body first."""
    size, articles, plain = ({id(b): 0 for b in blocks} for _ in range(3))  # plain: articles outside marked blocks further down
    for b in reversed(blocks):
        own, up = id(b), id(b.parent)
        size[own] += b.chars
        articles[own] += b.tag in ("article", "main")
        plain[own] += b.tag in ("article", "main")
        if b.parent:
            size[up] += size[own]
            articles[up] += articles[own]
            plain[up] += 0 if b.marked else plain[own]
    around = {id(blocks[0]): id(blocks[0])}  # kept block: the innermost marked block around it, or the body
    kept = blocks[:1]
    for b in blocks[1:]:
        outer = around.get(id(b.parent))
        if outer is None:
            continue
        holds_article = articles[id(b)] and not plain[outer] or 2 * size[id(b)] > size[id(blocks[0])]
        if not b.marked or holds_article:
            around[id(b)] = id(b) if b.marked else outer
            kept.append(b)
    for b in kept:
        b.parts = [x for x in b.parts if isinstance(x, str) or id(x) in around]
    return kept


def measure(blocks: list[Block]) -> None:
    """Fill in densities and density sums; ``blocks`` come in page order, the body first."""
    for b in reversed(blocks):  # children before their parents
        b.density = (b.chars - b.link_chars) / max(b.tags, 1)
        if b.parent:
            b.parent.chars += b.chars
            b.parent.link_chars += b.link_chars
            b.parent.tags += b.tags + 1
            b.parent.sum += b.density


def _choose(body: Block, blocks: list[Block]) -> list[Block]:
    """The blocks that hold content, in page order."""
    best = max(blocks, key=lambda b: b.sum)
    if not best.sum:
        return [body]
    threshold, up = best.density, best
    while up:
        threshold, up = min(threshold, up.density), up.parent
    inside: dict[int, Block] = {}  # block: the block of largest sum at or below it
    for b in reversed(blocks):
        own = inside.get(id(b))
        top = b if own is None or b.sum >= own.sum else own
        inside[id(b)] = top
        if b.parent and (id(b.parent) not in inside or top.sum > inside[id(b.parent)].sum):
            inside[id(b.parent)] = top
    chosen: list[Block] = []
    taken: set[int] = set()
    waiting = [body]
    while waiting:
        b = waiting.pop()
        if not b.chars or b.density < threshold and b.tag != "h1":  # the title counts, however short
            continue
        top = _whole_article(inside[id(b)])
        if id(top) not in taken:
            taken.add(id(top))
            chosen.append(top)
        path, at = set(), top  # what lies beside the way to the chosen block is looked at on its own
        while at is not None and at is not b:
            path.add(id(at))
            at = at.parent
        at = b if at is b else None
        while at is not None and at is not top:
            children = [x for x in at.parts if isinstance(x, Block)]
            waiting += [x for x in children if id(x) not in path]
            at = next((x for x in children if id(x) in path), None)
    order = {id(b): i for i, b in enumerate(blocks)}
    return sorted(chosen, key=lambda b: order[id(b)])


def _whole_article(block: Block) -> Block:
    whole, at = block, block
    while at:
        whole, at = at if at.tag in ("article", "main") else whole, at.parent
    return whole


def _text(chosen: list[Block]) -> str:
    pieces: list[str] = []
    for top in chosen:
        waiting: list[Block | str] = [top]
        while waiting:
            x = waiting.pop()
            if isinstance(x, str):
                pieces.append(x)
            else:
                waiting += [" ", *reversed(x.parts), " "]
    return " ".join("".join(pieces).split())


def main_text(html: str) -> str:
    """The article of a page as one line of text."""
    page = PageTree()
    page.feed(html)
    page.close()
    blocks = without_surroundings(page.blocks)
    measure(blocks)
    return _text(_choose(page.body, blocks))


def extract(pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html", keep: Iterable[str] = ("url",)) -> DataFrame:
    """Columns ``page_id``, those of ``keep``, and ``text``."""
    keep = list(keep)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = pa.array(map(main_text, texts(batch, "text")), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], batch.schema.names)

    rows = pages.select(F.col(id_col).alias("page_id"), *keep, F.col(html_col).alias("text"))
    return rows.mapInArrow(run, rows.schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))

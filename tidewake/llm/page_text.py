"""Extract the main text of web pages by tag-path ratios.

Every block of text has a path of block elements from the root. Over all blocks
of a path, the text outside links and its punctuation are summed and divided by
the number of blocks. Each ratio is smoothed over the paths under the same
element, so that a heading gains from the paragraphs beside it; the two are
fused into one figure. Paths far below the best one are dropped, unless they
stand in the element that holds the content: lists, tables and quotes belong to
the article however short they are. Elements that mark themselves as menus,
adverts, comments and the like count for nothing, unless they are wrapped around
the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewake.llm.tasks import map_batches

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
AROUND = frozenset("aside dialog footer header menu nav".split())
TITLES = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in class, id or role that mark what stands around the article.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|header|masthead"
    r"|footer|sidebar|aside|widget|complementary|contentinfo|comments?|disqus|replies|notice|cookies?|consent|gdpr|popup|modal"
    r"|newsletter|subscribe|signup|login|search|share|social|related|recommended|pagination|pager)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Marks of text by readers, which may well be longer than the article.
READERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.IGNORECASE)
#: A new element of the key ends an open one of these.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that structure text and so never hold a whole article.
FLOW = frozenset("blockquote dd details dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody tfoot thead tr ul".split())
#: Share of the best path's figure below which a path is dropped.
LEAST = 0.1
#: Share of the content that the element around it holds.
MOST = 0.9


class Block(NamedTuple):
    """A run of text without a block element in it."""

    element: int  # number of the innermost element around it
    text: str
    plain: int  # characters outside links


#: What becomes of text in an element: kept, left out, or left out but for headings.
KEPT, LEFT_OUT, HEADINGS = range(3)


class _Blocks(HTMLParser):
    """Collects each block with text, also from marked elements.

    Elements are numbered in page order, the page itself being 0, and know
    the element around them, so that sums over all that an element holds take
    one pass from the last to the first.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.tags = [""]
        self.around = [0]
        self.paths = [0]  # number of each element's tag path
        self.path_numbers: dict[tuple[int, str], int] = {}
        self.open: list[tuple[str, int, int]] = []  # element, what becomes of its text, number
        self.n_open: Counter[str] = Counter()
        self.marked: dict[int, bool] = {}  # marked elements and forms by number, whether they hold text by readers
        self.titles: list[int] = []  # h1, article and main elements
        self.parts: list[str] = []
        self.plain = 0
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        named = dict(attrs)
        marks = " ".join(named.get(k) or "" for k in ("class", "id", "role")) if named and tag not in ("html", "body") else ""
        marked = tag == "form" or bool(marks and MARKS.search(marks))
        self.links += tag == "a"
        if tag in INLINE and not marked and "hidden" not in named:
            return
        self.end_block()
        if tag not in INLINE:
            self.links = 0
            ended = ENDS.get(tag, set()) | {"p"}
            while self.open and self.open[-1][0] in ended:
                self.leave(len(self.open) - 1)
        fate = self.open[-1][1] if self.open else KEPT
        if fate == HEADINGS and tag in TITLES:
            fate = KEPT
        if "hidden" in named or tag in HIDDEN:
            fate = LEFT_OUT
        elif tag in AROUND and fate != LEFT_OUT:
            # The header of an article holds its title.
            fate = HEADINGS if tag == "header" and self.n_open["article"] else LEFT_OUT
        number = len(self.tags)
        if marked:
            self.marked[number] = bool(READERS.search(marks))
        elif tag in ("h1", "article", "main") and fate == KEPT:
            self.titles.append(number)
        outer = self.open[-1][2] if self.open else 0
        self.open.append((tag, fate, number))
        self.n_open[tag] += 1
        self.tags.append(tag)
        self.around.append(outer)
        self.paths.append(self.path_numbers.setdefault((self.paths[outer], tag), len(self.path_numbers) + 1))

    def leave(self, first: int) -> None:
        """Close open elements from the one at ``first`` inwards."""
        self.n_open.subtract(e[0] for e in self.open[first:])
        del self.open[first:]

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self.n_open[tag] > 0:
            self.end_block()
            first = len(self.open) - 1
            while self.open[first][0] != tag:
                first -= 1
            self.leave(first)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1] != KEPT:
            return
        self.parts.append(data)
        if not self.links:
            self.plain += len(data)

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.blocks.append(Block(self.open[-1][2] if self.open else 0, text, min(self.plain, len(text))))
        self.parts, self.plain = [], 0

    def held(self, blocks: Iterable[Block]) -> list[int]:
        """Characters outside links that each element holds."""
        sums = [0] * len(self.tags)
        for block in blocks:
            sums[block.element] += block.plain
        return self.summed(sums)

    def summed(self, values: list[int]) -> list[int]:
        """Values of elements added up over all that is in them."""
        for e in range(len(values) - 1, 0, -1):
            values[self.around[e]] += values[e]
        return values

    def within(self, elements: Container[int]) -> list[int]:
        """The innermost of some elements around (or equal to) each element; -1 where there is none."""
        found = [0 if 0 in elements else -1]
        for e in range(1, len(self.tags)):
            found.append(e if e in elements else found[self.around[e]])
        return found

    def titled(self) -> set[int]:
        """Elements that hold an h1, article or main; each reader's comment may be an article of its own."""
        holds, articles = [0] * len(self.tags), [0] * len(self.tags)
        for e in self.titles:
            (articles if self.tags[e] == "article" else holds)[self.around[e]] += 1
        self.summed(holds)
        self.summed(articles)
        return {e for e in range(len(self.tags)) if holds[e] or articles[e] and not self.marked.get(e)}


def unmarked(page: _Blocks) -> list[Block]:
    """Blocks outside marked elements, where one that holds the main text does not count as marked.

    It has most of the page's text outside links, and either a title or article
    in it or next to nothing beside it. Marked elements inside it still count.
    """
    if not page.marked:
        return page.blocks
    titled = page.titled()
    by_readers = page.within({e for e, readers in page.marked.items() if readers and e not in titled})
    rest = [b for b in page.blocks if by_readers[b.element] < 0]
    held = page.held(rest)
    # Elements with more than half of the text lie in each other, numbered from the outside inwards.
    wrappers = sorted(e for e in page.marked if held[e] > held[0] / 2)
    others = page.within(page.marked.keys() - set(wrappers))
    innermost = page.within(set(wrappers))
    own: Counter[int] = Counter()  # text in each wrapper but in no smaller one, and outside all of them
    for block in rest:
        if others[block.element] < 0:
            own[innermost[block.element]] += block.plain
    out, beside, outer = set(page.marked), own[-1], True
    for element in wrappers:
        if element in titled or beside < LEAST * held[element]:
            out.remove(element)
        else:
            outer = False  # all that it holds is left out
        beside += own[element] if outer else 0
    left_out = page.within(out)
    return [b for b in rest if left_out[b.element] < 0]


_PUNCTUATION = re.compile(r"[.,;:!?。，；：！？、…]")


def content_paths(page: _Blocks, blocks: list[Block]) -> set[int]:
    """Numbers of the paths whose fused, smoothed ratios of text and punctuation mark content."""
    sums: dict[int, list[int]] = {}  # blocks, text, punctuation, path around it
    for element, text, plain in blocks:
        row = sums.setdefault(page.paths[element], [0, 0, 0, page.paths[page.around[element]] if element else -1])
        row[0] += 1
        row[1] += plain
        row[2] += len(_PUNCTUATION.findall(text)) if plain else 0
    ratios = {p: (t / n, c / n, outer) for p, (n, t, c, outer) in sums.items()}
    # Each path is averaged with the best one under the same element.
    under: dict[int, list[float]] = {}
    for t, c, outer in ratios.values():
        best_near = under.setdefault(outer, [0, 0])
        best_near[:] = max(best_near[0], t), max(best_near[1], c)
    fused = {}
    for path, (t, c, outer) in ratios.items():
        near = under[outer]
        t, c = (t + near[0]) / 2, (c + near[1]) / 2
        fused[path] = (t * (1 + c)) ** 0.5
    best = max(fused.values(), default=0)
    return {p for p, f in fused.items() if f >= LEAST * best}


def article_blocks(page: _Blocks, blocks: list[Block]) -> list[Block]:
    """Blocks on content paths and all others in the element that holds the content.

    That is the innermost ``article`` with most of the content, or else the
    innermost element with nearly all of it. Outside an ``article``, parts that
    are nothing but links stay out, and so do divisions of the bare page without content.
    """
    tags = page.tags
    kept = content_paths(page, blocks)
    content = page.held(b for b in blocks if page.paths[b.element] in kept)
    if not content[0]:
        return [b for b in blocks if page.paths[b.element] in kept]
    articles = [e for e, n in enumerate(content) if tags[e] == "article" and n > content[0] / 2]
    around = max(articles or (e for e, n in enumerate(content) if tags[e] not in FLOW and n >= MOST * content[0]))
    # Parts are the elements right below; text of the element itself is a part of its own.
    parts = page.within({e for e in range(len(tags)) if e == around or e and page.around[e] == around})
    plain: Counter[int] = Counter()
    size: Counter[int] = Counter()
    for block in blocks:
        plain[parts[block.element]] += block.plain
        size[parts[block.element]] += len(block.text)

    def belongs(part: int) -> bool:
        if part < 0 or articles:
            return part >= 0
        return plain[part] >= LEAST * size[part] and (tags[around] not in ("", "html", "body") or tags[part] in FLOW or content[part] > 0)

    return [b for b in blocks if page.paths[b.element] in kept or belongs(parts[b.element])]


def main_text(html: str | None) -> str:
    """Blocks of the main text in page order, joined by an empty line; empty if there are none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    return "\n\n".join(b.text for b in article_blocks(page, unmarked(page)))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` by ``text``, the page's main text.

    White space inside a block becomes one space and character references are
    decoded. Null, empty and text-free pages give an empty text; repeated rows
    stay, and a ``text`` column of the input is replaced.
    """
    keep = [c for c in pages.columns if c not in (html, "text")]
    schema = T.StructType([*(pages.schema[c] for c in keep), T.StructField("text", T.StringType())])

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        return {c: batch.column(i) for i, c in enumerate(keep)} | {"text": [main_text(h.as_py()) for h in batch.column(len(keep))]}

    return map_batches(pages.select(*keep, html), schema, work)

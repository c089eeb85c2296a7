"""Main text of web pages, told from their frames by markup and by comparison with a neighbouring page.

Pages are sorted by host and path, in ranges of even size, and each is paired
with the neighbour on the same host whose path shares the longer beginning.
Parts whose markup names them a menu, footer, advert and the like are left
out, and an article element is taken whole.  The other lines of both pages are
aligned by their longest common subsequence, and the lines they share are
deleted as the site's frame.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.llm.url_rules import url_parts

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_LEFT_OUT = frozenset(
    "head script style nav footer aside form button select textarea noscript template iframe object svg dialog menu".split()
)
_ARTICLE = frozenset(["article", "main"])
# Elements that end without an end tag where one of these begins, and the elements that keep them open.
_ENDED_BY = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr", "td", "th"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "th": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
}
# Share of common lines from which pages count as copies of each other.
COPY = 0.8
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form".split())
# Words in class and id names by which pages mark what is not their text.
_FRAME_NAMES = regex.compile(
    r"(?<![a-z])(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|footer|menu|modal|nav|navbar|"
    r"newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsored|subscribe|widget)(?![a-z])"
)


class _Lines(HTMLParser):
    """Collects a page's blocks as lines, each with whether an article holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.held: Counter[str] = Counter()  # open elements by name
        self.skipped_at: int | None = None
        self.lines: list[tuple[str, bool]] = []
        self.block: list[str] = []

    def _end_block(self) -> None:
        line = " ".join("".join(self.block).split())
        self.block.clear()
        if line:
            self.lines.append((line, self._in_article()))

    def _in_article(self) -> bool:
        return self.held["article"] + self.held["main"] > 0

    def _close(self, n: int) -> None:
        """Close the innermost elements until ``n`` are open."""
        for tag in self.open[n:]:
            self.held[tag] -= 1
        del self.open[n:]
        if self.skipped_at is not None and n <= self.skipped_at:
            self.skipped_at = None

    def _end_implied(self, tag: str) -> None:
        """Close the paragraph, list item or cell that ends where ``tag`` begins."""
        if self.held["p"] and tag not in _INLINE:
            at = len(self.open) - 1
            while self.open[at] in _INLINE:
                at -= 1
            if self.open[at] == "p":
                self._close(at)
        if tag in _ENDED_BY:
            ended, keeping = _ENDED_BY[tag]
            if any(self.held[t] for t in ended):
                for at in range(len(self.open) - 1, -1, -1):
                    if self.open[at] in keeping:
                        break
                    if self.open[at] in ended:
                        self._close(at)
                        if tag != "tr":
                            break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped_at is None and tag not in _INLINE:
            self._end_block()
        self._end_implied(tag)
        if tag in _VOID:
            if tag == "br" and self.skipped_at is None:
                self.block.append(" ")
            return
        if self.skipped_at is None and tag not in ("html", "body") and self._is_frame(tag, attrs):
            self.skipped_at = len(self.open)
        self.open.append(tag)
        self.held[tag] += 1

    def _is_frame(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in _LEFT_OUT or (tag == "header" and not self._in_article()):
            return True
        if tag in _ARTICLE or not attrs:
            return False
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".lower()
        return "hidden" in given or given.get("role") in _ROLES or _FRAME_NAMES.search(names) is not None

    def handle_endtag(self, tag: str) -> None:
        if not self.held[tag]:
            return
        if self.skipped_at is None and tag not in _INLINE:
            self._end_block()
        at = len(self.open) - 1
        while self.open[at] != tag:
            at -= 1
        self._close(at)

    def handle_data(self, data: str) -> None:
        if self.skipped_at is None:
            self.block.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """The page's blocks outside named frames: text with single blanks, and whether an article holds it."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of both lists."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    # Ends of the best chains by length: the place in b, and the chain as (place in a, shorter chain).
    ends: list[int] = []
    chains: list[tuple | None] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            ends[k : k + 1], chains[k : k + 1] = [j], [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def _main_text(lines: list[tuple[str, bool]], neighbour: list[tuple[str, bool]]) -> str:
    loose = [i for i, (_, held) in enumerate(lines) if not held]
    shared = common_lines([lines[i][0] for i in loose], [line for line, held in neighbour if not held]) if loose else ()
    dropped = {loose[k] for k in shared}
    return "\n".join(line for i, (line, _) in enumerate(lines) if i not in dropped)


def _texts(pages: Iterator[tuple[str, str, str | None]]) -> Iterator[str]:
    """Main text of each ``(host, path, html)`` in sorted order; holds three pages at a time."""
    before = here = None
    for page in pages:
        after = (page[0], page[1], page_lines(page[2]))
        if here is not None:
            yield _main_text(here[2], _nearest(here, before, after))
            if not _copies(here, after):  # a copy tells nothing, so the page before both stays the neighbour
                before = here
        here = after
    if here is not None:
        yield _main_text(here[2], _nearest(here, before, None))


def _copies(a: tuple, b: tuple) -> bool:
    """Whether both pages have mostly the same lines."""
    one, other = ({line for line, _ in page[2]} for page in (a, b))
    return len(one & other) >= COPY * max(len(one), len(other))


def _nearest(page: tuple, before: tuple | None, after: tuple | None) -> list[tuple[str, bool]]:
    near = [p for p in (before, after) if p is not None and p[0] == page[0] and not _copies(page, p)]
    return max(near, key=lambda p: len(commonprefix([p[1], page[1]])))[2] if near else []


def main_texts(pages: DataFrame, url: str = "url", html: str = "html", partitions: int | None = None) -> DataFrame:
    """One row per page: its columns in ``row`` (without ``html``) and its main text in ``text``.

    White space inside a block becomes one blank, and blocks are joined in page
    order by line breaks.  NULL and empty pages have the empty text.  Pages
    without a URL, or alone on their host, are judged by their markup only.
    Copies of a page are no neighbours of it, as they share its text, too; a page
    with nothing but copies next to it is judged by its markup.
    """
    partitions = partitions or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(pages[url])
    row = F.struct(*[pages[f"`{c}`"] for c in pages.columns if c != html])
    keys = ["host", "path", "tie"]
    ordered = (
        pages.select(row.alias("row"), host.alias("host"), path.alias("path"), F.xxhash64(html).alias("tie"), html)
        .repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
    )
    schema = T.StructType([ordered.schema["row"], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Array] = []

        def each() -> Iterator[tuple[str, str, str | None]]:
            for batch in batches:
                for a in range(0, batch.num_rows, 500):
                    part = batch.slice(a, 500)
                    waiting.append(part.column(0))
                    yield from zip(*[part.column(k).to_pylist() for k in (1, 2, 4)])

        done: list[str] = []
        for text in _texts(each()):
            done.append(text)
            if len(done) == len(waiting[0]):
                yield pa.RecordBatch.from_arrays([waiting.pop(0), pa.array(done, pa.string())], names=["row", "text"])
                done = []

    return ordered.mapInArrow(run, schema)

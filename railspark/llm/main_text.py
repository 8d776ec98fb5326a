"""The main text of web pages, by two passes of rules over their blocks.

The first pass decides clear blocks: parts of menus, footers, forms and the like
by their markup, lists of links by link density, running text by its length and
its share of stop words. The second pass gives each undecided block, mostly short
ones such as headings, the label of the nearest decided neighbours. Where the
page marks its article, blocks inside look for neighbours only there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Elements that start a new block; text in others runs on.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td textarea "
    "tfoot th thead title tr ul".split()
)
#: Elements whose text is never shown as part of the page.
UNSEEN = frozenset("head iframe noscript object script style svg template title".split())
#: Elements that frame the article instead of belonging to it.
FRAME = frozenset("aside button dialog footer form menu nav select textarea".split())
#: Words in class, id or role that mark a frame.
FRAME_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disclaimer footer login menu modal nav navbar navigation newsletter notice pagination popup promo related search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main menu nav ol p pre section summary table ul".split()
)
#: Other elements whose end tags pages leave out: start tags, what these end in turn, and what they don't reach out of.
ENDS_OTHERS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "option": (("option",), ("select",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("td", "th"), ("tr",), ("table",)),
    "tbody": (("td", "th"), ("tr",), ("thead", "tbody", "tfoot"), ("table",)),
    "tfoot": (("td", "th"), ("tr",), ("thead", "tbody", "tfoot"), ("table",)),
}
#: Elements of a page's head; anything else ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
SECTIONS = ("article", "main", "body")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to "
    "was we were which will with you "
    "au aux avec ce ces dans de des du elle en est et il la le les leur mais ne nous on ou par pas pour qui que sa se ses son "
    "sur un une vous "
    "als am auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nach nicht oder "
    "sich sie sind und von war wie wird zu zum zur "
    "al como con del el ella ellos era es esta este ha hay las lo los más me mi muy no para pero por se sin sobre su sus te "
    "una uno y ya".split()
)

LONG = 70
STOP_SHARE = 0.15  # known languages have at least a third of it
LINK_SHARE = 0.4


@dataclass
class Block:
    framed: bool  # by markup part of a menu, footer, form ...
    area: int  # number of the article or main element around it, 0 outside
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Blocks(HTMLParser):
    """Cuts a page into blocks; end tags may be missing or stray.

    ``places`` lists where each tag stands among the open elements, so that
    finding one doesn't take longer on pages that leave many open.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, framed, area, unseen
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.links = self.areas = 0
        self.blocks = [Block(False, 0)]

    def _state(self) -> tuple[bool, int, bool]:
        return self.open[-1][1:] if self.open else (False, 0, False)

    def _new_block(self) -> None:
        framed, area, _ = self._state()
        self.blocks.append(Block(framed, area))

    def _last(self, tags: tuple[str, ...]) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=-1)

    def _end(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """End the innermost open element of ``tags``, and all in it, unless it lies outside one of ``within``."""
        if (at := self._last(tags)) > self._last(within):
            for tag, *_ in reversed(self.open[at:]):
                self.places[tag].pop()
            del self.open[at:]

    def _end_implied(self, tag: str) -> None:
        if tag not in IN_HEAD and tag != "head":
            self._end(("head",))
        if tag in ENDS_PARAGRAPH:
            self._end(("p",), ("button", "table"))
        *ended, within = ENDS_OTHERS.get(tag, ((),))
        for tags in ended:
            self._end(tags, within)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_implied(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag == "a":
            self.links += 1
        if tag not in VOID and (tag in BLOCKS or tag in UNSEEN or attrs):
            framed, area, unseen = self._state()
            if tag in ("article", "main") and not framed:
                self.areas += 1
                area = self.areas
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            # A page's own header frames it; a header inside the article holds its title.
            framed = framed or tag in FRAME or tag == "header" and not area
            framed = framed or tag not in ("html", "body", "article", "main") and not FRAME_WORDS.isdisjoint(re.split(r"[^a-z]+", named))
            hidden = any(k == "hidden" or k == "style" and re.search(r"display\s*:\s*none", v or "") for k, v in attrs)
            self.places[tag].append(len(self.open))
            self.open.append((tag, framed, area, unseen or tag in UNSEEN or hidden))
        if tag in BLOCKS:
            self._new_block()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        # A stray end tag closes nothing outside its section.
        self._end((tag,), () if tag in ("body", "html", *SECTIONS) else SECTIONS)
        if tag in BLOCKS:
            self._new_block()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._end(("head",))
        if not self._state()[2]:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].linked += len(data) * (self.links > 0)


def _stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(map(STOP_WORDS.__contains__, words)) / max(1, len(words))


def _decided(block: Block, known_language: bool) -> bool | None:
    """True for running text, False for the frame, None where the block alone doesn't tell.

    In languages without listed stop words, length and link density decide.
    """
    if block.framed or block.linked > LINK_SHARE * len(block.text):
        return False
    if block.text.startswith(("©", "Copyright")) and not block.area:
        return False
    if len(block.text) < LONG:
        return None
    return True if not known_language or _stop_share(block.text) >= STOP_SHARE else None


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, joined by an empty line; empty if there is none."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
    blocks = [b for b in parser.blocks if b.text]
    long = " ".join(b.text for b in blocks if len(b.text) >= LONG)
    known_language = _stop_share(long) >= STOP_SHARE / 3
    labels = [_decided(b, known_language) for b in blocks]
    marked = any(b.area and label is not False for b, label in zip(blocks, labels))
    if marked:  # what stands outside the page's own article is not part of it
        labels = [label if b.area else False for b, label in zip(blocks, labels)]

    kept, before = [], {}
    after: list[tuple[int, bool] | None] = [None] * len(blocks)
    seen: dict[int, tuple[int, bool]] = {}
    usable = lambda i, area: labels[i] is not None and not (area and blocks[i].framed)
    for i in range(len(blocks) - 1, -1, -1):
        after[i] = seen.get(blocks[i].area)
        if usable(i, blocks[i].area):
            seen[blocks[i].area] = (i, labels[i])
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            sides = [(abs(s[0] - i), not s[1]) for s in (before.get(block.area), after[i]) if s]
            # An article without any decided block is short, and all its own.
            label = not min(sides)[1] if sides else bool(block.area)
        if label:
            kept.append(block.text)
        if usable(i, block.area):
            before[block.area] = (i, labels[i])
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row of ``pages``, which needs page_id, url and html.

    A null html counts as empty and has an empty text. Character references are
    decoded, white space within a block becomes one space. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts = [main_text(html or "") for html in part.column(2).to_pylist()]
                sizes = pa.array(map(len, texts), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    return pages.select(pages.page_id.cast("bigint"), "url", "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of the stored ``pages``."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))

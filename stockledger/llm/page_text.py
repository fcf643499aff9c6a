"""The main text of web pages, found by the tag paths that carry it.

A tag path is the chain of elements from the page's root down to a piece of text.  What
belongs to the frame of a page (menus, headers, footers, side bars, notices, adverts, forms,
scripts, reader comments) is left out by element name, class, id or role, unless the page's
content lies in an element of that name, as it does in a wrapper called "has-sidebar".  For the
other paths, text length and punctuation per piece are aggregated, smoothed over neighbouring paths
and fused into one score; paths above a threshold hold content.  The main text is everything
in the region that holds all those paths, short paragraphs and headings included.  Where that
isn't an article or main element, only menu links are left out beside it.

Null and empty pages, and pages without content, give an empty text.  Broken markup is read
as a browser would.  An empty table gives an empty result; repeated rows get equal texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser
from itertools import takewhile
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from stockledger.llm.tables import map_columns, read_table, utf8

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that stand in a line of text; all others start a block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
# Elements that never belong to the main text.
FRAME = frozenset(
    "head nav footer aside script style noscript template button select option input "
    "textarea iframe object svg canvas dialog menu".split())
# What a page's head can hold; any other element ends it.
HEAD = frozenset("head title base link meta style script noscript template".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog "
                        "alert menu menubar".split())
# Words of a class or id that name a part of the frame.
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo "
    "banner cookie cookies consent notice notices alert popup modal overlay newsletter "
    "subscribe signup login nav navbar navigation menu menus breadcrumb breadcrumbs header "
    "masthead footer sidebar aside widget related recommended share sharing social comment "
    "comments disqus replies pagination pager".split())
REGIONS = frozenset(("article", "main"))
# Elements whose start ends an open paragraph, and those that end one of their own kind.
OWN_KIND = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
            "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
LISTS = frozenset("ul ol dl table".split())
# Elements that hold a part of a text, never all of it.
PARTS = LISTS | frozenset("li dt dd tr thead tbody tfoot blockquote figure p".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
Names = tuple[frozenset[str], ...]
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،।]")


def frame_words(name: str) -> set[str]:
    return FRAME_WORDS.intersection(re.split(r"[\W_]+", name))


def frame_names(tag: str, attributes: list[tuple[str, str | None]],
                in_region: bool) -> frozenset[str]:
    """What suggests that an element belongs to the page's frame: its classes and ids with a
    frame word, without digits, and kinds of element in angle brackets."""
    if tag in ("html", "body", *REGIONS) and not in_region:
        return frozenset()
    names = {f"<{tag}>"} if tag == "form" or tag == "header" and not in_region else set()
    for name, value in attributes:
        value = (value or "").lower()
        if name == "role" and value in FRAME_ROLES:
            names.add(f"<{value}>")
        elif name in ("class", "id"):
            names.update(re.sub("[0-9]+", "", part) for part in value.split()
                         if frame_words(part) - ({"header"} if in_region else set()))
        elif name == "hidden" or name == "aria-hidden" and value == "true":
            names.add("<hidden>")
    return frozenset(names)


class PageReader(HTMLParser):
    """Collects the blocks of text, each with its tag path, which ends in "a" if all of the
    text is in links.  A block's text is in pieces, each
    with the frame names of the elements around it, the outermost first."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Element, the frame names around its text; None if that never belongs to the main text.
        self.open: list[tuple[str, Names | None]] = []
        self.count: Counter[str] = Counter()  # of open elements by name
        self.blocks: list[tuple[tuple[str, ...], list[tuple[str, Names]]]] = []
        self.parts: list[tuple[str, Names]] = []
        self.path: tuple[str, ...] = ()
        self.unlinked = False  # whether the block has text outside links

    def end_block(self) -> None:
        if any(text.strip() for text, _ in self.parts):
            self.blocks.append((self.path if self.unlinked else (*self.path, "a"), self.parts))
        self.parts, self.unlinked = [], False

    def close_open(self, tags: tuple[str, ...], within: frozenset[str]) -> None:
        """End the innermost open element of ``tags`` unless one of ``within`` holds it."""
        if not any(self.count[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self.end_block()
                # Formatting that was left open goes on in the next block, equal elements once.
                kept = [e for e in self.open[i + 1:] if e[0] in INLINE and e[0] != "a"]
                kept = list(dict.fromkeys(kept))
                self.count.subtract(name for name, _ in self.open[i:])
                self.count.update(name for name, _ in kept)
                self.open[i:] = kept
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data("\n")
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        if tag not in HEAD:
            self.close_open(("head",), frozenset({"body"}))
        if tag not in INLINE:
            self.close_open(("p",), LISTS | {"td", "div", "article", "section", "button"})
            if tag in OWN_KIND:
                self.close_open(OWN_KIND[tag], LISTS)
            self.end_block()
        around = self.open[-1][1] if self.open else ()
        self.count[tag] += 1
        if tag in FRAME or around is None:
            self.open.append((tag, None))
            return
        names = frame_names(
            tag, attrs, any(self.count[name] > (name == tag) for name in REGIONS))
        self.open.append((tag, (*around, names) if names else around))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.close_open((tag,), frozenset())
        elif self.count[tag]:
            i = max(i for i, (name, _) in enumerate(self.open) if name == tag)
            if all(name in INLINE for name, _ in self.open[i:]):
                del self.open[i]
                self.count[tag] -= 1

    def handle_data(self, data):
        around = self.open[-1][1] if self.open else ()
        if around is None:
            return
        if not self.parts:
            self.path = tuple(name for name, _ in self.open if name not in INLINE)
        self.parts.append((data, around))
        if not self.unlinked and data.strip():
            inner = takewhile(INLINE.__contains__, (name for name, _ in reversed(self.open)))
            self.unlinked = "a" not in inner


def joined(parts: list[tuple[str, Names]]) -> str:
    return " ".join("".join(text for text, _ in parts).split())


def read_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """The blocks of text outside the page's frame, each with its tag path."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    blocks = [(path, joined(parts)) for path, parts in reader.blocks]
    if not any(around for _, parts in reader.blocks for _, around in parts):
        return blocks
    cleared = content_names(blocks, [parts[-1][1] for _, parts in reader.blocks])
    for i, (path, parts) in enumerate(reader.blocks):
        if any(around for _, around in parts):
            kept = [part for part in parts if not framing(part[1], cleared)]
            blocks[i] = path, joined(kept)
    return [block for block in blocks if block[1]]


def framing(around: Names, cleared: set[str]) -> frozenset[str]:
    """The names of the outermost element that puts a text in the frame, if one does.  A
    cleared name also clears longer ones that add no frame word: "x-widget" clears
    "x-widget-text", but not "x-widget-menu"."""
    for names in around:
        left = frozenset(name for name in names if not any(
            name.startswith(c) and not frame_words(name[len(c):]) for c in cleared))
        if left:
            return left
    return frozenset()


def content_names(blocks: list[tuple[tuple[str, ...], str]], names_around: list[Names],
                  ) -> set[str]:
    """The frame names whose elements hold the page's content: more text on content paths than
    lies outside the frame.  Text in an article or main element counts four times, and a
    quarter where a name says nothing but frame words, like "sidebar"."""
    cleared: set[str] = set()
    scores = path_scores(blocks)
    threshold = sum(scores.values()) / len(scores) / 2
    weights = [(len(text) * (4 if REGIONS.intersection(path) else 1), around)
               for (path, text), around in zip(blocks, names_around, strict=True)
               if scores[path] >= threshold]
    while True:
        held: Counter[frozenset[str]] = Counter()
        for weight, around in weights:
            held[framing(around, cleared)] += weight
        outside = held.pop(frozenset(), 0)
        for names in held:
            if any(is_plain(name) for name in names):
                held[names] = held[names] / 4
        most = max(held.values(), default=0)
        if most <= outside:
            return cleared
        for names, weight in held.items():
            if weight > outside and 4 * weight >= most:
                cleared |= names


def is_plain(name: str) -> bool:
    """Whether a frame name has no other words; a form can hold a whole page."""
    return name != "<form>" and set(re.findall(r"[^\W_]+", name)) <= FRAME_WORDS | {"hidden"}


def path_scores(blocks: list[tuple[tuple[str, ...], str]]) -> dict[tuple[str, ...], float]:
    """Each tag path's fused ratio of text length and punctuation to its pieces, smoothed over
    neighbouring paths and then doubled in an article or main element."""
    totals: dict[tuple[str, ...], list[int]] = {}
    for path, text in blocks:
        own = totals.setdefault(path, [0, 0, 0])
        own[0] += len(text)
        own[1] += len(PUNCTUATION.findall(text))
        own[2] += 1
    raw = [math.log1p(chars / n) * (1 + math.log1p(marks / n))
           for chars, marks, n in totals.values()]
    padded = [raw[0], *raw, raw[-1]] if raw else []
    smooth = [(a + 2 * b + c) / 4
              for a, b, c in zip(padded, padded[1:], padded[2:], strict=False)]
    return {path: score * (1 if REGIONS.isdisjoint(path) else 2)
            for path, score in zip(totals, smooth, strict=True)}


def content_region(blocks: list[tuple[tuple[str, ...], str]]) -> tuple[str, ...]:
    """The path of the innermost element that holds all content paths and what stands beside
    them; an article or main element if they all lie in one."""
    scores = path_scores(blocks)
    threshold = sum(scores.values()) / len(scores) / 2
    # A text's own element stands among its equals.
    holders = [path if path and path[-1] in REGIONS else path[:-1]
               for path, score in scores.items()
               if score >= threshold and not is_menu_link(path)]
    region = tuple(commonprefix(holders))
    for depth in range(len(region), 0, -1):
        if region[depth - 1] in REGIONS:
            return region[:depth]
    while region and region[-1] in PARTS:
        region = region[:-1]
    return region


def main_text(html: str) -> str:
    """The blocks of the main text, white space in each made single, two line breaks between."""
    blocks = read_blocks(html)
    if not blocks:
        return ""
    region = content_region(blocks)
    in_article = bool(region) and region[-1] in REGIONS
    kept = [path[:len(region)] == region or not in_article and not is_menu_link(path)
            for path, _ in blocks]
    # The title can stand before the article.
    before = kept.index(True) - 1
    while before >= 0 and HEADINGS.intersection(blocks[before][0][-2:]):
        kept[before] = True
        before -= 1
    return "\n\n".join(text for (_, text), keep in zip(blocks, kept, strict=True) if keep)


def is_menu_link(path: tuple[str, ...]) -> bool:
    return path[-1:] == ("a",) and not (HEADINGS | {"p"}).intersection(path[-2:])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""

    def extract(ids: list, urls: list, pages: list[str]) -> dict:
        texts = [main_text(page) for page in pages]
        return {"page_id": ids, "url": urls, "text": texts, "n_chars": list(map(len, texts))}

    return map_columns(pages.select("page_id", "url", utf8("html")), extract,
                       "page_id long, url string, text string, n_chars long")


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, data_dir, "pages"))

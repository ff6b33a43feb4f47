"""Extract the main text of web pages.

The standard library's parser streams a page's tags and text. Text runs between block-level tags are
the page's lines; each has a text-to-tag ratio, which is smoothed along the page with a Gaussian and
compared with a threshold that parts the page's high ratios from its low ones. The regions (marked
articles, or else the nearest enclosing sections) that hold the high lines are the content; their short lines
come with them, and so does a heading right before them. Every marked article with text of its own stays, however
short; one that only links elsewhere must have high lines. Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are recognised by tag, role or class and never enter the profile. An element that looks like one of
these but turns out to hold the page's articles or most of its text is a wrapper, and one such as
`social-history`, which has a topic in its name and prose in it, is a section: the page is then read again with
them left open.

Defined results: a null or empty page has an empty text; a page without tags is all text; unclosed
tags end with the page; equal pages have equal texts. Only the named columns are read, so further
columns never clash.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidewater.llm.rows import map_rows

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that stay within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Tags whose content is never part of the main text.
SKIPPED = frozenset(
    "script style noscript template svg iframe object head nav footer aside form button select "
    "textarea dialog menu".split()
)
#: Parts of class and id names, and roles, that mark the same kinds of content on other tags.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo related respond share sharing sidebar social sponsored subscribe toolbar widget "
    "complementary contentinfo search form dialog alert".split()
)
#: Tags and whole class names that never wrap a page's content.
NEVER_WRAPPERS = frozenset(
    "script style noscript template svg iframe object head button select textarea comment comments disqus respond".split()
)
#: Parts of names that say where or how something is shown, not what it is about.
LAYOUT_NAMES = frozenset(
    "area bar block bottom box btn button buttons card center col column container content divider embed footer frame "
    "grid group head header icon icons img inline inner item items js left link links list main media medium message "
    "mid module outer overlay page panel post posts row right section signup site slot small stories sticky text title "
    "top unit ui view wrap wrapper".split()
)
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
#: A section is prose from this many characters per tag on, if links hold less than half of its text.
PROSE_RATIO = 20
#: Lines that may stand between a heading and the content it belongs to.
HEADING_GAP = 2
ARTICLE = frozenset({"article", "main"})
SECTIONS = frozenset({"div", "section", "td", "body"})
#: A tag closes these open ones by itself.
CLOSES = {"li": {"li"}, "p": {"p"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}}

NAME = re.compile(r"[^\s_-]+")

#: Weights of the lines at distance 0, 1, 2, ... when ratios are smoothed.
GAUSSIAN = [math.exp(-(d * d) / (2 * 1.5**2)) for d in range(5)]


class Line(NamedTuple):
    text: str
    tags: int
    region: int
    in_article: bool
    heading: bool
    only_links: bool


class Totals(NamedTuple):
    """Characters, characters in articles, characters in links, and tags."""

    text: int
    article_text: int
    links: int
    tags: int


class Suspect(NamedTuple):
    """An element to skip unless it is a wrapper or a section."""

    number: int
    by_part: bool
    has_topic: bool
    in_article: bool


class PageReader(HTMLParser):
    """Collects the lines of a page while its parts stream by; `wrappers` are the suspects to leave open."""

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.n_suspects = 0
        self.suspects: list[tuple[int, Suspect | None, Totals]] = []  # depth, None if never a wrapper, totals before
        self.held: list[tuple[Suspect, Totals]] = []  # closed suspects and what they hold
        self.text = self.article_text = self.links = self.n_tags = 0
        self.open_links = 0
        self.only_links = True
        self.lines: list[Line] = []
        self.open: list[tuple[str, int, bool, bool]] = []  # tag, region, in an article, skipped
        self.regions = 0
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            _, region, in_article, _ = self.open[-1] if self.open else ("", 0, False, False)
            heading = any(o[0] in HEADINGS for o in self.open)
            self.lines.append(Line(text, self.tags, region, in_article, heading, self.only_links))
            self.tags = 0
        self.parts, self.only_links = [], True

    def totals(self) -> Totals:
        return Totals(self.text, self.article_text, self.links, self.n_tags)

    def close_element(self) -> str:
        if self.suspects and self.suspects[-1][0] == len(self.open):
            _, suspect, before = self.suspects.pop()
            if suspect:
                self.held.append((suspect, Totals(*(now - then for now, then in zip(self.totals(), before)))))
        tag = self.open.pop()[0]
        self.open_links -= tag == "a"
        return tag

    def found_wrappers(self) -> frozenset[int]:
        """Suspects that hold most of the text of all articles, or of the page if it has none, or prose on a topic."""
        while self.open:
            self.close_element()
        found, page = set(), self.totals()
        for suspect, held in self.held:
            own = held.article_text if page.article_text else held.text
            # a menu or sidebar by its whole name is a wrapper only if articles begin in it
            may_wrap = suspect.by_part or page.article_text and not suspect.in_article
            prose = held.text > PROSE_RATIO * (held.tags + 1) and 2 * held.links < held.text
            if may_wrap and 2 * own > (page.article_text or page.text) or suspect.has_topic and prose:
                found.add(suspect.number)
        return frozenset(found)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Passes over declarations that the parser does not know, up to the end of the tag."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        _, region, in_article, skipped = self.open[-1] if self.open else ("", 0, False, False)
        if tag not in INLINE and not skipped:
            self.end_line()
        self.tags += 1
        self.n_tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        while self.open and self.open[-1][0] in CLOSES.get(tag, ()):
            self.close_element()
            _, region, in_article, skipped = self.open[-1] if self.open else ("", 0, False, False)
        # the id of a heading repeats its words
        named = [v for k, v in attrs if v and (k in ("class", "role") or k == "id" and tag not in HEADINGS)]
        names = NAME.findall(" ".join(named).lower()) if named else ()
        by_name = tag not in ("html", "body") and not SKIPPED_NAMES.isdisjoint(names)
        if tag in SKIPPED or tag == "header" and not in_article or by_name:
            whole = {tag, *" ".join(named).lower().split()}
            suspect = None
            if NEVER_WRAPPERS.isdisjoint(whole):
                by_part = tag == "form" or tag not in SKIPPED and tag != "header" and SKIPPED_NAMES.isdisjoint(whole)
                topic = {n for n in names if not n.isdigit()} - SKIPPED_NAMES - LAYOUT_NAMES
                has_topic = tag != "form" and by_part and bool(topic) and NEVER_WRAPPERS.isdisjoint(names)
                suspect = Suspect(self.n_suspects, by_part, has_topic, in_article)
                self.n_suspects += 1
            self.suspects.append((len(self.open) + 1, suspect, self.totals()))
            skipped = skipped or not suspect or suspect.number not in self.wrappers
        if tag in ARTICLE and not in_article:
            in_article = True
            self.regions += 1
            region = self.regions
        elif tag in SECTIONS and not in_article:
            self.regions += 1
            region = self.regions
        self.open.append((tag, region, in_article, skipped))
        self.open_links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if not any(o[0] == tag for o in self.open):
            return
        if tag not in INLINE and not self.open[-1][3]:
            self.end_line()
        while self.close_element() != tag:
            pass
        self.tags += 1

    def handle_data(self, data: str) -> None:
        size = len(data.strip())
        if all(suspect for _, suspect, _ in self.suspects):
            self.text += size
            if self.open and self.open[-1][2]:
                self.article_text += size
            if self.open_links:
                self.links += size
        if not (self.open and self.open[-1][3]):
            self.parts.append(data)
            self.only_links = self.only_links and (not size or bool(self.open_links))


def smoothed(ratios: list[float]) -> list[float]:
    """Each ratio as the Gaussian mean of its neighbourhood; the page's ends count only what exists."""
    sums, weights = [0.0] * len(ratios), [0.0] * len(ratios)
    for d, weight in enumerate(GAUSSIAN):
        for i in range(len(ratios) - d):
            for at, other in ((i, i + d), (i + d, i)) if d else ((i, i),):
                sums[at] += weight * ratios[other]
                weights[at] += weight
    return [a / b for a, b in zip(sums, weights)]


def threshold(values: list[float]) -> float:
    """Midpoint between the means of the low and the high values, once no value changes sides."""
    cut = sum(values) / len(values)
    for _ in range(len(values)):
        low = [v for v in values if v < cut]
        high = [v for v in values if v >= cut]
        new = (sum(low) / len(low) + sum(high) / len(high)) / 2 if low else cut
        if new == cut:
            break
        cut = new
    return cut


def read_page(html: str, wrappers: frozenset[int] = frozenset()) -> PageReader:
    reader = PageReader(wrappers)
    reader.feed(html)
    reader.close()
    reader.end_line()
    return reader


def main_text(html: str | None) -> str:
    """The page's content lines in page order, parted by an empty line."""
    reader = read_page(html or "")
    if wrappers := reader.found_wrappers():
        reader = read_page(html, wrappers)
    lines = [line for line in reader.lines if line.in_article] or reader.lines
    if not lines:
        return ""
    profile = smoothed([len(line.text) / (line.tags + 1) for line in lines])
    cut = threshold(profile)
    regions = {
        line.region for line, value in zip(lines, profile) if value >= cut or line.in_article and not line.only_links
    }
    kept, content_at = [], len(lines) + HEADING_GAP + 1  # from the end; where the content after a line begins
    for at in range(len(lines) - 1, -1, -1):
        if lines[at].region in regions:
            content_at = at
            kept.append(lines[at].text)
        elif lines[at].heading and content_at - at <= HEADING_GAP + 1:
            kept += (line.text for line in reversed(lines[at:content_at]))
            content_at = at
    return "\n\n".join(reversed(kept))


def describe(row: dict) -> dict:
    text = main_text(row["html"])
    return {"page_id": row["page_id"], "url": row["url"], "text": text, "n_chars": len(text)}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: its main text and the number of its characters."""
    schema = "page_id bigint, url string, text string, n_chars bigint"
    return map_rows(pages.select("page_id", "url", "html"), describe, schema)

"""The main text of web pages, found by scoring the document tree.

Every paragraph earns points for its length and its commas and passes them to
its ancestors, less with each level; a container's total is cut by the share of
its text that lies in links. The best container holds the article. Siblings
that score well or read like paragraphs are kept with it, and so are headings and
unlinked text between them or right before, however short. If the container
lies within an ``article`` or ``main`` element, all of that element is taken.

Menus, headers, footers, scripts and styles are left out beforehand. So are forms
and what the words in class and id call a sidebar, notice, advert or the like,
unless such an element holds the page's article or most of its text: a class such
as ``no-sidebar`` may well stand on the wrapper of everything. Headings are never judged by
name, nor is a section whose id merely repeats its own heading, such as ``related-work``,
unless most of it is links. Null and empty pages give an empty text. Nothing else is dropped or
shortened. Unclosed and misplaced tags are accepted as browsers accept them.
"""

from __future__ import annotations

import re
import unicodedata
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.session import ship_package
from sondeo.sources.tables import read_table

LEFT_OUT = frozenset("""
head script style noscript template nav header footer aside button select textarea
iframe object svg canvas audio video dialog menu
""".split())
WHOLE = ("article", "main")
BLOCKS = frozenset("""
html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody
tfoot tr td th blockquote pre figure figcaption address form fieldset details summary hgroup center hr
""".split()) | LEFT_OUT
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when one of the same set begins.
SELF_CLOSING = ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"})
BOUNDS = frozenset("ul ol dl table".split())
# Class and id words of what surrounds an article.
SURROUNDINGS = frozenset("""
ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar widget
comment comments disqus respond cookie cookies consent gdpr notice notices notification alert newsletter
subscribe subscription signup login social share sharing related recommended recommendations breadcrumb
breadcrumbs menu nav navbar navigation pagination pager footer header masthead popup modal overlay toolbar
skip hidden
""".split())
# Readers' replies can be longer than the article they follow.
REPLIES = frozenset("comment comments disqus respond".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
# A sibling is kept from this part of the best score, or as a paragraph of this length.
SIBLING_SHARE = 0.2
# An element named like surroundings needs this part of the page's points to be its text.
LEAST_PART = 1 / 3
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
PARAGRAPH_CHARS = 80
MOST_LINKED = 0.25
# A section that is named after its heading is read unless links make up this part of it.
MOSTLY_LINKS = 0.5


def _name_words(text: str) -> frozenset:
    """Lower-case words of a name or heading, without accents."""
    plain = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode()
    return frozenset(part.lower() for part in NAME_PARTS.findall(plain) if not part.isdigit())


class _Region:
    """What one element named like surroundings holds, without such elements inside it; or the rest of the page."""

    __slots__ = ("outer", "replies", "within", "left_out", "points", "articles", "all_points", "all_articles",
                 "topic", "kept_in", "heading", "chars", "linked")

    def __init__(self, outer: "_Region | None" = None, replies: bool = False, within: int = 0,
                 topic: frozenset = frozenset()):
        self.outer, self.replies, self.left_out = outer, replies, False
        self.within = within  # so many articles are around it
        self.points, self.articles = 0.0, 0
        self.all_points, self.all_articles = 0.0, 0  # with the regions inside
        self.topic = topic  # words of the id, if that alone names surroundings
        self.kept_in = self
        self.heading: str | None = None  # empty if the text begins otherwise
        self.chars = self.linked = 0

    def read(self, text: str, tag: str, linked: int):
        if self.heading is None:
            self.heading = text if tag in HEADINGS else ""
        if tag not in HEADINGS:
            self.chars += len(text)
            self.linked += linked

    def is_named_after_heading(self) -> bool:
        return bool(self.topic and self.heading and self.topic <= _name_words(self.heading)
                    and not self.topic <= REPLIES and self.linked <= MOSTLY_LINKS * self.chars)


class _Node:
    __slots__ = ("tag", "parent", "left_out", "region", "points", "chars", "linked", "first", "last")

    def __init__(self, tag: str, parent: "_Node | None", left_out: bool, region: _Region, first: int):
        self.tag, self.parent, self.left_out, self.region = tag, parent, left_out, region
        self.points, self.chars, self.linked = 0.0, 0, 0
        self.first, self.last = first, first  # its blocks


class _Tree(HTMLParser):
    """Reads a page into nodes and blocks of text in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.regions = [_Region()]
        self.root = self.at = _Node("", None, False, self.regions[0], 0)
        self.nodes = [self.root]
        self.blocks: list[tuple[str, _Node, int]] = []  # text, element and linked characters
        self.run: list[str] = []
        self.links = self.linked = 0

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.links += 1
        if tag not in BLOCKS:
            if tag == "br":
                self.run.append(" ")
            return
        self.end_block()
        self.make_room(tag)
        if tag in VOID:
            return
        region, named = self.at.region, frozenset()
        left_out = self.at.left_out or tag in LEFT_OUT
        if not left_out and tag in WHOLE:
            region.articles += 1
        elif not left_out and tag not in ("html", "body"):
            left_out = self.hidden(attrs)
            named = self.surroundings(attrs) if tag not in HEADINGS else named
            if named or tag == "form":
                region = _Region(region, not REPLIES.isdisjoint(named), self.articles_around(),
                                 self.topic(attrs) if tag != "form" else frozenset())
                self.regions.append(region)
        self.at = _Node(tag, self.at, left_out, region, len(self.blocks))
        self.nodes.append(self.at)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash at the end of a start tag means nothing in HTML

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in BLOCKS:
            return
        self.end_block()
        node = self.at
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.leave(node)

    def handle_data(self, data):
        if not self.at.left_out:
            self.run.append(data)
            if self.links:
                self.linked += len(data)

    def articles_around(self) -> int:
        count, node = 0, self.at
        while node:
            count += node.tag in WHOLE
            node = node.parent
        return count

    @staticmethod
    def hidden(attrs) -> bool:
        return any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)

    @staticmethod
    def surroundings(attrs) -> frozenset:
        """The words of an element's class, id and role that name surroundings."""
        return SURROUNDINGS.intersection(
            part.lower() for name, value in attrs if name in ("class", "id", "role") and value
            for part in NAME_PARTS.findall(value))

    @classmethod
    def topic(cls, attrs) -> frozenset:
        """The words of the id, if class and role don't name surroundings."""
        if cls.surroundings([(name, value) for name, value in attrs if name != "id"]):
            return frozenset()
        return _name_words(next((value for name, value in attrs if name == "id" and value), ""))

    def make_room(self, tag: str):
        """End what cannot contain ``tag``: open paragraphs and the item before."""
        if self.at.tag == "p":
            self.leave(self.at)
        for group in SELF_CLOSING:
            if tag in group:
                node = self.at
                while node and node.tag not in group and node.tag not in BOUNDS:
                    node = node.parent
                if node and node.tag in group:
                    self.leave(node)

    def leave(self, node: _Node):
        while self.at is not node:
            self.at.last = len(self.blocks)
            self.at = self.at.parent
        node.last = len(self.blocks)
        self.at = node.parent or self.root

    def end_block(self):
        if self.run:
            text = " ".join("".join(self.run).split())
            if text:
                self.blocks.append((text, self.at, min(self.linked, len(text))))
            self.run = []
        self.linked = 0

    def join_topics(self):
        """Sections named after their own heading belong to what is around them."""
        for text, node, linked in self.blocks:
            node.region.read(text, node.tag, linked)
        for region in self.regions[1:]:
            region.outer = region.outer.kept_in
            if region.is_named_after_heading():
                region.kept_in = region.outer
                region.outer.articles += region.articles
        for node in self.nodes:
            node.region = node.region.kept_in
        self.regions = [region for region in self.regions if region.kept_in is region]

    def judge_regions(self):
        """Leave out the surroundings, but nothing that holds the article."""
        for text, node, linked in self.blocks:
            if node.tag not in HEADINGS:
                node.region.points += _points(text) * (1 - linked / len(text))
        for region in reversed(self.regions):
            region.all_points += region.points
            region.all_articles += region.articles
            if region.outer:
                region.outer.all_points += region.all_points
                region.outer.all_articles += region.all_articles
        least = LEAST_PART * self.regions[0].all_points
        for region in self.regions[1:]:
            outer = region.outer
            has_article = region.all_articles and not outer.articles
            has_most = region.all_points > outer.points and region.all_points >= least and (
                outer.articles == region.within and not (region.replies and region.within and outer.points))
            region.left_out = outer.left_out or not (has_article or has_most)
            # from here on with all that is kept around it
            region.points += outer.points
            region.articles += outer.articles

    def score(self, text: str, at: _Node, linked: int):
        points = _points(text)
        node = at if at.tag not in ("p", "pre", *HEADINGS) else at.parent
        share = 1.0
        while node:
            node.points += points * share
            share /= 2
            node = node.parent
        node = at
        while node:
            node.chars += len(text)
            node.linked += linked
            node = node.parent

    def close_page(self):
        HTMLParser.close(self)
        self.end_block()
        self.leave(self.root)
        self.join_topics()
        self.judge_regions()
        for text, node, linked in self.blocks:
            if not node.region.left_out:
                self.score(text, node, linked)


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _rating(node: _Node) -> float:
    return node.points * (1 - node.linked / node.chars) if node.chars else 0.0


def _with_short_parts(tree: _Tree, places: list[int]) -> list[int]:
    """Places of the kept blocks with the headings and short paragraphs that belong to them."""
    def reads(place: int) -> bool:
        text, node, linked = tree.blocks[place]
        return node.tag in HEADINGS or node.region.left_out or linked <= MOST_LINKED * len(text)

    def is_part(place: int) -> bool:
        node = tree.blocks[place][1]
        return node.tag in ("p", *HEADINGS) and not node.region.left_out

    kept, first, last = set(places), min(places), max(places)
    kept.update(place for place in range(first, last) if reads(place))
    before = first
    while before and reads(before - 1):
        before -= 1
        if is_part(before):  # what stands before the first heading or paragraph is no part of the article
            first = before
    kept.update(range(first, min(places)))
    while last + 1 < len(tree.blocks) and tree.blocks[last + 1][1].tag == "p" and reads(last + 1):
        last += 1
        kept.add(last)
    return sorted(kept)


def main_text(html: str | None) -> str:
    """The blocks of the page's article, one per line."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close_page()
    best = max(tree.nodes, key=_rating)
    chosen = [best]
    outer, whole = best, None
    while outer:
        whole = outer if outer.tag in WHOLE else whole
        outer = outer.parent
    if whole:
        chosen = [whole]
    elif best.parent:
        enough = SIBLING_SHARE * _rating(best)
        chosen = [node for node in tree.nodes if node.parent is best.parent and (
            node is best or _rating(node) >= enough > 0 or node.tag == "p" and node.chars >= PARAGRAPH_CHARS
            and node.linked <= MOST_LINKED * node.chars)]
    places = [place for node in chosen for place in range(node.first, node.last)]
    if places and not whole:
        places = _with_short_parts(tree, places)
    return "\n".join(text for text, at, _ in map(tree.blocks.__getitem__, places) if not at.region.left_out)


def extractor(spark: SparkSession):
    """A column function from HTML to the page's main text."""
    ship_package(spark)

    @F.arrow_udf("string")
    def page_text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return page_text.asNondeterministic()  # or it would run again for each use of the text


def extract(pages: DataFrame) -> DataFrame:
    """Pages ``page_id, url, html`` with their main text and its code points."""
    texts = pages.select("page_id", "url", extractor(pages.sparkSession)(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, store: str) -> DataFrame:
    """Main text of every page of a store."""
    return extract(read_table(spark, store, "pages"))

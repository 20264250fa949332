"""HTML extraction: the main text of web pages, without the templates of their sites.

Every element's subtree gets a hash of its tags and text. Spark counts on how many pages
of a host each hash occurs. Blocks around the main part that recur on several of them are the
site's template and are deleted, and so are boxes within the main part that several different
articles have. What marks itself as something else than the article, by its tag or by its
class, goes as well, as such parts may differ from page to page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgflow.llm.storage import corpus, save

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split())
# Elements whose contents are never the article's text.
OTHER_TAGS = frozenset("""aside button canvas datalist dialog embed footer form head iframe input menu nav noscript
    object option script select style svg template textarea title""".split())
# Whole classes, ids and roles of parts that aren't the article.
OTHER_NAMES = frozenset("""ad ads adsense advert advertisement advertisements adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice notices popup promo promotion related reply replies respond
    share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets
    ad-banner ad-container ad-slot comment-body comment-list comments-area cookie-banner cookie-notice main-menu
    main-nav nav-menu related-posts share-buttons side-bar site-footer site-header site-nav social-links social-share
    widget-area""".split())
COMMENT_NAMES = frozenset("comment comments comment-body comment-list reply replies respond".split())
MAIN = frozenset(["article", "main"])
# Blocks that hold others: menus and boxes, which may also stand between an article's paragraphs.
GROUPS = frozenset("div dl ol section table ul".split())


class Element:
    """An element with its parts, strings and elements in page order."""

    __slots__ = ("tag", "names", "parts", "hash", "has_text", "has_main", "has_plain_main", "chars", "own_chars")

    def __init__(self, tag: str, names: frozenset[str]) -> None:
        self.tag, self.names, self.parts = tag, names, []
        self.hash, self.has_text, self.has_main = 0, False, False
        # Whether a main part is in it, but not in an aside or the like; text in all, and outside inner articles.
        self.has_plain_main, self.chars, self.own_chars = False, 0, 0

    def close(self) -> None:
        """Set what depends on the parts, which are complete now."""
        seen = xxhash.xxh3_64(self.tag)
        for part in self.parts:
            if isinstance(part, str):
                if text := " ".join(part.split()):
                    self.has_text = True
                    seen.update(text)
                    self.chars += len(text)
                    self.own_chars += len(text)
            else:
                self.has_text |= part.has_text
                is_main = part.tag in MAIN and not part.names & OTHER_NAMES
                self.has_main |= part.has_main or is_main
                if part.tag not in OTHER_TAGS:
                    self.has_plain_main |= is_main or part.has_plain_main and not part.names & OTHER_NAMES
                    self.chars += part.chars
                    self.own_chars += part.own_chars if part.tag != "article" else 0
                seen.update(part.hash.to_bytes(8))
        self.hash = seen.intdigest()

    def is_other(self, in_main: bool, plain_main: bool = False) -> bool:
        """Whether the element is something else than the article or what holds it.

        ``in_main`` says that it lies in an article or main element. What holds such an element
        is spared, unless ``plain_main``: then the page has one in an ordinary place, and those
        in menus, sidebars or comments are not the article.
        """
        if self.tag in ("html", "body") or not plain_main and (self.has_main or self.tag in MAIN):
            return False
        if self.tag in MAIN:
            return bool(self.names & COMMENT_NAMES)
        if self.tag == "header":
            return not in_main and not self.has_plain_main
        names = self.names - {"header"} if in_main else self.names
        return self.tag in OTHER_TAGS or bool(names & OTHER_NAMES)


class PageParser(HTMLParser):
    """Builds the tree of a page; tags that are missing or in excess don't matter."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("page", frozenset())
        self.open = [self.root]
        self.closed: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end("p", BLOCKS - {"p"})
        if tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self._end(tag, frozenset(["ul", "ol", "dl", "table", "select"]) | ({"tr"} if tag in ("td", "th") else set()))
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")) if attrs else ""
        element = Element(tag, frozenset(names.lower().split()))
        self.open[-1].parts.append(element)
        if tag in VOID:
            element.close()
        else:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do: only void elements end themselves

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, frozenset())

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)

    def _end(self, tag: str, limits: frozenset[str]) -> None:
        """Close the innermost open ``tag`` and all inside it, unless a limit comes first."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                self._close_to(k)
                return
            if self.open[k].tag in limits:
                return

    def _close_to(self, k: int) -> None:
        while len(self.open) > k:
            element = self.open.pop()
            element.close()
            self.closed.append(element)


def parse_page(html: str | None) -> tuple[Element, list[Element]]:
    """The root of a page's tree, and all elements that can hold text."""
    parser = PageParser()
    parser.feed(re.sub(r"<[/!?a-zA-Z][^<>]*\Z", "", html or ""))  # a page may break off within a tag
    parser.close()
    parser._close_to(0)
    return parser.root, parser.closed


def _own_part(root: Element, closed: list[Element], template: frozenset[int]) -> Element:
    """The smallest element with nine tenths of the text that the page doesn't share with others."""
    own: dict[int, int] = {}
    for e in closed:
        own[id(e)] = 0 if e.hash in template or e.is_other(False) else sum(
            len(p.strip()) if isinstance(p, str) else own.get(id(p), 0) for p in e.parts)
    part = root
    while inner := [p for p in part.parts if not isinstance(p, str) and 10 * own.get(id(p), 0) > 9 * own[id(root)]]:
        part = inner[0]
    return part


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one a line, without the site's blocks, whose hashes are in ``template``.

    If a page marks its main part, that part is taken and nothing else. An article within an
    article is a comment or a teaser, unless it has more text than the outer one has besides.
    The main part, or in other pages the part with nearly all of the page's own text, loses
    only groups of blocks to the template.
    """
    return _text_of(*parse_page(html), template)


def _text_of(root: Element, closed: list[Element], template: frozenset[int] = frozenset()) -> str:
    own_part = _own_part(root, closed, template) if template and not root.has_main else None
    lines, line = [], []

    def end_line() -> None:
        if text := " ".join("".join(line).split()):
            lines.append(text)
        line.clear()

    todo: list = [(root, None, False)]
    while todo:
        part, main, in_own = todo.pop()
        if part is None:
            end_line()
        elif isinstance(part, str):
            if main or not root.has_main:
                line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.is_other(main is not None, root.has_plain_main):
            if part.tag == "article" and main and main.tag == "article" and part.chars <= main.own_chars:
                continue
            main, in_own = part if part.tag in MAIN else main, in_own or part is own_part
            if part.hash in template and not part.has_main and part.tag not in MAIN and (
                    part.tag in GROUPS or not main and not in_own):
                continue
            if part.tag in BLOCKS:
                end_line()
                todo.append((None, main, in_own))
            todo.extend((p, main, in_own) for p in reversed(part.parts))
    end_line()
    return "\n".join(lines)


def _surroundings(root: Element) -> set[int]:
    """Hashes of the blocks with text that neither are, hold nor lie in a main part."""
    found, todo = set(), [root]
    while todo:
        part = todo.pop()
        if part.has_text and part.tag not in MAIN and not part.is_other(False):
            if part.tag in BLOCKS and part.tag not in ("html", "body") and not part.has_main:
                found.add(part.hash)
            todo.extend(p for p in part.parts if not isinstance(p, str))
    return found


def _boxes(root: Element) -> set[int]:
    """Hashes of the groups of blocks with text within main parts."""
    found, todo = set(), [(root, False)]
    while todo:
        part, in_main = todo.pop()
        if part.has_text and not part.is_other(in_main, root.has_plain_main):
            if in_main and part.tag in GROUPS and not part.has_main:
                found.add(part.hash)
            todo.extend((p, in_main or part.tag in MAIN) for p in part.parts if not isinstance(p, str))
    return found


def _subtree_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    signed = lambda h: h - (1 << 63)
    for batch in batches:
        rows = []
        for host, html, key in zip(*(c.to_pylist() for c in batch.columns)):
            root, closed = parse_page(html)
            text = _text_of(root, closed)
            rows.append((host, signed(xxhash.xxh3_64_intdigest(text)), list(map(signed, _surroundings(root))), key, False, not root.has_main))
            if root.has_main and (boxes := _boxes(root)):
                # Copies of an article with small changes are one article: they share its longest block.
                longest = max(text.split("\n"), key=len)
                rows.append((host, signed(xxhash.xxh3_64_intdigest(longest)), list(map(signed, boxes)), key, True, True))
        types = [pa.string(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.bool_(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)],
                                         ["host", "page", "subtrees", "key", "inner", "wanted"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py(), frozenset(h + (1 << 63) for h in template.as_py() or ()))
                 for html, template in zip(batch.column(1), batch.column(2))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", min_pages: int = 10) -> DataFrame:
    """All rows with their columns but the html, and ``text``, the page's main text.

    A block outside the main part belongs to a site's template if at least ``min_pages``
    pages of the host have it; pages with the same text count once. So does a group of blocks
    within the main parts of as many different articles. ``text`` replaces a column of that
    name. A null or empty page has an empty text; pages without a url are one host.
    """
    others = [c for c in pages.columns if c not in (html_col, "text")]
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?:[^:/?#]+:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(html_col).alias("html"),
                        host.alias("host"))
    rows = rows.withColumn("key", F.xxhash64("html"))
    blocks = save(rows.select("host", "html", "key").mapInArrow(
        _subtree_hashes, "host string, page bigint, subtrees array<bigint>, key bigint, inner boolean, wanted boolean")
        .select("host", "page", "key", "inner", "wanted", F.explode("subtrees").alias("subtree")).distinct())
    shared = (blocks.select("host", "page", "inner", "subtree").distinct().groupBy("host", "inner", "subtree").count()
              .where(F.col("count") >= min_pages).select("host", "inner", "subtree"))
    # Each page gets only its own shared blocks, as a large host has very many. Pages that
    # mark their main part need only those within it.
    templates = save(blocks.where("wanted").join(shared, ["host", "inner", "subtree"])
                     .groupBy("host", "key").agg(F.collect_list("subtree").alias("template")))
    joined = rows.join(templates, ["host", "key"], "left").select("row", "html", "template")
    texts = joined.mapInArrow(_texts, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return texts.select(*(F.col(f"row.`{c}`").alias(c) for c in others), "text")


def page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_text(corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

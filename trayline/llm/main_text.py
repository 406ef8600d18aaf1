"""The main text of web pages, found by what the pages of a host agree on.

Each page proposes the container that holds its readable text.  Containers are
named by their path of tags and classes, with numbers generalised, and the
pages of a host vote.  The winning path then decides what is extracted from
every page of the host, also from those whose own text would have misled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.texts import saved

NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
# The rest of a tag up to its bracket; one inside quotation marks doesn't count.
REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
# Elements nested deeper count as part of those around them, as in browsers.
DEEPEST = 512
CLASS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp"}
CONTAINERS = {"body", "main", "article", "section", "div", "td", "table", "tr", "tbody", "center", "nav", "header",
              "footer", "aside", "form", "dialog", "menu", "head", "select", "button", "figure", "blockquote", "ul", "ol", "dl"}
LEFT_OUT = {"nav", "footer", "aside", "form", "dialog", "menu", "head", "select", "button"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
# Names in a class, id or role of something other than the article, alone or with words for its form.
OTHER = set("""ad ads advert adverts advertisement banner promo promotion sponsor sponsored cookie cookies consent notice
popup modal overlay sidebar widget menu nav navbar navigation breadcrumb breadcrumbs masthead footer comment comments disqus
replies respond related recommended share sharing social newsletter subscribe signup login search pagination pager toolbar
hidden complementary contentinfo""".split())
FORM = set("""area bar block box button buttons container content form group inner item items left link links list main outer
panel post posts right section site slot top bottom unit wrap wrapper""".split())
# A header names the page's own only outside an article; inside it holds the title.
HEADER = {"header"}
# An element with such a class or id is no advert or menu, whatever its other classes say.
ARTICLE = {"article", "content", "entry", "post", "story"}
# Words of a class or id that name a whole article.
CONTENT = re.compile(r"(?:^|[^a-z])(?:article|content|entry|post|story)(?:$|[^a-z])")
# Containers that are only part of an article, even if they hold most of it.
PARTS = {"ul", "ol", "dl", "table", "tbody", "tr", "blockquote", "figure"}
# The proposed container holds at least this share of a page's readable text.
MOST = 0.8


class _Container:
    """An element around text."""

    def __init__(self, tag: str, names: str, parent: _Container | None):
        # A body also ends a head that was never closed.
        self.parent = None if tag == "body" else parent
        words = [set(re.split("[^a-z]+", name)) - {""} for name in names.split()]
        article = tag in ("article", "main") or any(w and w <= ARTICLE for w in words)
        self.in_article = article or bool(self.parent and self.parent.in_article)
        other = OTHER if self.in_article else OTHER | HEADER
        self.unread = tag in LEFT_OUT or tag == "header" and not self.in_article
        self.named_other = tag != "body" and not any(w and w <= ARTICLE for w in words) and any(
            w & other and w <= other | FORM for w in words)
        self.holds_main = False

    def around(self) -> Iterator[_Container]:
        """The element and those that enclose it."""
        at: _Container | None = self
        while at:
            yield at
            at = at.parent

    def is_left_out(self) -> bool:
        return self.unread or self.named_other and not self.holds_main


def tags(html: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """The page cut at its tags: the text before each, its name in lower case, whether it
    closes an element, and its attributes.  Comments and declarations have no name.

    Every character is looked at a bounded number of times: once quotation marks turn out
    not to be closed, they no longer hide brackets."""
    at, quotes = 0, True
    begin = html.find("<")
    while begin >= 0:
        name = NAME.match(html, begin + 1)
        if html.startswith("<!--", begin):
            end = html.find("-->", begin + 4)
            end = len(html) if end < 0 else end + 3
        elif name or html[begin + 1:begin + 2] in ("!", "?"):
            rest = REST.match(html, name.end()) if name and quotes else None
            quotes = quotes and (rest is not None or not name)
            end = rest.end() if rest else html.find(">", begin) + 1
            if not end:
                break
        else:  # a bracket in the text
            begin = html.find("<", begin + 1)
            continue
        text = html[at:begin]
        closes, tag = (bool(name[1]), name[2].lower()) if name else (False, None)
        at = end
        if tag in RAW and not closes and html[end - 2] != "/":
            closing = re.compile(f"</{tag}\\s*>", re.IGNORECASE).search(html, end)
            at = closing.end() if closing else len(html)
        yield text, tag, closes, html[name.end():end - 1] if name else ""
        begin = html.find("<", at)
    yield html[at:], None, False, ""


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page outside menus, adverts and the like: the path of
    the containers around each, its text, and its characters inside links."""
    open_tags: list[tuple[str, str, _Container]] = []  # tag, name in paths, element
    found: list[tuple[tuple[str, ...], str, int, _Container | None]] = []
    path: tuple[str, ...] = ()
    text: list[str] = []
    linked = in_link = deeper = 0

    def block() -> None:
        nonlocal linked
        whole = " ".join(unescape("".join(text)).split())
        if whole:
            found.append((path, whole, linked, open_tags[-1][2] if open_tags else None))
        text.clear()
        linked = 0

    for before, tag, closes, attributes in tags(html):
        text.append(before)
        linked += in_link * len(before)
        if tag is None or tag in RAW:
            continue
        if tag == "a":
            in_link = int(not closes)
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        block()
        if tag not in CONTAINERS:
            continue
        if deeper or not closes and len(open_tags) == DEEPEST:
            deeper += -1 if closes else 1
            continue
        if not closes:
            names = " ".join(a or b or c for a, b, c in CLASS.findall(attributes)).lower() if attributes else ""
            name = ".".join([tag, *sorted(re.sub(r"\d+", "#", names).split())])
            own = _Container(tag, names, open_tags[-1][2] if open_tags else None)
            open_tags.append((tag, name, own))
            if tag == "main":
                for outer in own.around():
                    outer.holds_main = True
        else:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
        path = tuple(name for _, name, _ in open_tags)
    block()
    for path, whole, linked, inner in found:
        if not inner or not any(c.is_left_out() for c in inner.around()):
            yield path, whole, linked


def whole_article(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path of the article that a container is part of: its title, lead or other
    paragraphs may stand outside the container with most of the text."""
    tags = [name.split(".")[0] for name in path]
    for tag in ("article", "main"):
        if tag in tags:
            return path[:len(tags) - tags[::-1].index(tag)]
    for depth, name in enumerate(path, 1):
        if tags[depth - 1] != "body" and CONTENT.search(name):
            return path[:depth]
    while path and tags[len(path) - 1] in PARTS:
        path = path[:-1]
    return path


def proposed_path(html: str) -> str | None:
    """Path of the article around the deepest container with most of the page's text; links count against it."""
    held: dict[tuple[str, ...], int] = {}
    total = 0
    for path, text, linked in blocks(html):
        worth = max(0, len(text) - 2 * linked)
        total += worth
        for depth in range(len(path) + 1):
            held[path[:depth]] = held.get(path[:depth], 0) + worth
    enough = [path for path, worth in held.items() if total and worth >= MOST * total]
    return ">".join(whole_article(max(enough, key=len))) if enough else None


def extracted(html: str, path: str | None) -> str:
    """The page's blocks inside the containers with this path, or, if it has none
    there, inside the one that the page itself proposes."""
    parts = tuple(path.split(">")) if path else ()
    found = list(blocks(html))
    inside = [text for own, text, _ in found if own[:len(parts)] == parts]
    if not inside and found:
        own = proposed_path(html)
        parts = tuple(own.split(">")) if own else ()
        inside = [text for path_, text, _ in found if path_[:len(parts)] == parts]
    return "\n".join(inside)


def host(url: Column) -> Column:
    """The host of a URL in lower case, without ``www.``; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1), F.lit(""))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages`` (with ``html``).

    Blocks are joined by line breaks in page order, white space within a block
    is one blank, character references are decoded.  A null page, or one without
    readable text, gives the empty text.  Pages without a host vote together.
    Votes of equal number go to the longer path.  Repeated rows are kept.
    """
    @F.arrow_udf("string")
    def propose(html: pa.Array) -> pa.Array:
        return pa.array(map(proposed_path, html.to_pylist()), pa.string())

    @F.arrow_udf("string")
    def extract(html: pa.Array, path: pa.Array) -> pa.Array:
        return pa.array(map(extracted, html.to_pylist(), path.to_pylist()), pa.string())

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host(F.col("url")).alias("host"))
    votes = (rows.select("host", propose("html").alias("path")).where("path is not null")
             .groupBy("host", "path").count())
    # Written first, so that Spark knows its size: a small table goes to the pages, and
    # only for a large one are the pages shuffled, a very frequent host over several tasks.
    winners = saved(votes.groupBy("host").agg(F.max_by("path", F.struct("count", F.length("path"), "path")).alias("path")),
                    "host-paths")
    return rows.join(winners, "host", "left").select("page_id", "url", extract("html", "path").alias("text"))

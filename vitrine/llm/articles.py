"""The main text of web pages.

A page's elements form a tree, of which the text blocks are the leaves. Menus,
footers, adverts and the like are left out by their element, role or name.
Every other block passes points for its length and commas to the containers
around it, fewer to those further away, discounted by the share of its text
that lies in links. The container with most points holds the article; blocks
beside it that score alike, and headings above it, belong to it too.

Pages are read once from start to end, however broken their markup is.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never the page's text. That of the first kind has
#: no markup of its own.
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
HIDDEN = RAW | frozenset("audio button canvas datalist dialog head object select svg template video".split())
#: Elements and roles around the article, and words that name such parts.
ASIDE = frozenset("aside footer form header menu nav search".split())
ASIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
ASIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promoted promotion recommendations recommended related reply replies respond share sharing "
    "sidebar signup skyscraper social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: A name that starts like this tells what a page has, not what a part is.
ABOUT_WORDS = frozenset("has is no not with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Which open elements a new one ends.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
ENDS |= dict.fromkeys(["tbody", "thead", "tfoot"], {"tr", "td", "th", "tbody", "thead", "tfoot"})

#: Characters that earn as much as one comma.
COMMA_CHARS = 100
#: Containers around a block that get points: all, half, a third.
LEVELS = 3
#: Share of the best score that makes a neighbour part of the article.
NEIGHBOUR = 0.2
#: A list of short links is a menu, wherever it stands.
MENU_LINKS = 3
MENU_SHARE = 0.8
MENU_CHARS = 30

_MARKUP = re.compile(r"<(?:!--|/?[a-zA-Z]|[!?/])")
_NAME = re.compile(r"[^\s/>]*")
#: The end of a tag, or a quoted value in which a ``>`` does not end it.
_TAG_END = re.compile(r""">|=[ \t\r\n\f]*(["'])""")
_ATTRIBUTE = re.compile(
    r"""(?:^|[\s"'/])(class|id|role|hidden|style|aria-hidden)(?![\w-])(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""",
    re.IGNORECASE,
)
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def tags(page: str) -> Iterator[tuple[str, str, str]]:
    """``(text before, tag name, attributes)`` for every tag of a page, in
    lower case, end tags with a slash; the last one has no name. Comments and
    the content of scripts and the like are skipped. Markup that never ends
    takes the rest of the page, as in browsers."""
    at, text_from, texts = 0, 0, []
    endless: set[str] = set()  # quotes that have no partner further on
    while found := _MARKUP.search(page, at):
        start = found.start()
        if start > text_from:
            texts.append(page[text_from:start])
        if found.group() == "<!--":
            end = page.find("-->", start + 2)
            at = text_from = end + 3 if end >= 0 else len(page)
            continue
        if not found.group()[-1].isalpha():
            end = page.find(">", start)
            at = text_from = end + 1 if end >= 0 else len(page)
            continue
        name = _NAME.match(page, start + 1 + (found.group()[1] == "/"))
        at = name.end()
        while (stop := _TAG_END.search(page, at)) and stop.group() != ">":
            quote, at = stop.group(1), stop.end()
            if quote not in endless:
                end = page.find(quote, at)
                if end >= 0:
                    at = end + 1
                else:
                    endless.add(quote)
        if not stop:
            text_from = len(page)
            break
        tag = name.group().lower()
        at = text_from = stop.end()
        if found.group()[1] == "/":
            yield "".join(texts), "/" + tag, ""
        else:
            yield "".join(texts), tag, page[name.end() : stop.start()]
            if tag in RAW:
                close = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(page, at)
                at = text_from = close.start() if close else len(page)
        texts = []
    yield "".join([*texts, page[text_from:]]), "", ""


def _is_aside(tag: str, attributes: str) -> bool:
    """Whether an element is named as something beside the article."""
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    for match in _ATTRIBUTE.finditer(attributes):
        key, value = match.group(1).lower(), next((v for v in match.groups()[1:] if v is not None), "")
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true" or key == "style" and _UNSEEN.search(value):
            return True
        if key == "role" and value.lower() in ASIDE_ROLES:
            return True
        if key in ("class", "id"):
            for name in value.split():
                words = [w.lower() for w in _NAME_WORDS.findall(name)]
                if words and words[0] not in ABOUT_WORDS and not ASIDE_WORDS.isdisjoint(words):
                    return True
    return False


class _Page:
    """A page's tree of elements. Element 0 is the page itself."""

    def __init__(self, page: str):
        self.tag, self.parent = [""], [-1]
        self.left_out = [False]
        self.text: list[str] = []
        self.linked: list[int] = []  # characters of each text block in links
        self.links: list[int] = []
        self.owner: list[int] = []
        self._stack, self._open = [0], Counter()
        self._pieces: list[str] = []
        self._in_links = self._count = 0
        link = False
        for text, tag, attributes in tags(page):
            if text:
                self._pieces.append(html.unescape(text))
                self._in_links += len(text.strip()) if link else 0
            name = tag.lstrip("/")
            if name == "a":
                link = tag == "a"
                self._count += link
            elif tag.startswith("/"):
                self._close(name)
            elif tag == "br":
                self._pieces.append(" ")
            else:
                self._begin(tag, tag in HIDDEN or _is_aside(tag, attributes))
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.text.append(text)
                self.linked.append(min(self._in_links, len(text)))
                self.links.append(self._count)
                self.owner.append(self._stack[-1])
            self._pieces = []
        self._in_links = self._count = 0

    def _pop(self) -> None:
        self._open[self.tag[self._stack.pop()]] -= 1

    def _begin(self, tag: str, left_out: bool) -> None:
        """Open an element, if it matters: one within a line does only when it
        is left out or could be taken for the end of such a one."""
        if tag in BLOCKS or left_out:
            self._end_block()
        elif not self._open[tag]:
            return
        if tag in BLOCKS:
            if self._open["p"]:
                self._close("p")
            while self.tag[self._stack[-1]] in ENDS.get(tag, ()):
                self._pop()
        if tag in VOID:
            return
        self.tag.append(tag)
        self.parent.append(self._stack[-1])
        self.left_out.append(left_out)
        self._stack.append(len(self.tag) - 1)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in BLOCKS or self._open[tag] and self.left_out[self._stack[-1]]:
            self._end_block()
        if not self._open[tag]:
            return
        while self.tag[self._stack[-1]] != tag:
            self._pop()
        self._pop()


def main_text(page: str | None) -> str:
    """The text of a page's article: its blocks in page order, one a line."""
    if not page:
        return ""
    tree = _Page(page)
    tag, parent, count = tree.tag, tree.parent, len(tree.tag)

    holds_main = [False] * count
    in_article = [False] * count
    for i in range(count - 1, 0, -1):
        holds_main[parent[i]] |= holds_main[i] or tag[i] in ("main", "article")
    inside: list[bool] = [False] * count  # in a part that is left out
    only_headings = [False] * count
    for i in range(1, count):
        up = parent[i]
        in_article[i] = in_article[up] or tag[i] in ("main", "article")
        beside = tag[i] in ASIDE
        if tag[i] == "header" and in_article[i]:
            beside, only_headings[i] = False, True
        if tag[i] in ("form", "header") and holds_main[i]:  # some pages are one big form
            beside = False
        only_headings[i] |= only_headings[up]
        inside[i] = inside[up] or tree.left_out[i] or beside

    menus = _menus(tree)
    blocks = [
        k for k, i in enumerate(tree.owner)
        if not inside[i] and i not in menus and (not only_headings[i] or tag[i] in HEADINGS)
    ]
    score = [0.0] * count
    for k in blocks:
        points = 1 + tree.text[k].count(",") + len(tree.text[k]) / COMMA_CHARS
        points *= 1 - tree.linked[k] / len(tree.text[k])
        at = tree.owner[k]
        if tag[at] in HEADINGS or tag[at] in ("p", "pre", "li", "td"):
            at = parent[at]
        for level in range(1, LEVELS + 1):
            if at < 0:
                break
            score[at] += points / level
            at = parent[at]
    if not blocks:
        return ""
    best = max(range(count), key=lambda i: (score[i], -i))
    least = NEIGHBOUR * score[best]
    at = best
    while at > 0:  # an article may have several sections
        if tag[at] in ("article", "main"):
            best = at
            break
        at = parent[at]

    # Whether each element lies in the article.
    kept = [False] * count
    for i in range(count):
        beside = i > 0 and parent[i] == parent[best] and (score[i] >= least or i < best and tag[i] in HEADINGS)
        kept[i] = i == best or beside or i > 0 and kept[parent[i]]
    around = parent[best]
    return "\n".join(
        tree.text[k] for k in blocks
        if kept[tree.owner[k]] or _is_prose(tree, k) and around in (tree.owner[k], parent[tree.owner[k]])
    )


def _is_prose(tree: _Page, block: int) -> bool:
    """Whether a block beside the article reads like a part of it."""
    text = tree.text[block]
    return len(text) >= COMMA_CHARS and tree.linked[block] < len(text) / 4


def _menus(tree: _Page) -> set[int]:
    """Elements in lists that hold little but short links."""
    lists: dict[int, int] = {}
    for i, (tag, up) in enumerate(zip(tree.tag, tree.parent, strict=True)):
        if tag in ("ul", "ol", "menu", "dl"):
            lists[i] = i
        elif up in lists:
            lists[i] = lists[up]
    size, linked, links = Counter(), Counter(), Counter()
    for text, in_links, count, owner in zip(tree.text, tree.linked, tree.links, tree.owner, strict=True):
        if owner in lists:
            size[lists[owner]] += len(text)
            linked[lists[owner]] += in_links
            links[lists[owner]] += count
    menus = {
        i for i, count in links.items()
        if count >= MENU_LINKS and linked[i] >= MENU_SHARE * size[i] and linked[i] <= MENU_CHARS * count
    }
    return {i for i, held in lists.items() if held in menus}


def article_texts(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each in a column ``text_col``, which
    replaces one of that name.

    White space within a block becomes one space, and blocks are joined by
    line breaks. Character references are decoded. A NULL or empty page, and
    one without an article, gives an empty text. Long pages are read whole.
    """

    @F.pandas_udf("string")
    def extracted(values: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in values], dtype=object)

    return pages.withColumn(text_col, extracted(html_col))


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return article_texts(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

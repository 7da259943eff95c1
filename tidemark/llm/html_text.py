"""Main text of web pages, without what a site repeats around it.

Every element's subtree gets a hash. Spark counts, for each host, on how many
different pages a subtree occurs; those found on many are the site's template
and are deleted. Elements that are never text, such as menus, forms and
adverts, go by their tag or class even if they occur once. An article and what
it lies in stay whatever their class says: sites put topics and layout there.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged
from tidemark.llm.urls import split_url

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = ("script", "style", "textarea", "title", "iframe", "noscript", "xmp")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby"
    " s samp small span strike strong sub sup time tt u var wbr td th".split()
)
NEVER_TEXT = frozenset(
    "head script style textarea title iframe noscript template nav header footer aside button select"
    " dialog menu object svg canvas audio video map".split()
)
MAIN = frozenset(["article", "main"])
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd figcaption".split())
# Words of a class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice"
    " notices popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
# Words of a class or id that name the article's own place.
CONTENT = frozenset("article body content entry main page post story text".split())
COMMENTS = frozenset("comment comments disqus replies".split())
# Parts that a page has but a form to fill in does not: a form with one of them is the page's frame.
PAGE_PARTS = frozenset("nav header footer article main".split())
# A start tag of the key ends an open element of the value's tags.
ENDS = {
    **dict.fromkeys(
        "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav"
        " ol p pre section table ul".split(),
        frozenset(["p"]),
    ),
    "li": frozenset(["li", "p"]),
    "dt": frozenset(["dt", "dd", "p"]),
    "dd": frozenset(["dt", "dd", "p"]),
    "tr": frozenset(["tr", "td", "th", "p"]),
    "td": frozenset(["td", "th", "p"]),
    "th": frozenset(["td", "th", "p"]),
    "option": frozenset(["option"]),
    "body": frozenset(["head"]),
}
# Elements that an implied end does not reach beyond.
_SCOPES = frozenset("html body table ul ol dl td th article main section div nav aside footer header form".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)>", re.DOTALL
)
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE) for tag in RAW}
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


@dataclass
class Element:
    """An element of a page, with the hash of its subtree once it is closed."""

    tag: str
    parent: int
    dropped: bool
    main: bool = False  # whether it is an article or lies in one
    surrounds: bool = False  # whether its class, id or role says that it is no part of an article
    comments: bool = False  # whether it lies among the readers' comments
    around: bool = False  # whether an article lies in it
    framing: bool = False  # whether a part of the page, such as its menu, lies in it
    parts: list[bytes] = field(default_factory=list)
    mark: int = 0
    has_text: bool = False


def _names(attributes: str) -> list[list[str]]:
    """The words of each class, id and role."""
    names = " ".join("".join(found) for found in _NAMED.findall(attributes)).split()
    return [[w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()) if w] for name in names]


def _surrounds(names: list[list[str]]) -> bool:
    """Whether a class, id or role says that the element is no part of an article.

    Beside a name for the article's place, such as "content" or "post-12", names
    like "right-sidebar" or "category-social" tell of its layout or topic.
    """
    whole = any(words and SURROUNDINGS.issuperset(words) for words in names)
    if not whole and any(words and CONTENT.issuperset(words) for words in names):
        return False
    return any(
        words and words[0] not in ("has", "with", "no", "without") and not SURROUNDINGS.isdisjoint(words) for words in names
    )


def parse(page: str | None) -> tuple[list[Element], list[tuple[str, int]]]:
    """Elements of a page in order, and its blocks of text, each with its innermost element.

    Unclosed elements end with their parent. The first element is the page itself.
    """
    page = page or ""
    elements = [Element("", -1, False)]
    blocks: list[tuple[str, int]] = []
    text: list[str] = []
    open_: list[int] = [0]
    owner = 0

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append((joined, owner))
            elements[owner].parts.append(joined.encode("utf-8", "surrogatepass"))
            elements[owner].has_text = True

    def close(depth: int) -> None:
        while len(open_) > depth:
            element = elements[open_.pop()]
            element.mark = xxhash.xxh3_64_intdigest(b"\0".join([element.tag.encode(), *element.parts])) - (1 << 63)
            above = elements[element.parent]
            above.parts.append(element.mark.to_bytes(8, "little", signed=True))
            above.has_text |= element.has_text
            element.parts = []

    at = 0
    while found := _TOKEN.search(page, at):
        text.append(page[at : found.start()])
        at = found.end()
        ending, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag in ("br", "td", "th"):
                text.append(" ")
            continue
        end_block()
        if ending:
            for depth in range(len(open_) - 1, 0, -1):
                if elements[open_[depth]].tag == tag:
                    close(depth)
                    break
            owner = open_[-1]
            continue
        implied = ENDS.get(tag, frozenset())
        reach = len(open_)
        for depth in range(len(open_) - 1, 0, -1):
            name = elements[open_[depth]].tag
            if name in implied:
                reach = depth
            elif name in _SCOPES:
                break
        close(reach)
        if tag in VOID or attributes.endswith("/") and tag in ("svg", "path"):
            owner = open_[-1]
            continue
        element = Element(tag, open_[-1], elements[open_[-1]].dropped or tag in NEVER_TEXT)
        names = _names(attributes) if attributes and tag not in ("html", "body") else []
        element.comments = elements[element.parent].comments or any(words and COMMENTS.issuperset(words) for words in names)
        if not element.dropped and tag in MAIN and not element.comments:
            above = element.parent
            while above >= 0 and not elements[above].around:
                elements[above].around = True
                above = elements[above].parent
        elif not element.dropped:
            element.surrounds = tag == "form" or element.comments or _surrounds(names)
        if tag in PAGE_PARTS and not element.comments:
            above = element.parent
            while above >= 0 and not elements[above].framing:
                elements[above].framing = True
                above = elements[above].parent
        elements.append(element)
        if tag in RAW:
            end = _RAW_END[tag].search(page, at)
            elements[-1].parts.append(page[at : end.start() if end else len(page)].encode("utf-8", "surrogatepass"))
            at = end.end() if end else len(page)
            open_.append(len(elements) - 1)
            close(len(open_) - 1)
        else:
            open_.append(len(elements) - 1)
        owner = open_[-1]
    text.append(page[at:])
    end_block()
    close(0)
    for element in elements[1:]:
        above = elements[element.parent]
        frame = element.around or element.tag == "form" and element.framing
        element.dropped |= above.dropped or element.surrounds and not frame
        element.main = not element.dropped and (above.main or element.tag in MAIN)
    return elements, blocks


def _repeatable(elements: list[Element]) -> list[int]:
    """Numbers of the elements that may be a site's template.

    Paragraphs, headings and list items of an article are its own text
    however often they occur, as are the elements around an article.
    """
    return [
        i
        for i, e in enumerate(elements)
        if i and e.has_text and not e.around and not (e.main and (e.tag in PROSE or e.tag in MAIN))
    ]


def main_text(page: str | None, templates: frozenset[int]) -> str:
    """Blocks of the article, or of the whole page if it has none, one per line.

    Subtrees whose hash is in ``templates`` are left out.
    """
    elements, blocks = parse(page)
    for i in _repeatable(elements):
        elements[i].dropped |= elements[i].mark in templates
    for element in elements[1:]:
        element.dropped |= elements[element.parent].dropped
    kept = [(text, elements[at]) for text, at in blocks if not elements[at].dropped]
    inside = any(e.main and not e.dropped for e in elements)
    return "\n".join(text for text, element in kept if element.main or not inside)


def _marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each page's subtrees once, with a hash of its text and whether ``main_text`` would return the subtree."""
    for batch in batches:
        rows = []
        for host, content, page in zip(batch["host"], batch["content"], batch["html"]):
            elements, blocks = parse(page)
            body = "\n".join(text for text, at in blocks if not elements[at].dropped)
            body = xxhash.xxh3_64_intdigest(body.encode("utf-8", "surrogatepass")) - (1 << 63)
            inside = any(e.main for e in elements)
            found: dict[int, bool] = {}
            for i in _repeatable(elements):
                e = elements[i]
                found[e.mark] = found.get(e.mark, False) or not e.dropped and (e.main or not inside)
            rows += [(host, content, body, mark, shown) for mark, shown in found.items()]
        yield pd.DataFrame(rows, columns=["host", "content", "body", "mark", "shown"])


def site_templates(pages: DataFrame, min_pages: int = 10) -> DataFrame:
    """(host, content, marks): hashes of the subtrees to delete from each page that has any.

    ``pages`` has ``host``, ``html`` and ``content``, a hash of ``html``. A
    subtree is a template if it occurs on at least ``min_pages`` pages of its
    host with different text, however many pages the host has. ``marks`` holds
    subtrees of the page itself, so the page's elements bound its length. Pages
    without a host share no template.
    """
    seen = staged(
        pages.where("host != ''")
        .mapInPandas(_marks, "host string, content long, body long, mark long, shown boolean")
        .distinct(),
        "page-subtrees",
    )
    templates = (
        seen.select("host", "body", "mark")
        .distinct()
        .groupBy("host", "mark")
        .agg(F.count("*").alias("on"))
        .where(F.col("on") >= min_pages)
        .select("host", "mark")
    )
    return (
        seen.where("shown")
        .join(templates, ["host", "mark"])
        .groupBy("host", "content")
        .agg(F.collect_set("mark").alias("marks"))
    )


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", **limits) -> DataFrame:
    """``page`` (the row's other columns as a struct) and its main ``text``.

    White space within a block becomes one space, and blocks are joined by one
    line feed. A null or empty page has the text ''. Copies of a page count
    once towards its site's templates, and its columns may have any name.
    """
    host, _ = split_url(F.col(url))
    others = F.struct(*[F.col(c) for c in pages.columns if c != page])
    rows = pages.select(
        others.alias("page"), host.alias("host"), F.xxhash64(page).alias("content"), F.col(page).alias("html")
    )
    templates = staged(site_templates(rows.select("host", "content", "html"), **limits), "page-templates")

    @F.pandas_udf("string")
    def text_of(texts: pd.Series, marks: pd.Series) -> pd.Series:
        return pd.Series(
            [main_text(text, frozenset(() if found is None else found)) for text, found in zip(texts, marks)],
            dtype=object,
        )

    return rows.join(templates, ["host", "content"], "left").select("page", text_of("html", "marks").alias("text"))

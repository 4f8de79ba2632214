"""Main-text extraction by paths that a host's pages agree on.

Each page names the container of its whole article and generalises it to a path of tags and
classes.  Spark counts the paths of every host, and the winner tells where the pages of that
host keep their article.  A page whose article is not all below the host's path uses its own
container.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.corpus import small, stored
from meterlytics.llm.url_filter import url_parts
from meterlytics.sources.tables import read_table

#: Elements whose content is no markup.
RAW = frozenset("iframe noembed noframes noscript script style svg template textarea title xmp".split())

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)

#: Elements that another of their kind ends.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())

#: Elements that are never part of an article.
NOISE_TAGS = frozenset("aside button dialog footer form head menu nav select".split())

#: Words of a class, id or role that mark an element as no part of an article, if the name ends with them.
NOISE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr header masthead menu nav navbar navigation newsletter notice
    popup promo promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

#: Words that may follow those: ``share-buttons`` is no part of an article, but ``share-price`` can be.
FURNITURE = frozenset(
    """area articles bar block bottom box button buttons container content form icons inner items left leaderboard
    link links list media posts right section signup slot stories tabs thread top unit wrapper""".split()
)

#: Words of a header that belongs to an article, as in ``entry-header``.
ARTICLE_WORDS = frozenset("article content entry page post story title".split())

#: Elements that mark a page's article.
LANDMARKS = frozenset(("article", "main"))

#: Share of a page's text that shows where its article is.
MAIN_SHARE = 0.6

#: Share of a page's text below an element that is named like noise but stands around the article.
WRAPPER_SHARE = 0.5

#: Share of a page's text that the container of the whole article holds at least, if no landmark does.
WHOLE_SHARE = 0.95

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)[^>]*>?""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """An element: its tag with generalised classes, where it stands, and how much text it holds.

    ``key`` tells elements of one path from others within a process.
    """

    tag: str
    label: str
    parent: Element | None
    noise: str = ""
    in_article: bool = False
    depth: int = 0
    key: int = 0
    size: int = 0
    headings: int = 0
    landmarks: int = 0
    is_noise: bool = False


@dataclass
class Page:
    """The blocks of text of a page, each with the container that holds it, and all containers in page order."""

    blocks: list[tuple[Element, str]] = field(default_factory=list)
    containers: list[Element] = field(default_factory=list)


def _is_noise_name(name: str, in_article: bool) -> bool:
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
    if not words or {"has", "no", "with"} & set(words):
        return False
    if words[-1] == "header" and (in_article or ARTICLE_WORDS & set(words)):
        return False
    return words[-1] in NOISE_WORDS or (words[0] in NOISE_WORDS and set(words[1:]) <= FURNITURE)


def _noise(tag: str, names: list[str], in_article: bool) -> str:
    """What tells that an element is no part of an article: its tag, its name, or nothing."""
    if tag in ("html", "body", "main", "article"):
        return ""
    if tag in NOISE_TAGS or (tag == "header" and not in_article):
        return "tag"
    return "name" if any(_is_noise_name(name, in_article) for name in names) else ""


def _measure(page: Page) -> None:
    """Add up the text, main headings and landmarks below every container, without what is noise so far."""
    for element in page.containers:
        element.size = 0
        element.headings = int(element.tag == "h1" and not element.is_noise)
        element.landmarks = int(element.tag in LANDMARKS and not element.is_noise)
    for holder, block in page.blocks:
        holder.size += 0 if holder.is_noise else len(block)
    for element in reversed(page.containers[1:]):
        element.parent.size += element.size
        element.parent.headings += element.headings
        element.parent.landmarks += element.landmarks


def _without_noise(page: Page) -> Page:
    """Leave out blocks in noise.  An element around most of the text and all articles is none, whatever its name."""
    root = page.containers[0]

    def marks(element: Element) -> int:
        return element.headings + element.landmarks

    for element in page.containers[1:]:
        element.is_noise = element.parent.is_noise or element.noise == "tag"
    _measure(page)
    for element in page.containers[1:]:
        is_wrapper = marks(root) and marks(element) == marks(root) and element.size >= WRAPPER_SHARE * root.size
        element.is_noise = element.is_noise or element.parent.is_noise or (element.noise == "name" and not is_wrapper)
    _measure(page)
    page.blocks = [(holder, block) for holder, block in page.blocks if not holder.is_noise]
    return page


def parse(source: str | None) -> Page:
    """Split a page into blocks of text.  Null and empty sources have none; unclosed markup is closed at the end.

    Takes time in proportion to the source, however deep its elements are.
    """
    source, root = source or "", Element("", "", None)
    page = Page(containers=[root])
    stack, is_open, holder, text, at = [root], Counter(), root, [], 0

    def flush() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            page.blocks.append((holder, block))

    def close(tag: str) -> Element:
        """Close the last open element of a kind with all in it; returns the container around."""
        last = None
        while last != tag:
            last = stack.pop().tag
            is_open[last] -= 1
        return stack[-1].parent if stack[-1].tag in INLINE else stack[-1]

    while (token := _TOKEN.search(source, at)) is not None:
        text.append(source[at : token.start()])
        at = token.end()
        if token[2] is None:
            continue
        tag = token[2].lower()
        if tag in VOID:
            if tag == "hr":
                flush()
            text.append(" ")
        elif token[1]:
            if tag not in INLINE:
                flush()
            if is_open[tag]:
                holder = close(tag)
        elif tag in RAW:
            if tag != "svg" or not token[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
        elif tag in INLINE:
            stack.append(Element(tag, "", holder))
            is_open[tag] += 1
        else:
            flush()
            if tag in SELF_CLOSING and holder.tag == tag:
                holder = close(tag)
            found = _ATTRIBUTE.findall(token[3])
            names = [name for _, *values in found for value in values for name in value.split()]
            classes = sorted({re.sub(r"\d+", "0", n) for kind, *values in found if kind.lower() == "class" for v in values for n in v.split()})
            label = ".".join([tag, *classes]).replace("/", "_")
            in_article = holder.in_article or tag in LANDMARKS
            holder = Element(tag, label, holder, _noise(tag, names, in_article), in_article, holder.depth + 1, hash((holder.key, label)))
            stack.append(holder)
            is_open[tag] += 1
            page.containers.append(holder)
    text.append(source[at:])
    flush()
    return _without_noise(page)


def _above(element: Element | None) -> Iterator[Element]:
    """An element and all that contain it, from the inside out."""
    while element is not None:
        yield element
        element = element.parent


def main_container(page: Page) -> Element | None:
    """The element that holds a page's whole article; null without text.

    Around the deepest element with most of the text this is the outermost landmark, or else the
    lowest element with practically all text and every main heading.
    """
    total = page.containers[0].size
    usable = [e for e in page.containers[1:] if total and e.size >= MAIN_SHARE * total and e.tag not in SELF_CLOSING and not re.fullmatch("h[1-6]", e.tag)]
    if not usable:
        return None
    around = list(_above(max(usable, key=lambda e: e.depth)))
    if landmarks := [e for e in around if e.tag in LANDMARKS]:
        return landmarks[-1]
    whole = (e for e in around if e.size >= WHOLE_SHARE * total and e.tag not in SELF_CLOSING and e.headings == page.containers[0].headings)
    return next((e for e in whole if e.parent), None)


def _path(element: Element) -> str:
    return "/".join(reversed([e.label for e in _above(element)]))


def main_path(page: Page) -> str | None:
    """Path of the element that holds a page's whole article; null if only the page itself does."""
    main = main_container(page)
    return main and _path(main)


def _below(page: Page, path: str | None) -> list[bool]:
    """Which blocks stand below a path; all if it is null."""
    if path is None:
        return [True] * len(page.blocks)
    key = reduce(lambda key, label: hash((key, label)), path.split("/")[1:], 0)
    inside: set[int] = set()
    for element in page.containers:
        if element.key == key or id(element.parent) in inside:
            inside.add(id(element))
    return [id(holder) in inside for holder, _ in page.blocks]


def _joined(page: Page, chosen: list[bool]) -> str:
    return "\n\n".join(block for (_, block), is_chosen in zip(page.blocks, chosen) if is_chosen)


def article_text(page: Page, host_path: str | None) -> str:
    """The text at the host's path if that covers the page's own article, else the article."""
    main = main_container(page)
    own = _below(page, main and _path(main))
    if host_path is None:
        return _joined(page, own)
    at_host = _below(page, host_path)
    article = sum(len(block) for (_, block), is_own in zip(page.blocks, own) if is_own)
    missed = [(holder, len(block)) for (holder, block), is_own, is_found in zip(page.blocks, own, at_host) if is_own and not is_found]
    spare = 0 if main and main.tag in LANDMARKS else (1 - WHOLE_SHARE) * article
    covers = sum(size for _, size in missed) <= spare and all(holder.tag != "h1" for holder, _ in missed)
    return _joined(page, at_host if covers else own)


def extracted(pages: DataFrame, source: str = "html", url: str = "url", into: str = "text") -> DataFrame:
    """Add the main text of each page: its blocks joined by an empty line, or an empty text.

    Pages without a host form a group like any other.  Other columns pass through, but for one of
    the name ``into``, which is replaced.
    """
    host, _ = url_parts(F.col(url))

    @F.pandas_udf("string")
    def voted(sources: pd.Series) -> pd.Series:
        return pd.Series([main_path(parse(s)) for s in sources], dtype=object)

    votes = pages.select(host.alias("_host"), voted(F.col(source)).alias("_path")).filter("_path is not null")
    counted = votes.groupBy("_host", "_path").agg(F.count(F.lit(1)).alias("n"))
    winners = stored(counted.groupBy("_host").agg(F.max(F.struct("n", "_path"))["_path"].alias("_path")), "host-paths")

    @F.pandas_udf("string")
    def taken(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for sources, paths in batches:
            yield pd.Series([article_text(parse(s), path) for s, path in zip(sources, paths)], dtype=object)

    placed = pages.withColumn("_host", host).join(small(winners), "_host", "left")
    return placed.withColumn(into, taken(F.col(source), F.col("_path"))).drop("_host", "_path")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extracted(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

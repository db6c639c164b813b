"""Main text of web pages by deducing each host's page template.

A page is a row of tokens: its elements, named by their path of containers with their class names,
and its texts. Tokens of one host with equal occurrence vectors (the same count on each page) form
an equivalence class. A class is valid as far as its elements keep their order on different pages,
and a text belongs to it only if one of the class's elements encloses it; by their paths valid
classes nest into the host's template. Texts of the template itself go. What fills its slots differs
from page to page: slots that hold lists of links or signed remarks go, and of the rest the part with
nearly all text is the article. Names of tags and classes only help to label slots.

Occurrence vectors are compared by fingerprints, which tasks combine before any shuffle, so a
host may hold any share of all pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.llm.words import text_slices
from breachlake.storage.store import checkpoint_root

#: Share of a host's pages that a class has to occur on to be part of the template, less what chance may explain on few pages.
TEMPLATE_SHARE = 0.5
#: Share of the text outside menus and the like that the article's container holds.
MAIN_SHARE = 0.9
#: How much more likely text is the article's where an element is marked as the article.
ARTICLE_WEIGHT = 10
#: A slot is a menu if links hold this share of its text, and it has this many of them.
LINK_SHARE, MENU_LINKS = 0.9, 3
#: An article names its author and date once; a slot with more names or dates a page holds remarks.
OWN_BYLINES = 2

_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<attributes>(?:\s+[^\s=>]+(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*))?)*+)\s*/?>|</?[a-zA-Z][^<>]*>",
    re.S,
)
#: Elements whose content is no text of the page; the first three run to the page's end if they aren't closed.
_HIDDEN = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in "script style textarea noscript template iframe svg select button".split()}
_TO_THE_END = {"script", "style", "textarea"}
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = set("html head body main article section div header footer nav aside form fieldset figure ul ol dl table blockquote h1 h2 h3 h4 h5 h6 dialog menu".split())
#: Elements that may hold a whole article.
_SECTIONS = set("html body main article section div".split())
#: Elements that never hold an article's own text.
_CHROME_ELEMENTS = set("head nav footer aside form fieldset dialog menu".split())
#: A class, id or role says that an element isn't the article's if it is made of these words ...
_CHROME_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted "
    "promotion related remark remarks replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: ... and words that only tell where it is or how it looks.
_LAYOUT_WORDS = set(
    "area article articles bar block body bottom box buttons column container content entry fixed form group header icons inner item items left links list main "
    "media outer page panel post posts primary reader readers region right row secondary section site slot top unit user users wrap wrapper".split()
)
_BYLINE_WORDS = set("author byline date nickname posted time timestamp user username".split())


class Element(NamedTuple):
    """What a page, or a host's pages together, hold in the elements of one path."""

    times: int
    place: int
    chars: int
    links: int
    link_chars: int
    bylines: int


@lru_cache(100_000)
def _names(attributes: str) -> tuple[str, ...]:
    """Class names, ids and roles in lower case without their numbers, words joined by hyphens."""
    values = " ".join("".join(found) for found in _MARKS.findall(attributes)).split()
    words = (re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower()) for value in values)
    return tuple(sorted({"-".join(found) for found in words if found}))


def parse_page(html: str) -> tuple[list[tuple[str, str]], dict[str, Element]]:
    """A page's texts in order, each with its container's path, and its elements by path."""
    path, opened, blocks, text, at = "", [], [], [], 0
    places, times, chars, links, link_chars, bylines = {}, Counter(), Counter(), Counter(), Counter(), Counter()
    in_link, linked, unclosed = False, 0, set()

    def add_text(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        linked += len(piece.strip()) if in_link else 0

    def close_block() -> None:
        nonlocal linked
        if text:
            raw = "".join(text)
            joined = " ".join(unescape(raw).split())
            if joined:
                blocks.append((path, joined))
                chars[path] += len(joined)
                if linked >= LINK_SHARE * len(raw.strip()):
                    links[path] += 1
                    link_chars[path] += len(joined)
            text.clear()
        linked = 0

    while tag := _TAG.search(html, at):
        if tag.start() > at:
            add_text(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in _HIDDEN:
            if not tag["end"] and not tag[0].endswith("/>") and name not in unclosed:
                if end := _HIDDEN[name].search(html, at):
                    at = end.end()
                elif name in _TO_THE_END:
                    at = len(html)
                else:
                    unclosed.add(name)
            continue
        names = _names(tag["attributes"]) if tag["attributes"] else ()
        signs = not tag["end"] and (name == "time" or any(word in _BYLINE_WORDS for each in names for word in each.split("-")))
        if name in _INLINE:
            in_link = not tag["end"] if name == "a" else in_link
            bylines[path] += signs
            continue
        close_block()
        bylines[path] += signs
        if name not in _CONTAINERS:
            continue
        if tag["end"]:
            in_link = False
            place = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), None)
            if place is not None:
                path = opened[place][1]
                del opened[place:]
            continue
        if name == "body":
            path = next((before for n, before in opened if n == "head"), path)
            opened = [(n, before) for n, before in opened if n != "head"]
        opened.append((name, path))
        path = f"{path}/{'.'.join([name, *names])}"
        places.setdefault(path, len(places))
        times[path] += 1
    add_text(html[at:])
    close_block()
    return blocks, {p: Element(times[p], place, chars[p], links[p], link_chars[p], bylines[p]) for p, place in places.items()}


@lru_cache(100_000)
def _around(path: str) -> tuple[str, ...]:
    """The path and those of all elements around it, from the page down."""
    return tuple(accumulate(path.split("/"), lambda outer, element: f"{outer}/{element}"))


@lru_cache(100_000)
def _is_chrome(path: str) -> bool:
    """Whether tags or names say that this part of a page is a menu, notice, advert, comment or the like."""
    inside_article = False
    for element in path.split("/")[1:]:
        name, *marks = element.split(".")
        words = [set(mark.split("-")) for mark in marks]
        named = any(found & _CHROME_WORDS and all(len(word) < 3 for word in found - _CHROME_WORDS - _LAYOUT_WORDS) for found in words)
        if name in _CHROME_ELEMENTS or name == "header" and not inside_article or named and name not in ("html", "body", "main"):
            return True
        inside_article |= name in ("article", "main")
    return False


@lru_cache(100_000)
def _article_of(path: str) -> str | None:
    """The outermost article or main element around a path."""
    return next((outer for outer in _around(path) if re.match(r"(?:article|main)\b", outer.rpartition("/")[2])), None)


def _main_container(sizes: dict[str, int]) -> str:
    """The innermost element with nearly all text outside menus and the like, or the marked article around it."""
    inside = Counter()
    for path, chars in sizes.items():
        weight = 0 if _is_chrome(path) else ARTICLE_WEIGHT * chars if _article_of(path) else chars
        for outer in _around(path):
            inside[outer] += weight
    holders = [path for path, weight in inside.items() if weight and weight >= MAIN_SHARE * inside[""] and re.split(r"[/.]", path[path.rfind("/") + 1 :])[0] in _SECTIONS]
    found = max(holders, key=lambda path: path.count("/"), default="")
    return _article_of(found) or found


def _text_token(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}={text}") - 2**63


class Template:
    """A host's template: classes of its elements and texts, the article's container, and slots that aren't the article's."""

    def __init__(self, elements: list[dict], texts: list[dict]) -> None:
        self.classes = {e["path"]: e["vector"] for e in elements}
        self.texts = {t["text"]: t["vector"] for t in texts}
        self.container = _main_container({e["path"]: e["chars"] for e in elements})
        inside = [e for e in elements if e["path"] != self.container and self.container in _around(e["path"])]
        menus = {e["path"] for e in inside if e["links"] >= MENU_LINKS * e["times"] and e["link_chars"] >= LINK_SHARE * e["chars"]}
        self.others = menus | {e["path"] for e in inside if e["bylines"] > OWN_BYLINES * e["pages"]}

    def holds(self, path: str, text: str) -> bool:
        """Whether a text is part of the template or lies in a slot that isn't the article's."""
        around = _around(path)
        vector = self.texts.get(_text_token(path, text)) if self.texts else None
        return any(outer in self.others for outer in around) or vector is not None and any(self.classes.get(outer) == vector for outer in around)


def main_text(html: str, template: Template) -> str:
    blocks, _ = parse_page(html)
    open_ = [(path, text) for path, text in blocks if not _is_chrome(path) and not template.holds(path, text)]
    container = template.container
    if not container or not any(container in _around(path) for path, _ in open_):
        # The host has no template, or this page another layout.
        sizes = Counter()
        for path, text in open_:
            sizes[path] += len(text)
        container = _main_container(sizes)
    inside = [container in _around(path) for path, _ in open_]
    title = [re.search(r"/h1\b[^/]*$", path) is not None for path, _ in open_]
    titled = any(t and i for t, i in zip(title, inside, strict=True))
    return " ".join(text for (_, text), i, t in zip(open_, inside, title, strict=True) if i or t and not titled)


_WITNESS = pa.struct([("page", pa.int64()), ("place", pa.int64())])
_COUNTS = ("pages", "vector", "times", "chars", "links", "link_chars", "bylines")


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token: pages with it, fingerprint of its occurrence vector, what its elements hold,
    and its place on the first and last page that has it. Tokens with the path '' are whole articles."""
    for batch in batches:
        for part in text_slices(batch, "html"):
            found: dict[tuple[str, str | None, int | None], list] = {}

            def add(token: tuple, content: int, times: int, element: Element | None, page: int) -> None:
                counts = found.setdefault(token, [0, 0, 0, 0, 0, 0, 0, None, None])
                counts[0] += 1
                # Sums of 32 bits don't overflow, and copies of a page don't cancel out.
                counts[1] += xxhash.xxh32_intdigest(f"{content} {times}")
                if element:
                    for i, value in enumerate((element.times, *element[2:]), 2):
                        counts[i] += value
                    place = page, element.place
                    counts[7:] = min(counts[7] or place, place), max(counts[8] or place, place)

            for host, page, html in zip(*(part.column(c).to_pylist() for c in ("host", "page", "html")), strict=True):
                blocks, elements = parse_page(html or "")
                open_ = [_text_token(path, text) for path, text in blocks if not _is_chrome(path)]
                content = xxhash.xxh64_intdigest(" ".join(map(str, open_))) - 2**63
                add((host, "", content), content, 1, None, page)
                for path, element in elements.items():
                    add((host, path, None), content, element.times, element, page)
                for text, times in Counter(open_).items():
                    add((host, None, text), content, times, None, page)
            keys, counts = list(zip(*found, strict=True)) or [()] * 3, list(zip(*found.values(), strict=True)) or [()] * 9
            columns = {name: pa.array(values, kind) for name, values, kind in zip(("host", "path", "text"), keys, (pa.string(), pa.string(), pa.int64()), strict=True)}
            columns |= {name: pa.array(values, pa.int64()) for name, values in zip(_COUNTS, counts, strict=False)}
            columns |= {name: pa.array([v and {"page": v[0], "place": v[1]} for v in values], _WITNESS) for name, values in zip(("first", "last"), counts[7:], strict=True)}
            yield pa.RecordBatch.from_pydict(columns)


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Per host (host, page, html: page is a number of the row's own) the elements and texts of its template.

    A class counts by the share of the host's pages that hold it, times (n - 1) / (n + 1) for n
    different articles: what few pages or copies of one article have in common may be chance.
    """
    checkpoint_root(pages.sparkSession)
    fields = ["host string", "path string", "text bigint", *(f"{c} bigint" for c in _COUNTS), *(f"{c} struct<page: bigint, place: bigint>" for c in ("first", "last"))]
    parts = pages.select("host", "page", "html").mapInArrow(_occurrences, ", ".join(fields))
    tokens = parts.groupBy("host", "path", "text").agg(*(F.sum(c).alias(c) for c in _COUNTS), F.min("first").alias("first"), F.max("last").alias("last"))
    # A text of one page only is no part of a template.
    tokens = tokens.where("path IS NOT NULL OR pages > 1").checkpoint()
    hosts = tokens.where("path = ''").groupBy(F.col("host").alias("_host")).agg(F.sum("pages").alias("host_pages"), F.count(F.lit(1)).alias("articles"))
    sure = F.col("pages") / F.col("host_pages") * (F.col("articles") - 1) / (F.col("articles") + 1)
    common = tokens.where("path IS NULL OR path <> ''").join(hosts, F.col("host") == F.col("_host")).where(sure >= TEMPLATE_SHARE)

    element = F.struct("path", "vector", "pages", "times", "chars", "links", "link_chars", "bylines")
    placed = F.when(F.col("path").isNotNull(), F.struct(F.col("first.place").alias("place"), F.col("last.place").alias("other"), element.alias("element")))
    classes = common.groupBy("host", "pages", "vector").agg(F.collect_list(placed).alias("members"), F.collect_list(F.when(F.col("path").isNull(), F.struct("text", "vector"))).alias("texts"))
    by_first, by_last = F.array_sort("members"), F.array_sort(F.transform("members", lambda m: F.struct(m.other.alias("other"), m.element.alias("element"))))
    # Elements that change places between pages are no members of the class.
    ordered = F.filter(F.zip_with(by_first, by_last, lambda a, b: F.when(a.element.path == b.element.path, a.element)), lambda e: e.isNotNull())
    valid = classes.select("host", ordered.alias("elements"), "texts").where(F.size("elements") > 0)
    return valid.groupBy("host").agg(F.flatten(F.collect_list("elements")).alias("elements"), F.flatten(F.collect_list("texts")).alias("texts"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, Template] = {}
    for batch in batches:
        for part in text_slices(batch, "html"):
            texts = []
            for row, (host, html) in enumerate(zip(part.column("host").to_pylist(), part.column("html").to_pylist(), strict=True)):
                if host not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[host] = Template(*(part.column(c)[row].as_py() or [] for c in ("elements", "texts")))
                texts.append(main_text(html or "", known[host]))
            yield pa.RecordBatch.from_pydict({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page: the article's text blocks in page order.

    Character references are decoded, white space within a block becomes one space and blocks are
    joined by one space. Null and empty pages have an empty text. Pages without a usable address
    share one template; a page whose host has none is judged by its own elements.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    templates = deduce_templates(hosted.withColumn("page", F.xxhash64("page_id", "url", "html"))).withColumnRenamed("host", "_host")
    # Stored first, so that the join can split a host with very many pages.
    joined = hosted.join(templates.checkpoint(), F.col("host") == F.col("_host"), "left").drop("_host")
    return joined.mapInArrow(_extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")

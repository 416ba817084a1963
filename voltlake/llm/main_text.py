"""The main text of web pages, found through a wrapper of each site.

A wrapper is a union-free regular expression over the elements of a site's pages,
such as ``body(-nav(ul(li(#)+)) -div(#)? article(h1(#) p(#)*))``. It is
inferred by aligning one page after the other with it: what is missing on some
pages becomes optional, what follows itself becomes a repeated group, and text
that differs between pages becomes a slot ``#``. The wrapper then says which of a
site's slots hold the article.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.storage import small_batches, stored
from voltlake.llm.url_filter import url_parts

FAN_IN = 32  # wrappers that one task merges into one
HELD_SITES = 1000  # sites whose wrappers a task holds before it passes them on
LONGEST_CONSTANT = 100  # characters of a text that a wrapper can hold word for word
MOST_OF_TEXT = 0.9

TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
EMPTY = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
# Elements within a line of text. All others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Blocks that a wrapper tells apart, next to the asides; any other one counts as a div.
BLOCKS = {"article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "html", "li", "main",
          "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Blocks that can hold a whole article.
HOLDERS = {"body", "center", "div", "html", "section", "table", "tbody", "td", "tr"}
# The start of an element on the left ends an open one on the right, within the same list or table.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table", "select", "article", "main", "body"}
# Elements, and words in class, id and role, that mark what is no part of an article.
ASIDES = {"aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noembed",
          "noframes", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title"}
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs",
               "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal",
               "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
               "promotion", "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social",
               "sponsor", "sponsored", "subscribe", "widget"}
LAYOUT_WORDS = {"has", "no", "with", "without"}  # as in "no-sidebar", which says nothing of the element itself
MAIN = {"article", "main"}


@lru_cache(maxsize=100_000)
def _role(name: str, attributes: str) -> str:
    """"aside" if an element is no part of an article, "main" if it says that it
    holds the main part, otherwise nothing."""
    if name in ASIDES:
        return "aside"
    if "=" not in attributes or name in ("html", "body"):
        return ""
    said = " ".join("".join(found) for found in ATTRIBUTE.findall(attributes)).split()
    words: set[str] = set()
    for one in said:
        parts = {word.lower() for word in WORD.findall(one)}
        words |= parts if parts.isdisjoint(LAYOUT_WORDS) else set()
    if words & ({"comment", "comments"} if name in MAIN else ASIDE_WORDS):
        return "aside"
    return "main" if name in HOLDERS and not {"main", "main-content"}.isdisjoint(said) else ""


def _label(name: str, attributes: str, opened: list[str]) -> str:
    """An element's name in a wrapper, marked with ``-`` if it is no part of an
    article, as are articles inside an article (comments) and the site's header."""
    role = _role(name, attributes)
    if (role == "aside" or name == "article" and "article" in opened
            or name == "header" and MAIN.isdisjoint(opened)):
        return f"-{name if name in BLOCKS or name in ASIDES else 'div'}"
    return "main" if role == "main" else name if name in BLOCKS else "div"


def read_elements(page: str) -> Iterator[tuple[str, str]]:
    """The elements and texts of a page in order: ("open", label), ("close", "") and
    ("text", text), with white space made single. Elements that a page leaves open
    are closed about where a browser closes them."""
    opened: list[str] = []
    pieces: list[str] = []
    at = 0
    while at < len(page):
        token = TOKEN.search(page, at)
        pieces.append(page[at:token.start() if token else len(page)])
        if token is None:
            break
        at = token.end()
        name = (token["name"] or "").lower()
        if not name or name in INLINE:
            if name == "br":
                pieces.append(" ")
            continue
        if text := " ".join(html.unescape("".join(pieces)).split()):
            yield "text", text
        pieces.clear()
        depth = len(opened)
        if token["end"]:
            if name in opened:
                depth -= opened[::-1].index(name) + 1
        elif name in ENDS or "p" in opened:
            for k in range(len(opened) - 1, -1, -1):
                if opened[k] in ENDS.get(name, ()) or opened[k] == "p":
                    depth = k
                elif opened[k] in LISTS:
                    break
        while len(opened) > depth:
            opened.pop()
            yield "close", ""
        if token["end"] or name in EMPTY:
            continue
        yield "open", _label(name, token["attributes"], opened)
        opened.append(name)
        if name in RAW:
            end = re.compile(f"</{name}[\\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
    if text := " ".join(html.unescape("".join(pieces)).split()):
        yield "text", text
    for _ in opened:
        yield "close", ""


def place(labels: list[str], label: str) -> int | None:
    """Where on a path an element stands that a new one inside it repeats, as a div
    in a div does: wrappers treat both as one, so nesting does not deepen them."""
    for k in range(len(labels) - 1, -1, -1):
        if labels[k] == label:
            return k
        if labels[k] in MAIN:
            return None
    return None


class Part:
    """One element of a wrapper, with what is inside it in order.

    ``groups`` are the elements inside, each group a list of labels; the elements
    of a group with several labels, or of a label in ``again``, repeat. ``seen``
    counts how often the element occurs, ``within`` how many parents have it.
    """

    __slots__ = ("parts", "groups", "again", "seen", "within", "text", "size")

    def __init__(self) -> None:
        self.parts: dict[str, Part] = {}
        self.groups: list[list[str]] = []
        self.again: set[str] = set()
        self.seen = self.within = self.size = 0
        self.text: str | None = None  # None without text, "#" if texts differ

    def align(self, labels: list[str], at: int) -> int:
        """Fit elements that stand together into the groups, after position ``at``;
        returns the position after them."""
        known = [k for k, group in enumerate(self.groups) if not set(labels).isdisjoint(group)]
        if not known:
            self.groups.insert(at, list(labels))
            return at + 1
        low, high = known[0], max(known[-1], min(at, len(self.groups)) - 1)
        if low < high or len(labels) > 1:
            joined = [label for group in self.groups[low:high + 1] for label in group]
            self.groups[low:high + 1] = [list(dict.fromkeys(joined + labels))]
        return low + 1

    def add_text(self, text: str, size: int) -> None:
        self.text = text if self.text in (None, text) else "#"
        self.size += size

    def merge(self, other: Part) -> None:
        """Align another wrapper of the same site with this one."""
        at = 0
        for group in other.groups:
            at = self.align(group, at)
        for label, part in other.parts.items():
            self.parts.setdefault(label, Part()).merge(part)
        self.again |= other.again
        self.seen += other.seen
        self.within += other.within
        if other.text is not None:
            self.add_text(other.text, other.size)

    def read(self, page: str) -> None:
        """Align a page with this wrapper."""
        self.seen += 1
        labels: list[str] = []
        path: list[tuple[Part, int, set[str]]] = [(self, 0, set())]
        for kind, value in read_elements(page):
            part, at, before = path[-1]
            if kind == "text":
                part.add_text(value if len(value) < LONGEST_CONSTANT else "#", len(value))
            elif kind == "close":
                path.pop()
                labels.pop()
            else:
                same = place(labels, value)
                labels.append(value)
                if same is not None:
                    path.append(path[same + 1])
                    continue
                inner = part.parts.setdefault(value, Part())
                inner.seen += 1
                if value in before:
                    part.again.add(value)
                else:
                    before.add(value)
                    inner.within += 1
                path[-1] = part, part.align([value], at), before
                path.append((inner, 0, set()))

    def pack(self) -> list:
        """This wrapper as nested lists, for ``unpack``."""
        return [self.seen, self.within, self.size, self.text, self.groups, sorted(self.again),
                {label: part.pack() for label, part in self.parts.items()}]

    @staticmethod
    def unpack(packed: list) -> Part:
        part = Part()
        part.seen, part.within, part.size, part.text, part.groups, again, inner = packed
        part.again = set(again)
        part.parts = {label: Part.unpack(one) for label, one in inner.items()}
        return part

    def expression(self) -> str:
        """What is inside, as a regular expression; ``*`` stands for ``+?``."""
        said = ["#" if self.text == "#" else json.dumps(self.text, ensure_ascii=False)] if self.text else []
        for group in self.groups:
            whole = []
            for label in group:
                part = self.parts[label]
                missing, again = part.within < self.seen, label in self.again
                mark = "*" if missing and again else "?" if missing else "+" if again else ""
                inside = part.expression()
                whole.append(f"{label}({inside}){mark}" if inside else label + mark)
            said.append(whole[0] if len(whole) == 1 else "(" + " ".join(whole) + ")+")
        return " ".join(said)

    def article_slots(self) -> list[tuple[list[str], list[str]]]:
        """Paths of the elements that hold the article, the surest kind first: articles,
        then main parts, then the block with most of the text that changes from page
        to page (with most text, if none changes). With the block come the texts inside
        it that several pages share, which belong to the site and not to an article."""
        found: dict[str, list[str]] = {"article": [], "main": []}
        largest = [(0, ""), (0, "")]
        shared: list[tuple[str, str]] = []

        def visit(part: Part, path: str, label: str) -> tuple[int, int]:
            sizes = [(part.size if part.text == "#" else 0, part.size)]
            holders = [(0, 0)]
            if part.text not in (None, "#") and part.within > 1:
                shared.append((f"{path}/", part.text))
            for name, inner in part.parts.items():
                if name.startswith("-"):
                    continue
                if name in MAIN:
                    found[name].append(f"{path}/{name}")
                sizes.append(visit(inner, f"{path}/{name}", name))
                if name in HOLDERS:
                    holders.append(sizes[-1])
            total = sum(size for size, _ in sizes), sum(size for _, size in sizes)
            for k in (0, 1):
                # Not if one block inside holds nearly all of it.
                if (label in HOLDERS or not path) and total[k] > largest[k][0] and (
                        max(size[k] for size in holders) < MOST_OF_TEXT * total[k]):
                    largest[k] = total[k], path
            return total

        visit(self, "", "")
        changing = largest[0][0] > 0
        block = largest[0 if changing else 1][1]
        fixed = [text for path, text in shared if changing and path.startswith(f"{block}/")]
        return [(found["article"], []), (found["main"], []), ([block], fixed)]


def _keep(sites: dict[str, Part]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(sites), pa.string()),
         pa.array([json.dumps(part.pack()) for part in sites.values()], pa.string())], ["host", "wrapper"])


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sites: dict[str, Part] = {}
    for batch in batches:
        for host, page in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if page:
                sites.setdefault(host, Part()).read(page)
            if len(sites) > HELD_SITES:
                yield _keep(sites)
                sites = {}
    yield _keep(sites)


def _merge_sites(table: pa.Table) -> pa.Table:
    whole = Part()
    for text in sorted(table["wrapper"].to_pylist()):
        whole.merge(Part.unpack(json.loads(text)))
    return pa.table({"host": table["host"].slice(0, 1), "wrapper": pa.array([json.dumps(whole.pack())])})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` for the site of every row of ``pages`` (``url``, ``html``)
    that has html. Pages whose url is null or has no host form one site.

    Every task aligns its own pages with one wrapper a site. The wrappers of a site
    are then merged in rounds, ``FAN_IN`` at a time, so a site that holds most
    pages costs no task more than any other.
    """
    small_batches(pages.sparkSession)
    found = stored(pages.where("html <> ''").select(url_parts(F.col("url"))[0].alias("host"), "html")
                   .mapInArrow(_read_pages, "host string, wrapper string"))
    while True:
        most = found.groupBy("host").count().agg(F.max("count")).first()[0] or 0
        if most <= 1:
            return found
        tasks = -(-most // FAN_IN)
        found = stored(found.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(tasks)).alias("part"))
                       .applyInArrow(_merge_sites, "host string, wrapper string"))


def wrapper_expression(packed: str) -> str:
    """The regular expression of a wrapper from ``infer_wrappers``."""
    return Part.unpack(json.loads(packed)).expression()


def _find_slots(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in table:
        slots = [json.dumps(Part.unpack(json.loads(text)).article_slots())
                 for text in batch.column("wrapper").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(slots, pa.string())], ["host", "slots"])


def extract(page: str, slots: list[tuple[list[str], list[str]]]) -> str:
    """The texts in the first kind of ``slots`` that the page has, one block a line."""
    found: list[list[str]] = [[] for _ in slots]
    has = ["" in paths for paths, _ in slots]
    labels: list[str] = []
    path = [("", list(has), False)]
    for kind, value in read_elements(page):
        here, inside, aside = path[-1]
        if kind == "close":
            path.pop()
            labels.pop()
        elif kind == "open":
            same = place(labels, value)
            here = f"{here}/{value}" if same is None else path[same + 1][0]
            inside = [a or here in paths for a, (paths, _) in zip(inside, slots, strict=True)]
            aside = aside or value.startswith("-")
            if not aside:
                has = [a or b for a, b in zip(has, inside, strict=True)]
            path.append((here, inside, aside))
            labels.append(value)
        elif not aside:
            for k, (_, fixed) in enumerate(slots):
                if inside[k] and value not in fixed:
                    found[k].append(value)
    return next(("\n".join(texts) for texts, any_ in zip(found, has, strict=True) if any_), "")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parsed = lru_cache(maxsize=1000)(json.loads)
    for batch in batches:
        rows = zip(batch.column("html").to_pylist(), batch.column("slots").to_pylist(), strict=True)
        texts = [extract(page, parsed(slots)) if page and slots else "" for page, slots in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``text``, the article of every row of ``pages`` (``page_id``, ``url``, ``html``),
    and its length ``n_chars``.

    Menus, headers and footers of the site, asides, adverts, notices, forms, scripts
    and comments are left out. Character references are decoded, white space inside
    a block is one space, and blocks are lines. A row with null or empty html, or
    without an article, has an empty text. Repeated rows and null ids are rows like
    any others, an empty table gives an empty result, and other columns are ignored.
    """
    slots = infer_wrappers(pages).mapInArrow(_find_slots, "host string, slots string")
    rows = (pages.select("page_id", "url", "html", url_parts(F.col("url"))[0].alias("host"))
            .join(slots, "host", "left"))
    return rows.select("page_id", "url", "html", "slots").mapInArrow(
        _extract, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))

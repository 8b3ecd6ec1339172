"""Main text of web pages by wrappers inferred from the pages of each host.

A wrapper is a union-free regular expression over a page's tokens: tags, fixed
texts, text slots, repeated groups and optional groups. A page is parsed once, into
its text blocks and a wrapper with its repeats folded. Pages of a host whose containers
are nested alike share a structure. Their wrappers are aligned with each other, first
within partitions and then across them: parts that only some pages have become optional,
parts in changing order a repeated group, and texts that differ a slot. The element whose
slots hold most of the varying text, outside menus and other page furniture, is the
structure's main element; its blocks are the text of every page of the structure.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.tables import table_path, work_root

# Up to this many wrappers are sent to every executor; more are joined by shuffling.
BROADCAST_WRAPPERS = 100_000
MAIN_SHARE = 0.7
# Groups in which the wrappers of one structure meet before the last step.
MERGE_GROUPS = 1000

# Elements that hold no article text, and words that mark others as such by class or id.
FURNITURE = {
    "aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript",
    "object", "select", "svg", "template", "textarea", "title",
}
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
    "cookies", "consent", "footer", "header", "menu", "nav", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# Beside such a word, one of those above tells how the page is set up: "has-sidebar", "ad-free".
SETTING_WORDS = {
    "closed", "disabled", "enabled", "free", "has", "hidden", "hide", "is", "no", "not", "off", "on", "open", "show",
    "with", "without",
}
ROLES = {"banner", "navigation", "complementary", "contentinfo", "search", "alert", "dialog", "form"}
CONTAINERS = {"article", "body", "div", "html", "main", "section", "td", "table", "tbody", "tr"}
BLOCKS = CONTAINERS | {
    "address", "blockquote", "caption", "center", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure", "h1",
    "h2", "h3", "h4", "h5", "h6", "hr", "li", "ol", "p", "pre", "summary", "th", "thead", "tfoot", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

# Wrappers describe elements down to this depth; what lies deeper is one text to them.
MAX_DEPTH = 150

# Between the labels of a place in a page, from the body inwards.
_STEP = "\x1f"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Element:
    """An element of a page: its tag, a label with class or id, and its texts and elements."""

    tag: str
    label: str = ""
    furniture: bool = False
    # Taken for furniture because of a name or as a form, which can also be around the article.
    doubtful: bool = False
    inside: list[Element | str] = field(default_factory=list)


def page_elements(html: str) -> Element:
    """A page as nested elements, however its tags are closed.

    Scripts, styles, comments and declarations are left out.
    """
    top = Element("body", "body")
    open_now = [top]
    flattened: Counter[str] = Counter()
    tags: Counter[str] = Counter()
    doubts = False
    for match in _TOKEN.finditer(html):
        name = match[3]
        if not name:
            if match[0][0] != "<" or match[0] == "<":
                open_now[-1].inside.append(match[0])
            continue
        name = name.lower()
        if match[2]:
            if flattened[name]:
                flattened[name] -= 1
            else:
                _close(open_now, tags, name, within=CONTAINERS if name in BLOCKS - CONTAINERS else BLOCKS - {name})
            continue
        if name in BLOCKS:
            _close(open_now, tags, "p", within=CONTAINERS)
        if name == "li":
            _close(open_now, tags, "li", within={"ul", "ol", "menu"})
        if name in ("html", "body"):
            continue
        element = _element(name, match[4])
        doubts |= element.doubtful
        if name in VOID:
            open_now[-1].inside.append(element)
        elif len(open_now) < MAX_DEPTH or name in BLOCKS or element.furniture:
            open_now[-1].inside.append(element)
            open_now.append(element)
            tags[name] += 1
        else:
            flattened[name] += 1
    if doubts:
        _keep_article(top)
    return top


def _keep_article(top: Element) -> None:
    """Take back the mark of furniture from elements that are around the article.

    Such an element holds over half of the page's text and, unless it is a form, a main
    heading, or an article that is not furniture itself.
    """
    order: list[tuple[Element, int]] = [(top, -1)]
    for at, (element, _) in enumerate(order):
        order += [(x, at) for x in element.inside if not isinstance(x, str)]
    sizes, articles = [0] * len(order), [False] * len(order)
    for at in range(len(order) - 1, -1, -1):
        element, parent = order[at]
        sizes[at] += sum(len(x) for x in element.inside if isinstance(x, str) and not x.isspace())
        articles[at] |= element.tag in ("h1", "main") or element.tag == "article" and not element.furniture
        if parent >= 0:
            sizes[parent] += sizes[at]
            articles[parent] |= articles[at]
    for at, (element, _) in enumerate(order):
        if element.doubtful and 2 * sizes[at] > sizes[0] and (articles[at] or element.tag == "form"):
            element.furniture = False


def _close(open_now: list[Element], tags: Counter[str], name: str, within: set[str]) -> None:
    """Close the innermost open element of a name, unless it lies outside one of ``within``."""
    if not tags[name]:
        return
    for i in range(len(open_now) - 1, 0, -1):
        if open_now[i].tag == name:
            tags.subtract(element.tag for element in open_now[i:])
            del open_now[i:]
            return
        if open_now[i].tag in within and name not in CONTAINERS:
            return


def _element(name: str, attributes: str) -> Element:
    names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(attributes)} if attributes else {}
    marked = names.get("role", "").lower() in ROLES
    for mark in f"{names.get('class', '')} {names.get('id', '')}".lower().split():
        words = set(re.split("[^a-z]+", mark))
        marked |= bool(words & FURNITURE_WORDS) and not words & SETTING_WORDS
    label = re.sub("[0-9]+", "0", names.get("class") or names.get("id") or "")
    doubtful = name == "form" or marked and name not in FURNITURE
    return Element(name, f"{name}.{label}" if label else name, marked or name in FURNITURE, doubtful)


def page_blocks(page: Element) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
    """A page's containers and text blocks outside furniture, in page order.

    Containers have the number of the one around them and a label, blocks the number of
    their container and their text.
    """
    containers, blocks = [(-1, page.label)], []
    line: list[str] = []
    at = 0

    def finish() -> None:
        if text := " ".join(unescape("".join(line)).split()):
            blocks.append((at, text))
        line.clear()

    # A number stands for the end of a block, after which its container goes on.
    waiting: list[Element | str | int] = list(reversed(page.inside))
    while waiting:
        x = waiting.pop()
        if isinstance(x, str):
            line.append(x)
        elif isinstance(x, int):
            finish()
            at = x
        elif x.tag == "br":
            line.append(" ")
        elif not x.furniture:
            if x.tag in BLOCKS:
                finish()
                waiting.append(at)
                if x.tag in CONTAINERS:
                    containers.append((at, x.label))
                    at = len(containers) - 1
            waiting += reversed(x.inside)
    finish()
    return containers, blocks


def structure(containers: list[tuple[int, str]]) -> int:
    """A number for how a page's containers are nested, whatever their count and texts."""
    keys: list[int] = []
    for parent, label in containers:
        keys.append(xxhash.xxh64_intdigest(label, keys[parent] if keys else 0))
    return xxhash.xxh64_intdigest(",".join(map(str, sorted(set(keys))))) - 2**63


@dataclass(slots=True)
class Part:
    """A part of a wrapper: an element with its parts, or a text, fixed or a slot.

    Parts that come back in any order are a repeated group: each of them is optional,
    and all but the first are ``joined`` to the one before.
    """

    tag: str = ""
    label: str = ""
    text: str | None = None
    chars: int = 0
    pages: int = 1
    repeated: bool = False
    optional: bool = False
    joined: bool = False
    parts: list[Part] = field(default_factory=list)

    def size(self, fixed: bool) -> int:
        """Characters in slots, or with ``fixed`` in all texts."""
        if not self.tag:
            return self.chars if fixed or self.text is None else 0
        return sum(part.size(fixed) for part in self.parts)


def page_wrapper(element: Element, depth: int = 1) -> Part:
    """The wrapper that describes one page without its furniture: repeats folded, every text fixed.

    Only containers are told apart by class or id. Headings and the like often have names
    of their own on every page, with which a host's wrappers would grow without end.
    """
    inside = element.inside if depth < MAX_DEPTH else [text for _, text in page_blocks(element)[1]]
    parts = []
    for x in inside:
        if not isinstance(x, str):
            if not x.furniture and x.tag not in VOID:
                parts.append(page_wrapper(x, depth + 1))
        elif not x.isspace():
            parts.append(Part(text=_short(" ".join(x.split())), chars=len(x)))
    label = element.label if element.tag in CONTAINERS else element.tag
    return Part(element.tag, label, parts=_folded(parts, _one_page))


def aligned(one: Part, other: Part) -> Part:
    """The wrapper of everything that the wrappers of two pages, or of two sets of pages, describe."""
    return _merged(one, other, _two_pages)


def _short(text: str) -> str:
    """A text, or the hash of a longer one."""
    return text if len(text) <= 16 else xxhash.xxh64_hexdigest(text)


def _one_page(one: Part, other: Part) -> tuple[str | None, int]:
    """Text and number of pages of two parts of one page."""
    return _short(f"{one.text}\n{other.text}"), 1


def _two_pages(one: Part, other: Part) -> tuple[str | None, int]:
    """Text and number of pages of one part on different pages: texts that differ are a slot."""
    return one.text if one.text == other.text else None, one.pages + other.pages


def _merged(one: Part, other: Part, texts: Callable[[Part, Part], tuple[str | None, int]]) -> Part:
    """Two parts of one label as one. Parts that only one of them has become optional."""
    text, pages = (None, texts(one, other)[1]) if one.tag else texts(one, other)
    flags = one.repeated or other.repeated, one.optional or other.optional, one.joined or other.joined
    places = {part.label: at for at, part in enumerate(one.parts)}
    parts: list[Part] = []
    done = 0

    def add(part: Part, inside_group: bool) -> None:
        part.optional = True
        part.joined |= inside_group
        parts.append(part)

    for part in other.parts:
        at = places.get(part.label, -1)
        if at < done:
            add(part, done < len(one.parts) and one.parts[done].joined)
            continue
        for missing in one.parts[done:at]:
            add(missing, part.joined)
        parts.append(_merged(one.parts[at], part, texts))
        done = at + 1
    for missing in one.parts[done:]:
        add(missing, False)
    return Part(one.tag, one.label, text, one.chars + other.chars, pages, *flags, _folded(parts, texts))


def _folded(parts: list[Part], texts: Callable[[Part, Part], tuple[str | None, int]]) -> list[Part]:
    """The parts with each label once: all from its first place to its last are a repeated group.

    So a wrapper has no more parts than its pages have labels, however many pages it describes.
    """
    last = {part.label: at for at, part in enumerate(parts)}
    if len(last) == len(parts) and not any(part.joined for part in parts):
        return parts
    groups: list[list[Part]] = []
    end = -1
    for at, part in enumerate(parts):
        if at > end and not (part.joined and groups):
            groups.append([])
        groups[-1].append(part)
        end = max(end, last[part.label])
    return [part for group in groups for part in (_group(group, texts) if len(group) > 1 else group)]


def _group(parts: list[Part], texts: Callable[[Part, Part], tuple[str | None, int]]) -> list[Part]:
    found: dict[str, Part] = {}
    for part in parts:
        known = found.get(part.label)
        found[part.label] = _merged(known, part, texts) if known else part
    for at, part in enumerate(found.values()):
        part.repeated, part.joined = True, at > 0
        part.optional |= len(found) > 1
    return list(found.values())


def page_texts(wrapper: Part) -> dict[str, tuple[int | None, int, int]]:
    """Per container a hash of its own text, None if any is a slot, its characters, and its pages."""
    found: dict[str, tuple[int | None, int, int]] = {}

    def visit(part: Part, path: str) -> None:
        for inner in part.parts:
            if inner.tag:
                visit(inner, path + _STEP + inner.label if inner.tag in CONTAINERS else path)
                continue
            before, chars, pages = found.get(path, (0, 0, 0))
            fixed = inner.text is not None and before is not None
            text = xxhash.xxh64_intdigest(f"{before} {inner.text}") - 2**63 if fixed else None
            found[path] = text, chars + inner.chars, max(pages, inner.pages)

    visit(wrapper, wrapper.label)
    return found


def united(places: list[tuple[str, int, bool]]) -> Part:
    """The wrapper with a text at each place, given its characters and whether it varies."""
    top = Part("body", "body")
    known = {"body": top}
    for path, chars, varies in places:
        here, at = top, "body"
        for label in path.split(_STEP)[1:]:
            at += _STEP + label
            if at not in known:
                known[at] = Part(label.partition(".")[0], label)
                here.parts.append(known[at])
            here = known[at]
        here.parts.append(Part(text=None if varies else "", chars=chars))
    return top


def main_element(wrapper: Part) -> str:
    """The place of the smallest element that holds nearly all varying text.

    An ``article`` or ``main`` with most of it is taken as it is. Pages without
    varying text are judged by all their text.
    """
    fixed = wrapper.size(False) == 0
    here, path = wrapper, wrapper.label
    while here.tag not in ("article", "main"):
        size = here.size(fixed)
        inner = [
            part
            for part in here.parts
            if part.tag in CONTAINERS
            and part.size(fixed) > size * (0.5 if part.tag in ("article", "main") else MAIN_SHARE)
        ]
        if not inner:
            break
        here = inner[0]
        path += _STEP + here.label
    return path


def in_main(containers: list[tuple[int, str]], main: str | None) -> list[bool]:
    """For each container of a page whether it belongs to the main element.

    An element with a name of its own counts wherever it stands, others only at the
    place ``main``. The whole page counts if it has none.
    """
    steps = (main or "body").split(_STEP)
    named = "." in steps[-1] or steps[-1] in ("article", "main")
    # How many steps of the place lead to each container, none if it lies elsewhere.
    along: list[int] = []
    inside: list[bool] = []
    for parent, label in containers:
        before = along[parent] if parent >= 0 else 0
        follows = (before > 0 or parent < 0) and before < len(steps) and steps[before] == label
        along.append(before + 1 if follows else 0)
        found = label == steps[-1] if named else along[-1] == len(steps)
        inside.append(found or parent >= 0 and inside[parent])
    return inside if any(inside) else [True] * len(containers)


def main_text(html: str, main: str | None) -> str:
    """The text of a page's main element, its blocks separated by an empty line."""
    containers, blocks = page_blocks(page_elements(html))
    inside = in_main(containers, main)
    return "\n\n".join(text for at, text in blocks if inside[at])


_PARSED = pa.struct(
    {
        "structure": pa.int64(),
        "parents": pa.list_(pa.int32()),
        "labels": pa.list_(pa.string()),
        "blocks": pa.list_(pa.struct({"at": pa.int32(), "text": pa.string()})),
        "wrapper": pa.binary(),
    }
)


def _parsed(html: str) -> dict[str, object]:
    page = page_elements(html)
    containers, blocks = page_blocks(page)
    return {
        "structure": structure(containers),
        "parents": [parent for parent, _ in containers],
        "labels": [label for _, label in containers],
        "blocks": [{"at": at, "text": text} for at, text in blocks],
        "wrapper": pickle.dumps(page_wrapper(page)),
    }


def extract_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    All pages of a host count for its wrappers, one for each structure. Pages without
    a readable host count as one host's. NULL pages have an empty text. Repeated rows stay; other columns are dropped.
    The parsed pages are written to the session's checkpoint folder, from where the result reads them.
    """
    spark = pages.sparkSession
    host = F.regexp_extract(F.lower(F.coalesce(url_col, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)

    @F.arrow_udf(
        "structure bigint, parents array<int>, labels array<string>, blocks array<struct<at: int, text: string>>,"
        " wrapper binary"
    )
    def parsed(htmls: pa.Array) -> pa.Array:
        return pa.array((_parsed(html.as_py() or "") for html in htmls), _PARSED)

    @F.arrow_udf("array<boolean>")
    def inside(parents: pa.Array, labels: pa.Array, mains: pa.Array) -> pa.Array:
        rows = zip(parents.to_pylist(), labels.to_pylist(), mains.to_pylist())
        return pa.array((in_main(list(zip(p, names)), main) for p, names, main in rows), pa.list_(pa.bool_()))

    folder = table_path(work_root(spark, "pages"), "parsed")
    pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        host.alias("host"),
        parsed.asNondeterministic()(html_col).alias("page"),
    ).select("page_id", "url", "host", "page.*").write.option("compression", "zstd").parquet(folder)
    read = spark.read.parquet(folder)
    wrappers = host_wrappers(read)
    known = F.broadcast(wrappers) if wrappers.count() <= BROADCAST_WRAPPERS else wrappers
    blocks = F.filter("blocks", lambda block: F.get("inside", block["at"]))
    return (
        read.drop("wrapper")
        .join(known, ["host", "structure"], "left")
        .withColumn("inside", inside("parents", "labels", "main"))
        .select("page_id", "url", F.array_join(F.transform(blocks, lambda block: block["text"]), "\n\n").alias("text"))
    )


def _aligned_by_structure(wrappers: DataFrame) -> DataFrame:
    """One wrapper for each host and structure within every partition, aligned one after the other."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, whole = None, None
        for batch in batches:
            done = []
            for host, structure, wrapper in zip(*batch.columns):
                part = pickle.loads(wrapper.as_py())
                if key == (host, structure):
                    whole = aligned(whole, part)
                    continue
                if key:
                    done.append((*key, pickle.dumps(whole)))
                key, whole = (host, structure), part
            yield rows(done)
        if key:
            yield rows([(*key, pickle.dumps(whole))])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        hosts, structures, parts = zip(*found) if found else ((), (), ())
        columns = [pa.array([h.as_py() for h in hosts], pa.string()), pa.array([s.as_py() for s in structures], pa.int64())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.binary())], ["host", "structure", "wrapper"])

    ordered = wrappers.select("host", "structure", "wrapper").sortWithinPartitions("host", "structure")
    return ordered.mapInArrow(align, "host string, structure bigint, wrapper binary")


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The main element of each structure on each host, from all of the host's parsed pages.

    Wrappers are aligned where the pages lie, then in groups, then as a whole, so that no
    task reads all pages of a host.
    """
    place = pa.struct({"path": pa.string(), "text": pa.int64(), "chars": pa.int64(), "pages": pa.int64()})

    @F.arrow_udf("array<struct<path: string, text: bigint, chars: bigint, pages: bigint>>")
    def places(wrappers: pa.Array) -> pa.Array:
        found = (page_texts(pickle.loads(wrapper.as_py())) for wrapper in wrappers)
        return pa.array(([dict(zip(place.names, (path, *text))) for path, text in page.items()] for page in found), pa.list_(place))

    @F.arrow_udf("string")
    def main(places: pa.Array) -> pa.Array:
        rows = ([(p["path"], p["chars"], p["varies"]) for p in row] for row in places.to_pylist())
        return pa.array([main_element(united(sorted(row))) for row in rows], pa.string())

    near = _aligned_by_structure(pages).withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
    grouped = _aligned_by_structure(near.repartition("host", "structure", "group"))
    each = (
        _aligned_by_structure(grouped.repartition("host", "structure"))
        .select("host", "structure", F.explode(places("wrapper")).alias("place"))
        .select("host", "structure", "place.*")
        .checkpoint()
    )
    # A text that only one page has may be anything, so it counts as varying.
    alike = (F.min("text") == F.max("text")) & (F.count("text") == F.count("*")) & (F.sum("pages") > 1)
    varying = each.groupBy("host", "path").agg((~F.coalesce(alike, F.lit(False))).alias("varies"))
    return (
        each.join(varying, ["host", "path"])
        .groupBy("host", "structure")
        .agg(F.collect_list(F.struct("path", "chars", "varies")).alias("places"))
        .select("host", "structure", main("places").alias("main"))
        .checkpoint()
    )

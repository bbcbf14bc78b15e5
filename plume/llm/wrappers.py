"""Main text of web pages by wrappers inferred from pages of the same host.

A host's wrapper is a pattern of its pages' markup: fixed text and slots in page
order, some of them optional, some repeated. It is inferred by aligning the pages'
streams of text tokens. Text that few pages share is a slot, neighbouring slots of one
element path are a repeated one, and what has no partner on other pages is optional.
Fixed text that most pages hold is no article text: calls to subscribe, notices, menus.

No task holds all pages of a host: wrappers of a few pages are aligned with each other
until one is left.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plume.llm.url_filter import host_and_path
from plume.session import new_scratch_dir

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\"<>])*+)>|<[!?][^<>]*+>", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a block; their tags do not divide text.
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub"
             " sup time tt u var br wbr img".split())
#: Elements whose start ends an open one of the same kind.
ENDED_BY_NEXT = set("p li dt dd tr td th option".split())
#: Elements and names of elements that hold no article text.
OUTSIDE = set("head nav header footer aside form menu button dialog".split())
OUTSIDE_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie"
                    " cookies footer form header menu nav navbar navigation newsletter notice popup promo related replies"
                    " share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words before a part of a name that say that the element only has or lacks that part.
MENTIONS = {"has", "with", "without", "no"}
#: Words before ``header`` that make it the head of the article itself.
OWN_HEADER = {"article", "content", "entry", "post", "story"}
#: Elements that hold the article, whatever their names say about the page.
ARTICLE = {"article", "main"}
NEVER_OUTSIDE = {"html", "body", *ARTICLE}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Fewer pages than this with the same text are no evidence: they may be versions of one article.
LEAST_PAGES = 3
#: Pages, and later wrappers, that one task aligns with each other.
ALIGNED = 64
#: Text on fewer than one in so many pages is a slot.
RARE = 8


def _outside(name: str, attributes: str) -> str | None:
    """What keeps an element's text out of the article: the word for it, or None."""
    if name in OUTSIDE:
        return name
    for found in NAMED.findall(attributes):
        for word in "".join(found).lower().split():
            before = ""
            for part in re.split("[-_]+", word):
                if part in OUTSIDE_NAMES and before not in MENTIONS and not (part == "header" and before in OWN_HEADER):
                    return part
                before = part
    return None


def _hash(*parts: object) -> int:
    return int.from_bytes(blake2b("\n".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


_path = lru_cache(1 << 16)(_hash)


def article_blocks(page: str | None) -> list[tuple[int, bool, str]]:
    """The page's blocks of text outside menus, forms and the like: element path, whether in an article element, text."""
    # Open elements: name, path, what keeps their text out, whether in an article element.
    stack: list[tuple[str, int, str | None, bool]] = [("", 0, None, False)]
    opened, text, place, out = Counter(), [], 0, []

    def flush() -> None:
        _, path, outside, inside = stack[-1]
        if outside is None and (found := " ".join(references.unescape("".join(text)).split())):
            out.append((path, inside, found))
        text.clear()

    page = page or ""
    for token in TOKEN.finditer(page):
        text.append(page[place : token.start()])
        place = token.end()
        name = (token[3] or "").lower()
        if not name or name in INLINE:
            if name in ("br", "wbr", "img"):
                text.append(" ")
            continue
        flush()
        if token[2]:
            while opened[name]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
        elif name not in VOID:
            if name in ENDED_BY_NEXT and stack[-1][0] == name:
                stack.pop()
                opened[name] -= 1
            _, path, outside, inside = stack[-1]
            if outside == "header" and inside and name in HEADINGS:
                outside = None  # the article's own title
            elif outside is None and name not in NEVER_OUTSIDE:
                outside = _outside(name, token[4])
            stack.append((name, _path(path, name), outside, inside or name in ARTICLE))
            opened[name] += 1
    text.append(page[place:])
    flush()
    return out


def article_text(found: list[tuple[int, bool, str]]) -> str:
    """The article among a page's blocks: what its article elements hold, or all where it has none."""
    return "\n".join([text for _, inside, text in found if inside] or [text for *_, text in found])


#: A part of a wrapper: element path, the text's key (0 for a slot), whether in an article element, pages that have it,
#: whether some have not, and whether some have several.
Item = tuple[int, int, bool, int, bool, bool]


def _folded(items: list[Item]) -> list[Item]:
    """Neighbouring slots of one path as one repeated slot."""
    out: list[Item] = []
    for path, key, inside, pages, optional, repeated in items:
        if not key and out and out[-1][:2] == (path, 0):
            last = out.pop()
            out.append((path, 0, inside, max(last[3], pages), last[4] and optional, True))
        else:
            out.append((path, key, inside, pages, optional, repeated))
    return out


def align(wrappers: list[tuple[int, list[Item]]]) -> tuple[int, list[Item]]:
    """One wrapper, with its number of pages, for the pages of several."""
    total, items = wrappers[0]
    for more, others in wrappers[1:]:
        merged: list[Item] = []
        same = SequenceMatcher(None, [i[:2] for i in items], [i[:2] for i in others], autojunk=False)
        for kind, a, b, c, d in same.get_opcodes():
            if kind == "equal":
                merged += [(*x[:3], x[3] + y[3], x[4] or y[4], x[5] or y[5]) for x, y in zip(items[a:b], others[c:d])]
            else:
                merged += [(*x[:4], True, x[5]) for x in items[a:b] + others[c:d]]
        total, items = total + more, _folded(merged)
    return total, _folded([(i[0], 0, *i[2:]) if i[1] and i[3] * RARE < total else i for i in items])


def page_wrappers(pages: list[list[tuple[int, int, bool]]]) -> list[tuple[int, list[Item]]]:
    """Each page (path, key, inside) as a wrapper of its own, in which text that no other page has is a slot."""
    shared = Counter(key for page in pages for key in {key for _, key, _ in page})
    return [(1, _folded([(path, key if shared[key] > 1 else 0, inside, 1, False, False) for path, key, inside in page]))
            for page in pages]


def fixed_text(total: int, items: list[Item]) -> list[int]:
    """Keys of the text that over half of the pages hold. In an article element it counts only where no slot has its path."""
    slots = {path for path, key, *_ in items if not key}
    return sorted({key for path, key, inside, pages, *_ in items
                   if key and pages >= LEAST_PAGES and 2 * pages > total and not (inside and path in slots)})


_ITEMS = "items array<struct<path: long, key: long, inside: boolean, pages: long, optional: boolean, repeated: boolean>>"
_FIELDS = ["path", "key", "inside", "pages", "optional", "repeated"]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row for each ``host`` of ``pages`` (host, url, html): its ``total`` pages and the ``items`` of their wrapper.

    Versions of one URL count as one page, and so do URLs with the same text.
    Pages without a host have no wrapper in common.
    """
    spark = pages.sparkSession
    run = new_scratch_dir(spark, "wrappers")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = [[{"path": path, "key": _hash(path, text), "inside": inside} for path, inside, text in article_blocks(page)]
                       for page in batch.column("html").to_pylist()]
            kind = pa.list_(pa.struct([("path", pa.int64()), ("key", pa.int64()), ("inside", pa.bool_())]))
            yield pa.record_batch({"host": batch.column("host"), "page": batch.column("page"), "stream": pa.array(streams, kind)})

    def aligned(table: pa.Table, wrappers: list[tuple[int, list[Item]]]) -> pa.Table:
        total, items = align(wrappers)
        kind = pa.list_(pa.struct(list(zip(_FIELDS, [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.bool_(), pa.bool_()]))))
        return pa.table({"host": table["host"][:1], "part": table["next"][:1], "total": [total],
                         "items": pa.array([[dict(zip(_FIELDS, i)) for i in items]], kind)})

    def wrap_pages(table: pa.Table) -> pa.Table:
        streams = table.sort_by("page")["stream"].to_pylist()
        return aligned(table, page_wrappers([[tuple(i.values()) for i in stream] for stream in streams]))

    def wrap_wrappers(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        return aligned(table, [(total, [tuple(i.values()) for i in items]) for total, items in zip(
            table["total"].to_pylist(), table["items"].to_pylist())])

    pages.where("host != ''").select("host", F.xxhash64("url").alias("page"), "html").mapInArrow(
        index, "host string, page long, stream array<struct<path: long, key: long, inside: boolean>>").where(
        F.size("stream") > 0).groupBy("host", F.xxhash64("stream").alias("text")).agg(
        F.min(F.struct("page", "stream")).alias("least")).groupBy("host", "least.page").agg(
        F.min("least.stream").alias("stream")).write.parquet(f"{run}/pages")
    found = spark.read.parquet(f"{run}/pages")
    found.groupBy("host").agg(F.ceil(F.count("*") / ALIGNED).alias("parts")).where(F.col("parts") > 0).write.parquet(f"{run}/hosts")
    hosts = spark.read.parquet(f"{run}/hosts")
    left = hosts.agg(F.max("parts")).first()[0] or 1
    found = found.join(hosts, "host").withColumn("next", F.pmod(F.xxhash64("page"), F.col("parts")))
    schema, step = f"host string, part long, total long, {_ITEMS}", 0
    while True:
        found.groupBy("host", "next").applyInArrow(wrap_pages if step == 0 else wrap_wrappers, schema).write.parquet(f"{run}/{step}")
        found = spark.read.parquet(f"{run}/{step}")
        if left <= 1:
            return found.drop("part")
        left, step = -(-left // ALIGNED), step + 1
        found = found.withColumn("next", F.floor(F.col("part") / ALIGNED))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` of the article and its length ``n_chars``.

    Blocks stand in page order, one to a line, with character references decoded
    and white space inside a block as one space. A null page, and one without
    article text, has an empty text. An unclosed tag is text.
    """
    host, _ = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host.alias("host"))

    def fixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [fixed_text(total, [tuple(i.values()) for i in items])
                    for total, items in zip(batch.column("total").to_pylist(), batch.column("items").to_pylist())]
            yield pa.record_batch({"host": batch.column("host"), "wrapper": pa.array(keys, pa.list_(pa.int64()))})

    folder = f"{new_scratch_dir(pages.sparkSession, 'fixed-text')}/hosts"
    infer_wrappers(rows).select("host", "total", "items").mapInArrow(fixed, "host string, wrapper array<long>").where(
        F.size("wrapper") > 0).write.parquet(folder)
    # Spark knows the size of a stored table: a small one goes to the pages, and pages are not shuffled.
    wrappers = pages.sparkSession.read.parquet(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
                drop = set(wrapper or ())
                texts.append(article_text([b for b in article_blocks(page) if not drop or _hash(b[0], b[2]) not in drop]))
            yield pa.record_batch({"id": batch.column("id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    kind = pages.schema[id_col].dataType.simpleString()
    found = rows.join(wrappers, "host", "left").select("id", "url", "html", "wrapper").mapInArrow(
        read, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text",
                        F.length("text").cast("long").alias("n_chars"))

"""Main text of web pages: markup marks regions, a suffix array per host finds boilerplate.

A page is read as blocks of text.  Markup puts a block inside the article, inside a region that is never
main text (menus, footers, forms, adverts, comments and so on), or leaves it open.  The word streams of a
host's pages are concatenated and their suffixes sorted; long runs that recur on several distinct pages
are boilerplate, and so are whole blocks that do.  Shorter runs inside a paragraph are ordinary phrases.
A large host is compared in cells, whose page counts of each run are added up.  Pages that mark no
article keep their open blocks without boilerplate.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maskframe.llm.corpus import table, written
from maskframe.llm.tokens import balanced

#: Pages of one host, and bytes of their text outside articles, that one task compares; larger hosts are
#: dealt over several tasks.
CELL_PAGES = 250
CELL_BYTES = 16 << 20
BLOCKS = pa.list_(pa.struct([("region", pa.int32()), ("text", pa.string())]))
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Sets the labels of whole blocks apart from those of other runs.
WHOLE = 0x2545F4914F6CDD1D

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"  # empty: what follows is outside
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
_LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Names, or parts of names set off by - or _, of regions that are not main text.
_NOISE = re.compile(
    r"(?<![a-z])(?<!has-)(?<!has_)(?<!with-)(?<!with_)(?<!no-)(?<!no_)"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo|cookies?|disqus|footer|"
    r"gdpr|login|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])", re.I)
#: Of these, what holds other people's texts or other articles: an article inside is not the page's own.
_OTHERS = re.compile(r"(?<![a-z])(?:ads?|advert\w*|comments?|commentlist|disqus|promo\w*|related|replies|sponsor\w*)(?![a-z])", re.I)
_REGIONS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "head"}
_MAIN = {"article", "main"}
_BREAKS = {"address", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
           "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "ol", "p", "pre", "section", "summary", "table",
           "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | _REGIONS | _MAIN
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
OPEN, ARTICLE, NOISE = 0, 1, 2
#: While a page is read: a region that only its name calls noise, and an article inside one.
_NAMED, _INNER = 3, 4


def _noisy(name: str, attributes: str, region: int) -> int | None:
    """The region that an element's class, role and id name, if it is not main text.

    Names are chosen for many reasons.  Those of headings tell what the text is about, and so do ids inside an
    article unless the whole id is such a name; an article's own classes list its topics, so only names that
    one begins with count.
    """
    if name in _HEADINGS:
        return None
    labels = []
    for kind, a, b, c in _LABEL.findall(attributes):
        for label in (a or b or c).split():
            found = _NOISE.search(label)
            whole = kind.lower() == "id" and region in (ARTICLE, _INNER)
            if found and (found.start() == 0 or name not in _MAIN) and (found.group() == label or not whole):
                labels.append(label)
    return None if not labels else NOISE if any(map(_OTHERS.search, labels)) else _NAMED


def blocks(page: str) -> list[tuple[int, str]]:
    """``(region, text)`` of a page's blocks in order, character references decoded, white space
    collapsed.  Markup may be unclosed or wrongly nested."""
    found, parts, at = [], [], 0
    region, stack = OPEN, []  # open elements that can change the region, with the region outside them

    def end_block() -> None:
        text = "".join(parts)
        if text:
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                found.append((region, text))
        parts.clear()

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
        at = m.end()
        name = m.group(3)
        if not name:
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
            continue
        if name in _BREAKS:
            end_block()
        if m.group(2):
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    end_block()
                    region = stack[i][1]
                    del stack[i:]
                    break
            continue
        if name in _BREAKS and stack and stack[-1][0] == "p":  # a new block closes a paragraph
            region = stack.pop()[1]
        attributes = m.group(4)
        if name in _VOID or attributes.endswith("/"):
            continue
        new = region
        if region == _NAMED and name in _MAIN:
            new = _INNER  # a layout may be named after its sidebar
        elif region not in (NOISE, _NAMED):
            roles = {word for _, a, b, c in _LABEL.findall(attributes) for word in (a or b or c).split()} if attributes else set()
            if name in _MAIN or "main" in roles:
                new = region if region == _INNER else ARTICLE
            elif name in _REGIONS or name == "header" and region == OPEN:
                new = NOISE
        if attributes and new not in (NOISE, _NAMED) and name not in ("html", "body", "main"):
            new = _noisy(name, attributes, region) or new
        if new != region and name not in _BREAKS:
            end_block()
        if new != region or name in _BREAKS and name != "p" or any(s[0] == name for s in stack):
            stack.append((name, region))
            region = new
    parts.append(page[at:])
    end_block()
    # An article in a region named as noise is the page's own if there is no other.
    inner = NOISE if any(r == ARTICLE for r, _ in found) else ARTICLE
    return [({_NAMED: NOISE, _INNER: inner}.get(r, r), text) for r, text in found]


def recurring(words: np.ndarray, owner: np.ndarray, length: int, pages: int) -> np.ndarray:
    """Marks the words in runs of ``length`` or more that occur on ``pages`` or more distinct pages.

    ``words`` are the coded words of all pages, one page after the other, ``owner`` their page.  Suffixes
    are sorted by prefix doubling, to the depth at which runs of ``length`` words are told apart.
    """
    n, rank, depth = len(words), words.astype(np.int64), 1
    if n < length:
        return np.zeros(n, bool)
    while depth < length:
        step = min(depth, length - depth)
        second = np.full(n, -1, np.int64)
        second[:n - step] = rank[step:]
        order = np.lexsort((second, rank))
        new = np.ones(n, bool)
        new[1:] = (rank[order][1:] != rank[order][:-1]) | (second[order][1:] != second[order][:-1])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        depth += step
    last = n - length
    whole = np.zeros(n, bool)  # runs that end within their page
    whole[:last + 1] = owner[:last + 1] == owner[length - 1:]
    seen = np.unique(rank[whole] * (int(owner.max()) + 1) + owner[whole]) // (int(owner.max()) + 1)
    starts = np.flatnonzero(whole & (np.bincount(seen, minlength=n)[rank] >= pages))
    return covered(starts, starts + length, n)


def covered(begin: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Marks which of ``n`` words lie in one of the runs."""
    edge = np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(edge[:-1]) > 0


class Streams:
    """The words outside articles of some pages of one host, one page after the other."""

    def __init__(self, pages: list[list[tuple[int, str]]]):
        texts = [(p, region, text.split(" ")) for p, page in enumerate(pages) for region, text in page]
        self.blocks = [(p, region) for p, region, _ in texts]
        self.words = np.array([w for _, _, words in texts for w in words], object)
        #: Block ``i`` is the words ``ends[i]`` to ``ends[i + 1]``.
        self.ends = np.cumsum([0, *(len(words) for _, _, words in texts)])
        self.owner = np.repeat(np.array([p for p, _ in self.blocks], np.int64), np.diff(self.ends))
        self.codes, distinct = pd.factorize(self.words)
        hashes = pd.util.hash_array(distinct, categorize=False)[self.codes] if len(distinct) else np.zeros(0, np.uint64)
        self._powers, self._inverse = (np.cumprod(np.array([1] + [x] * len(hashes), np.uint64)) for x in (BASE, pow(BASE, -1, 2**64)))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self._powers[:-1], dtype=np.uint64)])

    def labels(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of runs of words that are equal for equal runs, on any machine."""
        return ((self._sums[end] - self._sums[begin]) * self._inverse[begin]).view(np.int64)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the runs of ``length`` words within one page begin and end."""
        last = max(0, len(self.words) - length + 1)
        begin = np.flatnonzero(self.owner[:last] == self.owner[length - 1:])
        return begin, begin + length

    def stretches(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Whole blocks, each with as many of the next or the last ones as make ``least`` words."""
        first, last = self.ends[:-1], self.ends[1:]
        after = self.ends[np.minimum(np.searchsorted(self.ends, first + least), len(first))]
        before = self.ends[np.maximum(np.searchsorted(self.ends, last - least, "right") - 1, 0)]
        begin, end = np.concatenate([first, before]), np.concatenate([after, last])
        good = (end - begin >= least) & (self.owner[begin] == self.owner[end - 1])
        return begin[good], end[good]

    def tails(self, least: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The last ``least`` to ``length - 1`` words of longer blocks."""
        sizes = np.diff(self.ends)
        ends = [self.ends[1:][sizes > k] for k in range(least, max(length, least + 1))]
        return np.concatenate([e - k for k, e in enumerate(ends, least)]), np.concatenate(ends)


def page_counts(labels: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct labels and the number of pages that have each."""
    counts = pd.DataFrame({"run": labels, "page": pages}).drop_duplicates()["run"].value_counts(sort=False)
    return counts.index.to_numpy(np.int64), counts.to_numpy(np.int64)


def run_counts(streams: Streams, length: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Labels and page counts of long runs and whole blocks; 0 for ends of blocks, which may be whole
    blocks elsewhere."""
    runs, blocks_, tails = streams.runs(length), streams.stretches(least), streams.tails(least, length)
    long = page_counts(streams.labels(*runs), streams.owner[runs[0]])
    whole = page_counts(streams.labels(*blocks_) ^ WHOLE, streams.owner[blocks_[0]])
    asked = np.setdiff1d(streams.labels(*tails) ^ WHOLE, whole[0])
    return np.concatenate([long[0], whole[0], asked]), np.concatenate([long[1], whole[1], np.zeros(len(asked), np.int64)])


def open_texts(streams: Streams, length: int, distinct: int, least: int, known: np.ndarray) -> dict[int, str]:
    """The open blocks of each page that has some, without boilerplate: what recurs on ``distinct`` of these
    pages and what has a label that is ``known`` to recur on the host."""
    gone = recurring(streams.codes, streams.owner, length, distinct)
    whole = streams.stretches(least)
    labels, counts = page_counts(streams.labels(*whole) ^ WHOLE, streams.owner[whole[0]])
    common = np.concatenate([known, labels[counts >= distinct]])
    for (begin, end), kind in ((streams.runs(length), 0), (whole, WHOLE), (streams.tails(least, length), WHOLE)):
        found = np.isin(streams.labels(begin, end) ^ kind, common if kind else known)
        gone |= covered(begin[found], end[found], len(gone))
    still: dict[int, list[tuple[str, str]]] = {}
    for (page, region), begin, end in zip(streams.blocks, streams.ends[:-1].tolist(), streams.ends[1:].tolist(), strict=True):
        if region == OPEN:
            words = streams.words[begin:end]
            still.setdefault(page, []).append((" ".join(words), " ".join(words[~gone[begin:end]])))
    # A page that recurs as a whole is a copy, not boilerplate.
    return {p: "\n".join([new for _, new in texts if new] or [old for old, _ in texts]) for p, texts in still.items()}


def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parses pages: ``text`` becomes the article, or null if other blocks must be judged first."""
    for batch in balanced(batches):
        pages = [blocks(x) for x in batch["text"].to_pylist()]
        rest = [[{"region": region, "text": text} for region, text in page if region != ARTICLE] for page in pages]
        texts = ["\n".join(text for region, text in page if region == ARTICLE) for page in pages]
        texts = [text or (None if any(b["region"] == OPEN for b in others) else "") for text, others in zip(texts, rest, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], batch["host"], pa.array(texts, pa.string()), pa.array(rest, BLOCKS)],
                                         ["page_id", "url", "host", "text", "blocks"])


def extract(pages: DataFrame, length: int = 20, distinct: int = 3, cell_pages: int = CELL_PAGES, least: int = 6) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id, url, html``).

    Blocks are joined by one newline.  Boilerplate is what recurs on ``distinct`` pages of a host, however
    many it has: runs of ``length`` words, and whole blocks that have ``least`` words, alone or with their
    neighbours; such a block is also cut from the end of a longer one.  A null or empty page has an empty
    text; pages without a host are compared with each other; null and repeated ids are rows like others.
    Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("text"))
    schema = StructType(rows.schema.fields[:3] + StructType.fromDDL("text string, blocks array<struct<region:int,text:string>>").fields)
    parsed = written(rows.mapInArrow(read_pages, schema).withColumn("row", F.monotonically_increasing_id()), "page_blocks")

    # Only hosts with a page that marks no article need their other blocks compared.
    size = F.octet_length(F.array_join("blocks.text", " "))
    cells = F.ceil(F.greatest(F.count(F.lit(1)) / cell_pages, F.sum(size) / CELL_BYTES, F.lit(1)))
    hosts = written(parsed.groupBy("host").agg(cells.alias("cells"), F.bool_or(F.col("text").isNull()).alias("open")).where("open"), "open_hosts")
    dealt = parsed.join(hosts, "host").withColumn("cell", F.pmod(F.xxhash64("row"), "cells"))

    def count(group: pa.Table) -> pa.Table:
        runs, counts = run_counts(Streams(_blocks(group)), length, least)
        return pa.table({"host": pa.array([group["host"][0].as_py()] * len(runs), pa.string()), "cell": np.full(len(runs), group["cell"][0].as_py()),
                         "run": runs, "pages": counts})

    # A large host's cells see a part of its pages each, so their counts are added up.
    counted = dealt.where("cells > 1").select("host", "cell", "blocks").groupBy("host", "cell")
    counted = written(counted.applyInArrow(count, "host string, cell long, run long, pages long"), "host_runs")
    common = counted.groupBy("host", "run").agg(F.sum("pages").alias("total")).where(F.col("total") >= distinct)
    known = counted.join(common, ["host", "run"]).select("host", "cell", "run")

    def clean(group: pa.Table, known: pa.Table) -> pa.Table:
        texts = open_texts(Streams(_blocks(group)), length, distinct, least, known["run"].to_numpy())
        own = [i for i, done in enumerate(group["done"].to_pylist()) if not done]
        return group.select(["page_id", "url"]).take(pa.array(own, pa.int64())).append_column("text", pa.array([texts[i] for i in own], pa.string()))

    asking = dealt.select("host", "cell", "page_id", "url", F.col("text").isNotNull().alias("done"), "blocks")
    result = parsed.select("page_id", "url", "text")
    judged = asking.groupBy("host", "cell").cogroup(known.groupBy("host", "cell")).applyInArrow(clean, result.schema)
    return result.where("text is not null").unionByName(judged)


def _blocks(group: pa.Table) -> list[list[tuple[int, str]]]:
    return [[(b["region"], b["text"]) for b in page] for page in group["blocks"].to_pylist()]


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page and its length in code points."""
    return extract(table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))

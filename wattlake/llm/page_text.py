"""Main text of web pages: markup regions first, then runs that a host repeats from page to page."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.words import run_hashes, text_blocks, word_hashes, word_spans
from wattlake.session import materialize

#: Up to so many large hosts are sent to all pages; beyond, pages are shuffled to them.
BROADCAST_HOSTS = 100_000
#: What stands in a tag. A value may hold anything in quotes; a quote that is left open ends with the tag, so each character is read a few times at most.
_INSIDE = r"""(?:=\s*+(?:"[^"<]*+"|'[^'<]*+'|"[^"]{0,200}+"|'[^']{0,200}+')|[^>])*+"""
_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select|title)\b{_INSIDE}>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<rest>{_INSIDE})(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that hold text of an article.
_MAIN = {"article", "main"}
#: Elements beside the article.
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
#: Words in class, id and role names of parts beside the article.
_ASIDE_NAMES = re.compile(r"(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|comments?|replies|sidebar|side-bar|menu|nav|navbar|navigation"
                          r"|breadcrumbs?|footer|share|social|related|newsletter|subscribe|popup|modal|complementary|contentinfo)(?![a-z])", re.I)
#: What such a word may be followed by and still name a part beside the article, as in "comment-list".
_PART = re.compile(r"[-_]+(?:list|section|area|thread|form|box|bar|buttons?|links?|icons?|widget|wrapper|container|block|banner|slot|unit)s?$", re.I)
#: Elements inside a line; all others begin a new block.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s",
           "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that may end without an end tag, and what begins after them; a paragraph ends at any block. All end with what holds them.
_CELLS, _TERMS = {"td", "th", "tr"}, {"dt", "dd"}
_OPEN_ENDED = {"p": set(), "li": {"li"}, "dt": _TERMS, "dd": _TERMS, "tr": {"tr"}, "td": _CELLS, "th": _CELLS, "option": {"option"}}
#: Elements that hold such elements; one that begins inside an open-ended element belongs to it.
_HOLDERS = {"ul", "ol", "dl", "table", "select"}
#: Elements beside the article that an article can be a part of; others were left open if an article begins in them.
_HOLD_ARTICLES = {"aside", "nav", "footer", "section", "form", "dialog"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def _named_beside(rest: str, inside: bool) -> bool:
    """Whether an element's names put it beside the article.

    ``inside`` an article only a whole class or role does: headings and
    sections of the text have ids and longer names such as "related-work".
    """
    names = [(kind.lower(), "".join(value)) for kind, *value in _NAMES.findall(rest)]
    if inside:
        return any(_ASIDE_NAMES.fullmatch(_PART.sub("", x)) for kind, value in names if kind != "id" for x in value.split())
    return any(_ASIDE_NAMES.search(value) for _, value in names)


def page_blocks(page: str) -> tuple[list[str], list[str]]:
    """(main, other): text blocks inside and outside the page's article elements, without those beside the article.

    An element beside the article is left at its end tag, or where HTML ends it
    without one.  Articles in it are teasers or comments and stay beside the
    text; but an element that was never closed is left where an article begins.
    A page header counts as such; an article's own header is text.
    """
    main, other, line = [], [], []
    depth, aside, level, at = 0, "", 0, 0
    held = 0  # holders that are open within an open-ended element beside the article

    def flush() -> None:
        block = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if block:
            (main if depth else other).append(block)

    for token in _TOKEN.finditer(page):
        if not aside:
            line.append(page[at:token.start()])
        at, tag = token.end(), (token["tag"] or "").lower()
        if not tag:
            continue
        close = bool(token["close"])
        if held:
            held += (tag in _HOLDERS) * (-1 if close else 1)
        elif aside in _OPEN_ENDED and not (close and tag == aside):
            if tag in _OPEN_ENDED[aside] or tag not in _INLINE and (close or aside == "p"):
                aside = ""
            else:
                held = int(tag in _HOLDERS)
        if tag in _MAIN and (not aside or aside not in _HOLD_ARTICLES) and (close or depth or not _named_beside(token["rest"], True)):
            flush()
            aside, depth = "", max(0, depth - 1) if close else depth + 1
        elif aside:
            level += (tag == aside) * (-1 if close else 1)
            aside = aside if level else ""
        elif tag == "br":
            line.append(" ")
        else:
            beside = not close and (tag in _ASIDE or tag == "header" and not depth or _named_beside(token["rest"], depth > 0))
            if tag not in _INLINE or beside:
                flush()
            if beside and tag not in _VOID and tag not in ("body", "html"):
                aside, level, held = tag, 1, 0
    if not aside:
        line.append(page[at:])
    flush()
    return main, other


def run_pieces(column: pa.Array, run: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """(rows, seeds, pieces): all runs of ``run`` words, cut into pieces of word hashes that have one seed.

    A run's seed is the smallest hash of the shorter runs in it, so equal runs
    have equal seeds and meet wherever pieces are dealt by seed.
    """
    short = (run + 1) // 2
    for row, data, bounds in text_blocks(column):
        words, first = word_hashes(data, bounds)
        if len(words) < run:
            continue
        rows = np.repeat(np.arange(row, row + len(bounds) - 1), np.diff(first))
        at = np.arange(len(words) - short + 1)
        seeds = np.lib.stride_tricks.sliding_window_view(run_hashes(words, at, at + short), run - short + 1).min(axis=1)
        runs = np.flatnonzero(rows[:len(seeds)] == rows[run - 1:])
        new = np.ones(len(runs), bool)
        new[1:] = (np.diff(runs) > 1) | (np.diff(rows[runs]) > 0) | (seeds[runs][1:] != seeds[runs][:-1])
        cut = np.flatnonzero(new)
        begin, size = runs[cut], np.diff(cut, append=len(runs)) + run - 1
        ends = np.cumsum(size)
        flat = words[np.repeat(begin - ends + size, size) + np.arange(size.sum())]
        yield rows[begin], seeds[begin], pa.Array.from_buffers(pa.binary(), len(cut), [None, pa.py_buffer(np.append(0, 8 * ends).astype(np.int32)), pa.py_buffer(flat)])


def repeated_runs(words: np.ndarray, text: np.ndarray, low: np.ndarray, high: np.ndarray, run: int) -> np.ndarray:
    """Where the runs of ``run`` words start that more than one page has.

    The words of all texts stand one after the other; ``text`` names each word's
    text, ``low`` and ``high`` the first and last page that has it.  Their
    suffixes are ordered by prefix doubling until the first ``run`` words are
    settled, so equal ranks next to each other are the repeats.
    """
    rank, known = np.unique(words, return_inverse=True)[1] + 1, 1
    while known < run:
        step = min(known, run - known)
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-step] = np.where(text[step:] == text[:-step], rank[step:], 0)
        rank = np.where(ahead > 0, np.unique(rank * (len(rank) + 2) + ahead, return_inverse=True)[1] + 1, 0)
        known += step
    suffixes = np.argsort(rank, kind="stable")[np.count_nonzero(rank == 0):]
    if not len(suffixes):
        return suffixes
    group = np.flatnonzero(np.diff(rank[suffixes], prepend=0))
    shared = np.minimum.reduceat(low[suffixes], group) != np.maximum.reduceat(high[suffixes], group)
    return suffixes[np.repeat(shared, np.diff(group, append=len(suffixes)))]


def repeated_words(column: pa.Array, run: int, elsewhere: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(row, [(start, end)]): byte spans of each text's words that are not in a run of ``run`` words found on another page.

    ``elsewhere`` has hashes of runs that are repeated on pages beyond this column.
    """
    parts = [(row, data, bounds, *word_hashes(data, bounds)) for row, data, bounds in text_blocks(column)]
    words = np.concatenate([np.zeros(0, np.uint64), *(p[3] for p in parts)])
    page = np.concatenate([np.zeros(0, np.int64), *(np.repeat(np.arange(len(p[4]) - 1) + p[0], np.diff(p[4])) for p in parts)])
    shared = np.zeros(len(words) + run, np.int64)
    starts = repeated_runs(words, page, page, page, run)
    if len(elsewhere):
        at = np.arange(max(0, len(words) - run + 1))
        at = at[page[at] == page[at + run - 1]]
        starts = np.union1d(starts, at[np.isin(run_hashes(words, at, at + run).view(np.int64), elsewhere)])
    np.add.at(shared, starts, 1)
    np.add.at(shared, starts + run, -1)
    unique, at = np.cumsum(shared)[:len(words)] == 0, 0
    for row, data, bounds, hashes, first in parts:
        begin, end, _ = word_spans(data, bounds)
        for i in range(len(bounds) - 1):
            kept = [w for w in range(first[i], first[i + 1]) if unique[at + w]]
            yield row + i, [(begin[w] - bounds[i], end[w] - bounds[i]) for w in kept]
        at += len(hashes)


def _slice() -> Column:
    return F.pmod(F.xxhash64("page_id", "url"), F.coalesce("slices", F.lit(1)))


def main_text(pages: DataFrame, run: int = 8, slice_chars: int = 8_000_000) -> DataFrame:
    """(page_id, url, text, n_chars, n_other) for every row of ``pages(page_id, url, html)``.

    What stands in a page's article elements is its text, whole.  Everything
    outside them goes, host by host, through a suffix array: runs of ``run``
    words or more that other pages have as well are dropped.  For a page
    without article elements the unique rest is its text, or everything if
    nothing is unique, as on copied pages; for others the rest only counts in
    ``n_other``, the number of unique words beside the article.  Repeated rows
    are such copies.

    Blocks are joined by line breaks; a NULL page has an empty text.  Pages of
    a large host are dealt over slices of ``slice_chars``.  Its suffix array is
    then built first, in as many parts: pieces of text are dealt by their
    content, so equal runs of all slices meet in one part, and copies of a
    piece are folded before.  A host's size changes no text.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host)
    large = materialize(pages.groupBy(F.col("host").alias("_host")).agg(F.ceil((F.sum(F.length("html")) + 1) / slice_chars).alias("slices"))
                        .filter("slices > 1"), "large-hosts")
    if large.count() <= BROADCAST_HOSTS:
        large = F.broadcast(large)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                found = [page_blocks(x or "") for x in part.column("html").to_pylist()]
                yield pa.record_batch([*(part.column(c) for c in ("page_id", "url", "host", "slice")),
                                       pa.array(["\n".join(m) if m else None for m, _ in found], pa.string()),
                                       pa.array(["\n".join(o) for _, o in found], pa.string())], ["page_id", "url", "host", "slice", "main", "other"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                other = pa.array(["\n".join(page_blocks(x or "")[1]) for x in part.column("html").to_pylist()], pa.string())
                for rows, seeds, pieces in run_pieces(other, run):
                    bucket = seeds % part.column("slices").to_numpy()[rows].astype(np.uint64)
                    yield pa.record_batch([*(part.column(c).take(pa.array(rows)) for c in ("host", "slice", "page")), bucket.astype(np.int64), pieces],
                                          ["host", "slice", "page", "bucket", "words"])

    def match(table: pa.Table) -> pa.Table:
        pieces = [np.frombuffer(x, np.uint64) for x in table.column("words").to_pylist()]
        words, text = np.concatenate(pieces), np.repeat(np.arange(len(pieces)), [len(x) for x in pieces])
        starts = repeated_runs(words, text, *(table.column(c).to_numpy()[text] for c in ("low", "high")), run)
        found = table.select(["host", "slice"]).take(pa.array(text[starts])).append_column("run", pa.array(run_hashes(words, starts, starts + run).view(np.int64)))
        return found.group_by(found.column_names).aggregate([]).select(found.column_names)

    def settle(table: pa.Table, repeated: pa.Table) -> pa.Table:
        main, other = table.column("main").to_pylist(), table.column("other").combine_chunks()
        known = repeated.column("run").to_numpy() if len(repeated) else np.zeros(0, np.int64)
        left = [0] * len(table)
        for row, spans in repeated_words(other, run, known):
            left[row] = len(spans)
            if main[row] is None and not spans:  # a copy of another page: nothing tells its text from what surrounds it
                main[row] = other[row].as_py()
            elif main[row] is None:
                data = other[row].as_py().encode()
                main[row] = "".join((("\n" if b"\n" in data[before:start] else " ") if before else "") + data[start:end].decode()
                                    for (start, end), before in zip(spans, [0, *(e for _, e in spans)]))
        return pa.table([table.column("page_id"), table.column("url"), pa.array([m or "" for m in main], pa.string()), pa.array(left, pa.int64())],
                        ["page_id", "url", "text", "n_other"])

    dealt = (pages.join(large, F.col("host") == F.col("_host"), "left")
             .select("page_id", "url", "html", "host", _slice().alias("slice")))
    parsed = dealt.mapInArrow(parse, "page_id long, url string, host string, slice long, main string, other string")
    sliced = pages.join(large, F.col("host") == F.col("_host")).select("html", "host", _slice().alias("slice"), "slices", F.monotonically_increasing_id().alias("page"))
    repeated = (sliced.mapInArrow(cut, "host string, slice long, page long, bucket long, words binary")
                .groupBy("host", "bucket", "slice", "words").agg(F.min("page").alias("low"), F.max("page").alias("high"))
                .groupBy("host", "bucket").applyInArrow(match, "host string, slice long, run long"))
    return (parsed.groupBy("host", "slice").cogroup(repeated.groupBy("host", "slice")).applyInArrow(settle, "page_id long, url string, text string, n_other long")
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_other"))

"""Main text of web pages: markup rules, and differencing against the page with the nearest URL.

Pages of one site share a template, and pages with neighbouring URLs share most
of it.  Pages are sorted by host and path, each is paired with the neighbour
of another text whose URL has the longest start in common, and their lines are
aligned by longest common subsequence.  Shared lines are template and go, unless the page
itself marks them as its article; menus, forms and the like go in any case.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import read

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>?""", re.S)
RAW = {name: re.compile(rf"</{name}\b", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe")}
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = {"article", "main"}
LEFT_OUT = set("head nav footer aside form dialog template svg button select menu".split())
#: Words in a class, id or role that mark what is not the article.
MARKS = re.compile(r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|"""
                   r"""nav\w*|breadcrumbs?|footer|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|"""
                   r"""share|social|comments?|repl(?:y|ies)|related|complementary|contentinfo|search)(?![a-z])""", re.I)
#: An article so named is a single comment.
COMMENT = re.compile(r"""(?:class|id)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:comment|reply)(?![a-z])""", re.I)
MAIN_ROLE = re.compile(r"""role\s*=\s*["']?main\b|itemprop\s*=\s*["']?articleBody\b""", re.I)


@dataclass
class Line:
    """One block of text; ``article``: the page marks it as such; ``left_out``: it is a menu, form or the like."""

    text: str
    article: bool
    left_out: bool


def page_lines(html: str | None) -> list[Line]:
    """Blocks of visible text in page order, character references decoded, white space made single.

    Broken markup is fine: what is left open lasts to the end of the page.  Words such as
    "sidebar" in a class do not leave out an element that holds the page's article."""
    lines, wrappers = _read_lines(html or "", frozenset())
    for _ in ARTICLE:  # an article may lie in a wrapper of its own within the main part
        if not wrappers:
            break
        lines, more = _read_lines(html, wrappers)
        wrappers = more and wrappers | more
    return lines


def _read_lines(html: str, wrappers: frozenset[int]) -> tuple[list[Line], frozenset[int]]:
    """The lines of a page, and where elements start that were left out for their words but hold its article.

    Words of elements that start at ``wrappers`` do not count.  The article is the main part,
    or an article with more text than all that is kept without it: comments and teasers of
    other pages are often marked as articles too."""
    lines, text = [], []
    at = articles = 0
    # Elements open within one that is left out for its words, and the text of articles by the elements around them.
    around: list[tuple[str, int]] = []
    held: dict[frozenset[int], int] = defaultdict(int)
    inner: frozenset[int] | None = None
    # The open element that left its content out or made it an article, and how often its name is nested.
    left_out, article = ["", 0], ["", 0]

    def close() -> None:
        words = " ".join("".join(text).split())
        if words:
            lines.append(Line(words, bool(article[1]), bool(left_out[1])))
            if inner:
                held[inner] += len(words)
        text.clear()

    while at < len(html):
        tag = TOKEN.search(html, at)
        piece = html[at:tag.start() if tag else len(html)]
        text.append(unescape(piece) if "&" in piece else piece)
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            close()
        if name in RAW and not tag[1]:
            end = RAW[name].search(html, at)
            at = end.start() if end else len(html)
            continue
        if name in VOID:
            continue
        is_main = name == "main" or bool(MAIN_ROLE.search(tag[3]))
        by_name = name in LEFT_OUT or name == "header" and not article[1]
        # Words leave out no article, save one within another: a comment or the like.
        never = is_main or name in ("html", "body") or name == "article" and not articles or tag.start() in wrappers
        by_words = not by_name and not never and bool(MARKS.search(tag[3]))
        if name == "article":
            articles = max(0, articles + (-1 if tag[1] else 1))
        if around and tag[1]:
            i = next((i for i in range(len(around) - 1, -1, -1) if around[i][0] == name), None)
            if i is not None:
                close()
                del around[i:]
                inner = inner if inner and inner <= {start for _, start in around} else None
        elif around or by_words and not left_out[1] and not tag[1]:
            around.append((name, tag.start()))
            if (is_main or name == "article" and not COMMENT.search(tag[3])) and not inner and not any(n in LEFT_OUT for n, _ in around):
                close()
                inner = frozenset(start for _, start in around)
                held[inner] += len(html) * is_main
        for state, opens in ((left_out, by_name or by_words), (article, name == "article" or is_main)):
            if state[1] and name == state[0]:
                if tag[1]:
                    close()
                state[1] += -1 if tag[1] else 1
            elif not state[1] and opens and not tag[1]:
                close()
                state[:] = name, 1
        if not left_out[1]:
            around.clear()
            inner = None
    close()
    kept = [x for x in lines if not x.left_out]
    kept = [x for x in kept if x.article] or kept
    best = max(held, key=held.get, default=frozenset())
    return lines, best if held[best] > sum(len(x.text) for x in kept) else frozenset()


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    places: dict[str, list[int]] = defaultdict(list)
    for j in range(len(other) - 1, -1, -1):
        places[other[j]].append(j)
    # Longest rising run of matching places: ends[k] is the least place that ends a run of k + 1.
    ends: list[int] = []
    last: list[tuple | None] = []
    for i, line in enumerate(own):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            entry = (i, last[k - 1] if k else None)
            ends[k:k + 1], last[k:k + 1] = [j], [entry]
    found, entry = set(), last[-1] if last else None
    while entry:
        found.add(entry[0])
        entry = entry[1]
    return found


def _main_text(lines: list[Line], nearest: list[Line]) -> str:
    """All lines but those shared with the nearest page and those left out; the article keeps its shared lines.

    A page without a neighbour to compare with gives its article alone, or all it has if it marks none."""
    if not nearest and any(x.article and not x.left_out for x in lines):
        return " ".join(x.text for x in lines if x.article and not x.left_out)
    template = shared_lines([x.text for x in lines], [x.text for x in nearest])
    return " ".join(x.text for i, x in enumerate(lines) if not x.left_out and (x.article or i not in template))


def _with_nearest(pages: Iterable[tuple]) -> Iterator[tuple]:
    """Each page of a sorted run with the lines of the neighbour on its host whose path starts most alike.

    Copies, pages side by side with the same text, are no neighbours: they share the article too."""
    before, copies = None, []
    for _, same in groupby(pages, key=lambda p: (p[2], [x.text for x in p[4]])):
        after = []
        for page in same:
            # Copies share one list of lines, so that many of them take little memory.
            after.append((*page[:4], after[0][4]) if after and page[4] == after[0][4] else page)
        for page in copies:
            yield page, _nearest(page, before, after[0])
        before, copies = copies[-1] if copies else None, after
    for page in copies:
        yield page, _nearest(page, before, None)


def _nearest(page: tuple, *others: tuple | None) -> list[Line]:
    same = [o for o in others if o and o[2] == page[2]]
    return max(same, key=lambda o: len(commonprefix([o[3], page[3]])))[4] if same else []


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text.

    A page gives the lines that the nearest page with another text lacks, and the whole
    article if it marks one, shared lines included.  Null or empty pages, and pages of
    nothing but template, give an empty text.  A null URL counts as one site without paths.
    Rows are spread by ranges of host, path and id, so that a large site fills many tasks;
    a page's nearest one is sought in its range.  Other columns are not read."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:]*://([^/?#]*)", 1), F.lit("")))
    path = F.coalesce(F.regexp_extract("url", r"^[^:]*://[^/?#]*(.*)", 1), F.lit(""))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((*(v.as_py() for v in row[:4]), page_lines(row[4].as_py()))
                for batch in batches for row in zip(*batch.columns))
        done: list[tuple] = []
        for page, nearest in _with_nearest(rows):
            done.append((page[0], page[1], _main_text(page[4], nearest)))
            if len(done) == 1000:
                yield batch_of(done)
                done = []
        yield batch_of(done)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()),
                                           pa.array([r[2] for r in rows], pa.string())], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), path.alias("path"), "html")
            .repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
            .mapInArrow(extract, "page_id long, url string, text string"))


def extract_pages(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    return extract_main_text(read(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages by differencing pages with near addresses.

Neighbours by URL path within a host share menus, notices and other template
text. The lines of a page are aligned with those of its neighbours by their
longest common subsequence, and shared lines go. What a page itself marks counts
too: lines inside navigation, forms, adverts and the like are never article text,
and a line of an article that the page declares may be a passage that others
quote, so it goes only if all of the nearest pages have it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrearscope.llm.storage import join_salted, written

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead title tr ul""".split())
#: Elements whose text is no article text.
DROPPED = frozenset("""aside button dialog footer form head iframe menu nav noscript object script select style svg
    template textarea title""".split())
#: Words of class, id or role that mark such text.
LABELS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer masthead menu nav navbar navigation newsletter notice notification popup promo promoted related
    search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Pages compared in one task.
BLOCK = 512
#: Pages that must all share a line of a declared article before it goes, and how many ranks away they may be.
WITNESSES, REACH = 16, 48

#: Elements whose content is plain characters up to their end tag.
RAW = frozenset(("iframe", "noscript", "script", "style", "textarea", "title"))
# Possessive parts: whatever is read is also consumed, so that time grows with the length of any page.
MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)""", re.DOTALL | re.VERBOSE)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


def _labelled(tag: str, attributes: str) -> bool:
    """Whether class, id or role tell that an element holds no article text."""
    found = " ".join(value.strip("\"'") for value in ATTRIBUTE.findall(attributes)).lower()
    if tag == "article":
        # Its names include topics ("post related"), so they count only if they say nothing else.
        names = set(found.split())
        return bool(names) and (names <= LABELS or not names.isdisjoint(("comment", "comments")))
    return bool(found) and not LABELS.isdisjoint(re.split("[^a-z]+", found))


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """Text of each block of a page in order, and whether a declared article holds it."""
    html, at = html or "", 0
    lines: list[tuple[str, bool]] = []
    text: list[str] = []
    article, skipped, depth = 0, "", 0

    def flush() -> None:
        if text and (line := " ".join(unescape("".join(text)).split())):
            lines.append((line, article > 0))
        text.clear()

    while mark := MARKUP.search(html, at):
        if not skipped and mark.start() > at:
            text.append(html[at:mark.start()])
        at = mark.end()
        if not mark[2]:
            continue
        tag, closes = mark[2].lower(), bool(mark[1])
        if tag in RAW and not closes:
            end = re.compile(f"</{tag}[^>]*+(?:>|\\Z)", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        block = tag in BLOCKS
        if skipped:
            # A new block ends an open paragraph, the end of the page everything.
            if not (block and skipped == "p") and not (closes and tag in ("body", "html")):
                depth += (tag == skipped) * (-1 if closes else 1)
                if depth == 0:
                    skipped = ""
                continue
            skipped = ""
        if block:
            flush()
        elif tag in VOID:
            text.append(" ")
        if closes:
            article = max(0, article - (tag in ("article", "main")))
        elif (tag in DROPPED or (tag == "header" and not article)
                or (mark[3] and tag not in ("html", "body", "main", *VOID) and _labelled(tag, mark[3]))):
            if not mark[3].endswith("/"):  # <svg/> holds nothing
                skipped, depth = tag, 1
        elif tag in ("article", "main"):
            article += 1
    if not skipped:
        text.append(html[at:])
    flush()
    return lines


def _split(html: str | None) -> dict:
    """A page's lines, which of them may be its text, and whether it declares an article."""
    found = page_lines(html)
    declared = any(inside for _, inside in found)
    return {"lines": [text for text, _ in found], "able": [inside or not declared for _, inside in found],
            "declared": declared}


def shared_lines(mine: list[int], other: list[int]) -> list[int]:
    """Positions in `mine` of a longest common subsequence with `other`."""
    start, stop, end = 0, len(mine), len(other)
    while start < min(stop, end) and mine[start] == other[start]:
        start += 1
    while start < min(stop, end) and mine[stop - 1] == other[end - 1]:
        stop, end = stop - 1, end - 1
    places: dict[int, list[int]] = {}
    for j in range(end - 1, start - 1, -1):
        places.setdefault(other[j], []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i in range(start, stop):
        for j in places.get(mine[i], ()):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(link)
            elif ends[k] > j:
                ends[k], chains[k] = j, link
    found, link = [], chains[-1] if chains else None
    while link:
        found.append(link[0])
        link = link[1]
    return [*range(start), *found[::-1], *range(stop, len(mine))]


def _common(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _shared_by_all(lines: list[int], near: Iterable[list[int]]) -> list[int]:
    """Positions of the lines that WITNESSES pages of `near` share, passing over near copies."""
    own, asked, left = set(lines), 0, set(range(len(lines)))
    for other in near:
        if 2 * len(own.intersection(other)) > len(own):
            continue
        left.intersection_update(shared_lines(lines, other))
        asked += 1
        if not left or asked == WITNESSES:
            return sorted(left)
    return []


def _difference(block: pd.DataFrame) -> pd.DataFrame:
    """Template lines of each page of a block, from its neighbours in path order."""
    rows = block.sort_values("rank").to_dict("records")
    hashes = [row["lines"].tolist() for row in rows]
    out = []
    for i, row in enumerate(rows):
        if not row["own"]:
            continue
        near = [j for step in range(1, REACH + 1) for j in (i - step, i + step)
                if 0 <= j < len(rows) and rows[j]["host"] == row["host"]]
        if row["declared"]:
            shared = _shared_by_all(hashes[i], (hashes[j] for j in near))
        else:
            # A neighbour that declares no article either shows more of the template.
            other = max(near[:2], key=lambda j: (not rows[j]["declared"], _common(rows[j]["path"], row["path"])),
                        default=None)
            shared = [] if other is None else shared_lines(hashes[i], hashes[other])
        if shared:
            out.append((row["page"], shared))
    return pd.DataFrame(out, columns=["page", "shared"])


def _neighbours(pages: DataFrame) -> DataFrame:
    """Template line positions per page; hosts of any size spread over many tasks.

    Pages are ranked in order of host and path over all tasks, then compared in
    blocks of ranks that also hold the REACH pages before and after.
    """
    ordered = written(pages.repartitionByRange("host", "path", "page").sortWithinPartitions("host", "path", "page")
                      .withColumn("_at", F.monotonically_increasing_id()), "page-order")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    counts = ordered.groupBy(part.alias("_part")).count()  # one row per task of the sort
    before = counts.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    ranked = ordered.withColumn("_part", part).join(F.broadcast(before), "_part").withColumn(
        "rank", place + F.col("_before"))
    home = F.floor(F.col("rank") / BLOCK)
    spots = F.array_distinct(F.array(home, *[F.floor((F.col("rank") + step) / BLOCK) for step in (-REACH, REACH)]))
    return (ranked.select("page", "host", "path", "lines", "declared", "rank", home.alias("_home"),
                          F.explode(spots).alias("block"))
            .withColumn("own", F.col("_home") == F.col("block")).drop("_home")
            .groupBy("block").applyInPandas(_difference, "page long, shared array<int>"))


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of `pages`.

    Text is that of the page's article: blocks in page order, one per line, with
    character references decoded and white space collapsed. Pages without a
    declared article keep what they do not share with their neighbour. Pages of a
    host with the same lines are copies: they are compared once, at the first of
    their addresses, and not with each other. Null and empty pages give an empty
    text, null urls count as one host, and repeated rows are returned as often as
    they occur.
    """
    @F.arrow_udf("struct<lines:array<string>,able:array<boolean>,declared:boolean>")
    def split(column: pa.Array) -> pa.Array:
        return pa.array([_split(page) for page in column.to_pylist()], pa.struct(
            [("lines", pa.list_(pa.string())), ("able", pa.list_(pa.bool_())), ("declared", pa.bool_())]))

    address = F.lower(F.coalesce(F.col(url), F.lit("")))
    parsed = pages.select(F.struct(page_id, url).alias("_row"), address.alias("_address"), split(html).alias("_s")).select(
        "_row", "_s.*", F.regexp_extract("_address", r"^(?:[a-z]+:)?//(?:www\.)?([^/?#]*)", 1).alias("host"),
        F.regexp_extract("_address", r"^(?:(?:[a-z]+:)?//[^/?#]*)?([^?#]*)", 1).alias("path"))
    parsed = written(parsed.withColumn("page", F.xxhash64("host", "lines", "able")), "page-lines")
    distinct = parsed.where(F.size("lines") > 0).select(
        "page", "host", "path", "declared", F.transform("lines", lambda t: F.xxhash64(t)).alias("lines")).groupBy(
        "page", "host", "declared", "lines").agg(F.min("path").alias("path"))
    shared = written(_neighbours(distinct).dropDuplicates(["page"]), "template-lines")
    template = F.coalesce("shared", F.array().cast("array<int>"))
    kept = F.filter("lines", lambda t, i: F.get("able", i) & ~F.array_contains(template, i))
    return join_salted(parsed, shared, "page", F.col("_row")).select(
        "_row.*", F.array_join(kept, "\n").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(spark.read.parquet(f"{base_dir}/pages.parquet"))

"""Main text of web pages, found with a style tree per site.

Pages are read into blocks of text, each with the path of elements around it. The paths of
all pages of a host form its style tree. Each path is judged by entropy: a block that
occurs on many of the pages that have its path says little, one that occurs on a single page
says much. Paths whose blocks say little on average are templates and are removed from
every page of the host. Pages with the same blocks count once, so that copies of an article
don't look like a template. Elements that declare themselves menus, headers, footers, sidebars,
notices, adverts, forms or comments are never read, and where a page marks its article,
nothing else is read. Within such an article only paths that say next to nothing are removed,
and headings stay, since many articles share theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.text import stored

# Elements that hold no main text.
NOISE_TAGS = frozenset(
    "head title script style noscript template iframe object svg canvas nav header footer aside"
    " menu dialog form button select textarea input label".split()
)
# Those that stand within a line and don't end its block.
INLINE_TAGS = frozenset("script style noscript template iframe object svg canvas button select textarea input label".split())
# A class, id or role whose last word is one of these marks an element as no main text.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie"
    " cookies disclaimer footer header menu modal nav navbar navigation newsletter notice popup"
    " promo promotion related search share sharing sidebar social sponsored subscribe toolbar"
    " widget".split()
)
# Their names describe the page, not a part of it.
WHOLE_PAGE_TAGS = frozenset(("html", "body"))
MAIN_TAGS = frozenset(("article", "main"))
BLOCK_TAGS = NOISE_TAGS | MAIN_TAGS | frozenset(
    "address blockquote body br caption center dd details div dl dt fieldset figcaption figure h1"
    " h2 h3 h4 h5 h6 hr html li ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without content, and those that the next one of the same name closes.
EMPTY_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())

# A path is judged on hosts with so many pages that have it, and removed below this importance.
MIN_PAGES = 10
MIN_IMPORTANCE = 0.3
# The same within marked articles: low enough for edited copies of an article to stay.
MIN_ARTICLE_IMPORTANCE = 0.1
MAX_PATH = 500


class BlockReader(HTMLParser):
    """Reads a page into (path, is in the article, text) blocks, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = []  # tag, path, is noise, is in the article
        self.words: list[str] = []
        self.blocks: list[tuple[str, bool, str]] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            _, path, _, main = self.open[-1] if self.open else ("", "", False, False)
            self.blocks.append((path, main, text))
        self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in BLOCK_TAGS:
            return
        if tag not in INLINE_TAGS:
            self._end_block()
        if tag in CLOSED_BY_NEXT and self.open and self.open[-1][0] == tag:
            self.open.pop()
        if tag in EMPTY_TAGS:
            return
        _, path, noise, main = self.open[-1] if self.open else ("", "", False, False)
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        kinds = {re.split(r"[^a-z]+", name.rstrip("0123456789-_"))[-1] for name in names.split()}
        named = tag not in WHOLE_PAGE_TAGS and not kinds.isdisjoint(NOISE_WORDS)
        noise = noise or tag in NOISE_TAGS or named
        style = ".".join([tag, *re.findall(r"[a-z_-]+", names)])
        path = f"{path}/{style}"
        if len(path) > MAX_PATH:  # deep or never closed elements
            path = f"{xxhash.xxh64_hexdigest(path)}/{tag}"
        self.open.append((tag, path, noise, main or tag in MAIN_TAGS))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":  # no element of HTML itself, so the slash ends it
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in BLOCK_TAGS:
            return
        if tag not in INLINE_TAGS:
            self._end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.words.append(data)


def page_blocks(html: str | None) -> tuple[list[tuple[str, str]], bool]:
    """Path and text of the blocks that may be main text, and whether the page marks them as its article."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader._end_block()
    marked = any(main for _, main, _ in reader.blocks)
    return [(path, text) for path, main, text in reader.blocks if main or not marked], marked


def _style_nodes(pages: DataFrame) -> DataFrame:
    """One row for each path of a page, and for each different block at it: host, path, marked, block.

    Blocks are named by hashes; the row of the path itself has block null. Pages of a host
    with the same blocks give their rows once. ``marked`` tells paths of marked articles.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"], strict=True):
                blocks, marked = page_blocks(html)
                if not blocks:
                    continue
                found: dict[str, set[int]] = {}
                for path, text in blocks:
                    found.setdefault(path, set()).add(xxhash.xxh64_intdigest(text) - 2**63)
                nodes = [{"path": p, "marked": marked, "blocks": sorted(texts)} for p, texts in sorted(found.items())]
                rows.append((host, xxhash.xxh128_digest(repr(nodes)), nodes))
            yield pd.DataFrame(rows, columns=["host", "content", "nodes"])

    return (
        pages.select("host", "html")
        .mapInPandas(read, "host string, content binary, nodes array<struct<path:string,marked:boolean,blocks:array<long>>>")
        .dropDuplicates(["host", "content"])
        .select("host", F.inline("nodes"))
        .select("host", "path", "marked", F.explode(F.concat(F.array(F.lit(None).cast("long")), "blocks")).alias("block"))
    )


def template_paths(pages: DataFrame) -> DataFrame:
    """Each host's paths of low importance: host, paths. ``pages`` has host and html.

    Of m pages with a path, a block on n of them has the entropy log(n) / log(m). A path's
    importance is 1 minus the mean entropy of its blocks.
    """
    found = _style_nodes(pages.where("host IS NOT NULL")).groupBy("host", "path", "marked", "block").count()
    entropy = F.when(F.col("block").isNotNull(), F.col("count") * F.log("count"))
    seen = F.when(F.col("block").isNotNull(), F.col("count"))
    least = F.when(F.col("marked"), MIN_ARTICLE_IMPORTANCE).otherwise(MIN_IMPORTANCE)
    return (
        found.groupBy("host", "path", "marked")
        .agg(
            F.sum(entropy).alias("entropy"),
            F.sum(seen).alias("seen"),
            F.max(F.when(F.col("block").isNull(), F.col("count"))).alias("pages"),
        )
        .where(F.col("pages") >= MIN_PAGES)
        .where(1 - F.col("entropy") / F.col("seen") / F.log("pages") < least)
        .groupBy("host")
        .agg(F.sort_array(F.collect_set(F.struct("path", "marked"))).alias("paths"))
    )


def _is_heading(path: str) -> bool:
    return re.search(r"/h[1-6](\.[^/]*)?$", path) is not None


def without_templates(blocks: list[tuple[str, str]], marked: bool, templates: set[str]) -> list[str]:
    """Texts of the blocks that are at no template path; all of them if no text would be left.

    A marked article keeps its headings.
    """
    kept = [(path, text) for path, text in blocks if path not in templates or (marked and _is_heading(path))]
    if not kept or (marked and all(_is_heading(path) for path, _ in kept)):
        kept = blocks
    return [text for _, text in kept]


def main_text(html: Column, templates: Column) -> Column:
    """Text of a page without the blocks at the given template paths."""

    @F.pandas_udf("string")
    def read(pages: pd.Series, paths: pd.Series) -> pd.Series:
        texts = []
        for page, common in zip(pages, paths, strict=True):
            blocks, marked = page_blocks(page)
            left_out = {node["path"] for node in (() if common is None else common) if node["marked"] == marked}
            texts.append("\n".join(without_templates(blocks, marked, left_out)))
        return pd.Series(texts, dtype="object")

    return read(html, templates)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars. ``pages`` has page_id, url and html.

    Blocks are joined by line feeds, white space within them is single spaces, and character
    references are decoded. A null or empty page has an empty text. Pages without a valid
    host are read without a style tree. A page of nothing but template paths keeps them. Repeated rows are returned as often as they occur.
    """
    hosted = pages.select(
        "page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host")
    )
    templates = stored(template_paths(hosted).withColumnRenamed("host", "_host"))
    return (
        hosted.join(templates, F.col("host") == F.col("_host"), "left")
        .select("page_id", "url", main_text(F.col("html"), F.col("paths")).alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of the pages table."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))

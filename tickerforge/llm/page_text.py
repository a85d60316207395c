"""Main text of web pages, without what a site repeats on its pages.

A page's text comes from its article (else its main part, else its body), less
elements whose tag, role or class says menu, header, footer, sidebar, notice,
advert, form or reader comments. Sites also repeat boxes that carry no such name.
Those are found by their content: each container's subtree is hashed, Spark counts
the distinct main texts of every host that hold it, and subtrees that recur in many
of them are deleted. So copies of a page under several addresses count as one page.
An article's own paragraphs and headings are never candidates, since a quoted
sentence is no template.

Counts are combined before they are shuffled, so one host may own most pages. Only
pages that hold candidate subtrees are joined with the counts.

A null or empty page has an empty text. Repeated rows get the same text. Unclosed
tags end where their parent ends; an unclosed head ends where the body's content begins.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.llm import tables

# A subtree is a template where it stands in this many distinct main texts of a host, and in this share of them.
LEAST_PAGES = 5
LEAST_SHARE = 0.1

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^>\"'])*/>"
    r"|<(script|style|title|textarea|template|noscript|iframe|svg|select|button)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
UNWANTED = {"nav", "footer", "aside", "form", "dialog", "menu", "head"}
CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "figure", "details"}
ROLE = re.compile(r"role\s*=\s*[\"']?(navigation|banner|contentinfo|complementary|search|dialog|alert|menu)", re.I)
NAMED = re.compile(r"(?:class|id)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
UNWANTED_NAME = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|sidebar|nav|navbar|navigation|menu|breadcrumbs?|"
    r"footer|masthead|site-header|comments?|comment-list|disqus|respond|share|sharing|social|related|newsletter|subscribe|popup|modal)(?![a-z])", re.I)
# Elements that end where another of the same kind, or one of these parents' blocks, begins.
ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


def _unwanted(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in UNWANTED or tag == "header" and not in_article:
        return True
    if not attributes.strip() or tag in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return False
    return bool(ROLE.search(attributes)) or any(UNWANTED_NAME.search(m[1]) for m in NAMED.finditer(attributes))


def blocks(page: str) -> list[tuple[str, list[int]]]:
    """The page's main text in order, as pieces with the hashes of the containers around each."""
    pieces: list[tuple[str, int]] = []  # text, and how deep it lies: 2 in an article, 1 in the main part, 0 elsewhere
    subtrees: list[tuple[int, int, int]] = []  # first piece, piece after the last, hash
    stack: list[tuple[str, bool, int, int]] = []  # tag, unwanted, depth, first piece
    run: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            pieces.append((text, stack[-1][2] if stack else 0))

    def close() -> None:
        tag, unwanted, depth, first = stack.pop()
        if not unwanted and first < len(pieces) and (tag in CONTAINERS or tag == "p" and depth < 2):
            subtrees.append((first, len(pieces), xxhash.xxh64_intdigest(" ".join([tag, *(t for t, _ in pieces[first:])])) - (1 << 63)))

    def read(text: str) -> None:
        if stack and stack[-1][0] == "head" and text.strip():
            close()
        if not (stack and stack[-1][1]):
            run.append(text)

    at = 0
    for token in TOKEN.finditer(page):
        read(page[at: token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        if token[2]:
            if any(tag == x[0] for x in stack):
                while stack[-1][0] != tag:
                    close()
                close()
        elif tag not in VOID:
            # What may stand in a head is void or skipped as a whole.
            if stack and stack[-1][0] == "head":
                close()
            if tag in ENDS_ITSELF or tag not in INLINE and stack and any(x[0] == "p" for x in stack[-3:]):
                wanted = tag if tag in ENDS_ITSELF and tag != "p" else "p"
                inner = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE), -1)
                if inner >= 0 and stack[inner][0] == wanted:
                    while len(stack) > inner:
                        close()
            _, unwanted, depth, _ = stack[-1] if stack else ("", False, 0, 0)
            depth = 2 if tag == "article" else max(depth, 1) if tag == "main" else depth
            stack.append((tag, unwanted or _unwanted(tag, token[4] or "", depth == 2), depth, len(pieces)))
    read(page[at:])
    flush()
    while stack:
        close()
    deepest = max((depth for _, depth in pieces), default=0)
    out: list[tuple[str, list[int]]] = []
    for i, (text, depth) in enumerate(pieces):
        if depth == deepest:
            around = [h for first, end, h in subtrees if first <= i < end]
            if out and out[-1][1] == around:
                out[-1] = (f"{out[-1][0]} {text}", around)
            else:
                out.append((text, around))
    return out


def extract(pages: DataFrame) -> DataFrame:
    """Per row of ``page_id, url, html``: ``page_id, url, text``."""
    found = pa.list_(pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [[{"text": t, "around": a} for t, a in blocks(page or "")] for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, found)], names=["page_id", "url", "blocks"])

    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = tables.keep(
        pages.select("page_id", "url", "html")
        .mapInArrow(run, f"page_id {kind}, url string, blocks array<struct<text:string,around:array<long>>>")
        .withColumn("text_key", F.xxhash64(F.array_join("blocks.text", " ")))
        .withColumn("host", F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))), "page-blocks")
    has_subtrees = F.exists("blocks", lambda b: F.size(b["around"]) > 0)
    plain = parsed.where(~has_subtrees).select("page_id", "url", F.array_join("blocks.text", " ").alias("text"))

    marked = parsed.where(has_subtrees)
    held = marked.select("host", "text_key", F.explode(F.array_distinct(F.flatten("blocks.around"))).alias("subtree")).distinct()
    host_texts = parsed.select("host", "text_key").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    templates = (held.groupBy("host", "subtree").agg(F.count("*").alias("held_by")).join(host_texts, "host")
                 .where((F.col("held_by") >= LEAST_PAGES) & (F.col("held_by") >= LEAST_SHARE * F.col("texts"))).select("host", "subtree"))
    doomed = held.join(templates, ["host", "subtree"]).groupBy("host", "text_key").agg(F.collect_set("subtree").alias("templates"))
    stays = F.filter("blocks", lambda b: F.col("templates").isNull() | ~F.arrays_overlap(b["around"], "templates"))
    rest = marked.join(doomed, ["host", "text_key"], "left").select("page_id", "url", F.array_join(stays["text"], " ").alias("text"))
    return plain.unionByName(rest)


def run_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    return extract(tables.read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages by site style trees.

The pages of a host are merged into one tree: elements on the same path are one
node.  A node's presentation matters if its children are arranged differently
from page to page, and its content if its texts differ; both are measured by
entropy.  Branches of low importance look alike all over the site (menus,
banners, footers), and are removed from every page.  Elements whose name or
class says what they are (nav, form, "sidebar") go too, also on hosts with too
few pages for statistics.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.llm.text_batches import text_pieces
from seismiq.session import run_folder

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span strong sub sup time tt u var wbr img".split())
# Elements that stand inside a line of text without ending it, though their own text is not part of it.
INLINE |= {"script", "style", "template", "button"}
HEAD = {"head", "title", "meta", "link", "base", "style", "script", "noscript", "template"}
MAIN = {"article", "main"}
# Elements that are never part of an article.
FURNITURE = set("nav aside footer form script style noscript template iframe svg head button select textarea dialog menu object".split())
# Words of a class or id that mark such elements.
FURNITURE_WORDS = set("""ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs
    footer sidebar comment comments cookie cookies consent notice notices popup modal newsletter subscribe share sharing social related""".split())
HEADER = {"header", "masthead"}
UNSEEN = set("head script style noscript template iframe svg".split())
WORD = re.compile("[a-z]+")
CONTENT_SHARE = 0.9  # of a branch's importance, against its presentation
LEAST_IMPORTANCE = 0.5
LEAST_PAGES = 20  # distinct pages from which a host's statistics count


class PageReader(HTMLParser):
    """Text blocks of a page with their paths, and how each element arranges its children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, bool, bool]] = []  # path, text, inside an article, part of the furniture
        self.styles: list[tuple[str, str]] = []
        self.open: list[tuple[str, str, bool, bool, list[str]]] = [("", "", False, False, [])]  # tag, path, skipped, in article, children
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._leave()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            at = next(e for e in reversed(self.open) if e[0] not in INLINE)
            self.blocks.append((at[1], text, at[3], at[2]))

    def _leave(self) -> None:
        if self.open[-1][0] not in INLINE:
            self._end_block()
        _, path, _, _, children = self.open.pop()
        if children:
            self.styles.append((path, " ".join(children)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A head left open ends where the first element of the body begins.
        while tag not in HEAD and any(e[0] == "head" for e in self.open):
            self._leave()
        if tag not in INLINE:
            self._end_block()
            names = [e[0] for e in self.open]
            if "p" in names or tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
                # An open paragraph, or an item of the same kind, ends where the next block begins.
                for closes in ("p", tag) if tag in ("li", "tr", "td", "th", "dt", "dd", "option") else ("p",):
                    last = max((i for i, n in enumerate(names) if n == closes), default=0)
                    if last and not {"ul", "ol", "table", "dl", "select"} & set(names[last + 1:]):
                        while len(self.open) > last:
                            self._leave()
                        names = names[:last]
        _, path, skipped, in_article, children = self.open[-1]
        given = dict(attrs)
        label = f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower()
        name = f"{tag}.{'.'.join((given.get('class') or '').lower().split())}"
        if tag not in INLINE:
            children.append(name)
        if tag in VOID:
            return
        words = set(WORD.findall(label))
        skipped = (skipped or tag in FURNITURE or bool(words & FURNITURE_WORDS) or "hidden" in given
                   or not in_article and (tag in HEADER or bool(words & HEADER)))
        self.open.append((tag, path if tag in INLINE else f"{path}/{name}", skipped, in_article or tag in MAIN and not skipped, []))

    def handle_endtag(self, tag: str) -> None:
        if any(e[0] == tag for e in self.open[1:]):
            while self.open[-1][0] != tag:
                self._leave()
            self._leave()

    def handle_data(self, data: str) -> None:
        tag, _, skipped, _, _ = self.open[-1]
        if not (skipped and tag in INLINE) and not any(e[0] in UNSEEN for e in self.open):
            self.parts.append(data)


def branches(path: str) -> list[str]:
    """The path of an element and those of all elements around it."""
    return [path[:i] for i, c in enumerate(path) if c == "/" and i] + [path]


def main_text(html: str | None, unimportant: set[str]) -> str:
    """The page's blocks without unimportant branches and furniture; only those inside article or main, where the page has them."""
    blocks = [b for b in PageReader(html or "").blocks if not unimportant.intersection(branches(b[0])) and not b[3]]
    inside = any(in_article for _, _, in_article, _ in blocks)
    return "\n".join(text for _, text, in_article, _ in blocks if in_article == inside)


def page_features(pages: DataFrame) -> DataFrame:
    """(host, path, is_text, feature, page): each text block, and each element's arrangement of children, as hashes."""
    def key(value: str) -> int:
        return xxhash.xxh64_intdigest(value) - (1 << 63)

    def run(batches):
        for piece in text_pieces(batches, "html"):
            rows = []
            for host, html in zip(piece.column("host").to_pylist(), piece.column("html").to_pylist()):
                page, own = PageReader(html or ""), key(html or "")
                found = {(path, False, key(style)) for path, style in page.styles}
                found.update((path, True, key(text)) for path, text, _, _ in page.blocks)
                rows += [(host, *f, own) for f in found]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names=names)

    names = ["host", "path", "is_text", "feature", "page"]
    types = [pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int64()]
    return pages.select("host", "html").mapInArrow(run, "host string, path string, is_text boolean, feature long, page long")


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """(host, branches): the branches of each host's merged tree whose importance is below LEAST_IMPORTANCE.

    With m distinct pages of the host, a text found on n of them has importance
    1 - log_m(n); a node's content has the mean over its texts, and a branch's
    content that of its most important node, so a branch goes only if all in it
    is alike.  A node's presentation has the entropy, to base m, of its
    arrangements.  Copies of a
    page count once, and hosts with few distinct pages have no such branches.
    """
    size = (pages.groupBy("host").agg(F.countDistinct(F.xxhash64("html")).alias("pages"))
            .filter(F.col("pages") >= LEAST_PAGES).select("host", F.log("pages").alias("base")))
    counts = (page_features(pages).groupBy("host", "path", "is_text", "feature").agg(F.countDistinct("page").alias("n"))
              .join(size, "host"))
    n = F.col("n")
    # Both kinds of node come from one pass over the pages.
    nodes = counts.groupBy("host", "path", "is_text", "base").agg(F.sum("n").alias("total"), F.sum(n * F.log(n)).alias("repeated")).checkpoint()
    # The entropy of shares n / total is log(total) - sum(n log n) / total.
    style = nodes.filter("not is_text").select(
        "host", "path", F.least(F.lit(1.0), (F.log("total") - F.col("repeated") / F.col("total")) / F.col("base")).alias("presentation"))
    depth = F.size(F.split("path", "/"))
    around = F.transform(F.sequence(F.lit(2), depth), lambda k: F.array_join(F.slice(F.split("path", "/"), 1, k), "/"))
    own = 1 - F.col("repeated") / F.col("base") / F.col("total")
    content = (nodes.filter("is_text").select("host", F.explode(around).alias("path"), own.alias("content"))
               .groupBy("host", "path").agg(F.max("content").alias("content")))
    importance = CONTENT_SHARE * F.col("content") + (1 - CONTENT_SHARE) * F.coalesce("presentation", F.lit(0.0))
    return (content.join(style, ["host", "path"], "left").filter(importance < LEAST_IMPORTANCE)
            .groupBy("host").agg(F.collect_list("path").alias("branches")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of pages.

    text is the article's blocks in page order, one a line, with character
    references decoded and white space inside a block as one space.  It is
    empty for null or empty pages and for pages without an article's text.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "site-tree")
    host = F.lower(F.coalesce(F.regexp_extract("url", "^[A-Za-z]+://([^/?#]+)", 1), F.lit("")))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    unimportant_branches(hosted).write.parquet(folder)

    def run(batches):
        for piece in text_pieces(batches, "html"):
            texts = [main_text(html, set(known or ())) for html, known in
                     zip(piece.column("html").to_pylist(), piece.column("branches").to_pylist())]
            yield pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    schema = pages.select("page_id", "url").schema.add("text", "string")
    return hosted.join(spark.read.parquet(folder), "host", "left").select("page_id", "url", "html", "branches").mapInArrow(run, schema)

"""Extracting the main text of web pages.

Each page is read into a tree of elements, and every element's subtree is hashed with
its texts.  Spark counts each host's subtrees over all its pages: those that stand
beside many different articles belong to the site's template and are deleted.  Menus,
footers, adverts, forms and the like are also known by their element or class name,
since their texts may differ on every page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.url_filter import host_and_path
from tillroll.llm.vocabulary import slices
from tillroll.session import checkpointed

VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Elements within a line of text; all others start and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)

#: Never part of an article.
EXTRAS = set(
    "aside audio button canvas datalist dialog footer form frameset head iframe menu nav noframes noscript object script select style svg template textarea title video".split()
)

#: Class names, ids and roles of such parts on pages that don't name them by their element.
EXTRA_NAMES = set(
    """ad ads adsbygoogle advert advertisement advertising advertisements adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog discussion disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice
    notices notification pagination popup promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar widget widgets""".split()
)

#: An element's start ends open elements of these kinds.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
    "body": {"head"},
    "article": {"nav", "head"},
    "main": {"nav", "head"},
}
#: Such an element is not ended through the borders of these.
BORDERS = {"article", "aside", "body", "dl", "div", "footer", "header", "main", "ol", "section", "select", "table", "ul"}

PARAGRAPH = {"p"}
#: The end of these also ends an unfinished article in them.
OUTER = {"main": ["article"], "body": ["article", "main"], "html": ["article", "main", "body"]}

#: Kinds that can be part of a template inside an article; its paragraphs and headings can't.
BOXES = {"aside", "center", "details", "div", "dl", "fieldset", "figure", "ol", "section", "table", "ul"}

#: Markup that holds no text, and tags. An unfinished one reaches to the page's end.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>(?i:script|style|title|textarea|iframe|noframes))\b.*?(?:</(?P=raw)\b[^>]*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?>[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""(?i)(?<![^\s"'/])(class|id|role|style|hidden|aria-hidden)(?![\w-])(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
WORDS = re.compile(r"[a-z]+")


@lru_cache(maxsize=10_000)
def names_an_extra(attributes: str) -> bool:
    """Whether class, id or role say that an element is no part of an article, or whether it is hidden."""
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", ""):
            return True
        for word in value.split() if name in ("class", "id", "role") else ():
            parts = WORDS.findall(word)
            if parts and parts[0] not in ("has", "no", "with", "without") and not EXTRA_NAMES.isdisjoint(parts):
                return True
    return False


class Element:
    """size: the length of all text in it. parts: what its digest is made of, until it ends."""

    __slots__ = ("tag", "parent", "extra", "parts", "digest", "size")

    def __init__(self, tag: str, parent: Element | None, extra: bool):
        self.tag, self.parent, self.extra = tag, parent, extra
        self.parts: list[bytes] = [tag.encode("utf-8", "replace")]
        self.digest, self.size = 0, 0

    def above(self) -> Iterator[Element]:
        """This element and those around it, the innermost first."""
        element = self
        while element is not None:
            yield element
            element = element.parent


class Page:
    """A page's block elements, and its blocks of text with the element that each lies in."""

    def __init__(self, html: str):
        self.root = self.at = Element("", None, False)
        self.elements: list[Element] = []
        self.blocks: list[tuple[str, Element]] = []
        self.line: list[str] = []
        done = 0
        for found in MARKUP.finditer(html):
            if found.start() > done:
                self.line.append(html[done : found.start()])
            done = found.end()
            if tag := found["tag"]:
                tag = tag.lower()
                if tag in INLINE:
                    self.line.append(" " if tag == "br" else "")
                elif found["end"]:
                    self.end(tag)
                else:
                    self.start(tag, found["attributes"])
        self.line.append(html[done:])
        self.end_block()
        while self.at is not self.root:
            self.end_element()

    def end_block(self) -> None:
        if self.line:
            text = " ".join(unescape("".join(self.line)).split())
            self.line = []
            if text:
                self.blocks.append((text, self.at))
                self.at.parts.append(text.encode("utf-8", "replace"))
                self.at.size += len(text)

    def end_element(self) -> None:
        element = self.at
        element.digest = xxhash.xxh3_64_intdigest(b"\0".join(element.parts)) - 2**63
        element.parts = []
        self.at = element.parent
        self.at.parts.append(b"%d" % element.digest)
        self.at.size += element.size

    def end_open(self, tags: set[str], borders: set[str]) -> None:
        """End the innermost open element of these kinds, unless a border lies between."""
        for element in self.at.above():
            if element.tag in tags:
                while self.at is not element:
                    self.end_element()
                self.end_element()
                return
            if element.tag in borders:
                return

    def start(self, tag: str, attributes: str) -> None:
        self.end_block()
        self.end_open(PARAGRAPH, BORDERS)
        if tag in CLOSES:
            self.end_open(CLOSES[tag], BORDERS - CLOSES[tag])
        if tag not in VOID:
            self.at = Element(tag, self.at, tag in EXTRAS or bool(attributes) and names_an_extra(attributes))
            self.elements.append(self.at)

    def end(self, tag: str) -> None:
        self.end_block()
        self.end_open({tag}, BORDERS if tag in ("p", "li") else {"article", "main", "body"} - {tag, *OUTER.get(tag, ())})

    def articles(self) -> list[Element]:
        """The outermost article elements, else main elements, else the page; none inside an extra part."""
        for tag in ("article", "main"):
            found = [e for e in self.elements if e.tag == tag and not any(around.extra or around is not e and around.tag == tag for around in e.above())]
            if any(element.size for element in found):
                return found
        return [self.root]

    def main_blocks(self) -> list[tuple[str, list[int]]]:
        """The articles' blocks of text, each with the hashes of the subtrees around it that could be of a template."""
        articles = self.articles()
        kept = []
        whole = sum(article.size for article in articles)
        for text, element in self.blocks:
            subtrees = []
            for around in element.above():
                if around in articles:
                    kept.append((text, subtrees))
                    break
                if around.extra or around.tag == "header" and articles == [self.root]:
                    break
                # What holds most of the text is the article itself.
                if (around.tag in BOXES or articles == [self.root]) and 2 * around.size <= whole:
                    subtrees.append(around.digest)
        return kept


BLOCKS = "array<struct<text: string, subtrees: array<bigint>>>"


def read_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, host and the blocks of main text of every page, with a hash of all of them as `content`."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("subtrees", pa.list_(pa.int64()))]))
        for part in slices(batches):
            found = [Page(html or "").main_blocks() for html in part["html"].to_pylist()]
            content = [xxhash.xxh3_64_intdigest("\n".join(text for text, _ in blocks).encode("utf-8", "replace")) - 2**63 for blocks in found]
            blocks = pa.array([[{"text": text, "subtrees": subtrees} for text, subtrees in page] for page in found], kind)
            columns = [part["page_id"], part["url"], part["host"], pa.array(content, pa.int64()), blocks]
            yield pa.record_batch(columns, ["page_id", "url", "host", "content", "blocks"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", host_and_path(F.col("url"))[0].alias("host"), "html")
    return found.mapInArrow(read, f"page_id {page_id}, url string, host string, content bigint, blocks {BLOCKS}")


def site_templates(read: DataFrame, least_articles: int = 5, least_share: float = 0.1) -> DataFrame:
    """host and the array `template` of its subtrees' hashes that recur beside many different articles.

    Copies of an article count once, so what they share stays.  least_share: of the
    host's different articles; it also bounds the length of the array.
    """
    # Null stands for the article itself, so that its row counts the host's different articles.
    subtrees = F.explode(F.concat(F.array_distinct(F.flatten("blocks.subtrees")), F.array(F.lit(None).cast("long"))))
    beside = read.select("host", "content", subtrees.alias("subtree")).distinct().groupBy("host", "subtree").agg(F.count("*").alias("beside"))
    beside = checkpointed(beside.where(F.col("subtree").isNull() | (F.col("beside") >= least_articles)))
    articles = beside.where(F.col("subtree").isNull()).select("host", F.col("beside").alias("articles"))
    recurring = beside.where(F.col("subtree").isNotNull()).join(articles, "host").where(F.col("beside") >= least_share * F.col("articles"))
    return recurring.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_main_text(pages: DataFrame, spread: int = 64) -> DataFrame:
    """page_id, url and text of every row of `pages`: its article's blocks, one a line.

    Character references are decoded and white space within a block is one space.  A
    page without text, a null one too, has an empty text.  Repeated rows stay; columns
    other than page_id, url and html are ignored.  `spread`: the number of parts in
    which a host's pages are joined with its template, so that a large host isn't one
    task's work.
    """
    read = read_pages(pages)  # read twice, which costs less than to store all texts in between
    parts = F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part")
    templates = site_templates(read).select("host", "template", parts)
    own = read.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(spread)).cast("int"))

    def stays(block: Column) -> Column:
        return F.col("template").isNull() | ~F.arrays_overlap(block["subtrees"], "template")

    blocks = F.filter("blocks", stays)
    return own.join(templates, ["host", "part"], "left").select("page_id", "url", F.array_join(blocks["text"], "\n").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

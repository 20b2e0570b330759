"""Main text of web pages by wrapper induction.

Pages of one host share a template: text blocks that most of the host's pages hold at the
same place.  They are found by counts over all pages of the host, in which near copies of
one page count once, so an article isn't taken for template because it was published often.
All other blocks are slots.  The element that holds most of the slots' text is the
article, and its blocks are the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campflow.llm.shared import map_batches, read_table, stage

# A template block is on this share of a host's different pages, and on one more.
TEMPLATE_SHARE = 0.5
# Inside an article element, it is on so many different pages at least: articles of a small host can share a paragraph by chance.
ARTICLE_PAGES = 4
# Pages are near copies if less than this share of their text differs.
OWN_SHARE = 0.2

# Elements that start a new line of text when shown.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre
    section summary table tbody td tfoot th thead tr ul""".split())
# Elements whose text isn't part of an article.
ASIDE_TAGS = frozenset("""aside button canvas dialog footer form head iframe input menu nav noscript object script
    select style svg template textarea title""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in the class, id or role of elements that surround an article.
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo promotion related replies search share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split())
ARTICLE_TAGS = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3"])
TITLES = HEADINGS | {"h4", "h5", "h6"}
# An end tag can be left out before these.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
LONG_PATH = 500
BLANKS = re.compile(r"\s+")
NAME_PARTS = re.compile(r"[a-z]+")


class Block:
    """A block element: child blocks and lines of text, in page order."""

    __slots__ = ("tag", "aside", "items", "constant")

    def __init__(self, tag: str, aside: bool = False):
        self.tag, self.aside, self.items, self.constant = tag, aside, [], False


class _TreeBuilder(HTMLParser):
    """Builds the tree of blocks; inline elements only add their text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Block("html")
        self.open = [self.root]
        self.text: list[str] = []
        self.hidden: list[str] = []

    def flush(self) -> None:
        line = BLANKS.sub(" ", "".join(self.text)).strip()
        self.text.clear()
        if line:
            leaf = Block("#text")
            leaf.items.append(line)
            self.open[-1].items.append(leaf)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS and tag != "hr" or tag in ("html", "body"):
            return
        # Names judge containers only: a heading or a word of an article may have any.
        named = tag in BLOCKS and tag not in TITLES and {part for key, value in attrs if key in ("class", "id", "role") and value
                 for part in NAME_PARTS.findall(value.lower())}
        aside = tag in ASIDE_TAGS or bool(named and named & ASIDE_WORDS) or tag == "header" and not any(
            b.tag in ARTICLE_TAGS for b in self.open)
        if tag not in BLOCKS and not aside:
            return
        self.flush()
        if tag in BLOCKS and self.open[-1].tag == "p":
            self.open.pop()
        if tag in CLOSED_BY and any(self.open[-1].tag == t for t in CLOSED_BY if tag in CLOSED_BY[t]):
            self.open.pop()
        if tag == "hr":
            return
        block = Block(tag, aside)
        self.open[-1].items.append(block)
        self.open.append(block)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.flush()
                del self.open[depth:]
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if x]>`` are comments in web pages."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def parse_page(html: str | None) -> Block:
    """The tree of blocks of a page; tolerates missing and stray end tags."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.flush()
    return builder.root


def text_blocks(block: Block) -> Iterator[tuple[Block, str]]:
    """Text blocks that can belong to an article, each with its place: the tags around it."""
    inside = [(iter(block.items), "")]
    while inside:
        items, path = inside[-1]
        for item in items:
            if item.tag == "#text":
                yield item, path
            elif not item.aside:
                # The place of a very deep block is a digest, which stays short.
                outer = path if len(path) < LONG_PATH else blake2b(path.encode(), digest_size=8).hexdigest()
                inside.append((iter(item.items), f"{outer}/{item.tag}"))
                break
        else:
            inside.pop()


def block_key(host: str, path: str, text: str) -> int:
    """A 64-bit key of a text at a place in the pages of a host."""
    return int.from_bytes(blake2b(f"{host} {path} {text}".encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def _slot_sizes(page: Block, constant: set[int]) -> dict[int, int]:
    """Characters of text outside the template in each block of a page."""
    blocks, sizes = [page], {}
    for block in blocks:  # grows while it is read: blocks follow the ones around them
        if block.tag != "#text":
            blocks += [item for item in block.items if not item.aside]
    for block in reversed(blocks):
        if block.tag == "#text":
            sizes[id(block)] = 0 if id(block) in constant else len(block.items[0])
        else:
            sizes[id(block)] = sum(sizes[id(item)] for item in block.items if not item.aside)
    return sizes


def main_text(page: Block, host: str = "", template: dict[int, float] | None = None) -> str:
    """Lines of the article: the element that holds most of the text outside the host's template.

    ``template`` tells how many different pages hold a block.  Its lines are left out; inside an
    article element, only those that ``ARTICLE_PAGES`` pages hold, and no headings: articles
    of one kind often share them.
    """
    places = list(text_blocks(page)) if template else []
    held = {id(b): template.get(block_key(host, path, b.items[0]), 0) for b, path in places}
    constant = {b for b, n in held.items() if n}
    sizes = _slot_sizes(page, constant)
    article = page
    while article.tag not in ARTICLE_TAGS:
        inner = [i for i in article.items if not i.aside and i.tag != "#text"]
        largest = max(inner, key=lambda i: (i.tag in ARTICLE_TAGS, sizes[id(i)]), default=None)
        if largest is None or largest.tag not in ARTICLE_TAGS and (
                sizes[id(largest)] < 0.8 * sizes[id(article)] or any(i.tag in HEADINGS for i in inner)
                or all(i.tag == "#text" for i in largest.items)):
            break
        article = largest
    if article.tag in ARTICLE_TAGS:
        constant = {id(b) for b, path in places if held[id(b)] >= ARTICLE_PAGES and path.rpartition("/")[2] not in TITLES}
    return "\n".join(b.items[0] for b, _ in text_blocks(article) if id(b) not in constant)


def host_templates(rows: DataFrame) -> DataFrame:
    """Template blocks of each host: ``host, template``, from ``host, html`` of all pages.

    ``template`` maps a block's key to the number of different pages that hold it.

    A page weighs one over the number of pages that hold the rarest ``OWN_SHARE`` of its text.
    A page with an article of its own thus weighs 1, and so do all near copies of a page together.
    """
    def read(b: dict[str, list]) -> dict[str, object]:
        found = [{block_key(host, path, leaf.items[0]): len(leaf.items[0]) for leaf, path in text_blocks(parse_page(html))}
                 for host, html in zip(b["host"], b["html"], strict=True)]
        return {"page": b["page"], "host": b["host"], "chars": [sum(f.values()) for f in found],
                "blocks": [[{"key": k, "size": n} for k, n in f.items()] for f in found]}

    pages = stage(map_batches(rows.select(F.monotonically_increasing_id().alias("page"), "host", "html"), read,
                              "page long, host string, chars long, blocks array<struct<key: long, size: long>>")
                  .where("chars > 0"), "blocks")
    blocks = pages.select("page", "host", "chars", F.inline("blocks"))
    repeated = stage(blocks.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "repeated")
    # Rarest blocks first; text that no other page holds comes before them.
    held = blocks.join(repeated, "key").groupBy("page").agg(
        F.first("host").alias("host"), F.first("chars").alias("chars"), F.sort_array(F.collect_list(F.struct("n", "size", "key"))).alias("blocks"))
    own = F.col("chars") - F.aggregate("blocks", F.lit(0).cast("long"), lambda total, b: total + b["size"])
    start = F.struct(own.alias("seen"), F.lit(1).cast("long").alias("n"))
    holders = F.aggregate("blocks", start, lambda at, b: F.when(at["seen"] >= OWN_SHARE * F.col("chars"), at).otherwise(
        F.struct((at["seen"] + b["size"]).alias("seen"), b["n"].alias("n"))))["n"]
    weighed = stage(held.select("host", (1 / holders).alias("weight"), F.col("blocks.key").alias("keys")), "weights")
    hosts = (pages.groupBy("host").agg(F.count("*").alias("pages"))
             .join(weighed.groupBy("host").agg(F.sum(1 - F.col("weight")).alias("copies")), "host"))
    weights = weighed.select("host", "weight", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.sum("weight").alias("weight"))
    least = TEMPLATE_SHARE * (F.col("pages") - F.col("copies")) + 1
    # Rounded, as sums of fractions depend on their order.
    return (weights.withColumn("weight", F.round("weight", 6)).where("weight >= 2").join(hosts, "host")
            .where(F.col("weight") >= F.round(least, 6)).groupBy("host")
            .agg(F.map_from_entries(F.collect_list(F.struct("key", "weight"))).alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Null html counts as empty and gives an empty text; pages without a host are treated as one host's.

    A host's template has few blocks, as each is on many of its pages.  The templates are written first,
    so Spark knows their size and moves the pages only where those of all hosts are too large to broadcast.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def extract(b: dict[str, list]) -> dict[str, object]:
        texts = [main_text(parse_page(html), host, dict(template or ()))
                 for html, host, template in zip(b["html"], b["host"], b["template"], strict=True)]
        return {"page_id": b["page_id"], "url": b["url"], "text": texts, "n_chars": list(map(len, texts))}

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_batches(rows.join(stage(host_templates(rows), "templates"), "host", "left"), extract,
                       f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"))

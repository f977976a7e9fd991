"""Extract the main text of web pages and remove the template of their site.

Every element of a page is hashed with all it contains.  Spark counts on how
many pages of a host each subtree occurs; those on many pages are the site's
template and are left out.  Menus, adverts, scripts and the like are left out
by what their tags and attributes say, since their content may differ from
page to page.

A recurring subtree is template only if it is a container: a paragraph, heading
or list that several pages quote is text, and so is any part of a sentence.
Lists that hold nothing but links, or whose attributes hint at menus or buttons,
are template too if they recur.  Single words in ids drop nothing inside an
article, since ids are often made from headings.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.tables import map_texts, perhaps_in, read, saved, unused_name

#: Elements that never hold article text.
DROPPED = frozenset("script style noscript template nav footer aside form button select textarea iframe object svg canvas title menu dialog".split())
#: Words in a class, id or role that mark an element as no part of the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo banner menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "complementary contentinfo footer header masthead cookie cookies consent gdpr notice popup modal overlay newsletter subscribe share sharing "
    "social related recommended comment comments disqus respond replies search toolbar skip hidden".split())
#: Of these, classes that text inside an article can have too.
_TEXT_CLASSES = frozenset("notice header search social".split())
#: Whole ids that mark an element inside an article; other ids may be made from headings.
_INNER_IDS = frozenset("comments respond disqus_thread".split())
#: Words that mark a container inside an article even as one part of its class, as in "ad-slot" or "comment-list".
_PARTS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored promo comment comments disqus respond replies share sharing related recommended "
    "newsletter subscribe cookie cookies consent gdpr popup sidebar nav navigation breadcrumb breadcrumbs".split())
#: Words that turn a mark in the same class around, as in "has-sidebar" or "ad-free".
_TURNED = frozenset("no non not has have with without free".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LISTS = frozenset("ul ol dl table".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset(("script", "style", "textarea", "title"))
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tr td th figcaption".split()) | _INLINE
#: What an opening tag closes, and the elements beyond which it doesn't reach.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_FENCES = frozenset("html body article main section div table ul ol dl td th blockquote aside nav footer header form".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[^<]++|</?[a-zA-Z][^>]*(?:>|\Z)|<""", re.S)
_MARKED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_MAIN = re.compile(r"""(?:^|\s)(?:role\s*=\s*["']?main|itemprop\s*=\s*["']?articleBody)\b""", re.I)
_TEASER = re.compile(r"""\bteasers?\b|(?<![^\s"'])(?:related|recommended|promo|sponsored|ad)(?![^\s"'])""", re.I)
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


class Element:
    """An element with its children, which are elements and pieces of text."""

    __slots__ = ("tag", "attributes", "children", "key", "size", "linked")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children, self.key, self.size, self.linked = tag, attributes, [], 0, 0, 0

    def dropped(self, in_article: bool) -> bool:
        if self.tag in DROPPED or self.tag == "header" and not in_article:
            return True
        if not self.attributes or self.tag in ("html", "body", "article", "main") and "comment" not in self.attributes:
            return False
        marked = self.named() if in_article or self.tag in _HEADINGS else self.hinted()
        return marked or bool(_HIDDEN.search(self.attributes))

    def named(self) -> bool:
        """Whether a whole class, role or id marks it as no part of the article."""
        for kind, value in _MARKED.findall(self.attributes):
            names, kind = value.strip("\"'").lower().split(), kind.lower()
            if kind == "id":
                marks = frozenset() if self.tag in _PROSE else _INNER_IDS
            else:
                marks = MARKS - _TEXT_CLASSES if kind == "class" else MARKS
            if not marks.isdisjoint(names):
                return True
            if kind == "class" and self.tag not in _PROSE and _marked_by(names, _PARTS):
                return True
        return False

    def teaser(self) -> bool:
        """Whether a class marks an article as one that only points to another page."""
        return any(kind.lower() == "class" and _TEASER.search(value) for kind, value in _MARKED.findall(self.attributes))

    def hinted(self) -> bool:
        """Whether any word of a class, role or id does."""
        return any(_marked_by(value.lower().split(), MARKS) for _, value in _MARKED.findall(self.attributes))

    def repeatable(self) -> bool:
        """Whether it is template if it recurs: a container, or a list that reads like a menu."""
        if self.tag in _LISTS:
            return self.linked == self.size or self.hinted()
        return self.tag not in _PROSE and self.tag not in ("html", "body")


def _marked_by(names: list[str], marks: frozenset[str]) -> bool:
    """Whether a word within one of the names is a mark that no other word of the name turns around."""
    parts = (re.findall("[a-z]+", name) for name in names)
    return any(not marks.isdisjoint(words) and _TURNED.isdisjoint(words) for words in parts)


def parse(html: str) -> Element:
    """The elements of a page; missing and stray end tags are put right."""
    root = Element("")
    stack = [root]
    at = 0
    while m := _TOKEN.match(html, at):
        at = m.end()
        tag = m[2]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                stack[-1].children.append(m[0])
            continue
        tag = tag.lower()
        if m[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if tag in _INLINE and stack[depth].tag not in _INLINE or tag == "p" and stack[depth].tag in _FENCES:
                    break
            continue
        closes = _CLOSES.get(tag, () if tag in _INLINE or tag in _VOID else ("p",))
        for depth in range(len(stack) - 1, 0, -1) if closes else ():
            if stack[depth].tag in closes:
                del stack[depth:]
                break
            if stack[depth].tag in _FENCES:
                break
        element = Element(tag, m[3])
        stack[-1].children.append(element)
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in _VOID:
            stack.append(element)
    return root


def _measure(element: Element) -> None:
    """Give every element a hash of its subtree and the length of its text, also of that within links; children before parents."""
    order = [element]
    for e in order:
        order += [c for c in e.children if type(c) is Element]
    for e in reversed(order):
        own = xxhash.xxh3_64(e.tag)
        for c in e.children:
            if type(c) is Element:
                own.update(c.key.to_bytes(8, "little"))
                e.size += c.size
                e.linked += c.linked
            else:
                text = " ".join(c.split())
                own.update(text.encode() + b"\0")
                e.size += len(text)
        e.key = own.intdigest()
        if e.tag == "a":
            e.linked = e.size


def _articles(root: Element) -> list[Element]:
    """The outermost elements that hold articles, in page order, if the page says so.

    Teasers are left out, unless the longest article is marked as one: then the
    mark says nothing about the page, and that article is its text.
    """
    found, todo = {"article": [], "main": []}, [(root, False)]
    while todo:
        e, in_main = todo.pop()
        if e.tag == "article":
            found["article"].append(e)
            continue
        if not in_main and (e.tag == "main" or e.attributes and _MAIN.search(e.attributes)):
            found["main"].append(e)
            in_main = True
        todo += [(c, in_main) for c in reversed(e.children) if type(c) is Element and not c.dropped(False)]
    articles = found["article"] or found["main"]
    longest = max(articles, key=lambda e: e.size, default=None)
    return [longest] if longest and longest.teaser() else [e for e in articles if not e.teaser()]


def _walk(html: str | None, template: frozenset[int]) -> tuple[str, set[int]]:
    """The main text of a page without the template, and the subtrees that could be template."""
    root = parse(html or "")
    _measure(root)
    articles = _articles(root)
    tops = {root, *articles}
    text, could_be = [], set()
    todo: list[Element | str] = articles[::-1] or [root]
    while todo:
        e = todo.pop()
        if type(e) is str:
            text.append(e)
            continue
        if e not in tops:
            if e.dropped(bool(articles)):
                continue
            if e.size and e.repeatable():
                could_be.add(e.key)
                if e.key in template:
                    continue
        gap = [] if e.tag in _INLINE else [" "]
        todo += gap + [unescape(c) if type(c) is str else c for c in reversed(e.children)] + gap
    return " ".join("".join(text).split()), could_be


def site_templates(pages: DataFrame, least_pages: int = 5, salts: int = 16) -> DataFrame:
    """(host, page, template): the hashes of each page's subtrees that are on at least so many pages of its host.

    ``pages`` has the columns host, page and html, where page is a hash of the
    html.  Pages without such subtrees are left out.  Pages of a host with the
    same text count once, or the story of a page with copies would be template.
    A page gets only what it holds itself, so a host's template can be of any
    length; ``salts`` parts share the pages of one common subtree.
    """
    added = T.StructType([T.StructField("content", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType()))])
    signed = lambda found: np.array(found, np.uint64).astype(np.int64).tolist()

    def subtrees(batch: pa.RecordBatch) -> dict[str, object]:
        walked = [_walk(h, frozenset()) for h in batch.column("html").to_pylist()]
        return {"content": signed([xxhash.xxh3_64_intdigest(text.encode()) for text, _ in walked]), "keys": [signed(sorted(keys)) for _, keys in walked]}

    found = map_texts(pages.where("host != ''"), "html", added, subtrees, keep_text=False)
    found = saved(found.dropDuplicates(["host", "page"]), "page-subtrees")
    different = found.dropDuplicates(["host", "content"]).select("host", F.explode("keys").alias("key"))
    common = different.groupBy("host", "key").count().where(F.col("count") >= least_pages)
    common = common.select("host", "key", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    own = found.select("host", "page", F.pmod(F.xxhash64("page"), F.lit(salts)).cast("int").alias("salt"), F.explode("keys").alias("key"))
    return own.join(common, ["host", "key", "salt"]).groupBy("host", "page").agg(F.collect_list("key").alias("template"))


def extract_texts(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page; it replaces a column of that name.

    White space within a block becomes one space, and blocks are joined by one
    space, in the order of the page.  Null and empty pages, and pages without
    main text, give an empty text.  Pages without a host have no template.
    Pages that repeat get a row each, but count once for the template.
    """
    host, page, found = (unused_name(pages, name) for name in ("host", "page", "template"))
    hosted = pages.drop("text").withColumn(host, F.lower(F.coalesce(F.regexp_extract(url, _HOST, 1), F.lit(""))))
    hosted = hosted.withColumn(page, F.md5(F.coalesce(html, F.lit("")).cast("binary")))
    templates = saved(site_templates(hosted.select(F.col(host).alias("host"), F.col(page).alias("page"), F.col(html).alias("html"))), "site-templates")
    templates = templates.withColumnsRenamed({"host": host, "page": page, "template": found})
    doubtful = perhaps_in(templates, page)(page)
    known = hosted.where(doubtful).join(templates, [host, page], "left")
    known = known.unionByName(hosted.where(~doubtful).withColumn(found, F.lit(None).cast("array<bigint>")))
    known = known.select(*hosted.columns, found)
    text = T.StructType([T.StructField("text", T.StringType())])

    def extract(batch: pa.RecordBatch) -> dict[str, object]:
        template = [frozenset(np.array(t or [], np.int64).astype(np.uint64).tolist()) for t in batch.column(found).to_pylist()]
        return {"text": [_walk(h, t)[0] for h, t in zip(batch.column(html).to_pylist(), template)]}

    return map_texts(known, html, text, extract).drop(host, page, found)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extract_texts(read(spark, tables, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

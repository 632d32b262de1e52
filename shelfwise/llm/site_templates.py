"""Main text of web pages, with each site's template removed.

Every page is parsed into its element tree. Subtrees outside running text are hashed, and
Spark counts per host on how many different pages each hash occurs. Subtrees that recur
across a good part of their host's pages are template and are deleted, besides those that
HTML or their class names mark as something else than the article. Such a mark doesn't count
where the element turns out to hold the article itself. Paragraphs, headings and
other running text inside an article are never taken for template: a page may quote another.
On pages without an article they are only if most pages of the host have them.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
NEVER = set("head title script style noscript template button select textarea iframe object svg canvas "
            "audio video".split())
#: Elements that stand beside the article, unless they wrap it.
BESIDE = set("nav footer aside form dialog menu".split())
#: Text in these is no running text.
LABELS = set("a h1 h2 h3 h4 h5 h6".split())
#: Elements inside a line: their borders do not part words.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th figcaption".split()) | INLINE
#: Elements that a new block closes, as browsers do for a paragraph left open.
BLOCKS = set("address article aside blockquote center details dialog div dl fieldset figure footer form h1 h2 "
             "h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Words in class, id or role that name parts outside the article.
MARKS = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|consent|cookies?|"
                   r"footer|masthead|menu|nav|navbar|navigation|newsletter|notices?|popup|promo|"
                   r"related|share|sharing|side-?bar|signup|social|sponsor(?:ed)?|subscribe|"
                   r"toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
#: The header of a site, not that of an entry.
HEADER = re.compile(r"(?:^|\s)(?:(?:global|main|page|site|top)[_-]?)?header(?:$|[\s_-])", re.IGNORECASE)
#: Names that tell what a page has or lacks, as in "has-sidebar" or "comments-closed".
FEATURE = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|\S+[_-](?:closed|disabled|enabled|open))(?!\S)", re.IGNORECASE)
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: A marked element holds the article if it has this many times the running text beside it.
WRAPPER = 4


@dataclass
class Element:
    tag: str
    outside: bool = False
    parts: list = field(default_factory=list)  # texts and elements in page order
    never: bool = False  # outside, whatever it holds
    comments: bool = False
    running: int = 0  # characters of running text


class _Tree(HTMLParser):
    """Builds the element tree; open elements close where browsers would close them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.feed(html)
        self.close()
        self._leave(1)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in BLOCKS:
            self._close("p", BLOCKS - {"p"})
        elif tag in ("li", "dt", "dd", "td", "th", "tr", "option"):
            self._close(tag, {"ul", "ol", "dl", "table", "select"})
        never = tag in NEVER or any(name == "hidden" for name, _ in attributes)
        new = Element(tag, never or tag in BESIDE, never=never)
        if tag not in ("html", "body", "article", "main"):
            marks = " ".join(value for name, value in attributes if value and name in ("class", "id", "role"))
            marks = FEATURE.sub(" ", CAMEL.sub("-", marks)) if marks else ""
            new.comments = COMMENTS.search(marks) is not None
            new.outside |= new.comments or MARKS.search(marks) is not None or (
                (tag == "header" or HEADER.search(marks) is not None)
                and not any(x.tag in ("article", "main") for x in self.open))
        self.open[-1].parts.append(new)
        if tag not in VOID:
            self.open.append(new)

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, set() if tag in BLOCKS or tag in ("html", "body") else BLOCKS)

    def _close(self, tag: str, barriers: set) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._leave(at)
                return
            if self.open[at].tag in barriers:
                return

    def _leave(self, at: int) -> None:
        while len(self.open) > at:
            left = self.open.pop()
            if not left.never and left.tag not in LABELS:
                self.open[-1].running += left.running

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)
        self.open[-1].running += len(data.strip())


def parse(html: str | None) -> Element:
    """The element tree of a page, with marked elements that hold its article opened."""
    root = _Tree(html or "").open[0]
    if not _article(root):
        _open_article(root)
    for part in _article(root) or [root]:
        _open_wrappers(part)
    return root


def _beside(element: Element) -> tuple[int, list[Element], bool]:
    """An element's running text outside marked ones, the outermost marked ones, and if it has an article."""
    marked, waiting, article = [], [element], False
    while waiting:
        whole = waiting.pop()
        article |= whole.tag == "article"
        for part in whole.parts:
            if isinstance(part, Element) and part.running and not part.never and part.tag not in LABELS:
                (marked if part.outside else waiting).append(part)
    return element.running - sum(x.running for x in marked), marked, article


def _open_article(root: Element) -> None:
    """Open what lies around the longest article if it is longer than all unmarked text."""
    plain, marked, _ = _beside(root)
    longest, around = None, None
    waiting = [(x, None) for x in marked]
    while waiting:
        element, above = waiting.pop()
        if element.never or element.comments and plain:
            continue
        if element.tag in ("article", "main"):
            if element.running > (longest.running if longest else plain):
                longest, around = element, above
        else:
            waiting += [(x, (element, above)) for x in element.parts if isinstance(x, Element)]
    while around:
        around[0].outside = False
        around = around[1]


def _open_wrappers(part: Element) -> None:
    """Open marked elements, longest first, while next to no running text lies beside them.

    In an article, and for comments, there must be none at all.
    """
    plain, marked, article = _beside(part)
    waiting = [(x.comments, -x.running, i, x) for i, x in enumerate(marked)]
    heapq.heapify(waiting)
    number = len(waiting)
    while waiting:
        comments, _, _, element = heapq.heappop(waiting)
        if plain and (comments or article) or element.running <= WRAPPER * plain:
            return
        element.outside = False
        more, marked, found = _beside(element)
        plain, article = plain + more, article or found
        for x in marked:
            number += 1
            heapq.heappush(waiting, (x.comments, -x.running, number, x))


def _article(root: Element) -> list[Element]:
    """The outermost article or main elements that are not marked as something else."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        if element.outside:
            continue
        if element.tag in ("article", "main"):
            found.append(element)
        else:
            waiting += [x for x in reversed(element.parts) if isinstance(x, Element)]
    return found


def subtree_hashes(root: Element) -> dict[int, int]:
    """A hash for each subtree that may be template, by the identity of its element.

    The hash covers tags and texts. Elements without text have none. Hashes of running text
    are odd, all others even.
    """
    in_article = {id(x) for x in _article(root)}
    hashes, values = {}, {}
    waiting = [(root, False, False)]
    while waiting:
        element, inside, ready = waiting.pop()
        if element.outside:
            continue
        inside = inside or id(element) in in_article
        if not ready:
            waiting.append((element, inside, True))
            waiting += [(x, inside, False) for x in element.parts if isinstance(x, Element)]
            continue
        digest = hashlib.blake2b(element.tag.encode(), digest_size=8)
        filled = False
        for part in element.parts:
            value = values.get(id(part), b"") if isinstance(part, Element) else " ".join(part.split()).encode("utf-8", "replace")
            filled = filled or bool(value)
            digest.update(value + b"\0")
        values[id(element)] = digest.digest() if filled else b""
        prose = element.tag in PROSE
        if filled and not (inside and prose) and element.tag not in ("", "html", "body", "article", "main"):
            hashes[id(element)] = int.from_bytes(digest.digest(), "little", signed=True) & ~1 | prose
    return hashes


def main_text(root: Element, template: set[int]) -> str:
    """The text of the article, or of the page if it has none, without template subtrees."""
    hashes = subtree_hashes(root) if template else {}
    texts: list[str] = []
    waiting: list = list(reversed(_article(root) or [root]))
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            texts.append(part)
        elif not part.outside and hashes.get(id(part)) not in template:
            border = [] if part.tag in INLINE else [" "]
            waiting += [*border, *reversed(part.parts), *border]
    return " ".join("".join(texts).split())


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def template_subtrees(pages: DataFrame, min_pages: int = 10, url: str = "url", html: str = "html",
                      min_share: float = 0.1, min_prose_share: float = 0.5) -> DataFrame:
    """The subtrees to delete from each page: ``page`` (hash of address and content), ``template``.

    A subtree is template if it occurs on ``min_pages`` different pages of its host and on
    ``min_share`` of them all, running text on ``min_prose_share``. Copies of one page count once.
    """

    @F.pandas_udf("array<long>")
    def hashes(batch: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(subtree_hashes(parse(x)).values())) for x in batch], dtype=object)

    folder = new_run_dir(pages.sparkSession, "site-templates")
    found = (pages.where(F.col(html).isNotNull())
             .select(F.xxhash64(url, html).alias("page"), F.xxhash64(html).alias("content"),
                     host_of(F.col(url)).alias("host"), hashes(html).alias("subtrees"))
             .select("page", "content", "host", F.explode_outer("subtrees").alias("subtree")))
    found.write.parquet(f"{folder}/subtrees")
    found = pages.sparkSession.read.parquet(f"{folder}/subtrees")
    hosts = found.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("all_pages"))
    share = F.when(F.col("subtree").bitwiseAND(1) == 1, min_prose_share).otherwise(min_share)
    (found.where("subtree is not null").select("host", "subtree", "content").distinct().groupBy("host", "subtree")
     .agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages).join(hosts, "host")
     .where(F.col("pages") >= share * F.col("all_pages")).write.parquet(f"{folder}/recurring"))
    recurring = pages.sparkSession.read.parquet(f"{folder}/recurring").select("host", "subtree")
    (found.join(recurring, ["host", "subtree"]).groupBy("page")
     .agg(F.collect_set("subtree").alias("template")).write.parquet(f"{folder}/by-page"))
    return pages.sparkSession.read.parquet(f"{folder}/by-page")


def extract(pages: DataFrame, min_pages: int = 10, url: str = "url", html: str = "html",
            text: str = "text") -> DataFrame:
    """Add the main text of every page; null, empty and textless pages get an empty text.

    References are decoded, white space inside a block becomes one blank, and blocks are
    joined by one blank in page order. Pages without an address form one host. Other
    columns pass through; one already named like ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def texts(batch: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(parse(x), set() if t is None else set(t))
                          for x, t in zip(batch, template)], dtype=object)

    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")
    joined = (pages.select(row, F.xxhash64(url, html).alias("page"))
              .join(template_subtrees(pages, min_pages, url, html), "page", "left")
              .withColumn("extracted", texts(F.col("row").getField(html), "template")))
    return joined.select(*[F.col("row").getField(c).alias(c) for c in pages.columns if c != text],
                         F.col("extracted").alias(text))

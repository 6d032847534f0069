"""The main text of web pages: the stretch of a page where words outweigh tags.

A page is read once as a sequence of words and tags. Words score one point each and tags
cost points, so a linear scan for the best-scoring contiguous stretch finds the article and
leaves out what stands apart from it. What a tag costs is learned from pages that label their
content themselves by an ``article`` or ``main`` element: tags that seldom occur in content
are dear, those within paragraphs nearly free. On such pages only labelled words score.

Elements that are known not to be content by their name, role, class or id (menus, headers,
footers, sidebars, notices, adverts, forms, scripts, reader comments) never score, cost nothing
and are left out of the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtide.llm.row_streams import map_rows, stream_rows

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.DOTALL | re.IGNORECASE
)
ATTRIBUTE = re.compile(r"""(?:^|(?<=[\s"'/]))(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Element names of HTML by what they mean here.
RAW_TEXT = {"iframe", "noembed", "noframes", "script", "style", "textarea", "title", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "option",
    "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
CONTAINERS = {"body", "center", "div", "fieldset", "html", "section", "table", "tbody", "td", "tr"}
# A start tag ends an open element of these names within the same list or table.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = {"article", "aside", "body", "dl", "main", "menu", "nav", "ol", "section", "select", "table", "ul"}
NOT_CONTENT = {"aside", "audio", "button", "canvas", "dialog", "footer", "form", "head", "menu", "nav", "noscript", "object", "search", "select", "svg", "template", "video"} | RAW_TEXT
ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search", "toolbar"}
# Words in class names and ids of elements that aren't content.
CLASS_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "discussion", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "overlay", "pager", "pagination", "popup", "promo", "recommended", "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "topbar", "widget",
}
PAGE_HEADERS = {"global-header", "header", "main-header", "page-header", "site-header", "top-header"}
# Names that only say whether something else is there, such as "has-sidebar".
QUALIFIERS = {"has", "no", "with", "without"}

# What a tag costs in words if it never occurs in content, and how much labelled tags count against the first guess.
DEAREST, PRIOR_TAGS = 20.0, 50
TRAINING_PAGES = 20_000


def _is_known(name: str, attributes: str, in_content: bool) -> bool:
    """Whether an element is known not to be content."""
    if name in NOT_CONTENT or (name == "header" and not in_content):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        for value in "".join(values).split():
            if key.lower() == "role":
                if value.lower() in ROLES:
                    return True
            elif key.lower() in ("class", "id"):
                parts = {part.lower() for part in NAME_PARTS.findall(value)}
                if (parts & CLASS_WORDS and not parts & QUALIFIERS) or (value.lower() in PAGE_HEADERS and not in_content):
                    return True
    return False


def _is_labelled(name: str, attributes: str) -> bool:
    return name in ("article", "main") or bool(attributes) and any(
        (key.lower(), "".join(values).lower()) in (("role", "main"), ("role", "article"), ("itemprop", "articlebody")) for key, *values in ATTRIBUTE.findall(attributes)
    )


def read_page(page: str) -> Iterator[tuple[str, str, bool, int]]:
    """Texts and tags outside known elements: ``(tag name, "" or text, in labelled content, block number)``.

    Elements that are never closed end with the element around them.
    """
    stack: list[tuple[str, bool, bool]] = []
    counts: Counter = Counter()
    known = labelled = block = at = 0

    def leave(depth: int) -> None:
        nonlocal known, labelled
        while len(stack) > depth:
            name, was_known, was_labelled = stack.pop()
            counts[name] -= 1
            known -= was_known
            labelled -= was_labelled

    while at < len(page):
        token = TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        if text and not known:
            yield "", text, labelled > 0, block
        if not token:
            return
        at = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if token[1]:
            was_known = known
            if counts[name] > 0:
                leave(next(depth for depth in range(len(stack) - 1, -1, -1) if stack[depth][0] == name))
            block += name in BLOCKS
            if not was_known:
                yield name, "", labelled > 0, block
            continue
        if name == "body":
            leave(0)
        ends = ENDED_BY.get(name, set()) | ({"p"} if name in BLOCKS else set())
        if any(counts[end] > 0 for end in ends):
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] in ends:
                    leave(depth)
                    break
                if stack[depth][0] in SCOPES:
                    break
        is_known = _is_known(name, token[3], labelled > 0)
        block += name in BLOCKS
        if not known and not is_known:
            yield name, " " if name == "br" else "", labelled > 0, block
        if name in RAW_TEXT:
            end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        if name not in VOID:
            is_labelled = not known and not is_known and _is_labelled(name, token[3])
            stack.append((name, is_known, is_labelled))
            counts[name] += 1
            known += is_known
            labelled += is_labelled


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The blocks of the best stretch of ``page``, joined by blank lines."""
    parts = list(read_page(page or ""))
    is_labelled = any(inside and not name and not text.isspace() for name, text, inside, _ in parts)
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for at, (name, text, inside, _) in enumerate(parts):
        if not name:
            total += len(text.split()) * (1 if inside or not is_labelled else -1)
        elif not inside:
            total -= costs.get(name, first_guess(name))
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, found = total, (start, at + 1)
    blocks: dict[int, list[str]] = {}
    for _, text, inside, block in parts[slice(*found)]:
        if text and (inside or not is_labelled):
            blocks.setdefault(block, []).append(text)
    texts = (" ".join(html.unescape("".join(block)).split()) for block in blocks.values())
    return "\n\n".join(text for text in texts if text)


def first_guess(name: str) -> float:
    """What a tag costs before any was seen."""
    return DEAREST * (0.2 if name in CONTAINERS else 0.05 if name == "a" else 0.01)


def tag_costs(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> dict[str, float]:
    """What each tag costs in words, learned from pages (``html``) with labelled content.

    Uses about ``training_pages`` pages, chosen by a hash of their content. Names that HTML
    doesn't know aren't counted, so the result has a few dozen entries at most.
    """
    share = min(1.0, training_pages / max(pages.count(), 1))
    chosen = pages.filter(F.col("html").isNotNull() & (F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share * (1 << 20)))

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        inside, outside = Counter(), Counter()
        for (page,) in rows:
            tags = [(name, is_inside) for name, _, is_inside, _ in read_page(page) if name in BLOCKS]
            if any(is_inside for _, is_inside in tags):
                for name, is_inside in tags:
                    (inside if is_inside else outside)[name] += 1
        yield from ((name, inside[name], outside[name]) for name in inside | outside)

    counts = stream_rows(chosen.select("html"), count, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    return {r["tag"]: (DEAREST * r["outside"] + PRIOR_TAGS * first_guess(r["tag"])) / (r["inside"] + r["outside"] + PRIOR_TAGS) for r in counts.collect()}


def extract_main_texts(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Character references are decoded, white space within a block is one space, and blocks are
    joined by an empty line. Null pages and pages without content have an empty text; repeated
    rows stay repeated, and other columns are ignored.
    """

    def extract(page_id: int | None, url: str | None, page: str | None) -> tuple:
        return page_id, url, main_text(page, costs)

    texts = map_rows(pages.select("page_id", "url", "html"), extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page in the table ``pages`` under ``root``."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    return extract_main_texts(pages, tag_costs(pages))

"""Main text of web pages by the distribution of text over their lines.

A page is cut into lines at its block-level tags. Adverts, forms and the like are
left out by their names; menus, headers and footers leave lines without text, and
outside an article element the text of links does not count. Summed over a sliding
window of lines, the text lengths surge where a part of the article begins and dive
to zero where it ends. All parts whose sums rise high enough are the article.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from logtide.llm.texts import map_texts
from logtide.sources.tables import read_table

#: Lines whose text lengths are summed.
WINDOW = 3
#: Window sum that makes a part of the article, and the share of the page's highest sum that does on pages with less text.
SURGE, SURGE_SHARE = 200, 0.25

#: What a sentence ends with.
SENTENCE_ENDS = (".", "!", "?", "…", '"', "”", "»", "。", "！", "？")

# Elements whose text is no part of an article.
BOILERPLATE = frozenset((
    "head nav header footer aside form script style noscript template iframe object svg canvas "
    "button select textarea dialog menu"
).split())
# Those that stand at the edges of an article.
EDGES = frozenset(("nav", "header", "footer"))
# Words in class, id or role that mark such elements.
BOILERPLATE_WORDS = frozenset((
    "header ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs masthead footer comment comments disqus reply replies "
    "related recommended share sharing social newsletter subscribe popup modal form login search contentinfo complementary"
).split())
# Elements whose names count; a paragraph called "share-price" is text.
CONTAINERS = frozenset("div section ul ol dl table span fieldset figure details center".split())
# Elements that begin and end a line.
BLOCKS = frozenset((
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
).split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that the next block or the next of their kind ends, if nothing else does.
LOOSE = frozenset("p li dt dd td th tr option".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_SPACE = re.compile(r"\s+")


def _is_boilerplate(tag: str, attributes: str, inside_article: bool) -> bool | None:
    """Whether an element is no part of an article; None if only its names say so."""
    if tag == "header" and inside_article:
        return False  # it holds the headline
    if tag in BOILERPLATE:
        return True
    if tag not in CONTAINERS and not re.search(r"comment|repl", attributes, re.I):
        return False
    names = _CAPITAL.sub(" ", " ".join("".join(m) for m in _NAMES.findall(attributes))).lower()
    words = BOILERPLATE_WORDS - {"header"} if inside_article else BOILERPLATE_WORDS
    return None if names and not words.isdisjoint(re.split(r"[^a-z]+", names)) else False


def main_elements(page: str) -> set[int]:
    """Where those elements begin that hold most of the page's text. They are kept whatever their names are."""
    at = total = 0
    open_tags: list[tuple[str, int, int]] = []
    sizes: list[tuple[int, int]] = []
    for token in _TOKEN.finditer(page):
        total += len(page[at : token.start()].strip())
        at, tag = token.end(), (token["tag"] or "").lower()
        if not tag or tag in VOID or tag in LOOSE:
            continue
        if not token["end"]:
            open_tags.append((tag, token.start(), total))
        elif any(tag == name for name, _, _ in open_tags):
            while open_tags:
                name, start, before = open_tags.pop()
                sizes.append((start, total - before))
                if name == tag:
                    break
    sizes += [(start, total - before) for _, start, before in open_tags]
    return {start for start, size in sizes if 2 * size > total}


def page_lines(page: str) -> list[tuple[str, int]]:
    """Each line of the page and how much text it has; a window of empty ones for each menu, header and footer."""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    links: list[int] = []  # places of link text in parts
    in_link = False
    open_tags: list[tuple[str, bool]] = []  # with whether the element is boilerplate
    hidden = inside = 0
    main: set[int] | None = None  # only looked for if a name speaks against an element

    def end_line() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        size = len(text)
        if links and not inside:
            size = sum(map(str.isalnum, html.unescape("".join(p for i, p in enumerate(parts) if i not in links))))
        parts.clear()
        links.clear()
        if text:
            lines.append((text, size))

    def close(depth: int) -> None:
        nonlocal hidden, inside
        while len(open_tags) > depth:
            tag, dropped = open_tags.pop()
            hidden -= dropped
            if dropped and not hidden and not inside and tag in EDGES:
                lines.extend([("", 0)] * WINDOW)
            inside -= tag in ("article", "main")

    at = 0
    for token in _TOKEN.finditer(page):
        if not hidden:
            if in_link:
                links.append(len(parts))
            parts.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            end_line()
        elif tag == "br" and not hidden:
            parts.append(" ")
        if tag == "a" or token["end"] and tag in BLOCKS:
            in_link = not token["end"]  # a block also ends the links left open in it
        if token["end"]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                close(depth)
        elif tag not in VOID and not token["rest"].endswith("/"):
            if tag in BLOCKS and open_tags and open_tags[-1][0] in LOOSE and (open_tags[-1][0] in ("p", tag)):
                close(len(open_tags) - 1)
            dropped = _is_boilerplate(tag, token["rest"], inside > 0)
            if dropped is None:
                main = main_elements(page) if main is None else main
                dropped = token.start() not in main
            open_tags.append((tag, dropped))
            hidden += dropped
            inside += tag in ("article", "main")
    if not hidden:
        parts.append(page[at:])
    end_line()
    return lines


def main_text(page: str) -> str:
    """The lines of all parts of the article, joined by empty lines.

    Beside a part that is kept, shorter ones are kept too if they end like a sentence and
    are no links, such as a last paragraph behind a menu.
    """
    lines = page_lines(page)
    sizes = [size for _, size in lines]
    sums = [sum(sizes[i : i + WINDOW]) for i in range(len(lines))] + [0]
    least, start, parts = min(SURGE, SURGE_SHARE * max(sums)), None, []
    for i, ahead in enumerate(sums):
        if start is None and ahead and sizes[i]:
            start = i
        elif start is not None and not ahead:
            texts = [text for text, _ in lines[start:i] if text]
            told = 2 * sum(sizes[start:i]) > sum(map(len, texts)) and texts[-1].endswith(SENTENCE_ENDS)
            parts.append((texts, max(sums[start:i]) >= least, told))
            start = None
    kept = [is_main for _, is_main, _ in parts]
    near = [is_main or told and any(kept[max(0, i - 1) : i + 2]) for i, (_, is_main, told) in enumerate(parts)]
    return "\n\n".join(text for (texts, _, _), keep in zip(parts, near, strict=True) if keep for text in texts)


def extract_articles(pages: DataFrame, key: str = "page_id", page: str = "html") -> DataFrame:
    """Main text of each page; empty for null pages and pages without an article."""
    return map_texts(pages, key, page, [StructField("text", StringType())], lambda: lambda pages: [[main_text(p) for p in pages]])


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract_articles(keyed, "page").select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))

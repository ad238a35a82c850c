"""Main text of web pages by differencing each page with its nearest neighbour.

Pages of a host are ordered by URL path, so a page's neighbours are mostly built
from the same template.  The text lines of a page and of its nearest neighbour
are aligned by their longest common subsequence, and the shared lines, being the
template's, are deleted.  Markup settles what differencing can't: menus and other
parts named as such go even where every page fills them anew, and paragraphs of
an article stay even where two articles quote the same one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.vocabulary import bound_batches

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?/a-z][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that start a new line of text, those of them that hold prose, and
#: those that never hold the page's own text.
LINES = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hr legend li main nav ol option p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
PROSE = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
BESIDE = frozenset("aside button dialog footer form head menu nav select".split())
#: Words in a class, id or role that mark an element as beside the main text.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie"
    " cookies disclaimer footer masthead menu menubar modal nav navbar navigation newsletter notice"
    " popup promo promotion related share sharing sidebar social sponsor sponsored subscribe toolbar"
    " widget".split()
)
#: Elements whose end tag may be left out: what may follow one, and what it may lie in.
MAY_STAY_OPEN = {
    "p": (LINES, LINES - {"p"}),
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "td": (frozenset({"td", "th", "tr", "tbody", "tfoot"}), frozenset({"table"})),
    "th": (frozenset({"td", "th", "tr", "tbody", "tfoot"}), frozenset({"table"})),
    "tr": (frozenset({"tr", "tbody", "tfoot"}), frozenset({"table"})),
}
#: Elements that a page's main text has, but hardly a part beside it.
HEADING = frozenset({"h1", "main"})
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

PLAIN, INSIDE, ARTICLE_PROSE = range(3)


def text_lines(page: str) -> list[tuple[int, str]]:
    """The page's lines of text outside menus and the like, each with its kind.

    Lines of a page with an article are those inside it: ``ARTICLE_PROSE`` in
    paragraphs, headings, lists and cells, otherwise ``INSIDE``.  Other pages
    give ``PLAIN`` lines.  An element that is named like a part beside the text, but
    holds nearly all of the page's text or most of it with its heading, is looked into.
    """
    opened: set[int] = set()
    while True:
        lines, named = _split(page, opened)
        kept = sum(len(text) for _, text in lines)
        everything = kept + sum(size for _, size, _ in named)
        wraps = {at for at, size, main in named if 2 * size > everything and (main or 10 * kept < size)}
        if not wraps:
            return lines
        opened |= wraps


def _split(page: str, opened: set[int]) -> tuple[list[tuple[int, str]], list[tuple[int, int, bool]]]:
    """The lines of a page, and the elements hidden for their names.

    Each of those comes with its place, its amount of text, and whether the page's
    heading or main element is inside.  Those at the places in ``opened`` aren't hidden.
    """
    lines: list[tuple[int, str]] = []
    named: list[tuple[int, int, bool]] = []
    parts: list[str] = []
    articles, prose, at = 0, False, 0
    # The element that hides its content, how many elements are open inside that end
    # like it, where it starts, whether for its name, its text, and whether a heading is inside.
    hidden, depth, start, by_name, size, main = "", 0, 0, False, 0, False

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(((ARTICLE_PROSE if prose else INSIDE) if articles else PLAIN, text))

    def uncover() -> None:
        nonlocal hidden
        hidden = ""
        if by_name:
            named.append((start, size, main))

    for token in _TOKEN.finditer(page):
        between = page[at : token.start()]
        if hidden:
            size += len(between.strip())
        else:
            parts.append(between)
        at = token.end()
        tag, closes = (token["tag"] or "").lower(), bool(token["end"])
        if hidden:
            followers, parents = MAY_STAY_OPEN.get(hidden, (frozenset(), frozenset()))
            nested = tag in (parents or {hidden})
            if closes and depth:
                depth -= nested
                continue
            if not closes and (depth or tag not in followers):
                depth += nested
                main |= tag in HEADING
                continue
            if closes and tag != hidden and tag not in parents:
                continue
            uncover()
            if closes and tag == hidden:
                continue
        if tag == "br":
            parts.append(" ")
        if tag not in LINES and tag not in BESIDE and not token["attributes"]:
            continue
        words = {
            word
            for values in _NAMED.findall(token["attributes"] or "")
            for word in re.split(r"[\s_-]+", "".join(values).lower())
        }
        beside = tag in BESIDE or (tag == "header" and not articles)
        marked = bool(words & MARKS) and token.start() not in opened
        if not closes and tag not in VOID and tag != "body" and (beside or marked):
            finish()
            hidden, depth, start, by_name = tag, 0, token.start(), not beside
            size, main = 0, tag in HEADING
        elif tag in LINES:
            finish()
            if tag in ("article", "main"):
                articles = max(0, articles + (-1 if closes else 1))
            prose = tag in PROSE and not closes
    if hidden:
        size += len(page[at:].strip())
        uncover()
    else:
        parts.append(page[at:])
    finish()
    own = [line for line in lines if line[0] != PLAIN]
    return own or lines, named


def shared_lines(left: list[str], right: list[str]) -> set[int]:
    """Positions in ``left`` of one longest common subsequence with ``right``."""
    where: dict[str, int] = {}
    for i, line in enumerate(left):
        where[line] = where.get(line, 0) | 1 << i
    row, rows, mask = (1 << len(left)) - 1, [], (1 << len(left)) - 1
    for line in right:  # a cleared bit i: the subsequence grows at position i
        match = row & where.get(line, 0)
        row = (row + match | row - match) & mask
        rows.append(row)
    found, i, j = set(), len(left), len(right)
    while i and j:
        if rows[j - 1] >> i - 1 & 1:
            i -= 1
        else:
            j -= 1
            if not j or rows[j - 1] >> i - 1 & 1:
                i -= 1
                found.add(i)
    return found


def without_template(own: list[tuple[int, str]], other: list[tuple[int, str]]) -> list[str]:
    """The lines of a page without those it shares with another page's template.

    Pages that share most of their text are copies of one another and show
    nothing about a template.
    """
    shared = shared_lines([text for _, text in own], [text for _, text in other])
    if 2 * sum(len(own[i][1]) for i in shared) > sum(len(text) for _, text in own):
        shared = set()
    return [text for i, (kind, text) in enumerate(own) if i not in shared or kind == ARTICLE_PROSE]


def _common_prefix(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per page: its id, URL, main ``text`` and ``n_chars``.

    Blocks of text are joined by an empty line.  Pages are range-partitioned by
    host and path, so a host of any size is spread over tasks; a page at the
    edge of a partition uses its neighbour inside it.  Null pages and pages
    without text give an empty text; pages without a URL are neighbours of one
    another; repeated rows are extracted each; an empty table gives an empty
    result; columns other than those named are ignored.
    """
    bound_batches(pages.sparkSession)
    address = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    parts = [F.lower(F.regexp_extract(address, r"^([^/?#]*)", 1)), F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1)]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = current = None
        for batch in chain(batches, [None]):
            rows = [None] if batch is None else batch.itertuples(index=False, name=None)
            found = []
            for row in rows:
                following = row and (*row[:4], text_lines(row[4] or ""))
                if current:
                    near = [page for page in (before, following) if page and page[2] == current[2]]
                    nearest = max(near, key=lambda page: _common_prefix(page[3], current[3]), default=None)
                    text = "\n\n".join(without_template(current[4], nearest[4] if nearest else []))
                    found.append((current[0], current[1], text, len(text)))
                before, current = current, following
            if found:
                yield pd.DataFrame(found, columns=["id", "url", "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return (
        pages.select(
            F.col(id_col).alias("id"),
            F.col(url_col).alias("url"),
            parts[0].alias("host"),
            parts[1].alias("path"),
            F.col(html_col).alias("html"),
        )
        .repartitionByRange("host", "path", "id")
        .sortWithinPartitions("host", "path", "id")
        .mapInPandas(extract, f"id {kind}, url string, text string, n_chars long")
        .withColumnsRenamed({"id": id_col, "url": url_col})
    )

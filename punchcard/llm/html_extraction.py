"""The main text of web pages, with the help of templates deduced per host.

Pages of one host are mostly made from one template. A page is read as tokens:
elements, named by their path, and the texts in them. Tokens with the same
occurrence vector, as often on every page of the host as each other, form an
equivalence class. A class is valid if it has elements, and classes nest as their
elements do. A text in a valid class stands there every time those elements do:
it belongs to the template, be it a menu, an advert or a line inside the article.
All other texts fill slots.

The main text is what fills the slots of the article, or of the whole page if it
has no article element. Menus, headers, footers, sidebars, notices, adverts,
forms and comments can change from page to page and fill slots too; they are told by
their element's name, or by a class, id or role that is a known name as a whole.
An article inside such an element still counts if the page has no other.

A template shows on different pages only. Pages of a host whose articles have the
same longest text are copies of each other and count as one, as do pages without an
article that have the same texts. So copies, exact or near, can't make their own text
a template. Hosts with fewer than ``MIN_PAGES`` different pages have none.

Occurrence vectors are not built: a checksum over (page, times) stands for each,
so Spark adds them up in parts however many pages a host has.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.batches import record_batch, text_slices, with_computed
from punchcard.operators.lineage import materialize
from punchcard.operators.relations import broadcast_if_bounded

MIN_PAGES = 4

# Comments, declarations, elements whose content isn't markup, tags; what is left
# open at the end of the page goes on to its end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)"
    r"|</?[a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(
    r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE
)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
CELLS = frozenset(("br", "td", "th"))
ENDS_ITSELF = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
MAIN = frozenset(("article", "main"))
NOT_MAIN_ELEMENTS = frozenset(
    "head nav header footer aside form button select dialog menu".split()
)
# Names that pages commonly give to elements beside their main text, and words for a
# place on the page that may stand before or after them.
NOT_MAIN_NAMES = frozenset(
    "ad ads ad-slot ad-container advert advertisement adverts banner breadcrumb breadcrumbs comment "
    "comments comment-list comments-area complementary consent contentinfo cookie cookies "
    "cookie-banner cookie-notice disqus disqus_thread footer form gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice notices notification pagination popup promo related "
    "related-posts search search-form share share-buttons sharing sidebar signup social social-links "
    "sponsor sponsored subscribe toolbar widget".split()
)
PLACE = re.compile(
    r"^(?:site|page|main|global|primary|secondary|top|bottom|left|right)[-_]"
    r"|[-_](?:top|bottom|left|right)$"
)


class Block:
    """A run of text between two block boundaries, with where it stands."""

    __slots__ = ("path", "in_main", "enclosed", "elsewhere", "parts", "text")

    def __init__(self, path: int, in_main: bool, enclosed: bool, elsewhere: bool) -> None:
        self.path, self.in_main, self.enclosed, self.elsewhere = path, in_main, enclosed, elsewhere
        self.parts = []

    def close(self) -> str:
        self.text = " ".join(html.unescape("".join(self.parts)).split())
        return self.text

    def token(self) -> int:
        return xxhash.xxh64_intdigest(f"{self.path}\n{self.text}") >> 1


def belongs_elsewhere(name: str, rest: str, in_main: bool) -> bool:
    """Whether an element holds something other than main text."""
    if name in NOT_MAIN_ELEMENTS:
        return not (name == "header" and in_main)
    if not rest or name in ("html", "body", "main"):
        return False
    return any(
        given in NOT_MAIN_NAMES and not (given == "header" and in_main)
        for found in NAMES.finditer(rest)
        for given in (PLACE.sub("", n) for n in max(found.groups(""), key=len).lower().split())
    )


def read_blocks(page: str) -> tuple[list[Block], Counter]:
    """The non-empty text blocks of a page and how often each element path occurs.

    A path is a hash of its parent's path and the element's name.
    """
    # Open elements: name, path, inside the main element, that one inside something
    # else, and inside something else since then.
    stack, is_open = [("", 0, False, False, False)], Counter()
    blocks, paths, at = [], Counter(), 0
    block = Block(*stack[0][1:])

    def text(upto: int) -> None:
        if upto > at:
            block.parts.append(page[at:upto])

    def boundary() -> None:
        nonlocal block
        if block.parts and block.close():
            blocks.append(block)
        block = Block(*stack[-1][1:])

    def leave() -> str:
        name = stack.pop()[0]
        is_open[name] -= 1
        return name

    for tag in MARKUP.finditer(page):
        text(tag.start())
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in CELLS:
            block.parts.append(" ")
        if name in VOID:
            if name == "hr":
                boundary()
            continue
        if name in INLINE:
            continue
        if tag["close"]:
            if is_open[name]:
                while leave() != name:
                    pass
        else:
            ended = ENDS_ITSELF.get(name, ())
            while stack[-1][0] == "p" or stack[-1][0] in ended:
                leave()
            _, path, in_main, enclosed, elsewhere = stack[-1]
            own = belongs_elsewhere(name, tag["rest"], in_main)
            if name in MAIN and not own:
                in_main, enclosed, elsewhere = True, enclosed or elsewhere, False
            path = xxhash.xxh64_intdigest(f"{path}>{name}") >> 1
            stack.append((name, path, in_main, enclosed, elsewhere or own))
            is_open[name] += 1
            paths[path] += 1
        if name not in CELLS:
            boundary()
    text(len(page))
    boundary()
    return blocks, paths


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the article; without one those of the page, menus and the like left out."""
    blocks = [b for b in blocks if not b.elsewhere]
    article = [b for b in blocks if b.in_main]
    return [b for b in article if not b.enclosed] or article or blocks


def main_text(page: str, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The slots of the article, or of the page if it has none, one per line."""
    blocks, _ = read_blocks(page)
    if template:
        slots = [b for b in blocks if b.token() not in template]
        article = [b for b in main_blocks(blocks) if b.in_main]
        # A page whose article is all template has no main text, not that around the article.
        blocks = [b for b in slots if b.in_main] if article else slots
    return "\n".join(b.text for b in main_blocks(blocks))


def page_tokens(page: str) -> tuple[int, list[tuple[bool, int, int]]]:
    """What tells a page from its copies, and (is a text, token, times) for all its tokens."""
    blocks, paths = read_blocks(page)
    main = main_blocks(blocks)
    told_by = [max((b.text for b in main), key=lambda t: (len(t), t))] if main and main[0].in_main else (
        sorted(b.text for b in main)
    )
    tokens = [(False, path, n) for path, n in paths.items()]
    tokens += [(True, token, n) for token, n in Counter(b.token() for b in blocks).items()]
    return xxhash.xxh64_intdigest("\n".join(told_by)) >> 1, tokens


def host_templates(pages: DataFrame, host: str, page_html: str) -> DataFrame:
    """The tokens of template texts per host, as the array ``_template``."""
    names = ["host", "is_text", "token", "times", "page"]

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                rows = []
                for host, page in zip(*map(pa.Array.to_pylist, part.columns), strict=True):
                    told_by, found = page_tokens(page)
                    rows += [(host, *token, told_by) for token in found]
                yield record_batch(rows, names, [pa.string(), pa.bool_(), *[pa.int64()] * 3])

    vectors = (
        pages.select(F.col(host).alias("host"), page_html)
        .where(F.col("host").isNotNull() & F.col(page_html).isNotNull())
        .mapInArrow(
            tokens, "host string, is_text boolean, token long, times long, page long"
        )
        .groupBy("host", "is_text", "token", "page")
        .agg(F.max("times").alias("times"))
        .groupBy("host", "is_text", "token")
        .agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"))
        .where(F.col("pages") >= MIN_PAGES)
    )
    vectors = materialize(vectors)
    valid = vectors.where("NOT is_text").select("host", "pages", "vector").distinct()
    return (
        vectors.where("is_text")
        .join(valid, ["host", "pages", "vector"])
        .groupBy(F.col("host").alias(host))
        .agg(F.collect_set("token").alias("_template"))
    )


def extract_main_text(
    pages: DataFrame, url: str = "url", page_html: str = "html", keep=None
) -> DataFrame:
    """Add ``text``, the main text of every page; empty for a page without any or with null html.

    Pages with a null or unusual url are read without a template.
    """
    kept = list(pages.columns if keep is None else keep)
    host = F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][^:/]*://([^/?#]+)", 1))
    hosted = pages.select(
        *(pages[c] for c in dict.fromkeys([*kept, page_html])),
        F.nullif(host, F.lit("")).alias("_host"),
    )
    templates = broadcast_if_bounded(host_templates(hosted, "_host", page_html))

    def compute():
        return lambda texts, template: [
            [main_text(t, set(known or ())) for t, known in zip(texts, template, strict=True)]
        ]

    templated = hosted.join(templates, "_host", "left")
    return with_computed(templated, page_html, [("text", "string")], compute, kept, ["_template"])

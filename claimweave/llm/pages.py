"""The main text of web pages, without the templates of their sites.

A page's text is cut into elements. Elements that never belong to an article
(menus, footers, forms, adverts and the like, by tag, role or class) go
first. Sites also repeat elements that nothing marks: every element's
subtree is hashed, the pages that hold it are counted per host, and a
subtree found on most pages of a host is deleted from all of them. Lines
that articles merely have in common stay.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.common import read, saved

MIN_PAGES = 10
MIN_SHARE = 0.5

_RAW = "script style textarea title"  # hold text only, to the end of the page if need be
_HIDDEN = set("noscript template svg iframe select button object".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + _RAW.replace(" ", "|") + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attrs>(?>=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.I | re.S)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time u var wbr".split())
_ASIDE = set("nav footer aside form menu dialog".split())
_MAIN = {"article", "main"}
_MARKS = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Names in a class, id or role that mark an element as no part of an article.
_MARKED = set("ad ads advert advertisement adverts banner sponsored sponsor promo cookie cookies consent notice notices newsletter "
              "subscribe comment comments respond replies disqus sidebar menu nav navbar navigation breadcrumb breadcrumbs share "
              "sharing social related recommended popup modal footer complementary contentinfo search login signup "
              "ad-banner ad-container ad-slot cookie-banner cookie-notice cookie-consent comment-list comment-form comments-area "
              "site-footer page-footer main-menu main-nav main-navigation site-navigation nav-menu related-posts related-articles "
              "share-buttons social-links social-share newsletter-signup search-form sidebar-left sidebar-right left-sidebar "
              "right-sidebar".split())
# What the start of an element closes when its own end tag was left out.
_CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


def _is_marked(attrs: str) -> bool:
    return any(not _MARKED.isdisjoint("".join(found).lower().replace("_", "-").split()) for found in _MARKS.findall(attrs))


def _ended(tokens: list[re.Match]) -> set[int]:
    """Where the hidden elements start that have an end tag; one without would hide the rest of the page."""
    started: dict[str, list[int]] = {tag: [] for tag in _HIDDEN}
    found = set()
    for token in tokens:
        starts = started.get((token["tag"] or "").lower())
        if starts is not None:
            if not token["close"]:
                starts.append(token.start())
            elif starts:
                found.add(starts.pop())
    return found


def elements(page: str, all_articles: bool = False, wrapped: bool = False) -> tuple[list[str], list[tuple[int, int, bool]]]:
    """The text pieces of a page, and its elements as ``(first piece, end, is main)``.

    Pieces of elements that never hold article text are left out. Block
    elements and line breaks put a space between pieces. When the page has a
    main element, only what such elements hold is article text.

    A ``main`` element is never left out. An ``article`` within an element
    that is left out (a comment, say) is so too, unless no other main element
    has text: then its surroundings were a mere wrapper (``all_articles``).
    Likewise, when a page without a main element has no text but in elements
    left out for their class, id or role, the outermost of these count as
    wrappers (``wrapped``).
    """
    pieces: list[str] = []
    spans: list[tuple[int, int, bool]] = []
    path: list[tuple[str, int, bool]] = []  # tag, first piece, whether its text is left out
    tokens = [*_TOKEN.finditer(page)]
    ended = _ended(tokens)
    lost = False  # whether an article was left out
    marks = mains = 0  # elements left out by their marks, and main elements
    spared = None  # depth of the wrapper that is kept despite its marks
    at = 0

    def close(to: int) -> None:
        while len(path) > to:
            tag, first, hidden = path.pop()
            if not hidden and first < len(pieces):
                spans.append((first, len(pieces), tag in _MAIN))

    for token in [*tokens, None]:
        end = token.start() if token else len(page)
        if end > at and not (path and path[-1][2]):
            pieces.append(html.unescape(page[at:end]))
        if token is None:
            break
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        hidden = bool(path) and path[-1][2]
        if tag not in _INLINE and not hidden:
            pieces.append(" ")
        if token["close"]:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth][0] == tag:
                    close(depth)
                    break
        elif tag not in _VOID:
            if tag in _CLOSES:
                for depth in range(len(path) - 1, -1, -1):
                    if path[depth][0] in _CLOSES[tag]:
                        close(depth)
                        break
                    if path[depth][0] not in _INLINE:
                        break
            hidden = bool(path) and path[-1][2]
            inside = any(t in _MAIN for t, _, _ in path)
            out = tag in _ASIDE or token.start() in ended or (tag == "header" and not inside)
            if not out and not hidden and "=" in token["attrs"] and tag not in ("html", "body") and _is_marked(token["attrs"]):
                marks += 1
                if wrapped and (spared is None or spared >= len(path)):
                    spared = len(path)
                else:
                    out = True
            mains += tag in _MAIN
            if tag == "main" or (tag == "article" and all_articles):
                hidden = out = False
            lost |= tag == "article" and (hidden or out)
            path.append((tag, len(pieces), hidden or out))
    close(0)
    if lost and not any(main and _plain(pieces[a:b]) for a, b, main in spans):
        return elements(page, all_articles=True)
    if marks and not mains and not wrapped and not _plain(pieces):
        return elements(page, wrapped=True)
    return pieces, spans


def _plain(pieces: list[str]) -> str:
    return " ".join("".join(pieces).split())


def subtrees(page: str | None) -> tuple[int, list[int]]:
    """A hash of the page's text, and the distinct hashes of its elements' texts."""
    pieces, spans = elements(page or "")
    texts = {_plain(pieces[a:b]) for a, b, main in spans if not main} - {""}
    signed = lambda t: xxhash.xxh64_intdigest(t.encode("utf-8", "replace")) - (1 << 63)
    return signed(_plain(pieces)), sorted(map(signed, texts))


def main_text(page: str | None, templates: frozenset[int] = frozenset()) -> str:
    """The article text of a page without the subtrees whose hashes are ``templates``."""
    pieces, spans = elements(page or "")
    mains = [(a, b) for a, b, main in spans if main]
    keep = [not mains] * len(pieces)
    for a, b in mains:
        keep[a:b] = [True] * (b - a)
    if templates:
        for a, b, main in spans:
            text = "" if main else _plain(pieces[a:b])
            if text and xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63) in templates:
                keep[a:b] = [False] * (b - a)
    return _plain([p if k else " " for p, k in zip(pieces, keep)])


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``host, templates``: hashes of the subtrees found on most pages of a host.

    Pages with the same text count once, so copies of one article do not
    make it a template. A host has at most ``1 / min_share`` times as many
    templates as its average page has elements.
    """

    @F.pandas_udf("page long, parts array<long>")
    def of(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([subtrees(p) for p in batch], columns=["page", "parts"])

    found = saved(pages.select("host", of("html").alias("s")).select("host", "s.*").groupBy("host", "page").agg(
        F.any_value("parts").alias("parts")), "subtrees")
    sizes = found.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    counts = found.select("host", F.explode("parts").alias("part")).groupBy("host", "part").agg(F.count("*").alias("n"))
    return saved(counts.where(F.col("n") >= min_pages).join(sizes, "host").where(F.col("n") >= min_share * F.col("pages"))
                 .groupBy("host").agg(F.collect_list("part").alias("templates")), "site-templates")


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with a last column ``main_text`` (an own one is replaced).

    A null page is an empty one; a page without text gets an empty string.
    Pages with a null url, or one without a host, form one site. Rows are
    kept one for one.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    sites = site_templates(pages.select(host.alias("host"), F.col(html_col).alias("html")))

    @F.pandas_udf("string")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, templates in batches:
            yield pd.Series([main_text(h, frozenset() if t is None else frozenset(t.tolist()))
                             for h, t in zip(htmls, templates)], dtype=object)

    columns = [c for c in pages.columns if c != "main_text"]
    joined = pages.select(F.struct(*columns).alias("row"), host.alias("host")).join(sites, "host", "left")
    return joined.select(*[F.col("row")[c].alias(c) for c in columns], of(F.col("row")[html_col], F.col("templates")).alias("main_text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    found = extract(read(spark, root, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))

"""Main text of web pages, by two passes of block rules.

A page is cut into text blocks. Navigation, forms, hidden parts and the like go at once. A class,
id or role that names adverts, comments or a sidebar may also stand on a wrapper around the
article, so such parts go only if what they hold does not speak for them. The first pass then judges
the rest by length, link density and stop-word density; short blocks stay undecided. The second pass
gives each undecided block the label of its nearest decided neighbour in the same part of the page.

Stop words are known for a few languages only. Pages that have next to none of them are judged by
length and links alone, and so are long blocks inside an article, such as tables and listings.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.quality_rules import STOP_WORDS
from trendlake.sources.lake import read_table

#: A block this long is judged on its own; a shorter one may follow its neighbours.
LONG_CHARS = 80
LINK_DENSITY = 0.5
STOP_DENSITY = 0.05
#: A page with a smaller share of stop words is taken to be in a language without a list.
LISTED_DENSITY = 0.02

_STOP = frozenset(STOP_WORDS)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|object|canvas|select|textarea|button|title|datalist|audio|video)\b"
    r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_HINTS = re.compile(r"(?:^|\s)(class|id|role|style|aria-hidden|hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_CHROME_TAGS = frozenset("nav footer aside form fieldset menu dialog head search".split())
_CHROME_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar header masthead footer cookie cookies consent gdpr notice alert popup modal "
    "newsletter subscribe subscription signup login share sharing social related recommended comment comments disqus respond "
    "reply replies discussion widget toolbar pagination pager skip search complementary contentinfo dialog alertdialog".split()
)
_OPTIONAL = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_LIST_ENDS = frozenset("ul ol dl table menu".split())


@dataclass
class _Block:
    part: int
    text: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    named: int = 0
    article: bool = False
    #: Whether it is a paragraph, where links are part of what the author writes.
    paragraph: bool = False


@dataclass
class _Named:
    """An element whose class, id or role has a word for something beside the article."""

    parent: int
    #: Whether a name begins with such a word, as "sidebar-left" does and "has-sidebar" does not.
    begins: bool = False
    #: Whether its names hold other words too.
    mixed: bool = False
    main: bool = False
    article: bool = False
    chars: int = 0
    linked: int = 0
    words: int = 0
    stop: int = 0


def _is_chrome(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's tag, or its being hidden, rules it out as part of the article."""
    if tag in _CHROME_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for name, value in _HINTS.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
    return False


def _name(tag: str, attributes: str, in_article: bool, parent: int) -> _Named | None:
    """What an element's class, id and role say, if they have a word for something else."""
    # An article's own header holds its heading.
    if not attributes or tag in ("html", "body", "main") or (in_article and tag in ("header", "h1")):
        return None
    values = [v.strip("\"'").lower() for n, v in _HINTS.findall(attributes) if n.lower() in ("class", "id", "role")]
    names = [[w for w in re.split(r"[^a-z]+", n) if w] for v in values for n in v.split()]
    if not any(_CHROME_WORDS.intersection(n) for n in names):
        return None
    return _Named(parent, any(n and n[0] in _CHROME_WORDS for n in names), any(not _CHROME_WORDS.issuperset(n) for n in names))


def _blocks(page: str) -> tuple[list[_Block], list[_Named]]:
    """The page's text blocks in order, without parts that their tags rule out, and named parts."""
    found: list[_Block] = []
    # The first stands for the page itself.
    parts = [_Named(0)]
    # Open elements: tag, whether it begins a dropped part, whether it begins an article, and the
    # named part around it.
    stack: list[tuple[str, bool, bool, int]] = []
    dropped = articles = links = part = named = 0
    block = _Block(part)

    def close(count: int) -> None:
        nonlocal dropped, articles, part, named
        for _ in range(count):
            _, chrome, article, named = stack.pop()
            dropped -= chrome
            articles -= article
            part += article

    def end_block() -> None:
        nonlocal block
        if block.text:
            found.append(block)
        block = _Block(part, named=named, article=articles > 0)

    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at and not dropped:
            piece = page[at : m.start()]
            block.text.append(piece)
            if links:
                block.linked.append(piece)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            block.text.append(" ")
            continue
        if tag == "a":
            links = 0 if m[2] else 1
            continue
        if tag not in _BLOCKS:
            continue
        links = 0
        if m[2]:
            for depth, (name, *_) in enumerate(reversed(stack), 1):
                if name == tag:
                    end_block()
                    close(depth)
                    break
                if name in ("article", "main"):
                    break
            end_block()
            continue
        end_block()
        if tag in _VOID:
            continue
        # Elements whose end tag may be left out end here.
        if stack and stack[-1][0] == "p":
            close(1)
        ends = _OPTIONAL.get(tag)
        if ends:
            for depth, (name, *_) in enumerate(reversed(stack), 1):
                if name in ends:
                    close(depth)
                    break
                if name in _LIST_ENDS or name in ("div", "section"):
                    break
        if tag in ("head", "body") or tag == "main" or (tag == "article" and not articles):
            # These never lie inside navigation or a head; such a part was left open, or is a
            # form around the whole page.
            while stack and dropped and (stack[-1][0] in _CHROME_TAGS or stack[-1][0] in ("ul", "li", "header")):
                close(1)
        chrome = _is_chrome(tag, m[4], articles > 0)
        around = named
        own = None if chrome or dropped else _name(tag, m[4], articles > 0, named)
        if own:
            parts.append(own)
            named = len(parts) - 1
        article = tag in ("article", "main") and not chrome and not (own and own.begins)
        if article and not dropped:
            parts[named].article = True
            parts[named].main |= tag == "main"
        part += article
        dropped += chrome
        articles += article
        stack.append((tag, chrome, article, around))
        block = _Block(part, named=named, article=articles > 0, paragraph=tag == "p")
    if at < len(page) and not dropped:
        block.text.append(page[at:])
        if links:
            block.linked.append(page[at:])
    end_block()
    return found, parts


def _squeeze(pieces: list[str]) -> str:
    return " ".join(html.unescape("".join(pieces)).split())


def _stop_words(words: list[str]) -> int:
    return sum(w.strip(".,;:!?\"'()%$&*#") in _STOP for w in words)


def _judge(chars: int, linked: int, words: int, stop: int, listed: bool) -> bool | None:
    """True for main text, False for boilerplate, None if there is too little text to tell."""
    if linked > LINK_DENSITY * chars:
        return False
    if chars < LONG_CHARS:
        return None
    return not listed or stop >= STOP_DENSITY * words


def _label(block: _Block, text: str, linked: str, listed: bool) -> bool | None:
    """The first pass's label of one block."""
    links = 0 if block.article and block.paragraph else len(linked)
    if block.article or not listed or len(text) < LONG_CHARS:
        return _judge(len(text), links, 0, 0, False)
    words = text.lower().split()
    return _judge(len(text), links, len(words), _stop_words(words), True)


def _without_named(
    blocks: list[tuple[_Block, str, str]], parts: list[_Named], listed: bool
) -> list[tuple[_Block, str, str]]:
    """The blocks outside those named parts that are not the article or around it.

    A part stays if it holds the main element or the page's only articles. Otherwise one whose
    name begins with a word for something else goes, and one that only mentions such a word goes
    if its text as a whole is not main text. If no main text is left, parts with other names
    besides come back.
    """
    if len(parts) == 1:
        return blocks
    for block, text, linked in blocks:
        if block.named:
            p, words = parts[block.named], text.lower().split()
            p.chars, p.linked = p.chars + len(text), p.linked + len(linked)
            p.words, p.stop = p.words + len(words), p.stop + _stop_words(words)
    inside = [False]
    for p in parts[1:]:
        inside.append(p.begins or inside[p.parent])
    outside = any(p.article and not i for p, i in zip(parts, inside, strict=True))
    for p in reversed(parts[1:]):
        above = parts[p.parent]
        above.main, above.article = above.main or p.main, above.article or p.article
        above.chars, above.linked = above.chars + p.chars, above.linked + p.linked
        above.words, above.stop = above.words + p.words, above.stop + p.stop

    left = blocks
    for strict in (True, False):
        gone = [False]
        for p in parts[1:]:
            good = _judge(p.chars, p.linked, p.words, p.stop, listed) is True
            if p.begins:
                stays = p.main or (p.article and not outside) or (not strict and p.mixed and good)
            else:
                stays = p.article or good
            gone.append(gone[p.parent] or not stays)
        kept = [b for b in blocks if not gone[b[0].named]]
        if strict or len(kept) > len(left):
            left = kept
        if any(_label(*b, listed) for b in left):
            break
    return left


def main_text(page: str | None) -> str:
    """The article text of a page: its blocks joined by line feeds, or an empty string.

    Character references are decoded and white space inside a block becomes one space. A part
    of the page with no decided block is kept, as nothing speaks against it.
    """
    if not page:
        return ""
    found, parts = _blocks(page)
    texts = [(b, t, _squeeze(b.linked)) for b in found if (t := _squeeze(b.text))]
    words = " ".join(t for _, t, _ in texts).lower().split()
    listed = _stop_words(words) >= LISTED_DENSITY * len(words)
    blocks = _without_named(texts, parts, listed)
    labels = [_label(*b, listed) for b in blocks]
    n = len(blocks)
    near: list[tuple[int, bool] | None] = [None] * n
    for order in (range(n), range(n - 1, -1, -1)):
        last = None
        for i in order:
            if labels[i] is not None:
                last = i
            elif last is not None and blocks[last][0].part == blocks[i][0].part:
                # At equal distance, main text wins.
                here = (abs(i - last), not labels[last])
                near[i] = min(near[i], here) if near[i] else here
    kept = [
        t
        for i, (_, t, _) in enumerate(blocks)
        if (labels[i] if labels[i] is not None else not near[i][1] if near[i] else True)
    ]
    return "\n".join(kept)


@F.pandas_udf(T.StringType())
def extract(pages: pd.Series) -> pd.Series:
    """Main text of each page in a column of HTML."""
    return pages.map(main_text, na_action=None).astype(object)


def with_main_text(pages: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """Add each page's main text; null and empty pages give an empty string."""
    return pages.withColumn(into, extract(F.col(html_column)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    pages = with_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("bigint"))

"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element stands on lines of its own. The text
lengths of a few lines in a row are summed; where the sums surge from nothing the main
text begins, where they dive back to nothing it ends. Parts that markup names as
navigation, notices, forms, adverts or comments have no length. Article elements are a
hint: the lines of each have a distribution of their own.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.session import read_table

#: Lines summed at each place of the distribution.
WINDOW = 4
#: A stretch of text counts from this share of the longest one on.
LEAST_SHARE = 0.3
#: A shorter one counts if fewer blank lines part it from one that does; twice as many in an article.
NEAR = 5

_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|title|select|textarea|button)"
    r"\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>",
    re.I | re.S,
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NOISE = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global)[_-])?(?:(?:ads?|adverts?|advertisement|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal"
    r"|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|complementary|contentinfo|search|comments?|respon[ds]\w*"
    r"|replies|disqus|share|sharing|social|related|recommend\w*|newsletter|subscribe|signup|login|pagination|pager)"
    r"(?:[_-](?=.)|$))+(?:(?:area|list|box|bar|block|container|wrapper|section|inner|links?|buttons?|left|right|top|bottom|\d+)(?:[_-](?=.)|$))*",
    re.I,
)
#: Comments and adverts, wherever their name stands in a class name that is no mere setting.
_FOREIGN = re.compile(
    r"(?!(?:no|has|with|without|show|hide|allow|enable|disable)[_-])(?:.*[_-])?"
    r"(?:comments?|commentlist|disqus|ads?|adverts?|advertisements?|advertising|adsense|sponsored)"
    r"(?:[_-](?!(?:open|closed|enabled|disabled|on|off|none|free)$).*)?",
    re.I,
)
_DROPPED = frozenset("nav footer aside menu dialog".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = frozenset(("article", "main"))
#: Elements that the next block of the same kind ends.
_OPEN_ENDED = frozenset("p li dt dd tr td th option".split())


def _is_noise(name: str, attributes: str) -> bool:
    if name in ("body", "html", "main"):
        return False
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).split()
    return name == "form" or any(_NOISE.fullmatch(n) or _FOREIGN.fullmatch(n) for n in names)


def page_lines(html: str) -> list[tuple[str, tuple[int, ...]]]:
    """The lines of a page, each with the article and main elements it lies in.

    A part that only its name or a form tag marks as noise stays if it holds an article
    or, with no article text beside it, most of the page's text.
    """
    pieces: list[tuple[str | None, tuple[int, ...], tuple[int, ...]]] = []  # None ends a line
    stack: list[tuple[str, tuple]] = []  # open elements, and what held before each
    hidden, named, marked, at, before = False, (), (), 0, None
    holders: set[int] = set()
    html = _HIDDEN.sub(" ", html)
    for tag in _TAG.finditer(html):
        closing, name = tag[1] == "/", tag[2].lower()
        if not hidden:
            text = html[at : tag.start()]
            pieces.append((text, named, marked))
            if text.strip():
                before = None
            if name == "br":
                pieces.append((" ", named, marked))
            elif name not in _INLINE:
                # However deep the nesting, tags that all open or all close end one line.
                if before != (closing, marked):
                    pieces.append((None, named, marked))
                before = closing, marked
        at = tag.end()
        if name in _VOID:
            continue
        if not closing:
            if name in _OPEN_ENDED and stack and stack[-1][0] == name:
                hidden, named, marked = stack.pop()[1]
            stack.append((name, (hidden, named, marked)))
            if name in _DROPPED or (name == "header" and not marked):
                hidden = True
            elif (marked or name not in _MAIN) and _is_noise(name, tag[3]):
                named += (at,)
            if name in _MAIN and not hidden:
                if not marked:
                    holders.update(named)
                marked += (at,)
        elif any(name == open_[0] for open_ in stack):
            while stack:
                last, (hidden, named, marked) = stack.pop()
                if last == name:
                    break
    if not hidden:
        pieces += [(html[at:], named, marked), (None, named, marked)]
    sizes: Counter[int] = Counter()
    articles: Counter[int] = Counter()
    for text, inside, around in pieces:
        for part in (0, *inside):
            sizes[part] += len((text or "").strip())
            articles[part] += len((text or "").strip()) if around else 0
    dropped = {
        part
        for part, size in sizes.items()
        if part and part not in holders and (2 * size <= sizes[0] or articles[part] < articles[0])
    }
    lines, parts = [], []
    for text, inside, around in pieces:
        if not dropped.isdisjoint(inside):
            continue
        if text is not None:
            parts.append(text)
            continue
        lines.append((" ".join(unescape("".join(parts)).split()), around))
        parts.clear()
    return lines


def _stretches(lengths: list[int]) -> list[tuple[int, int]]:
    """Where the sums of ``WINDOW`` lines surge from nothing and dive back."""
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]
    found: list[tuple[int, int]] = []
    surge = None
    for i, total in enumerate([*sums, 0]):
        if total and surge is None:
            surge = i
        elif not total and surge is not None:
            found.append((surge, i))
            surge = None
    return found


def main_text(html: str | None) -> str:
    """The text between surges and dives of the page's line-block distribution."""
    lines = page_lines(html or "")
    own: dict[tuple[int, ...], list[int]] = defaultdict(list)
    for i, (_, around) in enumerate(lines):
        own[around].append(i)
    found = []
    for around, rows in own.items():
        lengths = [len(lines[i][0]) for i in rows]
        found.append((around, rows, [(a, b, sum(lengths[a:b])) for a, b in _stretches(lengths)]))
    longest, main = max(((size, around) for around, _, parts in found for *_, size in parts), default=(0, ()))
    kept: list[int] = []
    for around, rows, parts in found:
        # What stands around the main article in the same marked element, such as a heading, belongs to it.
        holds_main = bool(around) and around != main and main[: len(around)] == around
        good = [holds_main or size >= LEAST_SHARE * longest for *_, size in parts]
        near = NEAR * (2 if around else 1)
        for order in (range(1, len(parts)), range(len(parts) - 1, 0, -1)):
            for i in order:
                if parts[i][0] + WINDOW - 1 - parts[i - 1][1] < near:
                    good[i - 1] = good[i] = good[i - 1] or good[i]
        kept += [i for (a, b, _), keep in zip(parts, good) if keep for i in rows[a:b]]
    return " ".join(lines[i][0] for i in sorted(kept) if lines[i][0])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Returns
    ``page_id``, ``url``, ``text`` (blocks joined by one space) and ``n_chars`` (its
    code points). A page that is null, empty or has no text outside menus and the like
    gives an empty text. Stretches of text much shorter than the longest one are left out
    unless they lie next to one that stays.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id bigint, url string, text string, n_chars bigint"
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))

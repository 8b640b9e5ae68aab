"""The main text of web pages, as the best-scoring contiguous region of a page."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailframes.llm.tables import read_table

# Elements that never hold an article's text.
SKIPPED = frozenset("""script style noscript template svg math iframe object head title nav footer aside button
select textarea dialog menu canvas audio video""".split())
# Names of classes, ids and roles for the same kind of content; also as in "ad-slot" or "site-menu".
SKIPPED_NAMES = """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comments comment complementary consent
contentinfo cookie cookies footer menu modal nav navbar navigation newsletter notice popup promo related search share
sidebar skip social sponsor sponsored subscribe toolbar widget disqus respond""".split()
# Those that name texts by others, which can be longer than the article.
BY_OTHERS = frozenset("""ad ads advert advertisement adverts comment comments disqus promo related respond sponsor
sponsored""".split())
RAW = frozenset("script style noscript template svg iframe textarea title".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr picture source""".split())
SPACING = frozenset("br td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ROOTS = frozenset("html body main article".split())
# Elements that end where one of these starts beside them.
IMPLIED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
NESTED = 10  # framing elements opened one inside the other before all others are opened too

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
                       |<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^"'>]|"[^"]*"|'[^']*')*+)(?:>|\Z)
                       |<[a-zA-Z/][^>]*(?:>|\Z)""", re.VERBOSE | re.DOTALL)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=\s|$|=)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""",
                    re.IGNORECASE)
SKIPPED_NAME = re.compile(rf"(?:{'|'.join(SKIPPED_NAMES)})(?:[-_].*)?|(?!(?:.*[-_])?(?:has|no|with|without)[-_]).*[-_](?:{'|'.join(SKIPPED_NAMES)})",
                          re.IGNORECASE)

# Pages whose article stands between <content> marks; they weigh the block tags. All texts are invented.
LABELLED_PAGES = (
    """<body><header><div>Daily Notes</div><ul><li>Home</li><li>World</li></ul></header><div><div>Log in</div></div>
    <main><content><h1>A quiet harbour</h1><p>The boats came in early.</p><p>Nobody spoke.</p><ul><li>nets</li><li>ropes</li>
    </ul><blockquote><p>We wait.</p></blockquote><p>Then it rained.</p></content></main><section><h2>More</h2><ul><li>Tides</li>
    <li>Winds</li></ul></section><div>All rights reserved</div></body>""",
    """<body><table><tr><td>Start</td></tr><tr><td>Archive</td></tr></table><div><content><h2>On bread</h2><div>Flour, water
    and salt.</div><div>Knead it well.</div><table><tr><td>Flour</td><td>500 g</td></tr></table><h3>Baking</h3><p>Forty
    minutes.</p><pre>220 C</pre><ol><li>Cool it</li></ol></content></div><div><div>Tags</div><div>Contact</div></div></body>""",
    """<body><section><div>Shop</div><div>Basket</div></section><article><content><h1>Lamp</h1><p>It gives a warm light.</p>
    <figure><figcaption>The lamp at night</figcaption></figure><section><h2>Care</h2><p>Wipe it dry.</p><dl><dt>Height</dt>
    <dd>40 cm</dd></dl></section><hr><p>Made by hand.</p></content></article><section><div>Reviews</div><div>Help</div></section></body>""",
)
MOST = 1000.0


@lru_cache(maxsize=1)
def tag_costs() -> dict[str, float]:
    """What passing a block tag costs, in words, learned from the labelled pages.

    It is the tag's count outside articles for each one inside, up to ``MOST``:
    next to nothing for paragraphs, the most for tags that only frame an article.
    """
    inside, outside, here = {}, {}, False
    for page in LABELLED_PAGES:
        for m in TOKEN.finditer(page):
            name = m["close"] + m["name"]
            if m["name"] == "content":
                here = not m["close"]
            elif m["name"] not in INLINE | SPACING:
                counts = inside if here else outside
                counts[name] = counts.get(name, 0) + 1
    return {t: min(MOST, 0.05 * outside.get(t, 0) / inside[t] if t in inside else MOST) for t in inside | outside}


def telling_names(name: str, attributes: str) -> list[str]:
    """The classes, ids and roles of an element that name content beside the article."""
    if not attributes or name in ROOTS:
        return []
    return [word for found in NAMED.findall(attributes) for word in "".join(found).split() if SKIPPED_NAME.fullmatch(word)]


def is_skipped(name: str, attributes: str) -> bool:
    """Whether an element never holds an article's text."""
    return name in SKIPPED or bool(attributes and name not in ROOTS and HIDDEN.search(attributes)) or any(
        not BY_OTHERS.isdisjoint(re.split("[-_]", word.lower())) for word in telling_names(name, attributes))


def is_frame(name: str, attributes: str) -> bool:
    """Whether an element seldom holds an article's text: a form, or one with a telling name."""
    return name == "form" or bool(telling_names(name, attributes))


class OpenElements:
    """The open elements of a page, which also end where their parent does or where an end tag is implied."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.times: Counter[str] = Counter()

    def cut(self, size: int) -> None:
        while len(self.names) > size:
            self.times[self.names.pop()] -= 1

    def end_implied(self, name: str) -> None:
        """End what a start tag ``name`` ends: a paragraph before a block, an item before the next one."""
        ended = IMPLIED.get(name, frozenset()) | (frozenset() if name in INLINE | SPACING - {"td", "th"} else {"p"})
        for at in range(len(self.names) - 1, -1, -1):
            if self.names[at] in ended:
                self.cut(at)
            elif self.names[at] not in INLINE and self.names[at] != "p":
                break

    def start(self, name: str) -> None:
        self.names.append(name)
        self.times[name] += 1

    def end(self, name: str) -> None:
        """End the innermost element ``name``; an inline one ends no block that is open inside it."""
        if not self.times[name]:
            return
        at = len(self.names) - 1
        while self.names[at] != name:
            if name in INLINE and self.names[at] not in INLINE:
                return
            at -= 1
        self.cut(at)


def blocks(page: str) -> list[tuple[float, str]]:
    """A page as (cost of the tags before, text) per block, without skipped elements.

    Framing elements are skipped too, except one that holds most of the page's words.
    """
    opened: set[int] = set()
    while True:
        out, frames = read_blocks(page, opened)
        words = sum(text.count(" ") + 1 for _, text in out) + sum(frames.values())
        most = max(frames, key=frames.get, default=None)
        if most is None or 2 * frames[most] <= words:
            return out
        opened.add(most)


def read_blocks(page: str, opened: set[int]) -> tuple[list[tuple[float, str]], dict[int, int]]:
    """The blocks of a page, and the words of each skipped framing element by its place; those ``opened`` are read."""
    costs, out, parts, cost = tag_costs(), [], [], 0.0
    elements, frames = OpenElements(), {}
    skipping, frame, in_article, at = None, None, 0, 0  # skipping: how many elements are open around a skipped one

    def text_until(end: int) -> None:
        if end > at:
            if skipping is None:
                parts.append(page[at:end])
            elif frame is not None:
                frames[frame] += len(page[at:end].split())

    def close_block() -> None:
        nonlocal cost
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append((cost, text))
            cost = 0.0

    scan = TOKEN.search(page)
    while scan:
        text_until(scan.start())
        at = scan.end()
        name = (scan["name"] or "").lower()
        closing = bool(scan["close"])
        if name:
            own_end = False
            if closing:
                own_end = skipping is not None and len(elements.names) > skipping and elements.names[skipping] == name
                elements.end(name)
            else:
                elements.end_implied(name)
            if skipping is not None and len(elements.names) <= skipping:
                own_end = own_end and len(elements.names) == skipping
                skipping, frame = None, None
            else:
                own_end = False
            inside = skipping is not None
            if not inside and not own_end:
                in_article += (name in ("article", "main")) * (-1 if closing else 1)
            if not closing and name in RAW:  # their content is not markup: go to the closing tag
                if not inside:
                    close_block()
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            elif not closing and name not in VOID:
                framing = not inside and is_frame(name, scan["attributes"]) and len(opened) < NESTED
                if not inside and (is_skipped(name, scan["attributes"]) or name == "header" and in_article <= 0
                                   or framing and scan.start() not in opened):
                    close_block()
                    skipping = len(elements.names)
                    if framing and not is_skipped(name, scan["attributes"]):
                        frame = scan.start()
                        frames[frame] = 0
                    inside = True
                elif framing:
                    close_block()
                    cost += MOST
                elements.start(name)
            if inside or own_end:
                pass
            elif name in SPACING:
                parts.append(" ")
            elif name not in INLINE and name not in RAW:
                close_block()
                cost += costs.get("/" * closing + name, 0.05)
        scan = TOKEN.search(page, at)
    text_until(len(page))
    close_block()
    return out, frames


def main_text(page: str | None) -> str:
    """The blocks of the contiguous region with the highest score, joined by blank lines.

    Every word scores 1 and every block tag minus its cost; one linear scan
    finds the region.  A page without text, or null, gives an empty text.
    """
    found = blocks(page or "")
    best, region, score, start = 0.0, (0, 0), 0.0, 0
    for i, (cost, text) in enumerate(found):
        if score - cost <= 0:
            score, start = 0.0, i
        else:
            score -= cost
        score += text.count(" ") + 1
        if score > best:
            best, region = score, (start, i + 1)
    return "\n\n".join(text for _, text in found[region[0]:region[1]])


def extract_text(df: DataFrame, page: str = "html", into: str = "text") -> DataFrame:
    """``df`` with the main text of each whole page; all rows and columns stay, one named ``into`` is replaced."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)
    return df.withColumn(into, texts(F.col(page).cast("string")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

"""Main text of web pages as the best-scoring stretch of their markup.

A page is a sequence of tags and text runs.  Each word scores positive and each
tag by its kind, mostly negative; one linear scan finds the contiguous stretch
with the largest sum.  The weights are learned from pages that mark their own
article (``<article>`` or ``<main>``): whenever the best stretch differs from
the marked one, the tags and words in which they differ are corrected.

Inside the stretch, elements that never hold article text (menus, forms,
scripts) or whose whole name says advert, notice or comments are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.sources.tables import table_path

#: Pages that the weights are learned from, at most about this many.
TRAINING_PAGES = 1_500
ROUNDS = 8

#: Elements without article text.
ASIDE = frozenset("nav header footer aside form button select dialog menu iframe object svg canvas audio video template".split())
#: Names in class, id or role that set an element apart from the article.
NOT_ARTICLE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside menu nav navbar "
    "navigation breadcrumb breadcrumbs header footer cookie cookies consent notice notices alert popup modal newsletter "
    "subscribe social share sharing related recommended comment comments replies respond disqus pagination "
    "complementary contentinfo search".split())
#: Endings that say only that such a name is a container: ``ad-box`` is an advert, ``search-tips`` is not a search form.
CONTAINERS = frozenset("area bar block box container content form inner item items links list outer panel section slot "
                       "thread unit widget wrap wrapper".split())
#: Tags that do not end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details dialog div dl dt dd fieldset figcaption figure footer form "
                           "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split())
#: Open elements that end where an element of the given name starts.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
            "tr": ("td", "th", "tr"), "option": ("option",)}

# Every part takes what it can and never gives it back, so that reading takes one pass over any page.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]++)?+)*+(?:>|\Z)"""
_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|textarea|title)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|</?[A-Za-z]{_ATTRIBUTES}|<[!?/][^>]*+(?:>|\Z)|[^<]++|<", re.S | re.I)
_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)")
_NAMES = re.compile(r"""(?i)[\s"'/](?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")

Item = tuple[str, str, int]


def _names_aside(tag: str) -> bool:
    """Whether a tag's class, id or role names something that is no article text."""
    for found in _NAMES.findall(tag):
        for name in "".join(found).lower().split():
            first, *rest = re.split(r"[-_]+", name)
            if first in NOT_ARTICLE and all(x in CONTAINERS or x in NOT_ARTICLE or x.isdigit() for x in rest):
                return True
    return False


class _OpenElements:
    """Open elements of a page, closed where HTML closes them, and whether one of them is no article text.

    Inline elements count only within one of their own name that is set apart.
    """

    def __init__(self) -> None:
        self.names: list[str] = []
        self.count: Counter = Counter()
        self.aside: int | None = None

    def _close_down_to(self, name: str) -> None:
        while True:
            last = self.names.pop()
            self.count[last] -= 1
            if self.aside == len(self.names):
                self.aside = None
            if last == name:
                return

    def start(self, name: str, tag: str) -> None:
        if name in ENDS_PARAGRAPH and self.count["p"]:
            above = len(self.names) - 1
            while self.names[above] in INLINE:
                above -= 1
            if self.names[above] == "p":
                self._close_down_to("p")
        while self.names and self.names[-1] in ENDED_BY.get(name, ()):
            self._close_down_to(self.names[-1])
        if name in VOID:
            return
        opens = self.aside is None and name not in ("html", "body", "article", "main") and (name in ASIDE or _names_aside(tag))
        if opens:
            self.aside = len(self.names)
        if opens or name not in INLINE or (self.aside is not None and self.names[self.aside] == name):
            self.names.append(name)
            self.count[name] += 1

    def end(self, name: str) -> None:
        if self.count[name] and (name not in INLINE or self.names[-1] == name):
            self._close_down_to(name)


def read_page(page: str | None) -> list[Item]:
    """Items (feature, text or tag, words).  The feature of text is ``#word``, or ``#aside`` where no article can be."""
    items: list[Item] = []
    elements = _OpenElements()
    for m in _TOKENS.finditer(page or ""):
        raw = m.group()
        tag = _TAG.match(raw)
        if m.group(1) or raw.startswith(("<!", "<?")) or (raw.startswith("</") and not tag):
            continue
        if not tag:
            text = html.unescape(raw)
            items.append(("#word" if elements.aside is None else "#aside", text, len(text.split())))
            continue
        closes, name = tag.group(1), tag.group(2).lower()
        aside = elements.aside
        if closes:
            elements.end(name)
        else:
            elements.start(name, raw)
        # Tags up to the end of an aside belong to it, but not one that starts the next block or ends an outer one.
        within = aside is not None and (elements.aside is not None or (closes and len(elements.names) == aside))
        items.append(("#tag", "", 0) if within else (closes + name, name, 0))
    return items


def best_stretch(items: list[Item], weights: dict[str, float]) -> tuple[int, int]:
    """Start and end of the stretch with the largest sum of weights; the first of equals."""
    best, start, end, total, since = 0.0, 0, 0, 0.0, 0
    for i, (feature, _, words) in enumerate(items):
        if total <= 0:
            total, since = 0.0, i
        total += weights.get(feature, -1.0) * (words if feature[0] == "#" and feature != "#tag" else 1)
        if total > best:
            best, start, end = total, since, i + 1
    return start, end


def marked_stretch(items: list[Item]) -> tuple[int, int] | None:
    """What a page itself marks as its article: between the first such tag and its last end."""
    for name in ("article", "main"):
        starts = [i for i, x in enumerate(items) if x[0] == name]
        ends = [i for i, x in enumerate(items) if x[0] == "/" + name]
        if starts and ends and ends[-1] > starts[0]:
            return starts[0] + 1, ends[-1]
    return None


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Weights that make the best stretch of each marked page the marked one, as far as they can."""
    weights = {"#word": 1.0, "#aside": -1.0, "#tag": -0.5, "p": 0.5, "/p": 0.0, "br": 0.0, "b": 0.0, "/b": 0.0}
    marked = [(items, span) for items in map(read_page, pages) if (span := marked_stretch(items))]

    def summed(items: list[Item], span: tuple[int, int]) -> Counter:
        return Counter(f for f, _, n in items[slice(*span)] if f[0] != "#")

    for _ in range(ROUNDS):
        wrong = 0
        for items, span in marked:
            found = best_stretch(items, weights)
            wanted, got = summed(items, span), summed(items, found)
            if wanted != got:
                wrong += 1
                words = sum(n for f, _, n in items if f == "#word")
                for feature in wanted.keys() | got.keys():
                    gap = wanted[feature] - got[feature]
                    # One wrong tag has to outweigh the words behind it.
                    weights[feature] = weights.get(feature, -1.0) + (gap > 0) * 0.5 - (gap < 0) * (1.0 + 0.2 * words)
        if not wrong:
            break
    return weights


def text_of(items: list[Item]) -> str:
    """Text of the items: white space inside a block becomes one space, blocks are joined by one space."""
    parts = []
    for feature, text, _ in items:
        if feature == "#word":
            parts.append(text)
        elif feature[0] != "#" and text not in INLINE:
            parts.append(" ")
    return " ".join("".join(parts).split())


def main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", address_col: str = "url") -> DataFrame:
    """One row per page: its id, address, ``text`` and ``n_chars`` (code points).

    Null and empty pages and pages without article text give an empty text.
    Pages of any length are read whole, in one pass.  An empty table gives an
    empty result.
    Without any page that marks its article the weights keep their first
    values.  Rows that repeat an id are extracted each.  Other columns are
    ignored.
    """
    taught = pages.select(F.col(html_col).alias("page")).where(
        F.lower("page").contains("<article") | F.lower("page").contains("<main"))
    share = TRAINING_PAGES / max(1, taught.count())
    if share < 1:
        taught = taught.where(F.pmod(F.xxhash64("page"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # Weights are summed up in the tasks, from samples of bounded size; only they reach the driver.
    learned = (taught.repartition(4).mapInPandas(_learn, "feature string, weight double")
               .groupBy("feature").agg(F.avg("weight").alias("weight")).collect())
    weights = {r.feature: r.weight for r in learned} or learn_weights([])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(2):
                items = read_page(page.as_py())
                texts.append(text_of(items[slice(*best_stretch(items, weights))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[id_col, address_col, "text", "n_chars"])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in (id_col, address_col)}
    return pages.select(id_col, address_col, html_col).mapInArrow(
        extract, f"`{id_col}` {kinds[id_col]}, `{address_col}` {kinds[address_col]}, text string, n_chars long")


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pages = [page for pdf in batches for page in pdf.page]
    if pages:
        yield pd.DataFrame(learn_weights(pages).items(), columns=["feature", "weight"])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return main_text(spark.read.parquet(table_path(root, "pages")))

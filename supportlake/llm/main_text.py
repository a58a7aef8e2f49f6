"""Main text of web pages as the best-scoring run of words.

Words score positive and tags negative; one linear scan finds the contiguous
region with the highest sum. Tag weights are learnt from pages that mark their
main text with an <article> or <main> element. These labels only train the
weights: the scan itself knows no element as the main text.

Menus, adverts and the like stand aside: their text is left out and their tags cost
nothing. They are known by common names and by those that stand beside the marked text. A form, or an element that only its class, id or role puts aside, stays in
if its kind held the main text of other pages, or if it holds most of the page's words
and far more than its kind has where it stands beside the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from supportlake.llm.texts import in_chunks

#: Pages that the tag weights are learnt from, at most, taken in the order of a hash of the page.
TRAINING_PAGES = 2_000
#: Training pages on which a class, id or role must stand beside the main text to be known for it.
LEAST_PAGES = 5
_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|object)\b[^<>]*>.*?"
    r"(?:</(?P=raw)\s*>|\Z)|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-z/!?][^<]*\Z", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that stay inside a line of text; all others end a block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text, wherever they stand.
_ASIDE = frozenset("nav footer aside form button dialog menu head title".split())
#: Words in class, id or role that mark an element as something beside the text, whatever the training pages show.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split())
_MARKED = ("article", "main")
#: Elements that no class, id or role puts aside.
_NEVER_ASIDE = frozenset(("html", "body", *_MARKED))


@dataclass
class Block:
    """Text between two block boundaries: the tags before it, whether it stands aside or in marked main text."""

    tags: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    aside: bool = False
    marked: bool = False

    def joined(self) -> str:
        return " ".join(html.unescape("".join(self.text)).split())


@dataclass
class Tag:
    """A tag with the listed words in its class, id and role."""

    name: str
    closes: bool
    opens: bool
    words: frozenset[str]

    @property
    def kind(self) -> str:
        return "/" * self.closes + self.name + "".join(f".{word}" for word in sorted(self.words))

    @property
    def doubtful(self) -> bool:
        """Whether the element may stand aside, but may as well hold the main text."""
        return self.name == "form" or bool(self.words) and self.name not in _ASIDE | _NEVER_ASIDE


def page_parts(page: str, names: frozenset[str] | None = _ASIDE_NAMES) -> list[tuple[str, Tag | None]]:
    """Texts of a page, each with the tag after it. Scripts, styles and comments are dropped.

    Of the words in class, id and role a tag keeps those among ``names``, or all if that is None.
    """
    parts, place = [], 0
    for part in _PART.finditer(page):
        name, tag = (part["name"] or "").lower(), None
        if name:
            found = " ".join("".join(x) for x in _NAMES.findall(part["rest"])).lower()
            opens = not part["close"] and name not in _VOID and not part["rest"].rstrip().endswith("/")
            words = frozenset(re.split(r"[^a-z0-9]+", found)) - {""}
            tag = Tag(name, bool(part["close"]), opens, words if names is None else names & words)
        parts.append((page[place:part.start()], tag))
        place = part.end()
    return [*parts, (page[place:], None)]


def _words_held(parts: list[tuple[str, Tag | None]], marked: bool = False) -> tuple[dict[int, int], int]:
    """Words in each element by its place, and in the page; with ``marked``, only those in marked main text.

    Words in links, menus and other elements that always stand aside do not count.
    """
    if not any(tag and tag.opens and tag.doubtful for _, tag in parts):
        return {}, 0
    total, stack, held, depth, open_names = 0, [], {}, Counter(), Counter()

    def close() -> str:
        name, place, before, uncounted = stack.pop()
        open_names[name] -= 1
        held[place] = total - before
        depth["uncounted"] -= uncounted
        depth["marked"] -= name in _MARKED
        return name

    for place, (text, tag) in enumerate(parts):
        if not depth["uncounted"] and (depth["marked"] or not marked):
            total += len(text.split())
        if tag and tag.closes and open_names[tag.name]:
            while close() != tag.name:
                pass
        elif tag and tag.opens:
            uncounted = tag.name == "a" or tag.name in _ASIDE and tag.name != "form"
            stack.append((tag.name, place, total, uncounted))
            open_names[tag.name] += 1
            depth["uncounted"] += uncounted
            depth["marked"] += tag.name in _MARKED
    while stack:
        close()
    return held, total


def page_blocks(page: str, beside: dict[str, int] | None = None, names: frozenset[str] = _ASIDE_NAMES) -> list[Block]:
    """Blocks of a page in order. Unclosed tags do no harm.

    ``beside`` has the words up to which a kind of doubtful element stands aside, or -1 if it holds main text.
    ``names`` are the words in class, id or role that make an element doubtful.
    """
    parts = page_parts(page, names)
    beside = beside or {}
    held, total = _words_held(parts)
    blocks, stack = [Block()], []
    depth, open_names = Counter(), Counter()
    for place, (text, tag) in enumerate(parts):
        if text:
            blocks[-1].text.append(text)
        if not tag:
            continue
        name = tag.name
        if name == "br":
            blocks[-1].text.append(" ")
            continue
        ends_aside = False
        if tag.closes:
            if open_names[name]:
                while stack:
                    open_name, ends_aside, was_marked = stack.pop()
                    open_names[open_name] -= 1
                    depth["aside"] -= ends_aside
                    depth["marked"] -= was_marked
                    if open_name == name:
                        break
        elif tag.opens:
            if tag.doubtful:
                least = beside.get(tag.kind, 0)
                aside = least >= 0 and (2 * held[place] <= total or held[place] <= least)
            else:
                aside = name in _ASIDE or (name == "header" and not depth["marked"])
            stack.append((name, aside, name in _MARKED))
            open_names[name] += 1
            depth["aside"] += aside
            depth["marked"] += name in _MARKED
        if name in _INLINE and blocks[-1].aside == (depth["aside"] > 0):
            continue
        if blocks[-1].text or blocks[-1].aside != bool(depth["aside"]) or blocks[-1].marked != bool(depth["marked"]):
            blocks.append(Block(aside=depth["aside"] > 0, marked=depth["marked"] > 0))
        if not depth["aside"] and not ends_aside:
            blocks[-1].tags.append(tag.kind)
    return blocks


@dataclass
class RegionWeights:
    """Score of a word, of each known tag and of any other tag, and what ``page_blocks`` takes as ``beside`` and ``names``."""

    word: float = 1.0
    tags: dict[str, float] = field(default_factory=dict)
    other: float = -0.5
    beside: dict[str, int] = field(default_factory=dict)
    names: frozenset[str] = _ASIDE_NAMES

    def score(self, block: Block, words: int) -> float:
        return self.word * words + sum(self.tags.get(tag, self.other) for tag in block.tags)


def names_beside(pages: list[str]) -> frozenset[str]:
    """Words in class, id or role that stand beside marked main text on enough pages, and never in or around it."""
    beside, main = Counter(), set()
    for page in pages:
        parts = page_parts(page or "", None)
        if not any(tag and tag.opens and tag.name in _MARKED for _, tag in parts):
            continue
        own, stack, open_names = set(), [], Counter()
        for tag in (tag for _, tag in parts if tag):
            if tag.closes and open_names[tag.name]:
                name = None
                while name != tag.name:
                    name, _ = stack.pop()
                    open_names[name] -= 1
            elif tag.opens:
                if tag.name in _MARKED:
                    main.update(*(words for _, words in stack), tag.words)
                inside = any(open_names[name] for name in _MARKED)
                (main if inside else own).update(tag.words)
                stack.append((tag.name, tag.words))
                open_names[tag.name] += 1
        beside.update(own)
    return frozenset(word for word, n in beside.items() if n >= LEAST_PAGES and word not in main)


def learn_weights(pages: list[str]) -> RegionWeights:
    """Tag weights from pages with marked main text; without any, every tag weighs the same.

    A tag costs the more words the less often it occurs inside main text. One
    that occurs only outside costs more than the longest text that follows it there.
    A kind of doubtful element holds main text if more of them have most of it than not. Otherwise it stands
    aside up to twice the words that 19 of 20 such elements have at most, so a single long one changes little.
    """
    names = _ASIDE_NAMES | names_beside(pages)
    inside, outside, longest, holds, sizes = Counter(), Counter(), Counter(), Counter(), defaultdict(list)
    for page in pages:
        parts = page_parts(page or "", names)
        if any(tag and tag.opens and tag.name in _MARKED for _, tag in parts):
            (main, all_main), (held, _) = _words_held(parts, marked=True), _words_held(parts)
            for place, (_, tag) in enumerate(parts):
                if tag and tag.opens and tag.doubtful:
                    has_most = 2 * main[place] > all_main
                    holds[tag.kind] += 1 if has_most else -1
                    if not has_most:
                        sizes[tag.kind].append(held[place])
    beside = {kind: -1 if more > 0 else 2 * sorted(sizes[kind])[(len(sizes[kind]) - 1) * 19 // 20]
              for kind, more in holds.items()}
    for page in pages:
        blocks = page_blocks(page or "", beside, names)
        if not any(block.marked for block in blocks):
            continue
        for block in blocks:
            (inside if block.marked else outside).update(block.tags)
            if not block.marked:
                words = len(block.joined().split())
                longest.update({tag: max(0, words - longest[tag]) for tag in block.tags})
    tags = {}
    for tag in inside.keys() | outside.keys():
        share = inside[tag] / (inside[tag] + outside[tag])
        tags[tag] = -0.05 - (1 - share) * (2.0 * longest[tag] + 5)
    return RegionWeights(tags=tags, beside=beside, names=names)


def main_text(page: str | None, weights: RegionWeights) -> str:
    """Blocks of the best-scoring region, one per line, without parts that stand aside in it.

    White space within a block becomes one space. A null or empty page, or one
    without words, gives an empty text. Of equal regions the first is taken.
    """
    blocks = page_blocks(page or "", weights.beside, weights.names)
    texts = ["" if block.aside else block.joined() for block in blocks]
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for k, (block, text) in enumerate(zip(blocks, texts)):
        if total <= 0:
            # A region starts at its first words; the tags before them are not part of it.
            total, start = weights.word * len(text.split()), k
        else:
            total += weights.score(block, len(text.split()))
        if total > best:
            best, span = total, (start, k + 1)
    return "\n".join(text for text in texts[span[0]:span[1]] if text)


def fit_weights(pages: DataFrame, html_col: str = "html", most_pages: int = TRAINING_PAGES) -> RegionWeights:
    """Learn tag weights from at most ``most_pages`` different pages that mark their main text."""
    page = F.col(html_col).cast("string")
    marked = (pages.select(page.alias("page")).where(F.col("page").rlike("(?i)<(article|main)[ >]"))
              .withColumn("place", F.xxhash64("page")))
    # Tasks send the driver only hashes to choose from; then the chosen pages alone are read.
    chosen = [row["place"] for row in marked.select("place").distinct().orderBy("place").limit(most_pages).collect()]
    if not chosen:
        return learn_weights([])
    rows = marked.where(F.col("place") <= chosen[-1]).groupBy("place").agg(F.first("page").alias("page")).collect()
    return learn_weights([row["page"] for row in rows])


def extract_main_text(pages: DataFrame, weights: RegionWeights, keep: tuple[str, ...] = ("page_id", "url"),
                      html_col: str = "html") -> DataFrame:
    """The ``keep`` columns with text and n_chars (its code points) for every page."""
    pages = pages.select(*keep, F.col(html_col).cast("string").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            texts = [main_text(page, weights) for page in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in keep), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], names=[*keep, "text", "n_chars"])

    return pages.mapInArrow(extract, pages.withColumn("n_chars", F.lit(0).cast("long")).schema)

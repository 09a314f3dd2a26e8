"""Main text of web pages, chosen by the ratios of their tag paths.

A page is cut into blocks, each with the path of the elements around it. For each
path the text length and the punctuation of its blocks are added up and divided by
the number of blocks: running text has long blocks with many marks, menus and
notices don't. The two ratios are smoothed over neighbouring paths and multiplied;
paths that reach a share of the best one hold the content. Other paths in the same
container, such as headings, quotes and lists, go with them unless they are mostly
links. Elements that name their own purpose (menus, forms, adverts, reader
comments, ...) are left out from the start.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.batches import map_rows
from sitepulse.session import table_path

CONTENT_SHARE = 0.2  # of the best path's ratio
MOST_LINKED = 0.5  # of a path's text
PUNCTUATION = re.compile(r"[.,;:!?…。、，؟।]")

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)
    |<(?P<raw>script|style|textarea|title|noscript|iframe)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)
    |<(?:/?[a-z])[^>]*+(?:>|\Z)""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

BLOCKS = frozenset("""html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot
tr td th caption blockquote pre figure figcaption address hr details summary fieldset center""".split())
CLOSES_PARAGRAPH = BLOCKS - frozenset("html body td th tr thead tbody tfoot caption".split())
SELF_CLOSING = frozenset(("li", "tr", "td", "th", "dt", "dd"))  # a new one ends the one before it
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())  # have no end tag
KEPT = frozenset("html body main article".split())  # their classes tell of the page, not of their purpose
LEFT_OUT = frozenset("head nav footer aside form button select menu svg template dialog".split())
PURPOSES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent cookie cookies disclaimer footer menu nav navbar navigation newsletter notice popup promo promotion related
replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
ABOUT_OTHERS = re.compile("(?:has|with|without|no|category|tag)[-_]")  # a class like has-sidebar is no sidebar
PAGE_HEADS = frozenset(("header", "masthead"))  # inside an article they hold its title


@dataclass
class Path:
    """A tag path: its last element below the path of that one's parent."""

    parent: int
    is_frame: bool  # of the whole page
    blocks: int = 0
    length: int = 0
    marks: int = 0
    linked: int = 0


class Elements:
    """Open elements, the innermost last; asking for a name doesn't search them."""

    def __init__(self):
        self.names: list[str] = []
        self.often: Counter[str] = Counter()

    def __contains__(self, name: str) -> bool:
        return self.often[name] > 0

    def __bool__(self) -> bool:
        return bool(self.names)

    def open(self, name: str) -> None:
        self.names.append(name)
        self.often[name] += 1

    def close(self) -> str:
        name = self.names.pop()
        self.often[name] -= 1
        return name


class Blocks(Elements):
    """Text blocks of a page in order, each with the number of its path.

    Paths are numbered as they are met, so a page takes memory for its elements, not
    for their depth.
    """

    def __init__(self):
        super().__init__()
        self.found: list[tuple[int, str]] = []
        self.paths = [Path(0, True)]
        self.below: dict[tuple[int, str], int] = {}
        self.at = [0]  # the path of each open element, after that of the page
        self.pieces: list[str] = []
        self.linked = 0

    def open(self, name: str) -> None:
        super().open(name)
        key = self.at[-1], name
        if key not in self.below:
            self.below[key] = len(self.paths)
            self.paths.append(Path(self.at[-1], name in ("html", "body") and self.paths[self.at[-1]].is_frame))
        self.at.append(self.below[key])

    def close(self) -> str:
        self.at.pop()
        return super().close()

    def end(self) -> None:
        text = " ".join(html.unescape("".join(self.pieces)).split())
        if text:
            path = self.paths[self.at[-1]]
            path.blocks += 1
            path.length += len(text)
            path.marks += len(PUNCTUATION.findall(text))
            path.linked += min(self.linked, len(text))
            self.found.append((self.at[-1], text))
        self.pieces, self.linked = [], 0


def is_left_out(name: str, attributes: str, inside_article: bool) -> bool:
    if name in VOID or name in KEPT:
        return False
    words = {word for found in NAMES.findall(attributes) for given in "".join(found).lower().split()
             if not ABOUT_OTHERS.match(given) for word in re.split("[_-]+", given)}
    words.add(name)
    return name in LEFT_OUT or not PURPOSES.isdisjoint(words) or (not inside_article and not PAGE_HEADS.isdisjoint(words))


def end_implied(elements: Elements, name: str) -> bool:
    """Whether a new element ends the innermost open one, which then needs no end tag."""
    last = elements.names[-1] if elements else ""
    return last == "p" and name in CLOSES_PARAGRAPH or last == name and name in SELF_CLOSING


def read_blocks(page: str) -> Blocks:
    """Cut a page into blocks; broken and unclosed markup is read as browsers do, roughly."""
    blocks, skipped, link, at = Blocks(), Elements(), False, 0
    for tag in MARKUP.finditer(page):
        if not skipped:
            said = page[at:tag.start()]
            blocks.pieces.append(said)
            blocks.linked += len(said) if link else 0
        at = tag.end()
        name = (tag["name"] or "").lower()
        if skipped:  # the skipped element and those open in it
            if tag["close"] and name in skipped:
                while skipped.close() != name:
                    pass
                continue
            if tag["close"] and name in blocks:  # its parent ends, and so does the skipped element
                skipped = Elements()
            elif tag["close"]:
                link = link and name != "a"
                continue
            while end_implied(skipped, name):
                skipped.close()
            if skipped:
                if name and name not in VOID and not tag["attributes"].endswith("/"):
                    skipped.open(name)
                continue
        if tag["close"]:
            if name == "a":
                link = False
            elif name in blocks:
                blocks.end()
                while blocks.close() != name:
                    pass
            continue
        if name == "a":
            link = True
        elif name == "br":
            blocks.pieces.append(" ")
        elif name and not tag["attributes"].endswith("/") and is_left_out(
                name, tag["attributes"], "article" in blocks or "main" in blocks):
            blocks.end()
            if end_implied(blocks, name):
                blocks.close()
            skipped.open(name)
        elif name in BLOCKS:
            blocks.end()
            if end_implied(blocks, name):
                blocks.close()
            if name != "hr":
                blocks.open(name)
    if not skipped:
        blocks.pieces.append(page[at:])
    blocks.end()
    return blocks


def content_paths(blocks: Blocks) -> set[int]:
    """Numbers of the paths that hold the article."""
    used = list(dict.fromkeys(path for path, _ in blocks.found))
    paths = [blocks.paths[number] for number in used]

    def smoothed(values: list[float]) -> list[float]:
        return [(2 * value + sum(values[max(0, i - 1):i]) + sum(values[i + 1:i + 2])) / 4 for i, value in enumerate(values)]

    lengths = smoothed([(p.length - p.linked) / p.blocks for p in paths])
    marks = smoothed([(1 + p.marks) / p.blocks if p.linked < p.length else 0 for p in paths])
    ratios = [length * mark for length, mark in zip(lengths, marks, strict=True)]
    least, said = CONTENT_SHARE * max(ratios, default=0), {n for n, p in zip(used, paths, strict=True)
                                                           if p.linked <= MOST_LINKED * p.length}
    chosen = {number for number, ratio in zip(used, ratios, strict=True) if ratio >= least and number in said}
    containers = {blocks.paths[number].parent for number in chosen}
    inside: list[bool] = []
    for number, path in enumerate(blocks.paths):  # parents come first
        inside.append(not path.is_frame and (number in containers or inside[path.parent]))
    return chosen | {number for number in said if inside[number]}


def main_text(page: str | None) -> str:
    """The blocks of the page's article, one to a line; empty for a null or empty page."""
    blocks = read_blocks(page or "")
    chosen = content_paths(blocks)
    return "\n".join(text for path, text in blocks.found if path in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each page; pages are independent of each other."""
    def make():
        def row(page_id, url, page):
            text = main_text(page)
            return page_id, url, text, len(text)
        return row

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_rows(pages.select("page_id", F.col("url").cast("string"), "html"), make,
                    f"page_id {kind}, url string, text string, n_chars bigint")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))

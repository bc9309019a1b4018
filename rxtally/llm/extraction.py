"""Main text extraction from web pages, based on Kohlschütter et al. (2010).

Each page is parsed into text blocks. A decision tree classifies each block as main text or boilerplate using the
word count and link density of the block and its two neighbours, plus the page region inferred from the markup.
"""

import csv
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from importlib import resources
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, posexplode, split, xxhash64

from rxtally.llm.texts import map_texts, sanitized_text
from rxtally.llm.trees import Tree, grow_tree

# Page regions: article content, boilerplate such as menus, content outside the article, and pages with no article.
ARTICLE = "article"
FURNITURE = "furniture"
BESIDE = "beside"
UNMARKED = "unmarked"

LABELLED_BLOCKS_SCHEMA = "page_id long, block int, region string, heading int, words int, linked_words int, main int"
MAX_TRAINING_BLOCKS = 200_000

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_ITEM_TAGS = frozenset("dd dt li td th".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related share sidebar "
    "social sponsor sponsored".split()
)
# Boilerplate keywords that also appear on layout wrappers, e.g. "content-sidebar-wrap" or "nav-open".
_LAYOUT_NAMES = frozenset("footer menu nav navbar navigation sidebar".split())
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes such as "has-sidebar" describe the layout or the topic, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
# Python rejects integer strings with thousands of digits, and eight digits already exceed the largest code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_BLOCKS_TYPE = (
    "array<struct<region:string,heading:int,words:int,linked_words:int,text:string>>"
)


class Block(NamedTuple):
    region: str
    heading: int
    words: int
    linked_words: int
    text: str = ""


class _Element(NamedTuple):
    """An open HTML element and the parser state that applies to its text.

    ``doubtful`` marks boilerplate that may wrap the whole page: a form, or an element with a layout keyword.
    """

    tag: str = ""
    block_tag: str = ""
    region: str = UNMARKED
    linked: bool = False
    unread: bool = False
    doubtful: bool = False


def extract_main_text(pages: DataFrame, classifier: Tree) -> DataFrame:
    """Add a ``text`` column with the main blocks of ``html`` in page order, one per line. Requires no shuffle.

    Character references are decoded and whitespace within a block is collapsed. The text is empty if the page is
    null, empty or all boilerplate. Malformed markup is parsed on a best-effort basis. Rows are processed
    independently, including duplicates.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        blocks = [text_blocks(html) for html in html_batch.to_pylist()]
        is_main = iter(classifier.predict(_extract_block_features(blocks)) >= 0.5)
        return pa.array(
            [
                "\n".join([block.text for block in page if next(is_main)])
                for page in blocks
            ],
            pa.string(),
        )

    return pages.withColumn("text", map_texts(extract_batch, "string", "html"))


def train_block_classifier(
    labelled_df: DataFrame, depth: int = 7, max_blocks: int = MAX_TRAINING_BLOCKS
) -> Tree:
    """Train a decision tree on at most ``max_blocks`` rows with the same schema as ``load_seed_blocks``.

    With no training rows, the tree classifies every block as main text.
    """
    rows = (
        labelled_df.dropna()
        .orderBy(xxhash64("page_id"), "page_id", "block")
        .limit(max_blocks)
        .collect()
    )
    if not rows:
        return Tree(1.0)
    pages = [
        [
            Block(row.region, row.heading, row.words, row.linked_words)
            for row in page_rows
        ]
        for _, page_rows in groupby(rows, key=lambda row: row.page_id)
    ]
    return grow_tree(
        _extract_block_features(pages),
        np.array([row.main for row in rows], dtype=float),
        depth,
    )


def load_seed_blocks(spark: SparkSession) -> DataFrame:
    """Load a small hand-labelled dataset of blocks from typical layouts, with and without semantic markup."""
    lines = (
        (resources.files(__package__) / "starter_blocks.csv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    rows = [
        {key: int(cell) if cell.isdigit() else cell for key, cell in row.items()}
        for row in csv.DictReader(lines)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), LABELLED_BLOCKS_SCHEMA)


def label_blocks(pages: DataFrame) -> DataFrame:
    """Build training data with the same schema as ``load_seed_blocks`` from pages with known main ``text``.

    A block is labelled as main if it matches a line of ``text``.
    """

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.string()]
        return pa.array(
            list(map(text_blocks, html_batch.to_pylist())),
            pa.list_(pa.struct(zip(Block._fields, types))),
        )

    exploded_blocks = posexplode(map_texts(parse_batch, _BLOCKS_TYPE, "html")).alias(
        "block", "found"
    )
    blocks = pages.select(
        "page_id", split(sanitized_text(), "\n").alias("lines"), exploded_blocks
    )
    is_main = array_contains("lines", col("found.text")).cast("int")
    return blocks.select("page_id", "block", "found.*", is_main.alias("main")).drop(
        "text"
    )


def text_blocks(html: str) -> list[Block]:
    """Split the visible text of a page into blocks at block-level tags.

    If the page appears to be all boilerplate and links, reparse it to accept articles inside forms or layout wrappers.
    """
    blocks = _parse_blocks(html, wrapped=False)
    if all(
        block.region == FURNITURE or block.linked_words == block.words
        for block in blocks
    ):
        blocks = _parse_blocks(html, wrapped=True)
    if any(block.region == ARTICLE for block in blocks):
        return [
            block._replace(region=BESIDE) if block.region == UNMARKED else block
            for block in blocks
        ]
    return blocks


def _parse_blocks(html: str, wrapped: bool) -> list[Block]:
    blocks = []
    for _, text_nodes in groupby(
        _iter_visible_text(html, wrapped), key=lambda node: node[0]
    ):
        _, elements, texts = zip(*text_nodes)
        if words := "".join(texts).split():
            linked = sum(
                len(text.split())
                for element, text in zip(elements, texts)
                if element.linked
            )
            heading = elements[0].block_tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            blocks.append(
                Block(
                    elements[0].region,
                    int(heading),
                    len(words),
                    min(linked, len(words)),
                    " ".join(words),
                )
            )
    return blocks


def _iter_visible_text(html: str, wrapped: bool) -> Iterator[tuple[int, _Element, str]]:
    """Yield the block index, enclosing element and text of each visible text node."""
    stack = [_Element()]
    open_tags = Counter()
    block_index = 0
    position = 0

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    for markup in _MARKUP.finditer(html):
        if markup.start() > position and not stack[-1].unread:
            yield block_index, stack[-1], _decode_entities(
                html[position : markup.start()]
            )
        position = markup.end()
        if not (tag := (markup["tag"] or "").lower()):
            continue
        block_index += tag in _BLOCK_TAGS
        if markup["closing"]:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not (
            tag in _IGNORED_TAGS and markup["attributes"].endswith("/")
        ):
            # Implicitly close elements whose end tags are optional in HTML.
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if tag in _ITEM_TAGS and stack[-1].block_tag in _ITEM_TAGS:
                close_tag(stack[-1].block_tag)
            stack.append(_open_element(stack[-1], tag, markup["attributes"], wrapped))
            open_tags[tag] += 1
    if not stack[-1].unread:
        yield block_index, stack[-1], _decode_entities(html[position:])


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _open_element(
    parent: _Element, tag: str, attribute_text: str, wrapped: bool
) -> _Element:
    names, is_hidden, is_link = (), False, False
    if attribute_text:
        attributes = dict(_ATTRIBUTE.findall(attribute_text.lower()))
        identifiers = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        )
        names = (
            re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", identifiers))
            if tag not in ("html", "body")
            else ()
        )
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        is_link = tag == "a" and "href" in attributes

    region = parent.region
    is_ambiguous = parent.doubtful
    boilerplate_names = _BOILERPLATE_NAMES.intersection(names)
    if tag not in _BLOCK_TAGS:
        skip_text = (
            parent.unread
            or is_hidden
            or bool(boilerplate_names)
            or tag in _IGNORED_TAGS
        )
        return _Element(
            tag,
            parent.block_tag,
            region,
            parent.linked or is_link,
            skip_text,
            is_ambiguous,
        )
    if tag == "main":
        region = ARTICLE
    elif (
        boilerplate_names
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and region != ARTICLE)
    ):
        may_be_wrapper = tag in ("div", "form") and boilerplate_names <= _LAYOUT_NAMES
        region, is_ambiguous = FURNITURE, may_be_wrapper and (
            is_ambiguous or region != FURNITURE
        )
    elif tag == "article" and (region != FURNITURE or (wrapped and is_ambiguous)):
        region = ARTICLE
    return _Element(
        tag, tag, region, parent.linked, parent.unread or is_hidden, is_ambiguous
    )


def _extract_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block.

    Features are the region and heading flags, then the word count and link density of the block and its two
    neighbours (0 for a missing neighbour).
    """
    rows = []
    for blocks in pages:
        stats = [
            (0, 0),
            *[
                (block.words, block.linked_words / max(block.words, 1))
                for block in blocks
            ],
            (0, 0),
        ]
        for block, prev_stats, curr_stats, next_stats in zip(
            blocks, stats, stats[1:], stats[2:]
        ):
            region_flags = (
                block.region in (FURNITURE, BESIDE),
                block.region == FURNITURE,
                block.region == ARTICLE,
            )
            rows.append(
                (*region_flags, block.heading, *curr_stats, *prev_stats, *next_stats)
            )
    return np.array(rows, dtype=float).reshape(len(rows), 10)

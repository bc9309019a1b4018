"""Tests for main-text extraction. The HTML pages in this module are synthetic."""

import re
from html import unescape
from itertools import product

import pytest
from pyspark.sql.functions import lit

from rxtally.llm.extraction import (
    extract_main_text,
    label_blocks,
    load_seed_blocks,
    text_blocks,
    train_block_classifier,
)
from rxtally.llm.queries import page_texts, read_table
from tests.llm.corpus import by_id, generate_text, table

PAGES_SCHEMA = "page_id long, html string"
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{word}'>{word}</a>" for word in ("Home", "News", "About"))
    + "</ul>"
)


@pytest.fixture(scope="module")
def extract(spark):
    classifier = train_block_classifier(load_seed_blocks(spark))

    def extract_texts(*html_pages: str | None) -> list[str]:
        pages_df = table(spark, list(enumerate(html_pages)), PAGES_SCHEMA).withColumn(
            "text", lit(1)
        )
        return [
            text
            for _, text in sorted(
                by_id(
                    extract_main_text(pages_df, classifier), "text", "page_id"
                ).items()
            )
        ]

    return extract_texts


def test_removes_boilerplate_around_article(extract):
    page = f"""<!DOCTYPE html><html><head><title>Site</title><script>x = "</p><p>code"</script></head>
        <body class="menu-open"><header><h1>Site</h1></header><nav>{MENU_HTML}</nav>
        <div id="cookie-notice"><p>{generate_text(1)}</div><div class="layout has-sidebar">
        <ARTICLE><h1>Fish &amp; chips</h1><!-- <p>draft --><p title="a > b">One\n  <b>bo</b>ld&nbsp;&#x21; 1 < 2
        <p class="ad">{generate_text(2)}<p>Yes.<br>No <button>Share</button><svg/>way<style>p {{}}</style>
        <form><p>{generate_text(3)}</form><p hidden>unseen</p>
        <section class="comments"><article><p>{generate_text(4)}</article></section></ARTICLE>
        <aside>{generate_text(5)}</aside><div>{generate_text(6)}</div></div><footer>&copy; Site"""

    assert extract(page) == ["Fish & chips\nOne bold ! 1 < 2\nYes.\nNo way"]


def test_keeps_plain_article_text_regardless_of_adjacent_blocks(extract):
    adjacent_blocks = [
        "",
        MENU_HTML,
        "<p>short</p>",
        f"<p>{generate_text(1)}</p>",
        f"<a href=x>{generate_text(2)}</a>",
    ]
    pages = [
        (before, generate_text(3, word_count), after)
        for before, after in product(adjacent_blocks, repeat=2)
        for word_count in (1, 9, 90)
    ]

    assert extract(*["{}<article>{}</article>{}".format(*page) for page in pages]) == [
        text for _, text, _ in pages
    ]


def test_classifies_by_adjacent_blocks_without_semantic_markup(extract):
    main_texts = [
        generate_text(1, 70),
        "A short line in between.",
        generate_text(2, 80),
    ]
    body = "".join(f"<div>{text}</div>" for text in main_texts)

    assert extract(
        f"{MENU_HTML}<div>Log in now</div>{MENU_HTML}{body}{MENU_HTML}<div>All rights reserved</div>"
    ) == ["\n".join(main_texts)]


def test_handles_empty_malformed_and_deeply_nested_html(extract):
    lines = [f"line {i}" for i in range(30_000)]
    html_pages = [
        None,
        "",
        "<",
        "<!--",
        "<script>x",
        "</p></div>",
        "<article>cut <a href='",
    ]
    html_pages += ["<article><div><b>" + "<div><b>".join(lines)]

    assert extract(*html_pages) == ["", "", "", "", "", "", "cut", "\n".join(lines)]
    assert extract() == []


def test_preserves_text_with_unusual_html_syntax(extract):
    markup_variants = [
        "<!-->",
        "<!--->",
        "<!-- x --!>",
        "<script>x</script\ndefer>",
        "<style>x</styles></style/>",
    ]
    char_references = [
        "&#" + "1" * 5000 + ";",
        "&#" + "0" * 5000 + "65;",
        "&#x" + "f" * 5000 + ";",
    ]

    assert extract(
        *[f"<article><p>one{markup}<p>two" for markup in markup_variants]
    ) == ["one\ntwo"] * len(markup_variants)
    assert extract(*[f"<article>{reference}b" for reference in char_references]) == [
        "\ufffdb",
        "Ab",
        "\ufffdb",
    ]


def test_keeps_article_inside_page_level_form_or_layout_wrapper(extract):
    boilerplate = f"<aside><article>{generate_text(1)}</article></aside><div id=comments><form><article>{generate_text(2)}"
    wrappers = [
        "<form id=page>",
        "<a href=#top>Skip</a><div class=content-sidebar-wrap>",
        "<form><div class=nav-open>",
    ]
    pages = [
        f"{wrapper}<nav>{MENU_HTML}</nav><article>The story.</article>{boilerplate}"
        for wrapper in wrappers
    ]
    teaser_page = f"<div>{generate_text(3, 90)}</div><div class=sidebar><article>{generate_text(4)}"

    assert extract(*pages, boilerplate, teaser_page) == ["The story."] * 3 + [
        "",
        generate_text(3, 90),
    ]


def test_text_blocks_counts_total_and_linked_words():
    [block] = text_blocks("<h2>see <a href=x>these two</a> <a name=y>words</a></h2>")

    assert block == ("unmarked", 1, 4, 2, "see these two words")


def test_trains_classifier_on_custom_pages(spark):
    rows = [
        (
            n,
            f"<p>{generate_text(n, 50)}<p>verse {n}<p>{generate_text(n, 40)}",
            f"verse {n}",
        )
        for n in range(10)
    ]
    pages_df = table(spark, rows + rows[:1], f"{PAGES_SCHEMA}, text string")

    classifier = train_block_classifier(label_blocks(pages_df.filter("page_id > 4")))

    assert sorted(extract_main_text(pages_df, classifier).collect()) == sorted(
        pages_df.collect()
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(html: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )

    html_by_id = by_id(read_table(spark, sample_dir, "pages"), "html", "page_id")

    assert by_id(page_texts(spark, sample_dir), "text", "page_id") == {
        page_id: extract_article_text(html) for page_id, html in html_by_id.items()
    }

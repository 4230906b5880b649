"""Tests for HTML main content extraction. The pages defined here are synthetic."""

import html
import re

import pytest

from policylens.llm.html_blocks import extract_text_blocks
from policylens.llm.html_text import extract_main_text, train_block_classifier
from policylens.llm.page_layouts import generate_labelled_pages
from policylens.llm.queries import page_text
from tests.llm import corpora
from tests.llm.corpora import frame, to_sorted_tuples, generate_prose

ONE, TWO, OTHER = (" ".join(generate_prose(seed, 45).split()) for seed in range(3))

PAGES = {
    f"""<!doctype html><html><head><title>Site</title><style>p {{ top: 0 }}</style></head>
    <body class="has-sidebar"><header><h1>The Site</h1><p>{OTHER}</p></header>
    <div id="cookieBanner">{OTHER}</div><div class="page with-sidebar"><main><article>
      <header><h1>Fish &amp; chips</h1></header>
      <p>It was <b>very</b>
         good<!-- not this -->,<br>caf&eacute; &#8220;X&#x201d; &lt;b&gt;.<script>f("</p>")</script>
      <div class="ad-slot">{OTHER}</div><p hidden>{OTHER}<p>Yes.<ul><li>Salt<li>Vinegar</ul>
      <form><p>{OTHER}</p><button>Send</button></form>
      <div class="comments"><div class="content"><p>{OTHER}</div></div>
    </article></main><div><p>{OTHER}</p></div></div><footer>{OTHER}""": (
        "Fish & chips\nIt was very good, café “X” <b>.\nYes.\nSalt\nVinegar"
    ),
    f"""<table><tr><td><a href=/>Home</a> <a href=/a>About us</a>
    <td><h1>No markers here</h1><p>{ONE}<p>{TWO}</table>
    <div><a href=/t>Terms</a> | <a href=/p>Privacy</a></div>""": f"No markers here\n{ONE}\n{TWO}",
    f"<main><article><p>{ONE}</article><section><h2>Readers say</h2><p>{OTHER}</main>": ONE,
    "<nav><a href=/>Only</a> <a href=/>a menu</a></nav>": "",
    f"</div></p><![odd[ x ]]><article><svg><title>Logo</title></svg><p><i>{ONE}</b>": ONE,
    "<article>" + "<div>" * 5000 + f"<p>{ONE}</p>" * 5000: "\n".join([ONE] * 5000),
    ONE: ONE,
    "": "",
    None: "",
}


def test_extracts_main_text_and_preserves_other_columns(spark):
    rows = [(page_id, page, "stale") for page_id, page in enumerate(PAGES)] + [
        (None, ONE, None)
    ] * 2
    pages = corpora.with_conflicting_columns(
        frame(spark, rows, "id long, html string, text string")
    )
    expected = [
        (page_id, PAGES[page], *corpora.CONFLICTING_COLUMNS)
        for page_id, page, _ in rows
    ]
    assert to_sorted_tuples(extract_main_text(pages)) == to_sorted_tuples(expected)
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("ending", ['<a href="cut', "<a", "</", "<!-- <p>hidden</p>"])
def test_ignores_truncated_markup(ending):
    assert [
        block.text for block in extract_text_blocks("<p>1 < 2" + ending * 100_000)
    ] == ["1 < 2"]


STORY = f"<h1>The title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
ARTICLE = f"<article>{STORY}</article>"
MENU = "<nav><a href=/>Home</a>"
FILLER = f"<p>{OTHER}</p>"
NAV = f"{MENU}</nav>"
REPLY = f"<article>{FILLER}</article>"

STORY_PAGE_VARIANTS = {
    "comment mark in a script": f'<script>f("<!--")</script>{ARTICLE}',
    "comment mark in an attribute": f'<div title="<!--"></div>{ARTICLE}',
    "form around the page": f"<form>{NAV}{ARTICLE}<footer>{FILLER}</footer></form>",
    "form around an unmarked page": f"<form>{NAV}<div>{STORY}</div><footer>{FILLER}</footer>",
    "frame named after its sidebar": f"<div class=content-sidebar-wrap>{ARTICLE}<aside>{FILLER}",
    "frame and sidebar": f"<div class=sidebar-left><div id=post>{STORY}</div><div id=side>{FILLER}",
    "state in a class": f'{NAV}<div class="post comments-open">{STORY}</div>',
    "body hidden until loaded": f'<body style="display:none">{ARTICLE}',
    "unclosed head": f"<html><head><title>Site</title>{NAV}{ARTICLE}",
    "unclosed menu": MENU + ARTICLE,
    "inline advert": f"<article>{STORY}<span class=ad>Buy it now</span></article>",
    "hidden in capitals": f'<article>{STORY}<div style="DISPLAY : NONE">{FILLER}</div></article>',
    "replies beside the article": ARTICLE + REPLY * 9,
    "replies inside the article": f"<article>{STORY}<section>{REPLY * 9}</section></article>",
    "comment list": f"<main>{STORY}<ol class=commentlist><li>{FILLER}</ol></main>",
    "comments under a heading": f"<div>{STORY}</div><div><h3>2 Kommentare</h3>{FILLER * 2}</div>",
    "notice above the headline": f"<div class=a>{FILLER}</div><div class=b>{STORY}</div>",
    "site header in the frame": f"<div id=main><header><h2>Site</h2></header><div>{STORY}</div>",
}
PAGES_WITHOUT_MAIN_CONTENT = {
    "site header": f"<header><h1>Site</h1>{FILLER}</header>",
    "comments": f"{NAV}<section id=comments>{REPLY * 3}</section>",
    "teasers": f"<div class=sidebar>{REPLY}</div>",
    "form": f"<form><h2>Sign in</h2>{FILLER}</form>",
}


def test_misleading_markup_does_not_affect_main_text(spark):
    pages = frame(
        spark,
        (STORY_PAGE_VARIANTS | PAGES_WITHOUT_MAIN_CONTENT).items(),
        "layout string, html string",
    )
    expected_articles = dict.fromkeys(
        STORY_PAGE_VARIANTS, f"The title\n{ONE}\nYes.\n{TWO}"
    )
    assert dict(
        extract_main_text(pages).collect()
    ) == expected_articles | dict.fromkeys(PAGES_WITHOUT_MAIN_CONTENT, "")


def test_comment_section_ends_at_next_heading_of_same_level():
    blocks = extract_text_blocks(
        "<p>a<h2>Comments (2)</h2><h3>b</h3><p>c<h2>d</h2><p>e"
    )
    assert [block.text for block in blocks if not block.in_furniture] == ["a", "d", "e"]


@pytest.mark.parametrize(
    ("ending", "text"), [("R&D", "R&D"), ("a &amp", "a &"), ("a <", "a <")]
)
def test_preserves_trailing_text(ending, text):
    assert [block.text for block in extract_text_blocks(f"<p>{ending}")] == [text]


def test_block_includes_features_of_adjacent_blocks():
    _, block, _ = extract_text_blocks(
        "<p><a href=/>a b</a><p>c <a href=/>d</a> e f<p>g"
    )
    assert block[:7] == ("c d e f", 4, 0.25, 2, 1.0, 1, 0.0)


def test_extracts_exact_article_text_from_sample_pages(spark, large_dir):
    def extract_article_text(page):
        inner_html = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = corpora.read_sample_rows(large_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert to_sorted_tuples(page_text(spark, large_dir)) == to_sorted_tuples(expected)


def test_classifier_generalizes_to_unseen_layouts(spark):
    pages = frame(
        spark, generate_labelled_pages(300, seed=1), "html string, wanted string"
    )
    line_sets = [
        [set(text.split("\n")) for text in row]
        for row in extract_main_text(pages).collect()
    ]
    num_matching_lines = sum(len(expected & actual) for expected, actual in line_sets)
    assert (
        num_matching_lines
        / sum(len(expected | actual) for expected, actual in line_sets)
        > 0.97
    )


@pytest.mark.parametrize(("pages", "expected"), [(10, "Odd one"), (0, "")])
def test_trains_site_specific_classifier(spark, pages, expected):
    def make_labelled_page(title):
        return f"<article><p>{OTHER}</p></article><aside>{title}</aside>", title

    schema = "html string, text string"
    classifier = train_block_classifier(
        frame(spark, (make_labelled_page(f"Title {n}") for n in range(pages)), schema)
    )
    unseen_pages = frame(spark, [make_labelled_page("Odd one")], schema)
    assert extract_main_text(unseen_pages, classifier).first().text == expected

"""The main text of pages whose tags and classes say little or mislead. All pages are made up."""

import pytest

from fxstar.llm import pages

LONG = "".join(f"<p>Paragraph {i}, with some words, and some more</p>" for i in range(8))
TEXT = [f"Paragraph {i}, with some words, and some more" for i in range(8)]


def lines(html):
    return pages.main_text(html).split("\n")


def test_what_stands_beside_the_article_in_main_is_kept():
    page = f"<main><h1>Title</h1><article>{LONG}</article><section><p>After</p></section><div><a href=x>More</a> <a href=y>and more</a></div></main><div><p>Weather</p></div>"
    assert lines(page) == ["Title", *TEXT, "After"]


@pytest.mark.parametrize("name", ["share-price", "related-work", "notice-period", "header-files", "my ad-hoc"])
def test_names_that_only_contain_a_word_are_no_furniture(name):
    assert lines(f'<article>{LONG}<div class="{name}"><p>Kept</p></div></article>') == [*TEXT, "Kept"]


@pytest.mark.parametrize("name", ["ad", "site-footer", "x sidebar", "cookie-notice", "share_buttons"])
@pytest.mark.parametrize("tag", ["div", "span"])
def test_furniture_goes_in_blocks_and_within_lines(name, tag):
    assert " ".join(lines(f'<article>{LONG}<p>Be<{tag} class="{name}">Buy <{tag}>this</{tag}> now</{tag}> sure</p></article>')[8:]).split() in (
        ["Be", "sure"],)


def test_formulas_are_text():
    assert lines("<article><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math>, as shown</p></article>") == ["So x=1, as shown"]


def test_an_unmarked_box_beside_the_text_goes():
    boxes = "<div><div>Weather</div><div>12 degrees</div></div>"
    page = f"<body>{boxes}<div><h1>Title</h1>{LONG}</div>{boxes}</body>"
    assert lines(page) == ["Title", *TEXT]


def test_points_decide_between_containers():
    page = f"<body><article><p>Teaser</p></article><div>{LONG}</div></body>"
    assert lines(page) == TEXT


def test_the_longer_of_two_articles_is_the_text():
    assert lines(f"<div><article>{LONG}</article><article><p>Short</p></article></div>") == TEXT

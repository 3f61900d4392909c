"""Tests for text extraction from deeply nested HTML. All pages are synthetic."""

import pytest

from modelyard.llm.extraction import extract_page_text
from tests.llm.test_extraction import induce_wrapper


@pytest.mark.parametrize("depth", [62, 63, 100, 5000])
def test_removes_boilerplate_under_unclosed_elements_at_any_depth(depth):
    menu = f"<nav>{'<div>' * depth}Menu</nav>"
    article = f"<article><h1>Title</h1><div class=ad>Buy</div>{'<div>' * depth}<p>Text</article>"
    source = f"{'<div>' * depth}{menu}{article}<div>Aside</div><footer>Legal</footer>"
    assert (
        extract_page_text(source)
        == extract_page_text(source, induce_wrapper(source, source))
        == "Title Text"
    )


@pytest.mark.parametrize("depth", [70, 5000])
def test_deeply_nested_end_tags_close_matching_elements(depth):
    source = f"<div><article><p>One{'<div>' * depth}two{'</div>' * depth}<p>three</article></div>"
    assert extract_page_text(source) == "One two three"


def test_removes_deeply_nested_boilerplate():
    source = (
        "<article><h1>Title</h1><p>Text</article>"
        + "<aside><div class=reply><article>Me too" * 2000
    )
    assert extract_page_text(source, induce_wrapper(source, source)) == "Title Text"


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("depth", [10, 70, 5000])
def test_removes_teaser_next_to_nested_article_at_any_depth(depth, tag):
    article = (
        f"<{tag}><h1>Title</h1>{'<div>' * 17}<p>{'Text ' * 20}{'</div>' * 17}</{tag}>"
    )
    source = f"{'<div>' * depth}{article}<div><p>Teaser</div>"
    assert (
        extract_page_text(source)
        == extract_page_text(source, induce_wrapper(source))
        == "Title" + " Text" * 20
    )

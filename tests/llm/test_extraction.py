"""Tests for HTML text extraction and wrapper induction. All pages are synthetic."""

import html
import random
import re

import pytest

from modelyard.llm import extraction, queries
from modelyard.llm.extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from modelyard.llm.markup import read_page
from modelyard.llm.wrappers import Wrapper
from modelyard.session import create_local_df
from tests.llm.support import prose, with_clashing_columns
from tests.support.comparison import collect_by_key, rows
from tests.support.tables import read_records


def pages(spark, input_rows):
    return with_clashing_columns(
        create_local_df(spark, input_rows, "page_id bigint, url string, html string")
    )


def induce_wrapper(*sources):
    wrapper = Wrapper()
    for page in map(read_page, dict.fromkeys(sources)):
        wrapper.add_page(page.labels, page.parents, page.digested_blocks())
    return Wrapper.from_bytes(wrapper.to_bytes())


def children_as_regex(term):
    def get_quantifier(child):
        return (("", "+"), ("?", "*"))[child.optional][child.repeated]

    group_patterns = (
        ["(?:<{}>){}".format(child.label, get_quantifier(child)) for child in group]
        for group in term.groups()
    )
    return "".join(
        f"(?:{''.join(patterns)})+" if patterns[1:] else patterns[0]
        for patterns in group_patterns
    )


def slot_chars(term):
    return term.slot.plain_chars + sum(map(slot_chars, term.children.values()))


def extract_host_texts(template):
    """Render 30 pages from ``template`` and return the distinct extracted texts.

    Generated values are replaced with their placeholders (``{title}``, ``{a}``, etc.).
    """
    page_values = [
        {"title": f"T{i}x", **{key: prose(f"{key}{i}", 30) for key in "abc"}}
        for i in range(30)
    ]
    wrapper = induce_wrapper(*(template.format(**values) for values in page_values))
    texts = set()
    for values in page_values:
        text = extract_page_text(template.format(**values), wrapper)
        for key, value in values.items():
            text = text.replace(value, f"{{{key}}}")
        texts.add(text)
    return texts


def test_extraction_query_returns_article_text_for_each_page(spark, sample_dir):
    results_by_id = collect_by_key(
        queries.html_extraction(spark, sample_dir), "page_id"
    )
    for page in read_records(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert tuple(results_by_id.pop(page["page_id"])) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
    assert not results_by_id


@pytest.mark.parametrize(
    ("sources", "expression"),
    [
        (["<h1>Shop</h1><p>a", "<h1>Shop</h1><p>b"], "<h1>#constant</><p>#text</>"),
        (
            ["<h1>a</h1><p>b", "<h1>c</h1><h2>d</h2><p>e"],
            "<h1>#text</>(<h2>#text</>)?<p>#text</>",
        ),
        (["<ul><li>a<li>b</ul>", "<ul><li>c<li>d<li>e</ul>"], "<ul>(<li>#text</>)+</>"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f<dd>g"], "(<dt>#text</>(<dd>#text</>)+)+"),
        (["<h1>a</h1>", "<h1>b</h1><p>c<p>d"], "<h1>#text</>(<p>#text</>)*"),
    ],
)
def test_mismatches_become_slots_optionals_and_repeats(sources, expression):
    assert str(induce_wrapper(*sources)) == f"<page>{expression}</>"


@pytest.mark.parametrize("seed", range(4))
def test_merged_wrapper_matches_all_pages_and_preserves_all_blocks(seed):
    rng = random.Random(seed)

    def generate_html(depth):
        tags = rng.choices(["pre", "address", "div", "ul"], k=rng.randint(1, 6))
        contents = (
            generate_html(depth - 1) if depth and tag in ("div", "ul") else "x"
            for tag in tags
        )
        return "".join(
            f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, contents, strict=True)
        )

    for _ in range(150):
        sources = [generate_html(1) for _ in range(6)]
        wrapper = induce_wrapper(*sources[:3])
        wrapper.add(induce_wrapper(*sources[3:]))
        for page in map(read_page, sources):
            for element, term in enumerate(wrapper.terms_of(page.labels, page.parents)):
                child_labels = (
                    label
                    for label, parent in zip(page.labels[1:], page.parents[1:])
                    if parent == element
                )
                assert re.fullmatch(
                    children_as_regex(term), "".join(map("<{}>".format, child_labels))
                )
        training_sources = [*set(sources[:3]), *set(sources[3:])]
        assert slot_chars(wrapper.root) == sum(
            source.count("x") for source in training_sources
        )


MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/t>{title}</a></ul>"
)
LEGAL_HTML = "<p>Copyright Example Ltd. We use cookies.</p>"


@pytest.mark.parametrize(
    "template",
    [
        "<article><h1>{title}</h1><div class=overflow-hidden><p>{a}<p>{b}</div></article>",
        "<article><h1>{title}</h1><p>{a}<section id=related-work><p>{b}</section></article>",
        "<article><h1>{title}</h1><p>{a}<section id=closing-comments><p>{b}</section></article>",
        "<article><h1>{title}</h1><p>{a} <span class=share-price>{b}</span></article>",
        "<article><h1>{title}</h1><div class=x9ad3f><p>{a}<p>{b}</div></article>",
        "<article><h1>{title}</h1><p>{a}<div class=ad-slot>{c}</div><p>{b}</article>",
        "<article><h1>{title}</h1><p>{a}<p>{b}<div class=reader-comments><p>{c}<p>{c}<p>{c}</div></article>",
        "<article><h1>{title}</h1><p>{a}<div class=share-this><p>Tell a friend</div><p>{b}</article>",
        MENU_HTML + "<h1>{title}</h1><p>{a}<p>{b}" + LEGAL_HTML,
        "<main>"
        + MENU_HTML
        + "<h1>{title}</h1><p>{a}<ul><li>{b}</ul>"
        + LEGAL_HTML
        + "</main>",
        LEGAL_HTML
        + "<p><a href=/>Home</a> | <a href=/t>{title}</a><h1>{title}</h1><p>{a}<p>{b}",
        "<table><tr><td>"
        + MENU_HTML
        + "<td><h1>{title}</h1><p>{a}<p>{b}<tr><td>All rights kept</table>",
        "<div>"
        + MENU_HTML
        + "</div><div><h1>{title}</h1></div><div><p>{a}<p>{b}</div><div>See {title}</div>",
        "<h1>{title}</h1><p>{a}<section id=related-work>{b}</section><div class=fb-comments>{c} {c}</div>",
    ],
)
def test_wrapper_keeps_variable_text_and_drops_constants_and_links(template):
    assert extract_host_texts(template) == {"{title} {a} {b}"}


def test_article_element_keeps_constant_headings_and_link_lists():
    template = (
        "<article><h2 id=s>Sources</h2><p>{a}<ul><li><a href=/x>{title}</a></ul></article>"
        + LEGAL_HTML
    )
    assert extract_host_texts(template) == {"Sources {a} {title}"}


def test_constant_detection_is_robust_to_outliers_and_near_duplicates():
    bodies = [
        f"<p>{prose(i if i % 3 else 'copied', 30)}<p>{prose(i, 9)}" for i in range(30)
    ]
    wrapper = induce_wrapper(
        *(body + LEGAL_HTML for body in bodies), "<p>Another footer"
    )
    assert all(
        extract_page_text(body + LEGAL_HTML, wrapper) == extract_page_text(body)
        for body in bodies
    )


def test_wrapper_finds_article_without_semantic_markup(spark):
    def make_page(page_id):
        paragraphs = [
            prose((page_id, n).__repr__(), 25) for n in range(1 + page_id % 4)
        ]
        offer = "<table><tr><td>Only today: two for one</table>" * (page_id % 3 == 0)
        source = (
            f"<div class=a1x><a href=/>{prose(page_id, 3)}</a></div>{offer}"
            f"<div class=bx><h2>Title {page_id}</h2>{''.join(f'<p>{text}' for text in paragraphs)}"
            f"<div class=dx>Tell a friend</div></div><div class=cx>{prose('legal', 150)}</div>"
        )
        return (
            page_id,
            f"https://plain.example/{page_id}",
            source,
            f"Title {page_id} {' '.join(paragraphs)}",
        )

    site_pages = [make_page(page_id) for page_id in range(60)]
    pages_df = pages(spark, [row[:3] for row in site_pages])
    assert rows(extract_main_text(pages_df)) == [
        (page_id, url, text) for page_id, url, _, text in site_pages
    ]
    assert extract_page_text(site_pages[0][2]) != site_pages[0][3]
    (host_row,) = infer_wrappers(pages_df).collect()
    assert (host_row.host, host_row.pages) == ("plain.example", 60)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a<b>b</b>c<br>d &amp;lt; &#233;\n\te", "abc d &lt; é e"),
        (
            "<script>'</p><p>x'</script><style>p{}</style><!-- <p>y --><p title='a>b'>1 < 2",
            "1 < 2",
        ),
        ("<article>one<p>two</p>three</article>", "one two three"),
        (
            "<form><div class=has-sidebar><nav>x</nav><h1>Title</h1><p>Text</div></form>",
            "Title Text",
        ),
        (
            "<header><h1>Site</h1></header><div id=cookieNotice>We use cookies</div><main><article>"
            "<h1>Title</h1><p>Text<div class='ad-slot'>Buy</div><ul><li>Point</ul><form>Sign up</form>"
            "</article><section class=comments><article><p>A long comment by a reader of the text"
            "</article><article><p>And one more</article></section></main><aside>More</aside>",
            "Title Text Point",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("</p></div>text<a href='", "text"),
        ("<nav>menu</nav>", ""),
        (
            "<div class=with-sidebar><h2 id=related-work>Related work</h2><p>None</div>",
            "Related work None",
        ),
    ],
    ids=[
        "inline",
        "hidden",
        "mixed",
        "wrapped",
        "furniture",
        "deep",
        "broken",
        "no-article",
        "misnamed",
    ],
)
def test_extracts_text_from_single_page(source, text):
    assert (
        extract_page_text(source)
        == extract_page_text(source, induce_wrapper(source, source))
        == text
    )


@pytest.mark.parametrize(
    "article",
    [
        "<article class='post category-social'><h1>Title</h1><p>Text</article>",
        "<main><div class='post tag-cookies'><h2>Title</h2><p>Text</div></main>",
        "<div class='page has-sidebar'><article><h1>Title</h1><p>Text</article></div>",
        "<div class=sidebar-layout><article><h1>Title</h1><p>Text</article></div>",
    ],
)
@pytest.mark.parametrize(
    "furniture", ["<footer><p>{}</footer>", "<div class=comments><p>{}<p>Me too</div>"]
)
def test_prefers_short_article_with_misleading_class_over_longer_boilerplate(
    article, furniture
):
    source = (
        f"<header><h1>Site</h1></header>{article}{furniture.format(prose('aside', 50))}"
    )
    assert (
        extract_page_text(source)
        == extract_page_text(source, induce_wrapper(source, source))
        == "Title Text"
    )


@pytest.mark.parametrize(
    ("line", "text"),
    [
        (
            "a <span class=ad>Buy <span>it</span> now</span>b<b hidden>secret</b>.",
            "a b.",
        ),
        ("a<img class=ad src=x> b <span class=ad />c", "a b c"),
        ("a <a class=share-link href=/s>never closed", "a"),
        ("<code>x <span class=comment># why</span></code>", "x # why"),
        ("a <label>la</label>bel", "a label"),
        ("a<!-->b<!--->c<!-- x --!>d", "abcd"),
        ("a</ b>c</>d", "acd"),
    ],
)
def test_inline_boilerplate_and_malformed_markup(line, text):
    assert extract_page_text(f"<article><p>{line}<p>End</article>") == f"{text} End"


def test_boilerplate_only_page_returns_empty_text():
    comments = "<div class=comments><article><p>First</article><article><p>Second</article></div>"
    notice = "<div class=cookie-notice><p>We use cookies<p>Accept them</div>"
    for boilerplate in (comments, notice):
        assert (
            extract_page_text(
                f"<header><h1>A site</h1></header>{boilerplate}<footer>Legal words</footer>"
            )
            == ""
        )


def test_repeats_and_mismatches_of_any_length_are_aligned():
    names = [f"part-{prose(i, 3).replace(' ', '-')}" for i in range(500)]
    record = "".join(f"<h2 id={name}>title</h2>" for name in names)
    repeat_wrapper = induce_wrapper(f"<p>a{record * 2}<pre>b")
    optional_wrapper = induce_wrapper("<p>a<pre>b", f"<p>a{record}<pre>b")
    assert list(map(len, repeat_wrapper.root.groups())) == [1, 500, 1]
    assert [term.optional for term in optional_wrapper.root.children.values()] == [
        False,
        *[True] * 500,
        False,
    ]
    source = "".join(f"<p>text<h2 id={name}>title</h2>" for name in names)
    assert extract_page_text(source, induce_wrapper("<p>a<p>b", source)) == " ".join(
        ["text title"] * 500
    )


def test_heterogeneous_host_has_one_compact_wrapper_regardless_of_page_order(
    spark, monkeypatch
):
    def make_unique_layout_page(seed):
        names = (prose(f"{seed} {n}", 4).replace(" ", "-") for n in range(89))
        return (
            f"<article>{''.join(f'<h2 id={name}>x</h2>' for name in names)}</article>",
            " ".join("x" * 89),
        )

    def make_non_semantic_page(seed):
        body = f"<div class=bx><h2>Title {seed}</h2><p>{prose(seed, 25)}<div class=dx>Tell a friend</div></div>"
        return (
            f"{body}<div class=cx>{prose('legal', 150)}</div>",
            f"Title {seed} {prose(seed, 25)}",
        )

    site_pages = [
        *map(make_unique_layout_page, range(60)),
        *map(make_non_semantic_page, range(40)),
        ("<p>y" * 5000, " ".join("y" * 5000)),
    ]
    input_rows = [
        (page_id, "https://full.example/", source)
        for page_id, (source, _) in enumerate(site_pages)
    ]
    input_rows.append((101, "https://small.example/", "<p>z"))
    monkeypatch.setattr(extraction, "MEMBERS_PER_LOT", 7)
    pages_df = pages(spark, input_rows).coalesce(1)
    wrappers_df = infer_wrappers(pages_df)
    assert [row[2] for row in rows(extract_main_text(pages_df, wrappers_df))] == [
        *(text for _, text in site_pages),
        "z",
    ]
    assert rows(wrappers_df) == rows(
        infer_wrappers(pages(spark, input_rows[::-1]).repartition(5, "page_id"))
    )

    (_, page_count, wrapper_bytes), _ = rows(wrappers_df)
    wrapper = Wrapper.from_bytes(wrapper_bytes)
    assert page_count == 101 and str(wrapper).count("</>") < 100
    assert slot_chars(wrapper.root) == sum(
        len(re.sub("<.*?>", "", source)) for source, _ in site_pages
    )


def test_edge_case_rows(spark):
    duplicate_row = (4, "http://copies.example/", "<div class=x>The same</div>")
    words = prose("long", 30_000).split()
    input_rows = [
        (1, "http://a.example/1", None),
        (2, "http://a.example/2", ""),
        (3, "http://a.example/3", "".join(f"<p>{word}" for word in words)),
        duplicate_row,
        duplicate_row,
        (5, None, "<p>No url"),
        (None, "not a url", "<p>No id"),
    ]
    expected_texts = [
        "No id",
        "",
        "",
        " ".join(words),
        "The same",
        "The same",
        "No url",
    ]
    assert [
        row[2] for row in rows(extract_main_text(pages(spark, input_rows)))
    ] == expected_texts
    assert rows(extract_main_text(pages(spark, []))) == []

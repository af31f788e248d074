"""Test that HTML extraction keeps the full article and removes boilerplate. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import check_operator_contract
from tillwatch.llm.html_blocks import split_blocks
from tillwatch.llm.html_text import (
    BlockRules,
    Label,
    extract_main_text,
    select_main_blocks,
)

FIRST, SECOND, ASIDE = (
    " ".join(
        [
            f"The {topic} of the valley is older than the town, and it was rebuilt in the spring."
        ]
        * 3
    )
    for topic in ("bridge", "mill", "gossip")
)
MEDIUM_PARAGRAPH = "It is said that the miller was a friend of the mayor, and that he paid for the roof."
KEYWORDS = "bridge mill valley river stone timber wheel flour harvest market history tourism photos maps"
TAGS = "a b p li td br h1 div nav main article svg script html".split()
NAV_LINKS = (
    '<a href="/">Home</a> | <a href="/news">News</a> | <a href="/about">About us</a>'
)


def extract_main_texts(html: str) -> list[str]:
    return [block.text for block in select_main_blocks(split_blocks(html))]


@pytest.mark.parametrize(
    "html, label",
    [
        (FIRST, Label.GOOD),
        (MEDIUM_PARAGRAPH, Label.NEAR_GOOD),
        ("Yes.", Label.SHORT),
        (KEYWORDS, Label.BAD),
        (f"<a>{FIRST}</a>", Label.BAD),
        (f"<footer>{FIRST}</footer>", Label.BAD),
        (f"<article>{KEYWORDS}</article>", Label.NEAR_GOOD),
    ],
)
def test_first_pass_classifies_blocks(html, label):
    assert list(map(BlockRules().label, split_blocks(html))) == [label]


def test_short_blocks_inherit_neighbour_labels_without_semantic_markup():
    blocks = [
        "Welcome",
        NAV_LINKS,
        "Today",
        "<h2>Bridges</h2>",
        FIRST,
        "Yes.",
        SECOND,
        "No.",
        MEDIUM_PARAGRAPH,
        "Top",
        NAV_LINKS,
        MEDIUM_PARAGRAPH,
    ]
    html = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_main_texts(html) == [
        "Bridges",
        FIRST,
        "Yes.",
        SECOND,
        "No.",
        MEDIUM_PARAGRAPH,
    ]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize(
    "boilerplate",
    [
        f"<nav><p>{ASIDE}</nav>",
        f"<aside><article><p>{ASIDE}</p></article></aside>",
        f"<footer>{ASIDE}</footer>",
        f"<header><p>{ASIDE}</p></header>",
        f'<div class="box cookieNotice">{ASIDE}</div>',
        f'<section id="comments"><h3>Replies</h3><div><p>{ASIDE}</p></div></section>',
        f'<div role="complementary">{ASIDE}</div>',
        f"<form><label>{ASIDE}</label><input name=q><button>Go</button></form>",
        f'<div style="display: none">{ASIDE}</div>',
        f'<script>let end = "</p>{ASIDE}";</script><style>p {{}}</style><!-- {ASIDE} -->',
        f"<ul><li>{NAV_LINKS}<li>{NAV_LINKS}</ul>",
    ],
)
def test_removes_boilerplate_at_any_position(tag, boilerplate):
    article = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p>{boilerplate}<p>{SECOND}<p>{KEYWORDS}</p><p>The end.</p>"
    html = f"<html><head><title>Site</title></head><body>{boilerplate}<{tag}>{article}</{tag}>{boilerplate}</body>"
    assert extract_main_texts(html) == [
        "Title",
        FIRST,
        "Short.",
        SECOND,
        KEYWORDS,
        "The end.",
    ]


@pytest.mark.parametrize(
    "page",
    [
        "<main>{0}</main>{1}",
        "{1}<div>{0}</div>",
        "<main><div>{0}</div>{1}</main>",
        "{1}<div>{0}</div>{1}{1}",
    ],
)
def test_teaser_in_article_tag_does_not_replace_main_content(page):
    main_content = (
        f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>The end.</p>"
    )
    teaser = '<article><h3><a href="/next">More from the valley</a></h3></article>'
    assert extract_main_texts(page.format(main_content, teaser)) == [
        "Title",
        FIRST,
        "Short.",
        SECOND,
        "The end.",
    ]


def test_block_rules_apply_outside_long_article():
    html = f"<p>Welcome</p><article><p>{FIRST}<p>{SECOND}</article><div><p>{ASIDE}<p>{KEYWORDS}<p>{NAV_LINKS}</div>"
    assert extract_main_texts(html) == [FIRST, SECOND, ASIDE]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<article><p> A &amp;amp; b&#233;\n\t c&nbsp;&#x1F600; &lt;p&gt; </p>",
            ["A &amp; bé c 😀 <p>"],
        ),
        (
            "<article><p><b>un<i>closed<br><p>a<br>b<br> <br>c</article><footer>x",
            ["unclosed", "a b", "c"],
        ),
        ('<ARTICLE><P title="a > b">Buy <span class="ad">now</span>less', ["Buy less"]),
        (
            "<article><header><h1><a>Title</a></h1><p>By someone</p></header><p>Text</p>",
            ["Title", "Text"],
        ),
        (
            "<header><h1>Site</h1></header><main><h1>Title</h1><article>Text</article><p>More</main>",
            ["Title", "Text"],
        ),
        (
            f"<article><p>Post</p><article><p>{ASIDE}</p></article></article><div>{ASIDE}</div>",
            ["Post", ASIDE],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar"><article class="tag-social">Text',
            ["Text"],
        ),
        (
            f"<article><p>{FIRST}</p><h3>See also</h3><p>{NAV_LINKS}</p></article>",
            [FIRST],
        ),
        (f"<article><![if x]>a &#{'0' * 5000}65; &#{'9' * 5000};", ["a A \ufffd"]),
        ("<article>" + "<div><b>" * 20_000 + "deep", ["deep"]),
        (f"<nav>{NAV_LINKS}</nav>", []),
    ],
    ids=range(11),
)
def test_handles_markup_edge_cases(html, text):
    assert extract_main_texts(html) == text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&/![-; x",
                MEDIUM_PARAGRAPH,
                *(f"<{slash}{tag}>" for slash in ("", "/") for tag in TAGS),
            ]
        )
    )
)
def test_arbitrary_markup_produces_nonempty_normalised_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_main_texts("".join(fragments))
    )


def test_handles_edge_case_rows(spark):
    results = check_operator_contract(
        spark,
        extract_main_text,
        f"<nav>x</nav><article>{f'<p>{FIRST} 😀' * 10_000}",
        column="html",
    )
    assert [
        (results[sample].text, results[sample].n_chars) for sample in ("null", "empty")
    ] == [("", 0)] * 2
    assert results["text"].text == "\n".join([f"{FIRST} 😀"] * 10_000)
    assert (results["text"].n_chars, results["text"].n_dropped_blocks) == (
        len(results["text"].text),
        1,
    )

"""Test main-text extraction on synthetic pages that the decision tree was not trained on."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedrecon.llm.decision_tree import Split, classify, fit_tree
from feedrecon.llm.example_pages import generate_example_pages
from feedrecon.llm.html_blocks import compute_block_features, extract_text_blocks
from feedrecon.llm.main_text import (
    label_blocks,
    fit_main_text_classifier,
    extract_main_text,
    with_main_text,
)
from feedrecon.sources.tables import create_local_df
from tests.comparison import collect_sorted
from tests.llm.corpus import generate_text

FIRST, SECOND, OTHER = (" ".join(generate_text(seed, 70).split()) for seed in range(3))
BODY = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><h2>More</h2><p>{SECOND}</p>"
ARTICLE = f"A title {FIRST} Short. More {SECOND}"
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">All news</a><li><a href="/c">Contact</a></ul>'

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}
        <footer>Filed under things</footer></article><section id="comments"><article><p>{OTHER}
        </p></article></section></main><aside><p>{OTHER}</p></aside><footer>&copy; Us</footer>""",
    "named": f"""<div class="cookie-banner"><p>{OTHER}</p></div><div id="topNav">{MENU}</div>
        <div class="page has-sidebar"><div class="post-content">{BODY}<div class="ad">{OTHER}</div>
        </div><div id="sidebar"><p>{OTHER}</p></div></div><div class="footer">Imprint</div>""",
    "bare": f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>All rights kept</div>",
    "tables": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>{MENU}</table>",
    "one form": f"<form>{MENU}<article>{BODY}</article><label>Search this site</label></form>",
    "clutter": f"""<title>T</title><style>p{{}}</style><article><script>a="</p>"</script>{BODY}
        <!-- note --><p hidden>Hidden</p><noscript><p>Enable it</p></noscript><form><p>{OTHER}</p>
        <button>Send</button></form><div><h3>2 Comments</h3><p>{OTHER}</p></div></article>""",
    "cut off": f'<p class="advert">{OTHER}<article>{BODY.replace("</p>", "")}<a hre',
    "wrapped": f"""<div class="site menu-closed"><header><h1>Site</h1></header>
        <div class="content-sidebar-wrap"><article>{BODY}<div class="ad">{OTHER}</div><form><p>
        {OTHER}</form><h3>Comments</h3><p>{OTHER}</article><div class="sidebar"><p>{OTHER}""",
    "article named like furniture": f'<article class="post comments-open">{BODY}</article>',
    "unclosed furniture": f"<header>Site<nav>{MENU}<article>{BODY}</article><footer>{OTHER}",
    "self-closed": f"""<script src="a.js"/><svg><title/></svg><article>{BODY}
        <script src=/lib/>hidden()</script></article>""",
    "header in main": f"<main><header>{BODY.replace('</h1>', '</h1></header>')}</main>",
    "linked headline": f"<article>{BODY.replace('A title', '<a href=/t>A title</a>')}</article>",
    "anchors": f'<article><section id="using-the-menu">{BODY}</section></article>',
    "teasers": f"""<article>{BODY}</article><article><h3><a href="/x">Next</a></h3><p>{OTHER}
        </article><aside><article><h1>Elsewhere</h1>{f"<p>{OTHER}" * 9}</article></aside>""",
}

PAGES_WITHOUT_ARTICLE = [
    f"<header><h1>Site</h1><p>{OTHER}</p></header><nav>{MENU}</nav>",
    '<header><div class="content"><h1>Site</h1></div></header>',
    f'<article></article><section id="comments"><article><p>{OTHER}</p></article></section>',
]

BROKEN_MARKUP = [
    *'<>/&#;! -[]="x',
    *("<nav>", "<article>", "<main>", "<h1>", "</h2>"),
    *(
        "<p>",
        "</p>",
        "<a",
        "<h2>",
        "Comments",
        "<svg>",
        "<td>",
        "<script",
        "&#" + "9" * 5_000,
    ),
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_main_text_classifier(generate_example_pages(spark))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(tree, layout):
    assert extract_main_text(LAYOUTS[layout], tree) == ARTICLE


@pytest.mark.parametrize("number", range(len(PAGES_WITHOUT_ARTICLE)))
def test_boilerplate_only_page_returns_empty_text(tree, number):
    assert extract_main_text(PAGES_WITHOUT_ARTICLE[number], tree) == ""


def test_normalizes_html_entities_whitespace_and_inline_markup(tree):
    html = "<article><h1>x</h1><p>\n a&amp;lt;b&#233;&nbsp; <b>bo</b>ld<br>next\t&bogus; <p>1 < 2"
    assert extract_main_text(html, tree) == "x a&lt;bé bold next &bogus; 1 < 2"


def test_block_classification_accuracy_on_unseen_pages(spark, tree):
    blocks = label_blocks(generate_example_pages(spark, range(1_000, 1_090))).collect()
    assert (
        np.mean([classify(tree, block.features) == block.is_main for block in blocks])
        > 0.96
    )


def test_block_features_match_expected_values():
    blocks = extract_text_blocks(
        '<nav><a href="/">ab</a></nav><p>ef <a href="/">g h i j</a></p><h2>k'
    )
    assert compute_block_features(blocks).tolist() == [
        [1, 1, 0, 0, 5, 7 / 9, 1, 0, 0, 0],
        [5, 7 / 9, 1, 1, 1, 0, 0, 0, 0, 1],
        [1, 0, 5, 7 / 9, 0, 0, 0, 0, 1, 0],
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(BROKEN_MARKUP)))
def test_handles_malformed_html(tree, fragments):
    text = extract_main_text("".join(fragments), tree)
    assert text == " ".join(text.split())


def test_fit_tree_selects_best_split_and_merges_identical_leaves():
    features = np.array([[n % 2, n] for n in range(10)], float)
    assert fit_tree(features, features[:, 1] > 6, 3, 1) == Split(1, 6.5, False, True)
    assert fit_tree(features, features[:, 1] > 8, 3, 4) is False
    assert fit_tree(features[:0], np.zeros(0, bool), 3, 1) is True


def test_handles_edge_cases_and_empty_input(spark, tree):
    long_page = "<article>" + "<div>" * 5_000 + f"<p>{FIRST}</p>" * 3_000
    html_pages = [
        None,
        "",
        "<nav>Menu</nav>",
        LAYOUTS["bare"],
        LAYOUTS["bare"],
        long_page,
    ]
    rows = [(page_id or None, html, 0) for page_id, html in enumerate(html_pages)]
    pages_df = create_local_df(spark, rows, "page_id long, html string, text int")
    texts = [
        text
        for _, text in collect_sorted(with_main_text(pages_df, tree), "page_id", "text")
    ]
    assert texts == ["", "", "", ARTICLE, ARTICLE, " ".join([FIRST] * 3_000)]
    assert with_main_text(pages_df.limit(0), tree).isEmpty()
    assert fit_main_text_classifier(generate_example_pages(spark, range(0))) is True

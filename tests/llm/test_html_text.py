"""The pages in these tests, including their reader comments, are synthetic."""

import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.crf import LinearChainCRF, fit_crf, compute_marginals
from logweir.llm.html_blocks import leaf_blocks
from logweir.llm.html_text import (
    PRIOR_WEIGHTS,
    block_features,
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

PAGES_SCHEMA = "page_id bigint, html string"
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About us")
    )
    + "</ul>"
)
TITLE = "A title"
FIRST = f"{prose(1)}."
SECOND = f"{prose(2, 45)}."
ITEM = "one short point"
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><h2>More</h2><ul><li>{ITEM}</li></ul><p>{SECOND}</p>"
ARTICLE = "\n".join([TITLE, FIRST, "More", ITEM, SECOND])
FILLER_PARAGRAPH = f"<p>{prose(3, 30)}.</p>"

NAV = f"<nav>{MENU}</nav>"
HEADLINE = f"<h1>{TITLE}</h1>"
LEAD = f"<p>{FIRST}</p>"
BODY_AFTER_LEAD = BODY.removeprefix(HEADLINE + LEAD)
TEASER = f'<article><h3><a href="/other">Other</a></h3>{FILLER_PARAGRAPH}</article>'

TAGS = "a article b br div form h1 h2 header html li main nav p script section svg td tr".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "x",
    " ",
    "<",
    "&#0;",
    "<!--",
    "<![",
    "<p class>",
]
HTML_FRAGMENTS += [
    "<h2>Comments</h2>",
    "<b hidden>",
    "<section><p>x",
    "<div><p>x</div>",
    "<div class=ad>x</div>",
]

LAYOUTS = [
    f"<header>Site{MENU}</header><main><article>{BODY}</article><section>{FILLER_PARAGRAPH}</section></main><footer>x</footer>",
    f'<div id="top-menu">{MENU}</div><div class="post has-sidebar">{BODY}</div><div class="sidebar">{FILLER_PARAGRAPH}</div>',
    f'<article>{BODY}<div class="ad">Buy.</div><div id="comments"><article>{FILLER_PARAGRAPH * 9}</article></div></article>',
    f'<div class="cookieNotice">{FILLER_PARAGRAPH}</div><div id="content">{BODY}<form><p>Sign up.</p></form></div>',
    f"<div>{MENU}</div><div>{BODY}</div><div><div>{FILLER_PARAGRAPH}</div><div>{FILLER_PARAGRAPH}</div></div><div>&copy; x</div>",
    f'<form id="page"><nav>{MENU}</nav><div>{BODY}</div><div class="comments">{FILLER_PARAGRAPH}</div></form>',
    f'<div class="layout sidebar-left"><article>{BODY}</article><aside>{FILLER_PARAGRAPH}</aside></div>',
    f"<div>{MENU}</div><div>{BODY.replace('<p>', '<div><p>').replace('</p>', '</div>')}</div><div>a{FILLER_PARAGRAPH}</div>",
    f'<main><div class="css-1ad3f">{BODY}</div><div role="navigation">{MENU}</div></main>',
    f"<table><tr><td>{MENU}<td>{BODY}<tr><td>&copy; x</table>",
    f"<article><header><h1>{TITLE}</h1></header>{BODY.partition('</h1>')[2]}<p hidden>no</p></article>",
    # Comments and teasers.
    f"{NAV}<main>{TEASER}<article>{BODY}</article><section><h2>You may like</h2>{TEASER * 2}</section></main>",
    f"{NAV}<article>{BODY}<section><article><b>Ansa</b>{FILLER_PARAGRAPH}</article></section></article>",
    f'{NAV}<div id="content"><div>{BODY}</div><div class="discussion">{FILLER_PARAGRAPH * 3}</div></div>',
    f"<div>{MENU}</div><div>{BODY}</div><div><h3>12 Comments</h3>{FILLER_PARAGRAPH * 12}</div>",
    # Concatenated or misleading class names and IDs.
    f'<div id="mainnav">{MENU}</div><div id="maincontent">{BODY}<div class="commentlist">{FILLER_PARAGRAPH * 6}</div></div>',
    f'{NAV}<article class="post comments-open commentary">{BODY}</article><footer>x</footer>',
    f'<main class="ad-free">{BODY}<div role="search">Search</div><div role="dialog">{FILLER_PARAGRAPH}</div></main>',
    f'<div>{MENU}</div><div itemprop="articleBody">{BODY}</div><div>{FILLER_PARAGRAPH * 9}</div>',
    f"<nav>{MENU}<article>{BODY.replace('<h2>', '<h2 class=section-header>')}</article><footer>x</footer>",
    # Articles split across multiple containers.
    f'<div>{MENU}</div><div><div>{HEADLINE}{LEAD}</div><div class="ad">Buy.</div><div>{BODY_AFTER_LEAD}</div></div>',
    f"<div>{MENU}</div><div>{HEADLINE}<section>{LEAD}</section><section>{BODY_AFTER_LEAD}</section></div><div>&copy; x</div>",
    f"<div>{MENU}</div><div>{HEADLINE}<div>{LEAD}{BODY_AFTER_LEAD}</div></div><div>&copy; x</div>",
    f'<h1><a href="/">Site</a></h1>{NAV}{HEADLINE}<div class="article-body">{LEAD}{BODY_AFTER_LEAD}</div>',
    f'{NAV}<div class="post-header">{HEADLINE}</div><div class="post-content">{LEAD}{BODY_AFTER_LEAD}</div>',
    f"{NAV}<article><header><h2>{TITLE}</h2></header>{LEAD}{BODY_AFTER_LEAD}</article>",
    f'<div id="logo"><h1>Site</h1></div>{NAV}<article>{BODY}</article>',
    # Boilerplate inside the article.
    f'<article>{HEADLINE}<p>{FIRST}<span class="ad">Buy</span><i style="display:none">no</i></p>{BODY_AFTER_LEAD}</article>',
    f'<article>{BODY}<div aria-hidden="true">no</div><div aria-label="Advertisement">Buy.</div></article>',
    f"<article>{BODY}<label>Email</label><input><fieldset><legend>Poll</legend></fieldset></article>",
]


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return train_extractor(
        label_by_markup(spark.read.parquet(f"{sample_tables}/pages.parquet"))
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<title>t</title><script>x='</p>'</script><p>a <b>b</b>c<br>d<p>e<br> <br/>f",
            ["a bc d", "e", "f"],
        ),
        ("<p>\n e&amp;lt; &#233;&nbsp;", ["e&lt; é"]),
        (
            "a<div>b<!-- c --></div></div>d</p><![if x]><![bad[ ]]>e",
            ["a", "b", "d", "e"],
        ),
        ("1 < 2 <svg><text>no</text></svg><button>no</button>&", ["1 < 2 &"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("", []),
        ("kept" + "<a " * 100_000, ["kept"]),
        (
            f"<P title='a > b'>&#{'9' * 5000};&#{'0' * 5000}65;<svg/>b<SCRIPT>c",
            ["\N{REPLACEMENT CHARACTER}Ab"],
        ),
        (
            "<pre>a <span class=comment># b</span></pre><p>c <a class=related>d</a>",
            ["a # b", "c d"],
        ),
    ],
    ids=range(9),
)
def test_leaf_blocks(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, database=None, max_examples=2000)
def test_malformed_html_yields_normalized_non_empty_blocks(html):
    blocks = leaf_blocks(html)
    assert all(block.text == " ".join(block.text.split()) != "" for block in blocks)
    assert len(LinearChainCRF(PRIOR_WEIGHTS).decode(block_features(blocks))) == len(
        blocks
    )


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in range(1, 8):
        scores, transitions = rng.normal(size=8), rng.normal(size=(2, 2))
        path_weights = {
            labels: math.exp(
                scores[:length] @ labels
                + sum(transitions[pair] for pair in itertools.pairwise(labels))
            )
            for labels in itertools.product((0, 1), repeat=length)
        }
        crf = LinearChainCRF(
            {str(n): score for n, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        assert tuple(crf.decode([[str(n)] for n in range(length)])) == max(
            path_weights, key=path_weights.get
        )
        marginals, transition_counts = compute_marginals(
            scores[None], np.arange(8)[None] < length, transitions
        )
        assert marginals[0, :length] == pytest.approx(
            np.average(list(path_weights), 0, list(path_weights.values()))
        )
        zero_to_one_counts = [
            list(itertools.pairwise(labels)).count((0, 1)) for labels in path_weights
        ]
        assert transition_counts[0, 1] == pytest.approx(
            np.average(zero_to_one_counts, weights=list(path_weights.values()))
        )


def test_crf_learns_to_label_featureless_items_from_neighbours():
    positive = [["on"], [], []]
    negative = [["off"], [], []]
    crf = fit_crf([positive, negative], [[True] * 3, [False] * 3], {})
    assert (crf.decode(positive), crf.decode(negative)) == ([True] * 3, [False] * 3)


def test_extracts_main_text_from_unseen_layouts(spark, model):
    extracted_df = extract_main_text(
        make_df(spark, list(enumerate(LAYOUTS)), PAGES_SCHEMA), model
    )
    assert_rows_equal(
        extracted_df.select("page_id", "text"),
        [(page_id, ARTICLE) for page_id in range(len(LAYOUTS))],
    )


@pytest.mark.parametrize("html", LAYOUTS, ids=range(len(LAYOUTS)))
def test_prior_weights_extract_main_text_without_training(html):
    blocks = leaf_blocks(html)
    content_blocks = itertools.compress(
        blocks, LinearChainCRF(PRIOR_WEIGHTS).decode(block_features(blocks))
    )
    assert "\n".join(block.text for block in content_blocks) == ARTICLE


def test_handles_edge_case_pages_and_conflicting_columns(spark, model):
    long_page = f"<article>{'<p>word.</p>' * 30_000}</article>", "\n".join(
        ["word."] * 30_000
    )
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        (FIRST, FIRST),
        long_page,
    ]
    pages = with_conflicting_columns(
        make_df(spark, [(None, html) for html, _ in cases * 2], PAGES_SCHEMA), "text"
    )
    assert_rows_equal(extract_main_text(pages, model).select("html", "text"), cases * 2)


def test_training_labels_override_prior_weights(spark):
    pages = [
        (f"<div><p>{prose(n)}</p></div><pre>code {n}</pre>", f"code {n}")
        for n in range(20)
    ] + [(None, None)]
    code_model = train_extractor(make_df(spark, pages, "html string, main_text string"))
    assert_rows_equal(
        extract_main_text(
            make_df(spark, [(0, pages[3][0])], PAGES_SCHEMA), code_model
        ).select("text"),
        [("code 3",)],
    )

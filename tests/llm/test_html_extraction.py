import html
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.crf import Chain, ChainModel, compute_marginals
from tallyhouse.llm.html_blocks import extract_leaf_blocks
from tallyhouse.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    generate_labelled_pages,
)
from tallyhouse.llm.html_features import extract_features
from tallyhouse.llm.html_layouts import labelled_page
from tests.llm.samples import to_multiset, collect_by_id, prose

FIRST = prose(1, 60)
SECOND = prose(2, 45)
CHATTER = prose(3, 70)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
ARTICLE_HTML = f"<h1>Headline</h1><p>{FIRST}<h2>Part two</h2><p>Yes.</p><ul><li>one item<li>another</ul><p>{SECOND}</p>"
ARTICLE_TEXT = "\n\n".join(
    ["Headline", FIRST, "Part two", "Yes.", "one item", "another", SECOND]
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU_HTML}</header><div class="cookie-banner">We use cookies.</div><main>
        <article>{ARTICLE_HTML}<div class="ad-slot">Buy now.</div><footer>Filed under news.</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><form><label>Your mail</label><button>Send</button></form>""",
    "named": f"""<div class="page has-sidebar"><div id="topNav">{MENU_HTML}</div><div class="post-body">{ARTICLE_HTML}</div>
        <div class="user_comments"><p>{CHATTER}</p></div><div role="contentinfo">Made by us.</div></div>""",
    "bare": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>&copy; 2020 Somebody</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href='/about'>About us</a></table>",
    "inside a form": f"<form><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>Made by us.</footer></form>",
    "misnamed wrapper": f'{MENU_HTML}<div class="sidebar-right"><div class="post">{ARTICLE_HTML}</div><aside>Hello.</aside></div>',
    "teasers": f'<div id="content">{ARTICLE_HTML}</div>'
    + "<article><h3><a>More</a></h3><p>Read on.</p></article>" * 3,
    "fragment": ARTICLE_HTML,
}


def make_pages(spark, htmls):
    return spark.createDataFrame(
        [(page_id, None, page) for page_id, page in enumerate(htmls)],
        jobs.SCHEMAS["pages"],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_labelled_pages(make_pages(spark, [])))


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    for length in range(1, 7):
        scores, transitions = rng.normal(size=length), rng.normal(size=(3, 2, 2))
        edge_types = rng.integers(3, size=length)
        labellings = np.array(list(product([0, 1], repeat=length)))
        path_scores = labellings @ scores + transitions[
            edge_types[1:], labellings[:, :-1], labellings[:, 1:]
        ].sum(axis=1)
        model = ChainModel(
            {str(i): score for i, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        assert (
            model.decode(Chain([[str(i)] for i in range(length)], edge_types))
            == labellings[path_scores.argmax()].tolist()
        )
        marginals, _ = compute_marginals(
            np.tile(scores, 2),
            transitions[np.tile(edge_types, 2)],
            np.array([length, length]),
        )
        assert marginals == pytest.approx(
            np.tile(np.exp(path_scores) @ labellings / np.exp(path_scores).sum(), 2)
        )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a <b>b</b>c<br>d\n\t e&nbsp;<p>f", ["a bc d e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2 && 3",
            ["<p> &amp; ééé 1 < 2 && 3"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p><p>"</SCRIPT><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ('<div title="a>b">a<p>b</p>c</span></div></div>d', ["a", "b", "c", "d"]),
        (
            '<p hidden>a</p><p style="display: none">b<p>c<svg/>d<svg><text>e</text></svg>',
            ["cd"],
        ),
        ("<p>a<a href='cut off", ["a"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=range(7),
)
def test_extract_leaf_blocks_decodes_entities_and_handles_malformed_html(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


def test_extracts_full_article_without_boilerplate_from_handwritten_layouts(
    spark, model
):
    texts = collect_by_id(extract_main_text(make_pages(spark, LAYOUTS.values()), model))
    assert {name: texts[n].text for n, name in enumerate(LAYOUTS)} == dict.fromkeys(
        LAYOUTS, ARTICLE_TEXT
    )


def test_held_out_layouts_are_labelled_accurately(model):
    is_correct = []
    for seed in range(10**6, 10**6 + 300):
        blocks = extract_leaf_blocks(
            labelled_page(
                [prose(seed + n, 5 + 13 * n) for n in range(1 + seed % 7)], seed
            )
        )
        is_correct += [
            label == block.element.label
            for label, block in zip(model.decode(extract_features(blocks)), blocks)
        ]
    assert np.mean(is_correct) > 0.98


def test_handles_edge_case_pages(spark, model):
    long_page = f"<article>{f'<p>{FIRST}' * 20_000}</article>"
    nested_page = "<div><span>" * 20_000 + ARTICLE_HTML + "</b>" * 20_000
    pages = make_pages(
        spark, [None, "", f"<nav>{MENU_HTML}</nav>", long_page, nested_page]
    ).withColumn("text", F.lit(1))
    expected = ["", "", "", "\n\n".join([FIRST] * 20_000), ARTICLE_TEXT]
    assert to_multiset(
        extract_main_text(pages.union(pages), model), "page_id", "text"
    ) == dict.fromkeys(enumerate(expected), 2)
    assert extract_main_text(make_pages(spark, []), model).collect() == []
    assert ChainModel({}, [[[0, 0], [0, 0]]]).decode(Chain([[], []], [0, 0])) == [
        False,
        False,
    ]


def test_job_extracts_article_from_every_sample_page(spark, samples):
    data_dir = f"{samples}/sf0.1"
    texts = collect_by_id(jobs.page_texts(spark, data_dir))
    for page in jobs.read_table(spark, data_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page.html)[0]
        )
        expected = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert texts[page.page_id][1:] == (page.url, expected, len(expected))

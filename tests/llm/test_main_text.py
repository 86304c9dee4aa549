"""Tests for main-text extraction, using synthetic pages that include malformed HTML."""

from __future__ import annotations

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.samples import prose, with_conflicting_columns
from tillhouse.llm.boosting import fit_boosted_trees
from tillhouse.llm.corpus import read_table
from tillhouse.llm.dom import DomForest
from tillhouse.llm.main_text import (
    decode,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from tillhouse.llm.page_examples import example_page, generate_synthetic_pages
from tillhouse.sources.frames import create_local_dataframe

# Handwritten layouts that differ from the training layouts. `@` is a placeholder for filler text.
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
COMMENT = "<div class=c><span>ann</span><p>@ @ @ @ @</p><p>@ @ @</p></div>"
LAYOUTS = {
    "semantic": """<header><h1>The Daily</h1><nav>{menu}</nav></header>
        <div role=dialog><p>@</p><button>Agree</button></div>
        <main><article><header><h1>{title}</h1></header>{body}<footer>@</footer></article>
        <section id=comments><h2>Readers</h2><article><p>@ @</p><p>@</p></article>
        <article><p>@ @ @</p></article></section></main>
        <aside><h3>About</h3><p>@ @</p></aside><footer><p>@</p></footer>""",
    "named": """<div id=page class="site has-sidebar"><div id=topNav>{menu}</div>
        <div class=cookieNotice>@</div><div id=content><div class=post><h2>{title}</h2>
        <div class=post-body>{body}</div><div class=post-share><a href=#>Share</a></div></div>
        <div class=comments><div class=comment><div class=content><p>@ @ @</p></div></div></div>
        </div><div id=sidebar><div><p>@ @</p></div></div><div id=footer>@</div></div>""",
    "nameless": """<div class=c1>{menu}</div><div class=c2>@ <a href=#>Accept</a></div>
        <div class=c3><div class=c4><h1>{title}</h1>{body}</div>
        <div class=c5>{menu}<p>@</p></div></div><div class=c6><div class=c7><b>ann</b><p>@</p></div>
        <div class=c7><b>bo</b><p>@</p></div></div><div class=c8>&copy; @</div>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td class=left>{menu}<td><h1>{title}</h1>{body}
        <tr><td colspan=2>&copy; @</table>""",
    "in a form": """<form id=aspnetForm><div class=header>{menu}</div><div class=main>
        <h1>{title}</h1><div class=advert><p>@</p></div>{body}</div>
        <div class=footer>@</div></form>""",
    "bare": "<nav>{menu}</nav><h1>{title}</h1>{body}<footer>@</footer>",
    "cluttered article": """<article><h1>{title}</h1><aside><p>@</p></aside>{body}
        <form><p>@</p><input></form><div class=comments><p>@ @</p><p>@</p></div></article>""",
    "never closed": "<nav>{menu}<div class=ad>@</div><article><h1>{title}</h1>{body}<footer>@",
    "long thread": "<nav>{menu}</nav><div class=story><h1>{title}</h1>{body}</div>"
    f"<div id=reader-comments><h3>12 comments</h3>{12 * COMMENT}</div><footer>@</footer>",
    "compound names": """<div id=topnav>{menu}</div><div id=maincontent><h1>{title}</h1>
        <div class=adbox><p>@</p></div>{body}<div class=commentlist><p>@ @</p><p>@</p></div>
        <div class=cookiebar><p>@</p></div></div><div id=pagefooter><p>@</p></div>""",
    "inline adverts": """<nav>{menu}</nav><article><h1>{title}</h1><ins class=adsbygoogle>@</ins>
        <p class=advert>@</p>{body}<span class=sponsored><p>@</p></span></article>""",
    "custom elements": """<app-header>{menu}<p>@</p></app-header>
        <app-article><h1>{title}</h1>{body}</app-article>
        <app-comments><p>@ @</p><p>@</p></app-comments><app-footer><p>@</p></app-footer>""",
    "boxed paragraphs": """<div id=root><div>{menu}</div><div><article>
        <div><div><h1>{title}</h1></div></div>{boxed}</article></div><div><p>@</p></div></div>""",
    "linked title": "<nav>{menu}</nav><article><h1><a href=/x>{title}</a></h1>{body}</article>",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b> \n c&nbsp;&amp;lt;&#x1F600;<p>d<br>e",
            ["ab c &lt;😀", "d", "e"],
        ),
        ('<script>x="</p>"</script><!-- <p>no --><STYLE>p{}</STYLE>a', ["a"]),
        ('<p title="a>b">1 < 2', ["1 < 2"]),
        pytest.param(
            f"a&#{'9' * 5000};", ["a\N{REPLACEMENT CHARACTER}"], id="huge reference"
        ),
        ("<div>a<p>b</div>c</p></span>d", ["a", "b", "c", "d"]),
        (
            '<p hidden>a</p><div style="display: none"><p>b</div><p class="not hidden">c',
            ["c"],
        ),
        (
            "<title>a</title><p>b<button>c</button><select><option>d</select> e<a href='",
            ["b e"],
        ),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert list(DomForest([page]).texts.values()) == blocks


@pytest.mark.parametrize("seed", range(10))
def test_decode_finds_optimal_tree_consistent_labels(seed):
    rng = Random(seed)
    parents = [0, *(rng.randrange(node) for node in range(1, 9))]
    log_odds = [rng.uniform(-2, 2) for _ in parents]
    masks = product([False, True], repeat=len(parents))
    valid_masks = (
        mask
        for mask in masks
        if all(mask[p] for p, selected in zip(parents, mask) if selected)
    )
    assert tuple(decode(parents, log_odds)) == max(
        valid_masks, key=lambda mask: np.dot(mask, log_odds)
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 6000)).astype(np.float32)
    labels = features[0] * features[1] > 0
    trees = fit_boosted_trees(features[:, :4000], labels[:4000], trees=60)
    assert np.mean((trees.log_odds(features[:, 4000:]) > 0) == labels[4000:]) > 0.93


def test_block_precision_and_recall_on_unseen_layouts(model):
    pages, expected = zip(*map(example_page, range(10_000, 10_400)))
    actual, expected = (
        {
            (page_id, block)
            for page_id, text in enumerate(texts)
            for block in text.splitlines()
        }
        for texts in (predict_main_texts(pages, model), expected)
    )
    assert len(actual & expected) > 0.96 * max(len(actual), len(expected))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_handwritten_layouts(model, layout):
    rng, pages, expected = Random(0), [], []
    for _ in range(50):
        word_counts = [6, *(rng.randint(2, 80) for _ in range(rng.randint(2, 9)))]
        title, *body = blocks = [
            " ".join(prose(rng, n_words).split()) for n_words in word_counts
        ]
        page = re.sub("@", lambda _: prose(rng, rng.randint(4, 25)), LAYOUTS[layout])
        paragraphs = "".join(map("<p>{}</p>".format, body))
        nested_paragraphs = "".join(map("<div><div><p>{}</p></div></div>".format, body))
        pages.append(
            page.format(
                menu=MENU, title=title, body=paragraphs, boxed=nested_paragraphs
            )
        )
        expected.append("\n".join(blocks))
    assert sum(map(str.__eq__, predict_main_texts(pages, model), expected)) >= 48


def test_extracts_exact_article_from_sample_pages(spark, model, large_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages_df = read_table(spark, large_dir, "pages")
    expected = [
        (*row[:2], extract_article(row[2]), len(extract_article(row[2])))
        for row in collect_sorted_rows(pages_df)
    ]
    assert collect_sorted_rows(extract_main_text(pages_df, model)) == expected


def test_handles_edge_case_pages(spark, model):
    blocks = [" ".join(prose(Random(seed), 30).split()) for seed in range(8000)]
    long_page = f"<article><h1>{'<p>'.join(blocks)}</article>"
    pages = [
        None,
        "",
        "<",
        "<div>" * 30_000,
        "<a " * 30_000,
        f"<nav>{MENU}</nav>",
        long_page,
        long_page,
    ]
    rows = [
        (page_id, None, page)
        for page_id, page in zip([None, 1, 2, 3, 4, 5, 6, 6], pages)
    ]
    texts = [
        row[2]
        for row in collect_sorted_rows(
            extract_main_text(make_pages_df(spark, rows), model)
        )
    ]
    assert texts[:2] + texts[3:6] == [""] * 5 and texts[6:] == ["\n".join(blocks)] * 2
    assert extract_main_text(make_pages_df(spark, []), model).collect() == []


def test_model_is_independent_of_partitioning(spark):
    pages_df = generate_synthetic_pages(spark, 60)
    model_a, model_b = (
        fit_extractor(pages_df.repartition(n_partitions), max_nodes=1000)
        for n_partitions in (1, 5)
    )
    assert np.array_equal(model_a.leaves, model_b.leaves)


def test_fit_requires_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extractor(
            create_local_dataframe(
                spark, [("<p>a", None)], "html string, main_text string"
            )
        )

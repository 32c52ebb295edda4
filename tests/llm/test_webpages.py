"""Main-text extraction generalizes to unseen layouts. All pages are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.llm import queries
from cohortwise.llm.webpages import extraction
from cohortwise.llm.webpages.dom import parse_page
from cohortwise.llm.webpages.layouts import practice_page
from cohortwise.llm.webpages.tree_model import Forest, TreeModel
from cohortwise.operators.frames import create_small_dataframe
from tests.llm.corpus import prose, read_rows

TITLE = "River levels fall"
ONE, TWO, THREE = (
    f"{prose(seed, n_words)}." for seed, n_words in enumerate([45, 3, 60])
)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
STORY = f"<h1>{TITLE}</h1>{BODY}"
MENU = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Contact")
)
READER_COMMENT = f"<div><b>Reader</b><p>{prose('remark', 70)}.</p></div>"
COOKIE_NOTICE = (
    "We use cookies to make this site work, and by staying you agree to that."
)

LAYOUTS = {
    "semantic": f"""<header><h1>Daily Site</h1><nav><ul>{MENU}</ul></nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{BODY}<footer>Filed under water.</footer></article>
        <section>{READER_COMMENT * 5}</section></main><aside><p>{COOKIE_NOTICE}</p></aside>""",
    "class names": f"""<div id="cookieBar">{COOKIE_NOTICE}</div><div class="page has-sidebar">
        <div class="post-body">{STORY}</div><div id="comments">{READER_COMMENT * 30}</div>
        <div class="sidebar"><p>{prose("about", 150)}.</p></div></div>""",
    "no hints": f"""<div class="c1"><ul>{MENU}</ul></div><div class="c2">{COOKIE_NOTICE}</div>
        <div class="c3">{STORY}</div><div class="c4">{READER_COMMENT * 3}</div><div>© Daily Site</div>""",
    "table": f"""<table><tr><td colspan=2>Daily Site<tr><td><ul>{MENU}</ul><td>{STORY}
        <tr><td>{COOKIE_NOTICE}</table>""",
    "all in a form": f'<form><ul>{MENU}</ul><div id="x">{STORY}</div><p>{COOKIE_NOTICE}</p></form>',
    "furniture inside": f"""<article><h1>{TITLE}</h1><p>{ONE}</p><div class="ad">{COOKIE_NOTICE}</div>
        <p>{TWO}</p><form><p>{COOKIE_NOTICE}</p><button>Send</button></form><p>{THREE}</p>
        <section class="comments">{READER_COMMENT * 9}</section></article>""",
    "sections": f"""<ul>{MENU}</ul><div><h1>{TITLE}</h1><section><p>{ONE}</p><p>{TWO}</p></section>
        <section><p>{THREE}</p></section></div><div>{COOKIE_NOTICE}</div>""",
    "unnamed parts": f"""<ul>{MENU}</ul><div><h1>{TITLE}</h1><div><p>{ONE}</p><p>{TWO}</p></div>
        <table><tr><td>{THREE}</table></div><div>{COOKIE_NOTICE}</div>""",
    "empty and nested elements": f"<div>{'<div></div>' * 200}{'<div>' * 100}{STORY}",
    "line breaks": f"""<div><ul>{MENU}</ul></div><div><h2>{TITLE}</h2>{ONE}<br><br>{TWO}<br><br>
        {THREE}</div><div>© Daily Site</div>""",
    "left open or hidden": f"""<div><a href=/>Home<select><option>de</div><div><h1>{TITLE}</h1>
        <div hidden>{COOKIE_NOTICE}</div><noscript><p>{COOKIE_NOTICE}</p></noscript>{BODY}
        <p style="display: none">{COOKIE_NOTICE}</div>""",
    "bare": f"{STORY}<script>track('</p>')</script><style>p {{}}</style><!-- <p>no</p> -->",
    "flat with furniture": f"<nav><ul>{MENU}</ul></nav>{STORY}<footer>{COOKIE_NOTICE}</footer>",
}


@pytest.fixture(scope="module")
def model():
    return extraction.fit_pages(
        map(practice_page, range(extraction.NUM_SYNTHETIC_PAGES))
    )


def blocks(markup):
    return [node.text for node in parse_page(markup).nodes if node.text]


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_handwritten_layout(model, name):
    page = (
        f"<html><head><title>{TITLE} | Daily Site</title></head><body>{LAYOUTS[name]}"
    )
    assert extraction.extract_text_batch([page], model)[0].split("\n") == [
        TITLE,
        ONE,
        TWO,
        THREE,
    ]


@pytest.mark.parametrize("longest", range(3))
def test_extracts_article_split_across_anonymous_divs(model, longest):
    sections = [[f"{prose(f'{i}.{j}', 30)}." for j in range(2)] for i in range(3)]
    sections[longest].append(THREE)
    article = "</div><div>".join(
        "".join(f"<p>{text}</p>" for text in section) for section in sections
    )
    page = f"""<title>{TITLE}</title><body><div><ul>{MENU}</ul></div><div><p>{COOKIE_NOTICE}</p></div>
        <div><h1>{TITLE}</h1>{article}</div><div>{READER_COMMENT * 3}</div><div>© Daily Site</div>"""
    expected = [TITLE, *itertools.chain.from_iterable(sections)]
    assert extraction.extract_text_batch([page], model)[0].split("\n") == expected


def test_accuracy_on_held_out_layouts(model):
    pages, expected_texts = zip(*map(practice_page, range(10_000, 10_300)), strict=True)
    text_pairs = zip(
        extraction.extract_text_batch(pages, model), expected_texts, strict=True
    )
    word_sets = [
        (set(actual.split()), set(expected.split())) for actual, expected in text_pairs
    ]
    overlap = sum(len(actual & expected) for actual, expected in word_sets)
    assert overlap > 0.98 * sum(
        len(actual | expected) for actual, expected in word_sets
    )


def test_query_extracts_text_blocks_from_article_element(spark, generated):
    rows_by_id = {
        row.page_id: row for row in queries.page_texts(spark, generated).collect()
    }
    for page in read_rows(generated, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text_blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, text_blocks))
        assert rows_by_id.pop(page["page_id"])[1:] == (page["url"], text, len(text))
    assert not rows_by_id


def test_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    text_by_id = dict(
        queries.page_texts(spark, odd_corpus).select("page_id", "text").collect()
    )
    assert [text_by_id[page_id] for page_id in (1, 2, 5, 8, 11)] == [""] * 5
    expected = ["no markup", "One.\nTwo & 3", "Deep.", "Stray ends.", "Tie.\nTie."]
    assert [text_by_id[page_id] for page_id in (3, 4, 7, 9, 10)] == expected
    assert queries.page_texts(spark, empty_corpus).isEmpty()


def test_trains_on_labelled_pages(spark):
    page = f"<article>{STORY}</article><aside><p>{COOKIE_NOTICE}</p></aside>"
    pages_df = create_small_dataframe(
        spark, [(1, page, COOKIE_NOTICE)], "page_id long, html string, main_text string"
    )
    trained_model = extraction.train_extractor(pages_df, practice_pages=0)
    assert extraction.extract_text_batch([page], trained_model) == [COOKIE_NOTICE]


def test_extracts_long_pages_in_full_and_preserves_rows_and_columns(model, unruly):
    pages_df = unruly.withColumn(
        "html", F.repeat(F.concat(F.lit("<p>Block "), "source"), 5_000)
    )
    actual = (
        extraction.extract_main_text(pages_df, model)
        .select("fields", "n_chars")
        .collect()
    )
    assert sorted(actual) == [("my fields", 0)] * 2 + [("my fields", 8 * 5_000 - 1)] * 6


def test_blocks_are_decoded_and_trimmed():
    markup = "<p> a&nbsp;\n<b>b</b>c &lt;i&gt; &#233;&#x1F600;<ul><li>one<li>two</ul><p>&amp;amp;"
    assert blocks(markup) == ["a bc <i> é😀", "one", "two", "&amp;"]


def test_belief_propagation_matches_brute_force_marginals():
    rng = np.random.default_rng(6)
    parents = np.array([0, 0, 0, 1, 1, 3, 6, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    forest = Forest(rng.normal(size=(8, 3)), parents, depths)
    model = TreeModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    labellings = np.array(list(itertools.product([0, 1], repeat=8)))
    edge_types = (2 * labellings[:, parents] + labellings)[:, depths > 0]
    probs = np.exp(
        labellings @ forest.features @ model.weights
        + model.edges.take(edge_types).sum(1)
    )
    probs /= probs.sum()
    marginals, edge_counts = model.infer(forest)
    assert marginals == pytest.approx(probs @ labellings)
    assert edge_counts.ravel() == pytest.approx(
        [probs @ (edge_types == k).sum(1) for k in range(4)]
    )

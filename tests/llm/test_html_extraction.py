"""Tests for main-text extraction from HTML. The pages are synthetic."""

import html
import re

import numpy as np
import pytest

from starmart.llm.block_lstm import BlockLabeller, PageBatch
from starmart.llm.html_blocks import extract_leaf_blocks
from starmart.llm.html_extraction import (
    extract_main_text,
    fit_labeller,
    predict_main_texts,
)
from starmart.llm.page_layouts import SyntheticPageGenerator
from starmart.llm.tables import read_table
from tests.llm.corpus import LONG_TEXT, generate_text, with_clashing_columns
from tests.support import assert_rows_equal, create_df, sample_dir, collect_tuples

TITLE, *PARAGRAPHS = "Rivers rise", *(
    f"{generate_text(seed, count)}." for seed, count in enumerate((50, 3, 70))
)
ARTICLE_HTML = f"<h1>{TITLE}</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS
)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Start", "Weather", "Sport")
)
BOILERPLATE_HTML = f"<p>{generate_text('chatter', 30)}.</p>"

LAYOUTS = {
    "semantic": f"""
        <header><h1>Daily Example</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header>
        <main><article>{ARTICLE_HTML}<aside>{BOILERPLATE_HTML}</aside></article>
        <section id="comments"><h2>Replies</h2><article>{BOILERPLATE_HTML}</article></section></main>
        <form><label>Name</label><input><button>Send</button></form><footer>{BOILERPLATE_HTML}</footer>""",
    "named": f"""
        <div class="cookieNotice">{BOILERPLATE_HTML}</div><div id="top-menu"><ul>{NAV_LINKS_HTML}</ul></div>
        <div class="sidebar">{BOILERPLATE_HTML}</div>
        <div class="post">{ARTICLE_HTML}<div class="ad-slot">{BOILERPLATE_HTML}</div></div>
        <div class="comment-list">{BOILERPLATE_HTML * 4}</div><div id="footer">Imprint</div>""",
    "unnamed": f"""
        <div><ul>{NAV_LINKS_HTML}</ul></div><div class="c7">{ARTICLE_HTML}</div>
        <div><h3>Comments</h3><div><b>Kim</b> says:{BOILERPLATE_HTML}</div></div>
        <div>© 2021 Example. All rights reserved.</div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a>Contact</a></table>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def sample(spark):
    return read_table(spark, sample_dir("sf0.1"), "pages")


@pytest.fixture(scope="module")
def labeller(sample):
    return fit_labeller(sample)


def test_block_extraction_decodes_entities_and_handles_malformed_html():
    page = """<title>no</title><script>let p = "</p>no"</script><!-- no --><![x]>
        <p>a &amp;lt; <b>b<br>c&#x263A;\n\t d<p>e</i></div><span hidden>no</span>f
        <ul><li>g<li>h</ul><div style="display: none"><p>no</div>i &copy"""
    assert [block.text for block in extract_leaf_blocks(page)] == [
        "a &lt; b c☺ d",
        "ef",
        "g",
        "h",
        "i ©",
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(labeller, layout):
    assert predict_main_texts([LAYOUTS[layout]], labeller) == [
        "\n\n".join([TITLE, *PARAGRAPHS])
    ]


def test_extracts_articles_from_sample_pages(sample, labeller):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in collect_tuples(sample.drop("url"))
    }
    actual = collect_tuples(extract_main_text(sample, labeller))
    assert len(actual) == len(expected) and all(
        len(text) == n_chars for *_, text, n_chars in actual
    )
    assert (
        np.mean([text == expected[page_id] for page_id, _, text, _ in actual]) > 0.995
    )


def test_handles_edge_case_pages_and_empty_input(spark, labeller):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav><ul>{NAV_LINKS_HTML}</ul></nav>"),
    ]
    rows += [(3, "u", "<div>" * 20_000), *[(4, "u", f"<article><p>{LONG_TEXT}")] * 2]
    pages_df = with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )
    expected_texts = ["", "", "", "", LONG_TEXT, LONG_TEXT]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)]
    assert_rows_equal(extract_main_text(pages_df, labeller), expected)
    empty_df = pages_df.limit(0)
    assert extract_main_text(
        empty_df, fit_labeller(empty_df, layouts=20, steps=2)
    ).isEmpty()


def test_predictions_use_bidirectional_context(labeller):
    batch = PageBatch.of([extract_leaf_blocks(LAYOUTS["unnamed"])])
    for block_index in (3, 7):
        baseline_probs = labeller.probabilities(batch)
        batch.vectors.values[block_index] = 1 - batch.vectors.values[block_index]
        changed = labeller.probabilities(batch) != baseline_probs
        assert changed[:block_index].any() and changed[block_index + 1 :].any()


def test_gradients_agree_with_finite_differences():
    generator = SyntheticPageGenerator(PARAGRAPHS, seed=1)
    blocks, labels = zip(*(generator.labelled_page() for _ in range(3)))
    batch = PageBatch.of(blocks)
    is_main = np.concatenate(labels)
    model = BlockLabeller(inputs=5, memory=3)
    rng = np.random.default_rng(0)
    model.weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in model.weights.items()
    }

    def compute_loss():
        probs = model.probabilities(batch)
        return -np.log(np.where(is_main, probs, 1 - probs)).mean()

    for name, gradient in model.gradients(batch, is_main).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        baseline_loss = compute_loss()
        model.weights[name] += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        ), name

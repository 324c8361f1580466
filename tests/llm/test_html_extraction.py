"""All pages in these tests are synthetic, and some are deliberately malformed."""

from itertools import product

import numpy as np
import pytest

from pricelens.llm.arrays import RaggedArray
from pricelens.llm.dom import parse
from pricelens.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    auto_label_pages,
)
from pricelens.llm.page_layouts import generate_example_pages
from pricelens.llm.tree_model import Forest, TreeModel
from pricelens.storage.tables import literal_table
from tests.comparing import assert_rows
from tests.llm.made_up import make_dirty_table

LONG_SENTENCE = (
    "This sentence belongs to a longer text, and it has more words than a menu would."
)
LABELLED_SCHEMA = "html string, text string"

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "plain text": "plain text",
    '<nav><a href="/">Home</a></nav><footer>All rights reserved.</footer>': "",
    '<title>T</title><script>x="</p>"</script><nav><a href="/">Home</a></nav><div class="ad">Buy it now.</div>'
    f"<article><h1>Fish &amp;\n chips</h1><p><b>{LONG_SENTENCE}<br><p>un<i>bro</i>ken &#x1F600;</article><footer>&copy; Us.": (
        f"Fish & chips\n{LONG_SENTENCE}\nunbroken 😀"
    ),
    "<header><h1>Site</h1></header><main><article><h1>Note</h1><p>Tiny.</p></article>"
    f'<div id="comments"><p>{LONG_SENTENCE * 5}</p></div></main><aside><p>{LONG_SENTENCE * 3}</p></aside>': "Note\nTiny.",
    f'<div id="content"><p>{LONG_SENTENCE}</p><div class="advert">{LONG_SENTENCE}!</div><p>ok</p><form><p>Sign up.</p></form>'
    f'<p>{LONG_SENTENCE}?</p></div><div class="cookie-bar">We use cookies.</div>': f"{LONG_SENTENCE}\nok\n{LONG_SENTENCE}?",
    f'<div><a href="/1">A</a> <a href="/2">B</a></div><div><h2>Title</h2><p>{LONG_SENTENCE}</p><p>ok</p><p>{LONG_SENTENCE}!</p></div>'
    "<div><div><b>kim</b><p>I strongly disagree.</p></div></div><div>(c) Us</div>": f"Title\n{LONG_SENTENCE}\nok\n{LONG_SENTENCE}!",
    f'<form><div class="topnav">Home</div><div><h1>Title</h1><p><span class="tags">All</span> {LONG_SENTENCE}</p>'
    f'<span class="adsbygoogle">Buy it.</span><p class="sponsored">Or this.</p><p>{LONG_SENTENCE}</p></div></form>': (
        f"Title\nAll {LONG_SENTENCE}\n{LONG_SENTENCE}"
    ),
    "<article>" + f"<p>{LONG_SENTENCE}" * 20_000: "\n".join([LONG_SENTENCE] * 20_000),
    "<div>" * 3_000 + f"<p>{LONG_SENTENCE}": LONG_SENTENCE,
}


def pages(spark, htmls):
    rows = [(n, None, html) for n, html in enumerate(htmls)]
    return literal_table(spark, rows, "page_id long, url string, html string")


def extract_texts(spark, htmls, model) -> list[str]:
    return [
        row.text
        for row in sorted(extract_main_text(pages(spark, htmls), model).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        auto_label_pages(pages(spark, [])), also=generate_example_pages()
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    kinds = np.array([0, 0, 1, 1, 1, 0, 1])
    forest = Forest(
        parents,
        np.array([0, 1, 2, 2, 1, 0, 1]),
        kinds,
        RaggedArray(np.arange(7), np.arange(8)),
        np.arange(7),
    )
    model = TreeModel(rng.normal(size=(7, 3)), rng.normal(size=(2, 3, 3)))
    node_totals = np.zeros((7, 3))
    edge_totals = np.zeros((7, 3, 3))
    children = np.flatnonzero(parents >= 0)
    for labels in map(np.array, product(range(3), repeat=7)):
        label_pairs = labels[parents[children]], labels[children]
        weight = np.exp(
            model.weights[range(7), labels].sum()
            + model.potentials[kinds[children], *label_pairs].sum()
        )
        node_totals[range(7), labels] += weight
        edge_totals[children, *label_pairs] += weight
    for actual, unnormalized in zip(
        model.marginals(forest), (node_totals, edge_totals), strict=True
    ):
        np.testing.assert_allclose(actual, unnormalized / node_totals[0].sum())


def test_extracts_main_text_from_handwritten_pages(spark, model):
    for actual, expected in zip(
        extract_texts(spark, EXPECTED_TEXT_BY_HTML, model),
        EXPECTED_TEXT_BY_HTML.values(),
        strict=True,
    ):
        assert actual.split("\n") == expected.split("\n")


@pytest.mark.parametrize(
    "layout",
    [
        '<article>{title}{one}{two}<section id="comments"><div>{remark}</div><div>{remark}</div></section></article>',
        '<div>{title}{one}{two}</div><div id="comments"><ol><li><div class="content">{remark}{remark}</div></ol></div>',
        '<div id="main"><div class="post">{title}{one}{two}</div><div><h3>2 Comments</h3>{remark}{remark}</div></div>',
        '{title}{one}{two}<div class="comments"><div>{remark}</div><div>{remark}</div></div>',
        "<article>{title}<div><div>{one}</div></div><div><div>{two}</div></div></article>",
        "<article>{title}<div>{one}</div><aside>{remark}{remark}</aside><div>{two}</div></article>",
        "<main>{title}<section><div>{one}</div><section>{two}</section></section></main>",
        '<main><div class="part">{title}{one}</div><div class="ad">{remark}</div><div class="part">{two}</div></main>',
    ],
)
def test_extracts_all_article_sections_and_drops_boilerplate_subtrees(
    spark, model, layout
):
    first = f"{LONG_SENTENCE} {LONG_SENTENCE} First."
    second = f"{LONG_SENTENCE} Second."
    body = layout.format(
        title="<h1>Title</h1>",
        one=f"<p>{first}</p>",
        two=f"<p>{second}</p>",
        remark=f"<p>{LONG_SENTENCE}!</p>",
    )
    html = f'<header><nav><a href="/">Home</a></nav></header>{body}<footer>&copy; Us</footer>'
    assert extract_texts(spark, [html], model) == [f"Title\n{first}\n{second}"]


def test_precision_and_recall_on_held_out_layouts(spark, model):
    htmls, texts = zip(*generate_example_pages(300, seed=1))
    actual, expected = (
        set("\n".join(page_texts).split("\n"))
        for page_texts in (extract_texts(spark, htmls, model), texts)
    )
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_training_labels_determine_extracted_content(spark):
    htmls = [
        f"<article><p>Story {n}. {LONG_SENTENCE}</p></article><aside><p>Remark {n}.</p></aside>"
        for n in range(21)
    ]
    aside_examples = [(html, f"Remark {n}.") for n, html in enumerate(htmls[:20])]
    labelled_df = literal_table(spark, [*aside_examples, (None, "x")], LABELLED_SCHEMA)
    assert extract_texts(spark, htmls[20:], fit_extractor(labelled_df)) == [
        "Remark 20."
    ]


def test_auto_labels_only_pages_with_exactly_one_article(spark):
    article_html = '<p>out</p><article><p>in</p><div class="ad">buy</div><p><a href="/">more</a></p></article>'
    ineligible_htmls = [None, "<p>none</p>", "<article>a</article><article>b</article>"]
    assert_rows(
        auto_label_pages(pages(spark, [article_html, article_html, *ineligible_htmls])),
        [(article_html, "in")],
    )


def test_duplicate_rows_extra_columns_and_empty_tables(spark, model):
    result_df = extract_main_text(
        make_dirty_table(pages(spark, [f"<p>{LONG_SENTENCE}"]), "page_id"), model
    )
    assert_rows(
        result_df.select("page_id", "text"),
        [(0, LONG_SENTENCE), (0, LONG_SENTENCE), (None, LONG_SENTENCE)],
    )
    assert extract_main_text(pages(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_extractor(literal_table(spark, [], LABELLED_SCHEMA))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<ul><li>a<ul><li>b<li>c</ul><li>d</ul>",
            [("a", 3), ("b", 5), ("c", 5), ("d", 3)],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>d",
            [("a", 4), ("b", 4), ("c", 4), ("d", 1)],
        ),
        ("<p>a<span hidden>x<span>y</span></span> b", [("a b", 2)]),
        ('<p>a<div style="display: none">z</div></p></div>c', [("a", 2), ("c", 1)]),
        ("<p hidden>x<p>a<div><button>go</div><p>b", [("a", 2), ("b", 2)]),
        (
            "<![bogus[ x ]]>a <!-- b --> &#" + "9" * 5_000 + "; 1 < 2",
            [("a \ufffd 1 < 2", 1)],
        ),
    ],
)
def test_parse_handles_omitted_end_tags_hidden_elements_and_malformed_markup(
    html, blocks
):
    assert [(node.text, node.depth) for node in parse(html) if node.text] == blocks

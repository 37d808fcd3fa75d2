"""Tests for HTML text extraction. Pages built here are synthetic, some deliberately malformed."""

import html
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from skirmish.llm import html_text
from skirmish.llm.html_layouts import LayoutGenerator
from skirmish.llm.html_pages import Page
from tests.llm import layouts
from tests.llm.corpora import to_multiset, generate_words, text_of

PAGE_SCHEMA = "page_id long, url string, html string"
TITLE, FIRST, SECOND, REMARK = (
    text_of(generate_words(size, size)) + "." for size in (6, 45, 30, 25)
)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"{TITLE}\n\n{FIRST}\n\n{SECOND}"
NAV_LIST = "<ul><li><a href='/'>Home</a><li><a href='/a'>News</a><li><a href='/b'>About</a></ul>"


@pytest.fixture(scope="module")
def sample_pages(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/pages.parquet")


@pytest.fixture(scope="module")
def weights(sample_pages):
    return html_text.train_block_labeller(
        sample_pages.filter(F.col("page_id") % 2 == 0)
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp; b&nbsp;&#233;&#x41;\n\t c</p>", ["a & b éA c"]),
        ("<p>un<b>bro</b>ken<br>line<p>next", ["unbroken line", "next"]),
        (
            "<title>t</title><style>p{}</style>a<script>'</p>'</script>b<!-- <p>c -->",
            ["ab"],
        ),
        (
            "</div>a<div>b<div>c</div>d</span></div>e<hr>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
        ("<p title='>'>1 < 2<![odd]></p>", ["1 < 2"]),
        (
            "<p>The <acronym>NATO</acronym> <math><mi>x</mi></math><my-tag>y</my-tag>",
            ["The NATO xy"],
        ),
        (
            "<p>a<span hidden>b<i>c</i></span>d<p style='display : none'>e<p>f",
            ["ad", "f"],
        ),
        (
            "<p>a <span class='ad'>b</span> c<button>d</button> <label>e</label>",
            ["a b cd e"],
        ),
        (
            "<p><b>a<p>b</b>c<noscript><p>d</noscript>e<svg><title>f</svg>g",
            ["a", "bceg"],
        ),
        ("<head><title>t</title><p>a</body></html> b", ["a b"]),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    parsed = Page(page)
    assert parsed.text_of([True] * len(parsed.texts)).split("\n\n") == blocks


def test_inference_and_training_passes_match_reference_lstm():
    rng = np.random.default_rng(2)
    weights = {
        name: rng.normal(0, 0.3, shape)
        for name, shape in html_text.WEIGHT_SHAPES.items()
    }
    features = rng.integers(0, 256, (30, html_text.FEATURE_COUNT), dtype=np.uint8)
    page_sizes = np.array([4, 0, 17, 1, 8])
    expected = []
    for page in np.split(features, page_sizes.cumsum()[:-1]):
        inputs = [
            np.tanh(row / 255 @ weights["embed"] + weights["embed_bias"])
            for row in page
        ]
        logits = [x @ weights["direct"] + weights["bias"][0] for x in inputs]
        for direction, order in enumerate(
            [range(len(page)), reversed(range(len(page)))]
        ):
            hidden = cell = np.zeros(html_text.STATE_SIZE)
            for k in order:
                preactivations = (
                    inputs[k] @ weights["input"][direction]
                    + hidden @ weights["recurrent"][direction]
                )
                *gates, candidate = np.split(
                    preactivations + weights["gate_bias"][direction, 0], 4
                )
                input_gate, forget_gate, output_gate = (
                    1 / (1 + np.exp(-gate)) for gate in gates
                )
                cell = forget_gate * cell + input_gate * np.tanh(candidate)
                hidden = output_gate * np.tanh(cell)
                logits[k] += hidden @ weights["output"][direction]
        expected += logits

    chunked_logits = html_text.predict_leaf_logits(
        weights, iter(np.array_split(features, 4)), page_sizes
    )

    assert chunked_logits == pytest.approx(expected, abs=1e-4)
    assert html_text.run_network(weights, features, page_sizes)[0] == pytest.approx(
        expected, abs=1e-4
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.1, shape)
        for name, shape in html_text.WEIGHT_SHAPES.items()
    }
    features = rng.integers(0, 256, (9, html_text.FEATURE_COUNT), dtype=np.uint8)
    page_sizes = np.array([3, 0, 5, 1])
    logit_gradients = rng.normal(size=9)

    gradients = html_text.run_network(weights, features, page_sizes)[1](logit_gradients)

    for name, values in weights.items():
        delta = rng.normal(0, 1e-6, values.shape)
        loss_plus, loss_minus = (
            html_text.run_network(weights | {name: perturbed}, features, page_sizes)[0]
            @ logit_gradients
            for perturbed in (values + delta, values - delta)
        )
        assert (gradients[name] * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_block_context_is_bidirectional_and_limited_to_its_page():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.1, shape)
        for name, shape in html_text.WEIGHT_SHAPES.items()
    }
    features = rng.integers(0, 256, (7, html_text.FEATURE_COUNT), dtype=np.uint8)
    before = html_text.run_network(weights, features, np.array([5, 2]))[0]

    features[2] = 0

    after = html_text.run_network(weights, features, np.array([5, 2]))[0]
    assert (before != after).tolist() == [True] * 5 + [False] * 2


def test_extracts_articles_from_held_out_pages(sample_pages, weights):
    held_out = sample_pages.filter(F.col("page_id") % 2 == 1)
    expected = []
    for page in held_out.collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))

    assert to_multiset(
        html_text.extract_main_text(held_out, weights).collect()
    ) == to_multiset(expected)


def test_extracts_articles_from_unseen_layouts(spark, weights):
    htmls = [
        ARTICLE,
        f"<header><h1>Site</h1>{NAV_LIST}</header><main>{ARTICLE}</main><aside><p>{REMARK}</aside>",
        f"<div id='menu'>{NAV_LIST}</div><div class='post-body'>{ARTICLE}</div>"
        f"<div class='userComments'><h3>Replies</h3><p>{REMARK}</p><p>{FIRST}</p></div>",
        f"<div class='cookie-notice'>{REMARK}</div><article><header><h1>{TITLE}</h1></header>"
        f"<p>{FIRST}<div class='advert'>{REMARK}</div><p>{SECOND}"
        f"<form><label>Mail</label><button>Send</button></form></article>",
        f"<body class='has-sidebar'><div>{NAV_LIST}</div><div>{ARTICLE}</div><div>{NAV_LIST}</div>",
        f"<div class='page with-sidebar'><article class='post tag-social'>{ARTICLE}</article>"
        f"<div role='complementary'>{REMARK}</div></div>",
        f"<nav>{NAV_LIST}</nav><article><h2>{TITLE}</h2><blockquote>{FIRST}</blockquote>"
        f"<ul><li>{SECOND}</ul></article><section id='comments'><article><p>{REMARK}</article>",
    ]
    pages = spark.createDataFrame(
        [(k, "u", page) for k, page in enumerate(htmls)], PAGE_SCHEMA
    )

    extracted = sorted(html_text.extract_main_text(pages, weights).collect())

    assert [row.page_id for row in extracted if row.text != ARTICLE_TEXT] == []


@pytest.mark.parametrize(
    "kind", ["WRAPPED", "WITH_FURNITURE_INSIDE", "WITHOUT_LANDMARKS", "LIKE_REAL_SITES"]
)
def test_extracts_exact_article_from_hand_written_layouts(weights, kind):
    texts = html_text.extract_articles(getattr(layouts, kind), weights)
    assert {
        k: text for k, text in enumerate(texts) if text != layouts.ARTICLE_TEXT
    } == {}


def test_accuracy_on_generated_layouts_with_unseen_text(weights):
    generator = LayoutGenerator(
        [layouts.ARTICLE_TEXT, layouts.READER_COMMENT, FIRST, SECOND], seed=99
    )
    htmls, articles = zip(*[generator.page() for _ in range(400)])
    pages = [Page(page) for page in htmls]
    page_sizes = np.array([len(page.texts) for page in pages])

    logits = html_text.predict_leaf_logits(
        weights, html_text.leaf_features(pages), page_sizes
    )

    labels = [
        text.strip() in article
        for page, article in zip(pages, articles)
        for text in page.texts
    ]
    assert np.mean((logits >= 0) == labels) > 0.97


def test_negating_output_weights_inverts_block_selection(weights):
    page = f"<nav>{REMARK}</nav><article>{ARTICLE}"
    negated_weights = weights | {
        name: -weights[name] for name in ("output", "direct", "bias")
    }
    assert html_text.extract_articles([page], negated_weights) == [REMARK]


def test_learns_unmarked_boilerplate_from_labelled_pages(spark):
    def make_page(page_id):
        text = text_of(generate_words(page_id, 40))
        boilerplate = text_of(generate_words(-page_id, 20))
        return (
            page_id,
            "u",
            f"<article><p>{text}</p><address>{boilerplate}</address></article>",
            text,
        )

    labelled_df = spark.createDataFrame(
        map(make_page, range(1, 200)), f"{PAGE_SCHEMA}, text string"
    )

    trained_weights = html_text.train_block_labeller(
        labelled_df, labelled_df, layouts=512
    )

    assert html_text.extract_articles([make_page(500)[2]], trained_weights) == [
        make_page(500)[3]
    ]


def test_peak_memory_per_block_is_bounded_on_long_page(weights):
    page = "<article>" + "<p>so" * 60_000
    tracemalloc.start()

    text = html_text.extract_articles([page], weights)[0]

    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text == "\n\n".join(["so"] * 60_000)
    assert peak_bytes < 500 * 60_000 + (20 << 20)


def test_repeated_word_does_not_outweigh_markup_features(spark, weights):
    texts = [text_of([word] * 200) for word in generate_words(7, 300)]
    rows = [
        (k, "u", f"<nav>{NAV_LIST}</nav><article><p>{text}")
        for k, text in enumerate(texts)
    ]

    extracted = html_text.extract_main_text(
        spark.createDataFrame(rows, PAGE_SCHEMA), weights
    )

    assert [row.text for row in sorted(extracted.collect())] == texts


def test_handles_edge_case_pages(spark, weights):
    long_text = "\n\n".join([FIRST] * 3000)
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, "u", f"<nav>{NAV_LIST}</nav><footer>{REMARK}</footer>", ""),
        (3, "u", f"<article>{ARTICLE}", ARTICLE_TEXT),
        (3, "u", f"<article>{ARTICLE}", ARTICLE_TEXT),
        (
            4,
            "u",
            "<article>" + f"<p>{FIRST}" * 3000 + "</article><footer>Bye</footer>",
            long_text,
        ),
        (5, "u", "<div>" * 20_000 + f"<article><p>貝🐚 {FIRST}", f"貝🐚 {FIRST}"),
    ]
    pages = spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA)
    pages = pages.withColumns({"text": F.lit("extra"), "n_chars": F.lit("extra")})

    extracted = html_text.extract_main_text(pages, weights).collect()

    assert to_multiset(extracted) == to_multiset(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, "u", "<p> </p>")]])
def test_handles_empty_training_data(spark, tmp_path, rows):
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")

    extracted = html_text.page_texts(spark, str(tmp_path)).collect()

    assert to_multiset(extracted) == to_multiset((*row[:2], "", 0) for row in rows)

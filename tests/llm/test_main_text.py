"""Tests for main text extraction. All pages, including their user comments, are synthetic."""

import numpy as np
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tillflow.llm.block_labeller import BlockLabeller, BlockFeatures
from tillflow.llm.html_blocks import split_blocks
from tillflow.llm.main_text import extract_main_text, predict_main_texts, train_labeller

LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 1)}</a></li>' for n in range(5))

# Hand-written, unlike the labeller's training layouts. {0} to {3} are boilerplate that must be removed.
HTML_TEMPLATES = {
    "marked up": """<header><h1>{0:.15}</h1><nav><ul>{links}</ul></nav></header><main><article><h1>{title}</h1>{body}
        </article><section id="comments"><h2>Comments</h2><article><p>{1}</p></article></section></main>
        <aside><p>{2}</p></aside><footer><p>{3}</p></footer>""",
    "named": """<div id="topNav"><ul>{links}</ul></div><div class="cookie-bar">{0}</div><div class="wrap">
        <div class="post-content"><h1>{title}</h1>{body}</div><div class="comment-list"><div class="comment">
        <b>anna</b><p>{1}</p></div></div><div class="sidebar"><p>{2}</p></div></div><div id="foot">{3}</div>""",
    "interrupted": """<nav><ul>{links}</ul></nav><article><h1>{title}</h1>{first}<div class="ad-slot"><p>{0}</p></div>
        <aside>{1}</aside>{rest}<form><label>{2}</label><button>Send</button></form></article><footer>{3}</footer>""",
    "anonymous": """<div class="x1"><ul>{links}</ul></div><div class="qz"><h1>{title}</h1>{body}</div>
        <div class="k9"><h3>{0:.12}</h3><ul>{links}</ul></div>
        <div><div><b>ben</b><p>{1}</p></div></div><div>{3:.60}</div>""",
    "table": """<table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{body}<td><a href="/">{0:.40}</a></table>
        <center><small>{3:.50}</small></center>""",
}


def make_pages_df(spark, pages):
    columns = {"page_id": "bigint", "url": "string", "html": "string"}
    return with_conflicting_columns(
        make_df(spark, columns, [dict(zip(columns, page)) for page in pages])
    )


@pytest.fixture(scope="module")
def labeller(spark):
    return train_labeller(
        make_pages_df(spark, [(n, None, f"<p>{generate_text(n)}") for n in range(50)])
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c<p>d<br>e", ["a bc", "d", "e"]),
        (
            "<P title='x > y'>a &lt;b&gt;&nbsp;&#233;\n\t&amp;amp; 1 < 2</P>",
            ["a <b> é &amp; 1 < 2"],
        ),
        (
            '<title>t</title><script>var t = "</p>";</script >a<!-- <p>b --><style>p {}</style>c',
            ["ac"],
        ),
        ("</div></b>a<div>b</span></div>c<a href='never closed", ["a", "b", "c"]),
        ("<!DOCTYPE html><?xml?>a<script>b", ["a"]),
    ],
)
def test_split_blocks_returns_visible_text(html, blocks):
    assert [block.text for block in split_blocks(html)] == blocks


def test_unclosed_elements_follow_browser_parsing_rules():
    blocks = split_blocks(
        '<ul class="mainNav x-1"><li><a>a<li>b</ul><p><b>c<p hidden>d'
    )
    assert [block.element.path for block in blocks] == [
        *(
            ("ul", ".main", ".nav", ".x", "li", "a"),
            ("ul", ".main", ".nav", ".x", "li"),
            ("p", "b"),
            ("p", ".hidden"),
        )
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BlockLabeller()
    network.weights = {
        name: rng.normal(0, 0.3, weight.shape)
        for name, weight in network.weights.items()
    }
    features = BlockFeatures.of(
        [
            split_blocks("<nav>a b</nav><p>b c."),
            [],
            split_blocks("<h1>d</h1><p>e<p>f f<div>g"),
        ]
    )
    labels = np.array([False, True, True, True, True, False])

    def compute_loss():
        return np.logaddexp(
            0, np.where(labels, -1, 1) * network.log_odds(features)
        ).mean()

    for name, (rows, gradient) in network.gradients(features, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name][rows] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (perturbation * gradient).sum(), rel=1e-3
        )


@pytest.mark.parametrize("layout", HTML_TEMPLATES)
def test_extracts_article_from_hand_written_layouts(labeller, layout):
    pages, articles = [], []
    for seed in range(1000, 5000, 100):
        title, *lines = [
            generate_text(seed, 6),
            *(
                generate_text(seed + n, 5 + (seed // 7 * n) % 90)
                for n in range(1, 3 + seed % 17)
            ),
        ]
        first, *rest = (f"<p>{line}</p>" for line in lines)
        fields = {
            "links": LINKS,
            "title": title,
            "first": first,
            "rest": "".join(rest),
            "body": first + "".join(rest),
        }
        pages.append(
            HTML_TEMPLATES[layout].format(
                *(generate_text(seed - n, 30) for n in range(1, 5)), **fields
            )
        )
        articles.append("\n".join([title, *lines]))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(
                    predict_main_texts(pages, labeller), articles
                )
            ]
        )
        >= 0.9
    )


def test_edge_case_pages_yield_one_row_each_and_long_pages_are_not_truncated(
    spark, labeller
):
    lines = [generate_text(n, 30) + " 🙂" for n in range(3000)]
    long_html = f"<nav><a>menu</a></nav><article><p>{'<p>'.join(lines)}</article><footer>end</footer>"
    pages = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, None, "<div>" * 20_000),
        (3, "v", long_html),
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages_df(spark, pages), labeller)
    ) == [
        *((None, None, "", 0), (1, "u", "", 0), (1, "u", "", 0), (2, None, "", 0)),
        (3, "v", "\n".join(lines), len("\n".join(lines))),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_pages_df(spark, [])
    assert extract_main_text(empty_df, train_labeller(empty_df, layouts=8)).isEmpty()

import html
import re
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import read_table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from trisketch.llm import jobs
from trisketch.llm.chain_crf import ChainCrf
from trisketch.llm.extraction import extract_text, fit_extractor
from trisketch.llm.html_blocks import Page
from trisketch.llm.starter_pages import generate_synthetic_pages
from trisketch.sources.tables import create_summary_table

# These fictional test pages were written independently of the synthetic training layouts.
ARTICLE_TEXT = "The ferry left at dawn, and nobody on the quay could say when it would be back again."
COMMENT_TEXT = (
    "I took that ferry for years, and I have a great many opinions about it. " * 9
)
BLOCKS = [
    "Ferry news",
    ARTICLE_TEXT,
    "Times",
    "Yes.",
    "Monday",
    "9:30",
    ARTICLE_TEXT,
    "The end",
]
BODY = (
    f"<p>{ARTICLE_TEXT}</p><h2>Times</h2><p>Yes.</p><ul><li>Monday<li>9:30</ul>"
    f"<blockquote>{ARTICLE_TEXT}</blockquote><p>The <a href='/end'>end</a></p>"
)
ARTICLE_HTML = f"<h1>Ferry news</h1>{BODY}"
LINKS = "<ul><li><a href='/'>Home</a></li><li><a href='/about'>About us</a></li></ul>"
LAYOUTS = [
    ARTICLE_HTML,
    f"<header><h1>Site</h1><p>{ARTICLE_TEXT}</p><nav>{LINKS}</nav></header><main>{ARTICLE_HTML}</main>"
    f"<aside><p>{COMMENT_TEXT}</p></aside><footer>{ARTICLE_TEXT}</footer>",
    f"<div id=cookie-bar>{ARTICLE_TEXT}</div><div class='menu'>{LINKS}</div><div class='post'>{ARTICLE_HTML}"
    f"</div><div id='comments'><h3>Replies</h3><div class='content'><p>{COMMENT_TEXT}</p></div></div>",
    f"<article><header><h1>Ferry news</h1><p class=byline>By us</p></header>"
    f"<div class='adSlot'>{ARTICLE_TEXT}</div>{BODY}<form><label>Mail</label><button>Go</button></form>"
    f"<section class='user-comments'><article><p>{COMMENT_TEXT}</p></article></section></article>",
    f"<body class='menu-open'><form id=page><div class='has-sidebar'><div id=content>{ARTICLE_HTML}</div>"
    f"<div class=sidebar><p>{ARTICLE_TEXT}</p></div></div></form>",
    f"<div class=x1>{LINKS}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>&copy; Ferry Ltd</div>",
    f"<table><tr><td>{LINKS}</td><td>{ARTICLE_HTML}</td></tr><tr><td>All rights reserved</table>",
    f"<div>{ARTICLE_TEXT}</div><article>{ARTICLE_HTML}<p hidden>{ARTICLE_TEXT}</p></article><div><p>{COMMENT_TEXT}</p></div>",
    f"<div role=navigation>{LINKS}</div><main><h1>Ferry news</h1><div class=entry-content>{BODY}"
    f"</div><div class=related>{LINKS}</div></main>",
]


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "<P>a<b>b</b> \n c<br>d<p>&lt;e&gt;&nbsp;&#233;&amp;amp;",
            ["ab c d", "<e> é&amp;"],
        ),
        ("<script>'</p><p>x'</script>a<!-- <p>b --><style>c</STYLE >d<svg/>e", ["ade"]),
        (
            "<div title='a>b'>1 < 2</span></p></div>x<hr>y<a href='cut",
            ["1 < 2", "x", "y"],
        ),
        ("<p>a</", ["a"]),
        ("<title>t</title>a<script>never closed", ["a"]),
        pytest.param(
            "&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"], id="huge reference"
        ),
    ],
)
def test_parses_blocks_from_malformed_html(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


@given(st.lists(st.integers(-5, 5), max_size=7), st.tuples(*[st.integers(-4, 4)] * 4))
def test_viterbi_finds_optimal_label_sequence(scores, transitions):
    weights = {str(pos): score for pos, score in enumerate(scores)}
    crf = ChainCrf(weights, [transitions[:2], transitions[2:]])

    def score_sequence(labels):
        emission_score = sum(score for score, label in zip(scores, labels) if label)
        return emission_score + sum(crf.transitions[a][b] for a, b in pairwise(labels))

    best_score = max(map(score_sequence, product([False, True], repeat=len(scores))))
    assert score_sequence(crf.decode([[feature] for feature in weights])) == best_score


def test_transitions_propagate_labels_across_identical_features():
    sequences = [[[feature], ["same"], ["same"]] for feature in ("on", "off")] * 20
    crf = ChainCrf.fit(sequences, [[True] * 3, [False] * 3] * 20)
    assert [crf.decode(sequence) for sequence in sequences[:2]] == [
        [True] * 3,
        [False] * 3,
    ]


def test_extracts_text_from_handwritten_layouts_and_edge_case_rows(spark, extractor):
    expected = dict.fromkeys(LAYOUTS, "\n\n".join(BLOCKS))
    expected |= dict.fromkeys(
        [None, "", "<", f"<nav>{LINKS}</nav><footer>{ARTICLE_TEXT}</footer>"], ""
    )
    expected["<div>" * 5_000 + f"<p>{ARTICLE_TEXT}" * 5_000] = "\n\n".join(
        [ARTICLE_TEXT] * 5_000
    )
    rows = [(None, source, "own") for source in [*expected, ARTICLE_HTML]]
    pages = add_conflicting_columns(
        create_summary_table(spark, rows, "page_id bigint, html string, text string")
    )
    result = extract_text(pages, extractor).collect()
    assert [row.text for row in result] == [expected[source] for _, source, _ in rows]
    assert all(row.n_chars == len(row.text) for row in result)
    assert_conflicting_columns_preserved(result)
    assert extract_text(pages.limit(0), extractor).count() == 0


def test_extractor_generalizes_to_holdout_synthetic_pages(spark, extractor):
    extracted_df = extract_text(generate_synthetic_pages(spark, 300, seed=1), extractor)
    assert extracted_df.filter("text = main_text").count() >= 0.85 * 300


def test_training_requires_labelled_block(spark):
    training_df = create_summary_table(
        spark, [(None, "a"), ("a", None)], "html string, main_text string"
    )
    with pytest.raises(ValueError, match="nothing to learn"):
        fit_extractor(training_df)


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    expected = {}
    for page_id, source in read_table_rows(medium_dir, "pages", "page_id", "html"):
        article = source.partition("<article>")[2].partition("</article>")[0]
        fragments = re.split(r"<[^>]*>?", article)
        blocks = [" ".join(html.unescape(fragment).split()) for fragment in fragments]
        expected[page_id] = "\n\n".join(filter(None, blocks))
    assert (
        dict(jobs.main_texts(spark, medium_dir).select("page_id", "text").collect())
        == expected
    )

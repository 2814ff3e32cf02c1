"""Test main text extraction on synthetic pages in varied layouts, all held out from training."""

from __future__ import annotations

import re
import time
from collections import Counter
from html import unescape
from itertools import combinations
from random import Random

import pytest

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.environment import get_sample_dir
from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.llm.frames import read_table
from tiffin.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from tiffin.llm.markup import LINK_WORD, WORD, parse_page

PAGES_SCHEMA = "page_id long, url string, html string"

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
OTHER = generate_text(3, 150)
BODY_HTML = f"<p>{FIRST}</p>\n<p>{SECOND}</p><p>End.</p>"
ARTICLE = f"<h1>A title</h1>{BODY_HTML}"
EXPECTED = f"A title {FIRST} {SECOND} End."
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))

PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{OTHER}</p></header><nav>{NAV_LINKS_HTML}</nav>
        <main><article>{ARTICLE}</article><section><p>{OTHER}</p></section></main>
        <aside><article><p>{OTHER}</p></article></aside><footer>{OTHER}""",
    "classes": f"""<body class="has-sidebar"><div id="cookieNotice">{OTHER}</div>
        <div id=content><div class="post"><h1>A title</h1><div class="entry-content">{BODY_HTML}</div>
        </div><div class='comment-list'><div class="content"><p>{OTHER}</p></div></div></div>""",
    "nameless": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div><div>We use cookies here.</div></div>
        <div>{ARTICLE}</div><div><ul>{NAV_LINKS_HTML}</ul><div>Copyright by someone or other</div></div>""",
    "table": f"""<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE}<tr><td>Imprint and more</table>""",
    "interrupted": f"""<article><header><h1>A title</h1><p>By someone</p></header><p>{FIRST}
        <p class="ad">{OTHER}<p>{SECOND}<script>a("</p>")</script><form><label>Mail</label>Go</form>
        <div hidden>{OTHER}</div><p>End.</p><footer>Tags</footer>
        <section id="comments"><article>{OTHER}</article></section></article>""",
    "wrapped": f"""<form><div class="sidebar-layout"><ul>{NAV_LINKS_HTML}</ul><div>{ARTICLE}</div></div>""",
    "teasers": f"""<article><h2>Read this too</h2></article><article>{ARTICLE}</article>
        <article><h2>And this</h2><p>{OTHER}</p></article>""",
}


def extract_article_text(html: str) -> str:
    article = html[html.index("<article>") : html.index("</article>")]
    return " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


def replace_tags_with_divs(html: str, tag_pattern: str) -> str:
    return re.sub(rf"<(/?)(?:{tag_pattern})\b[^>]*>", r"<\1div>", html)


@pytest.fixture(scope="module")
def unseen_pages(spark) -> list[str]:
    train_df, pages_df = (
        read_table(spark, get_sample_dir(size), "pages")
        for size in ("sf0.001", "sf0.01")
    )
    return [
        html
        for (html,) in collect_sorted_tuples(
            pages_df.join(train_df, "html", "anti"), "html"
        )
    ]


@pytest.fixture(scope="module")
def weights(spark) -> TokenWeights:
    return fit_weights(
        read_table(spark, get_sample_dir("sf0.001"), "pages"), sample_pages=30
    )


def test_extracts_articles_without_article_tag(weights, unseen_pages):
    actual = [
        extract_page_text(replace_tags_with_divs(html, "article"), weights)
        for html in unseen_pages
    ]
    assert len(actual) > 100
    assert actual == [extract_article_text(html) for html in unseen_pages]


def test_precision_and_recall_without_semantic_markup(weights, unseen_pages):
    true_positives = extracted_total = expected_total = 0
    for html in unseen_pages:
        extracted = Counter(
            extract_page_text(
                replace_tags_with_divs(html, "article|nav|footer|div"), weights
            ).split()
        )
        expected = Counter(extract_article_text(html).split())
        true_positives += (extracted & expected).total()
        extracted_total += extracted.total()
        expected_total += expected.total()
    assert true_positives / expected_total > 0.99
    assert true_positives / extracted_total > 0.94


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_unseen_layouts(weights, layout):
    assert extract_page_text(PAGE_LAYOUTS[layout], weights) == EXPECTED
    assert extract_page_text(PAGE_LAYOUTS[layout], TokenWeights()) == EXPECTED


def test_max_subarray_matches_brute_force():
    rng = Random(1)
    for _ in range(200):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(12))]
        sums = (
            sum(scores[start:end])
            for start, end in combinations(range(len(scores) + 1), 2)
        )
        assert sum(scores[slice(*find_max_subarray(scores))]) == max([0, *sums])


def test_only_word_tokens_have_positive_scores(weights):
    page = parse_page(PAGE_LAYOUTS["nameless"])
    for token, score in zip(page.tokens, weights.scores(page), strict=True):
        assert not token.count or (score > 0) == (token.kind in (WORD, LINK_WORD))


def test_weights_are_learned_from_labelled_pages(weights):
    recipe_html = f"<p>{FIRST}</p><ol><li>Stir well.</li><li>Serve hot.</li></ol>"
    recipes_df = make_df(
        PAGES_SCHEMA,
        [(n, None, f"<article>{recipe_html}</article>") for n in range(20)],
    )
    assert extract_page_text(recipe_html, weights) == FIRST
    assert (
        extract_page_text(recipe_html, fit_weights(recipes_df))
        == f"{FIRST} Stir well. Serve hot."
    )


def test_fits_weights_from_ground_truth_without_content_markup(unseen_pages):
    pairs = [
        (replace_tags_with_divs(html, "article"), extract_article_text(html))
        for html in unseen_pages
    ]
    labelled, held_out = pairs[:40], pairs[40:]
    rows = [(page_id, None, *pair) for page_id, pair in enumerate(labelled)]
    fitted_weights = fit_weights(
        make_df(f"{PAGES_SCHEMA}, article string", rows), true_text="article"
    )
    assert fitted_weights.odds["p"] > 1 > fitted_weights.odds["li"]
    assert [extract_page_text(html, fitted_weights) for html, _ in held_out] == [
        text for _, text in held_out
    ]


@pytest.mark.parametrize("true_text", [None, "article"])
def test_unlabelled_pages_are_excluded_from_sample(true_text):
    texts = [generate_text(n, 10 + n) for n in range(8)]
    labelled = [
        (n, None, f"<article><p>{text}</p></article>By me", text)
        for n, text in enumerate(texts)
    ]
    unlabelled = [
        (n, None, BODY_HTML, OTHER if n % 2 else None) for n in range(8, 1000)
    ]
    baseline_weights, mixed_weights = (
        fit_weights(
            make_df(f"{PAGES_SCHEMA}, article string", rows),
            sample_pages=5,
            true_text=true_text,
        )
        for rows in (labelled, labelled + unlabelled)
    )
    assert mixed_weights == baseline_weights
    assert baseline_weights.odds["p"] == 5 + 1


def test_markup_contradicted_by_ground_truth_is_not_trusted(weights):
    html = f"<article>Read this too</article><ul>{NAV_LINKS_HTML}</ul><div>{BODY_HTML}</div>"
    labels = [f"{FIRST} {SECOND} End."] * 20 + [None, "", OTHER]
    rows = [(page_id, None, html, label) for page_id, label in enumerate(labels)]
    fitted_weights = fit_weights(
        make_df(f"{PAGES_SCHEMA}, article string", rows), true_text="article"
    )
    assert extract_page_text(html, weights) == labels[0]
    assert (fitted_weights.markup_trust, extract_page_text(html, fitted_weights)) == (
        1,
        labels[0],
    )


@pytest.mark.parametrize(
    "html",
    [
        f'<div class=story-body><p>{FIRST}</p></div><div class="story-body"><p>{SECOND}</p></div>',
        f"<article><p>{FIRST}</p></article><div><p>{SECOND}</p></div>",
        f"<article>Read this too</article><ul>{NAV_LINKS_HTML}</ul><p>{FIRST}</p><p>{SECOND}</p>",
        f"<article><h1>Read this too</h1></article><ul>{NAV_LINKS_HTML}</ul><p>{FIRST}</p><p>{SECOND}</p>",
    ],
    ids=["split", "continued", "teaser", "titled teaser"],
)
def test_extraction_extends_or_overrides_content_markup(weights, html):
    self_trained_weights = fit_weights(
        make_df(PAGES_SCHEMA, [(n, None, html) for n in range(20)])
    )
    for token_weights in (weights, TokenWeights(), self_trained_weights):
        assert extract_page_text(html, token_weights) == f"{FIRST} {SECOND}"


def test_decodes_entities_once_and_joins_text_across_inline_tags(weights):
    html = """<ARTICLE><p title="a > b">un<i>br</i>oken &amp;lt; 1 < 2&#x21;&#00000000233;</p>
              <!-- <p>hidden</p> --><p>one<br>two\t\n three</ARTICLE>"""
    assert extract_page_text(html, weights) == "unbroken &lt; 1 < 2!é one two three"


@pytest.mark.parametrize(
    "piece", ["<div>", "<a b='", "<!--", "<script ", "</x>", "<nav>a", "&#9"]
)
def test_pathological_markup_takes_linear_time(weights, piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000 + "9" * 5000, weights)
    assert time.process_time() - start_time < 10


def test_returns_one_row_per_input_row():
    long_text = generate_text(4, 100_000)
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", "<nav>x"),
        (3, "u", "😀 é"),
    ]
    pages_df = with_conflicting_columns(
        make_df(PAGES_SCHEMA, [*rows, (4, "u", long_text)])
    )
    actual = collect_sorted_tuples(
        extract_main_text(pages_df, fit_weights(pages_df)), "page_id", "text", "n_chars"
    )
    empty_rows = [(page_id, "", 0) for page_id in (None, 1, 1, 2)]
    assert actual == [*empty_rows, (3, "😀 é", 3), (4, long_text, len(long_text))]


def test_empty_input_returns_no_rows():
    pages_df = make_df(PAGES_SCHEMA, [])
    assert (
        collect_sorted_tuples(extract_main_text(pages_df, fit_weights(pages_df))) == []
    )
